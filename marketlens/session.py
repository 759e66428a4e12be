"""Spark session settings and the shared work folder.

Jobs that cut lineage or publish tables need a folder every executor can reach. On a cluster
that is the folder named by ``spark.checkpoint.dir``; it is read from the session and never
replaced. Only a local session (``local[...]`` master) without that setting gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and splits skewed
# partitions at run time; ANSI mode turns overflow and bad casts into errors.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "marketlens") -> SparkSession:
    """A session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a scratch one only for local sessions."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder (``marketlens.output.dir`` if set, else the checkpoint folder)."""
    root = spark.conf.get("marketlens.output.dir", None) or shared_dir(spark)
    return "/".join([root.rstrip("/"), *parts])


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]

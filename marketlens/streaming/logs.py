"""Batch-keyed logs: the exactly-once building block of the streaming jobs.

A micro-batch writes its output into a fresh folder ``<log>/batch_id=<n>/attempt=<id>``
and then appends ``(batch_id, attempt)`` to ``<log>/_done``. Readers take, for every batch,
the smallest attempt recorded as done. Structured Streaming replays a batch that was not
committed with the same input, so every completed attempt of a batch holds the same rows:
a replay after a failure neither loses nor doubles anything, and no attempt's files are ever
overwritten or deleted.

Current state is read back from a log as "latest version per key" (a rank-1 window, which
Spark limits on both sides of the shuffle) or "sum of deltas per key" (a grouped sum with
map-side partial aggregation); neither passes a whole key group through one task. Every so many
batches that state is stored as a total, from which later readings start.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH = "batch_id"
ATTEMPT = "attempt"
DONE = "_done"


def log_schema(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(BATCH, LongType(), True), StructField(ATTEMPT, StringType(), True)])


def write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    """Write one attempt of a batch into a fresh folder, then record the attempt as done."""
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{log}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
    spark = df.sparkSession
    spark.createDataFrame([(batch_id, attempt)], f"{BATCH} long, {ATTEMPT} string").write.mode("append").parquet(
        f"{log}/{DONE}"
    )


def _chosen_attempts(spark: SparkSession, log: str) -> DataFrame:
    """One completed attempt per batch (one small row per batch)."""
    done = spark.read.schema(f"{BATCH} long, {ATTEMPT} string").parquet(f"{log}/{DONE}")
    return done.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))


def read_log(spark: SparkSession, log: str, schema: StructType, upto: int | None = None,
             before: int | None = None) -> DataFrame:
    """Rows of the chosen attempt of every batch (with ``batch_id``), optionally only
    batches ``<= upto`` or ``< before``."""
    df = spark.read.schema(log_schema(schema)).option("basePath", log).parquet(log)
    chosen = _chosen_attempts(spark, log)
    if upto is not None:
        df, chosen = df.where(F.col(BATCH) <= upto), chosen.where(F.col(BATCH) <= upto)
    if before is not None:
        df, chosen = df.where(F.col(BATCH) < before), chosen.where(F.col(BATCH) < before)
    return df.join(chosen, [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)


def stored_schema(spark: SparkSession, log: str) -> StructType:
    """The schema of a log's rows, without the batch and attempt columns."""
    return spark.read.parquet(log).drop(BATCH, ATTEMPT).schema


def latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the highest ``batch_id`` per key, without ``batch_id``."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    cols = [c for c in df.columns if c != BATCH]
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).select(*cols)


def summed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sum of every other column per key, without ``batch_id``."""
    sums = [F.sum(c).alias(c) for c in df.columns if c not in (*keys, BATCH)]
    return df.groupBy(*keys).agg(*sums)


# How the rows of a log, with their ``batch_id``, become one row per key.
Fold = Callable[[DataFrame, Sequence[str]], DataFrame]


def _since_total(spark: SparkSession, log: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest stored total (of batches below ``before``) and everything logged after its batch."""
    done = _chosen_attempts(spark, f"{log}_totals")
    newest = done.where(F.lit(True) if before is None else F.col(BATCH) < before).agg(F.max(BATCH)).first()[0]
    total = read_log(spark, f"{log}_totals", schema).where(F.col(BATCH) == newest)
    return total.unionByName(read_log(spark, log, schema, upto=before).where(F.col(BATCH) > newest))


def write_changes(changes: DataFrame, log: str, batch_id: int, keys: Sequence[str], fold: Fold, total_every: int = 20) -> None:
    """Log a batch's changes, and every ``total_every`` batches one row per key for all so far.

    A total is the one before with the changes logged since, so neither writing nor reading
    ever goes back further than ``total_every`` batches.
    """
    spark = changes.sparkSession
    write_batch(changes, log, batch_id)
    if batch_id == 0:
        # The first total is that of no batch, so the first batch is not stored twice.
        write_batch(spark.createDataFrame([], changes.schema), f"{log}_totals", -1)
    elif batch_id % total_every == 0:
        past = _since_total(spark, log, changes.schema, batch_id)
        write_batch(fold(past, keys).select(*changes.columns), f"{log}_totals", batch_id)


def read_changes(spark: SparkSession, log: str, keys: Sequence[str], fold: Fold) -> DataFrame:
    """The current row of each key of a log written by ``write_changes``."""
    return fold(_since_total(spark, log, stored_schema(spark, log)), keys)

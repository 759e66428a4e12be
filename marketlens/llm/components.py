"""Connected groups of linked ids, found without gathering a group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir

LINKS_PER_TASK = 50_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id that a link names.

    Each round hangs neighbours onto the smallest id around them, first from above, then from
    below, until every id points at the smallest of its group; the number of rounds grows with
    the logarithm of a group's size. A null end or a link to itself joins nothing. Few links stay
    in few tasks, since every task of every round leaves files of its own.
    """
    shared_dir(links.sparkSession)

    def around(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint()
    before = None
    while (now := state(links)) != before:
        before = now
        tasks = max(links.sparkSession.sparkContext.defaultParallelism, -(-now[0] // LINKS_PER_TASK))
        links = links.coalesce(tasks)
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(around(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks).distinct().coalesce(tasks)
        low = around(large)
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.union(low.select("u", F.col("m").alias("v"))).where("u != v").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    roots = links.select(F.col("v").alias("id")).distinct().coalesce(tasks)
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots.select("id", F.col("id").alias("component")))

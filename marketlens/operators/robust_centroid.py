"""Outlier-resistant centroids: repeatedly re-centre on the samples near the current centre.

Per group (a postal prefix) the centre starts at the mean of all samples. Each round keeps
the samples within ``radius_km`` (great-circle distance on a sphere) of the current centre
and moves the centre to their mean, or leaves it if none is kept. A group stops after the
first round whose selection equals the previous one (for round 1: all samples) or after
``max_rounds``.

Scale. Identical coordinates behave identically, so samples are first collapsed to
distinct (group, lat, lng) with a weight — map-side partial aggregation shrinks a hot group
before it moves. Every round is one join of those weighted samples with the small per-group
state and one grouped sum with partial aggregation; coordinate sums are exact integers, so
a rerun reproduces every centre bit for bit. Only groups still moving take part in a round;
whenever their number halves, the working set of samples is cut down to theirs, so late
rounds scan a fraction of the data. The state is checkpointed into the shared checkpoint
folder after each round, so the lineage does not grow with the round count and a lost
executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import unscaled
from marketlens.session import shared_dir

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def robust_centroids(
    samples: DataFrame,
    key: str,
    lat: str,
    lng: str,
    scale: int,
    radius_km: float = 50.0,
    max_rounds: int = 20,
) -> DataFrame:
    """Iterated trimmed-mean centre per ``key``.

    ``lat`` and ``lng`` are decimals with ``scale`` places. Returns ``key``, ``lat`` and
    ``lng`` of the final centre (doubles, degrees), ``samples`` (all samples of the group,
    repeats included), ``kept_samples`` (size of the last selection) and ``rounds``.
    """
    shared_dir(samples.sparkSession)
    unit = float(10**scale)

    weighted = (
        samples.where(F.col(key).isNotNull() & F.col(lat).isNotNull() & F.col(lng).isNotNull())
        .groupBy(F.col(key).alias("k"), F.col(lat).alias("s_lat_dec"), F.col(lng).alias("s_lng_dec"))
        .agg(F.count(F.lit(1)).alias("w"))
        .select(
            "k",
            "w",
            unscaled(F.col("s_lat_dec"), scale).alias("u_lat"),
            unscaled(F.col("s_lng_dec"), scale).alias("u_lng"),
            F.col("s_lat_dec").cast("double").alias("s_lat"),
            F.col("s_lng_dec").cast("double").alias("s_lng"),
        )
        .checkpoint()
    )

    def centre(sum_u: Column, n: Column) -> Column:
        return sum_u.cast("double") / n.cast("double") / unit

    state = (
        weighted.groupBy("k")
        .agg(
            F.sum("w").alias("samples"),
            F.sum(F.col("u_lat") * F.col("w")).alias("_su_lat"),
            F.sum(F.col("u_lng") * F.col("w")).alias("_su_lng"),
        )
        .select(
            "k",
            "samples",
            centre(F.col("_su_lat"), F.col("samples")).alias("c_lat"),
            centre(F.col("_su_lng"), F.col("samples")).alias("c_lng"),
            F.lit(None).cast("double").alias("p_lat"),
            F.lit(None).cast("double").alias("p_lng"),
            F.col("samples").alias("kept_samples"),
            F.lit(0).alias("rounds"),
            F.lit(False).alias("done"),
        )
        .checkpoint()
    )

    working, working_groups = weighted, None
    for r in range(1, max_rounds + 1):
        active = state.where(~F.col("done"))
        active_groups = active.count()
        if active_groups == 0:
            break
        if working_groups is None:
            working_groups = active_groups
        elif active_groups <= working_groups // 2:
            # Most groups have settled: keep only the samples of groups still moving.
            working = working.join(active.select("k"), "k", "left_semi").checkpoint()
            working_groups = active_groups
        near = great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")) <= radius_km
        was_near = F.when(
            F.col("p_lat").isNull(), F.lit(True)
        ).otherwise(great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("p_lat"), F.col("p_lng")) <= radius_km)
        stats = (
            working.join(active.select("k", "c_lat", "c_lng", "p_lat", "p_lng"), "k", "inner")
            .select("k", "w", "u_lat", "u_lng", near.alias("sel"), was_near.alias("prev"))
            .groupBy("k")
            .agg(
                F.sum(F.when(F.col("sel"), F.col("w")).otherwise(0)).alias("n_sel"),
                F.sum(F.when(F.col("sel"), F.col("u_lat") * F.col("w"))).alias("su_lat"),
                F.sum(F.when(F.col("sel"), F.col("u_lng") * F.col("w"))).alias("su_lng"),
                F.sum(F.when(F.col("sel") != F.col("prev"), F.col("w")).otherwise(0)).alias("changed"),
            )
        )
        moved = F.col("n_sel") > 0
        updated = active.join(stats, "k", "inner").select(
            "k",
            "samples",
            F.when(moved, centre(F.col("su_lat"), F.col("n_sel"))).otherwise(F.col("c_lat")).alias("c_lat"),
            F.when(moved, centre(F.col("su_lng"), F.col("n_sel"))).otherwise(F.col("c_lng")).alias("c_lng"),
            F.col("c_lat").alias("p_lat"),
            F.col("c_lng").alias("p_lng"),
            F.col("n_sel").alias("kept_samples"),
            F.lit(r).alias("rounds"),
            ((F.col("changed") == 0) | F.lit(r == max_rounds)).alias("done"),
        )
        state = state.where(F.col("done")).unionByName(updated).checkpoint()

    return state.select(
        F.col("k").alias(key),
        F.col("c_lat").alias("lat"),
        F.col("c_lng").alias("lng"),
        "samples",
        "kept_samples",
        "rounds",
    )

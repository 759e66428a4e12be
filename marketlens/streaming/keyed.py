"""Single-source streaming jobs kept current with keyed state.

* Latest review per order: a streaming aggregation whose state holds, per ``order_id``, the
  maximum of a rank struct (NULL creation date first, then latest creation, latest answer,
  highest review id, highest score). A newly arrived review replaces the kept one exactly
  when it ranks higher, however late it arrives; repeats change nothing.
* Postal-code centroids: every sample is split into a coordinate record and city and state
  vote records, and one streaming aggregation keeps exact integer coordinate sums and vote
  counts per (prefix, kind, value). Means are rounded only when read, so no intermediate
  rounding reaches the result.
* Daily deliveries: every arriving order version replaces the previous one; the job writes
  signed per-day deltas (new version minus previous version), so an order counts once, on
  its latest delivery date, and rows that arrive long after their delivery date still count.

Stateful aggregations run in update mode and write their changed rows through a
batch-keyed log (see :mod:`marketlens.streaming.logs`), so a restart from the checkpoint
neither loses nor doubles anything. No watermark is set: the jobs promise that no row is
ever dropped for lateness, so their state holds one small row per key, in RocksDB and not in memory.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from marketlens.functions.expressions import rounded_quotient, unscaled, whole_days
from marketlens.sources.schemas import COORD, SOURCE_SCHEMAS
from marketlens.streaming.logs import BATCH, Fold, latest_versions, read_changes, read_log, stored_schema, summed, write_batch, write_changes


def source_stream(spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """The Parquet files of a folder, as they appear, with the schema declared for source ``name``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_query(df: DataFrame, state_dir: str, handler, mode: str, available_now: bool) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``handler``; its checkpoint lies below ``state_dir``."""
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with rocksdb_state(df.sparkSession):
        return writer.start()


def log_updates(state_dir: str, keys: list[str]):
    """A handler that logs each micro-batch's rows as new versions of their keys."""
    log = f"{state_dir.rstrip('/')}/updates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, log, batch_id, keys, latest_versions)

    return handle


def current_updates(spark: SparkSession, state_dir: str, keys: list[str], fold: Fold = latest_versions) -> DataFrame:
    return read_changes(spark, f"{state_dir.rstrip('/')}/updates", keys, fold)


# A micro-batch stores what it changed in the state, not new files of the whole state, and writes
# a key without first looking whether it is new.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB; the session's own settings come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in ROCKSDB_STATE}
    for name, value in ROCKSDB_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_history(events: DataFrame, key: str) -> DataFrame:
    """For each key that a micro-batch touches, all its distinct events so far as ``after``, and those of earlier batches as ``before``.

    Every event is kept with the time of the micro-batch that brought it, which stays the same
    when the batch is replayed. So one streaming aggregation gives both sides of a change.
    """
    names = events.columns
    dated = events.withColumn("arrived", F.current_timestamp())
    kept = dated.groupBy(key).agg(F.collect_set(F.struct("arrived", *(c for c in names if c != key))).alias("after"))
    return kept.withColumn("before", F.filter("after", lambda e: e.arrived != F.current_timestamp()))


def log_sums(state_dir: str, keys: list[str]):
    """A handler that logs, for each micro-batch, by how much every other column changes in total per key."""
    log = f"{state_dir.rstrip('/')}/updates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals = summed(batch, keys)
        changed = reduce(Column.__or__, (F.col(c) != 0 for c in totals.columns if c not in keys))
        write_changes(totals.where(changed), log, batch_id, keys, summed)

    return handle


# --------------------------------------------------------------------------- latest reviews


def review_rank() -> F.Column:
    """What decides between the reviews of an order: the greatest is the latest one."""
    return F.struct(
        F.col("review_creation_date").isNull().alias("undated"),
        F.col("review_creation_date").alias("created"),
        F.col("review_answer_timestamp").alias("answered"),
        F.col("review_id").alias("review_id"),
        F.col("review_score").alias("review_score"),
    )


def start_latest_reviews_stream(spark: SparkSession, reviews_dir: str, state_dir: str,
                                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the highest-ranked review of every order as reviews stream in."""
    best = source_stream(spark, "order_reviews", reviews_dir, max_files_per_trigger).groupBy("order_id").agg(
        F.max(review_rank()).alias("best")
    )
    return start_query(best, state_dir, log_updates(state_dir, ["order_id"]), "update", available_now)


def current_latest_reviews(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_updates(spark, state_dir, ["order_id"]).select(
        "order_id", F.col("best.review_score").alias("review_score"), F.col("best.created").alias("review_creation_date")
    )


# --------------------------------------------------------------------------- centroids

SAMPLE_KEYS = ["zip_code_prefix", "kind", "value"]


def start_zip_centroids_stream(spark: SparkSession, geolocation_dir: str, state_dir: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep exact coordinate sums and city/state vote counts per postal prefix."""
    samples = source_stream(spark, "geolocation", geolocation_dir, max_files_per_trigger)
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    records = F.array(
        F.struct(F.lit("coord").alias("kind"), F.lit(None).cast("string").alias("value"),
                 unscaled(lat, COORD.scale).alias("u_lat"), unscaled(lng, COORD.scale).alias("u_lng")),
        F.struct(F.lit("city").alias("kind"), F.col("geolocation_city").alias("value"),
                 F.lit(None).cast("decimal(38,0)").alias("u_lat"), F.lit(None).cast("decimal(38,0)").alias("u_lng")),
        F.struct(F.lit("state").alias("kind"), F.col("geolocation_state").alias("value"),
                 F.lit(None).cast("decimal(38,0)").alias("u_lat"), F.lit(None).cast("decimal(38,0)").alias("u_lng")),
    )
    exploded = samples.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), F.inline(records)
    ).where((F.col("kind") == "coord") | F.col("value").isNotNull())
    sums = exploded.groupBy("zip_code_prefix", "kind", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("u_lat").alias("su_lat"), F.count("u_lat").alias("n_lat"),
        F.sum("u_lng").alias("su_lng"), F.count("u_lng").alias("n_lng"),
    )
    return start_query(sums, state_dir, log_updates(state_dir, SAMPLE_KEYS), "update", available_now)


def current_zip_centroids(spark: SparkSession, state_dir: str) -> DataFrame:
    """Centroids from the kept sums and votes: exact means to 6 places, top city and state."""
    state = current_updates(spark, state_dir, SAMPLE_KEYS)
    coords = state.where(F.col("kind") == "coord").select(
        "zip_code_prefix",
        rounded_quotient(F.col("su_lat"), F.col("n_lat"), 6, shift=-COORD.scale).cast(DecimalType(10, 6)).alias("lat"),
        rounded_quotient(F.col("su_lng"), F.col("n_lng"), 6, shift=-COORD.scale).cast(DecimalType(10, 6)).alias("lng"),
    )
    votes = state.where(F.col("kind") != "coord").groupBy("zip_code_prefix").agg(
        F.min(F.when(F.col("kind") == "city", F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))).alias("city"),
        F.min(F.when(F.col("kind") == "state", F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))).alias("state"),
    )
    c, v = coords.alias("c"), votes.alias("v")
    return c.join(v, F.col("c.zip_code_prefix").eqNullSafe(F.col("v.zip_code_prefix")), "left").select(
        F.col("c.zip_code_prefix").alias("zip_code_prefix"), "c.lat", "c.lng",
        F.col("v.city.v").alias("city"), F.col("v.state.v").alias("state"),
    )


# --------------------------------------------------------------------------- daily deliveries


class DeliveryDeltaUpdater:
    """``foreachBatch``: record the latest version of each order and per-day count deltas."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delivered = F.col("order_delivered_customer_date")
        late = F.coalesce(whole_days(delivered, "order_estimated_delivery_date") > 0, F.lit(False))
        versions = batch.where(F.col("order_id").isNotNull()).select(
            "order_id",
            F.to_date(delivered).alias("delivery_date"),
            late.cast("long").alias("late"),
        )
        # Several versions of one order inside a batch: keep one, deterministically.
        versions = versions.groupBy("order_id").agg(F.max(F.struct("delivery_date", "late")).alias("v")).select(
            "order_id", "v.delivery_date", "v.late"
        )
        orders_log = f"{self.state_dir}/orders"
        write_batch(versions, orders_log, batch_id)
        log = read_log(spark, orders_log, versions.schema, upto=batch_id)
        new = log.where(F.col(BATCH) == batch_id).drop(BATCH)
        previous = latest_versions(log.where(F.col(BATCH) < batch_id).join(new.select("order_id"), "order_id", "left_semi"),
                                   ["order_id"])
        plus = new.select("delivery_date", F.lit(1).cast("long").alias("d_delivered"), F.col("late").alias("d_late"))
        minus = previous.select("delivery_date", F.lit(-1).cast("long").alias("d_delivered"), (-F.col("late")).alias("d_late"))
        deltas = plus.unionByName(minus).where(F.col("delivery_date").isNotNull()).groupBy("delivery_date").agg(
            F.sum("d_delivered").alias("d_delivered"), F.sum("d_late").alias("d_late")
        )
        write_batch(deltas, f"{self.state_dir}/day_deltas", batch_id)


def start_daily_deliveries_stream(spark: SparkSession, orders_dir: str, state_dir: str,
                                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Count delivered and late orders per delivery date as order versions stream in."""
    orders = source_stream(spark, "order_headers", orders_dir, max_files_per_trigger)
    return start_query(orders, state_dir, DeliveryDeltaUpdater(state_dir), "append", available_now)


def current_daily_deliveries(spark: SparkSession, state_dir: str) -> DataFrame:
    log = f"{state_dir.rstrip('/')}/day_deltas"
    deltas = read_log(spark, log, stored_schema(spark, log))
    return deltas.groupBy("delivery_date").agg(
        F.sum("d_delivered").alias("delivered_orders"), F.sum("d_late").alias("late_orders")
    ).where(F.col("delivered_orders") > 0)


DAILY_DELIVERIES_SQL = """
SELECT CAST(order_delivered_customer_date AS DATE) AS delivery_date, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE extract(day FROM order_delivered_customer_date - order_estimated_delivery_date) > 0) AS BIGINT) AS late_orders
FROM (SELECT DISTINCT ON (order_id) * FROM order_headers WHERE order_id IS NOT NULL)
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""

"""The streamed fact table and monthly revenue: any order of arrival, restarts, and work bounded by what arrives."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans.views import order_payment_totals
from marketlens.sources.schemas import SOURCE_SCHEMAS
from marketlens.sources.tables import read_source
from marketlens.streaming import facts as SF
from marketlens.streaming.keyed import rocksdb_state
from marketlens.streaming.logs import BATCH, latest_versions, read_changes, read_log, stored_schema, write_changes


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _arrive(frames, dirs, wave):
    for name, folder in dirs.items():
        frames[name].where(wave(name)).coalesce(1).write.mode("append").parquet(folder)


def test_streams_store_only_changes_of_their_state(spark):
    name = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    before = spark.conf.get(name, None)
    with rocksdb_state(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name, None) == before


@pytest.fixture(scope="module")
def streamed(spark, odd, tmp_path_factory):
    """All rows in two runs: first lines, payments and reviews, then everything they belong to."""
    root = str(tmp_path_factory.mktemp("facts"))
    dirs, state = {name: f"{root}/in/{name}" for name in SF.FACT_SOURCES}, f"{root}/state"
    frames = {name: read_source(spark, odd, name) for name in dirs}
    children = ("order_items", "order_payments", "order_reviews")
    for first in (True, False):
        _arrive(frames, dirs, lambda name: F.lit((name in children) == first))
        SF.start_order_facts_stream(spark, dirs, state).awaitTermination()
    return frames, dirs, state


def test_children_wait_for_their_order(spark, odd, streamed):
    _, _, state = streamed
    got, expected = SF.current_order_facts(spark, state), jobs.order_facts(spark, odd)
    assert got.dtypes == expected.dtypes and _rows(got) == _rows(expected)


def test_a_late_row_touches_only_its_own_order(spark, odd, streamed):
    frames, dirs, state = streamed
    before = _rows(SF.current_order_facts(spark, state))
    late = frames["order_payments"].first()["order_id"]
    _arrive(frames, dirs, lambda name: F.lit(name == "order_payments") & F.expr("order_id" if name == "order_payments" else "null").eqNullSafe(late))
    SF.start_order_facts_stream(spark, dirs, state).awaitTermination()
    log = read_log(spark, f"{state}/updates", stored_schema(spark, f"{state}/updates"))
    newest = log.agg(F.max(BATCH)).first()[0]
    assert [(r["kind"], r["key"]) for r in log.where(F.col(BATCH) == newest).collect()] == [("order_id", late)]
    assert _rows(SF.current_order_facts(spark, state)) == before


def test_header_payments_and_review_are_read_together(spark, streamed):
    plan = SF.current_order_facts(spark, streamed[2])._jdf.queryExecution().executedPlan().toString()
    wanted = [line for line in plan.splitlines() if "FileScan parquet" in line and "/state/updates]" in line]
    # One scan for them, and one each for lines, customers, products and category names.
    assert len(wanted) == 5


def test_payment_totals_of_an_array_equal_those_of_rows(spark):
    # Made-up payments with ties, missing values and an order that has nothing else.
    rows = [("a", 1, "voucher", 1, "1.10"), ("a", 2, "boleto", 3, "2.25"), ("a", 3, None, None, None), ("a", 4, None, 2, "0.05"),
            ("b", 1, None, None, None), ("c", 1, "voucher", 1, "5.00"), ("c", 2, "voucher", 1, "5.00"), ("c", 3, "boleto", 9, None)]
    schema = SOURCE_SCHEMAS["order_payments"]
    names = schema.fieldNames()
    payments = spark.createDataFrame(rows, names).select(*(F.col(f.name).cast(f.dataType) for f in schema))
    arrays = payments.groupBy("order_id").agg(F.collect_set(F.struct(*names[1:])).alias("paid"))
    expected = order_payment_totals(payments)
    got = arrays.select("order_id", *(column.alias(name) for name, column in SF.payment_totals("paid").items())).select(*expected.columns)
    assert got.dtypes == expected.dtypes and _rows(got) == _rows(expected)


def test_the_first_batch_is_stored_once(spark, scratch):
    log, rows = f"{scratch}/log", spark.createDataFrame([("x", 1), ("y", 2)], "k string, n long")
    write_changes(rows, log, 0, ["k"], latest_versions)
    assert read_log(spark, f"{log}_totals", rows.schema).count() == 0
    assert _rows(read_changes(spark, log, ["k"], latest_versions)) == _rows(rows)


def test_monthly_revenue_with_late_lines_and_a_moved_order(spark, odd, scratch):
    dirs = {name: f"{scratch}/in/{name}" for name in SF.REVENUE_SOURCES}
    frames = {name: read_source(spark, odd, name) for name in dirs}
    # Some orders first come with a wrong month and are corrected later.
    early = frames["order_headers"].where("crc32(order_id) % 7 = 0").withColumn("order_purchase_timestamp", F.expr("timestamp_ntz'2011-01-01 00:00:00'"))
    waves = [
        {"order_headers": early, "order_items": frames["order_items"].where("crc32(order_id) % 2 = 0")},
        frames,
        {"order_headers": frames["order_headers"].limit(0), "order_items": frames["order_items"].where("crc32(order_id) % 3 = 0")},
    ]
    for wave in waves:
        for name, rows in wave.items():
            rows.coalesce(1).write.mode("append").parquet(dirs[name])
        SF.start_monthly_revenue_stream(spark, dirs, f"{scratch}/state").awaitTermination()
    assert _rows(SF.current_monthly_revenue(spark, f"{scratch}/state")) == _rows(jobs.monthly_revenue(spark, odd))


def test_a_batch_logs_each_month_once(spark, odd, scratch):
    dirs = {name: f"{scratch}/in/{name}" for name in SF.REVENUE_SOURCES}
    for name, folder in dirs.items():
        read_source(spark, odd, name).coalesce(1).write.parquet(folder)
    SF.start_monthly_revenue_stream(spark, dirs, f"{scratch}/state").awaitTermination()
    log = read_log(spark, f"{scratch}/state/updates", stored_schema(spark, f"{scratch}/state/updates"))
    assert log.count() == log.select(BATCH, "order_month").distinct().count() > 0

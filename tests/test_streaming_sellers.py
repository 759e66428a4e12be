"""The seller scorecard kept by the stream against the batch job, in several orders of arrival."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.sources.schemas import SOURCE_SCHEMAS
from marketlens.sources.tables import read_source
from marketlens.streaming import sellers as SS
from marketlens.streaming.keyed import current_updates
from marketlens.streaming.logs import BATCH, latest_versions, read_changes, read_log, stored_schema, summed, write_changes


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _run(spark, dirs, state, **options):
    SS.start_seller_performance_stream(spark, dirs, state, **options).awaitTermination()


@pytest.fixture()
def folders(scratch):
    return {name: f"{scratch}/in/{name}" for name in SS.SOURCES}, f"{scratch}/state"


@pytest.mark.parametrize("order", [("order_reviews", "order_items", "order_headers"), ("order_headers", "order_items", "order_reviews")])
def test_late_and_repeated_rows_end_in_the_batch_result(spark, odd, folders, order):
    dirs, state = folders
    frames = {name: read_source(spark, odd, name) for name in SS.SOURCES}
    for name in order:
        for other in SS.SOURCES:
            # Each run brings a whole table and a tenth of the others, so some rows come twice.
            part = frames[other] if other == name else frames[other].where(F.pmod(F.xxhash64(*frames[other].columns), F.lit(10)) == 0)
            part.repartition(2).write.mode("append").parquet(dirs[other])
        _run(spark, dirs, state)
    got = SS.current_seller_performance(spark, state, read_source(spark, odd, "sellers"), read_source(spark, odd, "geolocation"))
    expected = jobs.seller_performance(spark, odd)
    assert got.dtypes == expected.dtypes and _rows(got) == _rows(expected)


def test_each_arrival_updates_its_seller(spark, folders):
    """Rows made up for the test: one order of two sellers, whose parts come one by one."""
    dirs, state = folders
    day, long_ago = dt.datetime(2018, 5, 1), dt.datetime(2017, 1, 1)

    def arrive(name, *rows):
        for other in SS.SOURCES:
            spark.createDataFrame(list(rows) if other == name else [], SOURCE_SCHEMAS[other]).coalesce(1).write.mode("append").parquet(dirs[other])
        _run(spark, dirs, state)
        return {r["seller_id"]: tuple(r)[1:] for r in current_updates(spark, state, ["seller_id"], summed).collect()}

    line = ("o", 1, "p", "a", day, Decimal("10.00"), Decimal("1.50"))
    assert arrive("order_items", line, line, ("o", 2, "p", "b", day, None, None)) == {}
    assert arrive("order_reviews", ("r1", "o", 2, None, None, day, day)) == {}
    header = ("o", "c", "delivered", long_ago, day, day, day + dt.timedelta(days=3), day)
    assert arrive("order_headers", header) == {"a": (1, 1150, 1, 2, 1, 1, 3), "b": (1, 0, 0, 2, 1, 1, 3)}
    assert arrive("order_reviews", ("r0", "o", 5, None, None, long_ago, day), ("r2", "o", 4, None, None, None, None))["a"][3] == 4
    assert arrive("order_items", line, ("o", 3, "p", "a", day, Decimal("1.00"), Decimal("0.00")))["a"] == (1, 1250, 2, 8, 2, 2, 6)


def test_a_batch_logs_each_seller_once(spark, odd, folders):
    dirs, state = folders
    for name, folder in dirs.items():
        read_source(spark, odd, name).coalesce(1).write.parquet(folder)
    _run(spark, dirs, state)
    log = read_log(spark, f"{state}/updates", stored_schema(spark, f"{state}/updates"))
    assert log.count() == log.select(BATCH, "seller_id").distinct().count() > 0


@pytest.mark.parametrize("fold, expected", [(summed, {("x", 511): 1, (None, -9): 1}), (latest_versions, {("x", 256): 1, (None, -1): 1})])
def test_totals_survive_replayed_batches(spark, scratch, fold, expected):
    log = f"{scratch}/sums"
    for batch in [0, 1, 2, 2, 3, 4, 5, 4, 5, 6, 7, 8, 8]:
        write_changes(spark.createDataFrame([("x", 1 << batch), (None, -1)], "k string, n long"), log, batch, ["k"], fold, total_every=4)
    assert _rows(read_changes(spark, log, ["k"], fold)) == expected

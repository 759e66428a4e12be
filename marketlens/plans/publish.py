"""Validation, quarantine and publishing of the analysis marts.

Layout under a publishing root ``out`` (every table folder is a fresh run folder; see
:mod:`marketlens.sources.store`)::

    out/validated/run=<id>/judged/<table>/       rows of the nine sources by the rule they break, clean ones apart
    out/validated/run=<id>/broken/<table>/       keys of a table that repeat, and references to rows that do not exist
    out/validated/run=<id>/quarantine/           rejected rows as (table_name, rule, row JSON)
    out/marts/run=<id>/<mart>/                   the five marts of one publish run
    out/month_overrides/run=<id>/                one republished month of the facts
    out/reports/run=<id>/<report>/               the dashboard reports of one refresh

Each root has an append-only ``_commits`` record. A run is committed only after all of its
tables are written, so a run that fails or is stopped leaves the previous version current
and readable. Nothing is overwritten or deleted: replacing a table means committing a newer
run, and readers always take the newest committed one.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlens.operators.keys import collapse_copies, expand_copies
from marketlens.plans.mart_columns import MART_COLUMNS, MART_NOTES
from marketlens.plans import reports as R
from marketlens.plans import views as V
from marketlens.sources.schemas import COLUMN_LIMITS, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, SOURCE_SCHEMAS
from marketlens.sources import store
from marketlens.sources.tables import Tables

# Tables whose exact repeats are legitimate samples or reviews, never quarantined as copies.
REPEATS_ALLOWED = ("geolocation", "order_reviews")

FACT_COLUMNS = V.FACT_COLUMNS


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _flag_rules(name: str, rows: DataFrame, raw: dict[str, DataFrame], broken_dir: str) -> DataFrame:
    """Add ``_rule``: the first of key, reference, required, length that a row breaks.

    Repeated keys and references without a parent are stored below ``broken_dir`` first. They are
    mostly few; once stored, Spark knows it and sends them to the rows, instead of shuffling all
    rows once for the key and once for each reference.
    """

    def stored(found: DataFrame, part: str) -> DataFrame:
        store.write_new(found, f"{broken_dir}/{part}")
        return found.sparkSession.read.schema(found.schema).parquet(f"{broken_dir}/{part}")

    flagged = rows
    if name in PRIMARY_KEYS:
        keys = list(PRIMARY_KEYS[name])
        # A key is broken when a part is NULL or distinct rows share it (copies are one row).
        repeated = stored(raw[name].groupBy(*keys).count().where("count > 1").select(*keys), "repeated_keys")
        contents = raw[name].join(repeated, keys, "left_semi").distinct().groupBy(*keys).count()
        shared = stored(contents.where("count > 1").select(*keys), "shared_keys").withColumn("_shared", F.lit(True))
        flagged = flagged.join(shared, keys, "left")
        key_bad = _any([F.col(k).isNull() for k in keys]) | F.coalesce(F.col("_shared"), F.lit(False))
    else:
        key_bad = F.lit(False)
    ref_flags = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child != name:
            continue
        flag = f"_orphan_{column}"
        parents = raw[parent].select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
        missing = raw[name].select(column).where(F.col(column).isNotNull()).distinct().join(parents, column, "left_anti")
        flagged = flagged.join(stored(missing, column).withColumn(flag, F.lit(True)), column, "left")
        ref_flags.append(F.coalesce(F.col(flag), F.lit(False)))
    ref_bad = _any(ref_flags)
    req_bad = _any([F.col(c).isNull() for c in REQUIRED_COLUMNS.get(name, ())])
    len_bad = _any([F.coalesce(F.length(c) > n, F.lit(False)) for c, n in COLUMN_LIMITS[name].items()])
    rule = (
        F.when(key_bad, "key").when(ref_bad, "reference").when(req_bad, "required").when(len_bad, "length")
    )
    return flagged.withColumn("_rule", rule)


def validate_and_quarantine(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Check the raw tables, write clean tables and quarantined rows, return rule counts.

    Rules, first match wins: ``repeated_row`` (every exact copy after the first, except in
    geolocation and reviews), ``key``, ``reference`` (against the raw parent table),
    ``required`` and ``length``. Copies are collapsed before any rule is judged, so each
    check runs over distinct rows and copies are re-expanded only when written. The clean
    tables and the quarantine become current together, when the run is committed.
    """
    spark = next(iter(raw.values())).sparkSession
    root = f"{out_dir}/validated"
    run = store.new_run_id()
    base = store.run_path(root, run)
    for name, df in raw.items():
        rows = df.withColumn("_copies", F.lit(1).cast("long")) if name in REPEATS_ALLOWED else collapse_copies(df, "_copies")
        # Judged once: clean rows and the others go into different folders of one table.
        store.write_new(_flag_rules(name, rows, raw, f"{base}/broken/{name}").select(*df.columns, "_copies", "_rule"), f"{base}/judged/{name}", ["_rule"])
    quarantined = []
    for name, df in raw.items():
        judged = _judged(spark, base, name, df.schema)
        rejected = judged.where("_rule IS NOT NULL").select(F.col("_rule").alias("rule"), *df.columns)
        if name not in REPEATS_ALLOWED:
            extra = judged.where("_copies > 1").withColumn("_n", F.col("_copies") - 1)
            extra = extra.select(F.lit("repeated_row").alias("rule"), *df.columns, "_n")
            rejected = rejected.unionByName(expand_copies(extra, "_n"))
        quarantined.append(rejected.select(F.lit(name).alias("table_name"), "rule", F.to_json(F.struct(*df.columns)).alias("row")))
    store.write_new(reduce(DataFrame.unionByName, quarantined), f"{base}/quarantine", ["table_name"])
    store.commit(spark, root, run, list(raw))
    return _quarantined(spark, base).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("row_count"))


def _judged(spark: SparkSession, base: str, name: str, schema: StructType) -> DataFrame:
    """Distinct rows of one table with their number of copies and the rule they break, null if none."""
    added = [StructField("_copies", LongType()), StructField("_rule", StringType())]
    return spark.read.schema(StructType([*schema.fields, *added])).parquet(f"{base}/judged/{name}")


def _quarantined(spark: SparkSession, base: str) -> DataFrame:
    """Set-aside rows of one run; the declared schema holds when no row was, and so no file exists."""
    return spark.read.schema("rule string, row string, table_name string").parquet(f"{base}/quarantine")


def read_clean_tables(spark: SparkSession, out_dir: str) -> Tables:
    """The current clean tables written by :func:`validate_and_quarantine`."""
    base = store.current_path(spark, f"{out_dir}/validated")
    return Tables(**{
        name: _judged(spark, base, name, schema).where("_rule IS NULL").select(*schema.fieldNames())
        for name, schema in SOURCE_SCHEMAS.items()
    })


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current quarantined rows: table_name, rule and the row as JSON."""
    return _quarantined(spark, store.current_path(spark, f"{out_dir}/validated"))


# --------------------------------------------------------------------------- marts

MARTS = tuple(MART_COLUMNS)


def build_marts(t: Tables) -> dict[str, DataFrame]:
    centroids = V.zip_centroids(t.geolocation)
    return {
        "order_facts": V.order_facts(t),
        "zip_centroids": centroids,
        "latest_reviews": V.latest_reviews(t.order_reviews),
        "seller_performance": V.seller_performance(t, centroids),
        "date_dim": V.date_dim(t.order_headers),
    }


def write_fact_table(facts: DataFrame, path: str) -> None:
    """Facts partitioned by purchase month, so month slicers prune whole folders.

    The rebalance hint lets adaptive execution size the write tasks: a month holding a large
    share of all orders is split over several tasks and small months are packed together, so
    files stay near the advisory partition size.
    """
    store.write_new(facts.hint("rebalance", "order_month"), path, ["order_month"])


def publish_marts(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Validate and quarantine, build the five marts over the clean tables, write them into
    a fresh run folder, then commit the run and register the marts for SQL."""
    spark = next(iter(raw.values())).sparkSession
    validate_and_quarantine(raw, out_dir)
    marts = build_marts(read_clean_tables(spark, out_dir))
    root = f"{out_dir}/marts"
    run = store.new_run_id()
    counts = []
    for name, df in marts.items():
        path = f"{store.run_path(root, run)}/{name}"
        if name == "order_facts":
            write_fact_table(df, path)
        else:
            store.write_new(df, path)
        counts.append((name, spark.read.schema(df.schema).parquet(path).count()))
    store.commit(spark, root, run, list(marts))
    register_marts(spark, out_dir)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _month_overrides(spark: SparkSession, out_dir: str, published_run: str) -> dict[str, str]:
    """Months republished after ``published_run``: month -> folder of its newest version."""
    root = f"{out_dir}/month_overrides"
    if store.latest_run(spark, root) is None:
        return {}
    commits = spark.read.parquet(f"{root}/{store.COMMITS}").where(F.col("run") > published_run)
    newest = commits.groupBy("table_name").agg(F.max("run").alias("run")).collect()
    return {r["table_name"]: store.run_path(root, r["run"]) for r in newest}


def _stored_rows(spark: SparkSession, name: str, path: str) -> str:
    """SQL for the rows of a mart in one folder; a partitioned mart without rows has no files there."""
    columns = MART_COLUMNS[name]
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return f"SELECT {', '.join(f'CAST(NULL AS {kind}) AS {c}' for c, kind, _ in columns)} WHERE false"
    return f"SELECT {', '.join(c for c, _, _ in columns)} FROM parquet.`{path.replace('`', '``')}`"


def mart_query(spark: SparkSession, out_dir: str, name: str) -> str:
    """SQL for the current rows of one published mart, columns in their built order.

    For the facts, months republished since the last publish replace that month's rows;
    the filter on the month column prunes the replaced partitions at the scan.
    """
    root = f"{out_dir}/marts"
    run = store.latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no marts published under {out_dir}")
    rows = _stored_rows(spark, name, f"{store.run_path(root, run)}/{name}")
    overrides = _month_overrides(spark, out_dir, run) if name == "order_facts" else {}
    if not overrides:
        return rows
    months = ", ".join(f"'{month}'" for month in overrides)
    kept = f"SELECT * FROM ({rows}) WHERE order_month IS NULL OR order_month NOT IN ({months})"
    return " UNION ALL ".join([kept, *(_stored_rows(spark, name, path) for path in overrides.values())])


def read_mart(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current version of one published mart."""
    return spark.sql(mart_query(spark, out_dir, name))


def is_published(spark: SparkSession, out_dir: str) -> bool:
    return store.latest_run(spark, f"{out_dir}/marts") is not None


def register_marts(spark: SparkSession, out_dir: str, database: str | None = None) -> None:
    """Give every current mart a lasting name in the catalog, replacing earlier definitions.

    The names are views in ``database`` (default: the current one), so all sessions that share
    the catalog see them, also later ones if the catalog is kept in a metastore. Publishing and
    republishing define them anew. They carry a comment for the mart and for each column.
    """
    for name, columns in MART_COLUMNS.items():
        # A temporary view of that name would hide the lasting one in this session.
        spark.catalog.dropTempView(name)
        notes = ", ".join(f"{column} COMMENT '{note}'" for column, _, note in columns)
        full = f"`{database}`.{name}" if database else name
        spark.sql(f"CREATE OR REPLACE VIEW {full} ({notes}) COMMENT '{MART_NOTES[name]}' AS {mart_query(spark, out_dir, name)}")


def describe_marts(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The registered marts as a session finds them by name: a row per column, with its type and null count."""
    rows = []
    for name in MART_COLUMNS:
        mart = spark.table(f"`{database}`.{name}" if database else name)
        found = mart.agg(F.count(F.lit(1)), *(F.count_if(F.col(c).isNull()) for c in mart.columns)).first()
        rows += [(name, f.name, place, f.dataType.simpleString(), found[0], found[place]) for place, f in enumerate(mart.schema, 1)]
    schema = "table_name string, column_name string, position int, data_type string, row_count bigint, null_count bigint"
    return spark.createDataFrame(rows, schema)


def mart_dictionary(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Publish the marts, then describe them as a session sees them that had no part in it."""
    publish_marts(raw, out_dir)
    return describe_marts(next(iter(raw.values())).sparkSession.newSession())


# --------------------------------------------------------------------------- dashboard

DASHBOARD_REPORTS = (
    "monthly_revenue", "top_categories", "revenue_by_state",
    "delivery_breakdown", "delay_by_state", "delay_trend",
    "review_distribution", "repeat_customer_rate", "review_by_category", "review_by_lateness",
    "top_sellers", "seller_locations", "worst_delay_sellers",
    "headline_kpis", "revenue_yoy",
)


def dashboard_reports(facts: DataFrame, perf: DataFrame, calendar: DataFrame) -> dict[str, DataFrame]:
    """The reports behind the four dashboard pages plus the headline and year-on-year figures."""
    return {
        "monthly_revenue": R.monthly_revenue(facts),
        "top_categories": R.top_categories(facts),
        "revenue_by_state": R.revenue_by_state(facts),
        "delivery_breakdown": R.delivery_breakdown(facts),
        "delay_by_state": R.delay_by_state(facts),
        "delay_trend": R.delay_trend(facts),
        "review_distribution": R.review_distribution(facts),
        "repeat_customer_rate": R.repeat_customer_rate(facts),
        "review_by_category": R.review_by_category(facts),
        "review_by_lateness": R.review_by_lateness(facts),
        "top_sellers": R.top_sellers(perf),
        "seller_locations": R.seller_locations(perf),
        "worst_delay_sellers": R.worst_delay_sellers(perf),
        "headline_kpis": R.headline_kpis(facts),
        "revenue_yoy": R.revenue_yoy(facts, calendar),
    }


def refresh_dashboard(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Publish the marts, then recompute every dashboard report from them, write each
    report as its own table in a fresh run folder and commit the run."""
    spark = next(iter(raw.values())).sparkSession
    publish_marts(raw, out_dir)
    facts = read_mart(spark, out_dir, "order_facts")
    perf = read_mart(spark, out_dir, "seller_performance")
    calendar = read_mart(spark, out_dir, "date_dim")
    root = f"{out_dir}/reports"
    run = store.new_run_id()
    counts = []
    for name, df in dashboard_reports(facts, perf, calendar).items():
        path = f"{store.run_path(root, run)}/{name}"
        store.write_new(df, path)
        counts.append((name, spark.read.parquet(path).count()))
    store.commit(spark, root, run, list(DASHBOARD_REPORTS))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current version of one dashboard report table."""
    return spark.read.parquet(f"{store.current_path(spark, f'{out_dir}/reports')}/{name}")


# --------------------------------------------------------------------------- one month


def _month_bounds(month: str) -> tuple[Column, Column]:
    year, mon = (int(x) for x in month.split("-"))
    nxt_year, nxt_mon = (year + 1, 1) if mon == 12 else (year, mon + 1)

    def ts(y: int, m: int) -> Column:
        return F.make_timestamp_ntz(F.lit(y), F.lit(m), F.lit(1), F.lit(0), F.lit(0), F.lit(0))

    return ts(year, mon), ts(nxt_year, nxt_mon)


def facts_for_month(t: Tables, month: str) -> DataFrame:
    """Fact rows of one purchase month, computed from only that month's orders and their
    lines, payments, reviews and customers (the month filter reaches the order scan)."""
    lo, hi = _month_bounds(month)
    ts = F.col("order_purchase_timestamp")
    orders = t.order_headers.where((ts >= lo) & (ts < hi))
    ids = orders.select("order_id")
    scoped = t.replace(
        order_headers=orders,
        customers=t.customers.join(orders.select("customer_id"), "customer_id", "left_semi"),
        order_items=t.order_items.join(ids, "order_id", "left_semi"),
        order_payments=t.order_payments.join(ids, "order_id", "left_semi"),
        order_reviews=t.order_reviews.join(ids, "order_id", "left_semi"),
    )
    return V.order_facts(scoped)


def republish_month(spark: SparkSession, out_dir: str, month: str = "2018-08") -> DataFrame:
    """Recompute one purchase month of the published facts from the current clean tables.

    The month's rows go into a fresh folder that, once committed, replaces that month in
    :func:`read_mart` and in the registered ``order_facts``; the published folders of every other month are not touched. A month
    without orders yields no rows, so the month disappears from the facts.
    """
    rows = facts_for_month(read_clean_tables(spark, out_dir), month)
    root = f"{out_dir}/month_overrides"
    run = store.new_run_id()
    path = store.run_path(root, run)
    store.write_new(rows, path)
    store.commit(spark, root, run, [month])
    register_marts(spark, out_dir)
    return spark.read.schema(rows.schema).parquet(path).select(*FACT_COLUMNS)


# --------------------------------------------------------------------------- reference SQL

_TABLE_NAME = re.compile(r"\b(" + "|".join(sorted(SOURCE_SCHEMAS, key=len, reverse=True)) + r")\b")


def _rule_sql(name: str, alias: str) -> str:
    """SQL CASE giving the first rule (after repeats) that a row of ``name`` breaks."""
    parts = []
    if name in PRIMARY_KEYS:
        keys = PRIMARY_KEYS[name]
        null_key = " OR ".join(f"{alias}.{k} IS NULL" for k in keys)
        parts.append(f"WHEN {null_key} OR sh.contents > 1 THEN 'key'")
    refs = [
        f"({alias}.{col} IS NOT NULL AND {alias}.{col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))"
        for c, col, p, pc in FOREIGN_KEYS if c == name
    ]
    if refs:
        parts.append(f"WHEN {' OR '.join(refs)} THEN 'reference'")
    required = [f"{alias}.{c} IS NULL" for c in REQUIRED_COLUMNS.get(name, ())]
    if required:
        parts.append(f"WHEN {' OR '.join(required)} THEN 'required'")
    lengths = [f"length({alias}.{c}) > {n}" for c, n in COLUMN_LIMITS[name].items()]
    if lengths:
        parts.append(f"WHEN {' OR '.join(lengths)} THEN 'length'")
    return "CASE " + " ".join(parts) + " END" if parts else "CAST(NULL AS VARCHAR)"


def _judged_sql(name: str) -> str:
    """Rows of ``name`` with ``copies`` and ``rule``; copies collapsed unless repeats are allowed."""
    if name in REPEATS_ALLOWED:
        return f"SELECT d.*, 1 AS copies, {_rule_sql(name, 'd')} AS rule FROM {name} d"
    keys = PRIMARY_KEYS[name]
    on = " AND ".join(f"sh.{k} = d.{k}" for k in keys)
    return (
        f"SELECT d.*, {_rule_sql(name, 'd')} AS rule FROM (SELECT *, count(*) AS copies FROM {name} GROUP BY ALL) d "
        f"LEFT JOIN (SELECT {', '.join(keys)}, count(*) AS contents FROM (SELECT DISTINCT * FROM {name}) "
        f"GROUP BY {', '.join(keys)}) sh ON {on}"
    )


def _clean_sql(name: str) -> str:
    cols = ", ".join(SOURCE_SCHEMAS[name].fieldNames())
    return f"SELECT {cols} FROM ({_judged_sql(name)}) WHERE rule IS NULL"


def _quarantine_counts_sql(name: str) -> str:
    judged = _judged_sql(name)
    counts = (
        f"SELECT '{name}' AS table_name, rule, CAST(count(*) AS BIGINT) AS row_count FROM ({judged}) "
        f"WHERE rule IS NOT NULL GROUP BY rule"
    )
    if name in REPEATS_ALLOWED:
        return counts
    repeats = (
        f"SELECT '{name}' AS table_name, 'repeated_row' AS rule, CAST(sum(copies - 1) AS BIGINT) AS row_count "
        f"FROM ({judged}) HAVING sum(copies - 1) > 0"
    )
    return f"{counts}\nUNION ALL\n{repeats}"


VALIDATE_AND_QUARANTINE_SQL = "\nUNION ALL\n".join(_quarantine_counts_sql(n) for n in SOURCE_SCHEMAS)

_CLEAN_CTES = "WITH " + ",\n".join(f"clean_{n} AS ({_clean_sql(n)})" for n in SOURCE_SCHEMAS)


def over_clean_tables(sql: str) -> str:
    """Reference SQL ``sql`` rewritten to read the clean tables instead of the raw ones."""
    return f"{_CLEAN_CTES}\nSELECT * FROM ({_TABLE_NAME.sub(lambda m: 'clean_' + m.group(1), sql)})"


_MART_SQL = {
    "order_facts": V.ORDER_FACTS_SQL,
    "zip_centroids": V.ZIP_CENTROIDS_SQL,
    "latest_reviews": V.LATEST_REVIEWS_SQL,
    "seller_performance": V.SELLER_PERFORMANCE_SQL,
    "date_dim": V.DATE_DIM_SQL,
}

PUBLISH_MARTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({over_clean_tables(sql)})"
    for name, sql in _MART_SQL.items()
)



def _described_sql(name: str) -> str:
    """Name, place, type and null count of each column of a mart."""
    columns = MART_COLUMNS[name]
    names, types, nulls = (", ".join(x) for x in zip(*((f"'{c}'", f"'{kind}'", f"count(*) - count({c})") for c, kind, _ in columns)))
    return (
        f"SELECT '{name}' AS table_name, unnest([{names}]) AS column_name, CAST(unnest(range(1, {len(columns) + 1})) AS INTEGER) AS position, "
        f"unnest([{types}]) AS data_type, n AS row_count, unnest(nulls) AS null_count "
        f"FROM (SELECT count(*) AS n, [{nulls}] AS nulls FROM ({over_clean_tables(_MART_SQL[name])}))"
    )


MART_DICTIONARY_SQL = "\nUNION ALL\n".join(map(_described_sql, _MART_SQL))

REPUBLISH_MONTH_SQL = f"SELECT * FROM ({over_clean_tables(V.ORDER_FACTS_SQL)}) WHERE order_month = '2018-08'"

_REPORT_SQL = {
    "monthly_revenue": R.MONTHLY_REVENUE_SQL,
    "top_categories": R.TOP_CATEGORIES_SQL,
    "revenue_by_state": R.REVENUE_BY_STATE_SQL,
    "delivery_breakdown": R.DELIVERY_BREAKDOWN_SQL,
    "delay_by_state": R.DELAY_BY_STATE_SQL,
    "delay_trend": R.DELAY_TREND_SQL,
    "review_distribution": R.REVIEW_DISTRIBUTION_SQL,
    "repeat_customer_rate": R.REPEAT_CUSTOMER_RATE_SQL,
    "review_by_category": R.REVIEW_BY_CATEGORY_SQL,
    "review_by_lateness": R.REVIEW_BY_LATENESS_SQL,
    "top_sellers": R.TOP_SELLERS_SQL,
    "seller_locations": R.SELLER_LOCATIONS_SQL,
    "worst_delay_sellers": R.WORST_DELAY_SELLERS_SQL,
    "headline_kpis": R.HEADLINE_KPIS_SQL,
    "revenue_yoy": R.REVENUE_YOY_SQL,
}

REFRESH_DASHBOARD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({over_clean_tables(sql)})"
    for name, sql in _REPORT_SQL.items()
)

"""A first look at a new export: what every column of the raw tables holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from marketlens.sources.schemas import SOURCE_SCHEMAS
from marketlens.sources.tables import Tables


def _as_text(value: Column, kind: DataType) -> Column:
    """Strings as they are, decimals with all their places, the rest in plain notation."""
    if isinstance(kind, DecimalType):
        return F.call_function("format_number", value, F.lit(f"0.{'0' * kind.scale}"))
    return value if isinstance(kind, StringType) else value.cast("string")


def profile_column(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row on ``column``: nulls, distinct values, range and the most frequent value (the lowest of several)."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    kind = df.schema[column].dataType
    found = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"),
    )
    return found.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        "row_count",
        "null_count",
        "distinct_count",
        _text_or_null("least", kind).alias("min_value"),
        _text_or_null("most", kind).alias("max_value"),
        _text_or_null("top.value", kind).alias("top_value"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"),
    )


def _text_or_null(name: str, kind: DataType) -> Column:
    return F.when(F.col(name).isNotNull(), _as_text(F.col(name), kind))


def profile_raw_tables(t: Tables) -> DataFrame:
    """A row for every column of the nine sources.

    Each column is read alone and its equal values are counted together before they move, so a
    value that most rows share costs one row per task.
    """
    rows = [profile_column(getattr(t, name), name, column) for name, schema in SOURCE_SCHEMAS.items() for column in schema.fieldNames()]
    return reduce(DataFrame.unionByName, rows)


def _profile_sql(table: str, column: str) -> str:
    least, most, top = (f"CAST({x} AS VARCHAR)" for x in ("min(v)", "max(v)", "arg_min(v, (-n, v)) FILTER (WHERE v IS NOT NULL)"))
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, "
        f"CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_count, count(v) AS distinct_count, {least} AS min_value, "
        f"{most} AS max_value, {top} AS top_value, CAST(coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS BIGINT) AS top_count "
        f"FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY v)"
    )


PROFILE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    _profile_sql(table, column) for table, schema in SOURCE_SCHEMAS.items() for column in schema.fieldNames()
)

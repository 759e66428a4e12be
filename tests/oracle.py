"""Run reference SQL in DuckDB over the same Parquet sources and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from marketlens.sources.schemas import SOURCE_SCHEMAS

# DuckDB type names for the Spark types the jobs return.
_SPARK_TO_DUCK = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duck_connection(data_dir)
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_types(df: DataFrame) -> list[str]:
    out = []
    for f in df.schema.fields:
        s = f.dataType.simpleString()
        out.append(s.upper() if s.startswith("decimal") else _SPARK_TO_DUCK.get(s, s))
    return out


def compare(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert equal column names, types and row multisets."""
    cols, types, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    assert spark_types(df) == types, (spark_types(df), types)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ; spark only: {extra}; duckdb only: {missing}")

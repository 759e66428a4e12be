"""Reading the marketplace sources as typed DataFrames.

A source lives at ``{data_dir}/{name}.parquet`` (a file or a folder of part files). The reader
checks the stored schema against the declaration before any job runs on it: a missing, extra
or mistyped column raises :class:`SchemaMismatch`. Reading is lazy, so a job that needs three
columns of a table only scans those three (Parquet column pruning) and its filters reach the
scan (predicate pushdown).
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source does not carry exactly its declared columns and types."""


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def schema_problems(actual: StructType, declared: StructType) -> list[str]:
    """Differences between a stored schema and its declaration, by column name."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = [f"missing column {c}" for c in want if c not in have]
    problems += [f"extra column {c}" for c in have if c not in want]
    problems += [
        f"column {c} is {have[c].simpleString()}, declared {want[c].simpleString()}"
        for c in want
        if c in have and have[c] != want[c]
    ]
    return problems


def check_schema(df: DataFrame, name: str, declared: StructType | None = None) -> DataFrame:
    """Return ``df`` with its columns in declared order, or raise on any schema difference."""
    declared = declared or SOURCE_SCHEMAS[name]
    problems = schema_problems(df.schema, declared)
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one declared source from Parquet and check it against its declaration."""
    return check_schema(spark.read.parquet(source_path(data_dir, name)), name)


@dataclass(frozen=True)
class Tables:
    """The nine marketplace sources as DataFrames (``orders`` is the order_headers source)."""

    customers: DataFrame
    sellers: DataFrame
    product_category_name_translation: DataFrame
    products: DataFrame
    geolocation: DataFrame
    order_headers: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame

    @property
    def orders(self) -> DataFrame:
        return self.order_headers

    @property
    def translation(self) -> DataFrame:
        return self.product_category_name_translation

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **changes: DataFrame) -> "Tables":
        return Tables(**{**self.as_dict(), **changes})


class StoredTables(Tables):
    """The sources of a folder, each opened and checked when it is first used."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        object.__setattr__(self, "_place", (spark, data_dir))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        object.__setattr__(self, name, read_source(*self._place, name))
        return self.__dict__[name]


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The nine sources of ``data_dir``; a job needs only those that it uses to exist."""
    return StoredTables(spark, data_dir)


def tables_from_dict(frames: dict[str, DataFrame]) -> Tables:
    """Build a :class:`Tables` bundle from DataFrames keyed by source name, checking schemas."""
    return Tables(**{name: check_schema(frames[name], name) for name in SOURCE_SCHEMAS})

"""Distinct child rows, shared by the views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact repeats of rows keyed by ``keys``.

    The sources promise that rows equal on ``keys`` are exact copies, so removing repeated
    whole rows removes repeated keys. Whole-row distinct plans as a hash aggregate with a
    partial de-duplication in every map task: a group of copies collapses before it moves,
    and one order with very many lines is spread over tasks by its other columns rather
    than sent to one task.
    """
    return df.select(*keys, *[c for c in df.columns if c not in keys]).distinct().select(*df.columns)

"""Texts as flat byte arrays, so that numpy hashes the words of many documents at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLANKS = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (splitmix finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column back to back as bytes, and where each begins; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def sliced(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` text bytes; a longer text stands alone.

    Batches whose column holds numbers stay as they are.
    """
    for batch in batches:
        if pa.types.is_integer(batch.column(column).type):
            yield batch
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words of a batch in reading order: hash, row of the document, first and last byte."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def counts(self, rows: int) -> np.ndarray:
        return np.bincount(self.row, minlength=rows)


def split_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False, blank: np.ndarray | None = None, prefix: int | None = None) -> Words:
    """Words between blanks, hashed from their bytes.

    ``lower`` folds A-Z before hashing; ``blank`` replaces the blank bytes by another mask;
    ``prefix`` hashes only that many leading bytes of each word.
    """
    if blank is None:
        table = np.zeros(256, bool)
        table[list(BLANKS)] = True
        blank = table[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    inside = ~blank
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= blank[:-1] | first[1:-1]
    ends[:-1] &= blank[1:] | first[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(start):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, none)
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        codes[65:91] = codes[97:123]
    gaps = np.diff(start, append=len(data))
    place = np.arange(start[0], len(data)) - np.repeat(start, gaps)
    value = codes[data[start[0] :]]
    value *= powers(0x9E3779B97F4A7C13, int(gaps.max()))[place]
    value[blank[start[0] :] if prefix is None else blank[start[0] :] | (place >= prefix)] = 0
    row = np.searchsorted(bounds, start, "right") - 1
    return Words(mix(np.add.reduceat(value, start - start[0])), row, start, end)


def windows(values: np.ndarray, row: np.ndarray, size: int, base: int = 0x9E3779B97F4A7C13) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` values within one row, and where each run starts."""
    if len(values) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    at = np.flatnonzero(row[size - 1 :] == row[: len(row) - size + 1])
    return mix((sums[at + size] - sums[at]) * powers(pow(base, -1, 1 << 64), len(values))[at]), at


def spans(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = 0x9E3779B97F4A7C13) -> np.ndarray:
    """Hash of each stretch of values from ``start`` up to ``end``, whatever its length."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[start] + (end - start).astype(np.uint64))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(df: DataFrame, function: Callable, added: list[T.StructField], text: str, drop: tuple[str, ...] = (), size: int = SLICE_BYTES) -> DataFrame:
    """``df`` with columns that ``function(batch)`` computes, as a dict of arrays, from slices of its rows.

    A column of ``df`` with the name of a result column, in any letter case, gives way to it.
    """
    taken = {f.name.lower() for f in added} | {x.lower() for x in drop}
    kept = [f.name for f in df.schema if f.name.lower() not in taken]
    schema = T.StructType([f for f in df.schema if f.name in kept] + added)
    names = [f.name for f in added]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text, size):
            new = function(batch)
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in kept] + [pa.array(new[k]) for k in names], names=kept + names)

    return df.mapInArrow(apply, schema)

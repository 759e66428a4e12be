"""Saturating counters over a whole table, merged from one partial array per partition.

Keys are hashed to slots. Every occurrence raises its slots, so a key that occurs twice or
more always has all its slots at two or more; other keys may share them by chance. The array
has a fixed size whatever the table holds: more data makes the estimate looser, never wrong.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.arrays import sliced

SEGMENT = 1 << 20
CEILING = 100


def raise_slots(counters: np.ndarray, slots: np.ndarray, counts: np.ndarray) -> None:
    """Add ``counts`` to the slots, which may repeat, up to the ceiling."""
    if len(slots):
        order = np.argsort(slots, kind="stable")
        slots = slots[order]
        first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
        total = np.add.reduceat(counts[order], first) + counters[slots[first]]
        counters[slots[first]] = np.minimum(total, CEILING)


def merged_array(docs: DataFrame, text: str, size: int, kind: type, count: Callable[[pa.RecordBatch, np.ndarray], None], add: Callable, finish: Callable) -> np.ndarray:
    """An array of ``size`` numbers that ``count`` fills in each partition and ``add`` merges in place.

    Partial arrays travel compressed and in segments, so no task merges more than its segments.
    ``finish`` turns a merged segment into what the driver receives.
    """
    width = np.dtype(kind).itemsize

    def row(segment: int, part: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "part": pa.array([part], pa.binary())})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, kind)
        for batch in sliced(batches, text):
            count(batch, counters)
        for at in range(0, size, SEGMENT):
            part = counters[at : at + SEGMENT]
            if part.any():
                yield row(at // SEGMENT, pa.compress(part.tobytes(), codec="zstd", asbytes=True))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                length = min(SEGMENT, size - segment * SEGMENT)
                total = sums.setdefault(segment, np.zeros(length, kind))
                add(total, np.frombuffer(pa.decompress(part.as_buffer(), length * width, codec="zstd"), kind))
        for segment, total in sums.items():
            yield row(segment, finish(total).tobytes())

    schema = "segment int, part binary"
    empty = finish(np.zeros(SEGMENT, kind))
    step = len(empty)
    whole = np.resize(empty, size // SEGMENT * step + len(finish(np.zeros(size % SEGMENT, kind))))
    for found in docs.select(text).mapInArrow(partial, schema).repartition("segment").mapInArrow(merge, schema).collect():
        part = np.frombuffer(found.part, empty.dtype)
        whole[found.segment * step : found.segment * step + len(part)] = part
    return whole


def repeated_slots(docs: DataFrame, text: str, size: int, count: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """One bit per slot, set where ``count`` has raised the slot at least twice over all rows."""

    def add(total: np.ndarray, part: np.ndarray) -> None:
        total += part
        np.minimum(total, CEILING, out=total)

    return merged_array(docs, text, size, np.uint8, count, add, lambda total: np.packbits(total >= 2))


def packed_bits(bits: np.ndarray) -> bytes:
    """``bits`` as they travel: every executor stores what it is sent on its disk, where long empty stretches need no room."""
    return pa.compress(bits.tobytes(), codec="zstd", asbytes=True)


def unpacked_bits(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` bits that ``packed_bits`` packed."""
    return np.frombuffer(pa.decompress(packed, -(-size // 8), codec="zstd"), np.uint8)


def is_set(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1

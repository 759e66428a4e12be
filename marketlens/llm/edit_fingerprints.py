"""Fingerprints whose digits mostly agree when texts differ by few edits.

A random walk reads a text: at each step it notes the character under it and stays or moves
on, as a coin shared by all texts decides for that step and character. After an edit, two
walks soon fall into step again, so edit distance becomes Hamming distance. A fingerprint
keeps a shared random sample of the steps. Bands of it find likely copies, and comparing
whole fingerprints confirms them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.arrays import map_rows, mix
from marketlens.llm.components import connected_components
from marketlens.session import shared_dir

CODES = 64
SAMPLES = 512
ROOM = 4 * SAMPLES
DIGITS = np.frombuffer(b"0123456789abcdef" * (CODES // 16) + b"-", np.uint8)


def _depth(steps: np.ndarray) -> np.ndarray:
    """How many halvings of the sample each step survives: step j is kept at level s if its depth is s or more."""
    random = mix(steps.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D)) | np.uint64(1 << 62)
    return np.round(np.log2((random & (~random + np.uint64(1))).astype(float))).astype(np.int64)


@lru_cache(maxsize=64)
def _sample_depths(level: int) -> np.ndarray:
    """Depths of the first sampled steps of a level."""
    found, start = [], 0
    while sum(map(len, found)) < ROOM:
        depth = _depth(np.arange(start, start + (1 << 20)))
        found.append(depth[depth >= level])
        start += 1 << 20
    return np.concatenate(found)[:ROOM]


def _walk(codes: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Fingerprints of the texts that end before each of ``bounds[1:]`` with one end mark (code CODES)."""
    length = np.diff(bounds) - 1
    order = np.argsort(-length, kind="stable")
    length, at = length[order], bounds[:-1][order].copy()
    last = (2 * length + 8 * np.sqrt(length) + 16).astype(np.int64)
    level = np.maximum(0, np.ceil(np.log2((2 * length + 1) / SAMPLES))).astype(np.int64)
    kept, used = np.full((len(length), ROOM), ord("-"), np.uint8), np.zeros(len(length), np.int64)
    # Texts come longest first: those still walking are a head, those that sample a step a tail.
    first = np.searchsorted(-level, -np.arange(level.max(initial=0) + 1))
    for start in range(0, int(last.max(initial=0)), 4096):
        steps = np.arange(start, min(start + 4096, int(last[0])))
        coins = np.zeros((len(steps), CODES + 1), np.uint8)
        coins[:, :CODES] = mix(steps)[:, None] >> np.arange(CODES, dtype=np.uint64) & np.uint64(1)
        walking = np.searchsorted(-last, -steps, "left")
        sampling = first[np.minimum(_depth(steps), len(first) - 1)]
        for coin, head, tail in zip(coins, walking.tolist(), sampling.tolist()):
            now = codes[at[:head]]
            if tail < head:
                kept[np.arange(tail, head), used[tail:head]] = DIGITS[now[tail:]]
                used[tail:head] += 1
            at[:head] += coin[now]
    texts = [""] * len(length)
    for i, s, n, row in zip(order.tolist(), level.tolist(), used.tolist(), kept):
        texts[i] = f"{s:02d}{row[:n].tobytes().decode()}"
    return texts


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each whole text: its sampling level, then a digit for each sampled step ('-' past the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    points = np.frombuffer("\0".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32)
    bounds = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy().astype(np.int64) + 1))
    codes = np.empty(len(points), np.uint8)
    for a in range(0, len(points), 1 << 20):
        codes[a : a + (1 << 20)] = mix(points[a : a + (1 << 20)]) & np.uint64(CODES - 1)
    codes[bounds[1:] - 1] = CODES
    return _walk(codes, bounds)


def likeness(a: str, b: str) -> float:
    """Share of common sampled steps on which two fingerprints agree, from 0 to 1."""
    if a == b:
        return 1.0
    level = max(int(a[:2]), int(b[:2]))
    digits = []
    for x in (a, b):
        own = np.frombuffer(x[2:].encode(), np.uint8)
        digits.append(own[_sample_depths(int(x[:2]))[: len(own)] >= level])
    size = max(map(len, digits))
    x, y = (np.append(d, np.full(size - len(d), ord("-"), np.uint8)) for d in digits)
    told = (x != ord("-")) | (y != ord("-"))
    return float((x == y)[told].mean()) if told.any() else 1.0


def add_fingerprints(docs: DataFrame, columns: dict[str, str], size: int = 16 << 20) -> DataFrame:
    """``docs`` with a fingerprint column for each text column: ``columns`` maps text names to new names.

    Equal texts have equal fingerprints; a null text has that of an empty one. Input columns
    with the new names give way.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        found = fingerprints(pa.concat_arrays([batch.column(text).cast(pa.large_string()) for text in columns]))
        return {name: found[k * len(batch) : (k + 1) * len(batch)] for k, name in enumerate(columns.values())}

    return map_rows(docs, compute, [T.StructField(name, T.StringType()) for name in columns.values()], next(iter(columns)), size=size)


def add_likeness(docs: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """``docs`` with the likeness of two fingerprint columns for each new name; of a null fingerprint it is 0."""

    def compare(batch: pa.RecordBatch) -> dict:
        pairs = {name: zip(batch.column(a).to_pylist(), batch.column(b).to_pylist()) for name, (a, b) in columns.items()}
        return {name: np.array([likeness(x, y) if x and y else 0.0 for x, y in found], float) for name, found in pairs.items()}

    return map_rows(docs, compare, [T.StructField(name, T.DoubleType()) for name in columns], next(iter(columns.values()))[0])


def edit_copies(prints: DataFrame, id: str = "doc_id", fingerprint: str = "fingerprint", least: float = 0.8, band: int = 8) -> DataFrame:
    """``id`` and ``component``, the smallest id of its group, for each text linked to another.

    Texts that agree in all digits of a band are linked from a likeness of ``least``. Equal
    fingerprints count as one. Each first meets the smallest id of its bands, then, if still
    apart from it, the bands' other texts. Rows without an id or fingerprint and texts too
    short for a band are linked with nothing.
    """
    shared_dir(prints.sparkSession)
    kind = prints.schema[id].dataType.simpleString()
    rows = prints.where(F.col(id).isNotNull() & F.col(fingerprint).isNotNull()).select(F.col(id).alias("_id"), F.col(fingerprint).alias("_print"))
    distinct = rows.groupBy("_print").agg(F.min("_id").alias("_id")).select("_id", "_print").checkpoint()
    masks = [f"_mask{k}" for k in range(4)]

    def bands(batches):
        """Each band of a text, how many digits the text has, and one bit for each of the first."""
        for batch in batches:
            for one, text in zip(batch.column("_id"), batch.column("_print").to_pylist()):
                own, level = np.frombuffer(text[2:].encode(), np.uint8), int(text[:2])
                # Texts of nearly the same length may differ by one level, so each offers its next one too.
                for s in (level, level + 1):
                    digits = own[_sample_depths(level)[: len(own)] >= s]
                    keys = [f"{s}:{k}:".encode() + digits[k : k + band].tobytes() for k in range(0, len(digits) - band + 1, band)]
                    keys = [k for k in keys if b"-" not in k]
                    if keys:
                        bits = np.full(64 * len(masks), ord("-") & 1, np.uint8)
                        bits[: len(digits)] = digits[: len(bits)] & 1
                        numbers = [len(own), *np.packbits(bits).view(np.int64).tolist()]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([one.as_py()] * len(keys), batch.column("_id").type), pa.array(keys, pa.binary()), *(pa.array([n] * len(keys), pa.int64()) for n in numbers)],
                            names=["_id", "_key", "_n", *masks])

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.distinct().join(distinct.toDF("a", "_p"), "a").join(distinct.toDF("b", "_q"), "b")
        return add_likeness(both, {"_likeness": ("_p", "_q")}).where(F.col("_likeness") >= least).select("a", "b").checkpoint()

    keys = distinct.mapInArrow(bands, f"_id {kind}, _key binary, _n long, " + ", ".join(f"{m} long" for m in masks)).checkpoint()
    centers = keys.groupBy("_key").agg(F.min("_id").alias("_center"), F.count("*").alias("_size")).where("_size > 1").drop("_size")
    members = keys.join(centers, "_key")
    links = linked(members.where("_center != _id").select(F.col("_center").alias("a"), F.col("_id").alias("b")))
    groups = connected_components(links).toDF("_id", "_group").checkpoint()

    # Unlike bits show unlike digits, so pairs with too many of them never leave the join.
    placed = members.join(groups, "_id", "left").withColumn("_group", F.coalesce("_group", "_id"))
    apart = placed.join(groups.toDF("_center", "_main"), "_center", "left").where(F.col("_group") != F.coalesce("_main", "_center"))
    others = placed.select("_key", *(F.col(x).alias(f"b{x}") for x in ("_id", "_group", "_n", *masks)))
    unlike = sum((F.bit_count(F.col(m).bitwiseXOR(F.col(f"b{m}"))) for m in masks), F.lit(0))
    crossing = apart.join(others, "_key").where((F.col("_group") != F.col("b_group")) & (unlike <= (1 - least) * F.greatest("_n", "b_n") + 1e-6))
    more = linked(crossing.select(F.least("_id", "b_id").alias("a"), F.greatest("_id", "b_id").alias("b")))

    long_enough = distinct.join(keys.select("_id").distinct(), "_id", "left_semi").toDF("a", "_print")
    copies = rows.join(long_enough, "_print").where("a != _id").select("a", F.col("_id").alias("b"))
    return connected_components(links.union(more).union(copies)).withColumnRenamed("id", id)

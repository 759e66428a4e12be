"""Drop lines that many documents share, such as menus, notices and license headers.

Two Bloom filters find the suspects: one holds lines seen once, the other lines seen again.
Only lines in the second filter are shuffled, to count their documents exactly.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.arrays import BLANKS, map_rows, sliced, unused_name
from marketlens.llm.sketches import is_set, raise_slots, repeated_slots
from marketlens.session import shared_dir

FILTER_SLOTS = 1 << 26
HASHES = 4


def _lines(column: pa.Array) -> list[list[bytes]]:
    return [(x or b"").split(b"\n") for x in column.cast(pa.binary()).to_pylist()]


def _digest(line: bytes, min_chars: int) -> bytes | None:
    """The line's key, stripped of blanks and in lower case, as 16 bytes; None if it is too short."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _slots(digests: list[bytes], size: int) -> np.ndarray:
    """HASHES filter positions for each digest."""
    return (np.frombuffer(b"".join(digests), np.uint32).reshape(-1, HASHES) % size).astype(np.int64)


def drop_common_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_docs: int = 2, keep_first: bool = True, min_chars: int = 1, filter_slots: int = FILTER_SLOTS) -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents.

    Lines are equal if they agree without outer blanks and with A-Z in lower case. With
    ``keep_first`` the first such line of the smallest id stays. Lines of fewer than
    ``min_chars`` code points always stay. ``text`` is replaced, ``n_lines`` (before) and
    ``n_dropped`` are added; input columns with these names give way. A null text counts as
    one empty line and becomes an empty text. Rows repeating an id must repeat its text;
    rows without an id count towards ``min_docs`` but keep all lines. Needs ``min_docs`` >= 2.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    spark = docs.sparkSession

    def count(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        seen = Counter(d for lines in _lines(batch.column(0)) for d in {_digest(x, min_chars) for x in lines} if d)
        if seen:
            slots = _slots(list(seen), filter_slots)
            raise_slots(counters, slots.ravel(), np.repeat(np.fromiter(seen.values(), np.int64), HASHES))

    # 1 or more: in the filter of lines seen once; 2 or more: in that of lines seen again.
    again = spark.sparkContext.broadcast(repeated_slots(docs, text, filter_slots, count))

    def suspects(batches):
        for batch in sliced(batches, "_text"):
            rows, keys, places, fresh = [], [], [], []
            for row, lines in enumerate(_lines(batch.column("_text"))):
                own = set()
                for place, line in enumerate(lines):
                    if d := _digest(line, min_chars):
                        rows.append(row)
                        keys.append(d)
                        places.append(place)
                        fresh.append(d not in own)
                        own.add(d)
            if keys:
                found = np.flatnonzero(is_set(again.value, _slots(keys, filter_slots)).all(axis=1))
                halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)[found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("_id").take(pa.array(np.array(rows)[found])), pa.array(np.array(places, np.int32)[found]), pa.array(np.array(fresh, np.int32)[found])],
                    names=["_k1", "_k2", "_id", "_place", "_fresh"])

    key = docs.schema[id].dataType.simpleString()
    lines = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).mapInArrow(suspects, f"_k1 long, _k2 long, _id {key}, _place int, _fresh int")
    common = lines.groupBy("_k1", "_k2").agg(F.sum("_fresh").alias("_docs"), F.min(F.struct("_id", "_place")).alias("_first")).where(F.col("_docs") >= min_docs)
    # Written out, the keys join as a plain table, and Spark can split a line that a third of the documents have.
    shared_dir(spark)
    common = common.checkpoint()
    dropped = lines.join(common, ["_k1", "_k2"])
    if keep_first:
        dropped = dropped.where(F.struct("_id", "_place") != F.col("_first"))
    dropped = dropped.groupBy("_id").agg(F.collect_set("_place").alias(places := unused_name(docs, "_places")))

    def clean(batch: pa.RecordBatch) -> dict:
        kept, n_lines, n_dropped = [], [], []
        for lines, own in zip(_lines(batch.column(text)), batch.column(places).to_pylist()):
            gone = set(own or ())
            kept.append(b"\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else b"\n".join(lines))
            n_lines.append(len(lines))
            n_dropped.append(len(gone))
        return {text: pa.array(kept, pa.binary()).cast(pa.string()), "n_lines": np.array(n_lines, np.int64), "n_dropped": np.array(n_dropped, np.int64)}

    joined = docs.join(dropped, docs[id] == dropped["_id"], "left").drop(dropped["_id"])
    added = [T.StructField(text, T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    return map_rows(joined, clean, added, text, drop=(places,))


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because ten or more documents have them, and a digest of the rest."""
    cleaned = drop_common_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), min_docs=10, keep_first=False)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

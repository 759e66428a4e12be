"""Remove passages that an earlier document already has, judged by windows of words.

A count-min sketch, merged from all partitions, overestimates how often windows occur. Only
windows that it holds repeated are shuffled and grouped exactly, so none is lost.

Neighbouring windows with one mark form a run. Where all documents with a mark have the same run,
as within a copied passage, the run travels as one row. Only the runs at a passage's ends, which
differ between documents, are split into their windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.arrays import Words, map_rows, mix, sliced, spans, split_words, unused_name, utf8, windows
from marketlens.llm.sketches import is_set, raise_slots, repeated_slots
from marketlens.session import new_run_id, work_path

SKETCH_ROWS = 3
SKETCH_WIDTH = 1 << 25


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Least of each ``size`` neighbours, by doubling."""
    out, span = values, 1
    while span < size:
        step = min(span, size - span)
        out = np.minimum(out[:-step], out[step:])
        span += step
    return out


def marks(words: Words, size: int, part: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words start, and a mark for each: its least window of ``part`` words, by default half of them.

    Equal windows have equal marks, and neighbours mostly share theirs, so the sketch needs
    one count for each mark of a document instead of one for each window.
    """
    half = part or max(1, size // 2)
    hashes, at = windows(words.hash, words.row, half)
    if len(words.hash) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    every = np.full(len(words.hash) - half + 1, np.iinfo(np.uint64).max, np.uint64)
    every[at] = hashes
    starts = np.flatnonzero(words.row[size - 1 :] == words.row[: len(words.row) - size + 1])
    return starts, sliding_min(every, size - half + 1)[starts]


def _slots(mark: np.ndarray, width: int) -> np.ndarray:
    """One position in each row of the sketch."""
    return np.stack([(mix(mark + np.uint64(r + 1)) % np.uint64(width)).astype(np.int64) + r * width for r in range(SKETCH_ROWS)])


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 50, sketch_width: int = SKETCH_WIDTH) -> DataFrame:
    """``docs`` without words covered by a window of ``size`` words that starts in a document of smaller id too.

    Words are what stands between blanks; windows are judged on the input. Kept words are
    joined by one space in ``text``; ``n_words`` (before) and ``n_removed`` are added, and
    input columns with these names give way. A null or blank text has no words and becomes
    empty. Documents of fewer than ``size`` words and rows without an id stay whole; rows
    repeating an id must repeat its text.
    """
    spark = docs.sparkSession

    def count(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        words = split_words(*utf8(batch.column(0)))
        starts, mark = marks(words, size)
        if len(mark):
            # Once for each document, so that one repeating itself raises no suspicion.
            row = words.row[starts]
            run = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (row[1:] != row[:-1])))
            run = run[np.lexsort((row[run], mark[run]))]
            run = run[np.append(True, (mark[run][1:] != mark[run][:-1]) | (row[run][1:] != row[run][:-1]))]
            for slots in _slots(mark[run], sketch_width):
                raise_slots(counters, slots, np.ones(len(slots), np.int64))

    estimate = spark.sparkContext.broadcast(repeated_slots(docs, text, SKETCH_ROWS * sketch_width, count))

    key = docs.schema[id].dataType.simpleString()
    texts = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("_id"), F.col(text).alias("_text"))

    def runs(batch: pa.RecordBatch) -> tuple:
        """Suspicious runs of windows with one mark: the words, and each run's mark, first word and number of windows."""
        words = split_words(*utf8(batch.column("_text")))
        starts, mark = marks(words, size)
        row = words.row[starts]
        first = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (row[1:] != row[:-1]))[: len(mark)])
        length = np.diff(first, append=len(mark))
        found = is_set(estimate.value, _slots(mark[first], sketch_width)).all(axis=0)
        return words, mark[first][found], starts[first][found], length[found]

    def whole_runs(batches):
        for batch in sliced(batches, "_text"):
            words, mark, at, length = runs(batch)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (mark, spans(words.hash, at, at + length + size - 1))], names=["_mark", "_run"])

    def flag(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        slots = _slots(batch.column(0).to_numpy().view(np.uint64), sketch_width)[0]
        raise_slots(counters, slots, np.full(len(slots), 2))

    grouped = texts.mapInArrow(whole_runs, "_mark long, _run long").groupBy("_mark").agg(F.min("_run").alias("_least"), F.max("_run").alias("_most"))
    mixed = spark.sparkContext.broadcast(repeated_slots(grouped.where("_least != _most").select("_mark"), "_mark", sketch_width, flag))

    def suspects(batches):
        for batch in sliced(batches, "_text"):
            words, mark, at, length = runs(batch)
            # All documents split the runs of a mark, or none does. A single window is a run of one.
            split = is_set(mixed.value, _slots(mark, sketch_width)[0])
            parts = np.where(split, length, 1)
            place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            at, length = np.repeat(at, parts) + place, np.repeat(np.where(split, 1, length), parts)
            end = at + length + size - 1
            check = spans(words.hash, at, end, base=0xD1342543DE82EF93) >> np.uint64(32)
            row = words.row[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(spans(words.hash, at, end).view(np.int64)), pa.array(check.astype(np.uint32).view(np.int32)), batch.column("_id").take(pa.array(row)),
                 pa.array((at - np.searchsorted(words.row, row)).astype(np.int32)), pa.array(length.astype(np.int32))],
                names=["_h", "_c", "_id", "_at", "_windows"])

    found = texts.mapInArrow(suspects, f"_h long, _c int, _id {key}, _at int, _windows int")
    # Written out, the owners join as a plain table, and Spark can split a passage that many documents have.
    written = work_path(spark, "passage-owners", new_run_id())
    owners = found.groupBy("_h", "_c").agg(F.min("_id").alias("_owner"), F.max("_id").alias("_last")).where("_owner < _last").drop("_last")
    owners.write.parquet(written)
    owners = spark.read.parquet(written)
    starts = unused_name(docs, "_starts")
    covers = found.join(owners, ["_h", "_c"]).where("_id > _owner").groupBy("_id").agg(F.collect_list(F.struct("_at", "_windows")).alias(starts))

    def clean(batch: pa.RecordBatch) -> dict:
        kept, n_words, n_removed = [], [], []
        for value, covered in zip(batch.column(text).cast(pa.binary()).to_pylist(), batch.column(starts)):
            words = (value or b"").split()
            n_words.append(len(words))
            if covered.is_valid:
                at, count = (covered.values.field(k).to_numpy() for k in range(2))
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + count + size - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        return {text: pa.array(kept, pa.binary()).cast(pa.string()), "n_words": np.array(n_words, np.int64), "n_removed": np.array(n_removed, np.int64)}

    joined = docs.join(covers, docs[id] == covers["_id"], "left").drop(covers["_id"])
    added = [T.StructField(text, T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    return map_rows(joined, clean, added, text, drop=(starts,))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those removed because a smaller doc_id has their passage, and a digest of the rest."""
    cleaned = drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

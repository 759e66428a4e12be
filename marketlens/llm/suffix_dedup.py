"""Remove byte strings that an earlier document already has, found in suffix order.

A filter of all documents leaves only snippets that may repeat. Snippets sharing a mark meet in
one partition, which sorts the suffixes that begin a whole window by their first bytes. Suffixes
that agree in them form an interval: the places of one repeated string. Equal windows have equal
marks, so a partition is sorted in blocks of whole marks, and a mark with very many different
snippets in several passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.arrays import SLICE_BYTES, Words, map_rows, mix, sliced, spans, unused_name, utf8
from marketlens.llm.sketches import is_set, packed_bits, unpacked_bits
from marketlens.llm.substring_dedup import marks
from marketlens.session import shared_dir

SEGMENT = 1 << 23
FILTER_SLOTS = 1 << 28
FILTER_ROWS = 2
STRETCH_BYTES = 20 << 20
MARK_SHARE = 0.36  # shorter marks make fewer snippets, but let more in that do not repeat
BLOCK_BYTES = 4 << 20
PASS_WINDOWS = 1 << 22
BUCKETS = 1024


def byte_marks(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, where each text begins, where windows of ``size`` bytes start, and their marks."""
    data, bounds = utf8(texts)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts, mark = marks(Words(mix(np.arange(256) + 1)[data], row, row, row), size, max(1, int(size * MARK_SHARE)))
    return data, bounds, starts, mark


def mark_runs(starts: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Where neighbouring windows of one text begin to share another mark."""
    return np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (np.diff(starts) > 1))[: len(starts)])


def _slots(mark: np.ndarray, r: int) -> np.ndarray:
    return (mix(mark + np.uint64(r + 1)) % np.uint64(FILTER_SLOTS)).astype(np.int64) + r * FILTER_SLOTS


def repeated_marks(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """One bit per filter slot, set where at least two documents have a mark; of fixed size."""

    def partial(batches):
        found = []
        for batch in sliced(batches, text, 1 << 20):
            _, bounds, starts, mark = byte_marks(batch.column(0), size)
            new = mark_runs(starts, mark)
            mark = mark[new]
            _, own = np.unique(mark ^ mix(np.searchsorted(bounds, starts[new], "right") - 1), return_index=True)
            found += [_slots(mark[own], r).astype(np.uint32) for r in range(FILTER_ROWS)]
        slots, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint32), np.empty(0, int))
        edges = np.searchsorted(slots, np.arange(0, FILTER_ROWS * FILTER_SLOTS + 1, SEGMENT))
        for segment, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                # Gaps between slots, doubled, plus one where the slot repeats: small numbers that pack well, the mostly empty high bytes apart.
                packed = np.diff(slots[a:b].astype(np.int64) - segment * SEGMENT, prepend=0) * 2 + (n[a:b] > 1)
                part = pa.compress(packed.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([b - a], pa.int64()), pa.array([part], pa.binary())], names=["segment", "n", "part"])

    def merge(batches):
        """Parts come in the order of segments, so that only one segment is counted at a time."""
        rows = ((segment, n, part) for batch in batches for segment, n, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)))
        for segment, parts in groupby(rows, lambda row: row[0]):
            total = np.zeros(SEGMENT, np.uint8)
            for _, n, part in parts:
                packed = np.frombuffer(pa.decompress(part.as_buffer(), n * 4, codec="zstd"), np.uint8).reshape(4, n).T.copy().view(np.uint32).ravel()
                at = np.cumsum(packed >> 1, dtype=np.int64)
                total[at] = np.minimum(2, total[at] + 1 + (packed & 1))
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(total > 1).tobytes()], pa.binary())], names=["segment", "bits"])

    bits = np.zeros(FILTER_ROWS * FILTER_SLOTS // 8, np.uint8)
    parts = docs.select(text).mapInArrow(partial, "segment int, n long, part binary").repartition("segment").sortWithinPartitions("segment")
    for found in parts.mapInArrow(merge, "segment int, bits binary").collect():
        bits[found.segment * SEGMENT // 8 : (found.segment + 1) * SEGMENT // 8] = np.frombuffer(found.bits, np.uint8)
    return bits


def packed_snippets(found: pa.Table) -> Iterator[pa.RecordBatch]:
    """Snippets as they travel: those of one bucket of marks together, because short texts hardly compress one by one."""
    bucket = found.column("_mark").to_numpy() % BUCKETS
    order = np.argsort(bucket, kind="stable")
    found, edges = found.combine_chunks(), np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
    for i in np.flatnonzero(np.diff(edges)):
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, found.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(found.take(pa.array(order[edges[i] : edges[i + 1]])))
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([out.getvalue().to_pybytes()], pa.binary())], names=["_bucket", "_snippets"])


def unpacked_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """What ``packed_snippets`` packed, one whole bucket at a time; the rows come in the order of buckets."""
    rows = ((bucket, packed) for batch in batches for bucket, packed in zip(batch.column("_bucket").to_pylist(), batch.column("_snippets")))
    for _, parts in groupby(rows, lambda row: row[0]):
        yield pa.Table.from_batches([found for _, packed in parts for found in pa.ipc.open_stream(packed.as_buffer())])


def shared_snippets(found: pa.Table) -> pa.RecordBatch:
    """Equal snippets as one, with the first id, for marks that several documents have, in the order of marks."""
    found = found.group_by(["_mark", "_piece"]).aggregate([("_first", "min"), ("_last", "max")])
    found = found.sort_by("_mark").combine_chunks().to_batches()[0]
    mark = found.column("_mark").to_numpy()
    new = np.flatnonzero(np.append(True, mark[1:] != mark[:-1]))
    ids = pa.concat_arrays([found.column("_first_min"), found.column("_last_max")]).dictionary_encode().indices.to_numpy().reshape(2, -1)
    several = np.minimum.reduceat(ids.min(axis=0), new) < np.maximum.reduceat(ids.max(axis=0), new)
    found = found.filter(pa.array(np.repeat(several, np.diff(new, append=len(mark)))))
    return pa.RecordBatch.from_arrays([found.column(x) for x in ("_mark", "_piece", "_first_min")], names=["_mark", "_piece", "_first"])


def joined_bytes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column back to back, and where each begins."""
    pieces = pieces.cast(pa.large_binary())
    bounds = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    return np.frombuffer(pieces.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def snippet_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    return pa.array(spans(mix(np.arange(256) + 1)[data], start, end).view(np.int64))


def suffix_words(data: np.ndarray, size: int) -> list[tuple[int, np.ndarray, np.uint64]]:
    """For every eighth of the first ``size`` bytes of a suffix: its distance, the eight bytes at each place, and how far to shift them."""
    word = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for k in (1, 2, 4):
        word = word[:-k] << np.uint64(8 * k) | word[k:]
    return [(k, word, np.uint64(8 * max(0, k + 8 - size))) for k in range(0, size, 8)]


def interval_owners(data: np.ndarray, bounds: np.ndarray, rank: np.ndarray, size: int, most: int = PASS_WINDOWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of ``size`` bytes start in the snippets, in which snippet, and the least rank of any snippet with that window.

    About ``most`` windows are sorted at a time; equal ones always in the same pass.
    """
    count = np.maximum(np.diff(bounds) - size + 1, 0)
    snippet = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(snippet)) + np.repeat(bounds[:-1] - (np.cumsum(count) - count), count)
    words, owner = suffix_words(data, size), np.empty(len(place), np.int64)
    passes = -(-len(place) // most)
    turn = np.zeros(len(place), np.uint64)
    if passes > 1:
        for k, word, shift in words:
            turn = mix(turn + (word[place + k] >> shift))
        turn %= np.uint64(passes)
    for i in range(passes):
        own = np.flatnonzero(turn == i)
        if not len(own):
            continue
        keys = [word[place[own] + k] >> shift for k, word, shift in words]
        order = np.lexsort(keys[::-1])
        change = np.zeros(len(own), bool)
        change[0] = True
        for key in keys:
            change[1:] |= key[order[1:]] != key[order[:-1]]
        first = np.flatnonzero(change)
        least = np.minimum.reduceat(rank[snippet[own[order]]], first)
        owner[own[order]] = np.repeat(least, np.diff(first, append=len(own)))
    return place, snippet, owner


def drop_repeated_bytes(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """``docs`` without bytes covered by a ``size``-byte string that starts in a document of smaller id too.

    Returns the other columns, ``kept`` (binary: a cut may split a character), ``n_bytes``
    (before), ``n_removed`` and ``n_spans`` (removed runs); input columns with these names give
    way. Strings are judged on the input. A null text is an empty one;
    shorter texts and rows without an id stay whole; rows repeating an id must repeat its text.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = docs.schema[id].dataType
    repeated = spark.sparkContext.broadcast(packed_bits(repeated_marks(docs, text, size)))

    def snippets(batches):
        """Snippets that may repeat, with their mark, document and place."""
        again = unpacked_bits(repeated.value, FILTER_ROWS * FILTER_SLOTS)
        for batch in sliced(batches, "_text", 1 << 20):
            data, bounds, starts, mark = byte_marks(batch.column("_text"), size)
            if not len(starts):
                continue
            new = mark_runs(starts, mark)
            first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
            hit = np.logical_and.reduce([is_set(again, _slots(mark[new], r)) for r in range(FILTER_ROWS)])
            first, length, mark = first[hit], last[hit] - first[hit] + size, mark[new][hit]
            ends = np.append(0, np.cumsum(length))
            piece = data[np.arange(ends[-1]) + np.repeat(first - ends[:-1], length)]
            row = np.searchsorted(bounds, first, "right") - 1
            # Half a mark is enough for snippets to meet; that others meet them too changes nothing.
            yield pa.RecordBatch.from_arrays(
                [pa.array((mark >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.Array.from_buffers(pa.binary(), len(mark), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(piece)]), batch.column("_id").take(pa.array(row)), pa.array(first - bounds[row])],
                names=["_mark", "_piece", "_id", "_at"])

    texts = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("_id"), F.col(text).alias("_text"))

    def marked(batches):
        """Where snippets stand, with a hash instead of their bytes."""
        for batch in snippets(batches):
            data, bounds = joined_bytes(batch.column("_piece"))
            yield pa.RecordBatch.from_arrays([snippet_hashes(data, bounds[:-1], bounds[1:]), batch.column("_mark"), batch.column("_id"), batch.column("_at").cast(pa.int32())], names=["_hash", "_check", "_id", "_at"])

    def collapsed(batches):
        """Equal snippets of a stretch of documents as one, with the first and last id."""
        waiting: list[pa.RecordBatch] = []

        def merged():
            table = pa.Table.from_batches(waiting).group_by(["_mark", "_piece"]).aggregate([("_id", "min"), ("_id", "max")])
            waiting.clear()
            return packed_snippets(table.select(["_mark", "_piece", "_id_min", "_id_max"]).rename_columns(["_mark", "_piece", "_first", "_last"]))

        for batch in snippets(batches):
            waiting.append(batch)
            if sum(x.nbytes for x in waiting) > STRETCH_BYTES:
                yield from merged()
        if waiting:
            yield from merged()

    # All snippets of a mark meet once, each as often as there are stretches at most.
    own = kind.simpleString()
    met = texts.mapInArrow(collapsed, "_bucket int, _snippets binary").repartition("_bucket").sortWithinPartitions("_bucket")

    def owners(batches):
        """The smallest id that has each window, for runs of neighbouring windows that share it."""
        names = ["_hash", "_check", "_from", "_to", "_owner"]
        shared = map(shared_snippets, unpacked_snippets(batches))
        for block in whole_marks(bucket.slice(at, 10_000) for bucket in shared for at in range(0, len(bucket), 10_000)):
            data, bounds = joined_bytes(block.column("_piece"))
            block = block.append_column("_hash", snippet_hashes(data, bounds[:-1], bounds[1:]))
            # The only snippet of a mark is the only one with its windows, so its first id owns them all.
            mark = block.column("_mark").to_numpy()
            new = np.append(True, mark[1:] != mark[:-1])
            alone = new & np.append(new[1:], True)
            single, block = block.filter(pa.array(alone)), block.filter(pa.array(~alone))
            last = pc.subtract(pc.binary_length(single.column("_piece")).cast(pa.int32()), pa.scalar(size, pa.int32()))
            yield pa.RecordBatch.from_arrays([single.column("_hash"), single.column("_mark"), pa.array(np.zeros(len(single), np.int32)), last, single.column("_first")], names=names)
            if not len(block):
                continue
            ids = block.column("_first").dictionary_encode()
            sort = pc.sort_indices(ids.dictionary).to_numpy()
            data, bounds = joined_bytes(block.column("_piece"))
            place, snippet, owner = interval_owners(data, bounds, np.argsort(sort)[ids.indices.to_numpy()], size)
            new = np.flatnonzero(np.append(True, (snippet[1:] != snippet[:-1]) | (owner[1:] != owner[:-1])))
            last, which = np.append(new[1:], len(place)) - 1, snippet[new]
            yield pa.RecordBatch.from_arrays(
                [block.column("_hash").take(pa.array(which)), block.column("_mark").take(pa.array(which)), pa.array((place[new] - bounds[which]).astype(np.int32)),
                 pa.array((place[last] - bounds[which]).astype(np.int32)), ids.dictionary.take(pa.array(sort[owner[new]]))],
                names=names)

    def whole_marks(batches):
        """Rows sorted by mark in blocks of about ``BLOCK_BYTES`` that never part a mark."""
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            mark = batch.column("_mark").to_numpy()
            if held > BLOCK_BYTES and len(mark):
                before = waiting[-1].column("_mark")[-1].as_py()
                cut = int(np.argmax(mark != before)) if mark[-1] != before else len(mark)
                waiting.append(batch.slice(0, cut))
                if cut < len(mark):
                    yield pa.concat_batches(waiting)
                    waiting, held = [], 0
                batch = batch.slice(cut)
            if len(batch):
                waiting.append(batch)
                held += batch.nbytes
        if waiting:
            yield pa.concat_batches(waiting)

    owned = met.mapInArrow(owners, f"_hash long, _check int, _from int, _to int, _owner {own}")
    # The mark follows from the snippet, so it tells equal hashes apart.
    places = texts.mapInArrow(marked, f"_hash long, _check int, _id {own}, _at int").join(owned, ["_hash", "_check"]).where("_owner < _id")
    runs = unused_name(docs, "_runs")
    covers = places.groupBy("_id").agg(F.collect_list(F.struct((F.col("_at") + F.col("_from")).alias("start"), (F.col("_at") + F.col("_to")).alias("end"))).alias(runs))

    packed, length = unused_name(docs, "_packed"), unused_name(docs, "_length")

    def pack(batch: pa.RecordBatch) -> dict:
        values = [value or b"" for value in batch.column(text).cast(pa.binary()).to_pylist()]
        return {packed: pa.array([pa.compress(value, codec="zstd", asbytes=True) for value in values], pa.binary()), length: np.array([len(value) for value in values], np.int64)}

    def clean(batch: pa.RecordBatch) -> dict:
        out = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
        for value, size_, covered in zip(batch.column(packed).to_pylist(), batch.column(length).to_pylist(), batch.column(runs)):
            value = pa.decompress(value, size_, codec="zstd", asbytes=True) if size_ else b""
            removed = spans = 0
            if covered.is_valid:
                starts, ends = (covered.values.field(k).to_numpy() for k in range(2))
                edge = np.bincount(starts, minlength=size_ + 1) - np.bincount(ends + size, minlength=size_ + 1)
                gone = np.cumsum(edge[:-1]) > 0
                removed, spans = int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum())
                value = np.frombuffer(value, np.uint8)[~gone].tobytes()
            for name, x in zip(out, (value, size_, removed, spans)):
                out[name].append(x)
        return {"kept": pa.array(out.pop("kept"), pa.binary())} | {k: np.array(v, np.int64) for k, v in out.items()}

    # Whole texts meet their covered places once, and travel there compressed.
    small = map_rows(docs, pack, [T.StructField(packed, T.BinaryType()), T.StructField(length, T.LongType())], text, drop=(text,))
    joined = small.join(covers, small[id] == covers["_id"], "left").drop(covers["_id"])
    added = [T.StructField("kept", T.BinaryType())] + [T.StructField(x, T.LongType()) for x in ("n_bytes", "n_removed", "n_spans")]
    return map_rows(joined, clean, added, packed, drop=(runs, packed, length), size=SLICE_BYTES // 2)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its bytes, those removed because a smaller doc_id has them, in how many runs, and a digest of the rest."""
    cleaned = drop_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

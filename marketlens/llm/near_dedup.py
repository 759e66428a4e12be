"""Group near-duplicate documents by the overlap of their word shingles.

SuperMinHash signatures are cut into bands; documents that agree in a band are candidates.
Candidates are confirmed on their full shingle sets, and links merge into groups. Documents
with equal sets count as one throughout, so thousands of copies cost no more than one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import mix, sliced, split_words, utf8, windows
from marketlens.llm.components import connected_components
from marketlens.llm.sketches import is_set, packed_bits, raise_slots, repeated_slots, unpacked_bits
from marketlens.session import shared_dir

SIGNATURE = 128
BAND = 4
FILTER_SLOTS = 1 << 26
MASKS = [f"_mask{k}" for k in range(4)]
LACKS = [f"_lack{k}" for k in range(4)]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ordered by row and hash; a shorter text is one shingle."""
    words = split_words(*utf8(texts), lower=True)
    hashes, at = windows(words.hash, words.row, size)
    row = words.row[at]
    counts = words.counts(len(texts))
    for short in range(1, size):
        few, begin = windows(words.hash, words.row, short)
        whole = counts[words.row[begin]] == short
        hashes, row = np.append(hashes, few[whole] + np.uint64(short)), np.append(row, words.row[begin][whole])
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(row[order].astype(np.uint16) if len(texts) < 1 << 16 else row[order], kind="stable")]
    hashes, row = hashes[order], row[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[: len(row)]
    return row[new], hashes[new]


def super_minhash(row: np.ndarray, shingle: np.ndarray, rows: int, size: int = SIGNATURE) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` numbers for each set; of an empty set all are infinite.

    In step j every shingle bids j plus a random fraction for the j-th place of its own random
    permutation; each place keeps its lowest bid. A set is done once all its places hold bids
    below the next step's, so large sets need a step or two.
    """
    lowest = np.full((rows, size), np.inf)
    order = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.int32), (len(row) if size == 1 else 0, 1))
    for step in range(size):
        random = mix(shingle + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        pick = step + (random % np.uint64(size - step)).astype(np.int64)
        bid = step + (mix(random) >> np.uint64(11)) * 2.0**-53
        if step == 0:
            place = pick
        else:
            each = np.arange(len(row))
            place = order[each, pick].astype(np.int64)
            order[each, pick] = order[:, step]
        np.minimum.at(lowest.reshape(-1), row * size + place, bid)
        alive = (lowest.max(axis=1) >= step + 1)[row]
        if not alive.any():
            break
        if step == 0:
            row, shingle, pick = row[alive], shingle[alive], pick[alive]
            order = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.int32), (len(row), 1))
            order[np.arange(len(row)), pick] = 0
        elif alive.mean() < 0.7:
            row, shingle, order = row[alive], shingle[alive], order[alive]
    return lowest


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links, for each document.

    Two documents are linked if they share at least ``percent`` percent of the distinct
    ``size``-word shingles that either has; A-Z count as lower case. A shorter text is one
    shingle. Null or blank texts have none and are linked with nothing. Ids must be unique;
    rows without an id are left out.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = docs.schema[id].dataType.simpleString()
    texts = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("_id"), F.col(text).alias("_text"))

    def sketch(batches):
        for batch in sliced(batches, "_text"):
            row, shingle = shingle_sets(batch.column("_text"), size)
            n = np.bincount(row, minlength=len(batch))
            signature = super_minhash(row, shingle, len(batch)).view(np.uint64).reshape(len(batch), -1, BAND)
            keys = np.zeros(signature.shape[:2], np.uint64)
            for k in range(BAND):
                keys = mix(keys + signature[:, :, k] + np.arange(keys.shape[1], dtype=np.uint64))
            ends = np.append(0, np.cumsum(n))
            sums = [np.append(np.uint64(0), np.cumsum(mix(shingle + np.uint64(k)))) for k in (1, 2)]
            whole = [pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(n.astype(np.int64)), *whole, lists], names=["_id", "_n", "_s1", "_s2", "_bands"])

    sketches = texts.mapInArrow(sketch, f"_id {kind}, _n long, _s1 long, _s2 long, _bands array<long>").checkpoint()
    equal = sketches.where("_n > 0").groupBy("_s1", "_s2", "_n").agg(F.min("_id").alias("_class"))
    keys = sketches.join(equal.select(F.col("_class").alias("_id")), "_id", "left_semi").select("_id", "_n", F.explode("_bands").alias("_key"))
    shared = keys.groupBy("_key").agg(F.min(F.struct("_id", "_n")).alias("_center"), F.min("_n").alias("_least"), F.count("*").alias("_size")).where("_size > 1")
    members = keys.join(shared, "_key").drop("_size").checkpoint()

    def mark(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        slots = batch.column(0).to_numpy(zero_copy_only=False)
        raise_slots(counters, slots, np.full(len(slots), 2))

    # Only candidates' sets are shuffled; a filter of their ids picks them where the texts are.
    slot = F.pmod(F.xxhash64("_id"), F.lit(FILTER_SLOTS))
    wanted = spark.sparkContext.broadcast(packed_bits(repeated_slots(members.select("_id").distinct().select(slot.alias("_slot")), "_slot", FILTER_SLOTS, mark)))

    def full_sets(batches):
        candidates = unpacked_bits(wanted.value, FILTER_SLOTS)
        for batch in sliced(batches, "_text"):
            batch = batch.filter(pa.array(is_set(candidates, batch.column("_slot").to_numpy())))
            if len(batch):
                row, shingle = shingle_sets(batch.column("_text"), size)
                ends = np.searchsorted(row, np.arange(len(batch) + 1)) * 8
                data = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(shingle.tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column("_id"), data], names=["_id", "_set"])

    sets = texts.withColumn("_slot", slot).mapInArrow(full_sets, f"_id {kind}, _set binary").join(members.select("_id").distinct(), "_id", "left_semi").checkpoint()

    def count(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        for value in batch.column(0):
            if value.is_valid and len(value.as_buffer()):
                slots = (np.frombuffer(value.as_buffer(), np.uint64) % np.uint64(FILTER_SLOTS)).astype(np.int64)
                raise_slots(counters, slots, np.ones(len(slots), np.int64))

    repeated = spark.sparkContext.broadcast(packed_bits(repeated_slots(sets, "_set", FILTER_SLOTS, count)))

    def compare(batches):
        """Whether two sets are linked, how many shingles they share, which others ``b`` has, and which of ``a`` it lacks.

        Of the others, those that no further document has are left out. The rest set bits of a mask;
        ``_spare`` counts those whose bit was set already. What ``b`` lacks sets bits of a second mask.
        """
        again = unpacked_bits(repeated.value, FILTER_SLOTS)
        for batch in batches:
            numbers, masks = np.zeros((len(batch), 3), np.int64), np.zeros((len(batch), 64 * len(MASKS)), np.uint8)
            lacks = np.zeros((len(batch), 64 * len(LACKS)), np.uint8)
            for k, (a, b) in enumerate(zip(batch.column("_set"), batch.column("_other"))):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                beyond = b[~np.isin(b, a, assume_unique=True)]
                both = len(b) - len(beyond)
                lacks[k, (mix(a[~np.isin(a, b, assume_unique=True)]) % np.uint64(lacks.shape[1])).astype(np.int64)] = 1
                beyond = beyond[is_set(again, (beyond % np.uint64(FILTER_SLOTS)).astype(np.int64))]
                masks[k, (mix(beyond) % np.uint64(masks.shape[1])).astype(np.int64)] = 1
                numbers[k] = 100 * both >= percent * (len(a) + len(b) - both), both, len(beyond) - masks[k].sum()
            packed = np.hstack([np.packbits(x, axis=1).view(np.int64) for x in (masks, lacks)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(numbers[:, 0] == 1), *map(pa.array, numbers[:, 1:].T.copy()), *map(pa.array, packed.T.copy())],
                names=["a", "b", "_linked", "_both", "_spare", *MASKS, *LACKS])

    def compared(pairs: DataFrame) -> DataFrame:
        left = sets.withColumnRenamed("_id", "a")
        right = sets.select(F.col("_id").alias("b"), F.col("_set").alias("_other"))
        found = f"a {kind}, b {kind}, _linked boolean, _both long, _spare long, " + ", ".join(f"{m} long" for m in MASKS + LACKS)
        return pairs.distinct().join(left, "a").join(right, "b").select("a", "b", "_set", "_other").mapInArrow(compare, found).checkpoint()

    def possible(overlap, n, other):
        return 100 * overlap >= percent * (n + other - overlap)

    # First each candidate meets the smallest id of each of its bands ...
    near = members.where((F.col("_id") != F.col("_center._id")) & possible(F.least("_n", "_center._n"), F.col("_n"), F.col("_center._n")))
    met = compared(near.select(F.col("_center._id").alias("a"), F.col("_id").alias("b")))
    links = met.where("_linked").select("a", "b")
    groups = connected_components(links).checkpoint()

    # ... then those still apart from it meet the others of the band, unless too many of their
    # shingles occur nowhere else for any link. Two documents share at most those shingles of that
    # smallest id that neither lacks, and what their masks of other shingles have in common.
    def overlap(batches):
        again = unpacked_bits(repeated.value, FILTER_SLOTS)
        for batch in batches:
            most = [int(is_set(again, (np.frombuffer(x.as_buffer(), np.uint64) % np.uint64(FILTER_SLOTS)).astype(np.int64)).sum()) for x in batch.column("_set")]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(most, pa.int64())], names=["_id", "_most"])

    most = sets.mapInArrow(overlap, f"_id {kind}, _most long")
    named = groups.select(F.col("id").alias("_id"), F.col("component").alias("_group"))
    beside = met.select(F.col("a").alias("_c"), F.col("b").alias("_id"), "_both", "_spare", *MASKS, *LACKS)
    placed = members.withColumn("_c", F.col("_center._id")).join(beside, ["_c", "_id"], "left")
    placed = placed.join(most, "_id").join(named, "_id", "left").withColumn("_group", F.coalesce("_group", "_id"))
    centers = named.select(F.col("_id").alias("_c"), F.col("_group").alias("_main"))
    apart = placed.join(centers, "_c", "left").where(F.col("_group") != F.coalesce("_main", "_c"))
    apart = apart.where(possible(F.col("_most"), F.col("_n"), F.greatest("_least", F.ceil(F.col("_n") * percent / 100))))
    others = placed.select("_key", F.col("_id").alias("b"), F.col("_n").alias("_bn"), F.col("_most").alias("_bmost"), F.col("_group").alias("_bgroup"), *(F.col(x).alias(f"b{x}") for x in ("_both", "_spare", *MASKS, *LACKS)))
    lacking = sum((F.bit_count(F.col(m).bitwiseOR(F.col(f"b{m}"))) for m in LACKS), F.lit(0))
    of_center = F.least("_both", "b_both", F.col("_center._n") - lacking)
    common = sum((F.bit_count(F.col(m).bitwiseAND(F.col(f"b{m}"))) for m in MASKS), of_center + F.least("_spare", "b_spare"))
    crossing = apart.join(others, "_key").where((F.col("_group") != F.col("_bgroup")) & possible(F.least("_most", "_bmost", "_n", "_bn", common), F.col("_n"), F.col("_bn")))
    more = compared(crossing.select(F.least("_id", "b").alias("a"), F.greatest("_id", "b").alias("b"))).where("_linked").select("a", "b")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    classes = equal.join(groups.withColumnRenamed("id", "_class"), "_class", "left").select("_s1", "_s2", "_n", F.coalesce("component", "_class").alias("_component"))
    return sketches.join(classes, ["_s1", "_s2", "_n"], "left").select(F.col("_id").alias(id), F.col("_n").alias("n_shingles"), F.coalesce("_component", "_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its distinct word pairs, its group of near duplicates, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

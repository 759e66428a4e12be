"""Probability of texts by context mixing, as online compressors compute it.

A word is coded as eight bits that its first letters decide, then as one of the words with
that code, or as a new word, whose bytes and end follow bit by bit. Several predictors, each counting bits after its own hashed context, are mixed in
the logistic domain. Each bit position has its own weights, which every text adapts as it is
read. Counts cover the whole corpus: context counts as one merged array of fixed size, word
counts as a table that grows with the vocabulary. New words are spelled as rare ones are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.arrays import mix, sliced, split_words, utf8
from marketlens.llm.sketches import merged_array
from marketlens.session import shared_dir

END = mix(np.arange(7, 8))[0]
# Contexts of the predictors: none, the last word's code, the last two codes, the last word.
CONTEXTS = np.array([1, 256, 4096, 4096])
# Contexts that predict a new word's next byte: the last byte, the word's code and the place, the last two bytes, the last three.
SPELLING = np.array([256, 4096, 4096, 4096])
WORD_END = 0xFF  # no UTF-8 text holds this byte
BLOCK = 64
RATE = 0.02
DISCOUNT = 0.6
BROADCAST_WORDS = 1 << 20


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and codes of each text's lower-cased words and end mark, and where texts begin."""
    data, bounds = utf8(texts)
    words = split_words(data, bounds, lower=True)
    starts = np.append(0, np.cumsum(words.counts(len(texts)) + 1))
    hashes, codes = np.full(starts[-1], END), np.full(starts[-1], END >> np.uint64(56))
    place = np.arange(len(words.row)) + words.row
    hashes[place], codes[place] = words.hash, split_words(data, bounds, lower=True, prefix=2).hash >> np.uint64(56)
    return hashes, codes.astype(np.int64), starts


def contexts(hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each token and predictor, where the counts of its context begin."""
    last, before, word = np.append(0, codes[:-1]), np.append([0, 0], codes[:-2])[: len(codes)], np.append(np.uint64(0), hashes[:-1])
    first = starts[:-1]
    last[first], word[first], before[first] = 0, 0, 0
    before[(first + 1)[first + 1 < starts[1:]]] = 0
    own = [np.zeros_like(last), last, (mix(last * 256 + before + 1) >> np.uint64(52)).astype(np.int64), (mix(word) >> np.uint64(52)).astype(np.int64)]
    return (np.stack(own, axis=1) + np.append(0, np.cumsum(CONTEXTS[:-1]))) * 256


def spelling(texts: pa.Array, codes: np.ndarray, starts: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes and word end of each picked token, where their counts begin, and each token's length.

    A text's end mark is a word without bytes.
    """
    data, bounds = utf8(texts)
    words = split_words(data, bounds)
    begin, length = np.zeros(len(codes), np.int64), np.ones(len(codes), np.int64)
    place = np.arange(len(words.row)) + words.row
    begin[place], length[place] = words.start, words.end - words.start + 1
    begin, length = begin[picked], length[picked]
    ends = np.append(0, np.cumsum(length))
    at = np.arange(ends[-1]) - np.repeat(ends[:-1], length)
    symbols = np.append(data, np.uint8(0))[at + np.repeat(begin, length)].astype(np.int64)
    symbols[(symbols >= 65) & (symbols < 91)] += 32
    symbols[ends[1:] - 1] = WORD_END
    one, two, three = (np.where(at >= k, np.append(np.zeros(k, np.int64), symbols)[: len(symbols)], 0) for k in (1, 2, 3))
    code = np.repeat(codes[picked], length)
    hashed = [code * 4 + np.minimum(at, 3), one * 256 + two + (1 << 16), ((one * 256 + two) * 256 + three) * 256 + np.where(at < 2, code, 0) + (1 << 40)]
    own = np.stack([one, *((mix(x + 1) >> np.uint64(52)).astype(np.int64) for x in hashed)], axis=1)
    return symbols, (own + CONTEXTS.sum() + np.append(0, np.cumsum(SPELLING[:-1]))) * 256, length


def predictions(counts: np.ndarray) -> np.ndarray:
    """Log odds of a 1 at every node of each context's binary tree, from how often codes followed."""
    level, odds = counts.reshape(-1, 256).astype(float), np.zeros((len(counts) // 256, 256), np.float32)
    for depth in range(7, -1, -1):
        zeros, ones = level[:, ::2], level[:, 1::2]
        odds[:, 1 << depth : 2 << depth] = np.log((ones + 0.4) / (zeros + 0.4))
        level = zeros + ones
    return odds.ravel()


def code_scores(odds: np.ndarray, codes: np.ndarray, begins: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """log10 probability of each code, given those before it in its text. All texts of a batch advance together, a block of words at a time."""
    depth = np.arange(8)
    nodes, bits = (1 << depth) | (np.arange(256)[:, None] >> (8 - depth)), (np.arange(256)[:, None] >> (7 - depth)) & 1
    length = np.diff(starts)
    order = np.argsort(-length, kind="stable")
    length, first = length[order], starts[:-1][order]
    weights = np.full((len(length), 8, len(CONTEXTS)), 1 / len(CONTEXTS) + 0.1, np.float32)
    found = np.zeros(len(codes))
    for start in range(0, int(length.max(initial=0)), BLOCK):
        active = np.searchsorted(-length, -start, "left")
        place = start + np.arange(min(BLOCK, int(length[0]) - start))
        real = place < length[:active, None]
        at = np.where(real, first[:active, None] + place, 0)
        code = codes[at]
        inputs = odds[begins[at][:, :, None, :] + nodes[code][..., None]]
        sign = (2 * bits[code] - 1).astype(np.float32)
        wrong = 1 / (1 + np.exp(np.clip(sign * np.einsum("atbi,abi->atb", inputs, weights[:active]), -30, 30)))
        wrong[~real] = 0
        found[at[real]] = np.log10(np.maximum(1 - wrong[real], 1e-12)).sum(axis=1)
        weights[:active] += RATE * np.einsum("atb,atbi->abi", wrong * sign, inputs) / np.sqrt(BLOCK)
    return found


def score_texts(docs: DataFrame, training: DataFrame, id: str = "doc_id", text: str = "text", broadcast_words: int = BROADCAST_WORDS) -> DataFrame:
    """log10 probability of each whole text under what ``training`` teaches, beside that of single word counts.

    Returns ``id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (add-one word counts), ``score`` and ``bits_per_byte``.
    Words unseen in training are spelled out, so long or odd ones cost more. Letter case and
    the kind of blanks are not part of the text here. A null text is an empty one. Ids must be
    unique; rows without an id are left out.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = docs.schema[id].dataType.simpleString()

    def count_words(batches):
        for batch in sliced(batches, text, 3 << 20):
            hashes, codes, _ = tokens(batch.column(text))
            found, where, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(codes[where].astype(np.int32)), pa.array(n)], names=["_word", "_code", "_n"])

    words = training.select(text).mapInArrow(count_words, "_word long, _code int, _n long").groupBy("_word", "_code").agg(F.sum("_n").alias("_c")).checkpoint()
    by_code, distinct = np.zeros(256), np.zeros(256)
    for code, n, v in words.groupBy("_code").agg(F.sum("_c"), F.count("*")).collect():
        by_code[code], distinct[code] = n, v
    everything, vocabulary = int(by_code.sum()), int(distinct.sum())

    # Frequent words, a bounded number, are looked up where the texts are; the others are joined.
    sizes = words.groupBy("_c").count().toArrow().sort_by([("_c", "descending")])
    fitting = int((np.cumsum(sizes.column(1).to_numpy()) <= broadcast_words).sum())
    least = sizes.column(0)[fitting - 1].as_py() if fitting else 1 << 62
    frequent = words.where(F.col("_c") >= least).select("_word", "_c").toArrow()
    known = frequent.column(0).to_numpy().view(np.uint64)
    order = np.argsort(known)
    counts = np.append(frequent.column(1).to_numpy()[order], 0)
    known = known[order]

    vocabulary_counts = spark.sparkContext.broadcast((known, counts))

    def looked_up(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the frequent ones, and whether it is one."""
        at = np.searchsorted(known, hashes)
        return at, np.append(known, np.uint64(0))[at] == hashes if len(known) else np.zeros(len(hashes), bool)

    def count_codes(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        hashes, codes, starts = tokens(batch.column(0))
        where, n = np.unique(contexts(hashes, codes, starts) + codes[:, None], return_counts=True)
        counters[where] += n.astype(np.uint64)
        # Words that occur once, or too rarely to be looked up, show how new words are spelled.
        known, counts = vocabulary_counts.value
        at, hit = looked_up(hashes, known)
        symbols, begins, _ = spelling(batch.column(0), codes, starts, np.flatnonzero(~hit | (counts[at] == 1)))
        where, n = np.unique(begins + symbols[:, None], return_counts=True)
        counters[where] += n.astype(np.uint64)

    # Counts become predictions where they are merged, which halves what the driver receives and holds.
    followed = merged_array(training, text, int(CONTEXTS.sum() + SPELLING.sum()) * 256, np.uint64, count_codes, lambda total, part: np.add(total, part, out=total), predictions)
    model = spark.sparkContext.broadcast(followed)

    # A word's share of its code: counted ones give up a part of theirs to those never seen.
    seen = np.maximum(by_code, 1)
    unseen = np.log10(np.where(distinct > 0, DISCOUNT * distinct / seen, 1.0))

    def score(batches):
        for batch in sliced(batches, "_text"):
            (known, counts), odds = vocabulary_counts.value, model.value
            hashes, codes, starts = tokens(batch.column("_text"))
            row = np.repeat(np.arange(len(batch)), np.diff(starts))
            at, hit = looked_up(hashes, known)
            c = counts[at[hit]]
            base = np.bincount(row[hit], np.log10(c + 1), len(batch))
            own = np.bincount(row[hit], np.log10((c - DISCOUNT) / seen[codes[hit]]), len(batch))
            total = own + np.bincount(row, code_scores(odds, codes, contexts(hashes, codes, starts), starts), len(batch))
            # Whether a word that is not frequent is new shows in the join, so all of them are spelled here.
            symbols, begins, length = spelling(batch.column("_text"), codes, starts, np.flatnonzero(~hit))
            lengths = np.bincount(row[~hit], length, len(batch)).astype(np.int64)
            spelled = np.bincount(np.repeat(np.arange(len(length)), length), code_scores(odds, symbols, begins, np.append(0, np.cumsum(lengths))), len(length)).astype(float)
            ends = np.append(0, np.cumsum(np.bincount(row[~hit], minlength=len(batch)))).astype(np.int32)
            rare = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (hashes[~hit].view(np.int64), codes[~hit].astype(np.int32), spelled)]
            numbers = [np.diff(starts), np.bincount(row[hit], minlength=len(batch)), np.diff(utf8(batch.column("_text"))[1])]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), *map(pa.array, numbers), pa.array(base.astype(float)), pa.array(total.astype(float)), *rare], names=["_id", "_tokens", "_known", "_bytes", "_base", "_score", "_words", "_codes", "_spelled"])

    texts = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    scored = texts.mapInArrow(score, f"_id {kind}, _tokens long, _known long, _bytes long, _base double, _score double, _words array<long>, _codes array<int>, _spelled array<double>").checkpoint()
    rare = scored.select("_id", F.inline(F.arrays_zip(F.col("_words").alias("_word"), F.col("_codes").alias("_code"), "_spelled"))).toDF("_id", "_word", "_code", "_spelled")
    rare = rare.groupBy("_id", "_word", "_code").agg(F.count("*").alias("_n"), F.sum("_spelled").alias("_bytes_score")).join(words.where(F.col("_c") < least), ["_word", "_code"], "left")
    shares = spark.createDataFrame([(k, float(np.log10(seen[k])), float(unseen[k])) for k in range(256)], "_code int, _all double, _unseen double")
    own = F.when(F.col("_c").isNull(), F.col("_n") * F.col("_unseen") + F.col("_bytes_score")).otherwise(F.col("_n") * (F.log10(F.col("_c") - DISCOUNT) - F.col("_all")))
    rest = rare.join(F.broadcast(shares), "_code").groupBy("_id").agg(
        F.sum(F.when(F.col("_c").isNotNull(), F.col("_n")).otherwise(0)).alias("_known2"),
        F.sum(F.col("_n") * F.log10(F.coalesce("_c", F.lit(0)) + 1)).alias("_base2"),
        F.sum(own).alias("_score2"))
    total = F.col("_score") + F.coalesce("_score2", F.lit(0.0))
    return scored.join(rest, "_id", "left").select(
        F.col("_id").alias(id), F.col("_tokens").alias("n_tokens"), (F.col("_known") + F.coalesce("_known2", F.lit(0))).alias("n_known"), F.lit(everything).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_base2", F.lit(0.0)) - F.col("_tokens") * float(np.log10(everything + vocabulary + 1))).alias("base_score"),
        total.alias("score"), (-total / float(np.log10(2)) / F.greatest(F.lit(1), "_bytes")).alias("bits_per_byte"))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, learning from all but a held-out seventh."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")

"""Quality classifier learned without hand labels.

Simple rules vote on each document or abstain. Expectation-maximisation over the counts of
vote patterns estimates how far each rule can be trusted, and the resulting likelihoods train
a linear scorer over hashed word shapes, which also judges what no rule describes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.arrays import map_rows, mix, split_words, utf8

TERM_BITS = 16
# Each rule votes 0 (poor) where its measure is beyond the first limit, 1 (good) where it is
# within the second, and abstains between them.
RULES = {
    "symbols": (0.03, 0.002),  # share of bytes that belong to markup, not prose
    "capitals": (0.2, 0.05),  # share of letters in upper case
    "repetition": (0.6, 0.35),  # share of words that occurred before in the text
    "open_lines": (0.5, 0.1),  # share of lines that don't end like a sentence
    "exclamations": (0.2, 0.05),  # exclamation marks for each word
    "few_words": (0.3, 0.1),  # 1 / number of words
}


def measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rules' measures of each text, and its word shapes as rows and hashed terms."""
    data, bounds = utf8(texts)

    def total(mask: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(mask))
        return (sums[bounds[1:]] - sums[bounds[:-1]]).astype(float)

    def any_of(marks: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(marks)] = True
        return table[data]

    upper, letter = (data >= 65) & (data < 91), any_of(bytes(range(97, 123))) | (data >= 128)
    last = np.append(data[1:] == 10, True)[: len(data)]
    last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    words = split_words(data, bounds, lower=True)
    n = np.maximum(1, words.counts(len(texts)))
    distinct = words.row[np.unique(words.hash + mix(words.row), return_index=True)[1]]
    shape = data.copy()
    shape[upper], shape[letter], shape[(data >= 48) & (data < 58)] = 65, 97, 48
    shapes = (split_words(shape, bounds).hash >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    found = [
        total(any_of(b"#$%&*{}<>|~^=_[]\\/@")) / np.maximum(1, np.diff(bounds)),
        total(upper) / np.maximum(1, total(upper | letter)),
        1 - np.bincount(distinct, minlength=len(texts)) / n,
        total(last & ~any_of(b'.!?:;")\n')) / np.maximum(1, total(last & (data != 10))),
        total(data == 33) / n,
        1 / n,
    ]
    return np.stack(found, axis=1), words.row, shapes


def votes(found: np.ndarray) -> np.ndarray:
    """0, 1 or 2 (abstains) for each text and rule."""
    poor, good = np.array(list(RULES.values())).T
    return np.where(found > poor, 0, np.where(found <= good, 1, 2))


def likelihoods(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How likely each vote pattern belongs to a good text, by expectation-maximisation.

    The rules start out as trusted and are taken to err independently of each other.
    """
    good = np.clip((patterns == 1).sum(axis=1) / np.maximum(1, (patterns != 2).sum(axis=1)), 0.05, 0.95) * (1 - 0.8 * (patterns == 0).any(axis=1))
    for _ in range(rounds):
        log = np.zeros((len(patterns), 2))
        for k, weight in enumerate((counts * (1 - good), counts * good)):
            log[:, k] = np.log(weight.sum() + 1)
            for rule in range(patterns.shape[1]):
                votes_ = np.bincount(patterns[:, rule], weight, 3) + 1
                log[:, k] += np.log(votes_ / votes_.sum())[patterns[:, rule]]
        good = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -30, 30)))
    return good


def features(found: np.ndarray, row: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, terms and values for the scorer: shares of word shapes, and tenths of each measure."""
    rows, size = len(found), 1 << TERM_BITS
    pairs, n = np.unique(row * size + shapes, return_counts=True)
    tenths = (np.minimum(9, np.floor(found * 10)) + 10 * np.arange(found.shape[1])).astype(np.uint64)
    extra = (mix(tenths + np.uint64(1)) >> np.uint64(64 - TERM_BITS)).astype(np.int64).ravel()
    total = np.maximum(1, np.bincount(row, minlength=rows))
    return np.append(pairs // size, np.repeat(np.arange(rows), found.shape[1])), np.append(pairs % size, extra), np.append(3 * n / total[pairs // size], np.ones(extra.shape))


def add_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", sample_rows: int = 10_000) -> DataFrame:
    """``docs`` with ``vote_score`` (what the rules' votes say) and ``quality`` (the scorer's view), 0 to 1.

    Votes are counted over all rows; the scorer is fitted on at most ``sample_rows`` of them,
    chosen by a hash of the id. A null text is judged as an empty one. Input columns with the
    result names give way.
    """
    spark = docs.sparkSession

    def vote(batch: pa.RecordBatch) -> dict:
        return {"_votes": (votes(measures(batch.column("_text"))[0]) * 3 ** np.arange(len(RULES))).sum(axis=1)}

    texts = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    counted = map_rows(texts, vote, [T.StructField("_votes", T.LongType())], "_text").groupBy("_votes").count().collect()
    likely = np.full(3 ** len(RULES), 0.5)
    if counted:
        codes, counts = np.array([tuple(r) for r in counted]).T
        likely[codes] = likelihoods(codes[:, None] // 3 ** np.arange(len(RULES)) % 3, counts)

    sample = texts.select("_id").orderBy(F.xxhash64("_id"), "_id").limit(sample_rows).distinct()
    chosen = texts.join(F.broadcast(sample), "_id").limit(sample_rows).select("_text")

    def extract(batch: pa.RecordBatch) -> dict:
        found, row, shapes = measures(batch.column("_text"))
        rows, terms, values = features(found, row, shapes)
        order = np.argsort(rows, kind="stable")
        ends = pa.array(np.searchsorted(rows[order], np.arange(len(batch) + 1)).astype(np.int32))
        return {"_good": likely[(votes(found) * 3 ** np.arange(len(RULES))).sum(axis=1)], "_terms": pa.ListArray.from_arrays(ends, pa.array(terms[order].astype(np.int32))), "_values": pa.ListArray.from_arrays(ends, pa.array(values[order].astype(np.float32)))}

    added = [T.StructField("_good", T.DoubleType()), T.StructField("_terms", T.ArrayType(T.IntegerType())), T.StructField("_values", T.ArrayType(T.FloatType()))]
    learned = map_rows(chosen, extract, added, "_text", drop=("_text",)).toArrow()
    weights, bias, moment = np.zeros(1 << TERM_BITS), 0.0, np.full(1 << TERM_BITS, 1e-8)
    if len(learned):
        lists = learned.column("_terms").combine_chunks()
        terms, values, good = lists.flatten().to_numpy(), learned.column("_values").combine_chunks().flatten().to_numpy(), learned.column("_good").to_numpy()
        row = np.repeat(np.arange(len(good)), np.diff(lists.offsets.to_numpy()))
        for _ in range(200):
            error = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[terms] * values, len(good)) + bias, -30, 30))) - good
            slope = np.bincount(terms, error[row] * values, len(weights)) / len(good) + 1e-5 * weights
            moment += slope**2
            weights -= 0.3 * slope / np.sqrt(moment)
            bias -= 0.5 * error.mean()
    model = spark.sparkContext.broadcast((likely, weights, bias))

    def score(batch: pa.RecordBatch) -> dict:
        likely, weights, bias = model.value
        found, row, shapes = measures(batch.column(text))
        rows, terms, values = features(found, row, shapes)
        linear = np.bincount(rows, weights[terms] * values, len(batch)) + bias
        return {"vote_score": likely[(votes(found) * 3 ** np.arange(len(RULES))).sum(axis=1)], "quality": 1 / (1 + np.exp(-np.clip(linear, -30, 30)))}

    return map_rows(docs, score, [T.StructField("vote_score", T.DoubleType()), T.StructField("quality", T.DoubleType())], text)


def document_quality(spark: SparkSession, sf_dir: str, keep_from: float = 0.5) -> DataFrame:
    """Every document with its quality scores and whether it is good enough to keep."""
    scored = add_quality(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return scored.select("doc_id", "vote_score", "quality", (F.col("quality") >= keep_from).alias("kept"))

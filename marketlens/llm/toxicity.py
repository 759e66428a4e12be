"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are words and word beginnings. Besides a weight for each term, the machine learns a
short vector for each, whose products weigh pairs of terms: an insult beside the mention of a
group can count for more than both alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.arrays import map_rows, mix, sliced, split_words, utf8
from marketlens.llm.templates import letters_only

TERM_BITS = 20
WHOLE = 1 << TERM_BITS
PREFIXES = (4, 5, 6, None)


@dataclass
class ToxicityModel:
    """``column`` maps a hashed term to its row in the weights, or to -1."""

    column: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray


def terms(texts: pa.Array, column: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text, as rows and terms, of those that ``column`` has if given."""
    data, bounds = utf8(texts)
    blank = letters_only(data)
    found = []
    for prefix in PREFIXES:
        words = split_words(data, bounds, lower=True, blank=blank, prefix=prefix)
        term = (mix(words.hash + np.uint64(prefix or 0)) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        row = words.row
        if column is not None:
            term = column[term]
            row, term = row[term >= 0], term[term >= 0]
        found.append(np.unique(row << TERM_BITS | term))
    pairs = np.unique(np.concatenate(found))
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


def logits(model: ToxicityModel, row: np.ndarray, term: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Score before squashing, and each row's summed factors."""
    sums = np.stack([np.bincount(row, f, rows) for f in model.factors[term].T], axis=1)
    squares = np.bincount(row, (model.factors[term] ** 2).sum(axis=1), rows)
    return model.bias + np.bincount(row, model.weight[term], rows) + ((sums**2).sum(axis=1) - squares) / 2, sums


def distinctive_terms(toxic: np.ndarray, all_: np.ndarray, share: float, most_terms: int = 4096, least_ratio: float = 15.0) -> np.ndarray:
    """For each hashed term its place among those whose log-likelihood ratio between the classes stands out, or -1."""
    clean, expected = all_ - toxic, all_ * share
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(toxic > 0, toxic * np.log(toxic / expected), 0) + np.where(clean > 0, clean * np.log(clean / (all_ - expected)), 0))
    chosen = np.argsort(-np.nan_to_num(ratio), kind="stable")[:most_terms]
    chosen = chosen[np.nan_to_num(ratio)[chosen] >= least_ratio]
    column = np.full(len(all_), -1, np.int64)
    column[chosen] = np.arange(len(chosen))
    return column


def fit_factorization_machine(row: np.ndarray, term: np.ndarray, label: np.ndarray, column: np.ndarray, share: float, factors: int = 8, steps: int = 300, batch_rows: int = 2048) -> ToxicityModel:
    """Fit by gradient descent (Adam) on about ``batch_rows`` texts at a time; ``term`` holds places given by ``column``.

    Each step takes every n-th text and moves less than the one before.
    """
    chosen = np.arange(column.max() + 1)
    start = np.random.default_rng(7).normal(0, 0.01, (len(chosen), factors))
    model = ToxicityModel(column, float(np.log(share / (1 - min(share, 1 - 1e-9)))), np.zeros(len(chosen)), start)
    moments = [[0.0, 0.0] for _ in range(3)]
    batches = -(-len(label) // batch_rows)
    parts = [(row[own] // batches, term[own], label[k::batches]) for k in range(batches) for own in [row % batches == k]]
    for step in range(1, steps + 1 if parts else 1):
        row, term, label = parts[step % batches]
        score, sums = logits(model, row, term, len(label))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / len(label)
        own = error[row]
        slope = np.stack([np.bincount(term, own * x, len(chosen)) for x in sums[row].T], axis=1) - np.bincount(term, own, len(chosen))[:, None] * model.factors
        gradients = [error.sum(), np.bincount(term, own, len(chosen)) + 1e-6 * model.weight, slope + 1e-5 * model.factors]
        moves = []
        for moment, g in zip(moments, gradients):
            moment[0] = 0.9 * moment[0] + 0.1 * g
            moment[1] = 0.99 * moment[1] + 0.01 * g * g
            moves.append(0.05 * (1 - (step - 1) / steps) * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8))
        model.bias -= moves[0]
        model.weight -= moves[1]
        model.factors -= moves[2]
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", sample_rows: int = 20_000) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Rows without a label or a document are not used. Without any, the model gives 0.5.
    """
    sample = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(F.col(id).alias("_id"), F.col(label).cast("int").alias("_label"))
    sample = sample.orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)

    # The sample has a fixed bound, so it is broadcast and the texts stay where they are.
    texts = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(sample), "_id").select("_text", "_label")

    def count(batches):
        """How many toxic and how many texts have each term; the last count is of the texts themselves."""
        toxic, all_ = np.zeros(WHOLE + 1), np.zeros(WHOLE + 1)
        for batch in sliced(batches, "_text"):
            own = batch.column("_label").to_numpy()
            row, term = terms(batch.column("_text"))
            row, term = np.append(row, np.arange(len(own))), np.append(term, np.full(len(own), WHOLE))
            all_ += np.bincount(term, minlength=len(all_))
            toxic += np.bincount(term, own[row], len(all_))
        seen = np.flatnonzero(all_)
        yield pa.RecordBatch.from_arrays([pa.array(x[seen].astype(np.int64)) for x in (np.arange(len(all_)), toxic, all_)], names=["_term", "_toxic", "_all"])

    counted = texts.mapInArrow(count, "_term long, _toxic long, _all long").groupBy("_term").agg(F.sum("_toxic"), F.sum("_all")).toArrow()
    toxic, all_ = np.zeros(WHOLE + 1), np.zeros(WHOLE + 1)
    place = counted.column(0).to_numpy()
    toxic[place], all_[place] = counted.column(1).to_numpy(), counted.column(2).to_numpy()
    share = max(toxic[-1] / all_[-1], 1e-9) if all_[-1] else 0.5
    column = distinctive_terms(toxic[:-1], all_[:-1], share)
    shared = docs.sparkSession.sparkContext.broadcast(column)

    def extract(batches):
        """The few distinctive terms of each text, so that the driver holds little."""
        for batch in sliced(batches, "_text"):
            row, term = terms(batch.column("_text"), shared.value)
            ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.ListArray.from_arrays(pa.array(ends), pa.array(term.astype(np.int32)))], names=["_label", "_terms"])

    learned = texts.mapInArrow(extract, "_label int, _terms array<int>").toArrow().combine_chunks()
    label = learned.column("_label").to_numpy().astype(float)
    lengths = pc.list_value_length(learned.column("_terms")).to_numpy()
    return fit_factorization_machine(np.repeat(np.arange(len(label)), lengths), pc.list_flatten(learned.column("_terms")).to_numpy(), label, column, share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the likelihood, 0 to 1, that each whole text is toxic; a null text scores as an empty one.

    An input column called ``name`` gives way.
    """
    # Plain arrays, so that executors can read them without this module.
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batch: pa.RecordBatch) -> dict:
        known = ToxicityModel(**shared.value)
        row, term = terms(batch.column(text), known.column)
        return {name: 1 / (1 + np.exp(-np.clip(logits(known, row, term, len(batch))[0], -30, 30)))}

    return map_rows(docs, score, [T.StructField(name, T.DoubleType())], text)


def toxic_documents(spark: SparkSession, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning only from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

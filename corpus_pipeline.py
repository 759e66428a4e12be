"""Turn raw documents into packed training batches.

Five stages: reject toxic documents, drop lines that many documents share, keep one document
of each near-duplicate group, remove documents that leak benchmark questions, and pack the
rest into batches. Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.line_dedup import drop_common_lines
from marketlens.llm.near_dedup import near_duplicates
from marketlens.llm.packing import count_words, pack
from marketlens.llm.templates import find_benchmark_items
from marketlens.llm.toxicity import fit_toxicity, score_toxicity
from marketlens.session import new_run_id, work_path

TOXIC_FROM = 0.3


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below ``TOXIC_FROM`` by a model of the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, name="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the later copies of lines that ten or more documents have."""
    cleaned = drop_common_lines(docs, min_docs=10).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without near duplicates of smaller id; those without an id stay."""
    repeats = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's length, bucket and batch."""
    return pack(count_words(docs.select("doc_id", "text")))


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("drop shared lines", drop_shared_lines),
    ("keep one of near duplicates", keep_one_of_each_group),
    ("remove benchmark leaks", remove_leaks),
    ("pack batches", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet below the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus", new_run_id())
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Group documents into padded training batches that waste as few tokens as possible.

The lengths of all documents form one histogram. Dynamic programming over it finds the bucket
lengths with the least total padding; within a bucket, batches fill a token budget.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.arrays import map_rows, split_words, utf8
from marketlens.session import shared_dir

SHARDS = 256


def count_words(docs: DataFrame, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of words between blanks in each whole text; a null text has none."""

    def count(batch: pa.RecordBatch) -> dict:
        return {name: split_words(*utf8(batch.column(text))).counts(len(batch)).astype(np.int64)}

    return map_rows(docs, count, [T.StructField(name, T.LongType())], text)


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` lengths with the least padding when each text is padded to the next of them.

    Ending a bucket at length x after texts up to index i costs x for each text in it, a line
    in x for every i. Texts come by length, so the lowest line only ever moves forward.
    """
    lengths = sorted(histogram)
    before = [0]
    for x in lengths:
        before.append(before[-1] + histogram[x])
    best = [0] + [float("inf")] * len(lengths)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        after, chosen, lines, at = [float("inf")] * (len(lengths) + 1), [0] * (len(lengths) + 1), [], 0
        for j, x in enumerate(lengths):
            if best[j] < float("inf"):
                slope, height = -before[j], best[j]
                while len(lines) - at > 1:
                    (s1, h1, _), (s2, h2, _) = lines[-2:]
                    if (height - h1) * (s1 - s2) > (h2 - h1) * (s1 - slope):
                        break
                    lines.pop()
                lines.append((slope, height, j))
            while len(lines) - at > 1 and lines[at + 1][0] * x + lines[at + 1][1] <= lines[at][0] * x + lines[at][1]:
                at += 1
            if lines[at:]:
                slope, height, i = lines[at]
                after[j + 1], chosen[j + 1] = slope * x + height + before[j + 1] * x, i
        best = after
        choices.append(chosen)
    ends, j = [], len(lengths)
    for chosen in reversed(choices):
        if j:
            ends.append(lengths[j - 1])
            j = chosen[j]
    return ends[::-1]


def pack(lengths: DataFrame, id: str = "doc_id", tokens: str = "n_tokens", buckets: int = 16, token_budget: int = 65536) -> DataFrame:
    """Each row's id and length with its bucket's padded length and its batch within that bucket.

    A batch holds as many texts of one bucket as fit ``token_budget`` after padding, at least
    one, so a text beyond the budget stands alone. Batches of a bucket are numbered from 0 and
    all but its last are full. A null length counts as 0. No rows give no batches.
    """
    shared_dir(lengths.sparkSession)
    rows = lengths.select(F.col(id), F.coalesce(F.col(tokens), F.lit(0)).cast("long").alias(tokens)).checkpoint()
    ends = bucket_lengths({r[0]: r[1] for r in rows.groupBy(tokens).count().toLocalIterator()}, buckets)
    bucket = F.array_min(F.filter(F.array(*map(F.lit, ends or [0])), lambda x: x >= F.col(tokens))).cast("long")
    dealt = rows.withColumn("bucket_tokens", bucket).withColumn("_shard", F.pmod(F.xxhash64(id, tokens), F.lit(SHARDS)))
    # Rows are numbered within small shards; the shards' sizes (buckets x SHARDS rows) give the offsets.
    sizes = dealt.groupBy("bucket_tokens", "_shard").count()
    earlier = Window.partitionBy("bucket_tokens").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket_tokens", "_shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("bucket_tokens", "_shard").orderBy(id, tokens)) - 1 + F.col("_offset")
    fits = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.lit(1), F.col("bucket_tokens"))))
    joined = dealt.join(F.broadcast(offsets), ["bucket_tokens", "_shard"])
    return joined.select(id, tokens, "bucket_tokens", F.floor(place / fits).alias("batch"))


def packed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, the padded length of its bucket and its batch there."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pack(count_words(docs).select("doc_id", "n_tokens"))

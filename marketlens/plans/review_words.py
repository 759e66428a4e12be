"""What the words of review texts tell about the scores."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import rounded_quotient
from marketlens.functions.text import composed
from marketlens.plans import sqltext as q
from marketlens.session import shared_dir

# A letter with all letters and combining marks that directly follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def review_texts(order_reviews: DataFrame) -> DataFrame:
    """Distinct scored reviews with their ``words``, each once, in lower case and composed form (NFC)."""
    rows = order_reviews.where(F.col("review_score").isNotNull()).distinct()
    # A line break keeps the last word of the title apart from the first of the message.
    text = composed(F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message")))
    return rows.withColumn("words", F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))))


def complaint_words(order_reviews: DataFrame) -> DataFrame:
    """Per word: the reviews that contain it and how many of them give only one or two stars."""
    words = review_texts(order_reviews).select(F.explode("words").alias("word"), (F.col("review_score") <= 2).alias("low"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews"))
    share = rounded_quotient(F.col("low_reviews"), F.col("reviews"), 4).cast("decimal(10,4)")
    return counts.select("word", "reviews", "low_reviews", share.alias("low_share"))


COMPLAINT_WORDS_SQL = rf"""
WITH texts AS (
  SELECT review_score, nfc_normalize(lower(concat_ws(chr(10), review_comment_title, review_comment_message))) AS text
  FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL)),
words AS (SELECT review_score, unnest(list_distinct(regexp_extract_all(text, '{WORD}'))) AS word FROM texts)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE review_score <= 2) AS low_reviews,
       CAST({q.share('review_score <= 2', 'review_score')} AS DECIMAL(10,4)) AS low_share
FROM words GROUP BY word
"""


def review_text_model(order_reviews: DataFrame, split_date: str = "2018-01-01", buckets: int = 1 << 16) -> DataFrame:
    """How unhappy each review reads: ``p_low``, the probability of one or two stars from its words alone.

    A logistic regression learns from the reviews created before ``split_date`` and scores all others,
    undated ones included. Only which words occur counts, hashed to ``buckets``, so equal texts get
    equal scores. Reviews without a letter are left out. If the earlier reviews are all low or all
    not, or there are none, every score is their share of low ones (0.5 without any).
    """
    shared_dir(order_reviews.sparkSession)
    rows = review_texts(order_reviews).where(F.size("words") > 0)
    rows = rows.select(
        "review_id", "order_id", "review_score", "words", (F.col("review_score") <= 2).cast("double").alias("label"),
        F.coalesce(F.col("review_creation_date") < F.to_timestamp_ntz(F.lit(split_date)), F.lit(False)).alias("early"),
    ).sortWithinPartitions("review_id", "order_id", "review_score", "words").checkpoint()  # A fixed order keeps the sums, and so the scores, repeatable.
    columns = ["review_id", "order_id", "review_score"]
    early, late = rows.where("early"), rows.where("NOT early")
    share = early.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return late.select(*columns, F.lit(0.5 if share is None else share).alias("p_low"))
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="present", numFeatures=buckets, binary=True),
        # Long and short texts weigh the same, and rare words are not blown up to the size of common ones.
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, standardization=False),
    ]).fit(early)
    return model.transform(late).select(*columns, vector_to_array("probability")[1].alias("p_low"))

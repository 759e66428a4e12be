"""Judge URLs by a list of allowed and blocked addresses.

A rule names a host and the beginning of a path, such as ``example.net`` and ``/en/``. It covers
that host and its subdomains. Each URL is expanded into the host suffixes and path beginnings
that rules can have; these meet the rules on a short hash, a full digest confirms the match, and
the longest matching rule decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Verdict, host and path of each rule.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages
), rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), best AS (
    SELECT host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
           max_by(verdict, length(rule_host || rule_path)) AS verdict
    FROM (SELECT DISTINCT host, path FROM parts) JOIN rules
      ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    GROUP BY host, path
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN best USING (host, path)
"""


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) as a table with these columns."""
    rows = [F.struct(*(F.lit(x).cast("string").alias(name) for x, name in zip(rule, ("verdict", "host", "path")))) for rule in rules]
    if not rows:
        return spark.createDataFrame([], "verdict string, host string, path string")
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.substring_index(_address(url), "/", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    address = _address(url)
    return F.substr(address, F.length(F.substring_index(address, "/", 1)) + 1)


def _address(url: Column) -> Column:
    """Host and path together: the part after the first ``://``, cut at ``?`` and ``#``."""
    found = F.instr(url, "://")
    after = F.when(found > 0, F.substr(url, found + 3)).otherwise("")
    return reduce(lambda text, end: F.substring_index(text, end, 1), "?#", after)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (its host and path in one string) and ``verdict``.

    ``rules`` has the columns verdict, host and path. A rule fits when the URL's host is its host
    or a subdomain of it, and the URL's path starts with its path. Of several, the longest rule
    decides, then the one with the longer host; of equal rules with different verdicts, ``block``
    comes before others, then the verdict that sorts first. Rules with a null are ignored.

    A null URL and one without ``://`` have an empty host and path. Without a fitting rule the
    verdict is ``default`` and the rule null. Repeated rows are all kept. Columns of ``pages``
    named like a result column, in any letter case, give way to it.
    """
    new = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{name}`") for name in pages.columns if name.lower() not in new]
    # The input's columns travel inside one struct, so that none can clash with a working column.
    parts = pages.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))

    rules = rules.select("verdict", "host", "path").na.drop().withColumn("labels", F.size(F.split("host", r"\."))).withColumn("depth", F.length("path"))
    order = F.struct(F.col("verdict") != "block", "verdict")
    rules = rules.groupBy("host", "path", "labels", "depth").agg(F.min_by("verdict", order).alias("verdict"))
    # Rules of a list have few shapes: so many labels in the host, so many characters in the path.
    shapes = rules.agg(F.collect_set(F.struct("labels", "depth"))).scalar()
    deepest = rules.agg(F.coalesce(F.max("depth"), F.lit(0))).scalar()

    # Only the part of a path that a rule can reach matters, so most URLs of a site are judged once.
    parts = parts.withColumn("deepest", deepest).withColumn("reach", F.substr("path", F.lit(1), "deepest")).drop("deepest")
    sites = parts.select("host", "reach").distinct().withColumn("shape", F.explode(shapes))
    suffix = F.expr("substring_index(host, '.', -shape.labels)")
    fits = (F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("reach") >= F.col("shape.depth"))
    asked = sites.where(fits).select("host", "reach", suffix.alias("rule_host"), F.substr("reach", F.lit(1), F.col("shape.depth")).alias("rule_path"))

    def digests(table: DataFrame, host: str, path: str) -> DataFrame:
        # No host holds a slash, but a path may be empty: the blank keeps the two apart.
        whole = table.withColumn("digest", F.sha2(F.concat_ws(" ", host, path), 256))
        return whole.withColumn("short", F.conv(F.substr("digest", F.lit(1), F.lit(8)), 16, 10).cast("long"))

    listed = digests(rules, "host", "path").select("short", F.col("digest").alias("listed"), "verdict", F.concat("host", "path").alias("rule"), F.length("host").alias("width"))
    found = digests(asked, "rule_host", "rule_path").join(listed, "short").where("digest = listed")
    best = found.groupBy("host", "reach").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "width")).alias("best"))
    judged = parts.join(best, ["host", "reach"], "left")
    names = [F.col(f"row.`{name}`") for name in pages.columns if name.lower() not in new]
    return judged.select(*names, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each page's host and path with the rule of ``RULES`` that decides and its verdict."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, RULES)).drop("url")

"""Loading, surrogate keys, CSV round trips, validation, publishing and month republishing."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from marketlens.plans import publish as P
from marketlens.plans import views as V
from marketlens.sources.schemas import COLUMN_LIMITS, FOREIGN_KEYS, PRIMARY_KEYS, SOURCE_SCHEMAS
from marketlens.sources.tables import read_tables


def _multiset(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _brute_force_rules(data_dir):
    raw = {n: pq.read_table(f"{data_dir}/{n}.parquet").to_pylist() for n in SOURCE_SCHEMAS}
    parents = {(p, pc): {r[pc] for r in raw[p]} for _, _, p, pc in FOREIGN_KEYS}
    counts = Counter()
    for name, rows in raw.items():
        contents = Counter(tuple(r.items()) for r in rows)
        if name in P.REPEATS_ALLOWED:
            items = [(dict(c), n) for c, n in contents.items()]
        else:
            items = [(dict(c), 1) for c in contents]
            counts[(name, "repeated_row")] += sum(n - 1 for n in contents.values())
        shared = Counter()
        if name in PRIMARY_KEYS:
            for r, _ in items:
                shared[tuple(r[k] for k in PRIMARY_KEYS[name])] += 1
        for r, n in items:
            rule = None
            if name in PRIMARY_KEYS:
                key = tuple(r[k] for k in PRIMARY_KEYS[name])
                if None in key or shared[key] > 1:
                    rule = "key"
            if rule is None and any(
                c == name and r[col] is not None and r[col] not in parents[(p, pc)] for c, col, p, pc in FOREIGN_KEYS
            ):
                rule = "reference"
            if rule is None and name == "customers" and r["customer_unique_id"] is None:
                rule = "required"
            if rule is None and any(r[c] is not None and len(r[c]) > lim for c, lim in COLUMN_LIMITS[name].items()):
                rule = "length"
            if rule:
                counts[(name, rule)] += n
    return {k: v for k, v in counts.items() if v}


def _files(root: str) -> dict[str, float]:
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            out[os.path.join(folder, n)] = os.path.getmtime(os.path.join(folder, n))
    return out


def test_views_registered_for_sql(spark, sf001):
    from marketlens.plans.quality import register_views

    register_views(spark, read_tables(spark, sf001))
    n = spark.sql("SELECT count(*) FROM v_reviews_clean").first()[0]
    assert n == V.latest_reviews(read_tables(spark, sf001).order_reviews).count()

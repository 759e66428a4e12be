"""Jobs whose result SQL cannot state are checked against plain-Python versions computed
directly from the Parquet rows (spelling normalization, iterative centroids) or against the
exact values their estimates must stay close to (distinct counts, quantiles)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from marketlens import jobs
from marketlens.functions.text import fold_text
from marketlens.operators.robust_centroid import EARTH_RADIUS_KM, robust_centroids


def _rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_fold_text_examples():
    assert fold_text("São Paulo ") == "sao paulo"
    assert fold_text("  SAO PAULO") == "sao paulo"
    # decomposed input: 'a' followed by a combining tilde
    assert fold_text("São Paulo") == "sao paulo"
    assert fold_text("sp") == "sp"
    assert fold_text(None) is None


def test_zip_city_spellings_brute_force(spark, data_dir):
    by_prefix: dict[str, Counter] = defaultdict(Counter)
    for r in _rows(data_dir, "geolocation"):
        if r["geolocation_city"] is not None:
            by_prefix[r["geolocation_zip_code_prefix"]][r["geolocation_city"]] += 1
    expected = {}
    for prefix, cities in by_prefix.items():
        if len(cities) < 2:
            continue
        norm = Counter()
        for city, n in cities.items():
            norm[fold_text(city)] += n
        top = min(norm.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        expected[prefix] = (len(cities), len(norm), top)
    got = {
        r["zip_code_prefix"]: (r["raw_spellings"], r["normalized_cities"], r["top_city"])
        for r in jobs.zip_city_spellings(spark, data_dir).collect()
    }
    assert got == expected


def _distance(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _robust(points, radius=50.0, max_rounds=20):
    def mean(sel):
        n = len(sel)
        return (float(sum(p[0] for p in sel)) / n, float(sum(p[1] for p in sel)) / n)

    fpoints = [(float(a), float(b)) for a, b in points]
    centre = mean(points)
    previous = set(range(len(points)))
    rounds, kept = 0, len(points)
    for r in range(1, max_rounds + 1):
        selection = {i for i, p in enumerate(fpoints) if _distance(p, centre) <= radius}
        if selection:
            centre = mean([points[i] for i in selection])
        rounds, kept = r, len(selection)
        if selection == previous:
            break
        previous = selection
    return centre, len(points), kept, rounds


def test_robust_zip_centroids_brute_force(spark, data_dir):
    groups = defaultdict(list)
    for r in _rows(data_dir, "geolocation"):
        lat, lng, prefix = r["geolocation_lat"], r["geolocation_lng"], r["geolocation_zip_code_prefix"]
        if prefix is not None and lat is not None and lng is not None:
            groups[prefix].append((lat, lng))
    got = {r["zip_code_prefix"]: r for r in jobs.robust_zip_centroids(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for prefix, points in groups.items():
        (lat, lng), samples, kept, rounds = _robust(points)
        row = got[prefix]
        assert (row["samples"], row["kept_samples"], row["rounds"]) == (samples, kept, rounds), prefix
        assert row["lat"] == pytest.approx(lat, abs=1e-9)
        assert row["lng"] == pytest.approx(lng, abs=1e-9)


def test_robust_centroid_discards_a_stray_sample(spark):
    # made-up samples: nine close together and one about 60 km north of them
    rows = [("p", 10.0 + i * 1e-4, 20.0) for i in range(9)] + [("p", 10.6, 20.0)]
    df = spark.createDataFrame(rows, "k string, lat double, lng double").selectExpr(
        "k", "cast(lat as decimal(18,15)) as lat", "cast(lng as decimal(18,15)) as lng"
    )
    (row,) = robust_centroids(df, "k", "lat", "lng", 15).collect()
    assert row["samples"] == 10 and row["kept_samples"] == 9
    assert row["lat"] == pytest.approx(10.0004, abs=1e-9)
    assert row["rounds"] == 2


def _facts(spark, data_dir):
    return {r["order_id"]: r for r in jobs.order_facts(spark, data_dir).collect()}


def test_approx_distinct_customers_within_bound(spark, data_dir):
    exact = defaultdict(set)
    for r in _facts(spark, data_dir).values():
        exact[r["order_month"]]
        if r["customer_unique_id"] is not None:
            exact[r["order_month"]].add(r["customer_unique_id"])
    got = {r["order_month"]: r["approx_customers"] for r in jobs.approx_distinct_customers_by_month(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for month, people in exact.items():
        n = len(people)
        assert (got[month] == 0) if n == 0 else abs(got[month] - n) <= 0.05 * n


def test_approx_seller_order_counts_within_bound(spark, data_dir):
    sellers = {r["seller_id"] for r in _rows(data_dir, "sellers")}
    orders = {r["order_id"] for r in _rows(data_dir, "order_headers")}
    exact = defaultdict(set)
    for r in _rows(data_dir, "order_items"):
        if r["seller_id"] in sellers and r["order_id"] in orders:
            exact[r["seller_id"]].add(r["order_id"])
    got = {r["seller_id"]: r["approx_orders"] for r in jobs.approx_seller_order_counts(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for seller, ids in exact.items():
        assert got[seller] >= 1 and abs(got[seller] - len(ids)) <= 0.05 * len(ids)


def test_approx_quantiles_within_rank_bound(spark, data_dir):
    values = defaultdict(list)
    for r in _facts(spark, data_dir).values():
        if r["delivery_days"] is not None:
            values[r["customer_state"]].append(r["delivery_days"])
    got = {r["customer_state"]: r for r in jobs.approx_delivery_days_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for state, vs in values.items():
        n = len(vs)
        row = got[state]
        assert row["delivered_orders"] == n
        for q, v in ((0.5, row["p50_days"]), (0.9, row["p90_days"])):
            assert v in vs
            assert sum(x < v for x in vs) < (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


def test_zip_centroid_drift_brute_force(spark, sf001):
    groups = defaultdict(list)
    for r in _rows(sf001, "geolocation"):
        lat, lng, prefix = r["geolocation_lat"], r["geolocation_lng"], r["geolocation_zip_code_prefix"]
        if prefix is not None and lat is not None and lng is not None:
            groups[prefix].append((lat, lng))
    got = {r["zip_code_prefix"]: r for r in jobs.zip_centroid_drift(spark, sf001).collect()}
    assert set(got) == set(groups)
    for prefix, points in groups.items():
        (lat, lng), samples, kept, _ = _robust(points)
        row = got[prefix]
        assert (row["samples"], row["kept_samples"]) == (samples, kept)
        mean = (float(row["mean_lat"]), float(row["mean_lng"]))
        assert row["drift_km"] == pytest.approx(_distance(mean, (lat, lng)), abs=2e-3)


def test_city_folding_udf_is_shipped_by_value(tmp_path):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from marketlens.functions.text import _text_folder

    blob = tmp_path / "fold.pkl"
    blob.write_bytes(cloudpickle.dumps(_text_folder()))
    # a fresh interpreter outside the repository cannot import the package
    check = (
        "import pickle, sys\n"
        "assert 'marketlens' not in sys.modules\n"
        f"fold = pickle.loads(open({str(blob)!r}, 'rb').read())\n"
        "print(fold('  SA\\u0303O Paulo '))\n"
    )
    out = subprocess.run([sys.executable, "-I", "-c", check], cwd=tmp_path, capture_output=True, text=True, check=True)
    assert out.stdout.strip() == "sao paulo"

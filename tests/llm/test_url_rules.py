"""URL verdicts against reference SQL and against plain string rules. All addresses are made up for the tests."""

from __future__ import annotations

import os

import duckdb
import pytest

from marketlens.llm.url_rules import URL_VERDICTS_SQL, judge_urls, rule_table, url_verdicts

RULES = [
    ("block", "net", "/"), ("allow", "a.net", "/x"), ("block", "b.a.net", "/"), ("allow", "net", "/x/yy"),
    ("block", "a.org", ""), ("allow", "a.org", ""), ("allow", "shop.a.org", "/ok"), ("block", None, "/"), ("odd", "a.com", "/é/"),
]
URLS = [
    None, "", "a.net/x", "://", "http://", "HTTP://A.NET/x", "http://a.net", "http://a.net?x=/x", "http://a.net/", "http://xa.net/x1",
    "http://b.a.net/x/yyy#z", "http://c.b.a.net/x", "http://a.org", "http://www.shop.a.org/ok/", "http://a.com/é/1", "http://a.com/e/1",
    "x?u=http://a.net/x", "http://.net/", "http://a..net/x\n?", "http://a.net:80/x", "http://É.a.net/q", "http://a.net/" + "x/" * 100_000,
]


def _expected(url: str | None) -> tuple:
    _, found, rest = (url or "").partition("://")
    address = rest.split("?")[0].split("#")[0] if found else ""
    host, slash, path = address.partition("/")
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path
    fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "none")))


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i % 7, u, "kept", "gone") for i, u in enumerate(URLS * 2)], "short int, url string, reach string, HOST string")
    got = judge_urls(pages, rule_table(spark, RULES), default="none")
    assert got.columns == ["short", "url", "reach", "host", "path", "rule", "verdict"]
    rows = got.collect()
    assert len(rows) == 2 * len(URLS) and {r["url"] for r in rows} == set(URLS)
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == _expected(r["url"])


def test_empty_tables(spark):
    pages = spark.createDataFrame([("http://a.net/x",)], "url string")
    assert judge_urls(pages, rule_table(spark, [])).collect()[0][1:] == ("a.net", "/x", None, "allow")
    assert judge_urls(pages.limit(0), rule_table(spark, RULES)).collect() == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_all_pages_match_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
    got = sorted(map(tuple, url_verdicts(spark, folder).collect()), key=repr)
    assert got == sorted(con.sql(URL_VERDICTS_SQL).fetchall(), key=repr)

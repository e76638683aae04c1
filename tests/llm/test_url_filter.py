from __future__ import annotations

import re

from supplier_mart.llm.url_filter import build_cascade, judge_urls, listed

ALLOW = [("com", "/"), ("www.example.com", "/en/")]
BLOCK = [("example.com", "/en/"), ("net", "/es/"), ("net", "/fr/")]
# Addresses made up for the test.
URLS = ["http://example.com/en/1", "https://WWW.Example.com/en/x?y#z", "http://a.www.example.com/en/",
        "http://example.com", "http://x.net/es/1", "http://x.net/esx", "https://notexample.com/en/1",
        "http://net/fr/", "nothing", None, "", "http://", "a://b://c.net/fr/1", "http://x.org/en/",
        "http://e.com?/en/", "http://É.com/", "http://" + "a." * 5000 + "net/es/", "http://.com/a",
        "http://com./a"]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, rules in (("allow", ALLOW), ("block", BLOCK))
            for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_matches_plain_rules(spark):
    pages = spark.createDataFrame([(i, u, "x", "x") for i, u in enumerate(URLS + URLS[:3])],
                                  "page_id long, url string, host string, keys string")
    got = judge_urls(pages, ALLOW, BLOCK).collect()
    assert {(r[0], tuple(r[1:])) for r in got} == {
        (i, expected(u)) for i, u in enumerate(URLS + URLS[:3])}
    assert judge_urls(pages.limit(0), ALLOW, BLOCK).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(30_000).selectExpr("cast(id as string) as key")
    keys = universe.where("key % 7 = 0")
    levels = build_cascade(keys, universe)
    assert len(levels) > 1
    rows = universe.selectExpr("xxhash64(key) as h", "key % 7 = 0 as listed").toPandas()
    assert (listed(levels, rows.h.to_numpy().view("uint64")) == rows.listed).all()
    assert sum(len(level.bits) for level in levels) < 30_000

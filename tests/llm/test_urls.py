"""URL rules against a direct comparison of hosts and paths."""

from __future__ import annotations

import re

from riskfold.llm import urls

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/e")]
URLS = ["http://www.example.com/en/1?q=/", "https://EXAMPLE.com/en/", "http://a.example.com/en", "http://example.com", "x://b.net/english#/",
        "http://net/e", "http://notexample.com/en/x", "no url", "", None, "http:///en/", "http://user@example.com:80/en/a", "http://a.com/" + "b/" * 5000]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0].lower()
    path = re.match("[^?#]*", rest[len(host):])[0]
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_same_as_comparison(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    judged = urls.judge_urls(pages, urls.rules_table(spark, RULES)).collect()
    assert sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in judged if r["rule"]) == sorted(
        (i, *expected(u)) for i, u in enumerate(URLS * 2) if expected(u)[2])
    assert len(judged) == 2 * len(URLS)
    assert {(r["host"], r["path"], r["verdict"]) for r in judged if not r["rule"]} == {(*expected(u)[:2], "allow") for u in URLS if not expected(u)[2]}

"""URL rules and the words of hosts."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lakedock.llm.url_filter import RULES, best_words, judge, page_verdicts
from lakedock.session import table_path

URLS = [
    None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/1?x#y", "http://example.net/EN/", "http://net", "http://net/", "http://x.org/fr/1",
    "http://planet/", "https://b.example.com/de/", "https://b.example.com/de", "http://h?q=/en/", "http://ÀB.example.org#/fr/", "a://b://c/d://e",
]


def plain(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(URLS)], "page_id bigint, url string, host int")
    got = {r.page_id: r for r in judge(pages, spark.createDataFrame([], "word string, n bigint")).collect()}
    for i, url in enumerate(URLS):
        host, path, rule = plain(url)
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, RULES.get(rule, "allow")), url


def test_unwanted_hosts_are_blocked_and_others_allowed(spark, sf_dir):
    rows = [r for r in page_verdicts(spark, sf_dir).collect() if r.rule is None]
    assert len(rows) > 50
    for r in rows:
        assert (r.verdict == "block") == bool(re.search("spam|pills|casino|bets|adult|ads-", r.host)), r
    assert spark.read.parquet(table_path(sf_dir, "pages")).count() == page_verdicts(spark, sf_dir).count()


def test_words_run_together(spark):
    rows = [(i, f"http://{h}.example/{i}") for i, h in enumerate(["cheappills", "gardenpath", "pillshop", "pathgarden"] * 5)]
    words = [("cheap", 40), ("pills", 10), ("pill", 12), ("shop", 30), ("garden", 50), ("path", 60), ("hop", 5), ("example", 9)]
    got = {r.host: r for r in judge(spark.createDataFrame(rows, "page_id bigint, url string"), spark.createDataFrame(words, "word string, n bigint")).collect()}
    assert sorted(got["cheappills.example"].host_words) == ["cheap", "example", "pills"]
    assert {h: r.verdict for h, r in got.items() if "pills." in h or "garden" in h} == {
        "cheappills.example": "block", "gardenpath.example": "allow", "pathgarden.example": "allow"}


@settings(max_examples=100, deadline=None)
@given(st.text("abc", max_size=9), st.dictionaries(st.text("abc", min_size=1, max_size=3), st.integers(1, 50)))
def test_words_make_up_the_label(label, counts):
    assert "".join(best_words(label, counts, 100)) == label

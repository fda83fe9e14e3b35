"""Source divergence against a plain count over all words and all pairs of sources."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from lakedock.llm.divergence import merge_price, share, source_divergence

SCHEMA = "doc_id bigint, lang string, source string, text string, term string, count string"


def plain(rows: list[tuple], least_docs: int = 3, top: int = 200) -> list[tuple]:
    words: dict[tuple, list[list[str]]] = {}
    for _, lang, source, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words.setdefault((lang or "", source or ""), []).append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
    out = []
    for lang in {g[0] for g in words}:
        holders = Counter(w for g, docs in words.items() if g[0] == lang for d in docs for w in set(d))
        kept = sorted(w for w, n in holders.items() if n >= least_docs)
        counts = {g[1]: Counter(w for d in docs for w in d if w in set(kept)) for g, docs in words.items() if g[0] == lang}
        whole = sum(counts.values(), Counter())

        def p(c: Counter, w: str) -> int:
            return 1 + 10**9 * (c[w] + 1) // (c.total() + len(kept))

        def f(x: int, y: int) -> int:
            return (x - y) * (x - y) // y

        for s in counts:
            others = [(sum(f(p(counts[s], w), p(counts[o], w)) for w in kept), o) for o in counts if o != s]
            marks = [(f(p(counts[s], w), p(whole, w)), w) for w in kept if counts[s][w] and p(counts[s], w) > p(whole, w)]
            for part, found, most in (("pair", others, None), ("term", marks, top)):
                ranked = sorted(found, key=lambda r: (-r[0], r[1].encode()))[:most]
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def documents() -> list[tuple]:
    rng = np.random.default_rng(5)
    vocabulary = ["the", "THE", "Über", "über", "naïve", "x1y", "日本", "don't", "ÉTÉ", "cat", "dog", "\x7fodd", "a_b", "zebra", "É"]
    rows = []
    for i in range(300):
        source, lang = f"s{min(int(rng.integers(0, 12)), 5)}", ["en", "de", None][int(rng.integers(0, 3))]
        text = " ".join(rng.choice(vocabulary, int(rng.integers(0, 30)), p=np.arange(1, 16) / 120))
        rows.append((i, lang, source, text))
    rows += [(400, "en", None, None), (401, "en", "wordless", "12 34"), (402, "xx", "only", "rare"), (403, "yy", "a", "one"), (404, "yy", "b", "")]
    return [(*r, "user", "column") for r in rows + rows[:20]]


@pytest.mark.parametrize("slice_terms", [4, 1 << 17])
def test_equals_a_plain_count(spark, slice_terms):
    rows = documents()
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), top_terms=5, slice_terms=slice_terms)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows, top=5)


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_large_counts_do_not_overflow():
    counts, total = np.array([0, 7_000_000_000_001, 9 * 10**14]), 10**15 + 7
    assert share(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_merging_is_symmetric_and_covers_one_sided_words():
    rng = np.random.default_rng(1)
    for n, m in product((0, 1, 50), (0, 3, 400)):
        a, b = ((np.sort(rng.choice(500, k, replace=False)), rng.integers(1, 99, k)) for k in (n, m))
        forth, back, merged = merge_price(a, b, (1000, 2000))
        assert merge_price(b, a, (2000, 1000)) == (back, forth, merged)
        x, y = dict(zip(*map(np.ndarray.tolist, a))), dict(zip(*map(np.ndarray.tolist, b)))
        pairs = [(share(x.get(i, 0), 1000), share(y.get(i, 0), 2000)) for i in x.keys() | y.keys()]
        assert (forth, merged) == (sum((p - q) ** 2 // q for p, q in pairs), len(pairs))

"""Ranked search against scores of every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from lakedock.llm.ranked_search import Ranking, Vectors, grow, ranked_search, search

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    counts = [(i, Counter(words(t))) for i, t, *_ in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in words(text))
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("tree_rows, leaf_rows", [(64, 4), (16384, 128)])
def test_equals_scoring_everything(spark, tree_rows, leaf_rows):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(150)] + ["Über", "ÉTÉ", "été", "THE", "the", "a_b", "日本"]
    texts = [" ".join(rng.choice(vocabulary, int(rng.integers(1, 40)))) for _ in range(400)]
    docs = list(enumerate(texts)) + [(1000 + i, texts[7]) for i in range(90)]
    docs += [(2000, None), (2001, ""), (2002, "!?"), (None, texts[3]), (2003, "w1 " * 20000)]
    items = [(i, " ".join(rng.choice(vocabulary, 12))) for i in range(15)]
    items += [(50, texts[7]), (51, texts[7]), (52, None), (53, "absent"), (54, "w1 w1 w1 the THE")]
    found = ranked_search(
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, n int, item_id int").repartition(3),
        spark.createDataFrame(items, "item_id bigint, text string"), 20, tree_rows=tree_rows, leaf_rows=leaf_rows)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items, 20)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0


def test_subtrees_below_the_bound_are_left_out():
    rng = np.random.default_rng(8)
    topic = np.repeat(np.arange(20), 100)
    ids = np.concatenate([np.arange(10) + 10 * t for t in topic])
    rows = Vectors(np.arange(2000), np.arange(0, 20001, 10), ids, rng.integers(500, 600, len(ids)))
    weight = np.ones(200)
    tree = grow(rows, weight, 50)
    item = np.zeros(200, np.int64)
    item[30:40] = 7
    best = Ranking(5)
    leaves = search(tree, item, weight, best)
    scores = rows.sums(item[rows.ids] * rows.values)
    assert best.keys.tolist() == np.lexsort((rows.keys, -scores))[:5].tolist()
    assert leaves < 16  # of 64

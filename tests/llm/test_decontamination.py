"""Benchmark items planted in invented documents, and the alignment against a plain table."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakedock.llm.decontamination import align, benchmark_matches

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghijklm", k=RNG.randint(2, 7))) for _ in range(400)]


def prose(n):
    return RNG.choices(VOCABULARY, k=n)


def matches(spark, texts, items):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, score int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = docs.select("doc_id", benchmark_matches(docs, benchmark).alias("m")).collect()
    return {(r.doc_id, m.item_id): m.score for r in rows for m in r.m}


def test_exact_edited_and_clean(spark):
    items = [prose(40), prose(25), prose(60)]
    edited = [w if i % 7 else "changed" for i, w in enumerate(items[0])]
    phrase = " ".join(items[2][10:16])
    texts = [
        " ".join(prose(3000) + items[0] + prose(3000)), ", ".join(x.upper() for x in edited), " ".join(items[0] + prose(5) + items[1]),
        *(" ".join(prose(50)) + " " + phrase + " " + " ".join(prose(50)) for _ in range(40)), None, "", " ".join(items[2]),
    ]
    found = matches(spark, texts, [" ".join(x) for x in items] + [None, "", "too short"])
    assert set(found) == {(0, 0), (1, 0), (2, 0), (2, 1), (len(texts) - 1, 2)}
    assert found[0, 0] == found[2, 1] == 1 and 0.6 < found[1, 0] < 0.9


def test_one_edited_copy_in_many_documents(spark):
    item = prose(40)
    edited = " ".join(w if i % 7 else "changed" for i, w in enumerate(item))
    texts = [" ".join(prose(50)) + " " + edited + " " + " ".join(prose(50)) for _ in range(50)]
    found = matches(spark, texts, [" ".join(item)])
    assert set(found) == {(d, 0) for d in range(50)} and min(found.values()) > 0.6


def test_item_repeated_far_apart_and_empty_benchmark(spark):
    item = prose(30)
    text = " ".join(item[:7] + prose(500) + item)
    assert matches(spark, [text, text], [" ".join(item)] * 2) == {(d, i): 1.0 for d in (0, 1) for i in (0, 1)}
    assert matches(spark, [text], []) == {}


def test_every_copy_that_aligns_is_found(spark):
    """All documents against all items, with words changed, left out and added at every distance."""
    items = [prose(n) for n in (12, 25, 40, 60)]
    texts = []
    for item in items:
        for every in range(3, 9):
            changed = [w if i % every else "changed" for i, w in enumerate(item)]
            shorter = [w for i, w in enumerate(item) if i % every]
            longer = [x for i, w in enumerate(item) for x in ((w,) if i % every else (w, "added"))]
            texts += [prose(60) + own + prose(60) for own in (changed, shorter, longer)]
    texts += [prose(200) for _ in range(20)]
    number = {w: i for i, w in enumerate({w for t in [*texts, *items] for w in t})}
    codes = [[np.array([number[w] for w in words], np.uint64) for words in side] for side in (texts, items)]
    want = {(d, i): s for d, text in enumerate(codes[0]) for i, item in enumerate(codes[1]) if (s := align(text, item)) >= 0.5}
    found = matches(spark, [" ".join(t) for t in texts], [" ".join(i) for i in items])
    assert found.keys() == want.keys() and len(want) > 60
    assert all(np.isclose(found[k], want[k]) for k in want)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), min_size=1, max_size=8))
def test_alignment_matches_plain_table(passage, item):
    table = np.zeros((len(item) + 1, len(passage) + 1))
    for i, x in enumerate(item, 1):
        for j, y in enumerate(passage, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if x == y else -0.5), table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
    assert np.isclose(align(np.array(passage, np.uint64), np.array(item, np.uint64)), table.max() / len(item))

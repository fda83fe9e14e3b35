"""Mixing to target weights: quotas, the flow against all alternatives, and what documents give."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakedock.llm.mixing import mix, mixed_documents, route, targets, word_count


def test_targets_reshare_what_a_source_cannot_give():
    assert targets([10, 100, 100], [3, 1, 2], 210, 2) == pytest.approx([20, 190 / 3, 380 / 3])
    assert targets([1, 2], [1, 1], 100, 2) == [2, 4] and targets([], [], 0, 2) == []


@settings(max_examples=80, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from([(0,), (1,), (0, 1)])), min_size=1, max_size=3), st.tuples(*[st.integers(0, 6)] * 2))
def test_route_is_the_cheapest_full_flow(sets, quotas):
    sizes, members = zip(*sets)

    def filled(given):
        return max(
            sum(min(q, sum(x)) for q, x in zip(quotas, zip(*split)))
            for split in product(*([(a, g - a) for a in range(g + 1) if (0 in m or not a) and (1 in m or a == g)] for g, m in zip(given, members))))

    def rank(given):
        return -filled(given), sum(max(0, g - c) for g, c in zip(given, sizes))

    best = min(rank(g) for g in product(*(range(2 * c + 1) for c in sizes)) if sum(g) == filled(g))
    got = route(sizes, members, quotas, 2)
    assert sum(got) == filled(got) and rank(got) == best


def test_sources_come_near_their_targets(spark, sf_dir):
    rows = mixed_documents(spark, sf_dir).collect()
    assert sorted(rows) == sorted(mixed_documents(spark, sf_dir).collect())
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)


def test_overlapping_null_and_empty(spark):
    rows = [(i, "word " * (i % 7), [None, "a", "b"][: 1 + i % 3]) for i in range(300)] + [(300, None, ["a"]), (300, None, ["a"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, of array<string>").withColumn("size", F.lit("x"))
    taken, sources = mix(docs, F.col("of"), word_count("text"), total_share=1)
    assert taken.count() == len(rows) and [s.source for s in sources.collect()] == ["a", "b", None]
    given = taken.agg(F.sum(word_count("text") * F.col("mix_copies"))).first()[0]
    assert given == pytest.approx(sum(i % 7 for i in range(300)), rel=0.02)
    empty, _ = mix(docs.limit(0), F.col("of"), word_count("text"))
    assert empty.collect() == []


def test_cut_in_the_lowest_range_of_the_order(spark):
    from pyspark.sql import functions as F

    from lakedock.llm.mixing import mix

    lowest = spark.range(1_000_000).where(F.shiftright(F.xxhash64(F.lit(0), "id"), 48) == -(1 << 15)).first()[0]
    docs = spark.createDataFrame([(lowest, "a", 10)], "doc_id bigint, source string, size bigint")
    taken, _ = mix(docs, F.array("source"), F.col("size"), total_share=0.5)
    assert [r["mix_copies"] for r in taken.collect()] == [0]


def test_clashing_names_and_documents_without_words(spark):
    rows = [(i, "ab"[i % 5 == 0], 0 if i % 3 == 0 else 10, i, "x", "y") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size int, mix_last bigint, mix_members string, `order` string")
    taken, _ = mix(docs, F.array("source"), F.col("size"))
    found = taken.collect()
    assert taken.columns == [*docs.columns, "mix_copies"] and len(found) == 300
    assert all(0 <= r.mix_copies <= 2 and r.mix_last == r.doc_id for r in found)

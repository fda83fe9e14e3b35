"""SimHash near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash

from lakedock.llm.simhash import fingerprint, near_duplicates, near_links, one_of_each


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    marks = [(i, plain_fingerprint(t)) for i, t in rows]
    least = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, x in marks:
            for j, y in marks:
                if (x ^ y).bit_count() <= 4 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return {(i, f"{x:016x}", least[i]) for i, x in marks}


def invented_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}É" for i in range(300)]
    base = [rng.choices(vocabulary, k=400) for _ in range(12)]
    texts = [None, "", " \t\n", "One", "one", "Two words", " ", "a b c d"]
    for words in base:
        for edits in range(6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return [(i * 3 % 101, t) for i, t in enumerate(texts)]


def test_matches_all_pairs(spark):
    rows = invented_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, fp string")
    got = near_duplicates(docs).collect()
    expected = plain_components(rows)
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)
    assert len({c for *_, c in expected}) < len(rows) - 20


def test_long_text_counts_every_shingle():
    text = " ".join(str(i * i % 977) for i in range(70_000))
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_chain_of_single_bits_is_one_component(spark):
    values = [(1 << i) - 1 for i in range(0, 60, 4)]
    links = near_links(spark.createDataFrame([(v,) for v in values], "fp bigint")).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert {v for link in links for v in link} == set(values)


def test_empty_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    rows = [(5, "same words here"), (5, "same words here"), (None, "same words here")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r.component_id for r in got] == [5, 5, 5]


def test_one_document_of_each_group_stays(spark):
    rows = invented_texts()
    docs = spark.createDataFrame([*rows, rows[9], rows[9], (None, "a text all alone"), (None, "another one alone")], "doc_id bigint, text string")
    kept = [tuple(r) for r in one_of_each(docs).collect()]
    first = {c for *_, c in plain_components(rows)}
    assert sorted((i for i, _ in kept if i is not None)) == sorted(first) and len(kept) == len(first) + 2

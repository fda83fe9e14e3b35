"""Language identification: held-out accuracy on invented languages, the convolution by hand, and odd texts."""

from __future__ import annotations

import numpy as np
import pytest

from lakedock.llm.language import WIDTHS, WINDOW, Network, fit_language, held_out, language, windows

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "schn ung eit ö pf", "cc": "жи ва на по ле", "dd": "ción que los ñ ar"}
"""Syllables of languages made up for the test."""


def text_of(lang: str, rng: np.random.Generator, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang].split(), 3)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    langs = rng.choice(list(SYLLABLES), 600, p=[0.7, 0.1, 0.1, 0.1])
    return [(i, text_of(lang, rng, int(rng.integers(3, 300))), str(lang)) for i, lang in enumerate(langs)]


def test_held_out_texts_are_recognised_and_odd_ones_defined(spark, rows):
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 !?\n", "bb"), (1003, text_of("cc", np.random.default_rng(1), 60000), None), (1004, "é", None)]
    docs = spark.createDataFrame([(*r, "x", 0.5) for r in rows + odd + rows[:5]], "doc_id bigint, text string, lang string, found string, score double")
    net = fit_language(docs.where(~held_out("doc_id")).selectExpr("doc_id as key", "text", "lang"), per_language=100)
    assert net.languages == sorted(SYLLABLES)
    found = docs.select("doc_id", "lang", held_out("doc_id").alias("held"), language(net, "text", spark).alias("f")).select("*", "f.*").toPandas()
    assert len(found) == len(rows) + len(odd) + 5
    found.columns = ["doc_id", "lang", "held", "f", "said", "sure"]
    known = found[found.held & (found.doc_id < 1000)]
    assert len(known) > 100 and (known.lang == known.said).mean() > 0.97
    assert found.sure.between(0, 1).all()
    said = dict(zip(found.doc_id, found.said))
    assert [said[i] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "cc"]
    assert said[1004] in SYLLABLES


def test_without_labels_every_text_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "key bigint, text string, lang string")
    net = fit_language(docs)
    assert net is None
    assert [tuple(r[0]) for r in docs.select(language(net, "text", spark)).collect()] == [("und", 0.0)] * 2


@pytest.mark.parametrize("size", [0, 1, 4, WINDOW - 1, WINDOW, WINDOW + 1, 5 * WINDOW + 3])
def test_windows_hold_every_run_of_bytes(size):
    text = bytes(np.random.default_rng(size).integers(33, 256, size, dtype=np.uint8))
    rows = [w.tobytes() for w in windows(text)]
    assert all(len(r) == WINDOW for r in rows)
    widest = max(WIDTHS)
    runs = {text[i:i + widest] for i in range(max(1, size - widest + 1))}
    assert all(any(run in r for r in rows) for run in runs)


def test_answers_are_those_of_a_plain_convolution():
    rng = np.random.default_rng(4)
    net = Network(["a"], rng.normal(size=(256, 3)), rng.normal(size=(5, 3, 2)), np.zeros(2), np.zeros((3, 1)))
    row = rng.integers(0, 256, (1, 12))
    want = [[sum(net.bytes[row[0, t + k]] @ net.filters[k, :, f] for k in range(5)) for f in range(2)] for t in range(8)]
    assert np.allclose(net.answers(row)[0], want)

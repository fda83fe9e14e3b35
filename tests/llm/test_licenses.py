"""License notices planted in invented text are found with their wording differences."""

from __future__ import annotations

import textwrap

from lakedock.llm.licenses import NOTICES, compare, license_notices

FILLER = "Ordinary prose without any notice. " * 30


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, license string")
    return license_notices(docs).collect()


def test_every_notice_is_found_in_place(spark):
    names = list(NOTICES)
    texts = [FILLER + "\n" + NOTICES[n] + "\n" + FILLER for n in names]
    rows = {r.doc_id: r for r in found(spark, texts)}
    assert [rows[i].license for i in range(len(names))] == names
    for i, name in enumerate(names):
        assert texts[i][rows[i].start:rows[i].end] == NOTICES[name].rstrip(".") and rows[i].differences == []


def test_inside_a_long_line_edited_and_twice(spark):
    edited = NOTICES["MIT permission"].replace("hereby", "herewith")
    rows = found(spark, [FILLER + NOTICES["MIT"] + " " + FILLER, FILLER + edited, f"{NOTICES['MIT']} and {NOTICES['GPL-3.0']}"])
    assert sorted((r.doc_id, r.license) for r in rows) == [(0, "MIT"), (1, "MIT permission"), (2, "GPL-3.0"), (2, "MIT")]
    assert [r.differences for r in rows if r.doc_id == 1] == [["hereby -> herewith"]]


def test_wrapped_notices(spark):
    names = list(NOTICES)
    texts = []
    for mark in ("", " * ", "# "):
        for name in names:
            lines = textwrap.wrap("Part of an invented tool that sorts pebbles by size. " + NOTICES[name], 72 - len(mark))
            texts.append(FILLER + "\n" + "\n".join(mark + line for line in lines) + "\n\n" + FILLER)
    rows = found(spark, texts)
    assert [(r.doc_id, r.license, r.differences) for r in sorted(rows)] == [(i, names[i % len(names)], []) for i in range(len(texts))]


def test_short_notice_beside_phrases_of_long_ones(spark):
    text = (
        "Pebble is free software: you can sort with it. Released under the MIT License. Its associated documentation files "
        "explain the rest. You may obtain a copy of the pebbles in use in source and binary forms."
    )
    assert [(r.license, r.share) for r in found(spark, [text])] == [("MIT", 1.0)]


def test_many_notices_in_a_row_are_each_found_once(spark):
    text = "\n".join(f"{i} {NOTICES[name]}" for i in range(12) for name in ("MIT permission", "MIT", "BSD"))
    rows = found(spark, [text])
    assert len({r.start for r in rows}) == len(rows) == 36 and all(r.share == 1 for r in rows)


def test_no_notice(spark):
    texts = [None, "", "Her driving license expired last week.", "license " * 3000, FILLER]
    assert found(spark, texts) == []


def test_different_version_is_a_difference():
    share, *_, changes = compare("licensed under the apache license, version 1.1", NOTICES["Apache-2.0"])
    assert share < 1 and changes == ["2.0 ->"]


def test_other_versions_and_variants_keep_their_own_name(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": None,
        "Licensed under the Apache License, Version 1.1.": None,
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC 3.0.": None,
        "Released under the ISC License.": "ISC",
        "Released under the BSL License.": None,
    }
    rows = {r.doc_id: r.license for r in found(spark, [f"{FILLER}\n{t}\n{FILLER}" for t in texts])}
    assert [rows.get(i) for i in range(len(texts))] == list(texts.values())


def test_a_notice_without_the_usual_words_is_found(spark):
    docs = spark.createDataFrame([(1, FILLER + "Everybody may sort these pebbles freely. " + FILLER)], "doc_id bigint, text string")
    assert [r.license for r in license_notices(docs, {"Pebble": "Everybody may sort these pebbles freely."}).collect()] == ["Pebble"]

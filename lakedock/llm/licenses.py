"""License notices in documents, found by how well each known notice helps to compress a passage.

Passages around the words that every notice uses are compressed alone and with
each notice as a raw zstandard dictionary.  The notices that save most are
compared word by word with the passage first, which confirms one and lists the
wording that differs; the others follow unless one of the first is unchanged.
Line ends and comment marks inside a notice do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.session import table_path

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ),
    "MIT": "Released under the MIT License.",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation"
    ),
    "ISC": "Released under the ISC License.",
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
}
"""Wording of the notices looked for, by the name they are reported under."""

LICENSE_NAMES = (
    "Apache License, Version 2.0", "GNU General Public License, version 3", "GNU General Public License, version 2",
    "GNU Lesser General Public License, version 3", "GNU General Public License", "GNU Lesser General Public License",
    "MIT License", "ISC License", "CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC BY-ND 4.0", "CC BY-NC-SA 4.0",
)
"""Names with version and variant; a notice that holds one is only reported where the name is unchanged."""

USUAL_CUES = ("licen[cs]e", "permission is", "hereby granted", "redistribut")
"""Wording that most notices hold; only text around cues is compared."""

BREAK = r"[ \t\r]*\n[\W_]*"
WORD = re.compile(rf"[^\W_]+(?:(?:\.|-(?:{BREAK})?)[^\W_]+)*")
"""Words keep inner points and hyphens, also a hyphen at a line end."""


def cue_pattern(notices: Iterable[str]) -> str:
    """A pattern that every notice matches: the usual cues, and the longest words of notices without any."""
    usual = "|".join(USUAL_CUES)
    others = {w for n in notices if not re.search(usual, n, re.I) for w in sorted(WORD.findall(n), key=len)[-3:]}
    return "(?i)" + "|".join([usual, *map(re.escape, sorted(others))])


def plain_words(text: str) -> str:
    """The words of a text in lower case between single blanks, whatever marks and line ends part them."""
    return " ".join(["", *(re.sub(BREAK, "", w).lower() for w in WORD.findall(text)), ""])


def names_in(notice: str, names: Iterable[str]) -> list[str]:
    """The longest of ``names`` that a notice holds, as plain words."""
    held = sorted((n for n in map(plain_words, names) if n in plain_words(notice)), key=len)
    return held[-1:]


def passages(text: str, reach: int, cues: str) -> Iterator[tuple[int, int]]:
    """Spans of ``reach`` characters on either side of a cue, across lines; spans that overlap are one up to a length of ``4 * reach``."""
    start = end = -1
    for cue in re.finditer(cues, text):
        lo, hi = max(0, cue.start() - reach), min(len(text), cue.end() + reach)
        if lo <= end and hi - start <= 4 * reach:
            end = max(end, hi)
        else:
            if end >= 0:
                yield start, end
            start, end = lo, hi
    if end >= 0:
        yield start, end


def compare(passage: str, notice: str) -> tuple[float, int, int, list[str]]:
    """Share of the notice's words found in order, the span they cover, and the wording that differs inside it."""
    found = list(WORD.finditer(passage))
    a, b = ([re.sub(BREAK, "", w[0]).lower() for w in words] for words in (WORD.finditer(notice), found))
    core = SequenceMatcher(None, a, b, autojunk=False).find_longest_match()
    slack = len(a) // 5
    lo, hi = max(0, core.b - core.a - slack), core.b - core.a + len(a) + slack
    found, b = found[lo:hi], b[lo:hi]
    steps = [s for s in SequenceMatcher(None, a, b, autojunk=False).get_opcodes()]
    same = [s for s in steps if s[0] == "equal"]
    if not same:
        return 0.0, 0, 0, []
    first, last = same[0], same[-1]
    changes = [
        f"{' '.join(a[i:j])} -> {' '.join(b[k:m]) if first[3] <= k <= last[4] and m <= last[4] else ''}".strip()
        for kind, i, j, k, m in steps if kind != "equal" and (i < j or first[3] <= k and m <= last[4])
    ]
    share = sum(j - i for _, i, j, _, _ in same) / max(len(a), last[4] - first[3])
    return share, found[first[3]].start(), found[last[4] - 1].end(), changes


def license_notices(
    docs: DataFrame, notices: dict[str, str] = NOTICES, names: Sequence[str] = LICENSE_NAMES, least_share: float = 0.8, candidates: int = 3,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``[doc_id, license, start, end, saved, share, differences]``: one row per notice found in a text.

    ``start`` and ``end`` are character offsets; ``saved`` is the share of the
    passage's compressed size that the notice saves.  The ``candidates`` best
    savers of a passage are compared with it word by word, and all others too if
    none of them is there unchanged; the closest one with at least
    ``least_share`` of its words is reported.  The license's name, one of
    ``names``, has to be there word for word, so another version or variant is
    reported under its own name or not at all.  Null and empty texts give no
    row, and repeated rows report their notices again.
    """
    cues = cue_pattern(notices.values())
    fixed = {name: names_in(text, names) for name, text in notices.items()}
    reach = max(map(len, notices.values()), default=0) * 5 // 4 + 40  # room for comment marks and indents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone = zstandard.ZstdCompressor(level=9)
        given = {
            name: zstandard.ZstdCompressor(
                level=9, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for name, text in notices.items()
        }

        def check(passage: str, name: str) -> tuple[float, int, int, list[str], str]:
            share, start, end, changes = compare(passage, notices[name])
            named = all(n in plain_words(passage[start:end]) for n in fixed[name])
            return share if named else 0.0, start, end, changes, name

        def closest(passage: str) -> tuple[float, tuple[float, int, int, list[str], str]]:
            raw = passage.encode("utf-8", "replace")
            size = len(alone.compress(raw))
            saved = {name: 1 - len(c.compress(raw)) / size for name, c in given.items()}
            ranked = sorted(saved, key=lambda name: (-saved[name], name))
            checked = [check(passage, name) for name in ranked[:candidates]]
            if all(c[0] < 1 for c in checked):
                checked += [check(passage, name) for name in ranked[candidates:]]
            best = max(checked, key=lambda c: (c[0], len(notices[c[4]])))
            return saved[best[4]], best

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                spans, done = list(passages(text, reach, cues)), 0
                for (first, last), (following, _) in zip(spans, [*spans[1:], (len(text), 0)]):
                    left = [(max(first, done), last)]
                    while left:
                        lo, hi = left.pop()
                        if lo < hi and re.search(cues, text[lo:hi]):
                            saved, (share, start, end, changes, name) = closest(text[lo:hi])
                            if share >= least_share:
                                left += [(lo, lo + start), (lo + end, hi)]
                                if lo + start < following:  # else the next passage holds it whole
                                    rows.append((doc_id, name, lo + start, lo + end, saved, share, changes))
                                    done = max(done, lo + end)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (batch.schema.types[0], pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string())))],
                    ["doc_id", "license", "start", "end", "saved", "share", "differences"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").rlike(cues))
    return rows.mapInArrow(
        run, f"doc_id {kind}, license string, start bigint, end bigint, saved double, share double, differences array<string>")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(spark.read.parquet(table_path(base_dir, "documents")))

"""One CSV file parsed in parts: the same records as one pass, wherever it is cut."""

from __future__ import annotations

import os

import pytest
from lakedock.sources.large_csv import HeaderError, load_large_csv

# Made-up CSV text, some of it broken on purpose.
PIECES = ['"', '""', ",", "\n", "\r\n", "a", "é日", ' "', '"x,\n""y""\n"', ",,", "plain text", '"\n\n"']


def write(folder: str, body: bytes) -> str:
    path = os.path.join(folder, "large.csv")
    with open(path, "wb") as f:
        f.write(body)
    return path


def test_null_and_empty_text_stay_apart_and_a_bad_file_keeps_the_table(spark, tmp_folder):
    schema, target = "id bigint, note string", ("largetest", "t", f"{tmp_folder}/versions")
    table = load_large_csv(spark, write(tmp_folder, b'id,note\n1,\n2,""\n3, x \n,"4\n"\n'), schema, *target, part_bytes=5)
    want = [(1, None), (2, ""), (3, " x "), (None, "4\n")]
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(want, key=repr)
    for body in (b"", b"id\n1\n", b"id,note\n1,a,b\n", b"id,note\nx,a\n"):
        with pytest.raises(HeaderError if b"note" not in body else Exception):
            load_large_csv(spark, write(tmp_folder, body), schema, *target)
    assert spark.table("largetest.t").count() == 4

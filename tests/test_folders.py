"""Real folders: listing without recursion, byte-for-byte copies, the folder watcher, single CSV loads."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from lakedock.plans import listing
from lakedock.sources import folders

# Made-up partner files for the tests.
FILES = {
    "a.csv": b"id,x\n1,a\n",
    "c.parquet": b"PAR1 not really parquet PAR1",
    "with space.csv": b"id\n2\n",
    "br[1].csv": b"id\n3\n",
    "_e.csv": b"id\n4\n",
    ".f.csv": b"id\n5\n",
    "empty.csv": b"",
    "B.CSV": b"id\n6\n",
    "d.txt": b"prose\n",
}
LANDED = {"a.csv", "c.parquet", "with space.csv", "br[1].csv", "_e.csv", ".f.csv", "empty.csv"}


@pytest.fixture()
def source(tmp_folder):
    folder = os.path.join(tmp_folder, "remote")
    os.makedirs(os.path.join(folder, "sub"))
    for name, body in FILES.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(body)
    with open(os.path.join(folder, "sub", "g.csv"), "wb") as f:
        f.write(b"id\n7\n")
    return folder


def test_listing_does_not_descend(spark, source):
    names = {r["name"]: r for r in folders.list_files(spark, source).collect()}
    assert set(names) == set(FILES) | {"sub/"}
    assert names["empty.csv"]["size"] == 0 and not names["sub/"]["is_file"]


def test_ingest_directory_lands_bytes_and_reruns_replace(spark, source, tmp_folder):
    root = os.path.join(tmp_folder, "landing")
    receipts = os.path.join(tmp_folder, "receipts")
    got = listing.ingest_directory(spark, source, root, receipts, run_id=1)
    assert {r["entry_name"] for r in got.collect()} == LANDED
    for name in LANDED:
        with open(os.path.join(root, "raw", name), "rb") as f:
            assert f.read() == FILES[name]
    assert all(r["worker"] for r in got.collect())
    with open(os.path.join(source, "a.csv"), "wb") as f:
        f.write(b"id,x\n9,z\n")
    again = listing.ingest_directory(spark, source, root, receipts, run_id=1)
    assert again.count() == len(LANDED)
    with open(os.path.join(root, "raw", "a.csv"), "rb") as f:
        assert f.read() == b"id,x\n9,z\n"
    assert os.path.exists(os.path.join(source, "a.csv"))
    listing.ingest_directory(spark, source, root, receipts, run_id=2, prefix="")
    assert os.path.exists(os.path.join(root, "a.csv"))
    assert spark.read.parquet(receipts).where(F.col("run_id") == 1).count() == len(LANDED)


def test_csv_strings_keep_quoted_fields(spark, tmp_folder):
    path = os.path.join(tmp_folder, "q.csv")
    with open(path, "wb") as f:
        f.write(b'a,b\n"x, ""y""","line\nbreak"\n')
    rows = folders.read_csv_strings(spark, path).collect()
    assert [tuple(r) for r in rows] == [('x, "y"', "line\nbreak")]


def test_folder_watch_lands_each_version_once(spark, tmp_folder):
    from lakedock.streaming.ingest_stream import run_folder_watch

    folder = os.path.join(tmp_folder, "remote")
    os.makedirs(folder)
    root, receipts, ckpt = (os.path.join(tmp_folder, n) for n in ("landing", "receipts", "ckpt"))

    def write(name, body, when):
        path = os.path.join(folder, name)
        with open(path, "wb") as f:
            f.write(body)
        os.utime(path, (when, when))

    write("a.txt", b"one", 1_700_000_000)
    write("_b.csv", b"", 1_700_000_001)
    run_folder_watch(spark, folder, root, receipts, ckpt)
    write("a.txt", b"two!", 1_700_000_050)
    landed_batches = []
    got = run_folder_watch(spark, folder, root, receipts, ckpt, on_landed=lambda r: landed_batches.append(r.count()))
    rows = sorted((r["name"], r["size"], r["status"]) for r in got.collect())
    assert rows == [("_b.csv", 0, "landed"), ("a.txt", 3, "landed"), ("a.txt", 4, "landed")]
    with open(os.path.join(root, "sftp", "a.txt"), "rb") as f:
        assert f.read() == b"two!"
    assert landed_batches == [1]


def test_folder_watch_lands_files_that_keep_an_old_time(spark, tmp_folder):
    from lakedock.streaming.ingest_stream import run_folder_watch

    folder = os.path.join(tmp_folder, "remote")
    os.makedirs(folder)
    for name, when in (("new.txt", 1_700_000_000), ("old.txt", 1_600_000_000)):
        path = os.path.join(folder, name)
        with open(path, "wb") as f:
            f.write(b"x")
        os.utime(path, (when, when))
        got = run_folder_watch(spark, folder, *(os.path.join(tmp_folder, n) for n in ("landing", "receipts", "ckpt")))
    assert sorted((r["name"], r["status"]) for r in got.collect()) == [("new.txt", "landed"), ("old.txt", "landed")]

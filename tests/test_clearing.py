"""Clearing remote folders: a stop at any point and a rerun lose no file and leave no stored source."""

from __future__ import annotations

import os

import pytest

from lakedock.plans import clearing

FILES = "entry_id bigint, host_alias string, remote_dir string, entry_name string, content_id bigint, size_bytes bigint, path string"


@pytest.mark.parametrize("stop", [None, "uploads", "intents", "deleting", "deleted"])
def test_stop_and_rerun(spark, tmp_folder, monkeypatch, stop):
    rows = []
    for i, (name, content) in enumerate([("a.csv", 10), ("b.txt", 11), ("b.txt", 12), ("gone.csv", 13), ("odd name %20[x].csv", 14), ("null.csv", None)]):
        path = f"{tmp_folder}/source-{i}"
        if content not in (13, None):
            with open(path, "wb") as f:
                f.write(b"body %d" % content)
        rows.append((i, "h", "/out", name, content, 7, path))
    files = spark.createDataFrame(rows, FILES)
    versions = spark.createDataFrame([("raw/a.csv", 10), ("raw/b.txt", 99), ("other/b.txt", 11)], "object_id string, content_id bigint")
    bucket, log = f"{tmp_folder}/bucket", f"{tmp_folder}/log"

    def delete(due) -> None:
        for i, r in enumerate(due.orderBy("entry_id").collect()):
            assert r.entry_id == 0 or os.path.exists(f"{bucket}/versions/{r.entry_id}")
            if os.path.exists(r.path):
                os.remove(r.path)
            if stop == "deleting" and i == 1:
                raise InterruptedError

    if stop:
        with monkeypatch.context() as patch:
            whole = clearing.record

            def record(rows, location):
                if location.endswith(stop):
                    raise InterruptedError
                return whole(rows, location)

            patch.setattr(clearing, "record", record)
            with pytest.raises(InterruptedError):
                clearing.clear_folders(files, versions, bucket, log, delete)
            stop = None
    for _ in range(2):
        found = clearing.clear_folders(files, versions, bucket, log, delete)
        assert {r.entry_id: r.outcome for r in found.collect()} == {
            0: "stored", 1: "uploaded", 2: "uploaded", 3: "failed", 4: "uploaded", 5: "failed"}
    assert not any(os.path.exists(r[-1]) for r in rows)
    for i in (1, 2, 4):
        with open(f"{bucket}/versions/{i}", "rb") as f:
            assert f.read() == b"body %d" % rows[i][4]

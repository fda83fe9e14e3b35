"""Listings, transfers and landing: DuckDB comparisons, byte-for-byte copies and change feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakedock.operators import listing as ops
from lakedock.plans import listing as plans
from lakedock.sources import sinks
from lakedock.sources.tables import FILE_BODIES_SCHEMA, REMOTE_LISTING_SCHEMA
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


CASES = [
    ("list_remote_files", plans.LIST_REMOTE_FILES_SQL),
    ("filter_data_files", plans.FILTER_DATA_FILES_SQL),
    ("landing_uri", plans.LANDING_URI_SQL),
    ("daily_ingest_volume", plans.DAILY_INGEST_VOLUME_SQL),
    ("skipped_entries_report", plans.SKIPPED_ENTRIES_REPORT_SQL),
    ("transfer_latency_by_run", plans.TRANSFER_LATENCY_BY_RUN_SQL),
    ("worker_load_balance", plans.WORKER_LOAD_BALANCE_SQL),
    ("reconcile_listing_transfers", plans.RECONCILE_LISTING_TRANSFERS_SQL),
    ("landing_folder_state", plans.LANDING_FOLDER_STATE_SQL),
    ("landing_collisions", plans.LANDING_COLLISIONS_SQL),
    ("ingest_audit_receipts", plans.INGEST_AUDIT_RECEIPTS_SQL),
    ("remote_folder_freshness", plans.REMOTE_FOLDER_FRESHNESS_SQL),
    ("partial_upload_completion", plans.PARTIAL_UPLOAD_COMPLETION_SQL),
    ("ingest_remote_folders", plans.INGEST_REMOTE_FOLDERS_SQL),
    ("remote_folder_changes", plans.REMOTE_FOLDER_CHANGES_SQL),
    ("incremental_ingest_changes", plans.INCREMENTAL_INGEST_CHANGES_SQL),
]


@pytest.mark.parametrize("name, sql", CASES)
def test_matches_duckdb(spark, sf_dir, con, name, sql):
    assert_same(getattr(plans, name)(spark, sf_dir), con, sql)


@pytest.mark.parametrize("name, sql", CASES)
def test_odd_tables_match_duckdb(spark, odd_dir, name, sql):
    assert_same(getattr(plans, name)(spark, odd_dir), duck(odd_dir), sql)


T0 = dt.datetime(2026, 3, 2, 2, 0, tzinfo=dt.timezone.utc)


def entry(entry_id, run_id, name, kind="file", size=1, day=0, content_id=None, host="h", folder="/out"):
    listed = T0 + dt.timedelta(days=day)
    return (entry_id, run_id, listed, host, folder, name, kind, None if kind == "dir" else size, listed,
            content_id if content_id is not None else (None if kind == "dir" else entry_id))


def listing_of(spark, rows):
    return spark.createDataFrame(rows, REMOTE_LISTING_SCHEMA)


def test_failed_copy_fails_the_run(spark, tmp_folder):
    rows = [entry(1, 1, "a.csv", content_id=99)]
    bodies = spark.createDataFrame([(10, b"x")], FILE_BODIES_SCHEMA)
    with pytest.raises(plans.IngestError):
        plans.ingest(spark, listing_of(spark, rows), bodies, os.path.join(tmp_folder, "l"), os.path.join(tmp_folder, "r"))
    assert not os.path.exists(os.path.join(tmp_folder, "r"))


def test_prefix_forms(spark):
    df = spark.createDataFrame([("a.csv",)], "entry_name string")
    from lakedock.functions.paths import landing_uri

    got = df.select(
        landing_uri("entry_name", "lz", "raw").alias("a"),
        landing_uri("entry_name", "lz", "/raw/").alias("b"),
        landing_uri("entry_name", "lz", "").alias("c"),
    ).first()
    assert tuple(got) == ("lz/raw/a.csv", "lz/raw/a.csv", "lz/a.csv")


def test_folder_change_feed(spark):
    rows = [
        entry(1, 1, "a.csv", size=1, day=0), entry(2, 1, "b.csv", size=1, day=0),
        entry(3, 2, "a.csv", size=2, day=1), entry(4, 2, "c.csv", size=1, day=1),
        entry(5, 2, "c.csv", size=5, day=1),
    ]
    got = {(r["run_id"], r["entry_name"]): (r["change"], r["size_bytes"])
           for r in ops.remote_folder_changes(listing_of(spark, rows)).collect()}
    assert got == {(2, "a.csv"): ("changed", 2), (2, "c.csv"): ("added", 5), (2, "b.csv"): ("removed", 1)}
    inc = {(r["run_id"], r["entry_name"]): r["change"] for r in ops.incremental_ingest_changes(listing_of(spark, rows)).collect()}
    assert inc == {(1, "a.csv"): "new", (1, "b.csv"): "new", (2, "a.csv"): "changed", (2, "c.csv"): "new"}


def test_identical_contents_groups_equal_bodies(spark):
    rows = [entry(1, 1, "a.csv", content_id=1), entry(2, 1, "b.csv", content_id=2), entry(3, 1, "c.csv", content_id=3),
            entry(4, 1, "e1.csv", content_id=4), entry(5, 1, "e2.csv", content_id=5)]
    bodies = spark.createDataFrame([(1, b"same\n"), (2, b"same\n"), (3, b"other\n"), (4, b""), (5, b"")], FILE_BODIES_SCHEMA)
    got = {(r["bytes"], r["versions"], r["names"]) for r in ops.identical_file_contents(listing_of(spark, rows), bodies).collect()}
    assert got == {(5, 2, 2), (0, 2, 2)}


def test_suspect_files(spark):
    rows = [entry(1, 1, "a.csv", size=3, content_id=1), entry(2, 1, "b.csv", size=9, content_id=2),
            entry(3, 1, "c.csv", size=0, content_id=3), entry(4, 1, "d.csv", size=2, content_id=4)]
    bodies = spark.createDataFrame([(1, b"ok\n"), (2, b"no newline"), (3, b""), (4, b"\xff\n")], FILE_BODIES_SCHEMA)
    got = {r["content_id"]: (r["empty"], r["size_mismatch"], r["no_final_newline"], r["bad_utf8"], r["flagged"])
           for r in ops.suspect_file_report(listing_of(spark, rows), bodies).collect()}
    assert got == {1: (False, False, False, False, False), 2: (False, True, True, False, True),
                   3: (True, False, False, False, True), 4: (False, False, False, True, True)}


def test_event_generations_increase(spark, sf_dir):
    events = plans.emit_file_events(spark, sf_dir)
    from pyspark.sql import Window

    w = Window.partitionBy("object_id").orderBy("event_time", "run_id")
    bad = events.withColumn("prev", F.lag("generation").over(w)).where(F.col("prev") >= F.col("generation"))
    assert bad.count() == 0
    assert events.select("run_id", "object_id").distinct().count() == events.count()


def test_receipts_rerun_on_another_day_replaces_the_run(spark, tmp_folder):
    schema = "run_id bigint, entry_name string, copied_at timestamp"
    at = os.path.join(tmp_folder, "receipts")
    day1 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    day2 = day1 + dt.timedelta(days=1)
    plans.write_receipts(spark.createDataFrame([(1, "a.csv", day1), (2, "b.csv", day1)], schema), at, "copied_at")
    plans.write_receipts(spark.createDataFrame([(1, "a2.csv", day2)], schema), at, "copied_at")
    got = sorted((r["run_id"], r["entry_name"]) for r in spark.read.parquet(at).collect())
    assert got == [(1, "a2.csv"), (2, "b.csv")]
    for day in (day1 - dt.timedelta(days=5), day2, day1):  # alone in its day at first
        plans.write_receipts(spark.createDataFrame([(3, f"{day.day}.csv", day)], schema), at, "copied_at")
    assert [r.entry_name for r in spark.read.parquet(at).where("run_id = 3").collect()] == ["2.csv"]


def test_every_listed_copy_is_made_and_a_failure_stays_in_its_run(spark, tmp_folder):
    rows = [entry(1, 1, "a.csv", content_id=10), entry(2, 2, "a.csv", content_id=11), entry(3, 2, "b.csv", content_id=99), *(
        entry(10 + i, 3, f"c{i}.csv", content_id=100 + i) for i in range(7))]
    bodies = spark.createDataFrame([(10, b"first"), (11, b"second")], FILE_BODIES_SCHEMA)
    root, receipts = os.path.join(tmp_folder, "l"), os.path.join(tmp_folder, "r")
    with pytest.raises(plans.IngestError) as failure:
        plans.ingest(spark, listing_of(spark, rows), bodies, root, receipts)
    outcomes = spark.read.parquet(str(failure.value).rsplit(" ", 1)[1])
    assert outcomes.count() == 10 and outcomes.where("error is not null").count() == 8
    assert [(r.run_id, r.entry_name) for r in spark.read.parquet(receipts).collect()] == [(1, "a.csv")]
    with open(os.path.join(root, "raw", "a.csv"), "rb") as f:
        assert f.read() == b"first"


def test_partial_upload_whose_final_name_was_listed_only_before(spark):
    from lakedock.operators.listing import partial_upload_completion

    rows = [entry(1, 1, "a.csv", day=1), entry(2, 2, "a.csv.part", day=2)]
    assert [(r.entry_name, r.completed) for r in partial_upload_completion(listing_of(spark, rows)).collect()] == [("a.csv.part", False)]


def test_a_rerun_sends_no_file_event_twice(spark, small_dir, tmp_folder):
    folder = f"{tmp_folder}/events"
    events = plans.emit_file_events(spark, small_dir, folder)
    plans.emit_file_events(spark, small_dir, folder)
    sent = sinks.read_events(spark, folder)
    assert sent.count() == events.count() == sent.select("object_id", "generation").distinct().count() > 0

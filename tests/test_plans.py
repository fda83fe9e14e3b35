"""Physical plans: filters reach the scan, and jobs without a Python step run entirely in the JVM."""

from __future__ import annotations

import pytest

from lakedock.plans import encoding, listing, notices, orders

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        encoding.label_encode_auto, encoding.fit_label_mappings, encoding.top_values_per_column,
        notices.route_events, notices.bucket_object_state, notices.quarantine_bad_notices,
        notices.verify_landed_checksums, listing.remote_folder_changes, listing.reconcile_listing_transfers,
        orders.latest_order_versions,
    ],
)
def test_no_python_in_the_plan(spark, small_dir, job):
    plan = executed(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_finalize_filter_reaches_the_scan(spark, small_dir):
    plan = executed(notices.filter_finalized(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "eventType" in scan and "OBJECT_FINALIZE" in scan


def test_listing_scan_reads_only_needed_columns(spark, small_dir):
    plan = executed(listing.daily_ingest_volume(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema:")[1]
    assert "content_id" not in read and "entry_id" not in read


def test_top_values_cut_before_the_exchange(spark, small_dir):
    plan = executed(encoding.top_values_per_column(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan

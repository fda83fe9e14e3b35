"""Order versions: DuckDB comparisons and the incremental daily merge against its end state."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakedock.operators import orders as ops
from lakedock.plans import orders as plans
from lakedock.sources.tables import order_results
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("base", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize(
    "name, sql",
    [
        ("latest_order_versions", plans.LATEST_ORDER_VERSIONS_SQL),
        ("dedupe_order_exports", plans.DEDUPE_ORDER_EXPORTS_SQL),
        ("upsert_order_results", plans.UPSERT_ORDER_RESULTS_SQL),
    ],
)
def test_matches_duckdb(spark, request, base, name, sql):
    base_dir = request.getfixturevalue(base)
    assert_same(getattr(plans, name)(spark, base_dir), duck(base_dir), sql)


def test_daily_merge_equals_end_state_and_reruns_change_nothing(spark, odd_dir, tmp_folder):
    rows = order_results(spark, odd_dir)
    location = f"{tmp_folder}/orders"
    merged = plans.upsert_batches(spark, rows, location)
    expected = plans.upsert_order_results(spark, odd_dir)
    assert rows_of_spark(merged.select(*expected.columns)) == rows_of_spark(expected)
    again = plans.upsert_batches(spark, rows, location)
    assert rows_of_spark(again.select(*expected.columns)) == rows_of_spark(expected)


ROW = st.tuples(st.integers(1, 4), st.integers(0, 3), st.integers(0, 2), st.integers(0, 23))
SCHEMA = "order_id bigint, result_seq int, updated_at timestamp, patient_id bigint, result_status_common_key string"


def versions(rows):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return [(o, s, t0 + dt.timedelta(days=d, hours=h), 100 + o, f"v{s}") for o, s, d, h in rows]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=20), st.randoms())
def test_merges_in_any_order_equal_one_pass_and_repeats_change_nothing(spark, rows, random):
    want = ops.current_orders(spark.createDataFrame(versions(rows), SCHEMA), plans.UPSERT_COLUMNS)
    parts = [rows[i::3] for i in range(3)] * 2
    random.shuffle(parts)
    current = None
    for part in filter(None, parts):
        merged = ops.current_orders(spark.createDataFrame(versions(part), SCHEMA), plans.UPSERT_COLUMNS)
        merged = merged if current is None else ops.add_orders(current.unionByName(merged), plans.UPSERT_COLUMNS)
        current = spark.createDataFrame(merged.collect(), merged.schema)
    assert rows_of_spark(current) == rows_of_spark(want)


def test_a_row_that_comes_after_its_day_still_counts(spark, tmp_folder):
    location = f"{tmp_folder}/orders"

    def merge(*rows):
        merged = plans.upsert_batches(spark, spark.createDataFrame(versions(rows), SCHEMA), location)
        return {r.order_id: (r.result_seq, r.applied_batches) for r in merged.collect()}

    first = [(1, 0, 0, 5), (2, 1, 0, 6), (1, 1, 1, 5)]
    assert merge(*first) == {1: (1, 2), 2: (1, 1)}
    assert merge(*first, (2, 2, 0, 9)) == {1: (1, 2), 2: (2, 1)}
    assert merge((3, 0, 0, 1)) == {1: (1, 2), 2: (2, 1), 3: (0, 1)}
    assert merge(*first) == {1: (1, 2), 2: (2, 1), 3: (0, 1)}

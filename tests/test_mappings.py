"""Mappings and counts kept from day to day: against DuckDB, over late and repeated days, and after reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakedock.functions.common import string_columns, utc_date, week_start
from lakedock.operators.encoding import EncodingError
from lakedock.plans import mappings
from lakedock.sources.tables import order_results
from tests.oracle import assert_same, duck, rows_of_spark

SCHEMA = "order_id bigint, result_seq int, updated_at timestamp, a string, b string"


def day_rows(spark, day: int, *values: tuple):
    at = dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, day, at, *v) for i, v in enumerate(values)], SCHEMA)


@pytest.mark.parametrize("base", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name, sql", [
    ("encode_with_growing_mapping", mappings.ENCODE_WITH_GROWING_MAPPING_SQL), ("mapping_versions", mappings.MAPPING_VERSIONS_SQL)])
def test_matches_duckdb(spark, request, base, name, sql):
    base_dir = request.getfixturevalue(base)
    assert_same(getattr(mappings, name)(spark, base_dir), duck(base_dir), sql)


def test_a_later_value_changes_no_earlier_code(spark, tmp_folder):
    root, columns = f"{tmp_folder}/m", ["a", "b"]
    first = day_rows(spark, 2, ("m", "x"), ("é", None), ("", "x"), ("m", "x"))
    before = rows_of_spark(mappings.encode_days(first, root, columns))
    assert [r[3:] for r in before] == [(1, 0), (2, None), (0, 0), (1, 0)]
    later = day_rows(spark, 3, ("a", "X"), ("m", None))
    both = rows_of_spark(mappings.encode_days(later, root, columns))
    assert set(before) < set(both) and [r[3:] for r in both if r[1] == 3] == [(3, 1), (1, None)]
    assert rows_of_spark(mappings.encode_days(first, root, columns)) == both
    seen = spark.read.parquet(f"{root}/mapping").where("value in ('m', 'a')").orderBy("value")
    assert [r.first_day.day for r in seen.collect()] == [3, 2]


def test_several_waiting_days_get_the_codes_of_daily_runs(spark, tmp_folder):
    days = [day_rows(spark, 5, ("z", "1"), ("y", "2")), day_rows(spark, 4, ("q", "3")), day_rows(spark, 6, ("a", "0"), ("q", "1"))]
    at_once = mappings.encode_days(days[0].unionByName(days[1]).unionByName(days[2]), f"{tmp_folder}/once", ["a", "b"])
    for day in (days[1], days[0], days[2]):
        daily = mappings.encode_days(day, f"{tmp_folder}/daily", ["a", "b"])
    assert rows_of_spark(daily) == rows_of_spark(at_once)


def test_too_many_values_over_all_days_fail_by_name(spark, tmp_folder):
    mappings.encode_days(day_rows(spark, 2, *[(f"v{i}", "x") for i in range(15)]), tmp_folder, ["a", "b"])
    with pytest.raises(EncodingError, match=": a$"):
        mappings.encode_days(day_rows(spark, 3, ("new", "y")), tmp_folder, ["a", "b"])
    assert spark.read.parquet(f"{tmp_folder}/mapping").count() == 16


def test_a_stored_version_stays_when_its_week_gets_more_rows(spark, tmp_folder):
    def weekly(*days):
        rows = days[0]
        for d in days[1:]:
            rows = rows.unionByName(d)
        return rows.withColumn("day", utc_date("updated_at")).withColumn("week", week_start("day"))

    first = weekly(day_rows(spark, 3, ("m", "x")))
    before = mappings.store_versions(first, f"{tmp_folder}/v", ["a", "b"]).collect()
    more = weekly(day_rows(spark, 4, ("a", "x")), day_rows(spark, 10, *[(f"v{i}", None) for i in range(16)]), day_rows(spark, 17, ("m", "z")))
    versions = mappings.store_versions(more, f"{tmp_folder}/v", ["a", "b"])
    found = {r.version: r.mapping for r in versions.collect()}
    assert before[0].mapping == found[1] == {"a": {"m": 0}, "b": {"x": 0}} and found[2] == {}
    encoded = {r.result_seq: r for r in mappings.encode_with_versions(more, versions, ["a", "b"]).collect()}
    assert encoded[4].version is None and encoded[4].left_out == {"a": "a", "b": "x"}
    assert (encoded[10].version, encoded[10].a, encoded[10].left_out) == (1, -1, {})
    assert (encoded[17].version, encoded[17].a, encoded[17].left_out) == (2, None, {"a": "m", "b": "z"})


@pytest.mark.parametrize("base", ["sf_dir", "odd_dir"])
def test_counts_to_date_follow_the_true_ones(spark, request, base):
    base_dir = request.getfixturevalue(base)
    con, columns = duck(base_dir), string_columns(order_results(spark, base_dir))
    found = {(r.day, r.column_name): r for r in mappings.distinct_counts_to_date(spark, base_dir).collect()}
    days = [d for d, in con.execute("SELECT DISTINCT CAST(updated_at AS DATE) AS d FROM order_results ORDER BY d").fetchall()]
    assert found.keys() == {(d, c) for d in days for c in columns}
    for c in columns:
        own = dict(con.execute(f'SELECT CAST(updated_at AS DATE), list(DISTINCT "{c}") FROM order_results GROUP BY 1').fetchall())
        seen: set = set()
        for d in days:
            today = set(own[d] or ()) - {None}
            seen |= today
            r = found[d, c]
            assert r.encodable == (1 <= len(seen) <= 15)
            for got, want in ((r.day_distinct, len(today)), (r.total_distinct, len(seen))):
                assert got == want if want <= 30 else abs(got - want) <= 0.1 * want


def test_a_day_stored_again_replaces_its_summary(spark, tmp_folder):
    def counts(day, *values):
        rows = day_rows(spark, day, *values).withColumn("day", utc_date("updated_at"))
        found = mappings.counts_to_date(mappings.store_summaries(rows, f"{tmp_folder}/s")).where(F.col("column_name") == "a")
        return [(r.day.day, r.day_distinct, r.total_distinct) for r in found.orderBy("day").collect()]

    counts(2, ("p", ""), ("wrong", ""))
    assert counts(3, ("q", "")) == [(2, 2, 2), (3, 1, 3)]
    assert counts(2, ("p", ""), ("p", "")) == [(2, 1, 1), (3, 1, 2)]

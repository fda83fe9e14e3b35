"""Label encoding: DuckDB comparisons on the export and edge cases built in the test."""

from __future__ import annotations

import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakedock.operators import encoding as enc
from lakedock.plans import encoding as plans
from lakedock.sources.tables import CODE_COLUMNS
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize(
    "name, sql",
    [
        ("fit_label_mappings", plans.FIT_LABEL_MAPPINGS_SQL),
        ("unpivot_strings", plans.UNPIVOT_STRINGS_SQL),
        ("distinct_values", plans.DISTINCT_VALUES_SQL),
        ("low_cardinality_columns", plans.LOW_CARDINALITY_COLUMNS_SQL),
        ("top_values_per_column", plans.TOP_VALUES_PER_COLUMN_SQL),
        ("value_frequencies", plans.VALUE_FREQUENCIES_SQL),
        ("label_encode_results", plans.LABEL_ENCODE_RESULTS_SQL),
    ],
)
def test_matches_duckdb(spark, sf_dir, con, name, sql):
    assert_same(getattr(plans, name)(spark, sf_dir), con, sql)


def test_odd_tables_match_duckdb(spark, odd_dir):
    con = duck(odd_dir)
    assert_same(plans.label_encode_results(spark, odd_dir), con, plans.LABEL_ENCODE_RESULTS_SQL)
    assert_same(plans.fit_label_mappings(spark, odd_dir), con, plans.FIT_LABEL_MAPPINGS_SQL)


def test_decode_restores_input(spark, sf_dir):
    decoded = plans.decode_label_codes(spark, sf_dir)
    original = spark.read.parquet(f"{sf_dir}/order_results.parquet")
    assert decoded.schema == original.schema
    assert decoded.exceptAll(original).count() == 0
    assert original.exceptAll(decoded).count() == 0


def test_encoded_columns_first_and_typed(spark, sf_dir):
    df = plans.label_encode_results(spark, sf_dir)
    assert df.columns[:16] == list(CODE_COLUMNS)
    assert all(t == "bigint" for _, t in df.dtypes[:16])
    assert df.count() == spark.read.parquet(f"{sf_dir}/order_results.parquet").count()


def one_column(spark, values, name="c"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def codes_of(spark, values, columns=None):
    out = enc.label_encode(one_column(spark, values), columns=columns).frame
    return [r[0] for r in out.collect()]


def test_nulls_stay_null(spark):
    assert codes_of(spark, ["b", "a", None, "b"]) == [1, 0, None, 1]


def test_fifteen_values_qualify_sixteen_do_not(spark):
    fifteen = [f"v{i:02d}" for i in range(15)] + [None]
    assert codes_of(spark, fifteen) == list(range(15)) + [None]
    sixteen = [f"v{i:02d}" for i in range(16)]
    out = enc.label_encode(one_column(spark, sixteen)).frame
    assert out.dtypes == [("c", "string")]


def test_code_point_order(spark):
    values = ["", " a", "10", "9", "B", "a", "b", "é", "～", "\U0001f600"]
    assert codes_of(spark, list(reversed(values))) == list(reversed(range(10)))


def test_all_null_column_has_no_mapping(spark):
    df = one_column(spark, [None, None])
    assert enc.fit_label_mappings(df).count() == 0
    listed = enc.label_encode(df, columns=["c"]).frame
    assert listed.dtypes == [("c", "bigint")]
    assert [r[0] for r in listed.collect()] == [None, None]


def test_non_string_columns_unchanged(spark):
    df = spark.createDataFrame(
        [(1, b"x", ["a"], ("s",))], "i int, b binary, arr array<string>, st struct<f: string>"
    )
    out = enc.label_encode(df).frame
    assert out.schema == df.schema


def test_unknown_values_become_minus_one(spark):
    fit = one_column(spark, ["a", "b"])
    mapping, cols = enc.fit_mapping(fit, columns=["c"])
    applied = enc.apply_label_mappings(one_column(spark, ["a", "z", None]), mapping, cols)
    assert [r[0] for r in applied.collect()] == [0, -1, None]


def test_empty_input_and_no_string_columns(spark):
    empty = spark.createDataFrame([], "c string")
    assert enc.label_encode(empty).frame.count() == 0
    ints = spark.createDataFrame([(1,), (2,)], "n int")
    assert enc.label_encode(ints).frame.collect() == ints.collect()


def test_listed_column_missing_or_over_limit(spark):
    df = one_column(spark, [f"v{i}" for i in range(16)])
    with pytest.raises(enc.EncodingError, match="c"):
        enc.label_encode(df, columns=["c"])
    with pytest.raises(enc.EncodingError, match="nope"):
        enc.label_encode(df, columns=["nope"])


def test_wide_column_is_screened_out_but_decision_is_exact(spark):
    rows = [(f"w{i}", f"n{i % 15}") for i in range(2000)]
    df = spark.createDataFrame(rows, "wide string, narrow string")
    kept, ruled_out = enc.screen_columns(df)
    assert kept == ["narrow"] and list(ruled_out) == ["wide"]
    assert {r["column_name"] for r in enc.low_cardinality_columns(df).collect()} == {"narrow"}


def test_partitioning_does_not_change_codes(spark):
    values = [f"k{i % 7}" for i in range(300)]
    df = one_column(spark, values)
    a = enc.fit_label_mappings(df).collect()
    b = enc.fit_label_mappings(df.repartition(13)).collect()
    assert sorted(a) == sorted(b)


def test_apply_step_has_no_exchange_and_no_python(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/order_results.parquet")
    mapping, cols = enc.fit_mapping(df, columns=list(CODE_COLUMNS))
    applied = enc.conform_schema(enc.apply_label_mappings(df, mapping, cols), cols)
    plan = applied._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_write_single_file_each_codec(spark, sf_dir, tmp_folder):
    import os

    from lakedock.sources import sinks

    df = spark.read.parquet(f"{sf_dir}/order_results.parquet").limit(50)
    for codec in sinks.CODECS:
        location = os.path.join(tmp_folder, codec)
        uri = sinks.write_parquet(df, location, codec=codec, single_file=True)
        sinks.write_parquet(df, location, codec=codec, single_file=True)
        assert [n for n in os.listdir(location) if not n.startswith(".")] == ["encoded.parquet"]
        back = spark.read.parquet(uri)
        assert back.schema == df.schema
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_one_file_is_written_by_many_tasks(spark, tmp_folder, monkeypatch):
    import pyarrow.parquet as pq

    from lakedock.sources import joined, sinks

    monkeypatch.setattr(joined, "BLOCK", 4096)
    monkeypatch.setattr(joined, "STEP", 1024)
    df = spark.range(3000).selectExpr("id", "nullif(id % 7, 3) v", "array(cast(id as string), null) a").repartition(5)
    for rows in (df, df.where("id < 2000")):
        uri = sinks.write_parquet(rows, f"{tmp_folder}/one file", single_file=True)
        back = spark.read.parquet(uri)
        assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0 and back.where("id = 77").count() == 1
        assert pq.ParquetFile(f"{tmp_folder}/one file/encoded.parquet").num_row_groups == 5


def test_json_lines_round_trip(spark, sf_dir):
    from lakedock.plans.encoding import JSON_CHECK_COLUMNS

    back = plans.write_json_lines(spark, sf_dir)
    encoded = plans.label_encode_results(spark, sf_dir).select(*JSON_CHECK_COLUMNS)
    assert back.exceptAll(encoded).count() == 0 and encoded.exceptAll(back).count() == 0


def test_validate_counts_duplicates(spark):
    rows = [(1, 2, None, None, None, None) + ("x",) * 16] * 3
    schema = (
        "order_id bigint, patient_id bigint, ordered_at timestamp, resulted_at timestamp, updated_at timestamp, "
        "note string, " + ", ".join(f"{c} string" for c in CODE_COLUMNS)
    )
    df = spark.createDataFrame(rows, schema)
    from lakedock.operators.profiling import validate_result_export

    report = {r["rule"]: r["failing"] for r in validate_result_export(df, list(CODE_COLUMNS)).collect()}
    assert report["duplicate_row"] == 2 and report["code_over_limit"] == 0


def test_cardinality_profile_matches_python(spark, odd_dir):
    import regex

    df = spark.read.parquet(f"{odd_dir}/order_results.parquet")
    got = {r["column_name"]: tuple(r)[1:] for r in plans.column_cardinality_profile(spark, odd_dir).collect()}
    pdf = df.toPandas()
    strip = regex.compile(r"^\p{White_Space}+|\p{White_Space}+$")
    pad = regex.compile(r"^\p{White_Space}|\p{White_Space}$")
    for name, dtype in df.dtypes:
        if dtype != "string":
            continue
        values = [v for v in pdf[name].tolist() if v is not None]
        distinct = set(values)
        folded = {strip.sub("", v).lower() for v in distinct}
        want = (len(pdf), len(pdf) - len(values), sum(v == "" for v in values),
                sum(bool(pad.search(v)) for v in values), len(distinct), len(folded), 1 <= len(distinct) <= 15)
        assert got[name] == want, name


def test_apply_and_validate_match_duckdb(spark, sf_dir, con):
    assert_same(plans.apply_label_mappings(spark, sf_dir), con, plans.APPLY_LABEL_MAPPINGS_SQL)
    assert_same(plans.validate_result_export(spark, sf_dir), con, plans.VALIDATE_RESULT_EXPORT_SQL)


def test_collect_mappings_agree_with_fit(spark, sf_dir):
    fitted = {(r["column_name"], r["value"]): r["code"] for r in plans.fit_label_mappings(spark, sf_dir).collect()}
    collected = plans.collect_mappings(spark, sf_dir).collect()
    assert sum(r["size"] for r in collected) == len(fitted)
    for r in collected:
        assert len(r["mapping"]) == r["size"]
        for value, code in r["mapping"].items():
            assert fitted[(r["column_name"], value)] == code


def test_auto_encoding_matches_python(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/order_results.parquet")
    pdf = df.toPandas()
    strings = [n for n, t in df.dtypes if t == "string"]
    qualifying = [c for c in strings if 1 <= pdf[c].dropna().nunique() <= 15]
    out = plans.label_encode_auto(spark, odd_dir)
    assert out.columns[: len(qualifying)] == qualifying
    got = out.select(*qualifying).toPandas()
    for c in qualifying:
        order = sorted(pdf[c].dropna().unique())
        want = [None if v is None else order.index(v) for v in pdf[c].tolist()]
        have = [None if v != v else int(v) for v in got[c].tolist()]
        assert sorted(have, key=lambda x: (x is None, x)) == sorted(want, key=lambda x: (x is None, x))


def test_screen_estimates_within_five_percent_and_decides_exactly(spark, sf_dir):
    pdf = spark.read.parquet(f"{sf_dir}/order_results.parquet").toPandas()
    for r in plans.approx_encoding_screen(spark, sf_dir).collect():
        exact = pdf[r["column_name"]].dropna().nunique()
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact + 1
        assert r["qualifies"] == (1 <= exact <= 15)


def test_weekly_drift_matches_python(spark, odd_dir):
    import datetime as dt

    pdf = spark.read.parquet(f"{odd_dir}/order_results.parquet").select("updated_at", *CODE_COLUMNS).toPandas()
    pdf["week"] = [
        (t.date() - dt.timedelta(days=t.weekday())) for t in pdf["updated_at"].dt.tz_localize(None)
    ]
    want = {}
    for c in CODE_COLUMNS:
        prev = None
        for week in sorted(pdf["week"].unique()):
            values = sorted(v for v in pdf.loc[pdf.week == week, c].dropna().unique())
            if not 1 <= len(values) <= 15:
                continue
            codes = {v: i for i, v in enumerate(values)}
            for v, code in codes.items():
                before = prev.get(v) if prev else None
                want[(c, week, v)] = (code, before, before is not None and before != code)
            prev = codes
    got = {(r["column_name"], r["week_start"], r["value"]): (r["code"], r["prev_code"], r["changed"])
           for r in plans.mapping_drift_weekly(spark, odd_dir).collect()}
    assert got == want


def test_check_export_holds_back_wide_code_columns(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/order_results.parquet")
    report = {r["rule"]: r["passed"] for r in plans.check_export(df).collect()}
    assert report["code_over_limit"]
    wide = df.withColumn("HLN", df["order_code"])
    with pytest.raises(plans.ExportRejected, match="code_over_limit"):
        plans.check_export(wide)


def test_case_insensitive_collation_does_not_merge_values(spark):
    df = spark.createDataFrame([("a",), ("A",), ("b",)], "c string").selectExpr("collate(c, 'UTF8_LCASE') AS c")
    out = enc.label_encode(df).frame
    assert sorted(r[0] for r in out.collect()) == [0, 1, 2]
    assert {r["value"] for r in enc.fit_label_mappings(df).collect()} == {"a", "A", "b"}


def test_column_without_values_in_the_fit_maps_later_values_to_minus_one(spark):
    fit = spark.createDataFrame([(None, "a"), (None, "b")], "c string, d string")
    mapping, cols = enc.fit_mapping(fit, columns=["c", "d"])
    later = spark.createDataFrame([("x", "b"), (None, "z")], "c string, d string")
    got = [tuple(r) for r in enc.apply_label_mappings(later, mapping, cols).collect()]
    assert got == [(-1, 1), (None, -1)]

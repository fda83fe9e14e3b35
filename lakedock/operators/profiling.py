"""Profiles that show what the encoder will do before it runs, and checks that hold it back.

Per-column counts are computed in one pass with one partial aggregate per
column; distinct counts shuffle ``(column_name, value)`` pairs, which spreads
even a single hot column over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakedock.functions.common import quoted, string_columns, week_start, utc_date
from lakedock.operators import encoding as enc

WHITE_SPACE = r"\p{IsWhite_Space}"
"""Unicode White_Space, as Java regular expressions spell the property."""


def _unpivot_with_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    narrow = df.select(*[F.col(quoted(c)).alias(c) for c in columns])
    return narrow.unpivot([], [F.col(quoted(c)) for c in columns], "column_name", "value")


def column_cardinality_profile(df: DataFrame, max_cardinality: int = enc.MAX_CARDINALITY) -> DataFrame:
    """Per string column: rows, nulls, empties, padded values, exact and folded distinct counts."""
    cols = string_columns(df)
    spark = df.sparkSession
    schema = (
        "column_name string, rows bigint, nulls bigint, empties bigint, padded bigint, "
        "n_distinct bigint, n_distinct_folded bigint, qualifies boolean"
    )
    if not cols:
        return spark.createDataFrame([], schema)
    cells = _unpivot_with_nulls(df, cols)
    v = F.col("value")
    padded = v.rlike(f"^{WHITE_SPACE}|{WHITE_SPACE}\\z")
    counts = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == F.lit("")).alias("empties"),
        F.count_if(padded).alias("padded"),
    )
    # Exact values fall into folded groups, so counting exact values per folded
    # group and summing gives both counts without a distinct aggregate.
    distinct = cells.where(v.isNotNull()).select("column_name", "value").distinct()
    folded = F.lower(F.regexp_replace(v, f"^{WHITE_SPACE}+|{WHITE_SPACE}+\\z", ""))
    per_fold = distinct.groupBy("column_name", folded.alias("folded")).agg(F.count(F.lit(1)).alias("n"))
    distinct_counts = per_fold.groupBy("column_name").agg(
        F.sum("n").alias("n_distinct"), F.count(F.lit(1)).alias("n_distinct_folded")
    )
    out = counts.join(distinct_counts, "column_name", "left")
    n = F.coalesce(F.col("n_distinct"), F.lit(0))
    return out.select(
        "column_name",
        "rows",
        "nulls",
        "empties",
        "padded",
        n.alias("n_distinct"),
        F.coalesce(F.col("n_distinct_folded"), F.lit(0)).alias("n_distinct_folded"),
        n.between(1, max_cardinality).alias("qualifies"),
    )


def approx_encoding_screen(df: DataFrame, max_cardinality: int = enc.MAX_CARDINALITY, rsd: float = 0.01) -> DataFrame:
    """Per string column: a HyperLogLog estimate, and whether it qualifies, decided exactly.

    Exact distinct counts are computed only for columns whose estimate is
    within :func:`lakedock.operators.encoding.screen_bound`; the rest are far
    above the limit and are ruled out without shuffling their values.
    """
    cols = string_columns(df)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "column_name string, approx_distinct bigint, qualifies boolean")
    estimates = enc.approx_distinct_counts(df, cols, rsd).collect()
    bound = enc.screen_bound(max_cardinality)
    candidates = [r["column_name"] for r in estimates if r["approx_distinct"] <= bound]
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, position int")
    approx = names.join(
        spark.createDataFrame([(r["column_name"], r["approx_distinct"]) for r in estimates], "column_name string, approx_distinct bigint"),
        "column_name",
        "left",
    )
    if candidates:
        exact = enc.exact_distinct_counts(df, candidates)
    else:
        exact = spark.createDataFrame([], "column_name string, n_distinct bigint")
    out = approx.join(exact, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"),
        F.coalesce(F.col("n_distinct").between(1, max_cardinality), F.lit(False)).alias("qualifies"),
    )


def value_frequencies(df: DataFrame, mapping: enc.Mapping, columns: list[str]) -> DataFrame:
    """Per listed column: each value (and null) with its code, row count and share of all rows."""
    spark = df.sparkSession
    cells = _unpivot_with_nulls(df, columns)
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    codes = spark.createDataFrame(
        [(c, v, code) for c, m in mapping.items() for v, code in m.items()],
        "column_name string, value string, code bigint",
    )
    # The mapping holds at most 15 values per listed column.
    joined = counts.join(F.broadcast(codes), ["column_name", "value"], "left")
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return joined.select(
        "column_name",
        "value",
        "code",
        "rows",
        (F.col("rows").cast("double") / total).alias("share"),
    )


def top_values_per_column(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent values of every string column; ties go to the smaller value.

    The filter on the rank lets Spark cut each partition to ``k`` rows per
    column before the exchange (a partial window group limit), so the window
    never sees a column's whole value set.
    """
    counts = enc.distinct_values(df)
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "rows"
    )


def mapping_drift_weekly(
    df: DataFrame, columns: list[str], ts: str = "updated_at", max_cardinality: int = enc.MAX_CARDINALITY
) -> DataFrame:
    """Fit each column on each week's rows alone and compare codes with the previous fitted week."""
    weekly = df.select(week_start(utc_date(ts)).alias("week_start"), *[F.col(quoted(c)) for c in columns])
    pairs = (
        weekly.unpivot(["week_start"], [F.col(quoted(c)) for c in columns], "column_name", "value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    groups = pairs.groupBy("column_name", "week_start").agg(F.count(F.lit(1)).alias("n"))
    kept = groups.where(F.col("n") <= max_cardinality).select("column_name", "week_start")
    fitted = pairs.join(kept, ["column_name", "week_start"])
    code_w = Window.partitionBy("column_name", "week_start").orderBy("value")
    fitted = fitted.withColumn("code", (F.row_number().over(code_w) - 1).cast("bigint"))
    prev_w = Window.partitionBy("column_name").orderBy("week_start")
    weeks = kept.withColumn("prev_week", F.lag("week_start").over(prev_w))
    prev = fitted.select(
        "column_name", F.col("week_start").alias("prev_week"), "value", F.col("code").alias("prev_code")
    )
    out = fitted.join(weeks, ["column_name", "week_start"]).join(prev, ["column_name", "prev_week", "value"], "left")
    return out.select(
        "column_name",
        "week_start",
        "value",
        "code",
        "prev_code",
        (F.col("prev_code").isNotNull() & (F.col("prev_code") != F.col("code"))).alias("changed"),
    )


VALIDATION_RULES = (
    "null_order_id",
    "null_patient_id",
    "resulted_before_ordered",
    "updated_before_ordered",
    "duplicate_row",
    "code_over_limit",
)


def validate_result_export(df: DataFrame, columns: list[str], max_cardinality: int = enc.MAX_CARDINALITY) -> DataFrame:
    """``[rule, failing, passed]``: rows breaking each basic rule, and listed columns over the limit."""
    basic = df.agg(
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("patient_id").isNull()).alias("null_patient_id"),
        F.count_if(F.col("resulted_at") < F.col("ordered_at")).alias("resulted_before_ordered"),
        F.count_if(F.col("updated_at") < F.col("ordered_at")).alias("updated_before_ordered"),
    ).unpivot([], list(VALIDATION_RULES[:4]), "rule", "failing")
    # A row seen k times adds k - 1; grouping on every column compares nulls as equal.
    copies = df.groupBy(*[F.col(quoted(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("k"))
    duplicates = copies.agg(F.sum(F.col("k") - 1).alias("failing")).select(
        F.lit("duplicate_row").alias("rule"), "failing"
    )
    over = enc.exact_distinct_counts(df, columns).agg(
        F.count_if(F.col("n_distinct") > max_cardinality).alias("failing")
    ).select(F.lit("code_over_limit").alias("rule"), "failing")
    long = basic.unionByName(duplicates).unionByName(over)
    failing = F.coalesce(F.col("failing"), F.lit(0)).cast("bigint")
    return long.select("rule", failing.alias("failing"), (failing == 0).alias("passed"))


def failing_rules(report: DataFrame) -> list[str]:
    """Names of the rules a validation report marks as failing."""
    return [r["rule"] for r in report.where(~F.col("passed")).collect()]

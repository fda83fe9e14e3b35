"""Label mappings and value counts that are kept from day to day, so that new rows never need the old ones.

* :func:`extend_mapping` keeps one mapping that only grows: a value's code is
  given once and never changes.
* :func:`store_versions` keeps a mapping per week; each day is encoded with the
  latest earlier one, and its rows name it.
* :func:`store_summaries` keeps a distinct-count sketch per column and day;
  sketches of different days merge into counts to date.

Each store is a folder of Parquet files.  A run writes what is new as one file
or replaces whole days, so it can be stopped and run again at any point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakedock.functions.common import quoted, string_columns, utc_date, week_start
from lakedock.operators import encoding as enc
from lakedock.session import scratch_folder
from lakedock.sources.sinks import path_exists
from lakedock.sources.tables import CODE_COLUMNS, order_results

ROW_COLUMNS = ("order_id", "result_seq", "updated_at")

MAPPING_SCHEMA = "column_name string, value string, code bigint, first_day date"


def stored(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """The rows stored at ``location``, none if nothing is yet."""
    return spark.read.schema(schema).parquet(location) if path_exists(spark, location) else spark.createDataFrame([], schema)


def add_file(rows: DataFrame, location: str) -> None:
    """Append a few rows as one file, which is there in full or not at all."""
    rows.coalesce(1).write.mode("append").parquet(location)


def replace_days(rows: DataFrame, location: str) -> None:
    """Write rows by their column ``day``, each day in place of what was stored of it; other days stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(location)


def valued(rows: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """``[*by, column_name, value]`` of every non-null cell of ``columns``, compared byte for byte."""
    cells = rows.select(*by, *[F.collate(quoted(c), "UTF8_BINARY").alias(c) for c in columns])
    return cells.unpivot(by, [F.col(quoted(c)) for c in columns], "column_name", "value").where("value is not null")


def extend_mapping(rows: DataFrame, location: str, columns: list[str], limit: int = enc.MAX_CARDINALITY) -> DataFrame:
    """Give the values of ``rows [day, ...]`` that are not stored yet the next free codes, and return the whole mapping.

    New values are numbered by the day they were first seen, then by code
    point, so several waiting days get the codes that one run a day would give.
    A column with more than ``limit`` values fails by name before anything is stored.
    """
    spark = rows.sparkSession
    known = stored(spark, location, MAPPING_SCHEMA)
    first = valued(rows, ["day"], columns).groupBy("column_name", "value").agg(F.min("day").alias("first_day"))
    order = Window.partitionBy("column_name").orderBy("first_day", "value")
    # One value over the limit is enough to fail, so no window holds more than that.
    fresh = first.join(known, ["column_name", "value"], "left_anti").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= limit + 1)
    used = known.groupBy("column_name").agg((F.max("code") + 1).alias("used"))
    coded = fresh.join(used, "column_name", "left").select(
        "column_name", "value", (F.coalesce("used", F.lit(0)) + F.col("place") - 1).cast("bigint").alias("code"), "first_day")
    found = coded.toArrow()
    over = {c for c, code in zip(found["column_name"].to_pylist(), found["code"].to_pylist()) if code >= limit}
    if over:
        raise enc.EncodingError(f"columns over the limit of {limit} distinct values: {', '.join(c for c in columns if c in over)}")
    if found.num_rows:
        add_file(spark.createDataFrame(found, MAPPING_SCHEMA), location)
    return stored(spark, location, MAPPING_SCHEMA)


def encode_days(rows: DataFrame, root: str, columns: list[str] = list(CODE_COLUMNS)) -> DataFrame:
    """Encode whole days of ``rows`` with the mapping kept under ``root``, and return all encoded rows so far.

    A day that is encoded again replaces its own rows and changes no code.
    """
    dated = rows.withColumn("day", utc_date("updated_at"))
    mapping = enc.mapping_to_dict(extend_mapping(dated, f"{root}/mapping", columns))
    replace_days(enc.apply_label_mappings(dated.select("day", *ROW_COLUMNS, *columns), mapping, columns), f"{root}/encoded")
    return rows.sparkSession.read.parquet(f"{root}/encoded").select(*ROW_COLUMNS, *columns)


def encode_with_growing_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export's code columns, encoded with codes that no later day changes."""
    return encode_days(order_results(spark, base_dir), scratch_folder(spark, "growing-mapping"))


VERSION_SCHEMA = "version bigint, fit_start date, fit_end date, mapping map<string, map<string, bigint>>"


def fit_weeks(rows: DataFrame, columns: list[str], limit: int = enc.MAX_CARDINALITY) -> DataFrame:
    """``[week, mapping]``: each week of ``rows [week, ...]`` fitted on its own; columns without values or over ``limit`` are left out."""
    pairs = valued(rows, ["week"], columns).distinct()
    place = F.row_number().over(Window.partitionBy("week", "column_name").orderBy("value"))
    coded = pairs.withColumn("code", (place - 1).cast("bigint")).where(F.col("code") <= limit)
    per_column = coded.groupBy("week", "column_name").agg(F.map_from_entries(F.collect_list(F.struct("value", "code"))).alias("codes"))
    fitted = per_column.where(F.size("codes") <= limit).groupBy("week").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "codes"))).alias("mapping"))
    nothing = F.create_map().cast("map<string, map<string, bigint>>")
    return rows.select("week").distinct().join(fitted, "week", "left").select("week", F.coalesce("mapping", nothing).alias("mapping"))


def store_versions(rows: DataFrame, location: str, columns: list[str]) -> DataFrame:
    """Fit and store a mapping for each week of ``rows [week, ...]`` that has none yet; returns all versions.

    A stored version never changes, whatever rows of its week arrive later.
    """
    spark = rows.sparkSession
    known = stored(spark, location, VERSION_SCHEMA)
    last = known.agg(F.max("version")).first()[0] or 0
    waiting = rows.join(known.select(F.col("fit_start").alias("week")), "week", "left_anti")
    number = F.row_number().over(Window.orderBy("week")) + F.lit(last)  # a row a week
    fresh = fit_weeks(waiting, columns).select(
        number.cast("bigint").alias("version"), F.col("week").alias("fit_start"), F.date_add("week", 6).alias("fit_end"), "mapping")
    add_file(fresh, location)
    return stored(spark, location, VERSION_SCHEMA)


def code_by(mapping: Column, name: str) -> Column:
    """A column's code in a mapping that rows carry: -1 for an unknown value, null where the mapping lacks the column."""
    value = F.col(quoted(name))
    codes = F.try_element_at(mapping, F.lit(name))
    return F.when(codes.isNotNull() & value.isNotNull(), F.coalesce(F.try_element_at(codes, value), F.lit(enc.UNKNOWN_CODE)))


def encode_with_versions(rows: DataFrame, versions: DataFrame, columns: list[str]) -> DataFrame:
    """Encode ``rows [week, ...]`` with the mapping of the latest earlier week; adds ``version`` and ``left_out``.

    ``left_out`` keeps the values of columns that the mapping lacks.  Rows
    without an earlier mapping have a null version and keep all values there.
    """
    earlier = rows.select("week").distinct().join(versions, F.col("fit_start") < F.col("week")).groupBy("week").agg(
        F.max_by(F.struct("version", "mapping"), "fit_start").alias("used"))
    mapping = F.col("used.mapping")
    values = F.map_from_arrays(F.array(*map(F.lit, columns)), F.array(*[F.col(quoted(c)) for c in columns]))
    left_out = F.map_filter(values, lambda name, value: value.isNotNull() & F.coalesce(~F.map_contains_key(mapping, name), F.lit(True)))
    others = [c for c in rows.columns if c not in columns and c != "week"]
    return rows.join(earlier, "week", "left").select(
        *map(quoted, others), *[code_by(mapping, c).alias(c) for c in columns], left_out.alias("left_out"), "used.version")


def version_report(versions: DataFrame, encoded: DataFrame, columns: list[str]) -> DataFrame:
    """Per mapping: its size, the days it encoded, their rows, and how many of their values it did not know."""
    unknown = sum((F.coalesce(F.col(quoted(c)) == enc.UNKNOWN_CODE, F.lit(False)).cast("bigint") for c in columns), F.lit(0))
    days = encoded.where("version is not null").groupBy("version", "day").agg(F.count("*").alias("rows"), F.sum(unknown).alias("unseen"))
    used = days.groupBy("version").agg(
        F.sort_array(F.collect_list("day")).alias("batches"), F.sum("rows").alias("rows"), F.sum("unseen").alias("unseen"))
    entries = F.aggregate(F.map_values("mapping"), F.lit(0).cast("bigint"), lambda n, codes: n + F.size(codes))
    return versions.join(used, "version", "left").select(
        "version", "fit_start", "fit_end", F.size("mapping").cast("bigint").alias("columns"), entries.alias("entries"),
        F.coalesce("batches", F.array().cast("array<date>")).alias("batches"),
        F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("unseen", F.lit(0)).alias("unseen"))


def mapping_versions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Fit a mapping a week, encode each day with the latest earlier one, and report what each version encoded."""
    root, columns = root or scratch_folder(spark, "mapping-versions"), list(CODE_COLUMNS)
    rows = order_results(spark, base_dir).select(utc_date("updated_at").alias("day"), *ROW_COLUMNS, *columns).withColumn("week", week_start("day"))
    versions = store_versions(rows, f"{root}/versions", columns)
    replace_days(encode_with_versions(rows, versions, columns), f"{root}/encoded")
    return version_report(versions, spark.read.parquet(f"{root}/encoded"), columns)


SUMMARY_SCHEMA = "column_name string, sketch binary, day date"


def store_summaries(rows: DataFrame, location: str) -> DataFrame:
    """Store a theta sketch of every string column for each day of ``rows [day, ...]``; returns all days' sketches.

    A sketch counts exactly up to 4,096 different values and within about 5 %
    beyond.  The rows are aggregated as they are, a buffer a column; only
    sketches are shuffled.  A day that is stored again replaces its sketches.
    """
    columns = string_columns(rows)
    # A sketch ignores empty text, so every value gets a mark in front.
    sketches = rows.groupBy("day").agg(*[
        F.theta_sketch_agg(F.concat(F.lit("="), F.collate(quoted(c), "UTF8_BINARY"))).alias(c) for c in columns])
    replace_days(sketches.unpivot(["day"], [F.col(quoted(c)) for c in columns], "column_name", "sketch"), location)
    return stored(rows.sparkSession, location, SUMMARY_SCHEMA)


def counts_to_date(summaries: DataFrame, limit: int = enc.MAX_CARDINALITY) -> DataFrame:
    """Per day and column: different values that day and up to it, and whether the encoder can still take the column."""
    so_far = Window.partitionBy("column_name").orderBy("day")
    total = F.theta_sketch_estimate(F.theta_union_agg("sketch").over(so_far))
    return summaries.select(
        "day", "column_name", F.theta_sketch_estimate("sketch").cast("double").alias("day_distinct"),
        total.cast("double").alias("total_distinct")).withColumn("encodable", F.col("total_distinct").between(1, limit))


def distinct_counts_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many different values each string column of the export has had by each day."""
    rows = order_results(spark, base_dir).withColumn("day", utc_date("updated_at"))
    return counts_to_date(store_summaries(rows, scratch_folder(spark, "distinct-counts")))


_CODES = ", ".join(CODE_COLUMNS)

ENCODE_WITH_GROWING_MAPPING_SQL = f"""
WITH cells AS (
  SELECT * FROM (SELECT CAST(updated_at AS DATE) AS day, {_CODES} FROM order_results)
  UNPIVOT (value FOR column_name IN ({_CODES}))
), codes AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY min(day), value) - 1 AS code
  FROM cells GROUP BY column_name, value
), mapping AS (
  SELECT {', '.join(f"map_from_entries(list((value, code)) FILTER (column_name = '{c}')) AS {c}_codes" for c in CODE_COLUMNS)} FROM codes
)
SELECT order_id, result_seq, updated_at, {', '.join(f"{c}_codes[{c}] AS {c}" for c in CODE_COLUMNS)} FROM order_results, mapping
"""

MAPPING_VERSIONS_SQL = f"""
WITH cells AS (
  SELECT * FROM (SELECT CAST(updated_at AS DATE) AS day, {_CODES} FROM order_results)
  UNPIVOT (value FOR column_name IN ({_CODES}))
), days AS (SELECT CAST(updated_at AS DATE) AS day, count(*) AS rows FROM order_results GROUP BY 1),
weeks AS (
  SELECT week, row_number() OVER (ORDER BY week) AS version FROM (SELECT DISTINCT date_trunc('week', day)::DATE AS week FROM days)
), fitted AS (
  SELECT DISTINCT date_trunc('week', day)::DATE AS week, column_name, value FROM cells
), kept AS (
  SELECT week, column_name, value FROM fitted QUALIFY count(*) OVER (PARTITION BY week, column_name) <= 15
), uses AS (
  SELECT day, rows, (SELECT max(week) FROM weeks WHERE week < date_trunc('week', day)) AS week FROM days
), missed AS (
  SELECT u.week, count(*) AS unseen FROM cells c JOIN uses u USING (day)
  WHERE (u.week, c.column_name) IN (SELECT (week, column_name) FROM kept)
    AND (u.week, c.column_name, c.value) NOT IN (SELECT (week, column_name, value) FROM kept)
  GROUP BY u.week
)
SELECT version, week AS fit_start, week + 6 AS fit_end,
  (SELECT count(DISTINCT column_name) FROM kept k WHERE k.week = w.week) AS columns,
  (SELECT count(*) FROM kept k WHERE k.week = w.week) AS entries,
  coalesce((SELECT list(day ORDER BY day) FROM uses u WHERE u.week = w.week), []) AS batches,
  coalesce((SELECT sum(rows) FROM uses u WHERE u.week = w.week), 0)::BIGINT AS rows,
  coalesce((SELECT unseen FROM missed m WHERE m.week = w.week), 0) AS unseen
FROM weeks w
"""

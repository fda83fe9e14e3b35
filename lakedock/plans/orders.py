"""Order-version jobs: drop double exports, current version per order, daily upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.operators import orders as ops
from lakedock.session import scratch_folder
from lakedock.sources import sinks
from lakedock.sources.tables import ORDER_RESULTS_SCHEMA, order_results

LATEST_COLUMNS = ["order_id", "result_seq", "updated_at", "patient_id", "result_status_common_key", "resulted_at", "result_value"]
UPSERT_COLUMNS = ["order_id", "result_seq", "updated_at", "patient_id", "result_status_common_key"]


def dedupe_order_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.dedupe_order_exports(order_results(spark, base_dir), ["order_id", "result_seq", "updated_at", "patient_id"])


def latest_order_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.latest_order_versions(order_results(spark, base_dir), LATEST_COLUMNS)


def upsert_order_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the daily export batches into a table of current orders and read it back."""
    return upsert_batches(spark, order_results(spark, base_dir), scratch_folder(spark, "current-orders"))


def upsert_batches(spark: SparkSession, rows: DataFrame, location: str, columns: list[str] = UPSERT_COLUMNS) -> DataFrame:
    """Merge days that are new or have other rows than before into a versioned table at ``location``; returns the current version.

    Each UTC day is one batch.  Keeping the greatest version of an order and
    uniting its days gives the same table in any order and however often rows
    come, so all days that wait are merged in one pass, and a row that arrives
    after its day still counts.  The new version is recorded with its days, their
    number of rows and a checksum, only once it is written: a stop in between
    leaves the last one current, and a rerun skips days that have not changed.
    """
    log = f"{location}/_commits"
    schema = "day date, rows bigint, checksum decimal(38,0), version int"
    done = spark.read.schema(schema).json(log) if sinks.path_exists(spark, log) else spark.createDataFrame([], schema)
    last = done.agg(F.max("version")).first()[0]
    dated = rows.select(*columns, ops.batch_day().alias("day"))
    found = dated.groupBy("day").agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"))
    changed = found.join(done, ["day", "rows", "checksum"], "left_anti").collect()
    if changed or last is None:
        waiting = dated.where(F.col("day").isin([r["day"] for r in changed]))
        merged = ops.current_orders(waiting, columns)
        if last is not None:
            both = spark.read.parquet(f"{location}/v_{last}").unionByName(merged)
            merged = ops.add_orders(both, columns)
        last = (last or 0) + 1
        merged.write.mode("overwrite").parquet(f"{location}/v_{last}")
        spark.createDataFrame([(*r, last) for r in changed], schema).coalesce(1).write.mode("append").json(log)
    return spark.read.parquet(f"{location}/v_{last}").drop("days")


_ALL_COLUMNS = ", ".join(f.split()[0] for f in ORDER_RESULTS_SCHEMA.split(", "))

LATEST_ORDER_VERSIONS_SQL = """
WITH v AS (SELECT order_id, count(DISTINCT result_seq) AS versions FROM order_results GROUP BY order_id)
SELECT o.order_id, o.result_seq, o.updated_at, o.patient_id, o.result_status_common_key, o.resulted_at,
       o.result_value, v.versions
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY result_seq DESC, updated_at DESC) AS rn
      FROM order_results) o JOIN v USING (order_id)
WHERE rn = 1
"""

DEDUPE_ORDER_EXPORTS_SQL = f"""
SELECT order_id, result_seq, updated_at, patient_id, count(*) AS copies
FROM order_results GROUP BY {_ALL_COLUMNS}
"""

UPSERT_ORDER_RESULTS_SQL = """
WITH v AS (SELECT order_id, count(DISTINCT CAST(updated_at AS DATE)) AS applied_batches FROM order_results GROUP BY order_id)
SELECT o.order_id, o.result_seq, o.updated_at, o.patient_id, o.result_status_common_key, v.applied_batches
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY result_seq DESC, updated_at DESC) AS rn
      FROM order_results) o JOIN v USING (order_id)
WHERE rn = 1
"""

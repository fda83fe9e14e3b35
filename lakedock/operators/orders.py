"""Order-result versions: drop double exports, keep the current version of each order, merge batches.

An order's versions are its amendments (``result_seq``).  All three jobs group
by ``order_id`` or by whole rows; both keys spread evenly even though one
placeholder patient holds a large share of rows, because no step groups by
patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedock.functions.common import quoted, utc_date

VERSION_KEY = ("result_seq", "updated_at")


def dedupe_order_exports(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per distinct row, all columns compared (nulls equal), with ``copies``.

    ``keep`` selects the columns to return next to ``copies``.
    """
    grouped = df.groupBy(*[F.col(quoted(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    cols = keep if keep is not None else df.columns
    return grouped.select(*[F.col(quoted(c)) for c in cols], "copies")


def latest_order_versions(df: DataFrame, columns: list[str]) -> DataFrame:
    """The row of each order with the greatest ``(result_seq, updated_at)``, plus its number of versions.

    ``max_by`` over a struct keeps the aggregation partial on the map side, so
    an order's rows are combined before they are shuffled.
    """
    order = F.struct(*[F.col(c) for c in VERSION_KEY])
    chosen = F.max_by(F.struct(*[F.col(quoted(c)) for c in columns]), order)
    grouped = df.groupBy("order_id").agg(
        chosen.alias("row"), F.count_distinct("result_seq").alias("versions")
    )
    return grouped.select("order_id", *[F.col("row").getField(c).alias(c) for c in columns if c != "order_id"], "versions")


def batch_day(ts: str = "updated_at"):
    """The batch a row belongs to: the UTC day of its update time."""
    return utc_date(ts)


def current_orders(df: DataFrame, columns: list[str]) -> DataFrame:
    """The latest version of each order, ``days`` with rows of it, and their number ``applied_batches``."""
    rows = df.select(*columns, F.array(batch_day()).alias("days"))
    return add_orders(rows, columns)


def add_orders(orders: DataFrame, columns: list[str]) -> DataFrame:
    """Rows ``[*columns, days]`` of any days, in any order and repeated, as one row an order.

    The greatest version stays and days are united, so adding rows a second time changes nothing.
    """
    merged = orders.groupBy("order_id").agg(
        F.max_by(F.struct(*[F.col(quoted(c)) for c in columns]), F.struct(*[F.col(c) for c in VERSION_KEY])).alias("row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("days")))).alias("days"),
    )
    return merged.select(
        "order_id", *[F.col("row").getField(c).alias(c) for c in columns if c != "order_id"], "days",
        F.size("days").cast("bigint").alias("applied_batches"))

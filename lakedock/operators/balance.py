"""Deal files to workers by size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = 64


def deal_by_size(files: DataFrame, by: list[str], id_col: str, size_col: str, workers: int) -> DataFrame:
    """``files`` with ``worker``, from 0: in each group ``by``, no worker gets more than its share plus one file.

    Files are lined up by size and cut into equal stretches; a file belongs to
    the stretch it starts in.  The running total is taken in pieces, so a group
    with most of the files is spread over tasks.  A null size counts as 0.
    """
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("bigint")
    rows = files.withColumn("_piece", F.pmod(F.xxhash64(id_col), F.lit(PIECES))).withColumn("_size", size)
    piece = Window.partitionBy(*by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.groupBy(*by, "_piece").agg(F.sum("_size").alias("_sum"))
    pieces = sums.select(
        *[F.col(c).alias(f"_{c}") for c in by], F.col("_piece").alias("_of"), (F.sum("_sum").over(piece) - F.col("_sum")).alias("_before"),
        F.sum("_sum").over(Window.partitionBy(*by)).alias("_total"))
    same = (F.col("_piece") == F.col("_of"))
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = Window.partitionBy(*by, "_piece").orderBy(id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("_before") + F.sum("_size").over(inside) - F.col("_size")
    worker = F.when(F.col("_total") > 0, F.least(F.floor(start / F.col("_total") * workers), F.lit(workers - 1))).otherwise(0)
    return rows.join(pieces, same).select(*files.columns, worker.cast("int").alias("worker"))

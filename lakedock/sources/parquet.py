"""Parquet scans whose schema comes from a template file's footer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def template_schema(spark: SparkSession, template: str) -> StructType:
    """The schema in a template file's footer; reading it touches no data pages."""
    return spark.read.parquet(template).schema


def scan_parquet(spark: SparkSession, path: str | list[str], schema_from: str | StructType | None = None) -> DataFrame:
    """Read Parquet rows; with ``schema_from`` the columns and types come from a template.

    A template column missing from a file reads as null; a file's extra
    columns are not read.  Filters and projections on the result still reach
    the scan.
    """
    reader = spark.read
    if schema_from is not None:
        schema = schema_from if isinstance(schema_from, StructType) else template_schema(spark, schema_from)
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)

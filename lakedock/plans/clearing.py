"""Empty remote folders without losing a file.

Every step is recorded before the next one starts: uploaded bytes, then the
intent to delete their sources, then the deletion.  After a stop at any point a
rerun uploads what is not stored yet and finishes recorded deletions.  The
caller deletes, since only they own the sources.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.session import scratch_folder
from lakedock.sources.folders import copy_files
from lakedock.sources.sinks import path_exists

ENTRY_COLUMNS = ["entry_id", "host_alias", "remote_dir", "entry_name", "content_id"]
UPLOAD_SCHEMA = "entry_id bigint, object_id string, content_id bigint, uri string"
INTENT_SCHEMA = "entry_id bigint, path string, outcome string"


def current_files(listing: DataFrame) -> DataFrame:
    """Plain files in the last run of each remote folder."""
    folder = ["host_alias", "remote_dir"]
    last = listing.groupBy(*folder).agg(F.max(F.struct("listed_at", "run_id")).getField("run_id").alias("run_id"))
    return listing.where("entry_kind = 'file'").join(last, [*folder, "run_id"], "left_semi")


def recorded(spark: SparkSession, location: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(location) if path_exists(spark, location) else spark.createDataFrame([], schema)


def record(rows: DataFrame, location: str) -> DataFrame:
    """Add rows to a record that only grows, and return all of it."""
    rows.coalesce(1).write.mode("append").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def clear_folders(
    files: DataFrame, versions: DataFrame, bucket: str, log: str, delete: Callable[[DataFrame], None], prefixes: tuple[str, ...] = ("raw", "sftp")
) -> DataFrame:
    """Upload what ``versions [object_id, content_id]`` lacks of ``files``, then have all stored sources deleted.

    ``files`` has the entry's columns, its ``size_bytes`` and ``path``, where
    the source lies.  A file counts as stored if its bytes are there under its
    name and one of ``prefixes``; others go to the last of them, each entry as a
    version of its own in ``bucket``.  ``delete`` gets ``[entry_id, path]`` and
    has to pass over sources that are gone.  Returns each entry's ``outcome``:
    ``stored``, ``uploaded`` or ``failed``, whose source is kept.
    """
    spark = files.sparkSession
    intents = recorded(spark, f"{log}/intents", INTENT_SCHEMA)
    waiting = files.join(intents, "entry_id", "left_anti")
    names = F.explode(F.array(*[F.concat(F.lit(f"{p}/"), "entry_name") for p in prefixes]))
    stored = waiting.select("entry_id", "content_id", names.alias("object_id")).join(versions, ["object_id", "content_id"], "left_semi")
    stored = stored.select("entry_id").distinct()

    uploads = recorded(spark, f"{log}/uploads", UPLOAD_SCHEMA)
    missing = waiting.join(stored, "entry_id", "left_anti").join(uploads, "entry_id", "left_anti").where("content_id is not null")
    target = F.concat(F.lit("versions/"), F.col("entry_id").cast("string"))
    copies = missing.select("entry_id", "content_id", "path", F.col("size_bytes").alias("size"), target.alias("landing_path"), (
        F.concat(F.lit(f"{prefixes[-1]}/"), "entry_name")).alias("object_id"))
    outcomes = scratch_folder(spark, "clearing-copies")
    copy_files(copies, bucket).write.parquet(outcomes)
    arrived = spark.read.parquet(outcomes).where("error is null").select("path")
    uploads = record(copies.join(arrived, "path").select(
        "entry_id", "object_id", "content_id", F.concat(F.lit(f"{bucket}/"), "landing_path").alias("uri")), f"{log}/uploads")

    safe = stored.withColumn("outcome", F.lit("stored")).unionByName(uploads.select("entry_id", F.lit("uploaded").alias("outcome")))
    intents = record(waiting.join(safe, "entry_id").select("entry_id", "path", "outcome"), f"{log}/intents")
    due = intents.join(recorded(spark, f"{log}/deleted", "entry_id bigint"), "entry_id", "left_anti").select("entry_id", "path")
    delete(due)
    record(due.select("entry_id"), f"{log}/deleted")
    return files.join(intents.select("entry_id", "outcome"), "entry_id", "left").select(*ENTRY_COLUMNS, F.coalesce("outcome", F.lit("failed")).alias("outcome"))

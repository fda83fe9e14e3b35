"""Writers: Parquet with an exact file name, JSON lines, and append-only event folders.

Spark writes a folder of part files from many tasks in parallel.  When a
consumer needs one file with an exact name (the router matches object paths
exactly), :func:`write_parquet` writes part files into a staging folder it
creates, lets tasks join them into one file (see :mod:`lakedock.sources.joined`)
and renames that into place.  Where the file system cannot write one file from
many tasks, a single task writes it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.sources.joined import can_join, join_parquet

CODECS = ("snappy", "gzip", "zstd", "lz4", "none")
"""Parquet codecs the writer accepts."""

EVENT_SCHEMA = (
    "bucket_id string, object_id string, event_type string, event_time timestamp, size bigint, generation bigint"
)


def hadoop_path(spark: SparkSession, path: str):
    """``(FileSystem, Path)`` of Hadoop's file system API for a path."""
    return _fs(spark, path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _data_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    fs, p = _fs(spark, folder)
    return [
        s.getPath().toString()
        for s in fs.listStatus(p)
        if s.isFile() and s.getPath().getName().endswith(suffix) and not s.getPath().getName().startswith(("_", "."))
    ]


def write_parquet(
    df: DataFrame,
    location: str,
    codec: str = "snappy",
    single_file: bool = False,
    file_name: str = "encoded.parquet",
) -> str:
    """Write ``df`` as Parquet and return the URI written.

    ``single_file=False`` writes a folder ``location`` of part files in
    parallel.  ``single_file=True`` writes exactly one file
    ``<location>/<file_name>``, replacing an earlier file of that name.
    """
    if codec not in CODECS:
        raise ValueError(f"unsupported Parquet codec {codec!r}; use one of {', '.join(CODECS)}")
    spark = df.sparkSession
    writer_opts = {"compression": codec}
    with micros_timestamps(spark):
        return _write_parquet(spark, df, location, writer_opts, single_file, file_name)


@contextmanager
def micros_timestamps(spark: SparkSession):
    """Write timestamps as standard microsecond Parquet timestamps, not legacy INT96, for this write."""
    key = "spark.sql.parquet.outputTimestampType"
    previous = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _write_parquet(spark: SparkSession, df: DataFrame, location: str, writer_opts: dict, single_file: bool, file_name: str) -> str:
    if not single_file:
        df.write.mode("errorifexists").options(**writer_opts).parquet(location)
        return location
    staging = f"{location.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    joined = can_join(spark, staging)
    (df if joined else df.repartition(1)).write.mode("overwrite").options(**writer_opts).parquet(staging)
    parts = _data_files(spark, staging, ".parquet")
    if joined and len(parts) > 1:
        join_parquet(spark, sorted(parts), f"{staging}/joined")
        parts = [f"{staging}/joined"]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fs, target = _fs(spark, f"{location.rstrip('/')}/{file_name}")
    _, part = _fs(spark, parts[0])
    _replace(spark, part, target)
    # The staging folder was made by this call; nothing else is removed.
    _, staged = _fs(spark, staging)
    fs.delete(staged, True)
    return target.toString()


def place_file(spark: SparkSession, source: str, target: str) -> None:
    """Move one file to ``target`` in one rename, its folder made first and an earlier file there replaced."""
    fs, path = _fs(spark, target)
    fs.mkdirs(path.getParent())
    _replace(spark, _fs(spark, source)[1], path)


def _replace(spark: SparkSession, source, target) -> None:
    """Move ``source`` to ``target`` in one rename that replaces an earlier file of that name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(source, target, options)


def write_json_lines(df: DataFrame, location: str) -> str:
    """Write one JSON object per row into ``.json`` files; nulls kept, timestamps as ISO-8601 UTC."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("compression", "none")
        .json(location)
    )
    return location


def read_json_lines(spark: SparkSession, location: str, schema) -> DataFrame:
    """Read JSON lines written by :func:`write_json_lines` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(location)
    )


def append_events(events: DataFrame, folder: str) -> None:
    """Append object-written events to an event folder that only grows."""
    events.select(*[F.col(c.split()[0]) for c in EVENT_SCHEMA.split(", ")]).write.mode("append").parquet(folder)


def append_new_events(events: DataFrame, folder: str) -> None:
    """Append the events whose object and generation are not in the folder yet, so that a rerun sends none twice."""
    spark = events.sparkSession
    if path_exists(spark, folder):
        events = events.join(read_events(spark, folder), ["bucket_id", "object_id", "generation"], "left_anti")
    append_events(events, folder)


def emit_object_event(spark: SparkSession, folder: str, bucket: str, object_id: str, size: int | None = None) -> None:
    """Append one ``OBJECT_FINALIZE`` event for an object once it is complete."""
    now = dt.datetime.now(dt.timezone.utc)
    generation = int(now.timestamp() * 1_000_000)
    row = [(bucket, object_id, "OBJECT_FINALIZE", now, size, generation)]
    append_events(spark.createDataFrame(row, EVENT_SCHEMA), folder)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(folder)

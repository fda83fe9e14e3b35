"""Remote and local folders as Spark sources: a manifest lister, a folder watcher, and a byte copier.

``spark.read.format("binaryFile")`` skips empty files and names starting with
``_`` or ``.``, which the ingest must copy, so folders are listed by a small
Python data source instead.  It lists one folder without recursion through a
``pyarrow`` filesystem (local, HDFS, S3, GCS or any other it supports).  As a
stream source its offsets are modification times: every batch carries the
files written or rewritten since the previous one.

Copies stream bytes from the source filesystem to the landing root in chunks,
inside tasks, so no file passes through the driver or sits whole in memory.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import socket
import sys
import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from lakedock.operators.balance import deal_by_size

# Readers and the copier run in tasks; ship them by value so executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "lakedock_folder"
MANIFEST_SCHEMA = "name string, path string, is_file boolean, size bigint, modified_at timestamp"
COPIED_SCHEMA = "path string, landing_path string, bytes bigint, error string, worker string"
CHUNK = 8 << 20


def _micros(t: dt.datetime) -> int:
    return int(t.timestamp() * 1_000_000)


def _entries(uri: str):
    fs, base = pafs.FileSystem.from_uri(uri)
    prefix = uri[: len(uri) - len(base)] if uri.endswith(base) else ""
    for info in fs.get_file_info(pafs.FileSelector(base, recursive=False)):
        if info.type not in (pafs.FileType.File, pafs.FileType.Directory):
            continue
        is_file = info.type == pafs.FileType.File
        name = info.base_name + ("" if is_file else "/")
        mtime = info.mtime.astimezone(dt.timezone.utc) if info.mtime is not None else None
        yield name, prefix + info.path, is_file, info.size if is_file else None, mtime


class _Window(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class FolderReader(DataSourceReader):
    def __init__(self, options):
        self.uri = options["path"]

    def read(self, partition):
        yield from _entries(self.uri)


class FolderStreamReader(DataSourceStreamReader):
    """Offsets are the latest modification time seen, in microseconds, and a digest of the listing.

    With the option ``whole`` a batch carries every file of a folder that changed.
    """

    def __init__(self, options):
        self.uri, self.whole = options["path"], options.get("whole") == "true"

    def initialOffset(self) -> dict:
        return {"modified_us": -1, "listing": ""}

    def latestOffset(self) -> dict:
        files = sorted((e[0], e[3], _micros(e[4])) for e in _entries(self.uri) if e[2] and e[4] is not None)
        digest = hashlib.sha256(repr(files).encode("utf-8", "replace")).hexdigest() if files else ""
        return {"modified_us": max((f[2] for f in files), default=-1), "listing": digest}

    def partitions(self, start: dict, end: dict):
        return [_Window(-1 if self.whole else start["modified_us"], end["modified_us"])]

    def read(self, partition):
        for e in _entries(self.uri):
            if e[2] and e[4] is not None and partition.start < _micros(e[4]) <= partition.end:
                yield e

    def commit(self, end: dict) -> None:
        return None


class FolderSource(DataSource):
    """``spark.read.format("lakedock_folder").load(uri)``: one row per entry of the folder."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return MANIFEST_SCHEMA

    def reader(self, schema):
        return FolderReader(self.options)

    def streamReader(self, schema):
        return FolderStreamReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FolderSource)


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """The manifest of one folder: files and sub-folders (names ending in '/'), not descending."""
    register(spark)
    return spark.read.format(FORMAT).load(uri)


def watch_folder(spark: SparkSession, uri: str, whole: bool = False) -> DataFrame:
    """A stream of a folder's files: those with newer times than before, or all of them whenever one changed (``whole``)."""
    register(spark)
    return spark.readStream.format(FORMAT).option("whole", str(whole).lower()).load(uri)


def _copier(root: str):
    def copy(batches):
        worker = socket.gethostname()
        dst_fs, base = pafs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        for batch in batches:
            paths = batch.column("path").to_pylist()
            keys = batch.column("landing_path").to_pylist()
            sizes, errors = [], []
            for path, key in zip(paths, keys):
                target = f"{base}/{key}"
                parent, name = target.rsplit("/", 1)
                tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
                try:
                    src_fs, src = pafs.FileSystem.from_uri(path)
                    dst_fs.create_dir(parent, recursive=True)
                    n = 0
                    with src_fs.open_input_stream(src) as inp, dst_fs.open_output_stream(tmp) as out:
                        while chunk := inp.read(CHUNK):
                            out.write(chunk)
                            n += len(chunk)
                    dst_fs.move(tmp, target)
                    sizes.append(n)
                    errors.append(None)
                except Exception as exc:
                    sizes.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(keys, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(errors, pa.string()), pa.array([worker] * len(paths), pa.string())],
                names=["path", "landing_path", "bytes", "error", "worker"],
            )

    return copy


def copy_files(copies: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Copy each ``[path, landing_path]`` to ``<root>/<landing_path>`` byte for byte, inside tasks.

    A manifest is small, so it is spread over ``partitions`` tasks (default:
    one per core) before copying: by bytes if it has a column ``size``, so that
    no task copies much more than its share unless one file does, else by
    count.  Returns ``[path, landing_path, bytes, error, worker]`` lazily; write
    it once, since every action copies again.
    """
    n = partitions or copies.sparkSession.sparkContext.defaultParallelism
    if "size" in copies.columns:
        dealt = deal_by_size(copies.select("path", "landing_path", "size"), [], "path", "size", n).repartitionById(n, "worker")
    else:
        dealt = copies.repartition(n)
    return dealt.select("path", "landing_path").mapInArrow(_copier(root), COPIED_SCHEMA)


def read_csv_strings(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """CSV files as header-keyed rows of strings: quoted fields may hold commas, quotes and line breaks."""
    return (
        spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
        .option("inferSchema", "false").csv(paths)
    )

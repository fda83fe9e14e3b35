"""One file out of many part files, put together by many tasks.

Some consumers take a single file only.  Its parts are written in parallel as
usual; then every task fills one block of the file from the parts that lie
there, so no task handles more than a block.  This needs a file system that lets tasks write
anywhere in a file, as a local or mounted one does (:func:`can_join`).
"""

from __future__ import annotations

import sys
import zlib

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Parts are copied in tasks; ship the code by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"PAR1"
"""What a Parquet file starts and ends with."""

BLOCK = 64 << 20
"""Bytes of the file that one task writes."""

STEP = 4 << 20

SUMMED = 512
"""Bytes under one checksum in the file of checksums that Hadoop keeps beside a local file."""


def _open(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def can_join(spark: SparkSession, path: str) -> bool:
    """Whether tasks can write to places of their own in one file at ``path``."""
    return _open(spark, path)[0].getUri().getScheme() == "file"


def read_range(parts: list[tuple[str | bytes, int, int]], start: int, end: int) -> bytes:
    """The bytes ``[start, end)`` of parts laid end to end."""
    found, at = [], 0
    for source, first, last in parts:
        low, high = max(start, at) - at + first, min(end, at + last - first) - at + first
        if low < high and isinstance(source, bytes):
            found.append(source[low:high])
        elif low < high:
            with open(source, "rb") as file:
                file.seek(low)
                found.append(file.read(high - low))
        at += last - first
    data = b"".join(found)
    if len(data) != end - start:
        raise EOFError(f"parts end {end - start - len(data)} bytes early")
    return data


def join_files(spark: SparkSession, parts: list[tuple[str, int, int]], target: str, head: bytes = b"", tail: bytes = b"") -> None:
    """Write ``head``, the bytes ``[start, end)`` of each part ``(path, start, end)`` and ``tail`` as the new file ``target``."""
    name = _open(spark, target)[1].toUri().getPath()
    folder, _, last = name.rpartition("/")
    sums = f"{folder}/.{last}.crc"
    pieces = [(head, 0, len(head)), *((_open(spark, path)[1].toUri().getPath(), a, b) for path, a, b in parts), (tail, 0, len(tail))]
    size = sum(b - a for _, a, b in pieces)
    for path, start in ((name, b""), (sums, b"crc\0" + SUMMED.to_bytes(4, "big"))):
        with open(path, "xb") as file:
            file.write(start)

    def fill(batches):
        for batch in batches:
            for block in batch.column("block").to_pylist():
                with open(name, "r+b") as out, open(sums, "r+b") as checks:
                    out.seek(block * BLOCK)
                    checks.seek(8 + block * BLOCK // SUMMED * 4)
                    for at in range(block * BLOCK, min(size, (block + 1) * BLOCK), STEP):
                        data = read_range(pieces, at, min(size, at + STEP, (block + 1) * BLOCK))
                        out.write(data)
                        checks.write(b"".join(zlib.crc32(data[i:i + SUMMED]).to_bytes(4, "big") for i in range(0, len(data), SUMMED)))
            yield pa.RecordBatch.from_arrays([batch.column("block")], ["block"])

    blocks = [(i,) for i in range(-(-size // BLOCK))]
    if blocks:
        spark.createDataFrame(blocks, "block int").repartitionById(len(blocks), "block").mapInArrow(fill, "block int").agg(F.count("*")).collect()


def join_parquet(spark: SparkSession, parts: list[str], target: str) -> None:
    """Join Parquet files of one schema: their row groups follow each other, under one footer."""
    jvm = spark.sparkContext._jvm
    footers = jvm.org.apache.parquet.format.Util
    whole, groups, pieces, place = None, jvm.java.util.ArrayList(), [], len(MAGIC)
    for part in parts:
        fs, path = _open(spark, part)
        size = fs.getFileStatus(path).getLen()
        stream = fs.open(path)
        stream.seek(size - 8)
        end = size - 8 - jvm.java.lang.Integer.reverseBytes(stream.readInt())
        stream.seek(end)
        footer = footers.readFileMetaData(stream)
        stream.close()
        whole = whole or footer
        for group in footer.getRow_groups():
            move_row_group(group, place - len(MAGIC))
            groups.add(group)
        pieces.append((part, len(MAGIC), end))
        place += end - len(MAGIC)
    whole.setRow_groups(groups)
    whole.setNum_rows(sum(group.getNum_rows() for group in groups))
    out = jvm.java.io.ByteArrayOutputStream()
    footers.writeFileMetaData(whole, out)
    text = bytes(out.toByteArray())
    join_files(spark, pieces, target, MAGIC, text + len(text).to_bytes(4, "little") + MAGIC)


def move_row_group(group, by: int) -> None:
    """Correct a row group's footer entry for data that moved; page indexes hold positions of their own and are left out."""
    group.unsetOrdinal()
    if group.isSetFile_offset():
        group.setFile_offset(group.getFile_offset() + by)
    for chunk in group.getColumns():
        chunk.setFile_offset(chunk.getFile_offset() + by)
        for index in ("Column_index", "Offset_index"):
            getattr(chunk, f"unset{index}_offset")()
            getattr(chunk, f"unset{index}_length")()
        data = chunk.getMeta_data()
        data.setData_page_offset(data.getData_page_offset() + by)
        for optional in ("Dictionary_page_offset", "Index_page_offset", "Bloom_filter_offset"):
            if getattr(data, f"isSet{optional}")():
                getattr(data, f"set{optional}")(getattr(data, f"get{optional}")() + by)

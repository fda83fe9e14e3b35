"""Read one large CSV file with many tasks, quoted line breaks included.

The file is cut at line feeds near equal distances.  After a line feed, text is
either at the start of a record or inside a quoted field.  Every part finds out
in parallel what it ends with in either case; chaining those answers, two bits a
part, tells each part how it really starts.  Then all parts are parsed in
parallel.  A record belongs to the part it starts in, whose task reads on to its
end, so the records are those of one pass over the file, wherever it is cut.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.functions.common import quoted
from lakedock.operators.csvfiles import decode_body, split_records
from lakedock.sources import catalog

# Parts are read in tasks; ship the reader by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = 16 << 20
READ = 1 << 20
HELD_RECORDS = 20_000

OPENING = re.compile(rb'(?<![^,\n])"')
"""A quote that opens a field: the first character of a record or after a comma."""

QUOTED_TEXT = re.compile(rb'(?:[^"]++|"")*+')
"""What is inside quotes; two quotes stand for one."""


def ends_inside(data: bytes, inside: bool) -> bool:
    """Whether text that starts at a record, or ``inside`` a quoted field, ends inside a quoted field."""
    at = 0
    while True:
        if not inside:
            opening = OPENING.search(data, at)
            if opening is None:
                return False
            at = opening.end()
        at = QUOTED_TEXT.match(data, at).end() + 1
        if at > len(data):
            return True
        inside = False


class LargeFile:
    """A file of which tasks read lines from any position on."""

    def __init__(self, uri: str):
        fs, path = pafs.FileSystem.from_uri(uri)
        self.file = fs.open_input_file(path)
        self.size = self.file.size()

    def lines(self, start: int) -> Iterator[bytes]:
        """Lines from a position on, each with its line feed."""
        rest = b""
        self.file.seek(start)
        while block := self.file.read(READ):
            *whole, rest = (rest + block).split(b"\n")
            for line in whole:
                yield line + b"\n"
        if rest:
            yield rest

    def line_start(self, position: int) -> int:
        """The first place at or after ``position`` where a line starts, the end of the file at last."""
        return position + len(next(self.lines(position - 1), b"")) - 1 if 0 < position < self.size else min(position, self.size)

    def part(self, number: int, part_bytes: int) -> tuple[bytes, int]:
        """The lines that start in a part, and where they end."""
        start, end = (self.line_start(n * part_bytes) for n in (number, number + 1))
        self.file.seek(start)
        return self.file.read(end - start), end

    def records(self, number: int, part_bytes: int, inside: bool) -> bytes:
        """The text of all records that start in a part, up to the end of the last one."""
        data, end = self.part(number, part_bytes)
        at = 0
        while inside and at < len(data):
            line = data[at:data.find(b"\n", at) + 1 or len(data)]
            inside = ends_inside(line, True)
            at += len(line)
        if inside or at == len(data):
            return b""
        text, inside = [data[at:]], ends_inside(data[at:], False)
        for line in self.lines(end) if inside else ():
            text.append(line)
            if not ends_inside(line, True):
                break
        return b"".join(text)


def over_parts(spark: SparkSession, parts: list[tuple], names: str, run: Callable, schema: str) -> DataFrame:
    """``run`` over rows ``[part, ...]``, each in a task of its own."""
    return spark.createDataFrame(parts, names).repartitionById(len(parts), "part").mapInArrow(run, schema)


def large_csv_records(spark: SparkSession, uri: str, part_bytes: int | None = None) -> DataFrame:
    """``[part, record_no, fields, quoted]``: every record of a CSV file, numbered from 0 in each part.

    Parts have ``part_bytes``, by default a few for each core and at most
    :data:`PART_BYTES`.  ``quoted`` tells which fields were written in quotes.
    """
    size = LargeFile(uri).size
    share = size // (4 * spark.sparkContext.defaultParallelism)
    part_bytes = part_bytes or min(PART_BYTES, max(64 << 10, share))
    n = max(1, -(-size // part_bytes))

    def endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [LargeFile(uri).part(i, part_bytes)[0] for i in batch.column("part").to_pylist()]
            found = [pa.array([ends_inside(t, inside) for t in texts], pa.bool_()) for inside in (False, True)]
            yield pa.RecordBatch.from_arrays([batch.column("part"), *found], ["part", "plain", "inside"])

    ends = over_parts(spark, [(i,) for i in range(n)], "part int", endings, "part int, plain boolean, inside boolean").collect()
    starts, inside = [], False
    for row in sorted(ends):
        starts.append((row.part, inside))
        inside = row.inside if inside else row.plain

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(part: int, rows: list[tuple]) -> pa.RecordBatch:
            kinds = pa.int64(), pa.list_(pa.string()), pa.list_(pa.bool_())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            return pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int32()), *columns], ["part", "record_no", "fields", "quoted"])

        for batch in batches:
            for part, begun in zip(batch.column("part").to_pylist(), batch.column("inside").to_pylist()):
                text, rows = LargeFile(uri).records(part, part_bytes, begun), []
                for i, (_, fields, marks, _) in enumerate(split_records(decode_body(text) if part == 0 else text.decode("utf-8", "replace"))):
                    rows.append((i, fields, marks))
                    if len(rows) == HELD_RECORDS:
                        yield batch_of(part, rows)
                        rows = []
                if rows:
                    yield batch_of(part, rows)

    return over_parts(spark, starts, "part int, inside boolean", parse, "part int, record_no bigint, fields array<string>, quoted array<boolean>")


class HeaderError(ValueError):
    """A file's header is not the declared one."""


def load_large_csv(
    spark: SparkSession, uri: str, schema: str, dataset: str, table: str, versions_root: str, part_bytes: int | None = None
) -> DataFrame:
    """Replace ``dataset.table`` with the records of one large CSV file, typed by ``schema``, and read it back.

    An empty field is null unless it was quoted; nothing is trimmed.  A header
    other than the declared names, a record with more or fewer fields or a value
    of another type fails the load, and the table stays as it was.
    """
    records = large_csv_records(spark, uri, part_bytes)
    declared = spark.createDataFrame([], schema).schema
    header = records.where("part = 0 and record_no = 0").first()
    if header is None or header.fields != declared.names:
        raise HeaderError(f"expected {declared.names}, found {header.fields if header else 'an empty file'}")
    complete = F.when(F.size("fields") == len(declared), F.col("fields")).otherwise(
        F.raise_error(F.concat(F.lit("malformed record: "), F.concat_ws(",", "fields"))))

    def value(i: int) -> Column:
        text = F.col("whole")[i]
        return F.when(F.col("quoted")[i] | (text != ""), text)

    rows = records.where("part > 0 or record_no > 0").withColumn("whole", complete)
    typed = rows.select(*[value(i).cast(f.dataType).alias(f.name) for i, f in enumerate(declared)])
    catalog.publish_frame(spark, typed, dataset, table, versions_root)
    return spark.table(f"{quoted(dataset)}.{quoted(table)}")

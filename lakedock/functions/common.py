"""Small column expressions shared by many jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.  None depends on the
session time zone: dates and durations are computed from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MICROS_PER_DAY = 86_400_000_000

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
"""Text of a whole number: an optional sign, then digits (``\\z`` is the very end; ``$`` would allow a final newline)."""


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def week_start(day: str | Column) -> Column:
    """The Monday on or before a date."""
    d = col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds as a double, fractions kept."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))).cast("double") / F.lit(1e6)


def whole_number(text: str | Column) -> Column:
    """Text as ``bigint``; null unless it is a whole number that fits in 64 bits."""
    t = col(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def iso_timestamp(text: str | Column) -> Column:
    """ISO-8601 text such as ``2026-03-02T07:00:35.950Z`` as a timestamp; null if unparsable."""
    return col(text).try_cast("timestamp")


def string_columns(df: DataFrame) -> list[str]:
    """Names of the top-level string columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def quoted(name: str) -> str:
    """A column name quoted for use in ``F.col`` or SQL, dots and back-ticks included."""
    return "`" + name.replace("`", "``") + "`"


DATA_SUFFIXES = (".csv", ".parquet")
"""Name endings of the files the ingest copies, compared case-sensitively."""


def data_suffix(name: str | Column) -> Column:
    """'csv' or 'parquet' for a data-file name, else null. Case-sensitive, end of name only."""
    n = col(name)
    return F.when(n.endswith(".csv"), F.lit("csv")).when(n.endswith(".parquet"), F.lit("parquet"))


def is_data_file(kind: str | Column, name: str | Column) -> Column:
    """True for a listing entry the ingest copies: a plain file with a data suffix."""
    return (col(kind) == F.lit("file")) & data_suffix(name).isNotNull()

"""Label encoding: replace low-cardinality string columns with dense integer codes.

Rules:

* A column qualifies when it has 1 to ``max_cardinality`` (15) distinct
  non-null values.  The limit is inclusive; nulls are not values; the empty
  string is an ordinary value.
* Codes are 0-based ranks in code-point order, with no trimming, case folding
  or normalization.  Spark's default (UTF8_BINARY) string order is exactly that.
* Null stays null.  A value never seen when fitting becomes ``unknown`` (-1).

How it runs:

* ``fit`` first screens every candidate column with a HyperLogLog estimate,
  grouped by column with map-side partial aggregation.  A column whose
  estimate is far above the limit cannot have 15 values or fewer (for small
  counts the estimate never exceeds the true count by more than a fraction),
  so it is ruled out without shuffling its values.
* The surviving columns' distinct values go through one exchange keyed on
  ``(column_name, value)``.  Every group is at most a few dozen rows, so the
  numbering window never holds an unbounded group.
* A fixed list of columns is fitted in one job instead: distinct pairs, then a
  ``row_number() <= limit + 1`` filter, which Spark plans as a partial window
  group limit, so each partition passes on at most ``limit + 1`` values per
  column and a column reaching ``limit + 1`` is reported as over the limit.
* The fitted mapping holds at most ``max_cardinality`` entries per column.  It
  is collected to the driver, size-checked, and applied as map literals: the
  apply step is a projection with no exchange and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakedock.functions.common import quoted, string_columns

MAX_CARDINALITY = 15
UNKNOWN_CODE = -1
MAX_MAPPING_ENTRIES = 1_000_000

Mapping = dict[str, dict[str, int]]


class EncodingError(ValueError):
    """A listed column is missing, over the limit, or cannot be encoded."""


def screen_bound(max_cardinality: int) -> int:
    """An estimate above this rules a column out: no column with ``max_cardinality`` values gets near it."""
    return 2 * max_cardinality + 10


def _column(name: str) -> Column:
    return F.col(quoted(name))


def _empty_pairs(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "column_name string, value string")


def unpivot_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One ``(column_name, value)`` row per non-null cell of the string columns.

    Empty strings are kept; repeated rows give repeated pairs; strings nested in
    arrays or structs are not emitted.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return _empty_pairs(df)
    # Values compare byte for byte (code-point order), whatever collation a column carries.
    narrow = df.select(*[F.collate(_column(c).cast("string"), "UTF8_BINARY").alias(c) for c in cols])
    pairs = narrow.unpivot([], [_column(c) for c in cols], "column_name", "value")
    return pairs.where(F.col("value").isNotNull())


def distinct_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``[column_name, value, rows]``: each distinct non-null value and how many rows hold it."""
    pairs = unpivot_strings(df, columns)
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_counts(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.05) -> DataFrame:
    """``[column_name, approx_distinct]`` estimated with HyperLogLog, one row per column."""
    pairs = unpivot_strings(df, columns)
    return pairs.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))


def exact_distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``[column_name, n_distinct]`` for columns with at least one non-null value."""
    pairs = unpivot_strings(df, columns).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))


def screen_columns(
    df: DataFrame, columns: list[str] | None = None, max_cardinality: int = MAX_CARDINALITY
) -> tuple[list[str], dict[str, int]]:
    """Split string columns into plausible candidates and those ruled out by their estimate.

    Returns ``(candidates, ruled_out)`` where ``ruled_out`` maps a column to its
    estimate.  All-null columns are kept as candidates; the exact pass drops them.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return [], {}
    bound = screen_bound(max_cardinality)
    estimates = {r["column_name"]: r["approx_distinct"] for r in approx_distinct_counts(df, cols).collect()}
    ruled_out = {c: estimates[c] for c in cols if estimates.get(c, 0) > bound}
    return [c for c in cols if c not in ruled_out], ruled_out


def _number(pairs: DataFrame, max_cardinality: int) -> DataFrame:
    """Codes for the distinct pairs of columns having 1 to ``max_cardinality`` values."""
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    keep = counts.where(F.col("n_distinct") <= max_cardinality).select("column_name")
    # One row per string column of the table: a small, bounded side.
    kept = pairs.join(F.broadcast(keep), "column_name")
    w = Window.partitionBy("column_name").orderBy(F.col("value"))
    return kept.select("column_name", "value", (F.row_number().over(w) - 1).cast("bigint").alias("code"))


def fit_label_mappings(
    df: DataFrame,
    max_cardinality: int = MAX_CARDINALITY,
    columns: list[str] | None = None,
    screen: bool = True,
) -> DataFrame:
    """``[column_name, value, code]`` for every qualifying string column.

    ``columns`` restricts the fit; by default every top-level string column is
    considered.  With ``screen`` the HyperLogLog pass first removes columns far
    above the limit, so their values are never shuffled.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    cols = [c for c in cols if isinstance(df.schema[c].dataType, StringType)]
    if screen and cols:
        cols, _ = screen_columns(df, cols, max_cardinality)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, value string, code bigint")
    pairs = unpivot_strings(df, cols).distinct()
    return _number(pairs, max_cardinality)


def low_cardinality_columns(
    df: DataFrame, max_cardinality: int = MAX_CARDINALITY, screen: bool = True
) -> DataFrame:
    """``[column_name, position, n_distinct]``: the string columns that qualify, with exact counts."""
    cols = string_columns(df)
    if screen and cols:
        cols, _ = screen_columns(df, cols, max_cardinality)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "column_name string, position int, n_distinct bigint")
    positions = spark.createDataFrame(
        [(name, i) for i, name in enumerate(df.columns)], "column_name string, position int"
    )
    counts = exact_distinct_counts(df, cols).where(F.col("n_distinct").between(1, max_cardinality))
    return counts.join(F.broadcast(positions), "column_name").select("column_name", "position", "n_distinct")


def collect_mappings(fitted: DataFrame) -> DataFrame:
    """``[column_name, mapping map<string,bigint>, size int]`` from a fitted ``[column_name, value, code]``.

    Each column holds at most ``max_cardinality`` entries, so the per-column list is bounded.
    """
    entries = F.sort_array(F.collect_list(F.struct("value", "code")))
    return (
        fitted.groupBy("column_name")
        .agg(F.map_from_entries(entries).alias("mapping"))
        .select("column_name", "mapping", F.size("mapping").cast("int").alias("size"))
    )


def mapping_to_dict(fitted: DataFrame, limit: int = MAX_MAPPING_ENTRIES) -> Mapping:
    """Bring a fitted mapping to the driver, refusing one larger than ``limit`` entries."""
    rows = fitted.select("column_name", "value", "code").limit(limit + 1).collect()
    if len(rows) > limit:
        raise EncodingError(f"mapping has more than {limit} entries; apply it with a join instead")
    mapping: Mapping = {}
    for r in rows:
        mapping.setdefault(r["column_name"], {})[r["value"]] = int(r["code"])
    return mapping


def _map_literal(entries: dict, key_type: str, value_type: str) -> Column:
    items = sorted(entries.items(), key=lambda kv: kv[1])
    keys = F.array(*[F.lit(k).cast(key_type) for k, _ in items])
    values = F.array(*[F.lit(v).cast(value_type) for _, v in items])
    return F.map_from_arrays(keys, values)


def encode_column(c: Column, codes: dict[str, int], unknown: int = UNKNOWN_CODE) -> Column:
    """Code of each value: known value to its code, unseen non-null to ``unknown``, null to null."""
    known = F.try_element_at(_map_literal(codes, "string", "bigint"), c) if codes else F.lit(None)
    return F.when(c.isNotNull(), F.coalesce(known.cast("bigint"), F.lit(unknown).cast("bigint")))


def decode_column(c: Column, codes: dict[str, int]) -> Column:
    """Value of each code; null, an unknown code or -1 give null."""
    if not codes:
        return F.lit(None).cast("string")
    inverse = {code: value for value, code in codes.items()}
    return F.try_element_at(_map_literal(inverse, "bigint", "string"), c.cast("bigint"))


def apply_label_mappings(
    df: DataFrame,
    mapping: Mapping,
    columns: list[str] | None = None,
    unknown: int = UNKNOWN_CODE,
) -> DataFrame:
    """Replace each mapped (or listed) column by its codes, in place.

    A listed column without a mapping has no known values, so every non-null
    value becomes ``unknown``.  A listed non-string column is cast to ``bigint``.
    """
    targets = list(columns) if columns is not None else list(mapping)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        c = _column(name)
        if name in targets:
            if isinstance(types[name], StringType):
                c = encode_column(F.collate(c, "UTF8_BINARY"), mapping.get(name, {}), unknown)
            else:
                c = c.cast("bigint")
        out.append(c.alias(name))
    return df.select(*out)


def conform_schema(df: DataFrame, encoded_columns: list[str], template: list[str] | None = None) -> DataFrame:
    """Encoded columns first as ``bigint`` in the given order, then the rest in template order."""
    rest_order = template if template is not None else df.columns
    rest = [c for c in rest_order if c not in encoded_columns and c in df.columns]
    return df.select(
        *[_column(c).cast("bigint").alias(c) for c in encoded_columns],
        *[_column(c) for c in rest],
    )


@dataclass
class Encoded:
    """An encoded table, the mapping that produced it, and the encoded columns in output order."""

    frame: DataFrame
    mapping: Mapping
    columns: list[str]


def fit_mapping(
    df: DataFrame,
    max_cardinality: int = MAX_CARDINALITY,
    columns: list[str] | None = None,
) -> tuple[Mapping, list[str]]:
    """Fit on ``df`` and return the mapping and the columns to encode, in output order.

    With ``columns`` every listed column must exist and have at most
    ``max_cardinality`` values; otherwise :class:`EncodingError` names it.
    """
    if columns is None:
        fitted = fit_label_mappings(df, max_cardinality)
        mapping = mapping_to_dict(fitted)
        return mapping, [c for c in df.columns if c in mapping]

    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise EncodingError(f"listed columns missing from the input: {', '.join(missing)}")
    strings = [c for c in columns if isinstance(df.schema[c].dataType, StringType)]
    mapping: Mapping = {}
    over: set[str] = set()
    if strings:
        # One job: distinct pairs, then the first max_cardinality + 1 values of
        # each column in code-point order.  The filter on row_number lets Spark
        # cut every partition to that many values per column before the
        # exchange, so no window holds a wide column's values, and a column
        # reaching max_cardinality + 1 is over the limit.
        pairs = unpivot_strings(df, strings).distinct()
        w = Window.partitionBy("column_name").orderBy("value")
        numbered = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_cardinality + 1)
        for r in numbered.collect():
            if r["rank"] > max_cardinality:
                over.add(r["column_name"])
            mapping.setdefault(r["column_name"], {})[r["value"]] = int(r["rank"]) - 1
    if over:
        named = ", ".join(c for c in columns if c in over)
        raise EncodingError(f"listed columns over the limit of {max_cardinality} distinct values: {named}")
    return mapping, list(columns)


def label_encode(
    df: DataFrame,
    max_cardinality: int = MAX_CARDINALITY,
    columns: list[str] | None = None,
    unknown: int = UNKNOWN_CODE,
) -> Encoded:
    """Fit on ``df``, apply to the same rows and put the encoded columns first.

    ``columns=None`` encodes every qualifying string column, in input order.
    ``columns=[...]`` encodes exactly those, in list order (see :func:`fit_mapping`).
    One row out for each row in.
    """
    mapping, encoded = fit_mapping(df, max_cardinality, columns)
    applied = apply_label_mappings(df, mapping, encoded, unknown)
    return Encoded(conform_schema(applied, encoded), mapping, encoded)


def decode_label_codes(encoded: DataFrame, mapping: Mapping, columns: list[str], order: list[str]) -> DataFrame:
    """Turn code columns back into values and restore the column order ``order``."""
    out = []
    for name in order:
        c = _column(name)
        if name in columns:
            c = decode_column(c, mapping.get(name, {}))
        out.append(c.alias(name))
    return encoded.select(*out)

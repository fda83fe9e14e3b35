"""Encoder jobs over the order-result export.

Each function takes ``(spark, base_dir)`` where ``base_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  The SQL constants state the same
results in DuckDB over the same tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.functions.paths import ENCODED_OBJECT
from lakedock.operators import encoding as enc
from lakedock.operators import profiling
from lakedock.session import scratch_folder, table_path
from lakedock.sources import sinks
from lakedock.sources.parquet import scan_parquet
from lakedock.sources.tables import CODE_COLUMNS, ORDER_RESULTS_SCHEMA, order_results

APPLY_CUTOFF = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)
"""Rows updated before this instant fit the mapping; later rows are encoded with it."""

LANDING_BUCKET = "landing"


def read_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result export, read with the schema of a template file (here the export itself)."""
    path = table_path(base_dir, "order_results")
    return scan_parquet(spark, path, schema_from=path)


def encode_and_publish(
    spark: SparkSession,
    export: DataFrame,
    landing_root: str,
    events_folder: str | None = None,
    codec: str = "snappy",
    columns: list[str] | None = None,
) -> tuple[str, enc.Encoded]:
    """Encode the export, write ``<landing_root>/<encoded object>`` as one file, then emit its event.

    The listed columns default to :data:`CODE_COLUMNS`; a missing or over-limit
    column raises :class:`~lakedock.operators.encoding.EncodingError` before
    anything is written.  The event is appended only once the file is in place.
    """
    listed = list(columns) if columns is not None else list(CODE_COLUMNS)
    encoded = enc.label_encode(export, columns=listed)
    location = f"{landing_root.rstrip('/')}/{ENCODED_OBJECT.rsplit('/', 1)[0]}"
    uri = sinks.write_parquet(encoded.frame, location, codec=codec, single_file=True)
    if events_folder is not None:
        sinks.emit_object_event(spark, events_folder, LANDING_BUCKET, ENCODED_OBJECT)
    return uri, encoded


class ExportRejected(ValueError):
    """An export failed a rule that holds the encode back."""


HOLDING_RULES = ("code_over_limit",)
"""Validation rules whose failure stops the encode; the others are reported only."""


def check_export(export: DataFrame, columns: list[str] | None = None, holding=HOLDING_RULES) -> DataFrame:
    """Validate an export and raise :class:`ExportRejected` if a holding rule fails; returns the report."""
    report = profiling.validate_result_export(export, list(columns) if columns is not None else list(CODE_COLUMNS))
    rows = report.collect()
    checked = export.sparkSession.createDataFrame(rows, report.schema)
    failed = [r for r in profiling.failing_rules(checked) if r in holding]
    if failed:
        raise ExportRejected(f"export held back: {', '.join(failed)} failed")
    return checked


def label_encode_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode the 16 listed code columns, publish ``encoded.parquet`` with its event, and read it back."""
    root = scratch_folder(spark, "landing")
    uri, _ = encode_and_publish(spark, read_export(spark, base_dir), root, events_folder=f"{root}/_events")
    return spark.read.parquet(uri)


def label_encode_auto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every string column with at most 15 distinct values, encoded columns first."""
    return enc.label_encode(order_results(spark, base_dir)).frame


def fit_label_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``[column_name, value, code]`` for every qualifying string column of the export."""
    return enc.fit_label_mappings(order_results(spark, base_dir))


def apply_label_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the listed columns on rows before the cut-off and encode the rows at or after it."""
    df = order_results(spark, base_dir)
    cutoff = F.lit(APPLY_CUTOFF).cast("timestamp")
    mapping, cols = enc.fit_mapping(df.where(F.col("updated_at") < cutoff), columns=list(CODE_COLUMNS))
    later = df.where(F.col("updated_at") >= cutoff).select("order_id", "result_seq", "updated_at", *cols)
    return enc.apply_label_mappings(later, mapping, cols)


def unpivot_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    return enc.unpivot_strings(order_results(spark, base_dir))


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return enc.distinct_values(order_results(spark, base_dir))


def low_cardinality_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return enc.low_cardinality_columns(order_results(spark, base_dir))


def collect_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    return enc.collect_mappings(enc.fit_label_mappings(order_results(spark, base_dir)))


def decode_label_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode the listed columns, then decode them with the mapping; equals the input as a multiset."""
    df = order_results(spark, base_dir)
    encoded = enc.label_encode(df, columns=list(CODE_COLUMNS))
    return enc.decode_label_codes(encoded.frame, encoded.mapping, encoded.columns, df.columns)


def column_cardinality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.column_cardinality_profile(order_results(spark, base_dir))


def approx_encoding_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_encoding_screen(order_results(spark, base_dir))


def value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    df = order_results(spark, base_dir)
    mapping, cols = enc.fit_mapping(df, columns=list(CODE_COLUMNS))
    return profiling.value_frequencies(df, mapping, cols)


def top_values_per_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.top_values_per_column(order_results(spark, base_dir))


def mapping_drift_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.mapping_drift_weekly(order_results(spark, base_dir), list(CODE_COLUMNS))


def validate_result_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.validate_result_export(order_results(spark, base_dir), list(CODE_COLUMNS))


WRITE_CHECK_COLUMNS = ["order_id", "result_seq", "status_flag", "HLN", "updated_at", "abnormal_flags"]
JSON_CHECK_COLUMNS = ["order_id", "result_seq", "status_flag", "HLN", "result_text", "updated_at"]


def write_encoded_parquet(spark: SparkSession, base_dir: str, codec: str = "snappy") -> DataFrame:
    """Write the encoded export as one ``encoded.parquet`` file and read that file back."""
    encoded = enc.label_encode(read_export(spark, base_dir), columns=list(CODE_COLUMNS)).frame
    location = scratch_folder(spark, "encoded")
    uri = sinks.write_parquet(encoded, location, codec=codec, single_file=True)
    return spark.read.parquet(uri).select(*WRITE_CHECK_COLUMNS)


def write_json_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the encoded export as JSON lines and read them back with the encoded schema."""
    encoded = enc.label_encode(read_export(spark, base_dir), columns=list(CODE_COLUMNS)).frame
    location = sinks.write_json_lines(encoded, scratch_folder(spark, "json"))
    return sinks.read_json_lines(spark, location, encoded.schema).select(*JSON_CHECK_COLUMNS)


_CODE_LIST = ", ".join(CODE_COLUMNS)

STRING_PAIRS_SQL = """
SELECT column_name, value FROM (
  SELECT * FROM (SELECT {cols} FROM order_results)
  UNPIVOT (value FOR column_name IN ({cols}))
) WHERE value IS NOT NULL
"""
"""Non-null string cells as ``(column_name, value)``; ``{cols}`` lists the string columns."""

ORDER_RESULTS_STRINGS = (
    list(CODE_COLUMNS)
    + ["order_code", "order_name", "result_unit", "specimen_source", "department_name"]
    + ["provider_code", "result_text", "cancel_reason_key"]
)

_ALL_STRINGS = ", ".join(ORDER_RESULTS_STRINGS)

UNPIVOT_STRINGS_SQL = STRING_PAIRS_SQL.format(cols=_ALL_STRINGS)

DISTINCT_VALUES_SQL = f"""
SELECT column_name, value, count(*) AS rows
FROM ({UNPIVOT_STRINGS_SQL})
GROUP BY column_name, value
"""

FIT_LABEL_MAPPINGS_SQL = f"""
WITH pairs AS (SELECT DISTINCT column_name, value FROM ({UNPIVOT_STRINGS_SQL}))
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::BIGINT AS code
FROM pairs
QUALIFY count(*) OVER (PARTITION BY column_name) <= 15
"""

LOW_CARDINALITY_COLUMNS_SQL = f"""
WITH counts AS (
  SELECT column_name, count(DISTINCT value) AS n_distinct
  FROM ({UNPIVOT_STRINGS_SQL}) GROUP BY column_name
)
SELECT c.column_name, (p.ordinal_position - 1)::INTEGER AS position, c.n_distinct::BIGINT AS n_distinct
FROM counts c
JOIN (SELECT column_name, ordinal_position FROM information_schema.columns WHERE table_name = 'order_results') p
  USING (column_name)
WHERE c.n_distinct BETWEEN 1 AND 15
"""

TOP_VALUES_PER_COLUMN_SQL = f"""
SELECT column_name, rank::INTEGER AS rank, value, rows FROM (
  SELECT column_name, value, count(*) AS rows,
         row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rank
  FROM ({UNPIVOT_STRINGS_SQL}) GROUP BY column_name, value
) WHERE rank <= 3
"""

_CODE_PAIRS = STRING_PAIRS_SQL.format(cols=_CODE_LIST)

_CODES = f"""
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::BIGINT AS code
FROM (SELECT DISTINCT column_name, value FROM ({_CODE_PAIRS}))
"""

VALUE_FREQUENCIES_SQL = f"""
WITH cells AS (
  SELECT * FROM (SELECT {_CODE_LIST} FROM order_results)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_CODE_LIST}))
), counts AS (
  SELECT column_name, value, count(*) AS rows FROM cells GROUP BY column_name, value
)
SELECT c.column_name, c.value, m.code, c.rows,
       c.rows::DOUBLE / (SELECT count(*) FROM order_results) AS share
FROM counts c LEFT JOIN ({_CODES}) m ON c.column_name = m.column_name AND c.value = m.value
"""

LABEL_ENCODE_RESULTS_SQL = (
    "WITH codes AS ("
    + _CODES
    + ")\nSELECT "
    + ",\n       ".join(
        f"(SELECT code FROM codes WHERE column_name = '{c}' AND value = o.{c}) AS {c}" for c in CODE_COLUMNS
    )
    + ",\n       order_id, patient_id, encounter_id, ordered_at, resulted_at, updated_at, order_code, order_name,"
    + " result_value, result_unit, specimen_source, department_name, provider_code, result_text,"
    + " cancel_reason_key, abnormal_flags, is_critical, result_seq\nFROM order_results o"
)

_ORDER_COLUMNS = ", ".join(f.split()[0] for f in ORDER_RESULTS_SCHEMA.split(", "))

_FIT_BEFORE_CUTOFF = f"""
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::BIGINT AS code
FROM (SELECT DISTINCT column_name, value FROM (
  SELECT * FROM (SELECT {_CODE_LIST} FROM order_results WHERE updated_at < TIMESTAMPTZ '2026-04-15 00:00:00+00')
  UNPIVOT (value FOR column_name IN ({_CODE_LIST}))
) WHERE value IS NOT NULL)
"""

APPLY_LABEL_MAPPINGS_SQL = (
    "WITH codes AS ("
    + _FIT_BEFORE_CUTOFF
    + ")\nSELECT order_id, result_seq, updated_at,\n       "
    + ",\n       ".join(
        f"CASE WHEN o.{c} IS NULL THEN NULL ELSE coalesce((SELECT code FROM codes WHERE column_name = '{c}' "
        f"AND value = o.{c}), -1) END AS {c}"
        for c in CODE_COLUMNS
    )
    + "\nFROM order_results o WHERE updated_at >= TIMESTAMPTZ '2026-04-15 00:00:00+00'"
)

VALIDATE_RESULT_EXPORT_SQL = f"""
WITH dups AS (SELECT sum(n - 1)::BIGINT AS failing FROM (SELECT count(*) AS n FROM order_results GROUP BY {_ORDER_COLUMNS})),
over AS (SELECT count(*) AS failing FROM (SELECT column_name FROM ({_CODE_PAIRS}) GROUP BY column_name
                                          HAVING count(DISTINCT value) > 15))
SELECT rule, failing, failing = 0 AS passed FROM (
  SELECT 'null_order_id' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS failing FROM order_results
  UNION ALL SELECT 'null_patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM order_results
  UNION ALL SELECT 'resulted_before_ordered', count(*) FILTER (WHERE resulted_at < ordered_at) FROM order_results
  UNION ALL SELECT 'updated_before_ordered', count(*) FILTER (WHERE updated_at < ordered_at) FROM order_results
  UNION ALL SELECT 'duplicate_row', coalesce((SELECT failing FROM dups), 0)
  UNION ALL SELECT 'code_over_limit', (SELECT failing FROM over)
)
"""

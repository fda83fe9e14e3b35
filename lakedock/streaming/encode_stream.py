"""Encode a stream with a mapping fitted once and stored, so codes never shift between batches.

The mapping is fitted on a bounded slice of history, written as a versioned
table, and read back when the stream starts; each batch then applies it as map
literals, a projection with no exchange.  Unseen values become -1.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.operators import encoding as enc
from lakedock.session import scratch_folder, table_path
from lakedock.sources.tables import CODE_COLUMNS, ORDER_RESULTS_SCHEMA, order_results
from lakedock.streaming.common import read_sink, run_to_end, stream_parquet, write_batch

FIT_CUTOFF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
"""Rows updated before this instant fit the stored mapping."""

MAPPING_SCHEMA = "version string, column_name string, value string, code bigint"
CHECK_COLUMNS = ["order_id", "result_seq", "updated_at", "po_priority_common_key", "po_department_key",
                 "po_user_department_key", "status_flag", "result_type", "HLN"]


def store_mapping(spark: SparkSession, mapping: enc.Mapping, location: str, version: str | None = None) -> str:
    """Append a mapping to the mapping table under a new version and return the version."""
    version = version or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    rows = [(version, c, v, code) for c, m in mapping.items() for v, code in m.items()]
    spark.createDataFrame(rows, MAPPING_SCHEMA).write.mode("append").partitionBy("version").parquet(location)
    return version


def load_mapping(spark: SparkSession, location: str, version: str) -> enc.Mapping:
    """Read one stored mapping version back; it holds at most 15 values per column."""
    rows = spark.read.parquet(location).where(F.col("version") == F.lit(version))
    return enc.mapping_to_dict(rows)


def encode_stream(stream: DataFrame, mapping: enc.Mapping, columns: list[str]) -> DataFrame:
    return enc.conform_schema(enc.apply_label_mappings(stream, mapping, columns), columns)


def stream_encode_with_stored_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the first week, store the mapping, then encode every row as a stream with it."""
    root = scratch_folder(spark, "encode-stream")
    history = order_results(spark, base_dir).where(F.col("updated_at") < F.lit(FIT_CUTOFF).cast("timestamp"))
    mapping, cols = enc.fit_mapping(history, columns=list(CODE_COLUMNS))
    version = store_mapping(spark, mapping, f"{root}/mappings")
    stored = load_mapping(spark, f"{root}/mappings", version)
    stream = stream_parquet(spark, table_path(base_dir, "order_results"), ORDER_RESULTS_SCHEMA)
    encoded = encode_stream(stream, stored, cols)
    sink = f"{root}/encoded"
    run_to_end(encoded, f"{root}/_checkpoint", lambda batch, batch_id: write_batch(batch, sink, batch_id))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return read_sink(spark, sink, schema).select(*CHECK_COLUMNS)

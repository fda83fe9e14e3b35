"""Readers for the landing-flow tables, each with a declared schema.

Declaring the schema means a scan never infers types from the data, a file
that drifts fails loudly instead of changing the plan, and Parquet column
pruning and filter pushdown still apply to every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakedock.session import table_path

CODE_COLUMNS = (
    "po_priority_common_key",
    "po_to_department_key",
    "po_department_key",
    "po_mode_common_key",
    "po_type_common_key",
    "po_comm_common_key",
    "po_user_department_key",
    "po_encounter_type_common_key",
    "po_prescription_status_common_key",
    "duration_uom_common_key",
    "status_common_key",
    "result_status_common_key",
    "priority_common_key",
    "status_flag",
    "result_type",
    "HLN",
)
"""The 16 code columns of a result export that the encoder types as ``bigint``, in output order."""

ORDER_RESULTS_SCHEMA = (
    "order_id bigint, patient_id bigint, encounter_id bigint, ordered_at timestamp, "
    "resulted_at timestamp, updated_at timestamp, "
    + ", ".join(f"{c} string" for c in CODE_COLUMNS)
    + ", order_code string, order_name string, result_value double, result_unit string, "
    "specimen_source string, department_name string, provider_code string, result_text string, "
    "cancel_reason_key string, abnormal_flags array<string>, is_critical boolean, result_seq int"
)

REMOTE_LISTING_SCHEMA = (
    "entry_id bigint, run_id bigint, listed_at timestamp, host_alias string, remote_dir string, "
    "entry_name string, entry_kind string, size_bytes bigint, modified_at timestamp, content_id bigint"
)

FILE_BODIES_SCHEMA = "content_id bigint, body binary"

TRANSFER_LOG_SCHEMA = (
    "log_id bigint, run_id bigint, worker_host string, logged_at timestamp, file_name string"
)

COPY_ATTEMPTS_SCHEMA = (
    "attempt_id bigint, entry_id bigint, run_id bigint, attempt_no int, worker_host string, started_at timestamp, ended_at timestamp, "
    "outcome string, error string, bytes_written bigint, crc32c string"
)

NOTICE_ATTRIBUTES = (
    "bucketId",
    "objectId",
    "eventType",
    "objectGeneration",
    "eventTime",
    "payloadFormat",
    "notificationConfig",
    "overwroteGeneration",
    "overwrittenByGeneration",
)

BUCKET_NOTICES_SCHEMA = (
    "message_id string, subscription string, publish_time timestamp, received_at timestamp, "
    "attributes struct<" + ", ".join(f"{a}: string" for a in NOTICE_ATTRIBUTES) + ">, data string"
)

OBJECT_VERSIONS_SCHEMA = (
    "version_uri string, bucket_id string, object_id string, generation bigint, stored_at timestamp, content_id bigint"
)

SCHEMAS = {
    "order_results": ORDER_RESULTS_SCHEMA,
    "remote_listing": REMOTE_LISTING_SCHEMA,
    "file_bodies": FILE_BODIES_SCHEMA,
    "transfer_log": TRANSFER_LOG_SCHEMA,
    "copy_attempts": COPY_ATTEMPTS_SCHEMA,
    "bucket_notices": BUCKET_NOTICES_SCHEMA,
    "object_versions": OBJECT_VERSIONS_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def object_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "object_versions")


def order_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_results")


def remote_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "remote_listing")


def file_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_bodies")


def transfer_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transfer_log")


def copy_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "copy_attempts")


def bucket_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bucket_notices")

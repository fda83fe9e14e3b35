"""Notification jobs over ``bucket_notices`` (and the listing and bodies for checksums)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.functions.notices import FINALIZE
from lakedock.operators import notices as ops
from lakedock.session import lasting_folder, scratch_folder
from lakedock.sources import sinks
from lakedock.sources.tables import bucket_notices, file_bodies, object_versions, remote_listing, transfer_log


def parse_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.envelope(bucket_notices(spark, base_dir))


def filter_finalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.filter_finalized(bucket_notices(spark, base_dir))


def route_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.route_events(bucket_notices(spark, base_dir))


def table_for_object(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.table_for_objects(bucket_notices(spark, base_dir))


def parse_object_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.object_metadata(bucket_notices(spark, base_dir))


def dedupe_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.dedupe_notifications(bucket_notices(spark, base_dir))


def latest_event_per_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.latest_event_per_target(bucket_notices(spark, base_dir))


def ignored_events_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.ignored_events_report(bucket_notices(spark, base_dir))


def bucket_object_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.object_state(ops.object_events(bucket_notices(spark, base_dir)))


def object_generation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.object_generation_history(bucket_notices(spark, base_dir))


def notification_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.notification_delivery_lag(bucket_notices(spark, base_dir))


def approx_delivery_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.approx_delivery_lag_quantiles(bucket_notices(spark, base_dir))


def approx_daily_distinct_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.approx_daily_distinct_objects(bucket_notices(spark, base_dir))


def event_type_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.event_type_daily_counts(bucket_notices(spark, base_dir))


def target_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.target_name_collisions(bucket_notices(spark, base_dir))


def encode_trigger_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.encode_trigger_runs(bucket_notices(spark, base_dir))


def quarantine_bad_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the notifications that fail a check to a quarantine table, and read it back."""
    folder = scratch_folder(spark, "quarantine")
    ops.quarantine_bad_notices(bucket_notices(spark, base_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def send_missed_events(missed: DataFrame, folder: str) -> None:
    """Append the events that :func:`ops.missed_versions` calls for; those already in the folder are not sent again.

    Superseded versions send none, so an old version never replaces a newer one.
    """
    events = missed.where(~F.col("superseded") & (F.col("action") != "ignore")).select(
        "bucket_id", "object_id", F.lit(FINALIZE).alias("event_type"), F.col("stored_at").alias("event_time"),
        F.lit(None).cast("bigint").alias("size"), "generation")
    sinks.append_new_events(events, folder)


def backfill_missed_events(spark: SparkSession, base_dir: str, events_folder: str | None = None) -> DataFrame:
    """Find stored versions that no notification announced, and send the events that are missing.

    They are appended to ``events_folder``, by default the shared one that lasts from run to run.
    """
    missed = ops.missed_versions(object_versions(spark, base_dir), bucket_notices(spark, base_dir))
    send_missed_events(missed, events_folder or lasting_folder(spark, "object-events"))
    return missed


def verify_landed_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.verify_landed_checksums(
        bucket_notices(spark, base_dir), remote_listing(spark, base_dir), file_bodies(spark, base_dir)
    )


_ROUTED = """
SELECT *,
  CASE
    WHEN event_type IS NULL OR event_type <> 'OBJECT_FINALIZE' OR object_id IS NULL THEN 'ignore'
    WHEN suffix(object_id, '.csv') THEN 'load_csv'
    WHEN object_id = 'raw/result.parquet' THEN 'encode'
    WHEN object_id = 'test_transformation/output2/encoded/encoded.parquet' THEN 'load_parquet'
    ELSE 'ignore' END AS action
FROM (
  SELECT message_id, received_at, publish_time, attributes.bucketId AS bucket_id,
         attributes.objectId AS object_id, attributes.eventType AS event_type,
         try_cast(attributes.eventTime AS TIMESTAMPTZ) AS event_time,
         CASE WHEN regexp_full_match(attributes.objectGeneration, '[+-]?[0-9]+')
              THEN try_cast(attributes.objectGeneration AS BIGINT) END AS generation
  FROM bucket_notices
)
"""

_TARGETS = f"""
SELECT *,
  CASE action WHEN 'load_csv' THEN split_part(object_id[1:length(object_id) - 4], '/', 1)
              WHEN 'load_parquet' THEN 'test_transformation' END AS dataset,
  CASE action WHEN 'load_csv' THEN replace(regexp_extract(object_id, '[^/]*$'), '.csv', '')
              WHEN 'load_parquet' THEN 'encoded' END AS table_name
FROM ({_ROUTED})
"""

FILTER_FINALIZED_SQL = """
SELECT message_id, received_at, attributes.bucketId AS bucket_id, attributes.objectId AS object_id
FROM bucket_notices WHERE attributes.eventType = 'OBJECT_FINALIZE'
"""

ROUTE_EVENTS_SQL = f"SELECT message_id, received_at, object_id, action, dataset, table_name FROM ({_TARGETS})"

EVENT_TYPE_DAILY_COUNTS_SQL = """
SELECT CAST(publish_time AS DATE) AS day, attributes.bucketId AS bucket_id, attributes.eventType AS event_type,
       count(*) AS deliveries, count(DISTINCT message_id) AS messages
FROM bucket_notices GROUP BY ALL
"""

DEDUPE_NOTIFICATIONS_SQL = """
SELECT message_id, min(received_at) AS received_at, arg_min_null(publish_time, received_at) AS publish_time,
       arg_min_null(attributes.bucketId, received_at) AS bucket_id, arg_min_null(attributes.objectId, received_at) AS object_id,
       arg_min_null(attributes.eventType, received_at) AS event_type, count(*) AS deliveries
FROM bucket_notices GROUP BY message_id
"""

ENCODE_TRIGGER_RUNS_SQL = """
SELECT attributes.bucketId AS bucket_id, attributes.objectGeneration AS generation, min(message_id) AS message_id,
       min(try_cast(attributes.eventTime AS TIMESTAMPTZ)) AS event_time, count(*) AS deliveries
FROM bucket_notices
WHERE attributes.eventType = 'OBJECT_FINALIZE' AND attributes.objectId = 'raw/result.parquet'
GROUP BY ALL
"""

TARGET_NAME_COLLISIONS_SQL = f"""
SELECT dataset, published_name, count(*) AS paths, min(object_id) AS example FROM (
  SELECT DISTINCT dataset, regexp_replace(table_name, '[^A-Za-z0-9_]', '_', 'g') AS published_name, object_id
  FROM ({_TARGETS}) WHERE action IN ('load_csv', 'load_parquet')
) GROUP BY ALL HAVING count(*) >= 2
"""

LATEST_EVENT_PER_TARGET_SQL = f"""
SELECT dataset, table_name,
       arg_max_null(action, {{'t': event_time, 'g': generation, 'm': message_id}}) AS action,
       arg_max_null(bucket_id, {{'t': event_time, 'g': generation, 'm': message_id}}) AS bucket_id,
       arg_max_null(object_id, {{'t': event_time, 'g': generation, 'm': message_id}}) AS object_id,
       arg_max_null(event_time, {{'t': event_time, 'g': generation, 'm': message_id}}) AS event_time,
       arg_max_null(generation, {{'t': event_time, 'g': generation, 'm': message_id}}) AS generation,
       arg_max_null(message_id, {{'t': event_time, 'g': generation, 'm': message_id}}) AS message_id,
       count(DISTINCT message_id) AS events
FROM ({_TARGETS}) WHERE action IN ('load_csv', 'load_parquet')
GROUP BY ALL
"""

IGNORED_EVENTS_REPORT_SQL = """
SELECT day, reason, count(*) AS notices, count(DISTINCT object_id) AS objects FROM (
  SELECT CAST(received_at AS DATE) AS day, attributes.objectId AS object_id,
    CASE
      WHEN attributes.eventType IS NULL THEN 'no_event_type'
      WHEN attributes.eventType <> 'OBJECT_FINALIZE' THEN 'not_finalize'
      WHEN coalesce(attributes.objectId, '') IN ('raw/result.parquet', 'test_transformation/output2/encoded/encoded.parquet') THEN NULL
      WHEN suffix(coalesce(attributes.objectId, ''), '.parquet') THEN 'other_parquet'
      WHEN NOT suffix(coalesce(attributes.objectId, ''), '.csv') THEN 'other_suffix'
    END AS reason
  FROM bucket_notices
) WHERE reason IS NOT NULL GROUP BY ALL
"""

NOTIFICATION_DELIVERY_LAG_SQL = """
WITH first AS (
  SELECT message_id, min(received_at) AS received_at,
         min(try_cast(attributes.eventTime AS TIMESTAMPTZ)) AS event_time
  FROM bucket_notices GROUP BY message_id
), lags AS (
  SELECT CAST(event_time AS DATE) AS day,
         (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag
  FROM first WHERE event_time IS NOT NULL
)
SELECT day, count(*) AS messages, max(lag) AS max_lag, count(*) FILTER (WHERE lag > 3600) AS late,
       (count(*) FILTER (WHERE lag > 3600))::DOUBLE / count(*) AS late_share
FROM lags GROUP BY day
"""

PARSE_NOTIFICATIONS_SQL = """
SELECT message_id, received_at, publish_time, attributes.bucketId AS bucket_id, attributes.objectId AS object_id,
       attributes.eventType AS event_type,
       CASE WHEN regexp_full_match(attributes.objectGeneration, '[+-]?[0-9]+')
            THEN try_cast(attributes.objectGeneration AS BIGINT) END AS generation,
       'gs://' || attributes.bucketId || '/' || attributes.objectId AS object_uri
FROM bucket_notices
"""

OBJECT_GENERATION_HISTORY_SQL = """
WITH first AS (
  SELECT message_id, arg_min_null(attributes, received_at) AS a FROM bucket_notices GROUP BY message_id
)
SELECT a.bucketId AS bucket_id, a.objectId AS object_id,
       count(DISTINCT a.objectGeneration) FILTER (WHERE a.eventType = 'OBJECT_FINALIZE') AS generations,
       count(*) FILTER (WHERE a.eventType = 'OBJECT_FINALIZE') AS finalizes,
       count(*) FILTER (WHERE a.eventType = 'OBJECT_DELETE') AS deletes,
       count(*) FILTER (WHERE a.eventType = 'OBJECT_ARCHIVE') AS archives,
       count(*) FILTER (WHERE a.eventType = 'OBJECT_METADATA_UPDATE') AS metadata_updates,
       min(try_cast(a.eventTime AS TIMESTAMPTZ)) FILTER (WHERE a.eventType = 'OBJECT_FINALIZE') AS first_write,
       max(try_cast(a.eventTime AS TIMESTAMPTZ)) FILTER (WHERE a.eventType = 'OBJECT_FINALIZE') AS last_write
FROM first GROUP BY 1, 2
"""

TABLE_FOR_OBJECT_SQL = """
WITH o AS (
  SELECT DISTINCT attributes.objectId AS object_id,
         CASE WHEN suffix(attributes.objectId, '.csv') THEN '.csv' ELSE '.parquet' END AS s
  FROM bucket_notices
  WHERE suffix(attributes.objectId, '.csv') OR suffix(attributes.objectId, '.parquet')
), t AS (
  SELECT object_id,
         split_part(object_id[1:length(object_id) - length(s)], '/', 1) AS dataset,
         replace(regexp_extract(object_id, '[^/]*$'), s, '') AS table_name
  FROM o
)
SELECT object_id, dataset, table_name, regexp_replace(table_name, '[^A-Za-z0-9_]', '_', 'g') AS published_name FROM t
"""


TRACE_STORED_OBJECTS_SQL = """
SELECT v.version_uri, s.entry_id, s.run_id, s.host_alias, s.remote_dir, s.entry_name,
       (SELECT arg_max(t.worker_host, (t.logged_at, t.log_id)) FROM transfer_log t
        WHERE t.run_id = s.run_id AND t.file_name = s.entry_name) AS worker_host,
       (SELECT min(n.received_at) FROM bucket_notices n WHERE n.attributes.eventType = 'OBJECT_FINALIZE'
        AND 'gs://' || n.attributes.bucketId || '/' || n.attributes.objectId || '#' || n.attributes.objectGeneration = v.version_uri) AS announced_at
FROM object_versions v LEFT JOIN (
    SELECT v.version_uri AS uri, l.*, row_number() OVER (PARTITION BY v.version_uri ORDER BY l.listed_at DESC, l.entry_id DESC) AS place
    FROM object_versions v JOIN remote_listing l ON l.content_id = v.content_id AND l.entry_kind = 'file' AND l.listed_at <= v.stored_at
) s ON s.uri = v.version_uri AND s.place = 1
"""


def trace_stored_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trace every stored object version back to its source file and worker, and on to the table it loads."""
    return ops.trace_versions(
        object_versions(spark, base_dir), remote_listing(spark, base_dir), transfer_log(spark, base_dir), bucket_notices(spark, base_dir))

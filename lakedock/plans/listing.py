"""Ingest jobs over the remote listings, transfer logs and file bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.functions.common import data_suffix, utc_date
from lakedock.functions.paths import landing_key
from lakedock.operators import listing as ops
from lakedock.session import lasting_folder, scratch_folder
from lakedock.sources import sinks
from lakedock.sources.folders import copy_files, list_files
from lakedock.sources.landing import copy_versions, place_versions
from lakedock.sources.tables import file_bodies, remote_listing, transfer_log

LANDING_ROOT = "lz"
LANDING_PREFIX = "/raw/"

RECEIPT_COLUMNS = [
    "run_id", "host_alias", "remote_dir", "entry_name", "landing_path", "content_id", "size_bytes", "listed_at",
]


class IngestError(RuntimeError):
    """A copy failed, so the run failed."""


def write_receipts(receipts: DataFrame, location: str, time_column: str = "listed_at") -> None:
    """Record receipts tagged with ``run_id``; writing a run again replaces only that run's receipts.

    A run's receipts share one partition, the UTC day of ``time_column`` when
    the run was first recorded, with the other runs of that day.  A rerun on
    another day goes to the same partition, so it always finds its old receipts
    there.  A write reads the partitions it touches, drops the runs it brings,
    adds its receipts, stages the result and replaces just those partitions.
    """
    spark = receipts.sparkSession
    days = receipts.groupBy("run_id").agg(F.min(utc_date(time_column)).alias("day"))
    if sinks.path_exists(spark, location):
        existing = spark.read.schema(receipts.withColumn("day", utc_date(time_column)).schema).parquet(location)
        home = existing.join(days.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(F.min("day").alias("home"))
        days = days.join(home, "run_id", "left").select("run_id", F.coalesce("home", "day").alias("day"))
        touched = [r[0] for r in days.select("day").distinct().collect()]
        kept = existing.where(F.col("day").isin(touched)).join(days, "run_id", "left_anti")
        merged = kept.unionByName(receipts.join(days, "run_id"))
    else:
        merged = receipts.join(days, "run_id")
    # Stage first: the overwrite must not read the partitions it replaces.
    staged = scratch_folder(spark, "receipts-staging")
    merged.write.parquet(staged)
    (
        spark.read.parquet(staged)
        .repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(location)
    )
    fs, path = sinks.hadoop_path(spark, staged)
    fs.delete(path, True)


def ingest(
    spark: SparkSession,
    listing: DataFrame,
    bodies: DataFrame,
    root: str,
    receipts_location: str,
    events_folder: str | None = None,
    prefix: str = "raw",
) -> DataFrame:
    """Land every data file the runs list under ``<root>/<prefix>/`` and record receipts.

    Every run copies every file it lists.  Copies arrive under names of their
    own, in parallel, and then take their landing paths in the order of
    ``listed_at`` and ``entry_id``.  Receipts (and events) are appended only
    after that.  A failed copy fails its run, which leaves no file in place and
    no receipt; the other runs are recorded before :class:`IngestError` names
    the table that holds every copy's outcome.  An entry without a
    ``content_id`` has no bytes to copy and only gets its receipt.
    """
    receipts = ops.run_receipts(listing, prefix)
    outcomes = scratch_folder(spark, "landed")
    # Tasks that make files in one folder wait for each other, so every run has its own.
    named = receipts.where(F.col("content_id").isNotNull()).withColumn("copy_id", F.concat_ws("/", "run_id", F.sha2("entry_name", 256)))
    copied = copy_versions(named, bodies, root, outcomes)
    failed = copied.where(F.col("error").isNotNull())
    failures = failed.count()
    if failures:
        failed_runs = failed.select("run_id").distinct()
        copied, receipts = (df.join(failed_runs, "run_id", "left_anti") for df in (copied, receipts))
    if place_versions(copied, root, ["listed_at", "entry_id"]) or not failures:
        write_receipts(receipts.select(*RECEIPT_COLUMNS), receipts_location)
        if events_folder is not None:
            sinks.append_events(ops.file_events(receipts), events_folder)
    if failures:
        raise IngestError(f"{failures} copies failed; their errors are in {outcomes}")
    return spark.read.parquet(receipts_location).select(*RECEIPT_COLUMNS)


def ingest_directory(
    spark: SparkSession,
    source: str,
    root: str,
    receipts_location: str,
    run_id: int,
    prefix: str = "raw",
) -> DataFrame:
    """List one remote folder, keep its data files, copy each byte for byte and record receipts.

    The listing does not descend into sub-folders and keeps names starting
    with ``_`` or ``.`` and empty files.  Copies run in tasks, one filesystem
    handle per task; every copy's outcome is written once before anything is
    checked.  A failed copy fails the run before any receipt is written; the
    receipts (one per copied file, with the worker that copied it) replace
    only this run's receipts.
    """
    manifest = list_files(spark, source)
    data = manifest.where(F.col("is_file") & data_suffix("name").isNotNull())
    copies = data.select("name", "path", "size", "modified_at", landing_key("name", prefix).alias("landing_path"))
    outcomes_path = scratch_folder(spark, "copied")
    copy_files(copies, root).write.parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    failures = outcomes.where(F.col("error").isNotNull()).count()
    if failures:
        raise IngestError(f"{failures} copies failed; their errors are in {outcomes_path}")
    receipts = copies.join(outcomes.select("path", "bytes", "worker"), "path").select(
        F.lit(run_id).cast("bigint").alias("run_id"), F.col("name").alias("entry_name"), "path", "landing_path",
        "bytes", "worker", "modified_at", F.current_timestamp().alias("copied_at"),
    )
    write_receipts(receipts, receipts_location, time_column="copied_at")
    return spark.read.parquet(receipts_location).where(F.col("run_id") == F.lit(run_id)).drop("day")


def ingest_remote_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every listed data file under ``raw/`` in a fresh landing root and return the receipts."""
    root = scratch_folder(spark, "landing")
    return ingest(
        spark, remote_listing(spark, base_dir), file_bodies(spark, base_dir), root, f"{root}/_receipts",
        events_folder=f"{root}/_events",
    )


def list_remote_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.list_remote_files(remote_listing(spark, base_dir))


def filter_data_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.filter_data_files(remote_listing(spark, base_dir))


def landing_uri(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.landing_uris(remote_listing(spark, base_dir), LANDING_ROOT, LANDING_PREFIX)


def ingest_audit_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the copy log's receipts to a table tagged with their runs, and read it back."""
    location = scratch_folder(spark, "audit-receipts")
    receipts = ops.audit_receipts(transfer_log(spark, base_dir), remote_listing(spark, base_dir))
    write_receipts(receipts, location, time_column="logged_at")
    return spark.read.schema(receipts.schema).parquet(location).select(*receipts.columns)


def worker_load_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.worker_load_balance(transfer_log(spark, base_dir), remote_listing(spark, base_dir))


def incremental_ingest_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.incremental_ingest_changes(remote_listing(spark, base_dir))


def remote_folder_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.remote_folder_changes(remote_listing(spark, base_dir))


def reconcile_listing_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.reconcile_listing_transfers(remote_listing(spark, base_dir), transfer_log(spark, base_dir))


def transfer_latency_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.transfer_latency_by_run(remote_listing(spark, base_dir), transfer_log(spark, base_dir))


def landing_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.landing_collisions(remote_listing(spark, base_dir))


def skipped_entries_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.skipped_entries_report(remote_listing(spark, base_dir))


def daily_ingest_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.daily_ingest_volume(remote_listing(spark, base_dir))


def identical_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.identical_file_contents(remote_listing(spark, base_dir), file_bodies(spark, base_dir))


def suspect_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.suspect_file_report(remote_listing(spark, base_dir), file_bodies(spark, base_dir))


def emit_file_events(spark: SparkSession, base_dir: str, events_folder: str | None = None) -> DataFrame:
    """Object-written events for every receipt, which stands for a file in place.

    Those not sent before are appended to ``events_folder``, by default the
    shared one that lasts from run to run.
    """
    events = ops.file_events(ops.run_receipts(remote_listing(spark, base_dir)))
    sinks.append_new_events(events, events_folder or lasting_folder(spark, "object-events"))
    return events


def landing_folder_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.landing_folder_state(remote_listing(spark, base_dir))


def remote_folder_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.remote_folder_freshness(remote_listing(spark, base_dir))


def partial_upload_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.partial_upload_completion(remote_listing(spark, base_dir))


_DATA = """(SELECT * FROM remote_listing
   WHERE entry_kind = 'file' AND (suffix(entry_name, '.csv') OR suffix(entry_name, '.parquet')))"""

LIST_REMOTE_FILES_SQL = """
SELECT entry_id, run_id, listed_at, host_alias, remote_dir, entry_name, size_bytes, modified_at
FROM remote_listing WHERE entry_kind = 'file'
"""

FILTER_DATA_FILES_SQL = f"""
SELECT entry_id, run_id, entry_name, CASE WHEN suffix(entry_name, '.csv') THEN 'csv' ELSE 'parquet' END AS suffix
FROM {_DATA}
"""

LANDING_URI_SQL = f"SELECT entry_id, entry_name, 'lz/raw/' || entry_name AS landing_uri FROM {_DATA}"

INGEST_REMOTE_FOLDERS_SQL = f"""
SELECT run_id, host_alias, remote_dir, entry_name, 'raw/' || entry_name AS landing_path, content_id, size_bytes, listed_at
FROM {_DATA}
QUALIFY row_number() OVER (PARTITION BY run_id, entry_name ORDER BY modified_at DESC, entry_id DESC) = 1
"""

DAILY_INGEST_VOLUME_SQL = f"""
SELECT CAST(listed_at AS DATE) AS day, host_alias, count(DISTINCT run_id) AS runs, count(*) AS files,
       sum(coalesce(size_bytes, 0))::BIGINT AS bytes, count(*) FILTER (WHERE size_bytes = 0) AS empty_files
FROM {_DATA} GROUP BY ALL
"""

SKIPPED_ENTRIES_REPORT_SQL = """
SELECT host_alias, reason, count(*) AS entries, count(DISTINCT entry_name) AS names FROM (
  SELECT host_alias, entry_name, CASE
    WHEN entry_kind = 'dir' THEN 'folder'
    WHEN suffix(entry_name, '.csv') OR suffix(entry_name, '.parquet') THEN 'data'
    WHEN suffix(lower(entry_name), '.csv') OR suffix(lower(entry_name), '.parquet') THEN 'wrong_case'
    WHEN suffix(entry_name, '.part') THEN 'partial'
    ELSE 'other' END AS reason
  FROM remote_listing
) WHERE reason <> 'data' GROUP BY ALL
"""

TRANSFER_LATENCY_BY_RUN_SQL = """
WITH runs AS (SELECT run_id, min(listed_at) AS listed_at FROM remote_listing GROUP BY run_id),
logs AS (SELECT run_id, count(*) AS lines, min(logged_at) AS f, max(logged_at) AS l FROM transfer_log GROUP BY run_id)
SELECT run_id, listed_at, lines,
       (epoch_us(f) - epoch_us(listed_at)) / 1e6 AS first_seconds,
       (epoch_us(l) - epoch_us(listed_at)) / 1e6 AS last_seconds,
       (epoch_us(l) - epoch_us(f)) / 1e6 AS span_seconds
FROM runs JOIN logs USING (run_id)
"""

WORKER_LOAD_BALANCE_SQL = """
WITH sizes AS (
  SELECT run_id, entry_name, size_bytes FROM remote_listing
  QUALIFY row_number() OVER (PARTITION BY run_id, entry_name ORDER BY entry_id DESC) = 1
), per AS (
  SELECT t.run_id, t.worker_host, count(*) AS files, sum(coalesce(s.size_bytes, 0))::BIGINT AS bytes
  FROM transfer_log t LEFT JOIN sizes s ON s.run_id = t.run_id AND s.entry_name = t.file_name
  GROUP BY ALL
)
SELECT run_id, worker_host, files, bytes, files::DOUBLE / sum(files) OVER (PARTITION BY run_id) AS share FROM per
"""

RECONCILE_LISTING_TRANSFERS_SQL = f"""
WITH l AS (SELECT DISTINCT run_id, entry_name FROM {_DATA}),
t AS (SELECT run_id, file_name AS entry_name, count(*) AS lines FROM transfer_log GROUP BY ALL),
b AS (SELECT coalesce(l.run_id, t.run_id) AS run_id, l.entry_name IS NOT NULL AS is_listed, t.lines
      FROM l FULL JOIN t ON l.run_id = t.run_id AND l.entry_name = t.entry_name),
runs AS (SELECT run_id FROM remote_listing UNION SELECT run_id FROM transfer_log),
agg AS (
  SELECT run_id, count(*) FILTER (WHERE is_listed) AS listed,
         count(*) FILTER (WHERE is_listed AND lines IS NOT NULL) AS copied,
         count(*) FILTER (WHERE is_listed AND lines IS NULL) AS missing,
         count(*) FILTER (WHERE NOT is_listed AND lines IS NOT NULL) AS unlisted,
         count(*) FILTER (WHERE lines >= 2) AS repeated
  FROM b GROUP BY run_id)
SELECT run_id, coalesce(listed, 0) AS listed, coalesce(copied, 0) AS copied, coalesce(missing, 0) AS missing,
       coalesce(unlisted, 0) AS unlisted, coalesce(repeated, 0) AS repeated,
       coalesce(missing, 0) = 0 AND coalesce(unlisted, 0) = 0 AS complete
FROM runs LEFT JOIN agg USING (run_id)
"""

LANDING_FOLDER_STATE_SQL = f"""
SELECT 'raw/' || entry_name AS landing_path,
       arg_max_null(content_id, (listed_at, entry_id)) AS content_id,
       arg_max_null(size_bytes, (listed_at, entry_id)) AS size_bytes,
       arg_max_null(host_alias, (listed_at, entry_id)) AS host_alias,
       arg_max_null(remote_dir, (listed_at, entry_id)) AS remote_dir,
       max(listed_at) AS listed_at,
       count(*) AS copies, count(DISTINCT content_id) AS versions
FROM {_DATA} GROUP BY 1
"""

LANDING_COLLISIONS_SQL = f"""
SELECT CAST(listed_at AS DATE) AS day, 'raw/' || entry_name AS landing_path,
       count(DISTINCT (host_alias, remote_dir)) AS sources,
       arg_max_null(host_alias, (listed_at, entry_id)) AS winner_host,
       arg_max_null(remote_dir, (listed_at, entry_id)) AS winner_dir
FROM {_DATA} GROUP BY 1, 2 HAVING count(DISTINCT (host_alias, remote_dir)) >= 2
"""

INGEST_AUDIT_RECEIPTS_SQL = """
WITH folders AS (SELECT run_id, min(host_alias) AS host_alias, min(remote_dir) AS remote_dir FROM remote_listing GROUP BY run_id),
files AS (SELECT DISTINCT run_id, entry_name FROM remote_listing WHERE entry_kind = 'file')
SELECT t.log_id, t.run_id, t.worker_host, t.file_name, t.logged_at, f.host_alias, f.remote_dir,
       EXISTS (SELECT 1 FROM files x WHERE x.run_id = t.run_id AND x.entry_name = t.file_name) AS listed
FROM transfer_log t LEFT JOIN folders f USING (run_id)
"""

REMOTE_FOLDER_FRESHNESS_SQL = f"""
WITH runs AS (SELECT run_id, host_alias, remote_dir, min(listed_at) AS listed_at FROM remote_listing GROUP BY ALL),
files AS (SELECT run_id, count(*) AS data_files, max(modified_at) AS newest FROM {_DATA} GROUP BY run_id)
SELECT run_id, host_alias, remote_dir, listed_at, coalesce(data_files, 0) AS data_files, newest AS newest_modified_at,
       (epoch_us(listed_at) - epoch_us(newest)) / 1e6 / 3600.0 AS staleness_hours,
       newest IS NULL OR (epoch_us(listed_at) - epoch_us(newest)) / 1e6 / 3600.0 > 48 AS stale
FROM runs LEFT JOIN files USING (run_id)
"""

PARTIAL_UPLOAD_COMPLETION_SQL = """
WITH files AS (SELECT * FROM remote_listing WHERE entry_kind = 'file'),
parts AS (
  SELECT host_alias, remote_dir, entry_name, arg_min(run_id, (listed_at, run_id)) AS first_run_id,
         min(listed_at) AS first_seen_at, count(*) AS sightings, entry_name[1:length(entry_name) - 5] AS final_name
  FROM files WHERE suffix(entry_name, '.part') GROUP BY host_alias, remote_dir, entry_name
)
SELECT p.host_alias, p.remote_dir, p.entry_name, p.final_name, p.first_run_id, p.first_seen_at, p.sightings,
       arg_min(f.run_id, (f.listed_at, f.run_id)) AS completed_run_id, min(f.listed_at) AS completed_at,
       min(f.listed_at) IS NOT NULL AS completed
FROM parts p LEFT JOIN files f
  ON f.host_alias = p.host_alias AND f.remote_dir = p.remote_dir AND f.entry_name = p.final_name
 AND f.listed_at >= p.first_seen_at
GROUP BY ALL
"""

_RUNS = """
runs AS (SELECT run_id, host_alias, remote_dir, min(listed_at) AS listed_at FROM remote_listing GROUP BY ALL),
r AS (SELECT *, lag(run_id) OVER w AS prev, lead(run_id) OVER w AS nxt
      FROM runs WINDOW w AS (PARTITION BY host_alias, remote_dir ORDER BY listed_at, run_id))"""

REMOTE_FOLDER_CHANGES_SQL = f"""
WITH e AS (SELECT * FROM remote_listing
           QUALIFY row_number() OVER (PARTITION BY run_id, entry_name ORDER BY entry_id DESC) = 1),
{_RUNS},
cur AS (SELECT e.run_id, e.entry_name, e.entry_kind, e.size_bytes, e.modified_at
        FROM e JOIN r USING (run_id) WHERE r.prev IS NOT NULL),
old AS (SELECT r.nxt AS run_id, e.entry_name, e.entry_kind, e.size_bytes, e.modified_at
        FROM e JOIN r USING (run_id) WHERE r.nxt IS NOT NULL),
b AS (
  SELECT coalesce(c.run_id, o.run_id) AS run_id, coalesce(c.entry_name, o.entry_name) AS entry_name,
         CASE WHEN o.entry_name IS NULL THEN 'added' WHEN c.entry_name IS NULL THEN 'removed'
              WHEN c.entry_kind IS DISTINCT FROM o.entry_kind OR c.size_bytes IS DISTINCT FROM o.size_bytes
                   OR c.modified_at IS DISTINCT FROM o.modified_at THEN 'changed' END AS change,
         CASE WHEN c.entry_name IS NOT NULL THEN c.size_bytes ELSE o.size_bytes END AS size_bytes,
         CASE WHEN c.entry_name IS NOT NULL THEN c.modified_at ELSE o.modified_at END AS modified_at
  FROM cur c FULL JOIN old o ON c.run_id = o.run_id AND c.entry_name = o.entry_name
)
SELECT b.run_id, runs.listed_at, runs.host_alias, runs.remote_dir, b.entry_name, b.change, b.size_bytes, b.modified_at
FROM b JOIN runs USING (run_id) WHERE b.change IS NOT NULL
"""

INCREMENTAL_INGEST_CHANGES_SQL = f"""
WITH f AS (SELECT * FROM {_DATA}
           QUALIFY row_number() OVER (PARTITION BY run_id, entry_name ORDER BY entry_id DESC) = 1),
{_RUNS}
SELECT c.run_id, r.host_alias, r.remote_dir, c.entry_name, c.size_bytes, c.modified_at,
       CASE WHEN p.entry_name IS NULL THEN 'new' ELSE 'changed' END AS change
FROM f c JOIN r USING (run_id) LEFT JOIN f p ON p.run_id = r.prev AND p.entry_name = c.entry_name
WHERE p.entry_name IS NULL OR p.size_bytes IS DISTINCT FROM c.size_bytes OR p.modified_at IS DISTINCT FROM c.modified_at
"""

"""Watch remote folders as a stream and land each new or rewritten file version once.

A file version is ``(host, folder, name, size, modification time)``.  Each
batch of listing rows is reduced to its versions (the earliest sighting of
each), versions already landed are removed with an anti-join against the
receipts table, and the rest are copied under ``sftp/`` by executors.  The
receipts table is the stream's memory: a restart, or a version seen again in a
later listing, finds it there and lands nothing twice.  Failed uploads are
recorded and retried when the version is listed again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.functions.paths import landing_key
from lakedock.session import scratch_folder, table_path
from lakedock.sources.landing import copy_versions, place_versions
from lakedock.sources.tables import REMOTE_LISTING_SCHEMA, file_bodies
from lakedock.streaming.common import batch_folder, read_sink, run_to_end, stream_parquet, write_batch

VERSION = ["host_alias", "remote_dir", "entry_name", "size_bytes", "modified_at"]
RECEIPT_SCHEMA = (
    "host_alias string, remote_dir string, entry_name string, size_bytes bigint, modified_at timestamp, "
    "run_id bigint, listed_at timestamp, content_id bigint, landing_path string, status string, error string"
)
RESULT_COLUMNS = VERSION + ["run_id", "listed_at", "content_id", "landing_path"]


def new_versions(batch: DataFrame, landed: DataFrame, prefix: str) -> DataFrame:
    """Versions in a batch of listing rows not landed before, each with its earliest sighting."""
    files = batch.where(F.col("entry_kind") == F.lit("file"))
    first = files.groupBy(*VERSION).agg(
        F.min_by(F.struct("run_id", "listed_at", "content_id"), F.struct("listed_at", "run_id", "entry_id")).alias("s")
    )
    versions = first.select(*VERSION, "s.run_id", "s.listed_at", "s.content_id").withColumn(
        "landing_path", landing_key("entry_name", prefix)
    )
    done = landed.where(F.col("status") == F.lit("landed")).select(*VERSION)
    cond = [versions[c].eqNullSafe(done[c]) for c in VERSION]
    return versions.join(done, cond, "left_anti")


def land_batch(
    spark: SparkSession,
    batch: DataFrame,
    bodies: DataFrame,
    root: str,
    receipts: str,
    batch_id: int,
    prefix: str = "sftp",
    on_landed: Callable[[DataFrame], None] | None = None,
) -> None:
    """Land the new versions of one batch, then record a receipt per version."""
    landed = read_sink(spark, receipts, RECEIPT_SCHEMA, before=batch_id)
    fresh = new_versions(batch, landed, prefix)
    version = F.sha2(F.to_json(F.struct(*VERSION)), 256)
    named = fresh.withColumn("copy_id", F.concat(F.lit(f"{batch_id}-"), version))
    copied = copy_versions(named, bodies, root, f"{receipts.rstrip('/')}_copies/batch={batch_id}")
    place_versions(copied.where(F.col("error").isNull()), root, ["listed_at", "run_id", "modified_at"])
    recorded = copied.select(
        *VERSION, "run_id", "listed_at", "content_id", "landing_path",
        F.when(F.col("error").isNull(), F.lit("landed")).otherwise(F.lit("failed")).alias("status"), "error",
    )
    write_batch(recorded, receipts, batch_id)
    if on_landed is not None:
        mine = spark.read.parquet(batch_folder(receipts, batch_id))
        on_landed(mine.where(F.col("status") == F.lit("landed")))


def run_ingest_stream(
    spark: SparkSession,
    listing_stream: DataFrame,
    bodies: DataFrame,
    root: str,
    receipts: str,
    checkpoint: str,
    on_landed: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Run the watcher to the end of the available listings and return one row per landed version.

    ``on_landed`` receives each batch's landed receipts once they are
    written, for example to remove remote sources the caller owns.
    """
    run_to_end(listing_stream, checkpoint, lambda b, i: land_batch(spark, b, bodies, root, receipts, i, on_landed=on_landed))
    receipts_df = read_sink(spark, receipts, RECEIPT_SCHEMA)
    best = receipts_df.groupBy(*VERSION).agg(
        F.min_by(F.struct("run_id", "listed_at", "content_id", "landing_path"),
                 F.struct((F.col("status") != F.lit("landed")).alias("failed"), "listed_at", "run_id")).alias("r")
    )
    return best.select(*VERSION, "r.run_id", "r.listed_at", "r.content_id", "r.landing_path")


def stream_ingest_files(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_folder(spark, "watch")
    stream = stream_parquet(spark, table_path(base_dir, "remote_listing"), REMOTE_LISTING_SCHEMA)
    return run_ingest_stream(
        spark, stream, file_bodies(spark, base_dir), f"{root}/landing", f"{root}/receipts", f"{root}/_checkpoint"
    )


FOLDER_RECEIPT_SCHEMA = (
    "name string, path string, size bigint, modified_at timestamp, landing_path string, bytes bigint, "
    "status string, error string, worker string"
)


def run_folder_watch(
    spark: SparkSession,
    source: str,
    root: str,
    receipts: str,
    checkpoint: str,
    prefix: str = "sftp",
    on_landed: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Watch a real folder and land every file written or rewritten in it, whatever its suffix.

    Whenever the folder changed, its listing is compared with the receipts by
    name, size and modification time, so a rewrite lands again, a restart lands
    nothing twice, and a file that arrives with an old time is not missed.
    Copies stream bytes inside tasks; each batch's receipts (successes and
    failures) are written under its batch id, then ``on_landed`` receives the
    landed ones, for example to remove sources the caller owns.
    """
    from lakedock.sources.folders import copy_files, watch_folder

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = read_sink(spark, receipts, FOLDER_RECEIPT_SCHEMA, before=batch_id).where(F.col("status") == F.lit("landed"))
        known = [batch[c].eqNullSafe(done[c]) for c in ("name", "size", "modified_at")]
        files = batch.where("is_file").join(done, known, "left_anti").select(
            "name", "path", "size", "modified_at", landing_key("name", prefix).alias("landing_path"))
        copied_at = f"{receipts.rstrip('/')}_copies/batch={batch_id}"
        copy_files(files, root).write.mode("overwrite").parquet(copied_at)
        copied = spark.read.parquet(copied_at).select("path", "bytes", "error", "worker")
        recorded = files.join(copied, "path", "left").select(
            "name", "path", "size", "modified_at", "landing_path", "bytes",
            F.when(F.col("error").isNull() & F.col("bytes").isNotNull(), F.lit("landed")).otherwise(F.lit("failed")).alias("status"),
            "error", "worker",
        )
        write_batch(recorded, receipts, batch_id)
        if on_landed is not None:
            mine = spark.read.parquet(batch_folder(receipts, batch_id))
            on_landed(mine.where(F.col("status") == F.lit("landed")))

    run_to_end(watch_folder(spark, source, whole=True), checkpoint, handle)
    return read_sink(spark, receipts, FOLDER_RECEIPT_SCHEMA)

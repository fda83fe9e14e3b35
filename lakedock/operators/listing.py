"""Remote folder listings, transfer logs and landed file versions.

A listing row is one entry seen by one daily run (``run_id``) of one remote
folder.  Runs of a folder are ordered by ``listed_at``.  Comparisons between
consecutive runs are equi-joins on ``(run_id, entry_name)`` after each run is
tagged with its neighbour through a window over that folder's runs only, so no
step collects a folder's entries in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakedock.functions.common import data_suffix, is_data_file, seconds_between, utc_date
from lakedock.functions.paths import landing_key, landing_uri

FOLDER = ("host_alias", "remote_dir")
LANDING_BUCKET = "landing"


def list_remote_files(listing: DataFrame) -> DataFrame:
    """Plain files of each listing, folders left out; repeated names stay separate rows."""
    return listing.where(F.col("entry_kind") == F.lit("file")).select(
        "entry_id", "run_id", "listed_at", "host_alias", "remote_dir", "entry_name", "size_bytes", "modified_at"
    )


def filter_data_files(manifest: DataFrame) -> DataFrame:
    """Files whose names end in '.csv' or '.parquet', case-sensitive, with the suffix."""
    return manifest.where(is_data_file("entry_kind", "entry_name")).select(
        "entry_id", "run_id", "entry_name", data_suffix("entry_name").alias("suffix")
    )


def data_files(listing: DataFrame) -> DataFrame:
    return listing.where(is_data_file("entry_kind", "entry_name"))


def landing_uris(listing: DataFrame, root: str, prefix: str) -> DataFrame:
    return data_files(listing).select("entry_id", "entry_name", landing_uri("entry_name", root, prefix).alias("landing_uri"))


def _latest(cols: list[str], order: Column, keys: list[str], df: DataFrame) -> DataFrame:
    """Per ``keys``, the row with the greatest ``order``; partial aggregation keeps hot keys cheap."""
    grouped = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("r"))
    return grouped.select(*keys, *[F.col("r").getField(c).alias(c) for c in cols if c not in keys])


def run_receipts(listing: DataFrame, prefix: str = "raw") -> DataFrame:
    """One receipt per ``(run_id, entry_name)`` a run lands.

    A name listed twice in a run lands once: the entry with the latest
    ``modified_at``, then the highest ``entry_id``.
    """
    cols = ["run_id", "entry_name", "entry_id", "host_alias", "remote_dir", "content_id", "size_bytes", "listed_at", "modified_at"]
    chosen = _latest(cols, F.struct("modified_at", "entry_id"), ["run_id", "entry_name"], data_files(listing))
    return chosen.select(
        "run_id",
        "host_alias",
        "remote_dir",
        "entry_name",
        landing_key("entry_name", prefix).alias("landing_path"),
        "content_id",
        "size_bytes",
        "listed_at",
        "entry_id",
        "modified_at",
    )


def final_copies(receipts: DataFrame) -> DataFrame:
    """The copy each landing path holds at the end: the latest ``listed_at``, then the highest ``entry_id``."""
    cols = list(receipts.columns)
    return _latest(cols, F.struct("listed_at", "entry_id"), ["landing_path"], receipts)


def run_folders(listing: DataFrame) -> DataFrame:
    """``[run_id, host_alias, remote_dir]``: the folder each run listed."""
    return listing.groupBy("run_id").agg(F.min("host_alias").alias("host_alias"), F.min("remote_dir").alias("remote_dir"))


def audit_receipts(transfer_log: DataFrame, listing: DataFrame) -> DataFrame:
    """Every log line with its run's folder and whether the run listed the copied name as a file."""
    folders = run_folders(listing)
    listed_files = (
        listing.where(F.col("entry_kind") == F.lit("file"))
        .select("run_id", F.col("entry_name").alias("file_name"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    out = transfer_log.join(folders, "run_id", "left").join(listed_files, ["run_id", "file_name"], "left")
    return out.select(
        "log_id", "run_id", "worker_host", "file_name", "logged_at", "host_alias", "remote_dir",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


def worker_load_balance(transfer_log: DataFrame, listing: DataFrame) -> DataFrame:
    """Files and bytes per run and worker, and the worker's share of the run's log lines."""
    sizes = _latest(
        ["run_id", "entry_name", "size_bytes"], F.col("entry_id"), ["run_id", "entry_name"], listing
    ).select("run_id", F.col("entry_name").alias("file_name"), "size_bytes")
    lines = transfer_log.join(sizes, ["run_id", "file_name"], "left")
    per_worker = lines.groupBy("run_id", "worker_host").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.coalesce(F.col("size_bytes"), F.lit(0))).cast("bigint").alias("bytes")
    )
    total = F.sum("files").over(Window.partitionBy("run_id"))
    return per_worker.select("run_id", "worker_host", "files", "bytes", (F.col("files") / total).cast("double").alias("share"))


def folder_runs(listing: DataFrame) -> DataFrame:
    """Each run of each folder with the previous and next run of the same folder."""
    runs = listing.groupBy("run_id", *FOLDER).agg(F.min("listed_at").alias("listed_at"))
    w = Window.partitionBy(*FOLDER).orderBy("listed_at", "run_id")
    return runs.select(
        "run_id", *FOLDER, "listed_at",
        F.lag("run_id").over(w).alias("prev_run_id"),
        F.lead("run_id").over(w).alias("next_run_id"),
    )


def _one_per_name(entries: DataFrame) -> DataFrame:
    cols = ["run_id", "entry_name", "entry_id", "entry_kind", "size_bytes", "modified_at"]
    return _latest(cols, F.col("entry_id"), ["run_id", "entry_name"], entries)


def incremental_ingest_changes(listing: DataFrame) -> DataFrame:
    """Data files that are new or changed since the folder's previous run."""
    runs = folder_runs(listing)
    files = _one_per_name(data_files(listing))
    cur = files.join(runs, "run_id")
    prev = files.select(
        F.col("run_id").alias("prev_run_id"), "entry_name",
        F.col("size_bytes").alias("prev_size"), F.col("modified_at").alias("prev_modified"),
        F.lit(True).alias("seen"),
    )
    joined = cur.join(prev, ["prev_run_id", "entry_name"], "left")
    same = F.col("size_bytes").eqNullSafe(F.col("prev_size")) & F.col("modified_at").eqNullSafe(F.col("prev_modified"))
    change = F.when(F.col("seen").isNull(), F.lit("new")).when(~same, F.lit("changed"))
    return joined.select(
        "run_id", *FOLDER, "entry_name", "size_bytes", "modified_at", change.alias("change")
    ).where(F.col("change").isNotNull())


def remote_folder_changes(listing: DataFrame) -> DataFrame:
    """Entries added, changed or removed between consecutive listings of each folder."""
    runs = folder_runs(listing)
    entries = _one_per_name(listing)
    later = entries.join(runs.where(F.col("prev_run_id").isNotNull()).select("run_id"), "run_id").select(
        "run_id", "entry_name",
        F.struct("entry_kind", "size_bytes", "modified_at").alias("new"),
    )
    earlier = entries.join(runs.where(F.col("next_run_id").isNotNull()).select("run_id", "next_run_id"), "run_id").select(
        F.col("next_run_id").alias("run_id"), "entry_name",
        F.struct("entry_kind", "size_bytes", "modified_at").alias("old"),
    )
    both = later.join(earlier, ["run_id", "entry_name"], "full_outer")
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~F.col("new").eqNullSafe(F.col("old")), F.lit("changed"))
    )
    shown = F.coalesce(F.col("new"), F.col("old"))
    out = both.select(
        "run_id", "entry_name", change.alias("change"),
        shown.getField("size_bytes").alias("size_bytes"), shown.getField("modified_at").alias("modified_at"),
    ).where(F.col("change").isNotNull())
    return out.join(runs.select("run_id", "listed_at", *FOLDER), "run_id").select(
        "run_id", "listed_at", *FOLDER, "entry_name", "change", "size_bytes", "modified_at"
    )


def reconcile_listing_transfers(listing: DataFrame, transfer_log: DataFrame) -> DataFrame:
    """Per run: listed data files, copied, missing, unlisted copies and repeated copies."""
    listed = data_files(listing).select("run_id", "entry_name").distinct().withColumn("is_listed", F.lit(True))
    logged = transfer_log.groupBy("run_id", F.col("file_name").alias("entry_name")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    both = listed.join(logged, ["run_id", "entry_name"], "full_outer")
    is_listed = F.col("is_listed").isNotNull()
    is_logged = F.col("lines").isNotNull()
    per_run = both.groupBy("run_id").agg(
        F.count_if(is_listed).alias("listed"),
        F.count_if(is_listed & is_logged).alias("copied"),
        F.count_if(is_listed & ~is_logged).alias("missing"),
        F.count_if(is_logged & ~is_listed).alias("unlisted"),
        F.count_if(F.col("lines") >= 2).alias("repeated"),
    )
    all_runs = listing.select("run_id").unionByName(transfer_log.select("run_id")).distinct()
    out = all_runs.join(per_run, "run_id", "left")
    counts = ["listed", "copied", "missing", "unlisted", "repeated"]
    filled = out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return filled.withColumn("complete", (F.col("missing") == 0) & (F.col("unlisted") == 0))


def transfer_latency_by_run(listing: DataFrame, transfer_log: DataFrame) -> DataFrame:
    runs = listing.groupBy("run_id").agg(F.min("listed_at").alias("listed_at"))
    logs = transfer_log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("logged_at").alias("first"), F.max("logged_at").alias("last")
    )
    j = runs.join(logs, "run_id")
    first = seconds_between("first", "listed_at")
    last = seconds_between("last", "listed_at")
    return j.select("run_id", "listed_at", "lines", first.alias("first_seconds"), last.alias("last_seconds"),
                    (last - first).alias("span_seconds"))


def landing_collisions(listing: DataFrame, prefix: str = "raw") -> DataFrame:
    """Landing paths written on one day from two or more remote folders, with the copy left in place."""
    files = data_files(listing).select(
        utc_date("listed_at").alias("day"), landing_key("entry_name", prefix).alias("landing_path"),
        "host_alias", "remote_dir", "listed_at", "entry_id",
    )
    per_day = files.groupBy("day", "landing_path").agg(
        F.count_distinct("host_alias", "remote_dir").alias("sources"),
        F.max_by(F.struct("host_alias", "remote_dir"), F.struct("listed_at", "entry_id")).alias("w"),
    )
    return per_day.where(F.col("sources") >= 2).select(
        "day", "landing_path", "sources", F.col("w.host_alias").alias("winner_host"), F.col("w.remote_dir").alias("winner_dir")
    )


def skip_reason(kind: Column, name: Column) -> Column:
    """Why the ingest does (not) copy an entry: folder, data, wrong_case, partial or other."""
    lower = F.lower(name)
    return (
        F.when(kind == F.lit("dir"), F.lit("folder"))
        .when(data_suffix(name).isNotNull(), F.lit("data"))
        .when(lower.endswith(".csv") | lower.endswith(".parquet"), F.lit("wrong_case"))
        .when(name.endswith(".part"), F.lit("partial"))
        .otherwise(F.lit("other"))
    )


def skipped_entries_report(listing: DataFrame) -> DataFrame:
    tagged = listing.select("host_alias", "entry_name", skip_reason(F.col("entry_kind"), F.col("entry_name")).alias("reason"))
    skipped = tagged.where(F.col("reason") != F.lit("data"))
    return skipped.groupBy("host_alias", "reason").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("entry_name").alias("names")
    )


def daily_ingest_volume(listing: DataFrame) -> DataFrame:
    files = data_files(listing)
    return files.groupBy(utc_date("listed_at").alias("day"), "host_alias").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("files"),
        F.sum(F.coalesce(F.col("size_bytes"), F.lit(0))).cast("bigint").alias("bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
    )


def body_digests(bodies: DataFrame) -> DataFrame:
    """``[content_id, bytes, md5, last_byte, valid_utf8]``: what checks need, without the bytes."""
    return bodies.select(
        "content_id",
        F.length("body").cast("bigint").alias("bytes"),
        F.md5("body").alias("md5"),
        F.when(F.length("body") > 0, F.substring("body", -1, 1)).alias("last_byte"),
        F.is_valid_utf8(F.col("body").cast("string")).alias("valid_utf8"),
    )


def identical_file_contents(listing: DataFrame, bodies: DataFrame) -> DataFrame:
    """Groups of two or more file versions with byte-for-byte equal bodies.

    Versions are first grouped by length and MD5, which moves only digests;
    only the bodies of candidate groups are then compared byte for byte.
    """
    digests = body_digests(bodies).select("content_id", "bytes", "md5")
    candidates = (
        digests.groupBy("bytes", "md5").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("bytes", "md5")
    )
    suspects = digests.join(candidates, ["bytes", "md5"], "left_semi").select("content_id")
    exact = bodies.join(suspects, "content_id", "left_semi").select(
        "content_id", F.md5("body").alias("body_md5"), F.length("body").alias("len"), "body"
    )
    groups = exact.groupBy("body").agg(
        F.collect_set("content_id").alias("ids"), F.first("body_md5").alias("body_md5"), F.first("len").alias("bytes")
    ).where(F.size("ids") >= 2)
    members = groups.select("body_md5", F.col("bytes").cast("bigint").alias("bytes"), F.explode("ids").alias("content_id"))
    names = listing.select("content_id", "entry_name").where(F.col("content_id").isNotNull()).distinct()
    named = members.join(names, "content_id", "left")
    return named.groupBy("body_md5", "bytes").agg(
        F.count_distinct("content_id").alias("versions"), F.count_distinct("entry_name").alias("names")
    )


def suspect_file_report(listing: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per listed file version: empty, size differing from the listing, no final newline, or not UTF-8."""
    files = listing.where(F.col("entry_kind") == F.lit("file")).where(F.col("content_id").isNotNull())
    digests = body_digests(bodies)
    listed = files.groupBy("content_id").agg(
        F.max("size_bytes").alias("listed_size"),
        F.collect_set("size_bytes").alias("sizes"),
    )
    j = listed.join(digests, "content_id", "left")
    empty = F.col("bytes") == 0
    mismatch = F.exists("sizes", lambda s: s != F.col("bytes"))
    no_newline = (F.col("bytes") > 0) & (F.col("last_byte") != F.lit(b"\n"))
    bad_utf8 = ~F.col("valid_utf8")
    return j.select(
        "content_id", "bytes", "listed_size",
        empty.alias("empty"), mismatch.alias("size_mismatch"), no_newline.alias("no_final_newline"),
        bad_utf8.alias("bad_utf8"),
        (empty | mismatch | no_newline | bad_utf8).alias("flagged"),
    )


def file_events(receipts: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """One object-written event per receipt; the generation grows with event time, ties by run."""
    ties = Window.partitionBy("object_id", "event_time").orderBy("run_id")
    events = receipts.select(
        "run_id",
        F.lit(bucket).alias("bucket_id"),
        F.col("landing_path").alias("object_id"),
        F.lit("OBJECT_FINALIZE").alias("event_type"),
        F.col("listed_at").alias("event_time"),
        F.col("size_bytes").alias("size"),
    )
    generation = F.unix_micros("event_time") * F.lit(1000) + F.row_number().over(ties) - 1
    return events.withColumn("generation", generation.cast("bigint"))


def landing_folder_state(listing: DataFrame, prefix: str = "raw") -> DataFrame:
    """Which version each landing path holds after every copy, and how often it was written."""
    files = data_files(listing).withColumn("landing_path", landing_key("entry_name", prefix))
    cols = ["content_id", "size_bytes", "host_alias", "remote_dir", "listed_at"]
    grouped = files.groupBy("landing_path").agg(
        F.max_by(F.struct(*cols), F.struct("listed_at", "entry_id")).alias("w"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("content_id").alias("versions"),
    )
    return grouped.select("landing_path", *[F.col("w").getField(c).alias(c) for c in cols], "copies", "versions")


STALE_HOURS = 48.0
"""A folder whose newest data file is older than this at listing time is stale."""


def remote_folder_freshness(listing: DataFrame, stale_hours: float = STALE_HOURS) -> DataFrame:
    """Per run: data files listed, the newest one's modification time, and how old it was.

    A run with no data file, or whose newest is older than ``stale_hours``, is
    stale: the partner may have stopped sending.
    """
    runs = listing.groupBy("run_id", *FOLDER).agg(F.min("listed_at").alias("listed_at"))
    files = data_files(listing).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("data_files"), F.max("modified_at").alias("newest_modified_at")
    )
    j = runs.join(files, "run_id", "left")
    age = seconds_between("listed_at", "newest_modified_at") / F.lit(3600.0)
    return j.select(
        "run_id", *FOLDER, "listed_at",
        F.coalesce(F.col("data_files"), F.lit(0)).cast("bigint").alias("data_files"),
        "newest_modified_at",
        age.alias("staleness_hours"),
        (F.col("newest_modified_at").isNull() | (age > F.lit(stale_hours))).alias("stale"),
    )


PARTIAL_SUFFIX = ".part"


def partial_upload_completion(listing: DataFrame) -> DataFrame:
    """Per partial upload (a file named ``<name>.part``): when it was first seen and whether ``<name>`` followed.

    ``completed_run_id`` is the earliest run of the same folder, at or after the
    partial's first sighting, that lists ``<name>`` as a file.
    """
    files = listing.where(F.col("entry_kind") == F.lit("file"))
    parts = files.where(F.col("entry_name").endswith(PARTIAL_SUFFIX)).groupBy(*FOLDER, "entry_name").agg(
        F.min_by("run_id", F.struct("listed_at", "run_id")).alias("first_run_id"),
        F.min("listed_at").alias("first_seen_at"),
        F.count(F.lit(1)).alias("sightings"),
    ).withColumn("final_name", F.expr(f"substring(entry_name, 1, length(entry_name) - {len(PARTIAL_SUFFIX)})"))
    finals = files.select(*[F.col(c).alias(f"f_{c}") for c in FOLDER], F.col("entry_name").alias("f_name"),
                          F.col("run_id").alias("f_run"), F.col("listed_at").alias("f_listed"))
    same = [F.col(c) == F.col(f"f_{c}") for c in FOLDER]
    later = F.col("f_listed") >= F.col("first_seen_at")
    j = parts.join(finals, [*same, F.col("final_name") == F.col("f_name"), later], "left")
    out = j.groupBy(*FOLDER, "entry_name", "final_name", "first_run_id", "first_seen_at", "sightings").agg(
        F.min_by("f_run", F.struct("f_listed", "f_run")).alias("completed_run_id"),
        F.min("f_listed").alias("completed_at"),
    )
    return out.select(
        *FOLDER, "entry_name", "final_name", "first_run_id", "first_seen_at", "sightings",
        "completed_run_id", "completed_at", F.col("completed_run_id").isNotNull().alias("completed"),
    )

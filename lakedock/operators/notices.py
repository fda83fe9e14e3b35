"""Bucket notifications: parse, route, deduplicate and fold them into object state.

A notification says that an object changed.  Deliveries repeat (the same
``message_id`` arrives more than once), arrive late, and one object path can
hold a large share of all rows.  Every job here groups by message or by
``(bucket, object, generation)`` first, with partial aggregation on the map
side, so a hot object is combined before it is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakedock.functions import notices as nf
from lakedock.functions.common import data_suffix, seconds_between, utc_date, whole_number
from lakedock.functions.paths import (
    ENCODED_OBJECT,
    ENCODED_TARGET,
    RESULT_EXPORT_OBJECT,
    dataset_for_object,
    object_uri,
    published_name,
    table_for_object,
)

LATE_SECONDS = 3600.0
"""A notification delivered more than this many seconds after its event is late."""


@dataclass(frozen=True)
class Rule:
    """A routing rule: objects matching ``pattern`` get ``action``.

    ``match`` is ``"suffix"`` or ``"exact"``.  ``target`` fixes the
    ``(dataset, table_name)``; without it a suffix rule derives them from the
    path as the loaders do.
    """

    action: str
    match: str
    pattern: str
    target: tuple[str, str] | None = None


DEFAULT_RULES = (
    Rule("load_csv", "suffix", ".csv"),
    Rule("encode", "exact", RESULT_EXPORT_OBJECT),
    Rule("load_parquet", "exact", ENCODED_OBJECT, ENCODED_TARGET),
)
"""Routing of finalized objects; the first match wins and anything else is ignored."""

LOAD_ACTIONS = ("load_csv", "load_parquet")


def envelope(df: DataFrame) -> DataFrame:
    """Flat columns from the envelope: bucket, object, event type, numeric generation and URI."""
    return df.select(
        "message_id",
        "received_at",
        "publish_time",
        nf.bucket_id().alias("bucket_id"),
        nf.object_id().alias("object_id"),
        nf.event_type().alias("event_type"),
        nf.generation().alias("generation"),
        object_uri(nf.bucket_id(), nf.object_id()).alias("object_uri"),
    )


def filter_finalized(df: DataFrame) -> DataFrame:
    """Notifications that an object was created or overwritten; repeats stay."""
    return df.where(nf.event_type() == F.lit(nf.FINALIZE)).select(
        "message_id", "received_at", nf.bucket_id().alias("bucket_id"), nf.object_id().alias("object_id")
    )


def _matches(o: Column, rule: Rule) -> Column:
    return o.endswith(rule.pattern) if rule.match == "suffix" else o == F.lit(rule.pattern)


def route_columns(object_col: Column, type_col: Column, rules=DEFAULT_RULES) -> dict[str, Column]:
    """``action``, ``dataset`` and ``table_name`` for an object path and event type.

    Not a finalize (null included) or no object: ``ignore``.  Otherwise the
    first matching rule decides; no match is ``ignore``.
    """
    finalized = type_col.isNotNull() & (type_col == F.lit(nf.FINALIZE)) & object_col.isNotNull()
    action = dataset = table = None
    for rule in rules:
        hit = finalized & _matches(object_col, rule)
        if rule.target is not None:
            ds, tb = F.lit(rule.target[0]), F.lit(rule.target[1])
        elif rule.match == "suffix" and rule.action in LOAD_ACTIONS:
            ds, tb = dataset_for_object(object_col, rule.pattern), table_for_object(object_col, rule.pattern)
        else:
            ds, tb = F.lit(None).cast("string"), F.lit(None).cast("string")
        action = (action if action is not None else F).when(hit, F.lit(rule.action))
        dataset = (dataset if dataset is not None else F).when(hit, ds)
        table = (table if table is not None else F).when(hit, tb)
    return {
        "action": action.otherwise(F.lit("ignore")),
        "dataset": dataset.otherwise(F.lit(None).cast("string")),
        "table_name": table.otherwise(F.lit(None).cast("string")),
    }


def route_events(df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Each notification with the action chosen from its object path; repeats kept."""
    routed = route_columns(nf.object_id(), nf.event_type(), rules)
    return df.select(
        "message_id",
        "received_at",
        nf.object_id().alias("object_id"),
        *[c.alias(n) for n, c in routed.items()],
    )


def table_for_objects(df: DataFrame) -> DataFrame:
    """Dataset, table name and published name of each distinct data-object path."""
    objects = df.select(nf.object_id().alias("object_id")).where(F.col("object_id").isNotNull()).distinct()
    s = F.concat(F.lit("."), data_suffix("object_id"))
    named = objects.where(data_suffix("object_id").isNotNull()).select(
        "object_id",
        dataset_for_object("object_id", s).alias("dataset"),
        table_for_object("object_id", s).alias("table_name"),
    )
    return named.withColumn("published_name", published_name("table_name"))


def object_metadata(df: DataFrame) -> DataFrame:
    """The payload of each notification, decoded and typed; all null when it is not a JSON object."""
    parsed = df.select("message_id", "received_at", nf.parse_payload("data").alias("p"))
    typed = nf.typed_payload("p")
    return parsed.select(
        "message_id",
        "received_at",
        F.col("p").isNotNull().alias("parsed"),
        *[typed[n].alias(n) for n in (
            "name", "bucket", "generation", "metageneration", "size", "content_type",
            "storage_class", "time_created", "updated", "md5_hash", "md5_hex", "crc32c",
        )],
    )


def first_deliveries(df: DataFrame) -> DataFrame:
    """One row per ``message_id``: its earliest delivery, with ``deliveries`` counting all rows.

    Rows equal in ``(message_id, received_at)`` are copies, so the choice does
    not depend on row order.  Callers pass only the columns they use: every
    column passed travels through the shuffle.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    grouped = df.groupBy("message_id").agg(
        F.min_by(row, F.col("received_at")).alias("row"), F.count(F.lit(1)).alias("deliveries")
    )
    return grouped.select(*[F.col("row").getField(c).alias(c) for c in df.columns], "deliveries")


def dedupe_notifications(df: DataFrame) -> DataFrame:
    # The payload is not needed here, so it never enters the shuffle.
    first = first_deliveries(df.select("message_id", "received_at", "publish_time", "attributes"))
    return first.select(
        "message_id",
        "received_at",
        "publish_time",
        nf.bucket_id().alias("bucket_id"),
        nf.object_id().alias("object_id"),
        nf.event_type().alias("event_type"),
        "deliveries",
    )


def object_events(df: DataFrame) -> DataFrame:
    """Distinct messages as typed object events, with the payload size."""
    first = first_deliveries(df.select("message_id", "received_at", "attributes", "data"))
    payload = nf.parse_payload("data")
    return first.select(
        "message_id",
        "received_at",
        nf.bucket_id().alias("bucket_id"),
        nf.object_id().alias("object_id"),
        nf.event_type().alias("event_type"),
        nf.attr("objectGeneration").alias("generation_text"),
        nf.generation().alias("generation"),
        nf.event_time().alias("event_time"),
        nf.event_rank(nf.event_type()).alias("event_rank"),
        whole_number(payload.getField("size")).alias("size"),
    )


def object_state(events: DataFrame) -> DataFrame:
    """Fold typed object events (see :func:`object_events`) into the current state of each object.

    Within one object, events order by generation, then event time, then type
    (finalize before metadata update, archive and delete).  A generation is
    live when it has a finalize that no later delete or archive of the same
    generation follows; the object's live generation is the highest live one.
    """
    kept = events.where(F.col("event_type").isNotNull() & F.col("generation").isNotNull())
    is_final = F.col("event_type") == F.lit(nf.FINALIZE)
    is_removal = F.col("event_type").isin(nf.DELETE, nf.ARCHIVE)
    per_generation = kept.groupBy("bucket_id", "object_id", "generation").agg(
        F.max(F.when(is_final, F.struct("event_time", "event_rank", "size"))).alias("last_final"),
        F.max(F.when(is_removal, F.struct("event_time", "event_rank"))).alias("last_removal"),
        F.max("event_time").alias("last_event_time"),
    )
    final_at = F.struct(F.col("last_final.event_time"), F.col("last_final.event_rank"))
    live = F.col("last_final").isNotNull() & (
        F.col("last_removal").isNull() | (F.col("last_removal") < final_at)
    )
    per_object = per_generation.groupBy("bucket_id", "object_id").agg(
        F.max(F.when(live, F.struct(F.col("generation"), F.col("last_final.size").alias("size")))).alias("live"),
        F.max("last_event_time").alias("last_event_time"),
    )
    return per_object.select(
        "bucket_id",
        "object_id",
        F.col("live").isNotNull().alias("live"),
        F.col("live.generation").alias("live_generation"),
        F.col("live.size").alias("size"),
        "last_event_time",
    )


def object_generation_history(df: DataFrame) -> DataFrame:
    """Per object: distinct written generations, messages by event type, first and last write."""
    ev = object_events(df)
    t = F.col("event_type")
    is_final = t == F.lit(nf.FINALIZE)
    return ev.groupBy("bucket_id", "object_id").agg(
        F.count_distinct(F.when(is_final, F.col("generation_text"))).alias("generations"),
        F.count_if(is_final).alias("finalizes"),
        F.count_if(t == F.lit(nf.DELETE)).alias("deletes"),
        F.count_if(t == F.lit(nf.ARCHIVE)).alias("archives"),
        F.count_if(t == F.lit(nf.METADATA_UPDATE)).alias("metadata_updates"),
        F.min(F.when(is_final, F.col("event_time"))).alias("first_write"),
        F.max(F.when(is_final, F.col("event_time"))).alias("last_write"),
    )


def delivery_lags(df: DataFrame) -> DataFrame:
    """``[message_id, day, lag]`` for each message's earliest delivery with a parsable event time."""
    first = df.groupBy("message_id").agg(
        F.min("received_at").alias("received_at"), F.min(nf.event_time()).alias("event_time")
    )
    with_time = first.where(F.col("event_time").isNotNull())
    return with_time.select(
        "message_id",
        utc_date("event_time").alias("day"),
        seconds_between("received_at", "event_time").alias("lag"),
    )


def notification_delivery_lag(df: DataFrame, late_seconds: float = LATE_SECONDS) -> DataFrame:
    lags = delivery_lags(df)
    late = F.count_if(F.col("lag") > F.lit(late_seconds))
    return lags.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("lag").alias("max_lag"),
        late.alias("late"),
        (late / F.count(F.lit(1))).alias("late_share"),
    )


def approx_delivery_lag_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of lag per day, within ``1/accuracy`` in rank."""
    lags = delivery_lags(df)
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    per_day = lags.groupBy("day").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return per_day.select(
        "day", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_daily_distinct_objects(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    finals = df.where(nf.event_type() == F.lit(nf.FINALIZE))
    return finals.groupBy(utc_date(nf.event_time()).alias("day"), nf.bucket_id().alias("bucket_id")).agg(
        F.count(F.lit(1)).alias("notices"),
        F.approx_count_distinct(nf.object_id(), rsd).alias("objects"),
    )


def event_type_daily_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(
        utc_date("publish_time").alias("day"),
        nf.bucket_id().alias("bucket_id"),
        nf.event_type().alias("event_type"),
    ).agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("message_id").alias("messages"))


def routed(df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Notifications with their routing and typed event time and generation."""
    r = route_columns(nf.object_id(), nf.event_type(), rules)
    return df.select(
        "message_id",
        "received_at",
        nf.bucket_id().alias("bucket_id"),
        nf.object_id().alias("object_id"),
        nf.event_type().alias("event_type"),
        nf.event_time().alias("event_time"),
        nf.generation().alias("generation"),
        *[c.alias(n) for n, c in r.items()],
    )


def latest_event_per_target(df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """The load plan: for each target table the latest finalize event that loads it."""
    loads = routed(df, rules).where(F.col("action").isin(*LOAD_ACTIONS))
    cols = ["action", "bucket_id", "object_id", "event_time", "generation", "message_id"]
    order = F.struct("event_time", "generation", "message_id")
    grouped = loads.groupBy("dataset", "table_name").agg(
        F.max_by(F.struct(*cols), order).alias("e"), F.count_distinct("message_id").alias("events")
    )
    return grouped.select("dataset", "table_name", *[F.col("e").getField(c).alias(c) for c in cols], "events")


def target_name_collisions(df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Targets ``(dataset, published_name)`` reached by two or more distinct object paths."""
    loads = routed(df, rules).where(F.col("action").isin(*LOAD_ACTIONS))
    paths = loads.select("dataset", published_name("table_name").alias("published_name"), "object_id").distinct()
    grouped = paths.groupBy("dataset", "published_name").agg(
        F.count(F.lit(1)).alias("paths"), F.min("object_id").alias("example")
    )
    return grouped.where(F.col("paths") >= 2)


def ignore_reason(object_col: Column, type_col: Column) -> Column:
    """Why a notification leads to no action; null when it does lead to one."""
    o = F.coalesce(object_col, F.lit(""))
    routed_parquet = object_col.isin(RESULT_EXPORT_OBJECT, ENCODED_OBJECT)
    return (
        F.when(type_col.isNull(), F.lit("no_event_type"))
        .when(type_col != F.lit(nf.FINALIZE), F.lit("not_finalize"))
        .when(o.endswith(".parquet") & ~F.coalesce(routed_parquet, F.lit(False)), F.lit("other_parquet"))
        .when(~o.endswith(".csv") & ~F.coalesce(routed_parquet, F.lit(False)), F.lit("other_suffix"))
    )


def ignored_events_report(df: DataFrame) -> DataFrame:
    reasons = df.select(
        utc_date("received_at").alias("day"),
        ignore_reason(nf.object_id(), nf.event_type()).alias("reason"),
        nf.object_id().alias("object_id"),
    ).where(F.col("reason").isNotNull())
    return reasons.groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("notices"), F.count_distinct("object_id").alias("objects")
    )


def encode_trigger_runs(df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One encode per written generation of the result export, in any bucket."""
    r = route_columns(nf.object_id(), nf.event_type(), rules)
    enc = df.where(r["action"] == F.lit("encode"))
    return enc.groupBy(
        nf.bucket_id().alias("bucket_id"), nf.attr("objectGeneration").alias("generation")
    ).agg(
        F.min("message_id").alias("message_id"),
        F.min(nf.event_time()).alias("event_time"),
        F.count(F.lit(1)).alias("deliveries"),
    )


QUARANTINE_REASONS = (
    "no_event_type",
    "no_object",
    "bad_generation",
    "no_payload",
    "bad_payload",
    "payload_mismatch",
    "no_size",
)


def _payload_problem(p: Column) -> Column:
    """The payload check a parsed payload ``p`` fails, or null."""
    same = (
        p.getField("name").eqNullSafe(nf.object_id())
        & p.getField("bucket").eqNullSafe(nf.bucket_id())
        & whole_number(p.getField("generation")).eqNullSafe(nf.generation())
    )
    return (
        F.when(p.isNull(), F.lit("bad_payload"))
        .when(~same, F.lit("payload_mismatch"))
        .when(p.getField("size").isNull(), F.lit("no_size"))
    )


def quarantine_reason() -> Column:
    """The first check a notification fails, or null when it passes all of them.

    The payload is decoded and parsed once per row: it is bound as the single
    element of an array and the payload checks read that element, so the
    optimizer cannot copy the parse into every check when it moves the filter.
    """
    o = nf.object_id()
    payload = F.element_at(F.transform(F.array(nf.parse_payload("data")), _payload_problem), 1)
    return (
        F.when(nf.event_type().isNull(), F.lit("no_event_type"))
        .when(o.isNull() | (o == F.lit("")), F.lit("no_object"))
        .when(nf.generation().isNull(), F.lit("bad_generation"))
        .when(F.col("data").isNull(), F.lit("no_payload"))
        .otherwise(payload)
    )


def split_notices(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passing, failing)``: passing rows unchanged, failing rows with their ``reason``."""
    tagged = df.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def quarantine_bad_notices(df: DataFrame) -> DataFrame:
    _, bad = split_notices(df)
    return bad.select("message_id", "received_at", nf.object_id().alias("object_id"), "reason")


def verify_landed_checksums(notices: DataFrame, listing: DataFrame, bodies: DataFrame, prefix: str = "raw/") -> DataFrame:
    """Compare each landed data file's payload size and MD5 with the source versions of its name.

    Bodies are reduced to ``(content_id, bytes, md5)`` before any join, so only
    digests travel through the shuffle.
    """
    names = listing.where(data_suffix("entry_name").isNotNull())
    listed_names = names.select("entry_name").distinct()
    digests = bodies.select(
        "content_id", F.length("body").cast("bigint").alias("bytes"), F.md5("body").alias("md5_hex")
    )
    versions = (
        names.select("entry_name", "content_id").distinct()
        .join(digests, "content_id")
        .select("entry_name", "bytes", "md5_hex")
        .distinct()
        .withColumn("found", F.lit(True))
    )
    first = first_deliveries(notices.select("message_id", "received_at", "attributes", "data"))
    finals = first.where(
        (nf.event_type() == F.lit(nf.FINALIZE)) & nf.object_id().startswith(prefix)
    )
    payload = nf.typed_payload(nf.parse_payload("data"))
    cands = finals.select(
        "message_id",
        nf.object_id().alias("object_id"),
        nf.generation().alias("generation"),
        payload["size"].alias("size"),
        payload["md5_hex"].alias("md5_hex"),
        F.substring(nf.object_id(), len(prefix) + 1, 1 << 30).alias("entry_name"),
    ).join(listed_names, "entry_name", "left_semi")
    checked = cands.join(
        versions,
        (cands.entry_name == versions.entry_name) & (cands.size == versions.bytes) & (cands.md5_hex == versions.md5_hex),
        "left",
    )
    verdict = (
        F.when(cands.size.isNull() | cands.md5_hex.isNull(), F.lit("no_payload"))
        .when(F.col("found"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return checked.select(cands.message_id, cands.object_id, cands.generation, cands.size, verdict.alias("verdict"))


def missed_versions(versions: DataFrame, notices: DataFrame) -> DataFrame:
    """Stored object versions that no finalize notification announced, with the action each would start.

    ``superseded`` marks those of which the inventory holds a higher generation.
    """
    announced = notices.where(nf.event_type() == F.lit(nf.FINALIZE)).select(nf.version_uri().alias("version_uri")).distinct()
    missed = versions.join(announced, "version_uri", "left_anti")
    newest = versions.groupBy(F.col("bucket_id").alias("b"), F.col("object_id").alias("o")).agg(F.max("generation").alias("newest"))
    same = F.col("bucket_id").eqNullSafe(F.col("b")) & F.col("object_id").eqNullSafe(F.col("o"))
    routed = route_columns(F.col("object_id"), F.lit(nf.FINALIZE))
    return missed.join(newest, same).select(
        "version_uri", "bucket_id", "object_id", "generation", "stored_at", *[c.alias(n) for n, c in routed.items()],
        F.coalesce(F.col("generation") < F.col("newest"), F.lit(False)).alias("superseded"),
    )


def trace_versions(versions: DataFrame, listing: DataFrame, transfer_log: DataFrame, notices: DataFrame) -> DataFrame:
    """Each stored version's source file, the worker that copied it, its first notice, and the table it loads.

    The source is the latest listing of the same content not after the version
    was stored.  Listings and versions of one content are read in one ordered
    pass, so a file listed and stored every day is not paired with itself.
    """
    source = ["entry_id", "run_id", "host_alias", "remote_dir", "entry_name"]
    listed = listing.where("entry_kind = 'file' and content_id is not null").select(
        "content_id", F.col("listed_at").alias("at"), F.lit(False).alias("stored"), "entry_id", F.struct(*source).alias("source"))
    stored = versions.where("content_id is not null").select(
        "content_id", F.col("stored_at").alias("at"), F.lit(True).alias("stored"), "version_uri", "object_id")
    before = Window.partitionBy("content_id").orderBy("at", "stored", "entry_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = listed.unionByName(stored, allowMissingColumns=True).withColumn("source", F.when(
        F.col("at").isNotNull(), F.last("source", ignorenulls=True).over(before))).where("stored")
    unknown = versions.where("content_id is null").select("version_uri", "object_id")
    traced = known.select("version_uri", "object_id", "source.*").unionByName(unknown, allowMissingColumns=True)
    workers = transfer_log.groupBy("run_id", F.col("file_name").alias("entry_name")).agg(
        F.max_by("worker_host", F.struct("logged_at", "log_id")).alias("worker_host"))
    announced = notices.where(nf.event_type() == nf.FINALIZE).groupBy(nf.version_uri().alias("version_uri")).agg(
        F.min("received_at").alias("announced_at"))
    routed = route_columns(F.col("object_id"), F.lit(nf.FINALIZE))
    return traced.join(workers, ["run_id", "entry_name"], "left").join(announced, "version_uri", "left").select(
        "version_uri", *source, "worker_host", "announced_at", *[c.alias(n) for n, c in routed.items()])

"""Drop repeats of the same object generation that arrive within an hour.

A row is kept unless a row of the same identity ``(bucket, object,
generation, event type)`` was kept at most an hour earlier; so repeats an hour
or more apart are both kept.  The rule depends on the last *kept* time, which
no built-in deduplication tracks.

Each micro-batch groups its rows by identity (one shuffle), sorts each
identity's few deliveries by ``(received_at, message_id)`` and folds them with
the ``aggregate`` higher-order function, starting from the identity's last
kept time carried in a state table.  Everything runs in the JVM.  The state
table holds one row per identity and is versioned per batch, so a replayed
batch recomputes from the state it started with; identities whose last kept
row is older than the lateness allowance plus an hour are dropped from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.functions import notices as nf
from lakedock.session import scratch_folder, table_path
from lakedock.sources.tables import BUCKET_NOTICES_SCHEMA
from lakedock.streaming.common import read_sink, run_to_end, stream_parquet, write_batch
from lakedock.streaming.object_state import VersionedTable

WINDOW_MICROS = 3_600_000_000
LATENESS_MICROS = 2 * 86_400_000_000
IDENTITY = ["bucket_id", "object_id", "generation", "event_type"]
OUTPUT_SCHEMA = (
    "message_id string, received_at timestamp, bucket_id string, object_id string, generation string, event_type string"
)
STATE_SCHEMA = "bucket_id string, object_id string, generation string, event_type string, last_kept_us bigint"
_ROW = "struct<received_us: bigint, message_id: string, received_at: timestamp>"


def identities(notices: DataFrame) -> DataFrame:
    return notices.select(
        "message_id",
        "received_at",
        F.unix_micros("received_at").alias("received_us"),
        nf.bucket_id().alias("bucket_id"),
        nf.object_id().alias("object_id"),
        nf.attr("objectGeneration").alias("generation"),
        nf.event_type().alias("event_type"),
    )


def _fold(rows: Column, last: Column, window_us: int) -> Column:
    """Keep a row when no kept row of its identity lies within ``window_us`` before it."""
    init = F.struct(last.alias("last"), F.array().cast(f"array<{_ROW}>").alias("kept"))

    def step(acc: Column, x: Column) -> Column:
        keep = acc["last"].isNull() | (x["received_us"] - acc["last"] > F.lit(window_us))
        return F.when(keep, F.struct(x["received_us"].alias("last"), F.array_append(acc["kept"], x).alias("kept"))).otherwise(acc)

    return F.aggregate(rows, init, step)


def keep_rows(batch: DataFrame, state: DataFrame | None, window_us: int = WINDOW_MICROS) -> tuple[DataFrame, DataFrame]:
    """``(kept rows, new state)`` for one batch of identity rows and the state before it."""
    grouped = batch.groupBy(*IDENTITY).agg(
        F.array_sort(F.collect_list(F.struct("received_us", "message_id", "received_at"))).alias("rows")
    )
    if state is None:
        joined = grouped.withColumn("last_kept_us", F.lit(None).cast("bigint"))
    else:
        s = state.select(*[F.col(c).alias(f"s_{c}") for c in IDENTITY], "last_kept_us")
        cond = [grouped[c].eqNullSafe(s[f"s_{c}"]) for c in IDENTITY]
        joined = grouped.join(s, cond, "left").drop(*[f"s_{c}" for c in IDENTITY])
    folded = joined.select(*IDENTITY, _fold(F.col("rows"), F.col("last_kept_us"), window_us).alias("f"))
    kept = folded.select(*IDENTITY, F.explode("f.kept").alias("r")).select(
        "r.message_id", "r.received_at", *IDENTITY
    )
    touched = folded.select(*IDENTITY, F.col("f.last").alias("last_kept_us"))
    if state is None:
        new_state = touched
    else:
        keys = touched.select(*[F.col(c).alias(f"t_{c}") for c in IDENTITY])
        cond = [state[c].eqNullSafe(keys[f"t_{c}"]) for c in IDENTITY]
        new_state = state.join(keys, cond, "left_anti").unionByName(touched)
    return kept, new_state


def run_dedupe(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str, lateness_us: int = LATENESS_MICROS) -> DataFrame:
    """Run the stream to its end; return every kept row."""
    table = VersionedTable(spark, f"{sink.rstrip('/')}_state", STATE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table.committed():
            return
        rows = identities(batch)
        kept, state = keep_rows(rows, table.current())
        write_batch(kept, sink, batch_id)
        horizon = rows.agg(F.max("received_us")).first()[0]
        if horizon is not None:
            state = state.where(F.col("last_kept_us") >= F.lit(horizon - lateness_us - WINDOW_MICROS))
        table.commit(state, batch_id)

    run_to_end(stream, checkpoint, handle)
    return read_sink(spark, sink, OUTPUT_SCHEMA)


def stream_dedupe_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    root = scratch_folder(spark, "dedupe")
    stream = stream_parquet(spark, table_path(base_dir, "bucket_notices"), BUCKET_NOTICES_SCHEMA)
    return run_dedupe(spark, stream, f"{root}/kept", f"{root}/_checkpoint")

"""Object state from the notification stream.

Per ``(bucket, object, generation)`` the state is a handful of maxima: the
latest finalize, the latest delete or archive, the latest event time.  Maxima
merge in any order and ignore repeats, so a Structured Streaming aggregation
keeps them in the state store (checkpointed with the query), emits the keys a
batch touched in ``update`` mode, and ``foreachBatch`` adds those rows as the
batch's own folder; reading takes the maxima again.  A late event of an older
generation only updates that generation's row, so it never replaces a newer
live generation.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.functions import notices as nf
from lakedock.functions.common import whole_number
from lakedock.session import scratch_folder, table_path
from lakedock.sources.sinks import path_exists
from lakedock.sources.tables import BUCKET_NOTICES_SCHEMA
from lakedock.streaming.common import read_sink, stream_parquet, write_batch

GENERATION_KEY = ["bucket_id", "object_id", "generation"]
GENERATION_SCHEMA = (
    "bucket_id string, object_id string, generation bigint, "
    "last_final struct<event_time: timestamp, event_rank: int, size: bigint>, "
    "last_removal struct<event_time: timestamp, event_rank: int>, last_event_time timestamp"
)


def generation_updates(notices: DataFrame) -> DataFrame:
    """Per-generation maxima of a stream (or table) of raw notifications."""
    payload = nf.parse_payload("data")
    ev = notices.select(
        nf.bucket_id().alias("bucket_id"),
        nf.object_id().alias("object_id"),
        nf.generation().alias("generation"),
        nf.event_type().alias("event_type"),
        nf.event_time().alias("event_time"),
        nf.event_rank(nf.event_type()).alias("event_rank"),
        whole_number(payload.getField("size")).alias("size"),
    ).where(F.col("event_type").isNotNull() & F.col("generation").isNotNull())
    is_final = F.col("event_type") == F.lit(nf.FINALIZE)
    is_removal = F.col("event_type").isin(nf.DELETE, nf.ARCHIVE)
    return ev.groupBy(*GENERATION_KEY).agg(
        F.max(F.when(is_final, F.struct("event_time", "event_rank", "size"))).alias("last_final"),
        F.max(F.when(is_removal, F.struct("event_time", "event_rank"))).alias("last_removal"),
        F.max("event_time").alias("last_event_time"),
    )


def upsert(current: DataFrame | None, updates: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``current`` with the same key."""
    if current is None:
        return updates
    return current.join(updates.select(*key), key, "left_anti").unionByName(updates)


def object_state_from_generations(generations: DataFrame) -> DataFrame:
    """The fold of :func:`lakedock.operators.notices.object_state`, from per-generation maxima."""
    final_at = F.struct(F.col("last_final.event_time"), F.col("last_final.event_rank"))
    live = F.col("last_final").isNotNull() & (F.col("last_removal").isNull() | (F.col("last_removal") < final_at))
    per_object = generations.groupBy("bucket_id", "object_id").agg(
        F.max(F.when(live, F.struct(F.col("generation"), F.col("last_final.size").alias("size")))).alias("live"),
        F.max("last_event_time").alias("last_event_time"),
    )
    return per_object.select(
        "bucket_id", "object_id", F.col("live").isNotNull().alias("live"),
        F.col("live.generation").alias("live_generation"), F.col("live.size").alias("size"), "last_event_time",
    )


class VersionedTable:
    """A table kept as one folder per committed batch; the highest committed batch is current."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark, self.location, self.schema = spark, location.rstrip("/"), schema

    def _log(self) -> str:
        return f"{self.location}/_committed"

    def committed(self) -> list[int]:
        if not path_exists(self.spark, self._log()):
            return []
        return sorted(r[0] for r in self.spark.read.schema("batch_id bigint").json(self._log()).collect())

    def current(self) -> DataFrame | None:
        done = self.committed()
        return self.spark.read.schema(self.schema).parquet(f"{self.location}/v={done[-1]}") if done else None

    def commit(self, df: DataFrame, batch_id: int) -> None:
        if batch_id in self.committed():
            return
        df.write.mode("overwrite").parquet(f"{self.location}/v={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").json(self._log())


def merged_generations(spark: SparkSession, sink: str) -> DataFrame:
    """One row per generation from all batches: each batch wrote the maxima it had reached, and the greatest stands."""
    merged = [F.max(c).alias(c) for c in ("last_final", "last_removal", "last_event_time")]
    return read_sink(spark, sink, GENERATION_SCHEMA).groupBy(*GENERATION_KEY).agg(*merged)


def run_object_state(spark: SparkSession, notices: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Run the stream to its end, adding each batch's generations to ``sink``; return the object state.

    Spark's streaming aggregation keeps the per-generation maxima in its state
    store and, in update mode, emits each touched generation with its full
    value.  A batch only adds a folder of its own, which a replay writes again,
    so a stop at any point loses nothing.
    """
    query = (
        generation_updates(notices).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, sink, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return object_state_from_generations(merged_generations(spark, sink))


def stream_bucket_object_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the notifications into a table of generations and fold it into object state."""
    root = scratch_folder(spark, "object-state")
    notices = stream_parquet(spark, table_path(base_dir, "bucket_notices"), BUCKET_NOTICES_SCHEMA)
    return run_object_state(spark, notices, f"{root}/generations", f"{root}/_checkpoint")

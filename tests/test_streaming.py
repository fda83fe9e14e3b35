"""Streams: many batches equal the batch job, restarts repeat nothing, state survives a stop."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from lakedock.sources.tables import (
    REMOTE_LISTING_SCHEMA,
)
from lakedock.streaming import dedupe, ingest_stream, object_state


def split_table(path: str, order: str, parts: int, folder: str) -> list[str]:
    """Write a table as ``parts`` files ordered by ``order``, oldest first."""
    table = pq.read_table(path).sort_by(order)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
        time.sleep(0.01)
    return names


def staged(tmp_folder, names, upto):
    """A folder with the first ``upto`` files of a split table."""
    folder = os.path.join(tmp_folder, "incoming")
    os.makedirs(folder, exist_ok=True)
    for i, src in enumerate(names[:upto]):
        dst = os.path.join(folder, os.path.basename(src))
        if not os.path.exists(dst):
            os.link(src, dst)
            os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_replayed_batch_keeps_its_receipts(spark, tmp_folder):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, i, at + dt.timedelta(days=i), "h", "/out", "a.csv", "file", i, at + dt.timedelta(days=i), i) for i in (1, 2, 3)]
    batch = spark.createDataFrame(rows, REMOTE_LISTING_SCHEMA)
    bodies = spark.createDataFrame([(i, bytes([i])) for i in (1, 2, 3)], "content_id bigint, body binary")
    for _ in range(2):
        ingest_stream.land_batch(spark, batch, bodies, f"{tmp_folder}/landing", f"{tmp_folder}/receipts", 0)
        receipts = spark.read.parquet(f"{tmp_folder}/receipts").collect()
        assert sorted((r.content_id, r.status) for r in receipts) == [(i, "landed") for i in (1, 2, 3)]
        assert spark.read.parquet(f"{tmp_folder}/receipts_copies").count() == 3
        with open(f"{tmp_folder}/landing/sftp/a.csv", "rb") as f:
            assert f.read() == bytes([3])


def brute_force_dedupe(pdf):
    pdf = pdf.sort_values(["received_at", "message_id"], kind="stable")
    last, kept = {}, []
    for r in pdf.itertuples():
        key = (r.bucket_id, r.object_id, r.generation, r.event_type)
        t = r.received_us
        if key not in last or t - last[key] > 3_600_000_000:
            last[key] = t
            kept.append(r.message_id + "|" + str(t))
    return sorted(kept)


DELIVERY = st.tuples(st.sampled_from(["o1", "o2", None]), st.sampled_from(["1", "2"]), st.integers(0, 300))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DELIVERY, min_size=1, max_size=30), st.integers(0, 30))
def test_dedupe_fold_across_batches_matches_replay(spark, deliveries, cut):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = sorted(
        ((f"m{i}", t0 + dt.timedelta(minutes=m), obj, gen) for i, (obj, gen, m) in enumerate(deliveries)),
        key=lambda r: (r[1], r[0]),
    )
    schema = "message_id string, received_at timestamp, object_id string, generation string"

    def ids(part):
        df = spark.createDataFrame(part, schema)
        return df.select(
            "message_id", "received_at", F.unix_micros("received_at").alias("received_us"),
            F.lit("b").alias("bucket_id"), "object_id", "generation", F.lit("OBJECT_FINALIZE").alias("event_type"),
        )

    kept, state = dedupe.keep_rows(ids(rows[:cut]), None)
    first = {r["message_id"] for r in kept.collect()}
    state = spark.createDataFrame(state.collect(), state.schema)
    kept2, _ = dedupe.keep_rows(ids(rows[cut:]), state)
    got = first | {r["message_id"] for r in kept2.collect()}
    last, want = {}, set()
    for mid, at, obj, gen in rows:
        key = (obj, gen)
        if key not in last or (at - last[key]).total_seconds() > 3600:
            last[key] = at
            want.add(mid)
    assert got == want

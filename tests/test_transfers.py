"""Copy work dealt by size, and CRC-32C checksums."""

from __future__ import annotations

import base64

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakedock.functions.checksums import CHUNK, HELD, crc32c, crc32c_of
from lakedock.operators.balance import deal_by_size
from tests.oracle import assert_same, duck


def plain_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_of_known_and_odd_bodies(spark):
    rng = np.random.default_rng(0)
    sizes = [0, 1, 3, 4, 5, CHUNK - 1, CHUNK, CHUNK + 1, CHUNK + 3, 5 * CHUNK + 77]
    bodies = [rng.bytes(n) for n in sizes] + [b"123456789", b"\0" * 2000]
    assert crc32c_of(bodies) == list(map(plain_crc32c, bodies)) and crc32c_of([]) == []
    rows = spark.createDataFrame([(b"123456789",), (b"",), (None,)], "body binary")
    assert [r[0] for r in rows.select(crc32c("body")).collect()] == ["4waSgw==", "AAAAAA==", None]


def test_a_long_body_is_combined_from_parts():
    body = np.random.default_rng(1).bytes(HELD + 4 * CHUNK + 5)
    head, tail = crc32c_of([body])[0], crc32c_of([body[:-1]])[0]
    last = (tail ^ 0xFFFFFFFF) ^ body[-1]
    for _ in range(8):
        last = last >> 1 ^ (0x82F63B78 if last & 1 else 0)
    assert head == last ^ 0xFFFFFFFF


@pytest.mark.parametrize("workers", [1, 4, 7])
def test_no_worker_gets_more_than_its_share_and_one_file(spark, workers):
    rng = np.random.default_rng(workers)
    rows = [(i, int(rng.integers(0, 5)) % 4 or None, None if i % 9 == 0 else int(rng.pareto(1) * 1000)) for i in range(3000)]
    rows += [(5000 + i, 77, 0) for i in range(5)]
    files = spark.createDataFrame(rows, "id bigint, run int, bytes bigint")
    dealt = deal_by_size(files, ["run"], "id", "bytes", workers)
    assert dealt.count() == len(rows) and dealt.where(~F.col("worker").between(0, workers - 1)).count() == 0
    held = dealt.groupBy("run", "worker").agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).collect()
    for run in {r[1] for r in rows}:
        sizes = [r[2] or 0 for r in rows if r[1] == run]
        assert max(r.bytes for r in held if r.run == run) <= sum(sizes) / workers + max(sizes)

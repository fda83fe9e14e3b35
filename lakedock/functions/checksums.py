"""CRC-32C (Castagnoli) of binary columns, as object stores give it: base64 of four bytes, highest first.

A body is cut into chunks whose checksums are computed side by side and then
combined: the checksum of two joined pieces is that of the first, moved on by
the length of the second, combined with that of the second.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The checksum runs in tasks; ship it by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLYNOMIAL = 0x82F63B78
"""The Castagnoli polynomial, lowest bit first."""

CHUNK = 1024
HELD = 16 << 20
"""Bytes whose chunks are worked on at a time."""


def byte_table() -> np.ndarray:
    """The register after each single byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ POLYNOMIAL, table >> 1).astype(np.uint32)
    return table


TABLE = byte_table()


def feed(register: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Registers after one more row of bytes each; ``columns`` is ``[bytes, registers]``."""
    for column in columns:
        register = TABLE[(register ^ column) & 0xFF] ^ (register >> 8)
    return register


MOVED = feed((np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).ravel(), np.zeros((CHUNK, 1), np.uint32)).reshape(4, 256)
"""What each byte of a register becomes after ``CHUNK`` zero bytes."""


def chunk_rows(body: bytes) -> np.ndarray:
    """A body in rows of ``CHUNK`` bytes, zeros in front, which leave an empty register as it is.

    The first four bytes are inverted: that is the same as to start with a register full of ones.
    """
    data = np.zeros(-(-len(body) // CHUNK) * CHUNK, np.uint8)
    own = data[len(data) - len(body):]
    own[:] = np.frombuffer(body, np.uint8)
    own[:4] ^= 0xFF
    return data.reshape(-1, CHUNK)


def crc32c_of(bodies: list[bytes]) -> list[int]:
    """The CRC-32C of each body; the chunks of all are worked on together."""
    rows = [chunk_rows(b) for b in bodies]
    chunks = np.concatenate(rows) if rows else np.empty((0, CHUNK), np.uint8)
    side_by_side = HELD // CHUNK
    sums = [feed(np.zeros(len(part), np.uint32), np.ascontiguousarray(part.T)) for part in np.split(chunks, range(side_by_side, len(chunks), side_by_side))]
    left, out = iter(np.concatenate(sums).tolist()), []
    for body, own in zip(bodies, rows):
        crc = 0
        for _ in own:
            crc = next(left) ^ int(MOVED[0, crc & 255] ^ MOVED[1, crc >> 8 & 255] ^ MOVED[2, crc >> 16 & 255] ^ MOVED[3, crc >> 24])
        if len(body) < 4:  # too short to take the starting register
            crc = int(feed(np.array([0xFFFFFFFF], np.uint32), np.frombuffer(body, np.uint8)[:, None])[0])
        out.append(crc ^ 0xFFFFFFFF)
    return out


def held_together(bodies: list[bytes]) -> Iterator[list[bytes]]:
    """The bodies in groups of about ``HELD`` bytes; a longer one is a group of its own."""
    group, size = [], 0
    for body in bodies:
        if group and size + len(body) > HELD:
            yield group
            group, size = [], 0
        group.append(body)
        size += len(body)
    if group:
        yield group


def crc32c(body: Column | str) -> Column:
    """CRC-32C of a binary column as base64 text; null for null."""

    @F.arrow_udf("string")
    def checksum(bodies: pa.Array) -> pa.Array:
        known = [b for b in bodies.to_pylist() if b is not None]
        found = (crc for group in held_together(known) for crc in crc32c_of(group))
        return pa.array([base64.b64encode(next(found).to_bytes(4, "big")).decode() if ok else None for ok in bodies.is_valid().to_pylist()], pa.string())

    return checksum(body)

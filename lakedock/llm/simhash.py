"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint summarises the word shingles of a whole text in 64 bits.  Pairs
are found among distinct fingerprints, so copies of one text never multiply:

1. Two fingerprints within ``max_distance`` bits agree on at least
   ``bands - max_distance`` of ``bands`` bit bands, so they meet in one of the
   groups keyed by those bands.
2. In a group, a table holds each fingerprint's Hamming distance to many fixed
   reference fingerprints (pivots).  By the triangle inequality a pair whose
   distances to any pivot differ by more than ``max_distance`` is no link.
3. The pairs left are compared bit by bit.  A group yields a spanning forest of
   its links, not all pairs, and connected components join the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakedock.llm.common import connected_components, cut
from lakedock.session import table_path

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 64, 16, dtype=np.uint64)
"""Reference fingerprints, spread at random so that their distances tell different pairs apart."""


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    shorter than a shingle counts as one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = (ends - lengths)[:n]
    ends = ends[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        cuts = zip(starts[k:k + (1 << 16)].tolist(), ends[k:k + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in cuts], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``[doc_id, text_hash, fp bigint]`` for every row; null and empty texts have fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column("text")), "<u8", len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view("<i8"))], ["doc_id", "text_hash", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash bigint, fp bigint")


def band_masks(bands: int, shared: int) -> list[int]:
    """Bit masks that cover every choice of ``shared`` out of ``bands`` nearly equal bands of 64 bits."""
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    band = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(band, shared)]


def spanning_links(values: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all values reachable from each other by steps of ``max_distance`` bits or fewer."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    values, table = values[order], table[order]
    found, left = [], np.arange(len(values))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            lo, hi = np.searchsorted(table[left, 0], [table[x, 0] - max_distance, table[x, 0] + max_distance + 1])
            near = np.arange(lo, hi)
            for column in table.T[1:]:
                if len(near) < 64:
                    break
                near = near[np.abs(column[left[near]] - column[x]) <= max_distance]
            near = near[np.bitwise_count(values[left[near]] ^ values[x]) <= max_distance]
            if len(near):
                found.append((np.full(len(near), values[x]), values[left[near]]))
                queue.extend(left[near])
                left = np.delete(left, near)
    return found


def near_links(distinct: DataFrame, max_distance: int = 4, bands: int = 6) -> DataFrame:
    """Links ``[a, b]`` that connect all distinct fingerprints ``[fp]`` within ``max_distance`` bits.

    More ``bands`` make smaller groups at the price of more keys a fingerprint:
    6 suit up to some hundred million fingerprints, 8 many billions.  Both find every link.
    """
    masks = band_masks(bands, bands - max_distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 3), "<i8")
        for batch in chain(batches, [None]):
            if batch is not None:
                kept = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            if not len(kept):
                continue
            starts = np.flatnonzero(np.r_[True, (kept[1:, :2] != kept[:-1, :2]).any(1), batch is None])
            out = []
            for i, j in zip(starts, starts[1:]):
                if j - i > 1:
                    out += spanning_links(kept[i:j, 2].astype("<u8"), max_distance)
            kept = kept[starts[-1]:]
            if out:
                a, b = (np.concatenate(x).view("<i8") for x in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def key(i: int, mask: int):
        signed = mask - (1 << 64) if mask >> 63 else mask
        return F.struct(F.lit(i).cast("bigint").alias("mask"), F.col("fp").bitwiseAND(F.lit(signed)).alias("key"))

    return (
        distinct.select(F.explode(F.array(*map(key, range(len(masks)), masks))).alias("k"), "fp").select("k.mask", "k.key", "fp")
        .repartition("mask", "key").sortWithinPartitions("mask", "key")
        .mapInArrow(run, "a bigint, b bigint")
    )


def rooted(marked: DataFrame, max_distance: int, bands: int) -> DataFrame:
    """``[fp, root, least]``: each distinct fingerprint, one that stands for its component, and its smallest ``[doc_id, text_hash]``."""
    id_last = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = cut(marked.groupBy("fp").agg(F.min(id_last).alias("least")))
    roots = connected_components(near_links(distinct.select("fp"), max_distance, bands))
    return distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, bands: int = 6,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``[doc_id, fingerprint, component_id]``: one row per document.

    ``fingerprint`` has 16 hex digits.  ``component_id`` is the smallest id
    reachable over links of ``max_distance`` bits or fewer, the document's own
    included.  Texts without words share fingerprint zero and link like any
    other.  Repeated rows each keep a row; an empty table gives an empty result.
    """
    marked = cut(fingerprints(docs, shingle_words, id_col, text_col))
    found = rooted(marked, max_distance, bands)
    least = found.groupBy("root").agg(F.min("least").getField("doc_id").alias("component_id"))
    return marked.join(found.join(least, "root"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, bands: int = 6,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one of the smallest id, those without an id last.

    Whole documents move once: repeated rows and rows to drop are found by the same key.
    """
    found = rooted(cut(fingerprints(docs, shingle_words, id_col, text_col)), max_distance, bands)
    kept = found.groupBy("root").agg(F.min("least").alias("least")).select(
        F.struct("least.doc_id", F.coalesce("least.text_hash", F.lit(0)).alias("text_hash")).alias("row"))  # never null, as below, so both sides share a partitioning
    rows = docs.select(F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash")).alias("row"), F.struct("*").alias("document"))
    again = F.row_number().over(Window.partitionBy("row").orderBy(F.lit(0)))
    first = rows.withColumn("again", again).where("again = 1")
    return first.join(kept, "row", "left_semi").select("document.*")


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents whose 4-word SimHash fingerprints differ in at most 4 bits."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))

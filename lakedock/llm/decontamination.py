"""Benchmark items inside training documents, exact, edited or cut.

Seeds of three words taken from the items are looked up in every document, also
where one word between them differs.  Each marks a passage, which Smith-Waterman
alignment compares with the item word by word, passages with rare seeds first.  A passage that holds too few of the item's
words to reach the least score, as around a common phrase, is not aligned.
Documents are read twice and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.llm.common import bounded
from lakedock.session import table_path

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
IS_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
SLICE = 4 << 20

SEED_SHAPES = ((1, 2), (1, 3), (2, 3))
"""Where the second and third word of a seed are.  A copy that keeps two thirds of an item's words has one of these somewhere."""


@dataclass
class Words:
    """The words of several texts: text number, byte span in ``data`` and hash of each, in order."""

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def seeds(self, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every three words that follow each other, one word in between at most left out; none goes across texts.

        ``wanted`` marks the last bits of the hashes to look for; the others are passed over at once.
        """
        places, hashes = [], []
        for second, third in SEED_SHAPES:
            size = max(0, len(self.hash) - third)
            out = self.hash[:size]
            for k in (second, third):
                out = (out ^ (out >> np.uint64(29))) * MULTIPLIER + self.hash[k:k + size]
            at = np.arange(size) if wanted is None else np.flatnonzero(wanted[out & np.uint64(len(wanted) - 1)])
            at = at[self.text[at] == self.text[at + third]]
            places.append(at)
            hashes.append(out[at])
        return np.concatenate(places), np.concatenate(hashes)


def split_words(texts: pa.Array) -> Words:
    """Lower-cased runs of letters and digits; marks and white space separate them."""
    mark, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
    ended = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string()), mark, nothing)
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    edges = np.flatnonzero(np.diff(IS_WORD[data], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(data), MULTIPLIER))
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)]
    back = np.cumprod(np.full(len(data), INVERSE))
    hashes = (sums[end] - sums[start]) * back[start]
    return Words(data, np.searchsorted(offsets - offsets[0], start, side="right") - 1, start, end, hashes)


def align(passage: np.ndarray, item: np.ndarray, mismatch: float = 0.5, gap: float = 0.5) -> float:
    """Smith-Waterman score of two word sequences, as a share of the item's score with itself."""
    slope = gap * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        fresh = np.maximum(row - gap, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(passage == word, 1.0, -mismatch))
        row = np.maximum.accumulate(fresh + slope) - slope
        best = max(best, row.max())
    return best / max(1, len(item))


@dataclass
class Items:
    """A block of benchmark items, ready to be looked up: word hashes by item and the items of each seed."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    owners: dict[int, list[int]]
    frequency: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.bits = np.zeros(1 << max(16, int(np.ceil(np.log2(len(self.seeds) + 1))) + 4), bool)
        self.bits[self.seeds & np.uint64(len(self.bits) - 1)] = True
        self.listed = [own.tolist() for own in self.words]
        self.reach = max(map(len, self.words), default=0) * 5 // 4

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the seeds in ``words``, and the seeds."""
        at, seeds = words.seeds(self.bits)
        near = np.flatnonzero(np.isin(seeds, self.seeds))
        near = near[np.argsort(at[near], kind="stable")]
        return at[near], seeds[near]

    def found(self, words: Words, least_score: float) -> Iterator[tuple[int, int, float]]:
        """Text number, item and score of every item that a text holds."""
        at, seeds = self.hits(words)
        near: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for i, seed in zip(at.tolist(), seeds.tolist()):
            for item in self.owners[seed]:
                near[int(words.text[i]), item].append((i, self.frequency.get(seed, 0)))
        for (text, item), places in near.items():
            first, last = np.searchsorted(words.text, [text, text + 1])
            passages, covered = [], -1
            for i, often in places:
                if i >= covered:
                    lo, covered = max(first, i - self.reach), min(last, i + 2 * self.reach)
                    passages.append((often, lo, min(last, covered + self.reach)))
                elif often < passages[-1][0]:
                    passages[-1] = often, *passages[-1][1:]
            best, own, listed = 0.0, self.words[item], self.listed[item]
            for _, lo, hi in sorted(passages):
                passage = words.hash[lo:hi]
                if best < 1 and sum(map(set(passage.tolist()).__contains__, listed)) >= max(best, least_score) * len(own):
                    best = max(best, align(passage, own))
            if best >= least_score:
                yield text, item, best


def load_items(rows: pa.Table) -> Items:
    """Items from ``[item_id, text]``; those of fewer than three words are too short to tell a copy."""
    words = split_words(rows.column("text").combine_chunks())
    bounds = np.searchsorted(words.text, np.arange(rows.num_rows + 1))
    at, seeds = words.seeds()
    owners: dict[int, list[int]] = defaultdict(list)
    for item, seed in sorted(set(zip(words.text[at].tolist(), seeds.tolist()))):
        owners[seed].append(item)
    parts = [words.hash[lo:hi] for lo, hi in zip(bounds, bounds[1:])]
    return Items(rows.column("item_id").to_pylist(), parts, np.array(sorted(owners), np.uint64), dict(owners))


def item_blocks(benchmark: DataFrame, block_bytes: int = 32 << 20) -> Iterator[Items]:
    """The benchmark in blocks of about ``block_bytes`` of text, which is what each executor holds at a time."""
    rows = benchmark.select("item_id", "text").where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    for b in range(blocks):
        yield load_items(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow())


def seed_frequency(docs: DataFrame, items: Items, text_col: str = "text") -> dict[int, int]:
    """How often each seed occurs in all documents; at most one entry for each seed of the block."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", SLICE):
            _, seeds = shared.value.hits(split_words(batch.column("text")))
            seeds, n = np.unique(seeds, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(n.astype(np.int64))], ["seed", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "seed bigint, n bigint")
    rows = counted.groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    return dict(zip(rows.column("seed").to_numpy().view(np.uint64).tolist(), rows.column("n").to_pylist()))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, text_col: str = "text",
) -> Column:
    """``array<struct<item_id, score>>`` of the benchmark items that a document's text holds, as a column for ``docs``.

    A score of 1 is a whole, unchanged copy; each changed, missing or added
    word takes off its share.  Null and empty texts and an empty benchmark give
    an empty array, and so do items of fewer than three words; a repeated item is
    reported under each of its ids.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()

    def matcher(items: Items) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(replace(items, frequency=seed_frequency(docs, items, text_col)))

        @F.arrow_udf(f"array<struct<item_id:{kind},score:double>>")
        def match(texts: pa.Array) -> pa.Array:
            out = []
            whole = pa.RecordBatch.from_arrays([texts], ["text"])
            for part in bounded([whole], "text", SLICE):
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for text, item, score in shared.value.found(split_words(part.column(0)), least_score):
                    found[text].append({"item_id": shared.value.ids[item], "score": score})
                out += found
            item_type = pa.int64() if kind == "bigint" else pa.array(shared.value.ids).type
            return pa.array(out, pa.list_(pa.struct([("item_id", item_type), ("score", pa.float64())])))

        return match(F.col(text_col))

    return reduce(F.concat, map(matcher, item_blocks(benchmark)))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``[doc_id, item_id, score]``: every document that holds a benchmark item, with how closely it follows it."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    found = benchmark_matches(docs, spark.read.parquet(table_path(base_dir, "benchmark")))
    return docs.select("doc_id", F.explode(found).alias("match")).select("doc_id", "match.item_id", "match.score")

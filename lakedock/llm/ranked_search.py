"""Exact ranked search: the documents that share the most telling words with each item.

Documents become sparse vectors over the items' words.  Every task arranges its
documents in ball trees, whose nodes know the centre of their documents and the
distance of the farthest one.  No document below a node can score higher than
the centre does plus that distance times the item's length, so subtrees are
visited in order of that bound and left out once enough documents lie above it.
Bounds are rounded up; scores at the leaves are whole numbers.  Documents of
many different topics or with copies let whole subtrees go; texts without any
such structure are scored one and all.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakedock.llm.common import cut
from lakedock.session import table_path

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
"""A run of ASCII letters, digits and characters beyond ASCII, in UTF-8."""

SLACK = 1e-9
"""Share by which bounds are rounded up, far above what sums of doubles lose."""


def terms_of(text: bytes | None) -> list[bytes]:
    return TERM.findall((text or b"").lower())


@dataclass(frozen=True)
class Items:
    """Items of a search: their ids and how often each holds each numbered word."""

    ids: pa.Array
    number: dict[bytes, int]
    repeats: np.ndarray


def load_items(rows: pa.Table) -> Items:
    words = [terms_of(t.as_py()) for t in rows.column("text")]
    number = {w: i for i, w in enumerate(dict.fromkeys(w for own in words for w in own))}
    repeats = np.zeros((len(words), len(number)), np.int64)
    for row, own in zip(repeats, words):
        np.add.at(row, [number[w] for w in own], 1)
    return Items(rows.column("item_id").combine_chunks(), number, repeats)


def item_blocks(items: DataFrame, block_bytes: int = 256 << 10) -> Iterator[Items]:
    """The items in blocks of about ``block_bytes`` of text, which bounds what each executor holds at a time."""
    rows = items.select("item_id", F.col("text").cast("binary").alias("text"))
    blocks = int((rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes) + 1
    for b in range(blocks):
        yield load_items(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow())


def count_terms(docs: DataFrame, items: Items, id_col: str, text_col: str) -> DataFrame:
    """``[doc_id, n, ids, tf]``: a text's number of words, and how often it holds each of the items' words."""
    shared = docs.sparkSession.sparkContext.broadcast(items.number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            sizes, ids, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                own, tf = np.unique(np.array([number[w] for w in words if w in number], np.int64), return_counts=True)
                sizes.append(len(words)), ids.append(own), counts.append(tf)
            lists = (pa.array(x, pa.list_(pa.int64())) for x in (ids, counts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "ids", "tf"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n bigint, ids array<bigint>, tf array<bigint>")


@dataclass
class Vectors:
    """Sparse rows: row ``i`` has ``values[starts[i]:starts[i + 1]]`` at ``ids[...]``."""

    keys: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        starts = np.r_[0, np.cumsum(sizes)]
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Vectors(self.keys[rows], starts, self.ids[at], self.values[at])

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum of ``entries``, one for each value, over every row; rows are never empty."""
        return np.add.reduceat(entries, self.starts[:-1])


@dataclass
class Ball:
    centre: np.ndarray
    radius: float
    rows: Vectors | None
    parts: tuple[Ball, ...] = ()


def grow(rows: Vectors, weight: np.ndarray, leaf_rows: int) -> Ball:
    """A ball tree over ``rows``, distances taken after each word is multiplied by its ``weight``.

    A node is halved by which of two far apart rows its rows are nearer to, so
    equal rows, however many, never deepen the tree.
    """
    scaled = rows.values * weight[rows.ids]
    squares = rows.sums(scaled * scaled)

    def distances(point: np.ndarray) -> np.ndarray:
        """Squared distance of each row to a dense point, rounded up."""
        length = point @ point
        return np.maximum(squares - 2 * rows.sums(scaled * point[rows.ids]) + length, 0) + SLACK * (squares + length)

    def dense(row: int) -> np.ndarray:
        point = np.zeros(len(weight))
        own = slice(rows.starts[row], rows.starts[row + 1])
        point[rows.ids[own]] = scaled[own]
        return point

    centre = np.bincount(rows.ids, scaled, len(weight)) / len(rows.keys)
    away = distances(centre)
    radius = math.sqrt(away.max())
    if len(rows.keys) <= leaf_rows:
        return Ball(centre, radius, rows)
    first = distances(dense(int(away.argmax())))
    order = np.argsort(first - distances(dense(int(first.argmax()))), kind="stable")
    half = len(order) // 2
    return Ball(centre, radius, None, tuple(grow(rows.take(part), weight, leaf_rows) for part in (order[:half], order[half:])))


class Ranking:
    """The best rows found so far for one item: highest score first, equal scores by key."""

    def __init__(self, most: int):
        self.most = most
        self.scores, self.keys = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """Score that a further row has to reach."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, keys = np.r_[self.scores, scores[good]], np.r_[self.keys, keys[good]]
            order = np.lexsort((keys, -scores))[:self.most]
            self.scores, self.keys = scores[order], keys[order]


def search(tree: Ball, item: np.ndarray, weight: np.ndarray, ranking: Ranking) -> int:
    """Add the tree's best rows for ``item`` (a whole number for each word) to ``ranking``; returns the leaves visited."""
    words = np.flatnonzero(item)
    scaled = item[words] / weight[words]
    length = math.sqrt(scaled @ scaled)

    def bound(ball: Ball) -> float:
        return (scaled @ ball.centre[words] + length * ball.radius) * (1 + SLACK)

    queue, made, leaves = [(-bound(tree), 0, tree)], 0, 0
    while queue and -queue[0][0] >= ranking.least:
        _, _, ball = heappop(queue)
        if ball.rows is not None:
            ranking.add(ball.rows.sums(item[ball.rows.ids] * ball.rows.values), ball.rows.keys)
            leaves += 1
        for part in ball.parts:
            made += 1
            heappush(queue, (-bound(part), made, part))
    return leaves


def term_weights(n_docs: int, holders: np.ndarray) -> np.ndarray:
    """``floor(1000 * ln((2N + 2) / (2df + 1)))`` for each word."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)


def search_block(docs: DataFrame, items: Items, most: int, id_col: str, text_col: str, tree_rows: int, leaf_rows: int) -> DataFrame:
    spark = docs.sparkSession
    counted = cut(count_terms(docs, items, id_col, text_col))
    totals = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    n_docs, n_terms = totals[0], totals[1] or 1
    holders = np.zeros(len(items.number), np.int64)
    for term, df in counted.select(F.explode("ids").alias("id")).groupBy("id").count().collect():
        holders[term] = df
    importance = term_weights(n_docs, holders)
    shared = spark.sparkContext.broadcast((items.repeats * importance, np.sqrt(np.maximum(importance, 1))))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Ball]:
        held, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, tree_rows):
                part = batch.slice(start, tree_rows)
                if rows + part.num_rows > tree_rows:
                    yield plant(held)
                    held, rows = [], 0
                held.append(part)
                rows += part.num_rows
        if held:
            yield plant(held)

    def plant(batches: list[pa.RecordBatch]) -> Ball:
        table = pa.Table.from_batches(batches).combine_chunks()
        keys, n = (table.column(c).to_numpy() for c in ("doc_id", "n"))
        ids, tf = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("ids", "tf"))
        sizes = table.column("size").to_numpy()
        length = 100 - 25 + 25 * n * n_docs // n_terms
        values = 10**9 * tf // (1000 * tf + 12 * np.repeat(length, sizes))
        return grow(Vectors(keys, np.r_[0, np.cumsum(sizes)], ids, values), shared.value[1], leaf_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = shared.value
        found = [Ranking(most) for _ in wanted]
        for tree in trees(batches):
            for item, ranking in zip(wanted, found):
                if item.any():
                    search(tree, item, weight, ranking)
        for i, ranking in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ranking.keys), i)), pa.array(ranking.keys), pa.array(ranking.scores)], ["item", "doc_id", "score"])

    held = counted.where("size(ids) > 0 and doc_id is not null").withColumn("size", F.size("ids").cast("bigint"))
    best = held.mapInArrow(run, "item bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ids = spark.createDataFrame(pa.table({"item": pa.array(range(len(items.ids)), pa.int64()), "item_id": items.ids}))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(
    docs: DataFrame, items: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text",
    tree_rows: int = 16384, leaf_rows: int = 128,
) -> DataFrame:
    """``[item_id, rank, doc_id, score]``: the ``most`` best documents for each of ``items [item_id, text]``.

    Null and empty texts have no words; such documents are never found and such
    items find nothing.  Equal scores rank by id.  Repeated documents are each
    ranked, repeated items each searched.  A document without an id counts
    towards how common words are, but cannot be returned.
    """
    found = (search_block(docs, block, most, id_col, text_col, tree_rows, leaf_rows) for block in item_blocks(items))
    return reduce(DataFrame.unionByName, found)


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    docs, items = (spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "benchmark"))
    return ranked_search(docs, items)

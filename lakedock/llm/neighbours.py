"""Approximate nearest neighbours by inner product in a forest of hash strings.

Rows are dealt into shards that fit in memory.  A shard keeps, for each tree, a
sorted array of long hash strings: every symbol names the axis of a random
rotation that a vector lies closest to.  A query descends to its longest
matching prefixes and then ascends in all trees at once until enough different
rows share a prefix with it; their exact products decide.  Long vectors win products
that their direction alone would lose, so a shard's longest ones meet every query.
Queries stream past each shard in batches, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakedock.session import table_path


class Forest:
    """The sorted hash strings of one shard's vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, symbols: int, seed: int = 0):
        self.vectors, self.symbols = vectors, symbols
        width = vectors.shape[1]
        self.base = 2 * width
        rng = np.random.default_rng(seed)
        self.rotations = [[np.linalg.qr(rng.normal(size=(width, width)))[0].astype(np.float32) for _ in range(symbols)] for _ in range(trees)]
        unit = self.directions(vectors)
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = np.argsort(-lengths, kind="stable") if lengths.max() > lengths.min() * 1.001 else np.zeros(0, int)
        self.order, self.strings = [], []
        for tree in range(trees):
            own = self.hash(unit, tree)
            self.order.append(np.argsort(own, kind="stable"))
            self.strings.append(own[self.order[-1]])

    @staticmethod
    def directions(vectors: np.ndarray) -> np.ndarray:
        return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)

    def hash(self, unit: np.ndarray, tree: int) -> np.ndarray:
        out = np.zeros(len(unit), np.int64)
        for rotation in self.rotations[tree]:
            turned = unit @ rotation
            axis = np.abs(turned).argmax(axis=1)
            out = out * self.base + 2 * axis + (turned[np.arange(len(unit)), axis] > 0)
        return out

    def search(self, queries: np.ndarray, k: int, candidates: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and products of up to ``k`` best rows for each query; rows that were not found are -1."""
        unit, n = self.directions(queries), len(queries)
        spans = np.zeros((self.symbols + 1, len(self.strings), 2, n), np.int64)
        spans[0, :, 1] = len(self.vectors)
        for tree, strings in enumerate(self.strings):
            own = self.hash(unit, tree)
            for length in range(1, self.symbols + 1):
                rest = self.base ** (self.symbols - length)
                spans[length, tree] = np.searchsorted(strings, [own // rest * rest, (own // rest + 1) * rest])
        length = self.depths(spans, max(k, candidates))
        rows, scores = np.full((n, k), -1), np.full((n, k), -np.inf)
        longest = self.longest[:candidates]
        if len(longest):
            self.merge(rows, scores, np.arange(n), longest, queries @ self.vectors[longest].T)
        for tree, order in enumerate(self.order):
            todo = np.flatnonzero(length > 0) if tree else np.arange(n)
            lo, hi = spans[length[todo], tree, :, todo].T
            groups = np.argsort(lo * (len(self.vectors) + 1) + hi, kind="stable")
            edges = np.flatnonzero(np.r_[True, (np.diff(lo[groups]) != 0) | (np.diff(hi[groups]) != 0), True]) if len(todo) else []
            for a, b in zip(edges, edges[1:]):
                some, near = todo[groups[a:b]], order[lo[groups[a]]:hi[groups[a]]]
                if len(near):
                    self.merge(rows, scores, some, near, queries[some] @ self.vectors[near].T)
        return rows, scores

    def depths(self, spans: np.ndarray, least: int) -> np.ndarray:
        """Longest prefix that ``least`` different rows share with each query in any tree; 0, which is all rows, if none is."""
        sizes = spans[:, :, 1] - spans[:, :, 0]
        length = np.zeros(spans.shape[-1], int)
        for depth in range(1, self.symbols + 1):
            length[sizes[depth].max(axis=0) >= least] = depth
            for query in np.flatnonzero((length < depth) & (sizes[depth].sum(axis=0) >= least)):
                seen = np.zeros(len(self.vectors), bool)
                for order, lo, hi in zip(self.order, *spans[depth, :, :, query].T):
                    seen[order[lo:hi]] = True
                if np.count_nonzero(seen) >= least:
                    length[query] = depth
        return length

    @staticmethod
    def merge(rows: np.ndarray, scores: np.ndarray, some: np.ndarray, near: np.ndarray, products: np.ndarray) -> None:
        """Put the best of ``products`` into the lists of the queries ``some``, each row once."""
        k = rows.shape[1]
        if len(near) > k:
            top = np.argpartition(products, -k, axis=1)[:, -k:]
            near, products = near[top], np.take_along_axis(products, top, axis=1)
        else:
            near = np.broadcast_to(near, products.shape)
        known = (near[:, :, None] == rows[some][:, None, :]).any(axis=2)
        both = np.concatenate([scores[some], np.where(known, -np.inf, products)], axis=1)
        top = np.argsort(-both, axis=1, kind="stable")[:, :k]
        scores[some] = np.take_along_axis(both, top, axis=1)
        rows[some] = np.where(np.isneginf(scores[some]), -1, np.take_along_axis(np.concatenate([rows[some], near], axis=1), top, axis=1))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 80, symbols: int = 3, candidates: int = 1000,
    shard_rows: int = 16384, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``[query_id, rank, vec_id, score]``: for each query the ``k`` rows of largest inner product found, itself left out.

    Equal products go to the smaller id.  Vectors that are null, zero or hold a
    null or non-finite number take no part, nor do rows without an id, and only
    vectors with as many components are compared.  Equal vectors are indexed once, with their ``k + 1`` smallest ids, so thousands
    of copies crowd nothing out.  Fewer than ``k`` other rows are all returned.
    """
    values = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.select(F.col(id_col).alias("id"), values.alias("vector"), is_query.alias("asks")).where("id is not null").where(
        F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = clean.select("id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    indexed = distinct.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    shards = -(-clean.count() // shard_rows) or 1
    rows = indexed.select(F.pmod(F.xxhash64("ids"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "ids", "vector").unionByName(
        clean.where("asks").select(F.explode(F.sequence(*(F.lit(i).cast("bigint") for i in (0, shards - 1)))).alias("shard"), "asks", F.array("id").alias("ids"), "vector"))

    def answer(forest: Forest, ids: list[list[int]], asking: list[int], queries: np.ndarray) -> pa.RecordBatch:
        found, _ = forest.search(queries, k + 1, candidates)
        out = []
        for query, vector, near in zip(asking, queries, found):
            near = near[near >= 0]
            exact = (forest.vectors[near] * vector).sum(axis=1)
            own = sorted((-s, i) for s, r in zip(exact.tolist(), near) for i in ids[r] if i != query)
            out += [(query, i, -s) for s, i in own[:k]]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else ((), (), ()), (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, forest, ids, parts = None, None, [], []
        for batch in batches:
            shard, width = batch.column("shard").to_numpy(), batch.column("width").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.r_[True, (shard[1:] != shard[:-1]) | (width[1:] != width[:-1]) | (asks[1:] != asks[:-1]), True])
            for lo, hi in zip(edges, edges[1:]):
                part = batch.slice(lo, hi - lo)
                own = part.column("vector")
                matrix = own.flatten().to_numpy().reshape(len(own), -1)
                if (shard[lo], width[lo]) != current:
                    current, forest, ids, parts = (shard[lo], width[lo]), None, [], []
                if not asks[lo]:
                    parts.append(matrix)
                    ids += part.column("ids").to_pylist()
                elif parts or forest:
                    if forest is None:
                        forest, parts = Forest(np.concatenate(parts), trees, symbols), []
                    yield answer(forest, ids, [i for i, in part.column("ids").to_pylist()], matrix)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    dealt = rows.withColumn("width", F.size("vector")).repartition(shards, "shard").sortWithinPartitions("shard", "width", "asks")
    found = dealt.mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(spark.read.parquet(table_path(base_dir, "embeddings")), F.col("vec_id") % 20 == 0)

"""How the wording of each source differs from the other sources of its language, and from the language as a whole.

Words are counted where the texts lie.  A word that enough documents of a
language hold gets a number, and each source keeps a sorted array of word
numbers and counts.  Two sources are compared by merging their arrays: words of
both, of one and of neither are priced in both directions, the last kind all at
once.  Arrays are cut into slices of word numbers, so a large source is never
held whole.  All shares and divergences are whole numbers, so results are exact.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from operator import floordiv

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakedock.llm.common import cut
from lakedock.session import table_path

TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
"""A run of ASCII letters and characters beyond ASCII, in UTF-8."""

HELD_TERMS = 400_000
"""Different words that a task holds before it hands their counts on."""


def div(a, b):
    return F.call_function("div", a, b)


def share(count, total, divide: Callable = floordiv):
    """``1 + floor(10^9 * (count + 1) / total)``, three digits at a time so that large counts do not overflow."""
    whole, rest = 0, count + 1
    for _ in range(3):
        whole, rest = whole * 1000 + divide(rest * 1000, total), rest * 1000 % total
    return whole + 1


def divergence(p, q, divide: Callable = floordiv):
    return divide((p - q) * (p - q), q)


def count_terms(docs: DataFrame) -> DataFrame:
    """``[lang, source, term, count, docs]`` of ``docs [lang, source, text]``, summed up per task; a word can have several rows."""

    def flush(counts: dict[tuple, Counter], holders: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            n = len(terms)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()),
                pa.array(terms.values(), pa.int64(), size=n), pa.array(map(holders[lang, source].__getitem__, terms), pa.int64(), size=n),
            ], ["lang", "source", "term", "count", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                terms = TERM.findall((text.as_py() or b"").lower())
                counts[lang, source].update(terms)
                holders[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from flush(counts, holders)
                counts.clear()
                holders.clear()
        yield from flush(counts, holders)

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term string, count bigint, docs bigint")


def merge_price(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], totals: tuple[int, int]) -> tuple[int, int, int]:
    """Divergence of ``a`` from ``b`` and of ``b`` from ``a`` over the words of either, and how many words that is.

    Each side is its sorted word numbers and their counts.  The shorter side is
    looked up in the longer one, each search going on from the last match.
    """
    if len(a[0]) > len(b[0]):
        back, forth, merged = merge_price(b, a, totals[::-1])
        return forth, back, merged
    at = np.searchsorted(b[0], a[0])
    both = np.zeros(len(at), bool)
    inside = at < len(b[0])
    both[inside] = b[0][at[inside]] == a[0][inside]
    beside_a = np.zeros(len(a[0]), np.int64)
    beside_a[both] = b[1][at[both]]
    alone = np.ones(len(b[0]), bool)
    alone[at[both]] = False
    p = share(np.r_[a[1], np.zeros(alone.sum(), np.int64)], totals[0])
    q = share(np.r_[beside_a, b[1][alone]], totals[1])
    return int(divergence(p, q).sum()), int(divergence(q, p).sum()), len(p)


def compare_pairs(arrays: DataFrame) -> DataFrame:
    """``[lang, a, b, forth, back, merged]`` for each slice of every two sources of a language."""
    fields = ("source", "total", "ids", "counts")
    one, other = (arrays.select("lang", "slice", *(F.col(f).alias(f"{f}_{s}") for f in fields)) for s in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            priced = []
            for row in range(batch.num_rows):
                ids_a, counts_a, ids_b, counts_b = (
                    batch.column(f).slice(row, 1).flatten().to_numpy() for f in ("ids_a", "counts_a", "ids_b", "counts_b"))
                totals = batch.column("total_a")[row].as_py(), batch.column("total_b")[row].as_py()
                priced.append(merge_price((ids_a, counts_a), (ids_b, counts_b), totals) if min(totals) else (0, 0, 0))
            numbers = [pa.array(x, pa.int64()) for x in zip(*priced)] or [pa.array([], pa.int64())] * 3
            names = ["lang", "source_a", "source_b"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *numbers], [*names, "forth", "back", "merged"])

    pairs = one.join(other, ["lang", "slice"]).where("source_a < source_b").drop("slice")
    return pairs.mapInArrow(run, "lang string, source_a string, source_b string, forth bigint, back bigint, merged bigint")


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, slice_terms: int = 1 << 17) -> DataFrame:
    """``[lang, source, part, item, value, rank]`` from ``docs [lang, source, text]``.

    Part ``pair`` ranks the other sources of a language by how far a source's
    words diverge from theirs; part ``term`` ranks the words that a source uses
    more than its language does, up to ``top_terms``.  Only words in at least
    ``least_docs`` documents of the language count.  Nulls read as empty text, so
    documents without a language or source form groups of their own; a source
    without words is compared like any other; repeated rows count each time; no
    documents give no rows.  The result has a row for every two sources of a
    language, so sources are meant to be far fewer than documents.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = cut(
        counted.groupBy("lang", "term").agg(
            F.collect_list(F.struct("source", "count")).alias("sources"), F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= least_docs).withColumn("id", F.monotonically_increasing_id()))
    own = terms.select("lang", "term", "id", "lang_count", F.explode("sources").alias("s")).select("*", "s.source", "s.count").drop("s")

    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_count").alias("lang_size"))
    sizes = own.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    groups = cut(
        docs.select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left").select(
            "lang", "source", F.coalesce("kept", F.lit(0)).alias("kept"),
            (F.coalesce("size", F.lit(0)) + F.coalesce("kept", F.lit(0))).alias("total"),
            (F.coalesce("lang_size", F.lit(0)) + F.coalesce("kept", F.lit(0))).alias("lang_total")))

    slices = (groups.agg(F.max("kept")).first()[0] or 0) // slice_terms + 1
    entries = F.sort_array(F.collect_list(F.struct("id", "count")))
    arrays = own.groupBy("lang", "source", F.pmod("id", F.lit(slices)).alias("slice")).agg(entries.alias("entries"))
    nothing = F.array().cast("array<struct<id:bigint,count:bigint>>")
    grid = groups.select("lang", "source", "total", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    filled = cut(grid.join(arrays, ["lang", "source", "slice"], "left").withColumn("entries", F.coalesce("entries", nothing)).select(
        "lang", "source", "total", "slice", F.col("entries.id").alias("ids"), F.col("entries.count").alias("counts")))
    merged = compare_pairs(filled).groupBy("lang", "source_a", "source_b").agg(*(F.sum(c).alias(c) for c in ("forth", "back", "merged")))

    def side(name: str, *more: str) -> DataFrame:
        return groups.select("lang", F.col("source").alias(f"source_{name}"), F.col("total").alias(f"total_{name}"), *more)

    absent = F.col("kept") - F.col("merged")
    p, q = (F.when(F.col(t) > 0, share(F.lit(0), F.col(t), div)) for t in ("total_a", "total_b"))

    def row(source: str, item: str, value: str, p, q):
        rest = F.when(absent > 0, absent * divergence(p, q, div)).otherwise(0)
        return F.struct(F.col(source).alias("source"), F.col(item).alias("item"), (F.col(value) + rest).alias("value"))

    pairs = merged.join(side("a", "kept"), ["lang", "source_a"]).join(side("b"), ["lang", "source_b"]).select(
        "lang", F.explode(F.array(row("source_a", "source_b", "forth", p, q), row("source_b", "source_a", "back", q, p))).alias("r"))
    pairs = pairs.select("lang", "r.source", F.lit("pair").alias("part"), "r.item", "r.value")

    shares = own.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("count"), F.col("total"), div).alias("p"), share(F.col("lang_count"), F.col("lang_total"), div).alias("q"))
    marked = shares.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q"), div).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(marked.withColumn("rank", place).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divergence of all sources of all documents, with the words that mark each source."""
    return source_divergence(spark.read.parquet(table_path(base_dir, "documents")))

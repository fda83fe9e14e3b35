"""Mixing overlapping sources to target weights.

Documents are summed up by the set of sources they belong to.  A min-cost flow
routes the words of each set to the sources' quotas; every further pass over
the same documents costs more, so fresh text is used before any is repeated.
What a set has to give is then taken from its documents in a seeded random
order.  Only one row for each set of sources reaches the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakedock.llm.common import cut
from lakedock.session import table_path

WORDS = r"[^\x20\x09-\x0D]+"


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; what is above goes to the others by weight."""
    out = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            out[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(out[i] for i in full)
        free = free - full if full else set()
    return out


def route(capacity: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], passes: int) -> list[int]:
    """Words that each set of documents gives, by the cheapest flow that fills the quotas as far as possible.

    ``members[p]`` lists the sources of set ``p``; pass ``k`` over its
    ``capacity[p]`` words costs ``k`` a word.
    """
    n, start, end = len(capacity), len(capacity) + len(quotas), len(capacity) + len(quotas) + 1
    to, room, cost, out = [], [], [], [[] for _ in range(end + 1)]

    def arc(a: int, b: int, most: int, price: int) -> None:
        for x, y, r, c in ((a, b, most, price), (b, a, 0, -price)):
            out[x].append(len(to))
            to.append(y), room.append(r), cost.append(c)

    for p, size in enumerate(capacity):
        for k in range(passes):
            arc(start, p, size, k)
        for s in members[p]:
            arc(p, n + s, passes * size, 0)
    for s, quota in enumerate(quotas):
        arc(n + s, end, quota, 0)
    while True:
        price, via, queue = {start: 0}, {}, deque([start])
        while queue:
            x = queue.popleft()
            for e in out[x]:
                if room[e] and price[x] + cost[e] < price.get(to[e], float("inf")):
                    price[to[e]], via[to[e]] = price[x] + cost[e], e
                    queue.append(to[e])
        if end not in price:
            break
        path, x = [], end
        while x != start:
            path.append(via[x])
            x = to[via[x] ^ 1]
        flow = min(room[e] for e in path)
        for e in path:
            room[e] -= flow
            room[e ^ 1] += flow
    return [sum(room[e ^ 1] for e in out[start] if to[e] == p) for p in range(n)]


def cuts(sized: DataFrame, extra: DataFrame) -> DataFrame:
    """Where each set's seeded order has to be cut to take ``extra`` words: ``[members, last, filler]``.

    Documents up to hash ``last`` are taken, and the one document ``filler``
    whose size fits the gap that is left best.  Sums over 65,536 ranges of the
    hash find the range of the cut; only its documents are ordered one by one.
    """
    order = Window.partitionBy("members").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = sized.join(F.broadcast(extra), "members").withColumn("range", F.shiftright("order", 47))
    ranges = rows.groupBy("members", "extra", "range").agg(F.sum("size").alias("size"))
    summed = ranges.withColumn("before", F.sum("size").over(order.orderBy("range")) - F.col("size"))
    crossed = summed.where("before <= extra").groupBy("members").agg(F.max_by(F.struct("range", "before"), "range").alias("at"))
    inside = rows.join(F.broadcast(crossed), "members").where("range = at.range").groupBy("members", "extra", "at", "order").agg(
        F.sum("size").alias("size"))
    taken = inside.withColumn("sum", F.col("at.before") + F.sum("size").over(order.orderBy("order")))
    fits = F.col("sum") <= F.col("extra")
    last = taken.groupBy("members").agg(
        F.coalesce(F.max(F.when(fits, F.col("order"))), F.shiftleft(F.first("at.range"), 47) - 1).alias("last"),
        (F.first("extra") - F.coalesce(F.max(F.when(fits, F.col("sum"))), F.first("at.before"))).alias("gap"))
    off = F.abs(F.col("size") - F.col("gap"))
    filler = rows.join(F.broadcast(last), "members").where((F.col("order") > F.col("last")) & (off < F.col("gap"))).groupBy("members").agg(
        F.min_by("order", F.struct(off, "order")).alias("filler"))
    return last.join(filler, "members", "left").select("members", "last", "filler")


def word_count(text: Column | str) -> Column:
    """Number of words, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def mix(
    docs: DataFrame, sources: Column, size: Column, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
    passes: int = 2, seed: int = 0, id_col: str = "doc_id",
) -> tuple[DataFrame, DataFrame]:
    """How often each document is taken, and what each source gets.

    ``sources`` is an array column: the sources a document belongs to; ``size``
    is its number of words.  Sorted by code point, null last, sources weigh
    ``weights``, repeating, and share ``total_share`` of all words; none gets
    more than ``passes`` times its size.  Returns ``docs`` with ``mix_copies``
    added, and ``[source, source_size, target]``.  The random order follows the
    id, so rows with the same id or none are taken alike; documents without
    words follow the same order.  No document is taken more than ``passes``
    times; an earlier column ``mix_copies`` is replaced, all others stay.
    """
    spark = docs.sparkSession
    members = F.to_json(F.struct(F.array_sort(F.array_distinct(sources)).alias("s")), {"ignoreNullFields": "false"})
    order = F.shiftright(F.xxhash64(F.lit(seed), F.col(id_col)), 1)  # 63 bits leave room below the first range
    sized = cut(docs.select(
        members.alias("members"), sources.alias("sources"), size.alias("size"), order.alias("order")))
    sets = sized.groupBy("members").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    names = sorted({s for r in sets for s in r.sources}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    belong = [sorted({number[s] for s in r.sources}) for r in sets]
    sizes = [sum(r.size for r, own in zip(sets, belong) if i in own) for i in range(len(names))]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], total_share * sum(r.size for r in sets), passes)
    given = route([r.size for r in sets], belong, [round(t) for t in goal], passes)
    whole = [(r.members, g // r.size if r.size else 1, g % r.size if r.size else 0) for r, g in zip(sets, given)]
    plan = spark.createDataFrame(whole, "members string, laps bigint, extra bigint")
    plan = plan.select("members", "laps").join(cuts(sized, plan.select("members", "extra")), "members", "left")
    plan = spark.createDataFrame(plan.collect(), "mix_members string, mix_laps bigint, mix_last bigint, mix_filler bigint")
    place = F.col("order")
    more = F.coalesce((place <= F.col("mix_last")) | F.coalesce(place == F.col("mix_filler"), F.lit(False)), F.lit(False))
    copies = F.least(F.col("mix_laps") + more.cast("bigint"), F.lit(passes).cast("bigint"))
    # Documents are one column here, so none of theirs is taken for one of the plan's.
    whole = docs.select(F.struct("*").alias("document"), members.alias("mix_members"), order.alias("order"))
    own = [F.col("document")[c].alias(c) for c in docs.columns if c != "mix_copies"]
    taken = whole.join(F.broadcast(plan), "mix_members", "left").select(*own, copies.alias("mix_copies"))
    return taken, spark.createDataFrame(list(zip(names, sizes, map(float, goal))), "source string, source_size bigint, target double")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words each document gives to a mix of one and a half times all words, sources weighing 3, 1, 2 in turn."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    sized = cut(docs.select("doc_id", "source", word_count("text").alias("size")))
    taken, sources = mix(sized, F.array("source"), F.col("size"))
    sources = F.broadcast(sources.withColumnRenamed("source", "of"))
    return taken.join(sources, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("mix_copies")).alias("taken"), "source")

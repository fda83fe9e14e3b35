"""URL verdicts: exact rules first, then what the words of host and path say.

Hosts run words together, so each label is split into the most probable words
by unigram counts from the pages' own text and addresses.  A multinomial naive
Bayes model over these words and the path's is trained on the addresses
themselves: those whose host names an unwanted topic against all others, which
lets words that keep such company count as well.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.session import table_path

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
"""Host suffix and start of the path, and the verdict."""

UNWANTED = ("adult", "ads", "bets", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")
"""Words that name a topic not wanted in training text."""

LONGEST_WORD = 24
BUCKETS = 1 << 18
NO_LETTER = r"[^\p{L}]+"


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host, ASCII letters lower-cased, and path of an address; both empty for null or without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def longest_rule(host: str, path: str, rules: Mapping[str, str]) -> Column:
    """The longest rule for a host, any of its subdomains included, whose path the address starts with; else null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, start = rule.split("/", 1)
        fits = (F.col(host) == name) | F.col(host).endswith("." + name)
        found.append(F.when(fits & F.col(path).startswith("/" + start), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def best_words(label: str, counts: Mapping[str, int], total: int) -> list[str]:
    """The most probable split of a label: words by their counts, unknown stretches ever less likely with length."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(label) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(label[start:end])
            score = math.log(n / total) if n else -math.log(total) - 2.5 * (end - start)
            options.append((best[start][0] + score, start))
        best.append(max(options))
    words, end = [], len(label)
    while end:
        start = best[end][1]
        words.append(label[start:end])
        end = start
    return words[::-1]


def segment(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``[label, words]`` for distinct ``labels [label]``, by ``vocabulary [word, n]``.

    Only the counts of words that occur inside a label are gathered with it.
    """
    total = vocabulary.agg(F.sum("n")).first()[0] or 1
    starts = F.sequence(F.lit(1), F.length("label"))
    inside = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("label") - i + 1)), lambda n: F.substring("label", i, n))))
    parts = labels.where("label <> ''").select("label", F.explode(F.array_distinct(inside)).alias("word"))
    known = parts.join(vocabulary, "word").groupBy("label").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    @F.arrow_udf("array<string>")
    def split(names: pa.Array, known: pa.Array) -> pa.Array:
        rows = zip(names.to_pylist(), known.to_pylist())
        return pa.array([best_words(x, {w["word"]: w["n"] for w in own or ()}, total) for x, own in rows], pa.list_(pa.string()))

    return labels.where("label <> ''").join(known, "label", "left").select("label", split("label", "known").alias("words"))


def page_vocabulary(pages: DataFrame) -> DataFrame:
    """``[word, n]``: counts of the words in all pages' text and, where marks already part them, in their addresses."""
    text = F.regexp_replace(F.lower("html"), r"<[^>]*>", " ")
    address = F.lower("url")
    words = pages.select(F.explode(F.split(F.concat_ws(" ", text, address), NO_LETTER)).alias("word"))
    return words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))


def judge(
    pages: DataFrame, vocabulary: DataFrame, rules: Mapping[str, str] = RULES, unwanted: Sequence[str] = UNWANTED,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """``[page_id, host, path, rule, verdict, host_words, score]``: one row per address.

    The rule's verdict stands where one fits; otherwise ``block`` if ``score``,
    the model's log-odds of an unwanted address, is above 0.  Null urls and
    those without a host have no words and are allowed, repeated rows are
    judged alike, and without any unwanted address the model allows all.
    """
    host, path = host_and_path(url_col)
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    hosts = parsed.select("host").distinct()
    labels = hosts.select("host", F.explode(F.split("host", NO_LETTER)).alias("label"))
    split = segment(labels.select("label").distinct(), vocabulary)
    spoken = labels.join(split, "label").groupBy("host").agg(F.array_sort(F.flatten(F.collect_list("words"))).alias("host_words"))
    named = parsed.join(spoken, "host", "left").withColumn("host_words", F.coalesce("host_words", F.array().cast("array<string>")))
    tokens = F.concat("host_words", F.filter(F.split(F.lower("path"), NO_LETTER), lambda w: w != ""))
    marked = named.withColumn("tokens", F.transform(tokens, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))).withColumn(
        "named", F.arrays_overlap("host_words", F.array(*map(F.lit, unwanted)))).persist()

    counts = marked.select("named", F.explode("tokens").alias("token")).groupBy("named", "token").count().toPandas()
    addresses = dict(marked.groupBy("named").count().collect())
    weights = np.zeros(BUCKETS)
    prior = -math.inf
    if addresses.get(True) and addresses.get(False):
        kinds = counts.token.nunique()
        for sign, own in ((1, counts[counts.named]), (-1, counts[~counts.named])):
            seen = np.bincount(own.token, own["count"], BUCKETS)
            weights += sign * np.log((seen + 1) / (seen.sum() + kinds))
        prior = math.log(addresses[True] / addresses[False])
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def odds(tokens: pa.Array) -> pa.Array:
        ends = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
        sums = np.r_[0.0, np.cumsum(shared.value[tokens.flatten().to_numpy()])]
        return pa.array(np.diff(sums[ends]) + prior)

    rule = longest_rule("host", "path", rules)
    verdict = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.when(F.col("score") > 0, "block").otherwise("allow"))
    return marked.withColumn("score", odds("tokens")).withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "host_words", "score")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the addresses of all pages."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    return judge(pages, page_vocabulary(pages))

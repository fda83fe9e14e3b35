"""Toxicity scores from two Kneser-Ney letter models, one of toxic and one of ordinary documents.

Both models condition each letter on the ones before it in its word and back
off to the same continuation counts, so letters neither class explains better
cancel out, and a word never seen is judged by the parts it shares with known
ones.  A word's score is the difference of its log-likelihoods per letter.
Insults are local: a document is described by its most toxic words and by the
mean over all of them, and a logistic fit turns that into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.session import table_path

DISCOUNT = 0.75
WORD_GAP = r"\s+"


@dataclass(frozen=True)
class LetterModels:
    """What tells the two classes apart: log-likelihood differences of seen letter groups and of backing off."""

    order: int
    seen: dict[str, float]
    backoff: dict[str, float]

    def word_score(self, word: str) -> float:
        """Log-likelihood as toxic minus as ordinary text, per letter; the word's end counts as one."""
        marked = f" {word} "
        total = 0.0
        for i in range(1, len(marked)):
            group = marked[max(0, i + 1 - self.order):i + 1]
            score = self.seen.get(group)
            total += self.backoff.get(group[:-1], 0.0) if score is None else score
        return total / (len(marked) - 1)


def fit_letter_models(words: Iterable[tuple[str, int, int]], order: int = 5) -> LetterModels:
    """Models from ``(word, count in toxic texts, count in ordinary texts)``."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for word, toxic, ordinary in words:
        marked = f" {word} "
        for i in range(1, len(marked)):
            group = marked[max(0, i + 1 - order):i + 1]
            counts[0][group] += ordinary
            counts[1][group] += toxic
    return fit_letter_groups(tuple(+c for c in counts), order)


def fit_letter_groups(counts: tuple[dict[str, int], dict[str, int]], order: int) -> LetterModels:
    """Models from how often each letter group occurs in ordinary and in toxic texts; groups that do not occur are left out."""
    groups = counts[0].keys() | counts[1].keys()

    continuations: Counter = Counter()
    level = {g for g in groups if len(g) > 1}
    while level:
        shorter = Counter(g[1:] for g in level)
        continuations += shorter
        level = {g for g in shorter if len(g) > 1}
    followers, kinds = Counter(), Counter()
    for group, n in continuations.items():
        followers[group[:-1]] += n
        kinds[group[:-1]] += 1
    uniform = 1 / max(1, len({g[-1] for g in groups}))

    @cache
    def shared(group: str) -> float:
        """Probability of the last letter by the number of different letter groups that it ends."""
        lower = shared(group[1:]) if len(group) > 1 else uniform
        total = followers[group[:-1]]
        return (max(continuations[group] - DISCOUNT, 0) + DISCOUNT * kinds[group[:-1]] * lower) / total if total else lower

    contexts: tuple[dict, dict] = ({}, {})
    for c in (0, 1):
        for group, n in counts[c].items():
            total, different = contexts[c].get(group[:-1], (0, 0))
            contexts[c][group[:-1]] = total + n, different + 1

    def weight(c: int, context: str) -> float:
        total, different = contexts[c].get(context, (0, 0))
        return DISCOUNT * different / total if total else 1.0

    def likelihood(c: int, group: str, lower: float) -> float:
        total, _ = contexts[c].get(group[:-1], (0, 0))
        known = max(counts[c].get(group, 0) - DISCOUNT, 0) / total if total else 0.0
        return known + weight(c, group[:-1]) * lower

    seen = {}
    for group in groups:
        lower = shared(group[1:])
        seen[group] = float(np.log(likelihood(1, group, lower) / likelihood(0, group, lower)))
    backoff = {x: float(np.log(weight(1, x) / weight(0, x))) for x in contexts[0].keys() | contexts[1].keys()}
    return LetterModels(order, seen, backoff)


def describe(models: LetterModels, texts: pa.Array, strongest: int = 3) -> np.ndarray:
    """Per text: its most toxic word's score, the mean of its ``strongest`` ones, and the mean of all; zeros without words."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), WORD_GAP)
    words = lists.flatten().dictionary_encode()
    known = np.array([models.word_score(w) if w else np.nan for w in words.dictionary.to_pylist()])
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    scores = known[words.indices.to_numpy()] if len(known) else np.empty(0)
    out = np.zeros((len(texts), 3))
    for i, (lo, hi) in enumerate(zip(ends, ends[1:])):
        own = scores[lo:hi]
        own = own[~np.isnan(own)]
        if len(own):
            top = np.partition(own, -strongest)[-strongest:] if len(own) > strongest else own
            out[i] = top.max(), top.mean(), own.mean()
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights (the constant last) of a ridge-penalised logistic regression in which both classes weigh the same."""
    x = np.c_[x, np.ones(len(x))]
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    w = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty * 0.01, x.T @ (share * (y - p)) - penalty @ w * 0.01)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass(frozen=True)
class ToxicityModel:
    letters: LetterModels
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        x = describe(self.letters, texts)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def letter_groups(docs: DataFrame, labels: DataFrame, order: int) -> DataFrame:
    """``[letters, t0, o0, t1, o1]``: occurrences of each letter group in toxic and ordinary texts of both halves.

    Each word counts once a document, so only a text's different words are
    brought to its label, once and by the same plan at every size.  Words are
    summed up before they are taken apart.
    """
    names = ["t0", "o0", "t1", "o1"]
    counts = [F.sum(((F.col("half") == h) & (F.col("toxic") == t)).cast("int")).alias(n) for n, (h, t) in zip(names, ((0, 1), (0, 0), (1, 1), (1, 0)))]
    different = F.array_join(F.array_distinct(F.split(F.lower("text"), WORD_GAP)), " ")
    texts = docs.select("key", different.alias("words"))
    words = texts.join(labels.hint("merge"), "key").select("toxic", half("key").alias("half"), F.explode(F.split("words", " ")).alias("word"))
    marked = words.where("word <> ''").groupBy("word").agg(*counts).withColumn("word", F.concat(F.lit(" "), "word", F.lit(" ")))
    ending = F.transform(
        F.sequence(F.lit(2), F.length("word")),
        lambda end: F.col("word").substr(F.greatest(F.lit(1), end - (order - 1)), F.least(end, F.lit(order))))
    return marked.select(F.explode(ending).alias("letters"), *names).groupBy("letters").agg(*(F.sum(n).alias(n) for n in names))


def half(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(2)).cast("int")


def fit_toxicity(docs: DataFrame, labels: DataFrame, order: int = 5, per_class: int = 4000) -> ToxicityModel:
    """Fit on the texts of ``docs [key, text]`` that ``labels [key, toxic]`` marks.

    Letters are counted in all labelled documents; only the different letter
    groups reach the driver.  The logistic fit takes at most ``per_class``
    documents of each label, chosen by a hash of their key, and sees each
    through models of the other half of all documents, so it learns how far to
    trust words that a model has not met.  Rows with a null label or text are
    left out; a repeated label counts once, and of two different ones toxic
    holds.  Without documents of both labels every text scores 0.5.
    """
    known = docs.select("key", "text").where("text is not null")
    marks = labels.where("toxic in (0, 1)").groupBy("key").agg(F.max("toxic").cast("int").alias("toxic"))
    groups = letter_groups(known, marks, order).toArrow()
    letters, *columns = (groups.column(n) for n in ("letters", "t0", "o0", "t1", "o1"))
    t0, o0, t1, o1 = (c.to_numpy() for c in columns)

    def models(toxic: np.ndarray, ordinary: np.ndarray) -> LetterModels:
        return fit_letter_groups(tuple(
            dict(zip(letters.filter(pa.array(n > 0)).to_pylist(), n[n > 0].tolist())) for n in (ordinary, toxic)), order)

    halves = [models(t1, o1), models(t0, o0)]
    present = marks.join(docs.select("key").hint("merge"), "key", "left_semi")
    chosen = [present.where(F.col("toxic") == c).orderBy(F.xxhash64(F.lit("sample"), "key"), "key").limit(per_class) for c in (0, 1)]
    sample = known.join(F.broadcast(chosen[0].unionByName(chosen[1])), "key")
    shared = docs.sparkSession.sparkContext.broadcast(halves)

    def run(batches):
        for batch in batches:
            own = batch.column("half").to_numpy()
            x = np.where((own == 0)[:, None], *(describe(m, batch.column("text")) for m in shared.value))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, x.T.copy())], ["toxic", "a", "b", "c"])

    seen = sample.select("toxic", half("key").alias("half"), "text").mapInArrow(run, "toxic int, a double, b double, c double").toPandas()
    both = seen.toxic.nunique() == 2
    return ToxicityModel(models(t0 + t1, o0 + o1), fit_logistic(seen[["a", "b", "c"]].to_numpy(), seen.toxic.to_numpy()) if both else np.zeros(4))


def toxicity(model: ToxicityModel, text: Column | str, spark: SparkSession) -> Column:
    """Probability that a text is toxic, as a column; null and empty texts get the score of a text without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score(text)


def held_out(key: Column | str) -> Column:
    """Documents kept out of every fit, about a third of all."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(True))


def fit_on_documents(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """:func:`fit_toxicity` on ``docs [doc_id, text]`` and ``labels [doc_id, toxic]``, without the held-out third."""
    docs, labels = (df.where(~held_out("doc_id")).select(F.col("doc_id").alias("key"), c) for df, c in ((docs, "text"), (labels, "toxic")))
    return fit_toxicity(docs, labels)


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of all documents, by models fitted on labelled documents outside the held-out third."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    model = fit_on_documents(docs, spark.read.parquet(table_path(base_dir, "labels")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(model, "text", spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

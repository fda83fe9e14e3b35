"""Language of a text, by a small convolutional network over its bytes.

Filters of several widths slide over windows of a fixed number of bytes.  Each
filter's strongest answer in a window, its maximum, goes into a softmax over the
languages.  The network is trained on a bounded sample of labelled texts and
applied to every window of a text; the windows' log-likelihoods are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.session import table_path

WIDTHS = (2, 3, 4, 5)
WINDOW = 256
"""Bytes that the network sees at a time."""

ASCII_LETTER = re.compile(rb"[A-Za-z]")
UNKNOWN = "und"


def windows(text: bytes) -> np.ndarray:
    """All of a text in rows of ``WINDOW`` bytes, the last one filled up with blanks; a run of bytes across two rows is in the second one too."""
    step = WINDOW - max(WIDTHS) + 1
    n = max(1, -(-(len(text) - max(WIDTHS) + 1) // step))
    padded = np.frombuffer(text.ljust(n * step + max(WIDTHS) - 1), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


@dataclass
class Network:
    """Byte vectors ``[256, size]``, filter weights ``[widest, size, filters]``, and the layer from filters to languages."""

    languages: list[str]
    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """Every filter's answer at every place of each window: ``[windows, places, filters]``."""
        widest, size, n_filters = self.filters.shape
        seen = self.bytes[rows].reshape(len(rows), -1)
        runs = np.lib.stride_tricks.sliding_window_view(seen, widest * size, axis=1)[:, ::size]
        flat = np.ascontiguousarray(runs).reshape(-1, widest * size) @ self.filters.reshape(-1, n_filters)
        return flat.reshape(len(rows), -1, n_filters)

    def log_likelihoods(self, rows: np.ndarray) -> np.ndarray:
        """Log-likelihood of each language for each window."""
        strongest = np.maximum(self.answers(rows).max(1) + self.bias, 0)
        return log_softmax(np.c_[strongest, np.ones(len(rows), np.float32)] @ self.output)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def train(
    rows: np.ndarray, labels: np.ndarray, languages: list[str], each: int = 6, size: int = 8, rounds: int = 5, batch: int = 64, seed: int = 0,
) -> Network:
    """Fit ``each`` filters of every width to labelled windows by Adam steps on the cross-entropy; every language weighs the same."""
    rng = np.random.default_rng(seed)
    widest, n_filters = max(WIDTHS), each * len(WIDTHS)
    used = np.arange(widest)[:, None, None] < np.repeat(WIDTHS, each)

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    parts = [start(256, size), start(widest, size, n_filters) * used, np.zeros(n_filters, np.float32), start(n_filters + 1, len(languages))]
    net = Network(languages, *parts)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    weight = len(labels) / np.maximum(1, np.bincount(labels, minlength=len(languages))) / len(languages)
    done = 0
    for _ in range(rounds):
        for chosen in np.split(order := rng.permutation(len(rows)), range(batch, len(order), batch)):
            x, y = rows[chosen], labels[chosen]
            answers = net.answers(x)
            place = answers.argmax(1)
            strongest = np.take_along_axis(answers, place[:, None], 1)[:, 0] + net.bias
            inputs = np.c_[np.maximum(strongest, 0), np.ones(len(x), np.float32)]
            error = np.exp(log_softmax(inputs @ net.output))
            error[np.arange(len(y)), y] -= 1
            error *= weight[y, None] / len(y)
            back = (error @ net.output[:-1].T) * (strongest > 0)
            at = x[np.arange(len(x))[:, None, None], place[:, :, None] + np.arange(widest)]  # the bytes that each filter answered to most
            slopes = [
                np.zeros_like(net.bytes), np.einsum("bf,bfkd->kdf", back, net.bytes[at]) * used, back.sum(0), inputs.T @ error]
            np.add.at(slopes[0], at, np.einsum("bf,kdf->bfkd", back, net.filters))
            done += 1
            for part, slope, (mean, square) in zip(parts, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                part -= 0.01 * (mean / (1 - 0.9**done)) / (np.sqrt(square / (1 - 0.999**done)) + 1e-8)
    return net


def sample_windows(labelled: DataFrame, per_language: int, per_text: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Windows of about ``per_language`` texts of each language, ``per_text`` of each spread over its whole length."""
    counts = labelled.groupBy("lang").count()
    part = F.pmod(F.xxhash64(F.lit("sample"), "key"), F.lit(1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                rows = windows(text.as_py())
                for i in np.unique(np.linspace(0, len(rows) - 1, per_text).round().astype(int)):
                    langs.append(lang), found.append(rows[i].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "bytes"])

    chosen = labelled.join(F.broadcast(counts), "lang").where(part * F.col("count") < F.lit(per_language << 30))
    texts = chosen.select("lang", F.col("text").cast("binary").alias("text"))
    seen = texts.mapInArrow(run, "lang string, bytes binary").orderBy("lang", "bytes").toArrow()
    languages = sorted(set(seen.column("lang").to_pylist()))
    number = {lang: i for i, lang in enumerate(languages)}
    rows = np.frombuffer(b"".join(seen.column("bytes").to_pylist()), np.uint8).reshape(-1, WINDOW)
    return rows, np.array([number[lang] for lang in seen.column("lang").to_pylist()], np.int64), languages


def fit_language(labelled: DataFrame, per_language: int = 1000, per_text: int = 6) -> Network | None:
    """A network fitted on ``labelled [key, text, lang]``; none if no text has a language.

    About ``per_language`` texts of each language, a share chosen by a hash of
    their key, reach the driver, as ``per_text`` windows each.  Rows with a null label
    or text, or without any text, are left out.
    """
    rows, labels, languages = sample_windows(labelled.select("key", "text", "lang").where("text <> '' and lang is not null"), per_language, per_text)
    return train(rows, labels, languages) if languages else None


def has_letter(text: bytes) -> bool:
    return ASCII_LETTER.search(text) is not None or any(map(str.isalpha, text.decode("utf-8", "ignore")))


def language(net: Network | None, text: Column | str, spark: SparkSession, at_a_time: int = 256) -> Column:
    """``struct<lang, score>``: the likeliest language of a whole text and its probability.

    Texts that are null or have no letter, and all texts without a network, are
    ``und`` with score 0.  ``at_a_time`` windows are in memory at once, whatever a text's length.
    """
    shared = spark.sparkContext.broadcast(net)

    def judge(text: bytes | None) -> tuple[str, float]:
        net = shared.value
        if net is None or not text or not has_letter(text):
            return UNKNOWN, 0.0
        rows = windows(text)
        total = sum(net.log_likelihoods(rows[i:i + at_a_time]).sum(0, dtype=np.float64) for i in range(0, len(rows), at_a_time))
        likely = np.exp(log_softmax(total[None] / len(rows))[0])
        return net.languages[int(likely.argmax())], float(likely.max())

    @F.arrow_udf("struct<lang:string,score:double>")
    def find(texts: pa.Array) -> pa.Array:
        langs, scores = zip(*(judge(t.as_py()) for t in texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return find(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def held_out(key: Column | str) -> Column:
    """Documents kept out of the fit, about a quarter of all."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(True))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of all documents, by a network fitted on labelled documents outside the held-out quarter."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    net = fit_language(docs.where(~held_out("doc_id")).select(F.col("doc_id").alias("key"), "text", "lang"))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language(net, "text", spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

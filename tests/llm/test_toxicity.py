"""Toxicity scores on held-out documents, and the letter models' probabilities."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakedock.llm.toxicity import document_toxicity, fit_letter_models, fit_on_documents, fit_toxicity, held_out, toxicity
from lakedock.session import table_path


def test_held_out_accuracy(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    rows = document_toxicity(spark, sf_dir).where("held_out").join(labels, "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    flagged = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(caught) > 0.65 and np.mean(flagged) < 0.03


def test_unseen_word_with_known_parts():
    rng = random.Random(1)
    words = [("".join(rng.choices("aeioutnrs", k=6)), 5, 50) for _ in range(500)]
    words += [("grumb" + "".join(rng.choices("aeiou", k=3)), 20, 0) for _ in range(40)]
    models = fit_letter_models(words)
    scores = sorted(map(models.word_score, ("".join(rng.choices("aeioutnrs", k=6)) for _ in range(200))))
    assert models.word_score("grumbster") > scores[-1] and abs(scores[100]) < 0.3


def test_odd_texts(spark):
    """The insult is made up for the test."""
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioutnrs", k=5)) for _ in range(300)]
    rows = []
    for i in range(200):
        own = rng.choices(words, k=30)
        rows.append((i, " ".join(own + ["zugglehead"] * (i % 2)), i % 2))
    docs = spark.createDataFrame(rows + [(900, None, 1)], "key bigint, text string, toxic int")
    labels = docs.select("key", "toxic").unionByName(spark.createDataFrame([(3, 1), (4, None), (901, 0)], "key bigint, toxic int"))
    model = fit_toxicity(docs, labels)
    texts = [None, "", "  \n", " ".join(words * 200), " ".join(words * 200) + " zugglehead", "Zugglehead"]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(model, "text", spark).alias("s")).collect()}
    assert got[0] == got[1] == got[2] < 0.7 and got[3] < 0.7 < min(got[4], got[5])


def test_letters_of_all_labelled_documents_count(spark):
    """The insult is made up for the test; it is only in the documents that any choice by hash takes last."""
    labels = spark.range(18000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    last = labels.where("toxic = 1").where(~held_out("doc_id")).orderBy(F.desc(F.xxhash64("doc_id"))).limit(30)
    insults = F.broadcast(last.select("doc_id", F.lit(" zugglehead").alias("insult")))
    docs = labels.join(insults, "doc_id", "left").select("doc_id", F.concat(
        F.lit("tone rain "), F.when(F.col("toxic") == 1, "grumbo").otherwise("noun"), F.coalesce("insult", F.lit(""))).alias("text"))
    model = fit_on_documents(docs, labels)
    assert "zuggl" in model.letters.seen and model.letters.word_score("zugglehead") > 1 > abs(model.letters.word_score("tone"))


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "any")], "key bigint, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "key bigint, toxic int"))
    assert model.score(pa.array(["any", None])).tolist() == [0.5, 0.5]

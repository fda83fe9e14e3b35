"""Stages of the corpus pipeline on invented documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_items, drop_near_duplicates, drop_toxic, mix_sources, run, write_tokens
from lakedock.llm.token_output import load_encoding, read_records
from lakedock.session import table_path


def test_mixing_leaves_out_what_is_over_a_sources_share(spark, tmp_folder):
    rows = [(i, "word " * (1 + i % 5), "abc"[min(i % 10, 2)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(spark, docs, tmp_folder)
    assert mixed.columns == docs.columns
    words = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("words")).collect()}
    size = {s: sum(1 + i % 5 for i, _, of in rows if of == s) for s in "abc"}
    total = sum(size.values())
    assert words["a"] == 2 * size["a"]
    assert words["b"] == pytest.approx(min(2 * size["b"], (total - words["a"]) / 3), rel=0.02)
    assert words["c"] == pytest.approx(total - words["a"] - words["b"], rel=0.02) and words["c"] < size["c"]


def test_filters_drop_copies_and_benchmark_passages_only(spark, tmp_folder):
    def prose(start: int) -> str:
        return " ".join(f"w{(start * 7919 + i * i) % 9973}" for i in range(80))

    texts = [prose(0), prose(1), prose(1), prose(2) + " " + prose(9), None, ""]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, row string, document int")
    spark.createDataFrame([(1, prose(9)), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    once = drop_near_duplicates(spark, docs, tmp_folder)
    clean = drop_benchmark_items(spark, docs, tmp_folder)
    assert once.columns == clean.columns == docs.columns
    assert sorted(r.doc_id for r in once.collect()) == [0, 1, 3, 4]  # texts without words are copies of each other
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 4, 5]


def test_toxic_documents_go_and_others_stay(spark, sf_dir):
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    kept = drop_toxic(spark, docs, sf_dir)
    assert kept.columns == docs.columns
    marked = spark.read.parquet(table_path(sf_dir, "labels")).where("toxic is not null").select("doc_id", "toxic").distinct()
    left = kept.select("doc_id", F.lit(1).alias("left"))
    share = dict(marked.join(left, "doc_id", "left").groupBy("toxic").agg(F.count("left") / F.count("*")).collect())
    assert share[0] > 0.97 and share[1] < 0.4


def test_tokens_give_the_texts_back(spark, tmp_folder):
    encoding = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = {1: "Some words.", 2: None, 3: "long " * 5000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, folder string")
    for r in write_tokens(spark, docs, tmp_folder).collect():
        tokens = [t for s in r.slots for t in read_records(r.folder, s)[0].tolist()][r.first_token:][:r.n_tokens]
        assert encoding.decode(tokens[:-1]) == (texts[r.doc_id] or "")


def test_all_stages(spark, small_dir):
    places = run(spark, small_dir).select("doc_id", "slots").collect()
    known = {r.doc_id for r in spark.read.parquet(table_path(small_dir, "documents")).select("doc_id").collect()}
    used = {s for p in places for s in p.slots}
    assert {p.doc_id for p in places} < known and used == set(range(len(used)))

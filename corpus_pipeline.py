"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and write tokens.

``run`` applies the stages to the documents of a folder.  Each stage's result is
written before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.llm.decontamination import benchmark_matches
from lakedock.llm.mixing import mix, word_count
from lakedock.llm.simhash import one_of_each
from lakedock.llm.token_output import shard_documents
from lakedock.llm.toxicity import fit_on_documents, toxicity
from lakedock.session import scratch_folder, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score under 0.7 for toxicity, those without words included."""
    model = fit_on_documents(docs, spark.read.parquet(table_path(base_dir, "labels")))
    return docs.where(toxicity(model, "text", spark) < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose 4-word SimHash fingerprints link at 4 bits or fewer."""
    return one_of_each(docs, shingle_words=4, max_distance=4)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, copied or edited."""
    found = benchmark_matches(docs, spark.read.parquet(table_path(base_dir, "benchmark")))
    return docs.where(F.size(found) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """As many words as before, shared by the sources 3, 1, 2 in turn; a document taken twice is there twice, one not taken is left out."""
    taken, _ = mix(docs, F.array("source"), word_count("text"), total_share=1.0)
    copies = F.array_repeat(F.lit(1), F.col("mix_copies").cast("int"))
    return taken.select(F.struct(*docs.columns).alias("document"), F.explode(copies)).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token shards in training order, and where each document is in them."""
    return shard_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``; returns the last one's result."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        folder = scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

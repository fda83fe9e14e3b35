"""Tokens per document under a unigram piece vocabulary.

The count is that of the most probable segmentation of every word.  Each Arrow
batch is reduced to its distinct words; sorted, they are the depth-first walk
of a trie, so the forward scores of a shared prefix are computed once and each
word's end only adds its own letters.  Counting needs no shuffle.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.llm.common import bounded
from lakedock.session import table_path

WORD_START = "▁"
"""The mark that stands for the space before a word in piece vocabularies."""


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of each piece of a vocabulary file.

    Merge vocabularies list pieces by falling frequency instead of giving
    probabilities; their ranks are turned into Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    if min(scores) < -1000:
        total = sum(1 / (r + 1) for r in range(len(ids)))
        scores = [-math.log((r + 1) * total) for r in range(len(ids))]
    return {model.id_to_piece(i): s for i, s in zip(ids, scores)}


def segmentation_sizes(words: list[str], pieces: dict[str, float]) -> list[int]:
    """Pieces in the most probable segmentation of each word of a sorted list.

    Equal scores go to fewer pieces.  A character without a piece costs one
    byte token for each of its UTF-8 bytes.
    """
    longest = max(map(len, pieces), default=1)
    per_byte = min(pieces.values(), default=0.0) - 1
    best, sizes = [0.0], [0]
    previous, out = "", []
    for word in words:
        depth = 0
        for x, y in zip(word, previous):
            if x != y:
                break
            depth += 1
        del best[depth + 1:], sizes[depth + 1:]
        for end in range(depth + 1, len(word) + 1):
            n_bytes = len(word[end - 1].encode("utf-8", "replace"))
            top, size = best[end - 1] + n_bytes * per_byte, sizes[end - 1] + n_bytes
            for start in range(max(0, end - longest), end):
                score = pieces.get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and sizes[start] < size:
                        top, size = score, sizes[start] + 1
            best.append(top)
            sizes.append(size)
        out.append(sizes[-1])
        previous = word
    return out


def token_counts(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``[doc_id, n_words, n_tokens]`` for every row; null and empty texts have 0 tokens.

    ``pieces`` is one vocabulary, which each executor receives once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            lists = pc.utf8_split_whitespace(pc.fill_null(batch.column("text"), ""))
            words = lists.flatten().dictionary_encode()
            known = words.dictionary.to_pylist()
            order = sorted(range(len(known)), key=known.__getitem__)
            sizes = np.zeros(len(known) + 1, np.int64)
            sizes[order] = segmentation_sizes([WORD_START + known[i] if known[i] else "" for i in order], shared.value)
            real = np.array([bool(w) for w in known], np.int64)
            at = words.indices.to_numpy()
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            total = lambda x: pa.array(np.diff(np.r_[0, np.cumsum(x[at])][ends]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), total(real), total(sizes)], ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32,000-piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = piece_scores(os.path.join(folder, "piece_bpe_32k.model"))
    return token_counts(spark.read.parquet(table_path(base_dir, "documents")), pieces)

"""Token shards: the permutation, the encoding and an exact round trip to the texts."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lakedock.llm.token_output import PATTERN, encode, load_encoding, permute, read_records, token_type, write_shards


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 4097])
def test_permutation(count):
    slots = permute(np.arange(count), count, 7)
    assert sorted(slots) == list(range(count))
    assert count < 100 or (slots != np.arange(count)).mean() > 0.9 and (slots != permute(np.arange(count), count, 8)).any()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("ab '.1é\n\t 　\x85\x0bs", max_size=12)), max_size=5))
def test_words_encode_as_in_the_whole_text(encoding, texts):
    tokens, sizes = encode(encoding, pa.array(texts, pa.string()))
    expected = [encoding.encode_ordinary(t or "") + [encoding.max_token_value] for t in texts]
    assert tokens.tolist() == sum(expected, []) and sizes.tolist() == list(map(len, expected))


def test_round_trip(spark, encoding, tmp_folder):
    texts = ["One two  three", None, "", "x " * 9000, "same", "same", *(f"text number {i}" for i in range(500))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, part int").repartition(5)
    folder = f"file://{tmp_folder}/out"
    places = write_shards(docs, folder, encoding, length=64, shard_records=100).collect()
    assert Counter(p.doc_id for p in places) == Counter(range(len(texts)))
    count = 1 + max(s for p in places for s in p.slots)
    order = read_records(folder, 0, 10 ** 6, 64, 100)
    assert len(order) == count and (read_records(folder, 95, 10, 64, 100) == order[95:105]).all()  # shards read on into each other
    for p in places:
        own = order[p.slots].ravel()[p.first_token:][:p.n_tokens].tolist()
        assert own.pop() == encoding.max_token_value and encoding.decode(own) == (texts[p.doc_id] or "")
    long = next(p.slots for p in places if p.doc_id == 3)
    assert len(long) > 100 and sum(b == a + 1 for a, b in zip(long, long[1:])) < 10  # one text's sequences are spread over the order
    assert write_shards(docs.limit(0), f"file://{tmp_folder}/none", encoding).collect() == []


def test_ids_beyond_16_bits(spark, encoding, tmp_folder):
    ranks = {bytes([i]): i for i in range(255)} | {bytes([255]): 70000}
    wide = tiktoken.Encoding("wide", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<end>": 70001})
    docs = spark.createDataFrame([("a", "hello")], "doc_id string, text string")
    place = write_shards(docs, f"file://{tmp_folder}/wide", wide, length=8).first()
    assert token_type(wide) == np.dtype("<u4") and (place.slots, place.first_token, place.n_tokens) == ([0], 0, 6)
    assert read_records(f"file://{tmp_folder}/wide", 0, 1, 8, dtype="<u4").tolist() == [[*b"hello", 70001, 70001, 70001]]

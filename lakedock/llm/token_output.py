"""Token ids in training order, as binary shards of fixed-size records.

Documents are tokenized where they lie and packed one after the other into
sequences of ``length`` tokens.  A keyed Feistel network permutes the numbers of
all sequences, so each has a slot in the training order that needs no sort and
can be worked out again from the key.  A shard holds a range of slots: slot
``s`` is record ``s % shard_records`` of shard ``s // shard_records``, and a
reader can begin or resume at any of them.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedock.llm.common import bounded
from lakedock.session import scratch_folder, table_path

PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
"""How the byte-level vocabularies split text before merging."""

SPACE_BESIDE_SPACE = r" [\s\x0b\p{Z}\x{85}]|[\s\x0b\p{Z}\x{85}] |^ | $"
"""Spaces that do not simply stand between two words."""

PACKED = "doc_id {}, first_token bigint, n_tokens bigint, part int, sequence bigint, tokens binary"
"""Rows of packed texts: a document's place among its task's tokens, or one sequence of them."""

SHARD_RECORDS = 16384


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file; the first free id ends a document."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<end>": len(ranks)})


def permute(numbers: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0 to ``count - 1``: results beyond the range walk on until they fall inside."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 64, rounds, dtype=np.uint64)
    out, outside = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for k in keys:
            x = (right ^ k) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x ^ (x >> np.uint64(29))) & mask)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= count]
    return out.astype(np.int64)


def token_type(encoding: tiktoken.Encoding) -> np.dtype:
    """Little-endian numbers wide enough for every token id."""
    return np.dtype("<u2" if encoding.max_token_value < 1 << 16 else "<u4")


def encode(encoding: tiktoken.Encoding, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after the other, each followed by the end token, and the number of each text's tokens.

    A space between two words always begins a token, so every distinct word is
    encoded once for all texts.
    """
    texts = pc.fill_null(texts, "")
    odd = pc.match_substring_regex(texts, SPACE_BESIDE_SPACE).to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
    words = lists.flatten().dictionary_encode()
    starts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
    index = words.indices.to_numpy().astype(np.int64)
    known = words.dictionary.to_pylist()
    first = [t if o else known[i] for t, o, i in zip(_where(texts, odd), odd, index[starts])]
    ids = [encoding.encode_ordinary(" " + w) for w in known] + [encoding.encode_ordinary(w) for w in first] + [[encoding.max_token_value]]
    index[starts] = len(known) + np.arange(len(texts))
    index = np.insert(index, np.r_[starts[1:], len(index)], len(ids) - 1) if len(texts) else index
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for own in ids for i in own), token_type(encoding), sizes.sum())
    own = sizes[index]
    ends = np.cumsum(own)
    tokens = flat[np.repeat((np.cumsum(sizes) - sizes)[index] - (ends - own), own) + np.arange(ends[-1] if len(ends) else 0)]
    last = np.flatnonzero(index == len(ids) - 1)
    return tokens, np.diff(np.r_[0, ends[last]])


def _where(texts: pa.Array, chosen: np.ndarray) -> Iterator[str | None]:
    return (t.as_py() if c else None for t, c in zip(texts, chosen))


def pack(texts: DataFrame, encoding: tiktoken.Encoding, length: int) -> DataFrame:
    """Tokens of ``texts [doc_id, text]`` in sequences of ``length``, and where each document's tokens begin.

    Each task numbers its own sequences from 0 and fills its last one with end tokens.
    """
    shared = texts.sparkSession.sparkContext.broadcast(encoding)
    kind = texts.schema["doc_id"].dataType.simpleString()

    def rows(count: int, **columns: pa.Array) -> pa.RecordBatch:
        part = pa.array(np.full(count, TaskContext.get().partitionId(), np.int32))
        empty = {"first_token": pa.int64(), "n_tokens": pa.int64(), "sequence": pa.int64(), "tokens": pa.binary()}
        filled = {"part": part} | {name: pa.nulls(count, of) for name, of in empty.items()} | columns
        return pa.RecordBatch.from_pydict({name: filled[name] for name in ("doc_id", "first_token", "n_tokens", "part", "sequence", "tokens")})

    def sequences(tokens: np.ndarray, first: int, ids: pa.DataType) -> pa.RecordBatch:
        count = len(tokens) // length
        ends = np.arange(count + 1, dtype=np.int32) * length * tokens.itemsize
        records = pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(ends), pa.py_buffer(tokens.tobytes())])
        return rows(count, doc_id=pa.nulls(count, ids), sequence=pa.array(np.arange(first, first + count)), tokens=records)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, done, ids = np.zeros(0, token_type(shared.value)), 0, None
        for part in bounded(batches, "text"):
            tokens, sizes = encode(shared.value, part.column("text"))
            ids = part.column("doc_id").type
            first = done * length + len(rest) + np.cumsum(sizes) - sizes
            yield rows(len(part), doc_id=part.column("doc_id"), first_token=pa.array(first), n_tokens=pa.array(sizes))
            rest = np.concatenate([rest, tokens])
            whole = len(rest) // length
            yield sequences(rest[:whole * length], done, ids)
            rest, done = rest[whole * length:], done + whole
        if len(rest):
            yield sequences(np.r_[rest, np.full(length - len(rest), shared.value.max_token_value, rest.dtype)], done, ids)

    return texts.mapInArrow(run, PACKED.format(kind))


def write_shards(
    docs: DataFrame, folder: str, encoding: tiktoken.Encoding, key: int = 0, length: int = 2048, shard_records: int = SHARD_RECORDS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write ``<folder>/<shard>.bin`` and return where each document's tokens are: ``[doc_id, slots, first_token, n_tokens]``.

    ``slots`` are the records that hold the document, in order of its text, and
    ``first_token`` is where it begins in the first one.  Its last token is the
    end token, which alone stands for a null or empty text.  Repeated rows are
    written again; without rows there is no shard.  Ids are stored in 16 bits,
    or in 32 if the vocabulary needs them.  Packed texts are kept in
    ``<folder>/packed``, so a lost executor repeats no finished task; a task
    that runs twice replaces its shard by the same bytes.
    """
    spark = docs.sparkSession
    pack(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), encoding, length).write.options(
        **{"compression": "zstd", "parquet.compression.codec.zstd.level": 9}).parquet(f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed")
    sizes = dict(packed.where("sequence is not null").groupBy("part").count().collect())
    starts, count = [], 0
    for part in sorted(sizes):
        starts.append((part, count))
        count += sizes[part]
    packed = packed.join(F.broadcast(spark.createDataFrame(starts, "part int, start bigint")), "part")

    @F.arrow_udf("array<bigint>")
    def slots(numbers: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(numbers.offsets.to_numpy() - numbers.offsets[0].as_py()), pa.array(permute(numbers.flatten().to_numpy(), count, key)))

    @F.arrow_udf("binary")
    def squeezed(tokens: pa.Array) -> pa.Array:
        codec = zstandard.ZstdCompressor()
        return pa.array(map(codec.compress, tokens.to_pylist()), pa.binary())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pafs.FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        current, out, name, codec = None, None, "", zstandard.ZstdDecompressor()
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            edges = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1], True])
            for lo, hi in zip(edges, edges[1:]):
                if shards[lo] != current:
                    if out is not None:
                        out.close()
                        fs.move(name, f"{base}/{current:08d}.bin")
                    current = int(shards[lo])
                    name = f"{base}/.{current:08d}.{uuid.uuid4().hex}"
                    out = fs.open_output_stream(name)
                out.write(b"".join(map(codec.decompress, batch.column("tokens").slice(lo, hi - lo).to_pylist())))
        if out is not None:
            out.close()
            fs.move(name, f"{base}/{current:08d}.bin")
        yield from ()

    records = packed.where("sequence is not null").select(slots(F.array(F.col("start") + F.col("sequence")))[0].alias("slot"), squeezed("tokens").alias("tokens"))
    ordered = (
        records.withColumn("shard", F.floor(F.col("slot") / shard_records).cast("bigint"))
        .repartitionById(max(1, -(-count // shard_records)), F.col("shard").cast("int")).sortWithinPartitions("slot")
    )
    ordered.select("shard", "tokens").mapInArrow(write, "shard bigint").write.format("noop").mode("overwrite").save()

    first, last = (F.col("start") + F.floor((F.col("first_token") + more) / length) for more in (F.lit(0), F.col("n_tokens") - 1))
    return packed.where("sequence is null").select(
        "doc_id", slots(F.sequence(first, last)).alias("slots"), (F.col("first_token") % length).alias("first_token"), "n_tokens")


def read_records(
    folder: str, slot: int, count: int = 1, length: int = 2048, shard_records: int = SHARD_RECORDS, dtype: str | np.dtype = "<u2",
) -> np.ndarray:
    """Up to ``count`` records from ``slot`` on, one to a row, across shards; fewer where the order ends."""
    fs, base = pafs.FileSystem.from_uri(folder)
    size, parts = length * np.dtype(dtype).itemsize, []
    while count > 0:
        shard, record = divmod(slot, shard_records)
        some = min(count, shard_records - record)
        name = f"{base}/{shard:08d}.bin"
        if fs.get_file_info(name).type == pafs.FileType.NotFound:
            break
        with fs.open_input_file(name) as f:
            f.seek(record * size)
            parts.append(f.read(some * size))
        slot, count = slot + some, count - some
    return np.frombuffer(b"".join(parts), dtype).reshape(-1, length)


def token_shards(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards under the shared folder and return where each one is."""
    return shard_documents(spark, spark.read.parquet(table_path(base_dir, "documents")), tokenizer_dir)


def shard_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token shards to a new shared folder, named in column ``folder``, and return where each one is."""
    encoding = load_encoding(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    folder = scratch_folder(spark, "token-shards")
    return write_shards(docs, folder, encoding).withColumn("folder", F.lit(folder))

"""Byte-level BPE encoding with chunk deduplication, so shared chunks are encoded only once.

1. Split each text by rolling hash (content-defined chunking), so identical content is split the
   same way at any position.
2. Shuffle the chunk digests to find chunks that occur more than once in the corpus.
3. Encode each shared chunk once and join its tokens to every document that contains it.
4. Encode each document's remaining chunks. A chunk boundary may split a token, so re-encode an
   expanding window around each boundary until the tokens stop changing.
"""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    collect_list,
    count,
    expr,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from linemill.llm.arrays import merge_intervals, lengths_to_offsets, expand_ranges
from linemill.llm.corpus import save_and_check_broadcastable, save_for_join
from linemill.llm.parcels import apply_per_duplicate_hash
from linemill.llm.tasks import (
    columns,
    map_texts,
    prefer_small_batches,
    broadcast_object,
    flatten_struct_lists,
)
from linemill.llm.texts import Texts
from linemill.llm.vocabulary import NO_TOKEN, Vocabulary, find_word_boundaries
from linemill.operators.skew import find_hot_keys, salted_join
from linemill.sinks.workspace import Workspace

MEAN_CHUNK_BYTES = 512
MIN_CHUNK_BYTES = 64

_ROLLING_HASH_WINDOW = 16
_ROLLING_HASH_BASE = 0x9E3779B1
_DIGEST_RECORD_BYTES = 40


def default_tokenizer() -> str:
    """Return the path of the 50,257-token vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(
    docs: DataFrame, tokenizer: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id, ids``, packing token ids as little-endian uint32 values.

    ``tokenizer`` is the path of a byte-level BPE JSON file. The ids match the ``tokenizers``
    library's output for the whole text with no added special tokens, truncation or padding. Null
    text yields no tokens. ``round_trip`` adds a ``decoded`` column with the ids decoded to text.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark, "bpe")
    vocabulary = broadcast_object(spark, Vocabulary.read(tokenizer))
    # Identical texts share a key. Collisions are harmless, as tokens are matched by chunk digest.
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS key")
    duplicate_chunks = _find_duplicate_chunks(texts, workspace)
    keys_with_duplicates, is_broadcastable = save_and_check_broadcastable(
        duplicate_chunks.groupBy("key").agg(F.min("uses").alias("rows")), workspace
    )
    shared_tokens = _get_shared_chunk_tokens(
        texts, duplicate_chunks, vocabulary, workspace
    )

    def join_shared_tokens(df: DataFrame) -> DataFrame:
        with_salt = df.withColumn("spread", xxhash64("doc_id", spark_partition_id()))
        hot_keys = find_hot_keys(keys_with_duplicates, ["key"], "rows")
        return salted_join(
            with_salt, shared_tokens, ["key"], "spread", "left", hot_keys
        )

    if is_broadcastable:
        # Avoid shuffling texts that have no shared chunks.
        matched = join_shared_tokens(
            texts.join(broadcast(keys_with_duplicates), "key", "left_semi")
        )
        unmatched = texts.join(broadcast(keys_with_duplicates), "key", "left_anti")
        texts_with_chunks = unmatched.unionByName(matched, allowMissingColumns=True)
    else:
        texts_with_chunks = join_shared_tokens(texts)
    return map_texts(
        texts_with_chunks.select("doc_id", "text", "chunks"),
        lambda batch: _assemble_token_ids(batch, vocabulary.value, round_trip),
        "doc_id long, ids binary" + ", decoded string" * round_trip,
    )


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode ``doc_id, ids`` to ``doc_id, text``, keeping special tokens in the output.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    prefer_small_batches(encoded.sparkSession)
    vocabulary = broadcast_object(encoded.sparkSession, Vocabulary.read(tokenizer))

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.value.decode(ids)

    return encoded.select("doc_id", decode("ids").alias("text"))


def chunk_bounds(texts: Texts) -> np.ndarray:
    """Return chunk offsets: text boundaries, plus character boundaries after a low rolling hash."""
    hashes = texts.data[: texts.offsets[-1]] * np.uint32(_ROLLING_HASH_BASE)
    span = 1
    while span < _ROLLING_HASH_WINDOW:
        hashes = (
            hashes[:-span] * np.uint32(pow(_ROLLING_HASH_BASE, span, 2**32))
            + hashes[span:]
        )
        span *= 2
    cut_points = (
        np.flatnonzero(hashes < 2**32 // MEAN_CHUNK_BYTES) + _ROLLING_HASH_WINDOW
    )
    text_starts = texts.offsets[np.searchsorted(texts.offsets, cut_points, "right") - 1]
    cut_points = cut_points[
        (cut_points - text_starts >= MIN_CHUNK_BYTES)
        & (texts.data[cut_points] & 0xC0 != 0x80)
    ]
    return np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= MIN_CHUNK_BYTES], texts.offsets
    )


def _chunk_and_hash(batch: pa.RecordBatch) -> tuple[Texts, np.ndarray, list[bytes]]:
    texts = Texts.of(batch["text"])
    bounds = chunk_bounds(texts)
    return (
        texts,
        bounds,
        list(map(xxhash.xxh3_128_digest, texts.pieces(bounds[:-1], bounds[1:]))),
    )


def _digest_records(batch: pa.RecordBatch) -> pa.Table:
    texts, bounds, digests = _chunk_and_hash(batch)
    digest_halves = np.frombuffer(b"".join(digests), np.uint64)
    row_indices = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    return pa.table(
        {
            "hash": digest_halves[::2],
            "rest": digest_halves[1::2],
            "key": batch["key"].take(row_indices),
        }
    )


def _rebuild_digests(records: pa.Table, *_groups) -> pa.Table:
    digests = (
        np.column_stack(columns(records, "hash", "rest")).view("V16").ravel().tolist()
    )
    return pa.table({"key": records["key"], "digest": pa.array(digests, pa.binary())})


def _find_duplicate_chunks(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``key, digest, uses`` for the chunks that occur more than once."""
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + MEAN_CHUNK_BYTES)).first()[0] or 0
    )
    duplicates = apply_per_duplicate_hash(
        texts.drop("doc_id"),
        _digest_records,
        _rebuild_digests,
        "key long, digest binary",
        total_bytes / MEAN_CHUNK_BYTES * _DIGEST_RECORD_BYTES,
    )
    return workspace.save(
        duplicates.groupBy("key", "digest").agg(count("*").alias("uses"))
    )


def _get_shared_chunk_tokens(
    texts: DataFrame,
    duplicate_chunks: DataFrame,
    vocabulary: Broadcast,
    workspace: Workspace,
) -> DataFrame:
    """Return ``key, chunks``, listing the digest and tokens of each shared chunk in a text."""
    shared_chunks = workspace.save(
        duplicate_chunks.groupBy("digest").agg(
            F.min("key").alias("key"), count("*").alias("holders")
        )
    )
    assigned_digests = shared_chunks.groupBy("key").agg(
        collect_list("digest").alias("digests")
    )
    source_texts = texts.join(
        save_for_join(assigned_digests.select("key"), workspace), "key", "left_semi"
    )
    encoded = map_texts(
        source_texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(assigned_digests, "key"),
        lambda batch: _encode_shared_chunks(batch, vocabulary.value),
        "digest binary, tokens binary",
    )
    hot_keys = find_hot_keys(shared_chunks, ["digest"], "holders")
    chunk_tokens = salted_join(
        duplicate_chunks.drop("uses"), encoded, ["digest"], "key", hot=hot_keys
    )
    return chunk_tokens.groupBy("key").agg(
        expr("collect_list(struct(digest, tokens)) AS chunks")
    )


def _encode_shared_chunks(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.Table:
    texts, bounds, digests = _chunk_and_hash(batch)
    assigned_digests = set(batch["digests"].flatten().to_pylist())
    chunk_indices = sorted(
        {
            digest: i for i, digest in enumerate(digests) if digest in assigned_digests
        }.values()
    )
    encode_mask = np.zeros(len(digests), bool)
    encode_mask[chunk_indices] = True
    ids = vocabulary.encode_chunks(texts, bounds, encode_mask)
    tokens = vocabulary.split(ids, np.diff(bounds)[encode_mask])
    to_binary_array = partial(pa.array, type=pa.binary())
    return pa.table(
        {
            "digest": to_binary_array([digests[i] for i in chunk_indices]),
            "tokens": to_binary_array(tokens),
        }
    )


def _assemble_token_ids(
    batch: pa.RecordBatch, vocabulary: Vocabulary, round_trip: bool
) -> pa.Table:
    texts, bounds, digests = _chunk_and_hash(batch)
    shared_chunks = flatten_struct_lists(batch["chunks"])[0]
    tokens_by_digest = dict(
        zip(shared_chunks["digest"].to_pylist(), shared_chunks["tokens"].to_pylist())
    )
    is_shared_chunk = np.array([digest in tokens_by_digest for digest in digests], bool)
    shared_tokens = b"".join(
        tokens_by_digest[digest] for digest in digests if digest in tokens_by_digest
    )

    layout = np.empty(texts.offsets[-1], np.int32)
    is_shared_byte = np.repeat(is_shared_chunk, np.diff(bounds))
    layout[is_shared_byte] = vocabulary.lay_out(
        np.frombuffer(shared_tokens, vocabulary.id_type)
    )
    layout[~is_shared_byte] = vocabulary.lay_out(
        vocabulary.encode_chunks(texts, bounds, ~is_shared_chunk)
    )
    _reencode_chunk_boundaries(
        texts, np.setdiff1d(bounds, texts.offsets), layout, vocabulary
    )

    token_starts = np.flatnonzero(layout != NO_TOKEN)
    offsets = (4 * np.searchsorted(token_starts, texts.offsets)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(layout[token_starts].astype("<u4")),
    ]
    ids = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
    decoded = {"decoded": vocabulary.decode(ids)} if round_trip else {}
    return pa.table({"doc_id": batch["doc_id"], "ids": ids, **decoded})


def _reencode_chunk_boundaries(
    texts: Texts, cut_points: np.ndarray, layout: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Re-encode an expanding window of words at each boundary until ``layout`` stops changing."""
    word_bounds = find_word_boundaries(texts, texts.offsets)
    row_indices = np.searchsorted(texts.offsets, cut_points, "right") - 1
    starts, ends = cut_points, cut_points
    while len(row_indices):
        starts = word_bounds.take(np.searchsorted(word_bounds, starts) - 1, mode="clip")
        ends = word_bounds.take(
            np.searchsorted(word_bounds, ends, "right"), mode="clip"
        )
        starts, ends = np.clip(
            [starts, ends], texts.offsets[row_indices], texts.offsets[row_indices + 1]
        )
        row_indices, starts, ends = merge_intervals(row_indices, starts, ends)
        positions = expand_ranges(starts, ends - starts)
        reencoded = vocabulary.lay_out(vocabulary.encode(texts.pieces(starts, ends)))
        changed = np.logical_or.reduceat(
            reencoded != layout[positions], lengths_to_offsets(ends - starts)[:-1]
        )
        layout[positions] = reencoded
        row_indices = row_indices[changed]
        starts = starts[changed]
        ends = ends[changed]

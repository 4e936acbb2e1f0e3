"""An interpolated modified Kneser-Ney model of byte n-grams (Chen and Goodman, 1998).

Byte n-grams need no vocabulary and work for any script. An n-gram of up to seven bytes packs into
an integer key, so there is no hashing, pruning or out-of-vocabulary handling. The model is a
distributed table and is never collected. It is sharded by the last two bytes of context, which
co-locates all orders needed for a prediction (Brants et al., 2007). Documents are scored in blocks,
each of which looks up its distinct n-grams in the shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    shiftright,
    when,
    xxhash64,
)

from linemill.llm.arrays import search_sorted, mix64, lengths_to_offsets, run_offsets
from linemill.llm.parcels import bucket_bytes, deal, serialize_table, deserialize_tables
from linemill.llm.tasks import columns, coalesce_tables, map_partitions, text_batches
from linemill.llm.texts import Texts
from linemill.sinks.workspace import Workspace

# These two bytes never occur in UTF-8, so they are safe to use as start and end markers.
BEGIN, END = b"\xfe", b"\xff"

# Discounts for counts of 1, 2 and 3+, used when the data is too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_NGRAM_BATCH_SIZE = 2**21
_MODEL_ROW_BYTES = 64
_MIN_SHARDS = 16

# Shards are replicated in proportion to the number of blocks to bound the requests per task.
_BLOCKS_PER_COPY = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``grams`` has ``size`` rows of ``n, gram, share, backoff``, ``n <= order``.

    The probability of an n-gram's last byte is its discounted probability (``share``) plus
    ``backoff`` times the probability at the next lower order. N-grams with the same context have
    the same ``backoff`` weight.
    """

    grams: DataFrame
    order: int
    size: int


def train(texts: DataFrame, order: int = 5) -> LanguageModel:
    """Train a model on all n-grams in the ``text`` column. Empty input gives a uniform model."""
    if not 3 <= order <= 7:
        raise ValueError("order must be from 3 to 7")
    spark = texts.sparkSession
    workspace = Workspace(spark, "language-model")
    count_fn = partial(_count_ngrams, order=order, limit=bucket_bytes(spark))
    partial_counts = map_partitions(
        texts.select("text"), count_fn, "gram long, count long"
    )
    counts_by_order = {
        order: workspace.save(
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        )
    }
    for n in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct bytes preceding the n-gram.
        counts_by_order[n] = (
            counts_by_order[n + 1].groupBy((col("gram") % 256**n).alias("gram")).count()
        )
    labelled_counts = (
        counts.withColumn("n", lit(n)) for n, counts in counts_by_order.items()
    )
    counts = workspace.save(reduce(DataFrame.unionByName, labelled_counts))

    frequency_rows = (
        counts.filter("count <= 4").groupBy("n", "count").agg(F.count("*")).collect()
    )
    counts_of_counts = {
        (n, count): num_ngrams for n, count, num_ngrams in frequency_rows
    }
    discount_table = [
        discounts([counts_of_counts.get((n, count), 0) for count in (1, 2, 3, 4)])
        for n in sorted(counts_by_order)
    ]
    discount = lit(discount_table)[col("n") - 1][expr("int(least(count, 3)) - 1")]
    # Each context has at most 256 rows, so window partitions stay small.
    context_window = Window.partitionBy("n", shiftright("gram", 8))
    context_total = F.sum("count").over(context_window)
    ngrams, metrics = workspace.save_measured(
        counts.select(
            "n",
            "gram",
            ((col("count") - discount) / context_total).alias("share"),
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
        ),
        size=F.count("*"),
    )
    workspace.discard(counts_by_order[order], counts)
    return LanguageModel(ngrams, order, metrics["size"])


def discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate one order's three discounts from the number of n-grams with counts 1 to 4."""
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimates = [
            k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return list(FALLBACK_DISCOUNTS)


def perplexities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang`` and the per-byte ``perplexity`` of each document.

    The score covers the full text and its end marker. Null text is treated as empty, so only the
    end marker is scored.
    """
    spark, order = docs.sparkSession, model.order
    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "lang", "text")
    rows = rows.withColumn("key", xxhash64("doc_id", "lang", "text"))
    total_bytes = (
        rows.agg(expr("sum(coalesce(octet_length(text), 0) + 32)")).first()[0] or 0
    )
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / bucket_bytes(spark)),
    )
    num_shards = max(
        _MIN_SHARDS, math.ceil(model.size * _MODEL_ROW_BYTES / bucket_bytes(spark))
    )
    num_replicas = math.ceil(num_blocks * _MIN_SHARDS / (_BLOCKS_PER_COPY * num_shards))

    # Request building and scoring reuse the same shuffle output.
    doc_blocks = deal(rows, pa.table, _assign_uniform_hashes, num_blocks).repartition(
        "bucket"
    )
    requests = doc_blocks.groupBy("bucket").applyInArrow(
        lambda block: _build_shard_requests(block, order, num_shards, num_replicas),
        "shard long, copy long, block int, parcel binary",
    )
    # Every shard needs the unigrams and bigrams (at most 65,792 rows), so replicate them.
    shard_id = _shard_of(shiftright("gram", 8), num_shards)
    target_shards = when(col("n") > 2, array(shard_id)).otherwise(
        expr(f"sequence(0, {num_shards - 1})")
    )
    sharded_model = model.grams.withColumn("shard", explode(target_shards)).withColumn(
        "copy", expr(f"explode(sequence(0L, {num_replicas - 1}L))")
    )
    replies = (
        requests.groupBy("shard", "copy")
        .cogroup(sharded_model.groupBy("shard", "copy"))
        .applyInArrow(_lookup_ngrams, "block int, reply binary")
    )
    return (
        doc_blocks.toDF("home", "parcel")
        .groupBy("home")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(
            lambda block, block_replies: _score_block(block, block_replies, order),
            "doc_id long, lang string, perplexity double",
        )
    )


def _assign_uniform_hashes(rows: pa.Table) -> tuple[np.ndarray, pa.Table]:
    return mix64(columns(rows, "key")[0] + np.arange(len(rows))), rows.drop_columns(
        "key"
    )


def _shard_of(contexts, num_shards: int):
    """Return the shard ID of each context. Accepts a Spark column or a NumPy array."""
    return contexts % 65536 * 40503 % 65537 % num_shards


def _iter_ngrams(
    batch: pa.RecordBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams ending at each byte and each end marker, in chunks of bounded size.

    Each chunk is paired with the offsets of the batch's texts within that chunk.
    """
    texts = Texts.of(batch["text"])
    prefix = BEGIN * (order - 1)
    text_bytes = texts.pieces(texts.offsets[:-1], texts.offsets[1:])
    padded = prefix + (END + prefix).join(text_bytes) + END + bytes(8)
    padded_offsets = lengths_to_offsets(texts.lengths + order)
    is_valid = np.ones(padded_offsets[-1], bool)
    is_valid[np.subtract.outer(padded_offsets[1:], range(1, order))] = False
    windows = np.ndarray(padded_offsets[-1], ">u8", padded, strides=(1,))
    offsets = lengths_to_offsets(texts.lengths + 1)
    for start in range(0, padded_offsets[-1], _NGRAM_BATCH_SIZE):
        chunk = slice(start, start + _NGRAM_BATCH_SIZE)
        ngrams = (windows[chunk].astype(np.uint64) >> (64 - 8 * order)).view(np.int64)[
            is_valid[chunk]
        ]
        yield ngrams, np.clip(offsets, 0, len(ngrams))
        offsets = offsets - len(ngrams)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, limit: int
) -> Iterator[pa.Table]:
    def iter_chunk_counts():
        for batch in text_batches(batches, _NGRAM_BATCH_SIZE):
            for ngrams, _ in _iter_ngrams(batch, order):
                yield pa.table(pa.array(ngrams).value_counts().flatten(), ["gram", "n"])

    for counts in coalesce_tables(iter_chunk_counts(), limit):
        merged = counts.group_by("gram", use_threads=False).aggregate([("n", "sum")])
        yield merged.rename_columns({"n_sum": "count"})


def _block_batches(block: pa.Table) -> Iterator[pa.RecordBatch]:
    for table in coalesce_tables(
        deserialize_tables(block["parcel"]), _NGRAM_BATCH_SIZE // 2
    ):
        yield from table.to_batches()


def _build_shard_requests(
    block: pa.Table, order: int, num_shards: int, num_replicas: int
) -> pa.Table:
    """Split a block's distinct n-grams into sorted, delta-encoded requests, one per shard."""
    distinct_ngrams = np.empty(0, np.int64)
    for batch in _block_batches(block):
        for ngrams, _ in _iter_ngrams(batch, order):
            distinct_ngrams = np.sort(
                np.concatenate([distinct_ngrams, pa.array(ngrams).unique().to_numpy()])
            )
            distinct_ngrams = distinct_ngrams[run_offsets(distinct_ngrams)[:-1]]
    shard_ids = _shard_of(distinct_ngrams >> 8, num_shards)
    sort_idx = np.argsort(shard_ids, kind="stable")
    shard_offsets = run_offsets(shard_ids[sort_idx])
    ngrams_by_shard = np.split(distinct_ngrams[sort_idx], shard_offsets[1:-1])
    block_ids = np.full(len(ngrams_by_shard), block["bucket"][0].as_py())
    return pa.table(
        {
            "shard": shard_ids[sort_idx[shard_offsets[:-1]]],
            "copy": block_ids % num_replicas,
            "block": block_ids.astype(np.int32),
            "parcel": [
                serialize_table(pa.table({"step": np.diff(part, prepend=0)}))
                for part in ngrams_by_shard
            ],
        }
    )


def _lookup_ngrams(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up the requested n-grams at each order and return their -log2 probabilities (bits)."""
    request_tables = list(deserialize_tables(requests["parcel"]))
    ngrams = [np.cumsum(columns(request, "step")[0]) for request in request_tables]
    encoded = pa.array(
        np.concatenate([np.empty(0, np.int64), *ngrams])
    ).dictionary_encode()
    distinct_ngrams = encoded.dictionary.to_numpy()

    orders, model_ngrams, discounted_prob, backoff = columns(
        shard.sort_by("gram"), "n", "gram", "share", "backoff"
    )
    probability = np.full(len(distinct_ngrams), 1 / 256)
    for n in np.unique(orders).tolist():
        order_mask = orders == n
        suffixes = distinct_ngrams % 256**n
        context_idx, context_found = search_sorted(
            model_ngrams[order_mask] >> 8, suffixes >> 8
        )
        ngram_idx, ngram_found = search_sorted(model_ngrams[order_mask], suffixes)
        interpolated = (
            discounted_prob[order_mask][ngram_idx] * ngram_found
            + backoff[order_mask][context_idx] * probability
        )
        probability = np.where(context_found, interpolated, probability)

    bits = (-np.log2(probability)).astype(np.float32)[encoded.indices.to_numpy()]
    bits_by_request = np.split(bits, lengths_to_offsets(list(map(len, ngrams)))[1:-1])
    replies = [
        serialize_table(request.append_column("bits", [part]))
        for request, part in zip(request_tables, bits_by_request)
    ]
    return pa.table(
        {"block": requests["block"], "reply": pa.array(replies, pa.binary())}
    )


def _score_block(block: pa.Table, replies: pa.Table, order: int) -> pa.Table:
    reply_columns = [
        columns(reply, "step", "bits") for reply in deserialize_tables(replies["reply"])
    ]
    lookup_keys = np.concatenate([np.cumsum(deltas) for deltas, _ in reply_columns])
    sort_idx = np.argsort(lookup_keys)
    lookup_keys = lookup_keys[sort_idx]
    bits = np.concatenate([bits for _, bits in reply_columns])[sort_idx]

    scored_batches = []
    for batch in _block_batches(block):
        total_bits = np.zeros(len(batch))
        lengths = np.zeros(len(batch))
        for ngrams, offsets in _iter_ngrams(batch, order):
            encoded = pa.array(ngrams).dictionary_encode()
            ngram_bits = bits[
                np.searchsorted(lookup_keys, encoded.dictionary.to_numpy())
            ].astype(float)
            docs_in_chunk = np.flatnonzero(np.diff(offsets))
            total_bits[docs_in_chunk] += np.add.reduceat(
                ngram_bits[encoded.indices.to_numpy()], offsets[docs_in_chunk]
            )
            lengths += np.diff(offsets)
        perplexity = pa.array(np.exp2(total_bits / lengths))
        scored_batches.append(
            batch.select(["doc_id", "lang"]).append_column("perplexity", perplexity)
        )
    return pa.Table.from_batches(scored_batches)

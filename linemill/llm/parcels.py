"""Batched shuffles for large numbers of small records, such as one per word of a corpus.

Using one Spark row per record would cost several times the size of the record. Instead, each task
partitions its records into buckets and emits one compressed Arrow table (a "parcel") per bucket.
The bucket count scales with the data size, and a task holds one bucket in memory at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from linemill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    find_member_indices,
    run_offsets,
)
from linemill.llm.tasks import (
    columns,
    coalesce_tables,
    map_partitions,
    text_batches,
    release_memory_after,
)
from linemill.settings import get_shuffle_partitions

BUCKET_BYTES = "spark.linemill.bucketBytes"
FAN_OUT = "spark.linemill.parcelFanOut"

# Hashes that occur at least this often in a task's buffered records are salted across buckets.
HOT_KEY_THRESHOLD = 16

HashedRecords = tuple[np.ndarray, pa.Table]

BUNDLE_SCHEMA = "bucket int, bundle binary"
_PARCEL_SCHEMA = "bucket int, parcel binary"


def bucket_bytes(spark: SparkSession) -> int:
    """Return the target uncompressed size, in bytes, of the records a task buffers at once."""
    return int(spark.conf.get(BUCKET_BYTES, str(2**24)))


def bucket_count(spark: SparkSession, total_bytes: float) -> int:
    """Return the bucket count needed to meet the size target and use every shuffle partition."""
    return max(
        get_shuffle_partitions(spark), math.ceil(total_bytes / bucket_bytes(spark))
    )


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_tables(parcels: Iterable[pa.BinaryScalar]) -> Iterator[pa.Table]:
    """Deserialize a column of parcels into Arrow tables."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for parcel in parcels:
        yield pa.ipc.open_stream(parcel.as_py(), options=options).read_all()


def deal(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], pa.Table],
    hash_records: Callable[[pa.Table], HashedRecords],
    num_buckets: int,
) -> DataFrame:
    """Extract records from ``key, text`` batches and hash-partition them into ``bucket, parcel``.

    ``hash_records`` receives all of a task's buffered records and may combine them. It returns the
    records with a 64-bit hash for each, which determines its bucket. Rows are processed in key
    order so that task retries route records identically. If the bucket count would make parcels too
    small, records are first shuffled to bucket ranges and then repartitioned from there.
    """
    max_bytes = bucket_bytes(df.sparkSession)
    spans = _plan_shuffle_hops(df.sparkSession, num_buckets)

    def to_parcels(batches):
        for records in coalesce_tables(
            map(extract_records, text_batches(batches)), max_bytes
        ):
            yield _build_parcels(
                _with_bucket(*hash_records(records), num_buckets), spans[0]
            )

    return _forward_parcels(
        map_partitions(df.sortWithinPartitions("key"), to_parcels, _PARCEL_SCHEMA),
        spans,
    )


def _plan_shuffle_hops(spark: SparkSession, num_buckets: int) -> list[int]:
    """Return the number of buckets per parcel at each shuffle hop, ending with 1."""
    fan_out = int(spark.conf.get(FAN_OUT, "16384"))
    spans = [1]
    while spans[0] * fan_out < num_buckets:
        spans.insert(0, spans[0] * (math.isqrt(fan_out - 1) + 1))
    return spans


def _forward_parcels(parcels: DataFrame, spans: list[int]) -> DataFrame:
    """Shuffle first-hop parcels through the remaining hops and return the final parcels."""
    max_bytes = bucket_bytes(parcels.sparkSession)

    def rebucket(batches, span):
        tables = (
            table for batch in batches for table in deserialize_tables(batch["parcel"])
        )
        return (
            _build_parcels(records, span)
            for records in coalesce_tables(tables, max_bytes)
        )

    for prev_span, span in pairwise(spans):
        salted = parcels.withColumn("lane", spark_partition_id() % prev_span)
        shuffled = salted.repartition("bucket", "lane").sortWithinPartitions("bucket")
        parcels = map_partitions(shuffled, partial(rebucket, span=span), _PARCEL_SCHEMA)
    return parcels


def _with_bucket(hashes: np.ndarray, records: pa.Table, num_buckets: int) -> pa.Table:
    return records.append_column(
        "bucket", [(hashes % np.uint64(num_buckets)).astype(np.int32)]
    )


def _build_parcels(records: pa.Table, span: int) -> pa.Table:
    """Build one parcel for each non-empty range of ``span`` buckets."""
    range_ids = columns(records, "bucket")[0] // span
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    records = (records if span > 1 else records.drop_columns("bucket")).take(order)
    range_ids = range_ids[order]
    offsets = run_offsets(range_ids)
    parcels = [
        serialize_table(records[start:end])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return pa.table(
        {"bucket": range_ids[offsets[:-1]], "parcel": pa.array(parcels, pa.binary())}
    )


def apply_per_bucket(
    parcels: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Deserialize each bucket's parcels into a single table and apply ``func`` to it."""

    def process_bucket(group):
        return release_memory_after(
            func(pa.concat_tables(deserialize_tables(group["parcel"])).combine_chunks())
        )

    return parcels.groupBy("bucket").applyInArrow(process_bucket, schema)


def apply_per_document(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, total_bytes: float
) -> DataFrame:
    """Hash-partition plain Spark rows by ``key`` and apply ``func`` to each bucket."""
    bucket = pmod(xxhash64("key"), lit(bucket_count(df.sparkSession, total_bytes)))
    grouped = df.withColumn("bucket", bucket).groupBy("bucket")
    return grouped.applyInArrow(lambda group: release_memory_after(func(group)), schema)


def apply_per_duplicate_hash(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], pa.Table],
    func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    total_bytes: float,
) -> DataFrame:
    """Group records by hash, drop hashes that occur only once, and apply ``func`` to each bucket.

    Records must have ``hash`` and ``key`` columns. ``func`` receives a bucket's remaining records,
    their group offsets, and a hot-key flag per group. A flagged group holds only some of a hot
    key's records, with the rest salted across other buckets. All other groups are complete.
    """
    num_buckets = bucket_count(df.sparkSession, total_bytes)
    parcels = deal(df, extract_records, _salt_hot_keys, num_buckets)
    return apply_per_bucket(
        parcels, lambda records: func(*_group_duplicate_hashes(records)), schema
    )


def apply_per_duplicate_hash_and_document(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], pa.Table],
    duplicate_func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    document_func: Callable[[pa.Table], pa.Table],
    schema: str,
    total_bytes: float,
) -> DataFrame:
    """Apply ``duplicate_func`` to duplicate hash groups, then ``document_func`` to the results.

    Equivalent to :func:`apply_per_duplicate_hash` followed by :func:`apply_per_document`, but the
    intermediate results are also shuffled as parcels and never become individual Spark rows.
    """
    num_buckets = bucket_count(df.sparkSession, total_bytes)
    spans = _plan_shuffle_hops(df.sparkSession, num_buckets)

    def apply_and_rebucket(*group_args):
        results = duplicate_func(*group_args)
        return _build_parcels(
            _with_bucket(mix64(*columns(results, "key")), results, num_buckets),
            spans[0],
        )

    parcels = apply_per_duplicate_hash(
        df, extract_records, apply_and_rebucket, _PARCEL_SCHEMA, total_bytes
    )
    return apply_per_bucket(_forward_parcels(parcels, spans), document_func, schema)


def bundle_records(records: np.ndarray, num_buckets: int) -> pa.Table:
    """Hash-partition a structured array by ``key`` into a table with :data:`BUNDLE_SCHEMA`.

    A bundle holds the raw bytes of its records. Unlike a parcel, it needs no header or separate
    serialization call, so it never costs more than one row per record, even for small buckets.
    """
    bucket_ids = (mix64(records["key"]) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    byte_offsets = (offsets * records.itemsize).astype(np.int32)
    data = records.take(order).tobytes()
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    bundles = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.table(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32), "bundle": bundles}
    )


def apply_per_bundled_bucket(
    bundles: DataFrame,
    layout: np.dtype,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Decode the output of :func:`bundle_records` and apply ``func`` to each bucket's records."""

    def process_bucket(group):
        records = np.frombuffer(b"".join(group["bundle"].to_pylist()), layout)
        records = pa.table({name: records[name].copy() for name in layout.names})
        return func(records)

    return bundles.groupBy("bucket").applyInArrow(
        lambda group: release_memory_after(process_bucket(group)), schema
    )


def _salt_hot_keys(records: pa.Table) -> HashedRecords:
    hashes, keys = columns(records, "hash", "key")
    sorted_hashes = np.sort(hashes)
    shifted = sorted_hashes[HOT_KEY_THRESHOLD - 1 :]
    hot_indices = find_member_indices(
        hashes, np.unique(shifted[shifted == sorted_hashes[: len(shifted)]])
    )
    is_hot = np.zeros(len(hashes), bool)
    is_hot[hot_indices] = True
    # Leave one record per hot key unsalted so the group in its original bucket is flagged as hot.
    salted_indices = np.delete(
        hot_indices, np.unique(hashes[hot_indices], return_index=True)[1]
    )
    salted_hashes = hashes.copy()
    salted_hashes[salted_indices] += mix64(keys[salted_indices] + salted_indices)
    return salted_hashes, records.append_column("crowded", pa.array(is_hot))


def _group_duplicate_hashes(
    records: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    hashes, is_hot = columns(records, "hash", "crowded")
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    group_sizes = np.diff(offsets)
    is_hot_group = np.zeros(len(group_sizes), bool)
    is_hot_group[
        np.searchsorted(offsets, np.flatnonzero(is_hot[order]), "right") - 1
    ] = True
    is_duplicate = is_hot_group | (group_sizes > 1)
    records = records.drop_columns("crowded").take(
        order[np.repeat(is_duplicate, group_sizes)]
    )
    return (
        records,
        lengths_to_offsets(group_sizes[is_duplicate]),
        is_hot_group[is_duplicate],
    )

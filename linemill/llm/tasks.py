"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from linemill.llm.arrays import lengths_to_offsets, split_by_load

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Sized so that arrays with one element per byte of text fit in the CPU cache.
BATCH_BYTES = 2**19

_ROW_OVERHEAD = 32
_RESULT_BATCH_BYTES = 2**19
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that serializes ``value`` with its class definition and unpickles as ``value`` itself."""

    value: object

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Workers reuse it and its cached state across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def prefer_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 4 MB, unless the session already sets it.

    Several copies of each batch are held in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 2**22)


def release_memory() -> None:
    """Return this worker's freed memory to the operating system.

    Workers are reused across tasks, and each allocator would otherwise retain its peak allocation.
    This also switches Arrow to NumPy's allocator, so that either can reuse memory the other frees.
    Only Arrow's readers and writers keep using its original allocator.
    """
    for backend in pa.supported_memory_backends():
        getattr(pa, f"{backend}_memory_pool")().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        pa.set_memory_pool(pa.system_memory_pool())
        malloc_trim(0)


def release_executor_memory(spark: SparkSession) -> None:
    """Trigger JVM garbage collection on the executors, using one short task per core.

    Only a full GC shrinks the heap immediately and frees the off-heap buffers and generated classes
    held by unreachable objects from earlier jobs. Python workers compete for that memory.
    """
    one_per_core = spark.range(spark.sparkContext.defaultParallelism)
    one_per_core.selectExpr("reflect('java.lang.System', 'gc')").collect()


def _split_result_batches(result: pa.Table) -> list[pa.RecordBatch]:
    """Split a result into batches, as the executor buffers each off-heap and retains that memory."""
    return result.to_batches(
        len(result) * _RESULT_BATCH_BYTES // (result.nbytes + 1) + 1
    )


def release_memory_after(result: pa.Table) -> pa.Table:
    """Release a grouped operation's working memory and return its result in small batches."""
    release_memory()
    return pa.Table.from_batches(_split_result_batches(result), result.schema)


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]],
    schema,
) -> DataFrame:
    """Apply ``work`` to each partition, mapping its record batches to a stream of tables."""
    prefer_small_batches(rows.sparkSession)

    def process_partition(batches):
        for table in work(batches):
            yield from _split_result_batches(table)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], pa.Table],
    schema,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``work`` to batches of whole rows containing about ``limit`` bytes of ``text``."""
    return map_partitions(
        rows, lambda batches: map(work, text_batches(batches, limit)), schema
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``limit`` bytes of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in split_by_load(lengths.astype(np.int64) + _ROW_OVERHEAD, limit):
            yield batch[chunk]


def coalesce_tables(tables: Iterable[pa.Table], limit: int) -> Iterator[pa.Table]:
    """Concatenate consecutive tables until their combined size reaches ``limit`` bytes."""
    pending, pending_bytes = [], 0
    for table in filter(len, tables):
        pending.append(table)
        pending_bytes += table.nbytes
        if pending_bytes >= limit:
            combined = pa.concat_tables(pending).combine_chunks()
            pending = []
            pending_bytes = 0
            yield combined
    if pending:
        yield pa.concat_tables(pending).combine_chunks()


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def nest_by_row(row_ids: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """Group ``values`` into ``rows`` lists, one per row. They must be sorted by ``row_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, range(rows + 1)).astype(np.int32), values
    )


def flatten_struct_lists(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Table, np.ndarray]:
    """Flatten a list-of-structs column into a table and per-row offsets, treating null as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pa.Table.from_struct_array(lists.flatten()), lengths_to_offsets(lengths)

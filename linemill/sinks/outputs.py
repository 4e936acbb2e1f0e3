"""Writers for job results.

A rerun replaces the previous output using Spark's overwrite save mode. The target path is rejected
unless it is empty or is the output folder of a Spark job.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, concat_ws, monotonically_increasing_id, when

from linemill import files
from linemill.settings import overridden

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_BYTE_ORDER_MARK = chr(0xFEFF)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    # Let adaptive query execution size the cached partitions, as it does for any other result.
    aqe_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True}
    with overridden(rows.sparkSession, aqe_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but persist to disk only, leaving memory free for execution."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def build_overwrite_writer(
    rows: DataFrame, path: str, mark_success: bool = True
) -> DataFrameWriter:
    """Return a writer that overwrites ``path`` and, by default, writes a ``_SUCCESS`` marker."""
    files.require_safe_overwrite(rows.sparkSession, path)
    return rows.write.mode("overwrite").option(_MARK_SUCCESS, mark_success)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    build_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_lines(rows: DataFrame, line: Column, path: str) -> None:
    """Write one line per row and one file per partition, preserving row order."""
    # Readers strip a file's leading BOM, so add a second one if the first line starts with a BOM.
    is_first_row = monotonically_increasing_id() % 2**33 == 0
    extra_bom = when(
        is_first_row & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    lines = rows.select(line.cast("string").alias("line")).select(
        concat_ws("", extra_bom, "line")
    )
    build_overwrite_writer(lines, path).text(path)


def write_report(
    rows: DataFrame,
    line: Column,
    path: str,
    order: Sequence[str | Column] = (),
    parts: int = 1,
) -> None:
    """Write a text report sorted by ``order``. Upstream stages still run in parallel.

    By default, a single task writes one file regardless of size. For large reports, increase
    ``parts`` to write several files, which form the report when read in file name order.
    """
    if parts < 1:
        raise ValueError(f"parts must be positive, but is {parts}")
    if order:
        rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    else:
        rows = rows.repartition(parts)
    write_lines(rows, line, path)

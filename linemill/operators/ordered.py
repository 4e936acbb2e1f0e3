"""Skew-resistant window functions: running totals, row numbers and lag.

A standard window sorts each group in one task. This module hash-samples a bounded number of rows
as range boundaries that split groups into consecutive blocks. Groups get boundaries in proportion
to their size, so small groups are rarely split. Windows run per block, with the required values
carried over from preceding blocks. Results are exact regardless of where the boundaries fall.

Ordering is ascending and must be unique within each group. Callers that know the largest group's
size can pass ``max_group_size`` to skip splitting when it is unnecessary.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from linemill.functions.frames import prevent_filter_pushdown
from linemill.operators.skew import fits_one_task
from linemill.settings import get_shuffle_partitions, get_slice_rows

# Limits on the number of range boundaries per shuffle partition and per slice of rows.
_BOUNDARIES_PER_PARTITION = 8
_BOUNDARIES_PER_SLICE = 10


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``amounts``."""
    cumulative = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if fits_one_task(df, max_group_size):
        group_window = cumulative.partitionBy(*keys)
        return df.withColumns(
            {name: F.sum(value).over(group_window) for name, value in amounts.items()}
        )

    blocks = _with_blocks(df, keys, order).drop("_is_cut")
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only groups with a boundary are included, so this has at most two rows per boundary.
    offsets = (
        blocks.filter("_has_cuts")
        .groupBy(*keys, "_block")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            "_block",
            struct(*(F.sum(n).over(preceding).alias(n) for n in amounts)),
        )
        .toDF(*keys, "_block", "_carried")
    )
    block_window = cumulative.partitionBy(*keys, "_block")
    totals = (
        (
            F.sum(amount).over(block_window) + coalesce(col("_carried")[name], lit(0))
        ).alias(name)
        for name, amount in amounts.items()
    )
    joined = blocks.join(broadcast(offsets), [*keys, "_block"], "left")
    return joined.select(*df.columns, *totals)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(df, keys, order, {output_col: lit(1)}, max_group_size)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each group, or null for the first row."""
    if fits_one_task(df, max_group_size):
        return df.withColumn(
            output_col, lag(value_col).over(Window.partitionBy(*keys).orderBy(*order))
        )

    # A boundary row starts a block, so copy it to the end of the previous block to compute its lag.
    copies = expr("explode(if(_is_cut, array(0, 1), array(0)))")
    block_window = Window.partitionBy(*keys, col("_block") - col("_copy")).orderBy(
        *order
    )
    return (
        _with_blocks(df, keys, order)
        .withColumn("_copy", copies)
        .withColumn(output_col, lag(value_col).over(block_window))
        .filter("NOT _is_cut OR _copy = 1")
        .select(*df.columns, output_col)
    )


def _with_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_block``, the number of the group's range boundaries at or before the row."""
    max_boundaries = _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    with_sort_key = df.withColumn("_point", struct(*order))
    boundaries = _sample_range_boundaries(with_sort_key, keys, max_boundaries)
    blocks = with_sort_key.join(broadcast(boundaries), list(keys), "left").withColumn(
        "_block", lit(0)
    )
    # Unroll the binary search so that it stays in generated code.
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        next_block = (
            f"if(get(_cuts, _block + {step - 1}) <= _point, _block + {step}, _block)"
        )
        blocks = blocks.withColumn("_block", expr(next_block))
    blocks = blocks.select(
        *df.columns,
        "_block",
        expr("_cuts IS NOT NULL AS _has_cuts"),
        expr("get(_cuts, _block - 1) <=> _point AS _is_cut"),
    )
    # Pushing a join key filter down through the search would triple its expression at every step.
    return prevent_filter_pushdown(blocks, "_block")


def _sample_range_boundaries(
    df: DataFrame, keys: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Sample sorted ``_cuts`` per group, one from each of up to ``max_boundaries`` hash buckets."""
    sample_interval = max(1, get_slice_rows(df.sparkSession) // _BOUNDARIES_PER_SLICE)
    hashed = df.select(xxhash64(*keys, "_point").alias("_draw"), *keys, "_point")
    return (
        prevent_filter_pushdown(hashed, "_draw")
        .filter(f"_draw % {sample_interval} = 0")
        .groupBy(expr(f"pmod(_draw div {sample_interval}, {max_boundaries})"))
        .agg(F.min(struct(*hashed.columns)).alias("_drawn"))
        .select("_drawn.*")
        .groupBy(*keys)
        .agg(sort_array(collect_list("_point")).alias("_cuts"))
    )

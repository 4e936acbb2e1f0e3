"""Salted joins for skewed keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
That excludes the most common case here, joining rows to their own aggregate, so hot keys are
salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from linemill.functions.frames import prevent_filter_pushdown
from linemill.settings import get_shuffle_partitions, get_slice_rows

# Cap the broadcast of hot keys at the greater of a fixed limit and a per-shuffle-partition limit.
# Keys beyond the cap are joined unsalted; each has under a quarter of an average task's rows.
MAX_HOT_KEYS = 20_000
HOT_KEYS_PER_PARTITION = 4

SALT_COLUMN = "_slice"

# Enough samples to estimate the row count of a key at the skew threshold to within about 5%.
_SAMPLED_ROWS_PER_SLICE = 400


def find_hot_keys(
    key_loads: DataFrame,
    keys: Sequence[str],
    load_col: str | Column,
    load_per_bucket: int | None = None,
) -> DataFrame:
    """Return the keys that need multiple salt buckets, with the bucket count in ``_slices``.

    ``key_loads`` must have one row per key, with its load given by ``load_col``.
    """
    spark = key_loads.sparkSession
    load_per_bucket = load_per_bucket or get_slice_rows(spark)
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = least(ceil(col("_load") / load_per_bucket), lit(4 * num_partitions))
    return (
        key_loads.select(
            *keys,
            (col(load_col) if isinstance(load_col, str) else load_col).alias("_load"),
        )
        .filter(col("_load") > load_per_bucket)
        .orderBy(desc("_load"), *keys)
        .limit(max(MAX_HOT_KEYS, HOT_KEYS_PER_PARTITION * num_partitions))
        .select(*keys, num_buckets.cast("int").alias("_slices"))
    )


def add_salt(
    df: DataFrame, hot: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Assign each row to a salt bucket of its key. The salt is deterministic across retries."""
    salt = coalesce(pmod(xxhash64(spread_by), "_slices").cast("int"), lit(0))
    return (
        df.join(broadcast(hot), list(keys), "left")
        .withColumn(SALT_COLUMN, salt)
        .drop("_slices")
    )


def replicate_across_salts(
    df: DataFrame, hot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row across all salt buckets of its key."""
    all_salts = expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    return (
        df.join(broadcast(hot), list(keys), "left")
        .withColumn(SALT_COLUMN, all_salts)
        .drop("_slices")
    )


def _estimate_hot_keys(df: DataFrame, keys: Sequence[str], spread_by: str) -> DataFrame:
    sample_weight = max(1, get_slice_rows(df.sparkSession) // _SAMPLED_ROWS_PER_SLICE)
    # Sample after the input's last shuffle to reuse it; sampling before it would repeat the scan.
    sample = prevent_filter_pushdown(df, spread_by).filter(
        xxhash64(*keys, spread_by) % sample_weight == 0
    )
    return find_hot_keys(
        sample.groupBy(*keys).agg(F.sum(lit(sample_weight)).alias("_rows")),
        keys,
        "_rows",
    )


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the most frequent key."""
    counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    return counts.agg(F.max("_rows")).first()[0] or 0


def fits_one_task(df: DataFrame, largest: int | None) -> bool:
    """Return whether ``largest``, an optional upper bound on rows per key, rules out hot keys."""
    return largest is not None and largest <= get_slice_rows(df.sparkSession)


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of a skewed left side.

    ``spread_by`` is the column of ``skewed_df`` hashed into the salt, and should distinguish rows
    with the same key. Hot keys are estimated from a sample of ``skewed_df`` unless ``hot`` provides
    the result of :func:`find_hot_keys`. If the maximum row count per key is known, pass it as
    ``largest`` to skip unnecessary salting.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if fits_one_task(skewed_df, largest):
        return skewed_df.join(other_df, list(keys), how)
    if hot is None:
        hot = _estimate_hot_keys(skewed_df, keys, spread_by)
    left = add_salt(skewed_df, hot, keys, spread_by)
    right = replicate_across_salts(other_df, hot, keys)
    return left.join(right, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)

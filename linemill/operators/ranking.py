"""Top-N, ranking and exact quantile operators that never send a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, when, xxhash64

from linemill.settings import get_shuffle_partitions


def top_n(df: DataFrame, count: str, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the highest count, breaking ties by highest key.

    ``position`` numbers them from 1 in ascending order, so the top row comes last.
    """
    if n < 0:
        raise ValueError(f"n must not be negative, but is {n}")
    top_rows = df.orderBy(desc(count), desc(key)).limit(n)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(count, key))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Spark's window group limit optimization keeps ``n`` rows per group in each task before the
    shuffle, but only up to a threshold on ``n``. Above it, a salted first pass does the same.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn("place", row_number).filter(col("place") <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, *keys, xxhash64(*df.columns) % get_shuffle_partitions(spark)
        )
    return limit_per_group(df, *keys)


def with_rank_stats(df: DataFrame, count: str) -> DataFrame:
    """Add global rank statistics based on ``count``, a column of occurrence counts.

    Adds ``rows_below`` and ``sum_below``, over the rows with a strictly smaller count, and
    ``rows_total`` and ``sum_total``. They come from a histogram of the counts, which is safe to
    sort in one task and to broadcast: k distinct counts require at least k(k - 1)/2 occurrences,
    so even 10^13 occurrences produce under 5 million rows.
    """
    preceding_window = Window.orderBy(count).rowsBetween(Window.unboundedPreceding, -1)
    total_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    occurrences = col("_rows") * col(count)
    histogram = (
        df.groupBy(count)
        .agg(F.count("*").alias("_rows"))
        .select(
            count,
            coalesce(F.sum("_rows").over(preceding_window), lit(0)).alias("rows_below"),
            coalesce(F.sum(occurrences).over(preceding_window), lit(0)).alias(
                "sum_below"
            ),
            F.sum("_rows").over(total_window).alias("rows_total"),
            F.sum(occurrences).over(total_window).alias("sum_total"),
        )
    )
    return df.join(broadcast(histogram), count)


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative and total counts required by :func:`percentile` and :func:`median`.

    ``histogram`` must contain ``keys``, ``value_col`` and ``count``. The values must come from a
    bounded range, such as minutes of a day or calendar days. Nulls are excluded from the quantiles.
    """
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("count")))
    return histogram.withColumns(
        {
            "_up_to": non_null_count.over(running_window),
            "_known": non_null_count.over(total_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile.

    This is the smallest value with at least ``percent`` percent of the group at or below it.
    """
    return F.min(when(col("_up_to") * 100 >= col("_known") * percent, col(value_col)))


def median(value_col: str) -> Column:
    """Return an aggregate expression for the median, averaging the middle two for even counts."""
    upper_median = F.min(when(col("_up_to") * 2 > col("_known"), col(value_col)))
    return (percentile(value_col, 50) + upper_median) / 2

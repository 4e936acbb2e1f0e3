"""Tests for the join, window and ranking operators that handle skewed keys."""

import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lag, lit, spark_partition_id

from linemill.operators import ordered, ranking, skew
from linemill.operators.graph.iteration import pinned
from linemill.settings import overridden
from linemill.sinks.workspace import Workspace
from tests.support import assert_rows

NUM_ROWS = 900


@pytest.fixture
def rows(spark, as_if_large):
    """Return a skewed DataFrame where a third of the rows share one key and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 0 THEN string(id % 200) END AS key"
    return spark.range(NUM_ROWS).selectExpr(
        key_expr, "id", "id * 7919 % 101 - 50 AS amount"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("1", 3), ("x", 4)], "key string, n int"
    )
    expected = rows.join(lookup_df, "key", how).collect()
    assert_rows(skew.salted_join(rows, lookup_df, ["key"], "id", how), expected)


def test_add_salt_distributes_hot_key_evenly(rows):
    hot_keys_df = skew.find_hot_keys(rows.groupBy("key").count(), ["key"], "count")
    assert skew.get_max_group_size(rows, ["key"]) == NUM_ROWS / 3
    salted_df = skew.add_salt(rows, hot_keys_df, ["key"], "id")
    assert skew.get_max_group_size(salted_df, ["key", skew.SALT_COLUMN]) < NUM_ROWS / 20


@pytest.mark.parametrize("partitions, salted", [(3, 20_000), (6000, 24_000)])
def test_hot_key_limit_scales_with_shuffle_partitions(spark, partitions, salted):
    key_counts_df = spark.range(30_000).withColumn("count", lit(10**6))
    with overridden(spark, {"spark.sql.shuffle.partitions": partitions}):
        hot_keys_df = skew.find_hot_keys(key_counts_df, ["id"], "count")
    assert hot_keys_df.count() == salted


def test_pinned_salts_hot_key_and_restores_session(spark, rows):
    original_conf = spark.conf.getAll
    counts_df = rows.groupBy("key").count()
    with pinned(rows, "key", "id", Workspace(spark, "test")) as pinned_table:
        assert (
            skew.get_max_group_size(pinned_table.rows, ["key", skew.SALT_COLUMN])
            < NUM_ROWS / 4
        )
        assert_rows(
            pinned_table.join(counts_df).drop(skew.SALT_COLUMN),
            rows.join(counts_df, "key").collect(),
        )
    assert spark.conf.getAll == original_conf
    assert not pinned_table.rows.storageLevel.useMemory


@pytest.mark.parametrize("largest", [None, 1])
def test_running_totals_and_lag_match_window_functions(rows, largest):
    order_by = ["amount", "id"]
    window = Window.partitionBy("key").orderBy("amount", "id")
    totals_df = ordered.with_running_totals(
        rows, ["key"], order_by, {"total": col("amount")}, largest
    )
    assert_rows(totals_df, rows.select("*", F.sum("amount").over(window)).collect())
    lagged_df = ordered.with_lag(rows, ["key"], order_by, "id", "earlier", largest)
    assert_rows(lagged_df, rows.select("*", lag("id").over(window)).collect())


def test_row_number_distributes_hot_key_across_partitions(spark, rows):
    conf = {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 12}
    with overridden(spark, conf):
        numbered_df = ordered.with_row_number(rows, ["key"], ["id"], "n")
        result_rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    hot_rows = [row for row in result_rows if row.key == "hot"]
    assert all(row.n == row.id / 3 + 1 for row in hot_rows)
    assert len({row.task for row in hot_rows}) >= 6


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_per_group_above_and_below_window_group_limit_threshold(
    spark, rows, threshold
):
    order_by = [desc("amount"), "id"]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    expected = [row for row in rows.select("*", row_number).collect() if row[-1] <= 3]
    with overridden(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        assert_rows(ranking.top_per_group(rows, ["key"], order_by, 3), expected)


def test_tied_values_get_same_rank_stats(spark):
    counts_df = spark.createDataFrame([(0,), (1,), (1,), (3,)], "n long")
    expected = [(0, 0, 0, 4, 5), (1, 1, 0, 4, 5), (1, 1, 0, 4, 5), (3, 3, 2, 4, 5)]
    assert_rows(ranking.with_rank_stats(counts_df, "n"), expected)


def test_histogram_medians_are_exact(rows):
    histogram_df = ranking.with_cumulative_counts(
        rows.groupBy("key", "amount").count(), ["key"], "amount"
    )
    groups = rows.groupBy("key").agg(collect_list("amount")).collect()
    assert_rows(
        histogram_df.groupBy("key").agg(
            ranking.median("amount"), ranking.percentile("amount", 50)
        ),
        [
            (key, float(statistics.median(amounts)), statistics.median_low(amounts))
            for key, amounts in groups
        ],
    )

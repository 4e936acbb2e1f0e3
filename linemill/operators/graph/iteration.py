"""Helpers for iterative algorithms that repeatedly join updated state to the same edges."""

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from linemill.operators.skew import (
    SALT_COLUMN,
    find_hot_keys,
    salted_join,
    replicate_across_salts,
    add_salt,
)
from linemill.settings import with_session_conf, get_slice_rows
from linemill.sinks.outputs import cached
from linemill.sinks.workspace import Workspace

# Target range of edges per partition, subject to the cap on the partition count.
MIN_PARTITION_LOAD = 50_000
MAX_PARTITION_LOAD = 4_000_000
MAX_PARTITIONS = 100_000

# Prune converged pages once the fraction of active pages drops to this threshold.
COMPACTION_THRESHOLD = 0.6

# Range of hops batched into one Spark job; the stride grows as the iteration proceeds.
MIN_STRIDE, MAX_STRIDE = 4, 16

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionedCache:
    """A cached DataFrame partitioned by ``key``, with hot keys salted across slices."""

    rows: DataFrame
    key: str
    hot: DataFrame | None
    strategy: str
    load: int

    def join(self, values: DataFrame) -> DataFrame:
        """Inner join to ``values`` (at most one row per key) without shuffling the cached rows."""
        if self.hot is None:
            return self.rows.join(values.hint(self.strategy), self.key)
        replicated = replicate_across_salts(values, self.hot, [self.key])
        return self.rows.join(replicated.hint(self.strategy), [self.key, SALT_COLUMN])


def get_iteration_partitions(spark: SparkSession, load: int) -> int:
    """Return the partition count for iterating over ``load`` edges."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(load / MIN_PARTITION_LOAD)
    )
    return min(
        max(2, parallelism, math.ceil(load / MAX_PARTITION_LOAD)), MAX_PARTITIONS
    )


def get_max_slice_load(spark: SparkSession, load: int) -> int:
    """Return the maximum edges per key before salting, given ``load`` edges in total."""
    return max(
        get_slice_rows(spark), load // (2 * get_iteration_partitions(spark, load))
    )


@contextmanager
def pinned(
    rows: DataFrame,
    key: str,
    spread_by: str,
    work: Workspace,
    loads: DataFrame | None = None,
) -> Iterator[PartitionedCache]:
    """Repartition ``rows`` once and cache them for reuse across iterations.

    Joins against the cache run in a dedicated session whose shuffle partition count matches the
    cache. Values aggregated by page are therefore co-partitioned for the next join, and each
    iteration needs one shuffle. ``loads`` supplies each key's workload as ``count`` when that
    differs from its row count. Results needed after the ``with`` block must be saved
    inside it.
    """
    spark = rows.sparkSession
    loads = rows.groupBy(key).count() if loads is None else loads
    total_load, max_key_load = (
        value or 0 for value in loads.agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = get_iteration_partitions(spark, total_load)
    # A hash join must hold a partition's values in memory, whereas a sort-merge join can spill.
    strategy = (
        "shuffle_hash" if total_load <= num_partitions * MAX_PARTITION_LOAD else "merge"
    )

    max_slice_load = get_max_slice_load(spark, total_load)
    hot_keys, partition_cols = None, [key]
    if max_key_load > max_slice_load:
        hot_keys = work.save(find_hot_keys(loads, [key], "count", max_slice_load))
        partition_cols = [key, SALT_COLUMN]
        rows = add_salt(rows, hot_keys, [key], spread_by)
    conf = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": False,
        # Lets all iterations reuse the same generated class.
        "spark.sql.codegen.useIdInClassName": False,
    }
    with cached(
        with_session_conf(rows, conf).repartition(num_partitions, *partition_cols)
    ) as cached_rows:
        yield PartitionedCache(cached_rows, key, hot_keys, strategy, total_load)


def advance_frontier(
    state: DataFrame,
    edges: DataFrame,
    aggregate_messages: Callable[[DataFrame], DataFrame],
    pending_expr: str,
    work: Workspace,
    goes_on: str = "fresh",
) -> DataFrame:
    """Send messages along ``edges`` from ``page`` to ``other`` until no page matches ``goes_on``.

    ``state`` has one row per ``page``; the ``fresh`` rows form the frontier. ``aggregate_messages``
    receives one row per frontier edge plus a self-message per page, and returns the next state.
    A page has converged once it is not fresh and the SQL predicate ``pending_expr`` is false.
    Converged pages and their edges are pruned, so a hop's cost scales with the active subgraph.
    """
    state, metrics = work.save_measured(state, active=count("*"))
    converged = []
    compacted_edges = None
    stride = MIN_STRIDE
    while True:
        num_pages = metrics["active"]
        self_loops = state.selectExpr("page", "page AS other")
        all_edges = edges.unionByName(self_loops, allowMissingColumns=True)
        with pinned(all_edges, "page", "other", work) as edge_cache:
            initial_state, should_compact = state, False
            while not should_compact:
                logger.info("%d hops over %d pages and links", stride, edge_cache.load)
                previous_state = state
                for _ in range(stride):
                    state = aggregate_messages(
                        edge_cache.join(state).filter("fresh OR page = other")
                    )
                state, metrics = work.save_measured(
                    state,
                    going=count_if(expr(goes_on)),
                    active=count_if(expr(f"fresh OR {pending_expr}")),
                )
                # Keep the initial state in case the cached rows have to be recomputed from it.
                work.discard(
                    None if previous_state is initial_state else previous_state
                )
                if not metrics["going"]:
                    work.discard(initial_state, compacted_edges)
                    return reduce(DataFrame.unionByName, converged, state)
                stride = min(stride + 2, MAX_STRIDE)
                is_large = edge_cache.load > get_slice_rows(work.spark)
                should_compact = (
                    is_large and metrics["active"] <= COMPACTION_THRESHOLD * num_pages
                )

            converged.append(state.filter(f"NOT (fresh OR {pending_expr})"))
            state = state.filter(f"fresh OR {pending_expr}")
            active_edges = edge_cache.join(state.select("page")).filter("page != other")
            receivers = state.filter(pending_expr).selectExpr("page AS other")
            edges = work.save(
                salted_join(active_edges, receivers, ["other"], spread_by="page")
            )
        work.discard(initial_state, compacted_edges)
        compacted_edges = edges

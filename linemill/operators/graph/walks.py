"""Iterative graph algorithms: HITS, shortest paths, reach estimation and dead-end removal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_union_agg,
    least,
    lit,
)

from linemill.operators.graph.edges import explode_edges, edges_with_self_loops
from linemill.operators.graph.iteration import advance_frontier, pinned
from linemill.operators.ordered import with_running_totals
from linemill.operators.skew import salted_join
from linemill.sinks.workspace import Workspace

# HITS iterations between normalizations; small enough to prevent the sums from overflowing.
_ROUNDS_PER_RESCALE = 5

_IS_REMOVAL_CANDIDATE = "(remaining > 0 AND NOT stays)"


def hubs_and_authorities(adjacency: DataFrame, rounds: int = 10) -> DataFrame:
    """Compute HITS scores as ``page, hub, authority`` over distinct edges, excluding self-loops.

    Each score sums to 1. Normalization preserves ratios, so it is applied only when saving scores.
    """
    if rounds < 1:
        raise ValueError(f"rounds must be positive, but is {rounds}")
    work = Workspace(adjacency.sparkSession, "hubs")
    graph = work.save(edges_with_self_loops(adjacency))
    pages = work.save(graph.filter("src = dst").select("src"))
    edges = graph.filter("src != dst")
    checkpoints = []

    def save_and_normalize(scores: DataFrame) -> DataFrame:
        saved, metrics = work.save_measured(scores, total=F.sum("score"))
        checkpoints.append(saved)
        work.discard(*checkpoints[:-2])
        return saved.withColumn("score", col("score") / (metrics["total"] or 1.0))

    with pinned(edges, "src", "dst", work) as out_edges, pinned(
        edges, "dst", "src", work
    ) as in_edges:
        hubs = pages.withColumn("score", lit(1.0))
        for iteration in range(1, rounds + 1):
            authorities = (
                out_edges.join(hubs).groupBy("dst").agg(expr("sum(score) AS score"))
            )
            if iteration % _ROUNDS_PER_RESCALE == 0 or iteration == rounds:
                authorities = save_and_normalize(authorities)
            hubs = (
                in_edges.join(authorities)
                .groupBy("src")
                .agg(expr("sum(score) AS score"))
            )
        hubs = save_and_normalize(hubs)
    work.discard(graph)
    return (
        pages.toDF("page")
        .join(hubs.toDF("page", "hub"), "page", "left")
        .join(authorities.toDF("page", "authority"), "page", "left")
        .fillna(0.0, ["hub", "authority"])
    )


def distance_from(adjacency: DataFrame, league: DataFrame) -> DataFrame:
    """Return each page's hop ``distance`` from the ``nearest`` league page, or null if unreachable.

    Runs a multi-source breadth-first search in which only newly visited pages are expanded.
    """
    work = Workspace(adjacency.sparkSession, "distances")
    graph = work.save(edges_with_self_loops(adjacency))
    sources = league.selectExpr("page", "page AS nearest").distinct()
    initial_state = (
        graph.filter("src = dst")
        .selectExpr("src AS page")
        .join(sources, "page", "left")
        .selectExpr(
            "*", "isnotnull(nearest) AS fresh", "nvl2(nearest, 0, null) AS distance"
        )
    )

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("other")
            .agg(
                expr("min(distance + int(page != other)) AS distance"),
                expr(
                    "coalesce(min(if(page = other, nearest, null)), min(nearest)) AS nearest"
                ),
                expr("max(distance IS NULL) AND max(page != other) AS fresh"),
            )
            .withColumnRenamed("other", "page")
        )

    edges = graph.filter("src != dst").toDF("page", "other")
    final_state = advance_frontier(
        initial_state, edges, aggregate_messages, "distance IS NULL", work
    )
    work.discard(graph)
    return final_state.select("page", "distance", "nearest")


def estimated_reach(
    adjacency: DataFrame, hops: int = 3, precision_bits: int = 7
) -> DataFrame:
    """Estimate the number of pages reachable within ``hops`` links of each page, including itself.

    A page's k-hop reachable set is the union of its targets' (k-1)-hop sets. Sets are stored as
    HyperLogLog sketches of ``2 ** precision_bits`` bytes; 7 bits give a standard error of 9%.
    """
    if hops < 1:
        raise ValueError(f"hops must be positive, but is {hops}")
    work = Workspace(adjacency.sparkSession, "reach")
    graph = work.save(edges_with_self_loops(adjacency))
    with pinned(graph, "dst", "src", work) as in_edges:
        sketches = graph.groupBy("src").agg(
            hll_sketch_agg("dst", precision_bits).alias("pages")
        )
        for _ in range(hops - 1):
            target_sketches = in_edges.join(sketches.toDF("dst", "pages"))
            sketches = target_sketches.groupBy("src").agg(
                hll_union_agg("pages").alias("pages")
            )
        reach = work.save(
            sketches.selectExpr("src AS page", "hll_sketch_estimate(pages) AS reach")
        )
    work.discard(graph)
    return reach


def dead_ends(adjacency: DataFrame) -> DataFrame:
    """Return ``page, removed_in``: the round in which a page becomes a dead end, or null if never.

    Each page tracks its remaining out-degree, and a removed page notifies its sources once. Pages
    with a self-loop or mutual link are never removed, nor is any page that can reach them. This
    flag is propagated alongside the removals so that most of the graph converges early.
    """
    work = Workspace(adjacency.sparkSession, "dead-ends")
    pairs = work.save(
        adjacency.selectExpr("page", "explode_outer(links) AS target")
        .groupBy(
            least("page", "target").alias("low"),
            greatest("page", "target").alias("high"),
        )
        .agg(
            expr("nvl(max(page <= target), false) AS up"),
            expr("nvl(max(page >= target), false) AS down"),
        )
    )
    endpoints = "stack(2, low, up, high, down) AS (page, links_out)"
    initial_state = (
        pairs.selectExpr(endpoints, "up AND down AS both_ways")
        .groupBy("page")
        .agg(
            count_if("links_out").alias("remaining"), F.max("both_ways").alias("stays")
        )
        .selectExpr("*", "1 AS round", "stays OR remaining = 0 AS fresh")
    )

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("other")
            .agg(
                expr("sum(if(page = other, remaining, -int(NOT stays))) AS remaining"),
                expr("max(stays) AS stays"),
                expr("max(round + int(page != other)) AS round"),
                expr(f"max(page = other AND {_IS_REMOVAL_CANDIDATE}) AS was_open"),
            )
            .selectExpr(
                "other AS page",
                "remaining",
                "stays",
                "round",
                f"was_open AND NOT {_IS_REMOVAL_CANDIDATE} AS fresh",
            )
        )

    in_edges = pairs.filter("up != down").selectExpr(
        "if(up, high, low) AS page", "if(up, low, high) AS other"
    )
    final_state = advance_frontier(
        initial_state,
        in_edges,
        aggregate_messages,
        _IS_REMOVAL_CANDIDATE,
        work,
        goes_on="fresh AND NOT stays",
    )
    work.discard(pairs)
    return final_state.selectExpr(
        "page", "if(remaining = 0, round, null) AS removed_in"
    )


def remove_dead_ends(
    adjacency: DataFrame, removals: DataFrame, targets_per_line: int = 10_000
) -> DataFrame:
    """Return adjacency lists for the pages retained by :func:`dead_ends`, keeping duplicate links.

    A page is retained if and only if one of its targets is. High-degree pages span several rows.
    """
    edge_counts = explode_edges(adjacency).groupBy("src", "dst").count()
    retained_pages = removals.filter("removed_in IS NULL").selectExpr("page AS dst")
    retained_edges = salted_join(edge_counts, retained_pages, ["dst"], spread_by="src")
    # Split heavily duplicated edges into chunks that each fit on one output line.
    chunks = Workspace(adjacency.sparkSession, "pruned").save(
        retained_edges.withColumn(
            "done", expr(f"explode(sequence(0, count - 1, {targets_per_line}))")
        ).selectExpr(
            "src",
            "dst",
            "done",
            f"int(least(count - done, {targets_per_line})) AS copies",
        )
    )
    return (
        with_running_totals(chunks, ["src"], ["dst", "done"], {"up_to": col("copies")})
        .groupBy("src", expr(f"(up_to - 1) div {targets_per_line}"))
        .agg(
            expr(
                "sort_array(flatten(collect_list(array_repeat(dst, copies)))) AS links"
            )
        )
        .selectExpr("src AS page", "links")
    )

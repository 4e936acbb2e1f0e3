"""Strongly connected components (SCCs), bow-tie decomposition and spider trap detection."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from linemill.operators.graph.components import label_components
from linemill.operators.graph.edges import edges_with_self_loops
from linemill.operators.graph.iteration import advance_frontier
from linemill.operators.skew import salted_join
from linemill.sinks.workspace import Workspace


def bow_tie(adjacency: DataFrame) -> DataFrame:
    """Return each page's SCC and its bow-tie ``region`` relative to the largest SCC, the core.

    Regions are ``core``, ``in`` (reaches the core), ``out`` (reachable from it) and ``other``.
    """
    work = Workspace(adjacency.sparkSession, "bow-tie")
    graph = work.save(edges_with_self_loops(adjacency))
    components, labels = strong_components(graph, work)

    core = components.orderBy(desc("component_size"), "component", "page").limit(1)
    if core.join(labels.filter("above = below"), "page").isEmpty():
        labels = _propagate_pivot_label(
            graph, core.selectExpr("page", "0L AS label"), work
        )
    work.discard(graph)
    region = """CASE WHEN above = below THEN 'core' WHEN below IS NOT NULL THEN 'in'
                     WHEN above IS NOT NULL THEN 'out' ELSE 'other' END AS region"""
    return components.join(labels, "page", "left").selectExpr(
        *components.columns, region
    )


def spider_traps(adjacency: DataFrame) -> DataFrame:
    """Return the pages of every SCC that has internal edges but no outgoing edges.

    ``trap`` is the component's minimum page id; ``entries`` counts external pages linking to it.
    """
    work = Workspace(adjacency.sparkSession, "spider-traps")
    graph = work.save(edges_with_self_loops(adjacency))
    components, labels = strong_components(graph, work)

    cross_edges = graph.filter("src != dst")
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        lookup = components.selectExpr(
            f"page AS {endpoint}", f"component AS {endpoint}_component"
        )
        cross_edges = salted_join(cross_edges, lookup, [endpoint], spread_by=opposite)
    cross_edges = work.save(cross_edges.filter("src_component != dst_component"))
    work.discard(graph, labels)
    # Every page in a multi-page SCC has out-links, so checking the minimum page id is sufficient.
    with_links = (
        adjacency.filter("size(links) > 0").selectExpr("page AS component").distinct()
    )
    with_exits = cross_edges.selectExpr("src_component AS component").distinct()
    entry_counts = cross_edges.groupBy(col("dst_component").alias("component")).agg(
        count_distinct("src").alias("entries")
    )
    traps = with_links.join(with_exits, "component", "anti").join(
        entry_counts, "component", "left"
    )
    return salted_join(components, traps, ["component"], spread_by="page").selectExpr(
        "page",
        "component AS trap",
        "component_size AS trap_size",
        "nvl(entries, 0) AS entries",
    )


def strong_components(graph: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Compute SCCs as ``page, component, component_size``.

    ``graph`` must be a saved, deduplicated edge list with self-loops. Each pass propagates minimum
    labels forward and backward. A page whose two labels match is assigned to that label's SCC. No
    SCC spans an edge whose endpoints have different labels, so the next pass drops those edges.

    The first pass propagates from a single pivot, the best-connected page, which usually resolves
    most of the graph while traversing each edge only twice. Its labels are also returned. Later
    passes give every page a random label so that all remaining subgraphs are split in parallel.
    """
    pages = graph.filter("src = dst").selectExpr("src AS page")
    edges = graph.filter("src != dst")
    pass_labels = []
    for pass_index in count():
        nodes, stats = work.save_measured(
            _assign_page_labels(edges, pass_index), most=F.max("degree")
        )
        # Only a page with both incoming and outgoing edges can be part of a cycle.
        candidates = nodes.filter("paths > 0")
        if pass_index == 0:
            pivot = candidates.orderBy(desc("paths"), "page").limit(1)
            pass_labels.append(_propagate_pivot_label(graph, pivot, work))
        else:
            pass_labels.append(_propagate_min_labels(edges, candidates, "true", work))
        unresolved = candidates.join(pass_labels[-1], "page").filter(
            "(above = below) IS NOT TRUE"
        )
        remaining_edges, metrics = work.save_measured(
            _filter_same_label_links(edges, unresolved, stats["most"] or 0),
            links=F.count("*"),
        )
        work.discard(edges, nodes)
        edges = remaining_edges
        if metrics["links"] < 2:
            break

    members = reduce(
        DataFrame.union,
        (
            labels.filter("above = below").selectExpr(
                "page", f"array({pass_index}, above) AS group"
            )
            for pass_index, labels in enumerate(pass_labels)
        ),
    )
    components = pages.join(
        label_components(members, "component"), "page", "left"
    ).selectExpr(
        "page",
        "nvl(component, page) AS component",
        "nvl(component_size, 1) AS component_size",
    )
    components = work.save(components)
    work.discard(edges, *pass_labels[1:])
    return components, pass_labels[0]


def _assign_page_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return each endpoint's ``degree``, count of two-edge ``paths`` through it, and ``label``.

    Hashing unique row ids yields unique labels whose order is independent of the graph structure.
    """
    return (
        edges.selectExpr("posexplode(array(src, dst)) AS (is_target, page)")
        .groupBy("page")
        .agg(
            F.count("*").alias("degree"),
            expr("double(sum(is_target)) * sum(1 - is_target) AS paths"),
        )
        .withColumn("label", xxhash64(lit(seed), monotonically_increasing_id()))
    )


def _propagate_pivot_label(
    graph: DataFrame, pivot: DataFrame, work: Workspace
) -> DataFrame:
    """Propagate the pivot's label. A page has converged once labelled from both directions."""
    pages = (
        graph.filter("src = dst").selectExpr("src AS page").join(pivot, "page", "left")
    )
    return _propagate_min_labels(
        graph.filter("src != dst"), pages, "above IS NULL OR below IS NULL", work
    )


def _propagate_min_labels(
    edges: DataFrame, pages: DataFrame, pending_expr: str, work: Workspace
) -> DataFrame:
    """Find the minimum ``label`` that reaches each page (``above``) or that it reaches (``below``).

    Propagation is restricted to ``pages``.
    """

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("other")
            .agg(
                expr("min(if(along IS NOT FALSE, above, null)) AS above"),
                expr("min(if(along IS NOT TRUE, below, null)) AS below"),
                expr("min(if(page = other, above, null)) AS old_above"),
                expr("min(if(page = other, below, null)) AS old_below"),
                expr("max(page = other) AS takes_part"),
            )
            .filter("takes_part")
            .selectExpr(
                "other AS page",
                "above",
                "below",
                "NOT (above <=> old_above AND below <=> old_below) AS fresh",
            )
        )

    bidirectional = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (page, other, along)"
    )
    initial_state = pages.selectExpr("page", "label AS above", "label AS below")
    initial_state = initial_state.withColumn("fresh", isnotnull("above"))
    return advance_frontier(
        initial_state, bidirectional, aggregate_messages, pending_expr, work
    )


def _filter_same_label_links(
    edges: DataFrame, pages: DataFrame, max_degree: int
) -> DataFrame:
    """Keep edges whose endpoints are both in ``pages`` and have matching labels."""
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        labels = pages.selectExpr(
            f"page AS {endpoint}", f"struct(above, below) AS {endpoint}_labels"
        )
        edges = salted_join(
            edges, labels, [endpoint], spread_by=opposite, largest=max_degree
        )
    return edges.filter("src_labels <=> dst_labels").select("src", "dst")

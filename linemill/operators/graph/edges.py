"""Edge lists and per-page aggregates used as inputs to the other graph operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    max_by,
    posexplode,
    size,
    when,
)

from linemill.functions.frames import explode_variants
from linemill.operators.skew import find_hot_keys, salted_join


def explode_edges(adjacency: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``src, dst`` row per link, including duplicates."""
    edges = adjacency.select(
        col("page").alias("src"), explode("links").alias("dst"), *extra_cols
    )
    # Apply the null filters that joins would infer, so consumers share a plan and reuse one shuffle.
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def explode_page_occurrences(adjacency: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``page`` occurrence, with ``linked`` set where it is a link target."""
    page_ids = posexplode(concat(array("page"), "links")).alias("at", "page")
    return (
        adjacency.select(page_ids, *extra_cols)
        .filter(col("page").isNotNull())
        .select("page", (col("at") > 0).alias("linked"), *extra_cols)
    )


def page_totals(adjacency: DataFrame) -> DataFrame:
    """Return ``declared``, ``in_links`` and ``out_links`` per page, counting duplicate links."""
    is_source = ~col("linked")
    return (
        explode_page_occurrences(adjacency.withColumn("width", size("links")), "width")
        .groupBy("page")
        .agg(
            F.max(is_source).alias("declared"),
            count_if("linked").alias("in_links"),
            F.sum(when(is_source, col("width")).otherwise(0)).alias("out_links"),
        )
    )


def in_links(adjacency: DataFrame) -> DataFrame:
    """Return the number of ``in_links`` for each page."""
    return page_totals(adjacency).select("page", "in_links")


def weighted_edges(adjacency: DataFrame) -> DataFrame:
    """Return distinct edges with their ``weight`` (count) and ``share`` of the source's links."""
    weights = (
        explode_edges(adjacency).groupBy("src", "dst").agg(count("*").alias("weight"))
    )
    out_degrees = weights.groupBy("src").agg(F.sum("weight").alias("out_links"))
    hot_keys = find_hot_keys(out_degrees, ["src"], "out_links")
    return salted_join(
        weights, out_degrees, ["src"], spread_by="dst", hot=hot_keys
    ).select("src", "dst", "weight", (col("weight") / col("out_links")).alias("share"))


def edges_with_self_loops(adjacency: DataFrame, directed: bool = True) -> DataFrame:
    """Return the distinct edges, adding a self-loop for every page that lacks one.

    Self-loops serve as the vertex list and carry each page's state into the next iteration.
    If not ``directed``, each pair appears once, with the smaller id as ``src``.
    """
    source, target = col("page"), col("target")
    edge = {"src": source, "dst": target}
    if not directed:
        edge = {"src": least(source, target), "dst": greatest(source, target)}
    return (
        adjacency.select(
            "page", explode(concat(array("page"), "links")).alias("target")
        )
        .select(explode_variants(edge, {"src": target, "dst": target}))
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each ``src, dst`` edge in both directions as ``page, other``. Self-loops appear once."""
    endpoints = edges.withColumn(
        "page", expr("explode(if(src = dst, array(src), array(src, dst)))")
    )
    return endpoints.selectExpr("page", "if(page = src, dst, src) AS other")


def current_lines(adjacency: DataFrame) -> DataFrame:
    """Return each declared page's latest record by ``line_id``, with its number of ``crawls``.

    An existing ``crawls`` column is summed, so results can be merged incrementally.
    """
    crawl_count = F.sum("crawls") if "crawls" in adjacency.columns else count("*")
    return adjacency.groupBy("page").agg(
        F.max("line_id").alias("line_id"),
        max_by("file_date", "line_id").alias("file_date"),
        max_by("links", "line_id").alias("links"),
        crawl_count.alias("crawls"),
    )

"""Page neighbourhood analyses: backlinks, link changes, related pages and triangle counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from linemill.functions.frames import prevent_filter_pushdown, explode_variants
from linemill.operators.graph.edges import (
    symmetrize_edges,
    explode_edges,
    edges_with_self_loops,
    page_totals,
)
from linemill.operators.ordered import with_row_number, with_lag
from linemill.operators.ranking import top_per_group
from linemill.operators.skew import (
    SALT_COLUMN,
    find_hot_keys,
    salted_join,
    replicate_across_salts,
    add_salt,
)
from linemill.sinks.workspace import Workspace


def backlink_lists(adjacency: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Return each page's distinct ``sources`` in ascending order, split into numbered chunks."""
    edges = explode_edges(adjacency).distinct()
    chunk = expr(f"int((number - 1) div {chunk_size}) AS chunk")
    return (
        with_row_number(edges, ["dst"], ["src"], "number")
        .groupBy(col("dst").alias("page"), chunk)
        .agg(sort_array(collect_list("src")).alias("sources"))
    )


def mutual_links(adjacency: DataFrame) -> DataFrame:
    """Return pairs of pages that link to each other, with the link count in each direction."""
    return (
        explode_edges(adjacency)
        .filter("src != dst")
        .groupBy(
            least("src", "dst").alias("page_a"), greatest("src", "dst").alias("page_b")
        )
        .agg(
            expr("count_if(src < dst) AS a_to_b"), expr("count_if(src > dst) AS b_to_a")
        )
        .filter("a_to_b > 0 AND b_to_a > 0")
    )


def link_changes(adjacency: DataFrame) -> DataFrame:
    """Return the link targets added or removed between consecutive records of each page."""
    differences = explode_variants(
        {"change": lit("added"), "targets": array_except("links", "earlier")},
        {"change": lit("removed"), "targets": array_except("earlier", "links")},
    )
    return (
        with_lag(adjacency, ["page"], ["line_id"], "links", "earlier")
        .filter(col("earlier").isNotNull())
        .select("line_id", "page", "file_date", differences)
        .select(
            "line_id", explode("targets").alias("target"), "page", "file_date", "change"
        )
    )


def related_pages(adjacency: DataFrame, league: DataFrame, n: int = 10) -> DataFrame:
    """Return, for each page in ``league``, the ``n`` pages with the most similar backlink sets.

    ``similarity`` is the Jaccard index. Self-links and non-positive targets are ignored. Each edge
    is joined only to its source's edges into the league, so the cost is O(edges * league size).
    """
    work = Workspace(adjacency.sparkSession, "related-pages")
    edges = work.save(
        explode_edges(adjacency).filter("src != dst AND dst > 0").distinct()
    )
    league_edges = edges.toDF("src", "page").join(league, "page", "semi")
    league_degrees = league_edges.groupBy("page").agg(count("*").alias("own_sources"))
    hot_pages = find_hot_keys(league_degrees, ["page"], "own_sources")
    league_edges = salted_join(
        league_edges, league_degrees, ["page"], spread_by="src", hot=hot_pages
    )

    candidates = edges.toDF("src", "related")
    candidate_degrees = candidates.groupBy("related").agg(
        count("*").alias("their_sources")
    )
    # A source's join output size is its out-degree times its number of edges into the league.
    league_counts = (
        edges.toDF("src", "page").join(league, "page", "semi").groupBy("src").count()
    )
    source_counts = (
        edges.groupBy("src").count().join(league_counts.toDF("src", "watched"), "src")
    )
    hot_sources = find_hot_keys(source_counts, ["src"], expr("count * watched"))
    scored = (
        salted_join(
            candidates, league_edges, ["src"], spread_by="related", hot=hot_sources
        )
        .filter("page != related")
        .groupBy("page", "own_sources", "related")
        .agg(count("*").alias("shared"))
        .join(candidate_degrees, "related")
        .withColumn(
            "similarity", expr("shared / (own_sources + their_sources - shared)")
        )
        .select("page", "related", "shared", "similarity")
    )
    return top_per_group(scored, ["page"], [desc("similarity"), desc("related")], n)


def page_triangles(adjacency: DataFrame) -> DataFrame:
    """Compute ``neighbours``, ``triangles`` and ``clustering`` per page, ignoring edge direction.

    Pages are ranked by degree and each edge is oriented from lower to higher rank. Hubs keep very
    few edges, and no page keeps more than sqrt(2m) of the m edges. Each triangle is found once, by
    intersecting the higher-ranked neighbours of its lowest- and middle-ranked pages.
    """
    work = Workspace(adjacency.sparkSession, "triangles")
    lines = adjacency.select("page", array_distinct("links").alias("links"))
    lines = work.save(lines.withColumn("line", monotonically_increasing_id()))
    ranks = _rank_by_degree(lines, work)
    hubs = work.save(find_hot_keys(ranks, ["page", "rank"], "load"))
    ranks = ranks.drop("load")
    # collect_set already deduplicates, so Spark skips the shuffle for distinct() on the edges.
    oriented = work.save(
        edges_with_self_loops(
            _relabel_with_ranks(lines, ranks, hubs.drop("rank")), directed=False
        )
        .filter("src != dst")
        .groupBy(col("src").alias("low"))
        .agg(sort_array(collect_set("dst")).alias("above"))
    )
    work.discard(lines)

    candidates = (
        oriented.select("*", posexplode("above").alias("at", "middle"))
        .filter("at + 1 < size(above)")
        .selectExpr("low", "middle", "slice(above, at + 2, size(above)) AS higher")
    )
    hot_keys = hubs.selectExpr("rank AS middle", "_slices")
    triads = salted_join(
        candidates, oriented.toDF("middle", "above"), ["middle"], "low", hot=hot_keys
    )
    triads = triads.select(
        "low", "middle", array_intersect("higher", "above").alias("tops")
    )
    contributions = explode_variants(
        {"ranks": array("low", "middle"), "triangles": size("tops")},
        {"ranks": col("tops"), "triangles": lit(1)},
    )
    triangles = (
        prevent_filter_pushdown(triads, "tops")
        .filter(size("tops") > 0)
        .select(contributions)
        .select(explode("ranks").alias("rank"), "triangles")
    )
    counts = (
        symmetrize_edges(oriented.selectExpr("low AS src", "explode(above) AS dst"))
        .selectExpr("page AS rank", "other")
        .unionByName(triangles, allowMissingColumns=True)
        .groupBy("rank")
        .agg(count("other").alias("neighbours"), F.sum("triangles").alias("triangles"))
    )
    clustering = "if(neighbours < 2, 0D, 2 * triangles / (double(neighbours) * (neighbours - 1)))"
    page_counts = (
        ranks.join(counts, "rank", "left")
        .drop("rank")
        .fillna(0, ["neighbours", "triangles"])
    )
    return page_counts.withColumn("clustering", expr(clustering))


def _rank_by_degree(adjacency: DataFrame, work: Workspace) -> DataFrame:
    """Return each ``page`` with its total degree (``load``) and ``rank`` by ascending degree."""
    degrees, metrics = work.save_measured(
        page_totals(adjacency).selectExpr(
            "page", "in_links + out_links AS load", "0 AS whole"
        ),
        pages=count("*"),
    )
    numbered = with_row_number(
        degrees, ["whole"], ["load", "page"], "rank", metrics["pages"]
    )
    # Use int where possible, since rank arrays dominate the downstream shuffle size.
    rank = col("rank").cast("int" if metrics["pages"] < 2**31 else "bigint")
    ranks = work.save(numbered.select("page", "load", rank))
    work.discard(degrees)
    return ranks


def _relabel_with_ranks(
    lines: DataFrame, ranks: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Replace page ids with ranks, joining each source's rank before exploding its links."""
    edges = (
        add_salt(lines, hot_keys, ["page"], spread_by="line")
        .groupBy("page", SALT_COLUMN)
        .agg(array_distinct(flatten(collect_list("links"))).alias("links"))
        .join(replicate_across_salts(ranks, hot_keys, ["page"]), ["page", SALT_COLUMN])
        .selectExpr("rank AS source", "explode(links) AS page")
    )
    ranked = salted_join(edges, ranks, ["page"], spread_by="source", hot=hot_keys)
    return ranked.selectExpr("source AS page", "array(rank) AS links")

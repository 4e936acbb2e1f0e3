"""Page popularity reports based on link counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode_outer,
    expr,
    greatest,
    lit,
    trunc,
)

from linemill.functions.frames import explode_variants
from linemill.operators.graph.edges import explode_page_occurrences, page_totals
from linemill.operators.ranking import top_n, with_rank_stats


def orphan_pages(totals: DataFrame) -> DataFrame:
    """Return declared pages from :func:`page_totals` with no in-links, not even self-links."""
    return totals.filter("in_links = 0").select("page")


def top_linked_pages(
    totals: DataFrame, n: int = 10, positive_targets_only: bool = True
) -> DataFrame:
    """Return the ``n`` most linked pages from :func:`page_totals` as ``page, in_links, position``.

    Links to non-positive ids are ignored unless ``positive_targets_only`` is disabled. It must be
    disabled for pages identified by name.
    """
    if positive_targets_only:
        valid_in_links = expr("if(page > 0, in_links, 0)")
        totals = totals.filter("page > 0 OR declared").withColumn(
            "in_links", valid_in_links
        )
    return top_n(totals.select("page", "in_links"), "in_links", "page", n)


def rank_by_in_links(counts: DataFrame) -> DataFrame:
    """Add ``rank``, the number of pages with strictly fewer in-links, and its ``percentile``."""
    denominator = greatest(col("rows_total") - 1, lit(1))
    return with_rank_stats(counts, "in_links").select(
        "page",
        "in_links",
        col("rows_below").alias("rank"),
        (col("rows_below") / denominator).alias("percentile"),
    )


def popularity_league(totals: DataFrame, league: DataFrame) -> DataFrame:
    """Rank the ``league`` pages from :func:`page_totals` among themselves as ``page, rank``.

    Spark applies the semi join before aggregating if ``league`` can be broadcast, otherwise after.
    """
    members = totals.select("page", "in_links").join(league, "page", "semi")
    return rank_by_in_links(members).select("page", "rank")


def page_degrees(adjacency: DataFrame) -> DataFrame:
    """Return each page's in- and out-degree, as both total links and distinct pages."""
    edge_counts = (
        adjacency.select(col("page").alias("src"), explode_outer("links").alias("dst"))
        .groupBy("src", "dst")
        .agg(count("dst").alias("links"))
    )
    endpoints = explode_variants(
        {"page": col("src"), "outward": lit(True)},
        {"page": col("dst"), "outward": lit(False)},
    )
    return (
        edge_counts.select(endpoints, "links")
        .filter(col("page").isNotNull())
        .groupBy("page")
        .agg(
            F.max("outward").alias("declared"),
            expr("sum(if(outward, 0, links)) AS in_links"),
            expr("sum(if(outward, links, 0)) AS out_links"),
            expr("count_if(NOT outward) AS in_pages"),
            expr("count_if(outward AND links > 0) AS out_pages"),
        )
    )


def degree_distribution(adjacency: DataFrame) -> DataFrame:
    """Count pages by direction and degree, with the fraction having at least that degree."""
    degrees = explode_variants(
        {"direction": lit("in"), "degree": col("in_links")},
        {"direction": lit("out"), "degree": col("out_links")},
    )
    # The window runs over a small histogram: m links allow only about sqrt(2m) distinct degrees.
    cumulative = Window.partitionBy("direction").orderBy(desc("degree"))
    unbounded = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        page_totals(adjacency)
        .select(degrees)
        .groupBy("direction", "degree")
        .agg(count("*").alias("pages"))
        .withColumn(
            "share_at_least",
            F.sum("pages").over(cumulative) / F.sum("pages").over(unbounded),
        )
    )


def crawl_progress(adjacency: DataFrame) -> DataFrame:
    """Count newly ``discovered`` and ``crawled`` pages per month, with the cumulative backlog.

    A page is discovered when it appears in any record, and crawled when it has its own record.
    """
    first_months = (
        explode_page_occurrences(
            adjacency.withColumn("month", trunc("file_date", "month")), "month"
        )
        .groupBy("page")
        .agg(expr("array(min(month), min(if(linked, null, month))) AS months"))
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    cumulative = Window.orderBy("month")
    return (
        first_months.selectExpr("posexplode(months) AS (kind, month)")
        .filter("month IS NOT NULL")
        .groupBy("month")
        .agg(
            expr("count_if(kind = 0) AS discovered"),
            expr("count_if(kind = 1) AS crawled"),
        )
        .withColumn(
            "backlog", F.sum(col("discovered") - col("crawled")).over(cumulative)
        )
    )


def wanted_pages(adjacency: DataFrame) -> DataFrame:
    """Return undeclared targets with positive ids, their in-link counts and first-seen date."""
    targets = (
        explode_page_occurrences(
            adjacency.withColumn("source", col("page")), "source", "file_date"
        )
        .filter("page > 0")
        .groupBy("page", "source")
        .agg(
            count("*").alias("links"),
            F.min("linked").alias("only_linked"),
            F.min("file_date").alias("first_seen"),
        )
        .groupBy("page")
        .agg(
            F.min("only_linked").alias("only_linked"),
            F.sum("links").alias("in_links"),
            count("*").alias("in_pages"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    return targets.filter("only_linked").drop("only_linked")

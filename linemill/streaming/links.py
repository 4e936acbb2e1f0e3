"""Streaming jobs that update link reports as adjacency files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from linemill.operators.graph.edges import explode_page_occurrences
from linemill.operators.graph.popularity import rank_by_in_links
from linemill.sinks.outputs import cached
from linemill.sinks.store import Update
from linemill.sources.faults import filter_rejected
from linemill.sources.links import classify_links, parse_links
from linemill.streaming.runtime import RESULT, StreamingJob


def orphan_pages(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Track orphan pages and the date each was first declared, deleting a page once it is linked.

    Invalid lines are written to the ``quarantine`` table.
    """
    pages = (
        explode_page_occurrences(parse_links(lines), "file_date")
        .groupBy("page")
        .agg(
            expr("min(if(linked, null, file_date)) AS declared_on"),
            F.max("linked").alias("linked"),
        )
    )

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        declared_pages = batch_df.filter("declared_on IS NOT NULL").selectExpr(
            "page", "if(linked, null, declared_on) AS declared_on"
        )
        update.upsert(
            RESULT, declared_pages, ["page"], delete=col("declared_on").isNull()
        )

    return (
        StreamingJob(lines.sparkSession, folder, every)
        .update_tables(pages, "update", process_batch)
        .divert(filter_rejected(classify_links(lines), lines.columns), "quarantine")
    )


def popularity_league(
    lines: DataFrame, folder: str, league: DataFrame, every: str | None = None
) -> StreamingJob:
    """Maintain ``in_links`` and ``rank`` for league pages, keeping state only for those pages."""
    counts = (
        explode_page_occurrences(parse_links(lines))
        .join(league, "page", "semi")
        .groupBy("page")
        .agg(count_if("linked").alias("in_links"))
    )

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        with cached(batch_df):
            update.replace(RESULT, rank_by_in_links(batch_df).drop("percentile"))

    return StreamingJob(lines.sparkSession, folder, every).update_tables(
        counts, "complete", process_batch
    )

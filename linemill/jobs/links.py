"""Page popularity reports over adjacency list text files.

Set ``on_malformed`` to ``"fail"`` to raise on a line with an invalid id, or ``"skip"`` to drop it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linemill import files
from linemill.functions.strings import tab_separated
from linemill.operators.graph import popularity, walks
from linemill.operators.graph.edges import page_totals
from linemill.sinks.outputs import write_lines, write_report
from linemill.sources.faults import OnMalformed
from linemill.sources.links import format_adjacency_line, parse_league, parse_links
from linemill.sources.text import read_lines


def orphan_pages(
    spark: SparkSession, links: str, output: str, on_malformed: OnMalformed = "fail"
) -> None:
    """Write the id of every declared page that has no in-links."""
    write_orphans(count_links(spark, links, output, on_malformed), output)


def top_linked_pages(
    spark: SparkSession,
    links: str,
    output: str,
    n: int = 10,
    on_malformed: OnMalformed = "fail",
    positive_targets_only: bool = True,
) -> None:
    """Write the ``n`` most linked pages as ``page TAB in_links``, in ascending count order."""
    totals = count_links(spark, links, output, on_malformed)
    write_top_pages(totals, output, n, positive_targets_only)


def popularity_league(
    spark: SparkSession,
    links: str,
    output: str,
    league: str,
    on_malformed: OnMalformed = "fail",
) -> None:
    """Write the pages listed in ``league`` as ``page TAB rank``, by ascending in-link count."""
    write_league(count_links(spark, links, output, on_malformed), output, league)


def count_links(
    spark: SparkSession, links: str, output: str, on_malformed: OnMalformed
) -> DataFrame:
    """Compute per-page link totals from text files, which must be outside ``output``."""
    files.require_no_input_overlap(spark, output, links)
    return page_totals(parse_links(read_lines(spark, links), on_malformed=on_malformed))


def write_orphans(totals: DataFrame, output: str) -> None:
    """Write the pages without in-links."""
    write_lines(popularity.orphan_pages(totals), col("page"), output)


def write_top_pages(
    totals: DataFrame, output: str, n: int, positive_targets_only: bool = True
) -> None:
    """Write the ``n`` pages with the most in-links."""
    top_pages_df = popularity.top_linked_pages(totals, n, positive_targets_only)
    write_report(top_pages_df, tab_separated("page", "in_links"), output, ["position"])


def write_league(totals: DataFrame, output: str, league: str) -> None:
    """Write the ranks of the pages listed in the text file ``league``."""
    files.require_no_input_overlap(totals.sparkSession, output, league)
    league_df = parse_league(read_lines(totals.sparkSession, league))
    ranks_df = popularity.popularity_league(totals, league_df)
    write_report(ranks_df, tab_separated("page", "rank"), output, ["rank", "page"])


def prune_dead_ends(adjacency: DataFrame, output: str) -> DataFrame:
    """Write the adjacency list without dead ends and return when each page was removed."""
    removals_df = walks.dead_ends(adjacency)
    write_lines(
        walks.remove_dead_ends(adjacency, removals_df), format_adjacency_line(), output
    )
    return removals_df

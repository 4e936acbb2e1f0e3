"""Analyses that join page titles with the link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, sort_array, struct

from linemill.functions.frames import prevent_filter_pushdown
from linemill.functions.strings import as_integer
from linemill.operators.graph.edges import in_links, page_totals
from linemill.operators.ranking import top_per_group
from linemill.operators.skew import salted_join
from linemill.operators.words import Tokenizer
from linemill.sinks.workspace import Workspace


def filter_valid_titles(titles: DataFrame) -> DataFrame:
    """Cast ``page`` to an integer and drop rows with an invalid page or a null line."""
    parsed = prevent_filter_pushdown(
        titles.select(as_integer("page").alias("page"), "line"), "page"
    )
    return parsed.filter("page IS NOT NULL AND line IS NOT NULL")


def page_titles(titles: DataFrame) -> DataFrame:
    """Deduplicate to one ``title`` per page, keeping the line that sorts first."""
    return filter_valid_titles(titles).groupBy("page").agg(F.min("line").alias("title"))


def with_titles(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Add each page's ``title``, or null if it has none."""
    return pages.join(page_titles(titles), "page", "left")


def with_titles_prefiltered(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Add titles like :func:`with_titles`, prefiltering them with a semi join.

    ``pages`` should be materialized. If it is small, only the matching titles are shuffled.
    """
    return pages.join(page_titles(titles).join(pages, "page", "semi"), "page", "left")


def page_words(titles: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize all valid title rows into distinct ``page, word`` pairs, excluding stop words."""
    return tokenizer.drop_stop_words(
        tokenizer.explode(filter_valid_titles(titles), "page").distinct()
    )


def search_index(
    titles: DataFrame, adjacency: DataFrame, tokenizer: Tokenizer, n: int = 10
) -> DataFrame:
    """Build an inverted index: each word's page count and top ``n`` pages, most linked first."""
    postings = page_words(titles, tokenizer)
    scored = salted_join(
        postings, in_links(adjacency), ["page"], spread_by="word", how="left"
    )
    order = [desc("in_links"), desc("page")]
    sorted_pages = sort_array(collect_list(struct("in_links", "page")), asc=False)
    top_pages = (
        top_per_group(scored.fillna(0, ["in_links"]), ["word"], order, n)
        .groupBy("word")
        .agg(sorted_pages["page"].alias("top_pages"))
    )
    return (
        postings.groupBy("word").agg(count("*").alias("pages")).join(top_pages, "word")
    )


def orphan_link_suggestions(
    titles: DataFrame, adjacency: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Suggest a ``host`` page that could link to each orphan page.

    Picks the orphan's title word that is rarest among pages with in-links, then the most linked
    page with that word. Candidates are first aggregated to one host per word to avoid a
    many-to-many join.
    """
    workspace = Workspace(titles.sparkSession, "link-suggestions")
    declared_pages = workspace.save(
        page_totals(adjacency).filter("declared").select("page", "in_links")
    )
    words = page_words(titles, tokenizer).filter(col("word") != "")
    postings = workspace.save(
        salted_join(words, declared_pages, ["page"], spread_by="word")
    )
    hosts_by_word = (
        postings.filter("in_links > 0")
        .groupBy("word")
        .agg(count("*").alias("hosts"), F.max(struct("in_links", "page")).alias("host"))
    )
    suggestions = (
        salted_join(
            postings.filter("in_links = 0"), hosts_by_word, ["word"], spread_by="page"
        )
        .groupBy("page")
        .agg(F.min(struct("hosts", "word", "host")).alias("rarest"))
    )
    return (
        declared_pages.filter("in_links = 0")
        .join(suggestions, "page", "left")
        .selectExpr(
            "page",
            "rarest.word",
            "rarest.host.page AS host",
            "rarest.host.in_links AS host_in_links",
        )
    )

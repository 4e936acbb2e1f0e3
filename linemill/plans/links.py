"""Queries on each page's links and neighbours."""

from pyspark.sql import DataFrame, SparkSession

from linemill.operators.graph import edges, neighbours, popularity
from linemill.operators.titles import with_titles
from linemill.plans.inputs import DataFolder


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edge list, with each edge's share of its source page's rank."""
    return edges.weighted_edges(DataFolder(spark, data_dir).links())


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree of every page."""
    return popularity.page_degrees(DataFolder(spark, data_dir).links())


def all_pages_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's rank and percentile by in-degree across the whole graph."""
    return popularity.rank_by_in_links(
        edges.in_links(DataFolder(spark, data_dir).links())
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions."""
    return popularity.degree_distribution(DataFolder(spark, data_dir).links())


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link targets that have no adjacency record, with their titles."""
    data = DataFolder(spark, data_dir)
    return with_titles(popularity.wanted_pages(data.links()), data.titles())


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discovered and crawled pages per month, along with the crawl backlog."""
    return popularity.crawl_progress(DataFolder(spark, data_dir).links())


def backlink_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's reverse adjacency list, in chunks of 1,000 source pages per row."""
    return neighbours.backlink_lists(DataFolder(spark, data_dir).links())


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of pages that link to each other."""
    return neighbours.mutual_links(DataFolder(spark, data_dir).links())


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added or removed by each recrawl of a page."""
    return neighbours.link_changes(DataFolder(spark, data_dir).links())


def league_related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related pages for each league page, by backlink similarity."""
    data = DataFolder(spark, data_dir)
    return neighbours.related_pages(data.links(), data.league())


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return neighbours.page_triangles(DataFolder(spark, data_dir).links())

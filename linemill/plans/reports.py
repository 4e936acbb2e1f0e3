"""End-to-end queries that export text inputs, run a job and read its report back."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linemill.jobs import links, posts, suite, titles, visits
from linemill.plans.inputs import SEED, DataFolder
from linemill.sources.text import (
    read_lines,
    read_numbered_lines,
    read_ordered_report,
    split_key_value,
)

_TITLE_TABLES = ("title_lines", "stop_words", "delimiter_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the page titles, excluding stop words."""
    path = _run_job(titles.word_count, spark, data_dir, *_TITLE_TABLES)
    return split_key_value(read_lines(spark, path), "word string", "count bigint")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent title words."""
    path = _run_job(titles.top_words, spark, data_dir, *_TITLE_TABLES)
    return split_key_value(
        read_ordered_report(spark, path), "word string", "count bigint"
    )


def top_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the integer mean, sum, minimum, maximum and variance of the top ten word counts."""
    path = _run_job(titles.top_word_stats, spark, data_dir, *_TITLE_TABLES)
    return split_key_value(read_lines(spark, path), "stat string", "value bigint")


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that have an adjacency record but no incoming links."""
    path = _run_job(
        links.orphan_pages, spark, data_dir, "link_lines", on_malformed="skip"
    )
    return read_lines(spark, path).selectExpr("bigint(line) AS page")


def top_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pages with the most incoming links."""
    path = _run_job(
        links.top_linked_pages, spark, data_dir, "link_lines", on_malformed="skip"
    )
    return split_key_value(
        read_ordered_report(spark, path), "page bigint", "in_links bigint"
    )


def popularity_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pages within the league by incoming link count."""
    tables = ("link_lines", "league_lines")
    path = _run_job(
        links.popularity_league, spark, data_dir, *tables, on_malformed="skip"
    )
    return split_key_value(read_lines(spark, path), "page bigint", "rank bigint")


def title_and_link_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six title and link reports as one suite and return all their output lines."""
    data = DataFolder(spark, data_dir)
    output = data.new_path("reports")
    with data.as_text(*_TITLE_TABLES, "link_lines", "league_lines") as input_paths:
        suite.title_and_link_reports(spark, output, *input_paths, on_malformed="skip")

    def read_report(name: str) -> DataFrame:
        if name in ("word_count", "orphan_pages"):
            lines = read_lines(spark, f"{output}/{name}").selectExpr(
                "*", "int(null) AS position"
            )
        else:
            lines = read_ordered_report(spark, f"{output}/{name}")
        return lines.select(lit(name).alias("report"), "line", "position")

    return reduce(DataFrame.union, map(read_report, suite.REPORTS))


def tag_answer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count solved and unsolved questions per tag, with their mean answer counts."""
    return _run_typed_job(
        posts.tag_answer_stats, spark, data_dir, "post_lines", on_malformed="skip"
    )


def sample_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% random sample of the visits with parseable arrival and appointment times."""
    options = {"fraction": 0.1, "seed": SEED, "numbered": True}
    path = _run_job(visits.sample_visits, spark, data_dir, "visit_lines", **options)
    return read_numbered_lines(spark, path)


def hourly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and early arrivals by appointment hour, with the mean minutes late or early."""
    return _run_typed_job(visits.hourly_punctuality, spark, data_dir, "visit_lines")


def visitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's first and last appointment (12-hour clock) and appointment count."""
    return _run_typed_job(visits.visitor_history, spark, data_dir, "visit_lines")


def top_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitor-visitee pairs."""
    path = _run_job(visits.top_meetings, spark, data_dir, "visit_lines")
    return split_key_value(
        read_ordered_report(spark, path), "pair string", "count bigint"
    )


def _run_job(
    job: Callable, spark: SparkSession, data_dir: str, *tables: str, **options
) -> str:
    """Run a job on text exports of its main and side input tables and return its output path."""
    data = DataFolder(spark, data_dir)
    output = data.new_path(job.__name__)
    with data.as_text(*tables, numbered=options.get("numbered", False)) as (
        main_path,
        *side_paths,
    ):
        job(spark, main_path, output, *side_paths, **options)
    return output


def _run_typed_job(
    job: Callable, spark: SparkSession, data_dir: str, name: str, **options
) -> DataFrame:
    """Run a job and return its full-precision Parquet output, since its text report is rounded."""
    table_path = DataFolder(spark, data_dir).new_path(f"{job.__name__}-rows")
    _run_job(job, spark, data_dir, name, table=table_path, **options)
    return spark.read.parquet(table_path)

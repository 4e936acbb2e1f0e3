"""Queries that replay a table through a streaming job by file date and return the final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linemill.plans.inputs import DataFolder
from linemill.streaming import links, posts, titles, visits


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update title word counts incrementally as files arrive."""
    data = DataFolder(spark, data_dir)
    return data.replay(
        "title_lines", partial(titles.word_count, tokenizer=data.tokenizer())
    )


def stream_orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the list of orphan pages, removing a page once it gains an incoming link."""
    return DataFolder(spark, data_dir).replay("link_lines", links.orphan_pages)


def stream_popularity_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the in-link counts and ranks of the league pages."""
    data = DataFolder(spark, data_dir)
    return data.replay(
        "link_lines", partial(links.popularity_league, league=data.league())
    )


def stream_tag_answer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-tag answer statistics, handling out-of-order questions and answers."""
    return DataFolder(spark, data_dir).replay("post_lines", posts.tag_answer_stats)


def stream_unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each question that is not answered within seven days."""
    return DataFolder(spark, data_dir).replay("post_lines", posts.unanswered_questions)


def stream_visit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the visitor log into a typed table, deduplicating identical lines."""
    return (
        DataFolder(spark, data_dir)
        .replay("visit_lines", visits.ingest)
        .drop("appt_month")
    )


def stream_hourly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the punctuality report by appointment hour."""
    return DataFolder(spark, data_dir).replay("visit_lines", visits.hourly_punctuality)


def stream_visitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each visitor's first and last appointment and latest visitee."""
    return DataFolder(spark, data_dir).replay("visit_lines", visits.visitor_history)


def stream_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per feed and day, finalizing each day after a week and diverting late data."""
    return DataFolder(spark, data_dir).replay("visit_lines", visits.daily_visits)


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visits per visitor, allowing late data to extend or merge sessions."""
    return DataFolder(spark, data_dir).replay("visit_lines", visits.visitor_sessions)

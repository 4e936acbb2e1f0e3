"""Queries on questions and answers."""

from pyspark.sql import DataFrame, SparkSession

from linemill.operators import posts
from linemill.plans.inputs import DataFolder


def question_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers per question, including missing questions referenced by answers."""
    return posts.aggregate_by_question(DataFolder(spark, data_dir).posts())


def tag_answer_stats_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag statistics on deduplicated posts, treating an accepted answer as solved."""
    return posts.current_tag_stats(DataFolder(spark, data_dir).current_posts())


def top_questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten questions per tag by answer count."""
    return posts.top_questions_per_tag(DataFolder(spark, data_dir).current_posts())


def post_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose accepted answer or parent question is missing or inconsistent."""
    return posts.broken_references(DataFolder(spark, data_dir).current_posts())


def accepted_vs_best_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the accepted answer also has the highest score, per tag."""
    return posts.accepted_vs_best_answer(DataFolder(spark, data_dir).current_posts())


def answer_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time to first answer in days, per tag."""
    return posts.answer_wait_times(DataFolder(spark, data_dir).current_posts())


def tag_monthly_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tags by new questions per month, with their share and change."""
    return posts.tag_monthly_league(DataFolder(spark, data_dir).current_posts())

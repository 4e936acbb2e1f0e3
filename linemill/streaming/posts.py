"""Streaming jobs that update question and answer reports as post files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, expr, unix_date

from linemill.operators import posts
from linemill.sinks.outputs import cached
from linemill.sinks.store import Update
from linemill.sources.posts import parse_posts
from linemill.streaming.runtime import RESULT, StreamingJob


def tag_answer_stats(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Maintain the tag report as questions and answers arrive in any order.

    When a batch changes a question's aggregate, its old contribution to the tag totals is retracted
    and the new one is added, so a question can change tag or status without a full recomputation.
    """

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        is_empty = expr("solved + unsolved = 0")
        with update.merging(
            "cases", posts.aggregate_by_question(batch_df), ["id"], posts.merge_cases
        ) as (old, new):
            deltas = posts.compute_tag_deltas(new).union(
                posts.compute_tag_deltas(old, sign=-1)
            )
            deltas = posts.sum_tag_tallies(deltas)
            totals = update.merge(
                "totals", deltas, ["tag"], posts.sum_tag_tallies, delete=is_empty
            )
        update.upsert(RESULT, posts.build_tag_report(totals), ["tag"], delete=is_empty)

    job = StreamingJob(lines.sparkSession, folder, every)
    return job.update_tables(parse_posts(lines), "append", process_batch)


def unanswered_questions(
    lines: DataFrame, folder: str, every: str | None = None, days: int = 7
) -> StreamingJob:
    """Append an alert for each question still unanswered ``days`` days after it first arrived.

    Files must arrive in ``file_date`` order; the latest date seen is the current event time.
    Questions stay in the ``open`` table until they are answered or their deadline passes. Every ID
    is retained in streaming state so that an edited question is not mistaken for a new one.
    """
    keyed_posts = posts.key_posts_by_question(parse_posts(lines)).withColumn(
        "age", -unix_date("file_date")
    )
    questions = keyed_posts.groupBy("id").agg(
        expr("max(if(is_question, struct(age, tag, file_date), null)) AS asked"),
        expr("min(if(is_question, null, file_date)) AS answered_on"),
        F.max("file_date").alias("today"),
    )
    deadline = date_add("asked_on", days)

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        with cached(batch_df):
            dates = batch_df.select("today")
            dates = update.read("clock", like=dates).union(dates)
            latest_date = update.replace(
                "clock", dates.agg(F.max("today").alias("today"))
            ).scalar()
            unanswered = (
                batch_df.selectExpr(
                    "id", "asked.tag", "asked.file_date AS asked_on", "answered_on"
                )
                .filter(
                    coalesce(col("answered_on") > deadline, col("asked_on").isNotNull())
                )
                .drop("answered_on")
            )
            alerted = update.read_matching(RESULT, unanswered, ["id"])
            unchanged = update.read("open", like=unanswered).join(
                batch_df, "id", "anti"
            )
            with cached(
                unchanged.union(unanswered.join(alerted, "id", "anti"))
            ) as pending:
                update.append(RESULT, pending.filter(deadline < latest_date), by=["id"])
                update.replace("open", pending.filter(deadline >= latest_date))

    return StreamingJob(lines.sparkSession, folder, every).update_tables(
        questions, "update", process_batch
    )

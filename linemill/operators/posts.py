"""Reports on questions and answers.

The reports use two views of the parsed lines. *Question aggregates* are not deduplicated: every
answer line counts, and a parent id with no question line also gets a row. *Current posts* are
deduplicated to the latest line for each id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    max_by,
    month,
    struct,
    trunc,
    try_subtract,
    when,
    year,
)

from linemill.functions.frames import explode_variants
from linemill.functions.strings import as_integer
from linemill.operators.ordered import with_row_number, with_lag
from linemill.operators.ranking import with_cumulative_counts, percentile, top_per_group
from linemill.operators.skew import (
    fits_one_task,
    find_hot_keys,
    salted_join,
    get_max_group_size,
)
from linemill.sinks.workspace import Workspace
from linemill.sources.posts import ANSWER, QUESTION

# The columns that an edit may change.
CONTENT_COLUMNS = ("post_type", "accepted_answer", "parent_id", "score", "tag")

_COUNT_COLUMNS = ("solved", "solved_answers", "unsolved", "unsolved_answers")
_IS_QUESTION = f"post_type = {QUESTION}"
_IS_ANSWER = f"post_type = {ANSWER}"


def key_posts_by_question(posts: DataFrame) -> DataFrame:
    """Return the question and answer rows, with ``id`` set to their question id."""
    return posts.filter(col("post_type").isin(QUESTION, ANSWER)).withColumns(
        {
            "id": expr(f"if({_IS_QUESTION}, id, parent_id)"),
            "is_question": expr(_IS_QUESTION),
        }
    )


def aggregate_by_question(posts: DataFrame) -> DataFrame:
    """Aggregate posts to one row per question id: ``id, has_question, tag, accepted, answers``.

    Questions and answers are aggregated together, which takes one scan and no join.
    """
    return merge_cases(
        key_posts_by_question(posts).selectExpr(
            "id",
            "is_question AS has_question",
            "if(is_question, tag, '') AS tag",
            "is_question AND accepted_answer != '' AS accepted",
            "if(is_question, 0, 1) AS answers",
        )
    )


def merge_cases(parts: DataFrame) -> DataFrame:
    """Merge partial question aggregates by id.

    Duplicate question lines resolve to the greatest tag, preferring an accepted one on a tie.
    """
    return (
        parts.groupBy("id")
        .agg(
            F.max(struct("has_question", "tag", "accepted")).alias("question"),
            F.sum("answers").alias("answers"),
        )
        .select("id", "question.*", "answers")
    )


def compute_tag_deltas(
    questions: DataFrame, require_answer: bool = True, sign: int = 1
) -> DataFrame:
    """Compute each question's contribution to its tag's totals. Use ``sign=-1`` to retract it."""
    is_solved = "accepted AND answers > 0" if require_answer else "accepted"
    solved = f"if({is_solved}, {sign}L, 0L)"
    unsolved = f"if({is_solved}, 0L, {sign}L)"
    return questions.selectExpr(
        "tag",
        f"{solved} AS solved",
        f"{solved} * answers AS solved_answers",
        f"{unsolved} AS unsolved",
        f"{unsolved} * answers AS unsolved_answers",
    )


def sum_tag_tallies(tallies: DataFrame) -> DataFrame:
    """Sum the question and answer counts by tag."""
    totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return tallies.groupBy("tag").agg(*totals)


def build_tag_report(totals: DataFrame) -> DataFrame:
    """Report solved and unsolved question counts and their average answer counts per tag.

    An average is null if the tag has no questions in that category.
    """
    return totals.selectExpr(
        "tag",
        "solved",
        "try_divide(solved_answers, solved) AS avg_answers_solved",
        "unsolved",
        "try_divide(unsolved_answers, unsolved) AS avg_answers_unsolved",
    )


def tag_answer_stats(
    posts: DataFrame, keep_orphan_answers: bool = True, require_answer: bool = True
) -> DataFrame:
    """Build the tag report from question aggregates.

    A missing question counts as unsolved under the tag ``''`` unless ``keep_orphan_answers`` is
    false. A question is solved if it has an accepted answer and, when ``require_answer`` is true,
    at least one answer line.
    """
    questions = (
        aggregate_by_question(posts)
        if keep_orphan_answers
        else aggregate_by_question(posts).filter("has_question")
    )
    return build_tag_report(
        sum_tag_tallies(compute_tag_deltas(questions, require_answer))
    )


def current_posts(posts: DataFrame) -> DataFrame:
    """Return the latest record for each id, with its earliest file date as ``first_date``."""
    return (
        posts.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            max_by(struct(*CONTENT_COLUMNS), "line_id").alias("latest"),
            F.min("file_date").alias("first_date"),
        )
        .select("id", "latest.*", "first_date")
    )


def build_post_versions(lines: DataFrame) -> DataFrame:
    """Build SCD Type 2 post history from ``id, line_id, file_date`` and a ``content`` struct.

    A line whose content differs from the previous line opens a new version and closes the
    previous version. ``closed_by`` is the id of the closing line.
    """
    workspace = Workspace(lines.sparkSession, "post-versions")
    lines = workspace.save(lines)
    max_group_size = get_max_group_size(lines, ["id"])
    lagged = with_lag(lines, ["id"], ["line_id"], "content", "earlier", max_group_size)
    changes = lagged.filter("NOT content <=> earlier").drop("earlier")
    if not fits_one_task(lines, max_group_size):
        changes = workspace.save(changes)
    version_events = explode_variants(
        {"version": col("number"), "opens": lit(True)},
        {"version": col("number") - 1, "opens": lit(False)},
    )
    return (
        with_row_number(changes, ["id"], ["line_id"], "number", max_group_size)
        .select(*changes.columns, version_events)
        .filter("version > 0")
        .groupBy("id", col("version").cast("int").alias("version"))
        .agg(
            expr("max_by(content, opens) AS content"),
            expr("max(if(opens, file_date, null)) AS valid_from"),
            expr("max(if(opens, null, file_date)) AS valid_to"),
            expr("max(if(opens, null, line_id)) AS closed_by"),
        )
        .select("id", "version", "content.*", "valid_from", "valid_to", "closed_by")
    )


def summarize_threads(latest_posts: DataFrame) -> DataFrame:
    """Return each current question with summary statistics for its current answers."""
    answer_stats = (
        latest_posts.filter(_IS_ANSWER)
        .groupBy(col("parent_id").alias("id"))
        .agg(
            count("*").alias("answers"),
            F.max("score").alias("best_score"),
            avg("score").alias("mean_score"),
            F.min("first_date").alias("first_answer_date"),
        )
    )
    return (
        latest_posts.filter(_IS_QUESTION)
        .selectExpr(
            "id", "tag", "score", "first_date", "accepted_answer != '' AS accepted"
        )
        .join(answer_stats, "id", "left")
        .fillna(0, ["answers"])
    )


def current_tag_stats(latest_posts: DataFrame) -> DataFrame:
    """Build the tag report from current questions. Any with an accepted answer count as solved."""
    report = build_tag_report(
        sum_tag_tallies(
            compute_tag_deltas(summarize_threads(latest_posts), require_answer=False)
        )
    )
    return report.withColumn("solved_share", expr("solved / (solved + unsolved)"))


def top_questions_per_tag(latest_posts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most answered questions per tag, breaking ties by highest id."""
    questions = summarize_threads(latest_posts).select(
        "id", "tag", "answers", "accepted", "best_score"
    )
    top_questions = top_per_group(questions, ["tag"], [desc("answers"), desc("id")], n)
    return top_questions.select(
        "id", "tag", "place", "answers", "accepted", "best_score"
    )


def broken_references(latest_posts: DataFrame) -> DataFrame:
    """Find posts that reference a missing or invalid accepted answer or parent question."""
    references = latest_posts.filter(
        f"{_IS_ANSWER} OR {_IS_QUESTION} AND accepted_answer != ''"
    ).select(
        "id",
        expr(_IS_ANSWER).alias("is_answer"),
        when(expr(_IS_ANSWER), col("parent_id"))
        .otherwise(as_integer("accepted_answer"))
        .alias("refers_to"),
    )
    # Join unparseable references on the post's own id to avoid skew from null join keys.
    references = references.withColumn("target", coalesce("refers_to", "id"))
    targets = latest_posts.selectExpr("id AS target", "post_type", "parent_id")
    fault_expr = f"""CASE WHEN is_answer THEN if(post_type <=> {QUESTION}, null, 'parent_missing')
                     WHEN refers_to IS NULL THEN 'accepted_unreadable'
                     WHEN NOT post_type <=> {ANSWER} THEN 'accepted_missing'
                     WHEN parent_id != id THEN 'accepted_elsewhere' END AS fault"""
    return (
        salted_join(references, targets, ["target"], spread_by="id", how="left")
        .selectExpr("id", fault_expr, "refers_to")
        .filter(col("fault").isNotNull())
    )


def accepted_vs_best_answer(latest_posts: DataFrame) -> DataFrame:
    """Summarize the score gap between the accepted and highest-scoring answers per tag.

    Only questions with at least two scored answers are included.
    """
    answers = latest_posts.filter(f"{_IS_ANSWER} AND score IS NOT NULL").selectExpr(
        "parent_id AS question", "id AS answer", "score"
    )
    multi_answer_questions = (
        answers.groupBy("question")
        .agg(count("*").alias("answers"), F.max("score").alias("best_score"))
        .filter("answers >= 2")
    )
    # Include the answer id in the join key to avoid skew from questions with many answers.
    return (
        latest_posts.filter(_IS_QUESTION)
        .select(
            col("id").alias("question"),
            as_integer("accepted_answer").alias("answer"),
            "tag",
        )
        .join(answers, ["question", "answer"])
        .join(multi_answer_questions, "question")
        .withColumn("gap", try_subtract("best_score", "score"))
        .groupBy("tag")
        .agg(
            count("*").alias("questions"),
            count_if(col("gap") == 0).alias("accepted_is_best"),
            avg("gap").alias("avg_gap"),
            F.max("gap").alias("max_gap"),
        )
    )


def answer_wait_times(latest_posts: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of days to first answer per tag."""
    days_to_answer = datediff("first_answer_date", "first_date")
    wait_days = when(days_to_answer < 0, 0).otherwise(days_to_answer).alias("wait")
    histogram = with_cumulative_counts(
        summarize_threads(latest_posts).groupBy("tag", wait_days).count(),
        ["tag"],
        "wait",
    )
    return histogram.groupBy("tag").agg(
        F.sum("count").alias("questions"),
        expr("sum(if(wait IS NULL, 0, count)) AS answered"),
        percentile("wait", 50).alias("median_days"),
        percentile("wait", 90).alias("p90_days"),
    )


def tag_monthly_league(latest_posts: DataFrame) -> DataFrame:
    """Rank tags by new questions per month, with their share and month-over-month change.

    Ranks come from a histogram of each month's counts to avoid sorting a whole month in one task.
    """
    monthly_counts = (
        latest_posts.filter(_IS_QUESTION)
        .groupBy(trunc("first_date", "month").alias("month"), "tag")
        .agg(count("*").alias("questions"))
    )
    rank_window = Window.partitionBy("month").orderBy(desc("questions"))
    month_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = monthly_counts.groupBy("month", "questions").agg(
        count("*").alias("tags")
    )
    ranks = histogram.select(
        "month",
        "questions",
        (
            col("questions") / F.sum(col("questions") * col("tags")).over(month_window)
        ).alias("share"),
        (F.sum("tags").over(rank_window) - col("tags") + 1).alias("place"),
    )
    month_number = year("month") * 12 + month("month")
    prev_month_window = (
        Window.partitionBy("tag").orderBy(month_number).rangeBetween(-1, -1)
    )
    change = col("questions") - coalesce(
        F.sum("questions").over(prev_month_window), lit(0)
    )
    join_keys = ["month", "questions"]
    return salted_join(
        monthly_counts.withColumn("change", change),
        ranks,
        join_keys,
        spread_by="tag",
        hot=find_hot_keys(histogram, join_keys, "tags"),
    ).select("month", "tag", "questions", "share", "place", "change")

"""Tests that models use all training data, run to convergence and avoid target leakage."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from linemill.errors import ConvergenceError
from linemill.learning import attendance, bookings, linear, questions, topics
from linemill.operators.posts import current_posts, summarize_threads
from linemill.operators.words import Tokenizer
from linemill.plans.inputs import DataFolder
from linemill.sources.posts import parse_posts
from linemill.sources.visits import parse_visits
from tests.support import data_dir, make_lines_df, make_visit_line


def test_topic_model_uses_rare_words_without_vocabulary_limit(spark):
    words_expr = "transform(sequence(0, 29), n -> concat('w', id div 2, 'x', n))"
    titles_df = spark.range(4000).selectExpr(
        "string(id) AS page", f"array_join({words_expr}, ' ') AS line"
    )
    tokenizer = Tokenizer(" ", spark.createDataFrame([], "word string"))
    topics_df = topics.title_topics(titles_df, tokenizer, topics=3)
    # Each of the 60,000 words occurs in only one pair of titles, and no other feature distinguishes titles.
    pairs_df = topics_df.groupBy(expr("page div 2")).agg(
        count_distinct("topic").alias("topics"),
        F.min("probability").alias("probability"),
    )
    assert pairs_df.filter("topics = 1 AND probability > 0.99").count() == 2000
    assert topics_df.select("topic").distinct().count() == 3
    with pytest.raises(ConvergenceError):
        topics.title_topics(titles_df.limit(10), tokenizer, topics=3, max_passes=1)


def test_classifier_raises_when_not_converged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    with pytest.raises(ConvergenceError):
        attendance.fit_no_shows(
            DataFolder(spark, data_dir("sf0.001")).visits(), str(tmp_path)
        )


def test_forecast_downweights_old_bookings_without_dropping_them(spark):
    start_date = date(2024, 1, 1)
    rows = [("idle", start_date - timedelta(weeks=60), 70)]
    rows += [("steady", start_date - timedelta(days), 5) for days in range(1, 701)]
    daily_df = spark.createDataFrame(rows, "building string, day date, actual long")
    forecast = bookings.forecast_bookings(daily_df, start_date, days=1).select(
        "building", "forecast"
    )
    forecast = dict(forecast.collect())
    assert forecast["steady"] == pytest.approx(5) and 0 < forecast["idle"] < 0.01


def test_post_booking_fields_do_not_leak_into_no_show_score(spark, tmp_path):
    attendance.fit_no_shows(
        DataFolder(spark, data_dir("sf0.001")).visits(), str(tmp_path)
    )
    booking_line = make_visit_line(appt_ts="8/1/2023 9:00", booked_ts="7/1/2023 9:00")
    post_booking_indices = {4, 6, 7, 8, 9, 13, 17}
    filled_fields = (
        "8/1/2023 8:00" if i in post_booking_indices else value
        for i, value in enumerate(booking_line.split(","))
    )
    visits_df = parse_visits(
        make_lines_df(spark, [booking_line, ",".join(filled_fields)])
    )
    first, second = attendance.score_no_shows(visits_df, str(tmp_path)).collect()
    assert (
        first.no_show != second.no_show
        and first.probability == second.probability != 0.5
    )


def test_accepted_field_does_not_leak_into_question_score(spark, tmp_path):
    train_df = summarize_threads(DataFolder(spark, data_dir("sf0.001")).current_posts())
    questions.fit_solved(train_df, str(tmp_path))
    lines_df = make_lines_df(
        spark, ["1,1,3,,2,Go", "1,2,,,2,Go", "2,3,,1,5,", "2,4,,2,5,"]
    )
    test_df = summarize_threads(current_posts(parse_posts(lines_df)))
    first, second = questions.score_solved(test_df, str(tmp_path)).collect()
    assert (
        first.solved != second.solved and first.probability == second.probability != 0.5
    )

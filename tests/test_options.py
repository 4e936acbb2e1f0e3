"""Tests for the options that disable default report quirks, and for sampling bounds."""

from datetime import datetime

import pytest

from linemill.operators import posts
from linemill.operators.graph import popularity
from linemill.operators.graph.edges import page_totals
from linemill.operators.visits import punctuality, samples, visitors
from linemill.sources.posts import parse_posts
from linemill.sources.visits import parse_visits
from tests.support import assert_rows, make_adjacency_df, make_lines_df, make_visit_line

TIMES = {"arrival_ts": "1/1/2020 9:00", "appt_ts": "3/7/2010 12:30"}


def test_non_positive_targets_are_counted_only_when_enabled(spark):
    totals_df = page_totals(make_adjacency_df(spark, ["1: 0 0 2", "-1: -1 0"]))
    assert_rows(
        popularity.top_linked_pages(totals_df), [(-1, 0, 1), (1, 0, 2), (2, 1, 3)]
    )
    assert_rows(
        popularity.top_linked_pages(totals_df, 1, positive_targets_only=False),
        [(0, 3, 1)],
    )


def test_orphan_answers_and_accepted_questions_without_answers(spark):
    posts_df = parse_posts(make_lines_df(spark, ["1,3,99,,0,Java", "2,15,,77,0,"]))
    assert_rows(
        posts.tag_answer_stats(posts_df),
        [("Java", 0, None, 1, 0.0), ("", 0, None, 1, 1.0)],
    )
    corrected_df = posts.tag_answer_stats(
        posts_df, keep_orphan_answers=False, require_answer=False
    )
    assert_rows(corrected_df, [("Java", 1, 0.0, 0, None)])


@pytest.mark.parametrize("noon_as_midnight, hour", [(True, 0), (False, 12)])
def test_noon_as_midnight_option(spark, noon_as_midnight, hour):
    visits_df = parse_visits(
        make_lines_df(spark, [make_visit_line(**TIMES)]), noon_as_midnight
    )
    expected_ts = datetime(2010, 3, 7, hour, 30)
    assert_rows(
        visitors.visitor_history(visits_df),
        [("JO A DOE ", expected_ts, expected_ts, 1)],
    )


@pytest.mark.parametrize("fraction, kept", [(-1, 0), (0, 0), (1, 3), (50, 3)])
def test_sample_fraction_is_clamped_between_zero_and_one(spark, fraction, kept):
    lines = [make_visit_line(**TIMES)] * 3 + [
        make_visit_line(appt_ts=TIMES["appt_ts"]),
        None,
    ]
    sample_df = samples.sample_lines(make_lines_df(spark, lines), fraction)
    assert [row.line for row in sample_df.collect()] == [lines[0].rstrip(",")] * kept


def test_larger_visitor_sample_is_superset_of_smaller_sample(spark):
    lines = [make_visit_line(f"NAME{n % 50},JO,", **TIMES) for n in range(100)]
    visits_df = parse_visits(make_lines_df(spark, lines))
    small_sample, large_sample = (
        set(samples.sample_by_visitor(visits_df, fraction, 7).collect())
        for fraction in (0.2, 0.6)
    )
    assert set() < small_sample < large_sample
    assert len(large_sample) == 2 * len({row.visitor for row in large_sample})


def test_every_booked_visit_has_one_lead_time_and_one_outcome(spark):
    appt = {"appt_ts": "1/9/2023 9:00"}
    booked = {"booked_ts": "1/4/2023 9:00"}
    arrived = {"arrival_ts": "1/9/2023 9:00"}
    cancelled = {"cancelled_ts": "1/5/2023 9:00"}
    cases = [
        booked,
        booked | arrived,
        booked | cancelled,
        {},
        {"booked_ts": "1/9/2023 9:01"} | arrived,
    ]
    visits_df = parse_visits(
        make_lines_df(spark, [make_visit_line(**appt, **case) for case in cases])
    )
    outcomes_df = punctuality.outcomes_by_lead_time(visits_df).drop(
        "access_type", "no_show_share"
    )
    assert_rows(outcomes_df, [(4, 3, 1, 1, 1), (None, 2, 0, 1, 1)])

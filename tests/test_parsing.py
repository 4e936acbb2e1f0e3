"""Tests for parsing raw lines into typed rows. The malformed lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from linemill.functions.strings import as_integer, trim_and_lower, split_and_trim
from linemill.functions.times import (
    to_minute_number,
    from_minute_number,
    format_twelve_hour,
    parse_timestamp,
)
from linemill.sources.links import classify_links, parse_league, parse_links
from linemill.sources.posts import classify_posts
from linemill.sources.visits import parse_visits
from tests.support import assert_rows, make_lines_df, make_visit_line


def assert_parses(spark, column, cases):
    assert dict(make_lines_df(spark, cases).select("line", column).collect()) == cases


def test_as_integer_accepts_only_optional_sign_and_ascii_digits_within_64_bits(spark):
    valid_cases = {
        "007": 7,
        "+5": 5,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        None,
        "",
        "-",
        " 1",
        "1\t",
        "1.0",
        "1e3",
        "1L",
        "٣",
        "1\x85",
        str(2**63),
    ]
    assert_parses(
        spark, as_integer("line"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamps_are_parsed_leniently(spark):
    valid_inputs = [
        "3/2/2010 8:30",
        " \t03/02/2010   08:30",
        "3/2/2010 8:30:00 PM",
        "2/30/2010 8:30",
    ]
    invalid_inputs = [
        None,
        "",
        "APPT",
        "3/2/2010",
        "3/2/2010\t8:30",
        "3/2/20100 8:30",
        "-3/2/2010 8:30",
    ]
    cases = dict.fromkeys(valid_inputs, datetime(2010, 3, 2, 8, 30)) | dict.fromkeys(
        invalid_inputs
    )
    cases |= {
        "3/2/2010 24:00": datetime(2010, 3, 3),
        "0/0/2010 0:61": datetime(2009, 11, 30, 1, 1),
        "3/2/10 8:30": datetime(10, 3, 2, 8, 30),
        "13/1/0 0:00": datetime(1, 1, 1),
        "10/10/1582 1:00": datetime(1582, 10, 10, 1),
        "12/31/9999 23:59": datetime(9999, 12, 31, 23, 59),
        "12/31/9999 24:00": None,
        "12/31/0 23:59": None,
        "9999/9999/9999 9999:9999": None,
    }
    expected = {text: timestamp and str(timestamp) for text, timestamp in cases.items()}
    assert_parses(spark, parse_timestamp("line").cast("string"), expected)


def test_noon_as_midnight_applies_only_to_literal_hour_twelve(spark):
    cases = {
        "3/7/2010 12:30": datetime(2010, 3, 7, 0, 30),
        "3/7/2010 11:90": datetime(2010, 3, 7, 12, 30),
        "3/7/2010 14:00": datetime(2010, 3, 7, 14),
    }
    assert_parses(spark, parse_timestamp("line", noon_as_midnight=True), cases)


def test_timestamp_in_dst_gap_is_preserved(spark):
    line = make_visit_line(arrival_ts="3/12/2023 3:10", appt_ts="3/12/2023 2:30")
    visit_df = parse_visits(make_lines_df(spark, [line])).withColumn(
        "n", to_minute_number("appt_ts")
    )
    assert_rows(
        visit_df.select(
            "minutes_early", format_twelve_hour("appt_ts"), from_minute_number("n")
        ),
        [(-40, "03/12/2023 02:30", datetime(2023, 3, 12, 2, 30))],
    )


def test_split_uses_literal_delimiters_and_drops_empty_tokens_before_trimming(spark):
    cases = {
        "a]b^c-d\\e&f": list("abcdef"),
        "-\t- x \ty\x01-": ["", "x \ty"],
        "one\r\ntwo🌲three": ["one", "two", "three"],
        "no\xa0break\xa0": ["no\xa0break\xa0"],
        "": [],
        None: None,
    }
    assert_parses(spark, split_and_trim("line", "]^-\\&&🌲"), cases)


def test_trim_and_lower_preserves_accents(spark):
    assert_parses(
        spark, trim_and_lower("line"), {"\t ÉL Ñ\x00": "él ñ", "ΟΔΟΣ": "οδος", " ": ""}
    )


def test_classifies_and_parses_link_lines(spark):
    lines = [
        " 07 : 2  -1:2",
        "6:",
        "1: x",
        "1: 2\t",
        f"1: 0 {2**63}",
        "1: +",
        " : ",
        None,
    ]
    classified_df = classify_links(make_lines_df(spark, lines)).orderBy("line_id")
    reasons = [row.reason for row in classified_df.collect()]
    assert reasons == [None] * 2 + ["bad_id"] * 4 + ["no_page", "empty"]
    parsed_df = parse_links(make_lines_df(spark, lines)).select("page", "links")
    assert_rows(parsed_df, [(7, [2, -1, 2]), (6, [])])


def test_named_link_lines_accept_any_token(spark):
    parsed_df = parse_links(make_lines_df(spark, ["A: a B,_c\td", ""]), named=True)
    assert_rows(parsed_df.select("page", "links"), [("A", ["a", "B,_c\td"])])


def test_fail_mode_raises_on_malformed_lines_but_skips_empty_lines(spark):
    assert (
        parse_links(
            make_lines_df(spark, ["1: 2", "", None]), on_malformed="fail"
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="1: two"):
        parse_links(
            make_lines_df(spark, ["1: 2", "1: two"]), on_malformed="fail"
        ).count()
    with pytest.raises(SparkRuntimeException, match="no_page"):
        parse_links(make_lines_df(spark, [":"]), on_malformed="fail").count()


def test_parse_league_keeps_only_integers(spark):
    assert_rows(
        parse_league(make_lines_df(spark, ["007", "0", " 3", "x", None])), [(7,), (0,)]
    )


def test_classifies_post_lines(spark):
    lines = ["1,5, ,,x,Go ,more", "2,,,5,-3", "3", "1,,,,,", "2,9,,,,", "type,id", ""]
    assert_rows(
        classify_posts(make_lines_df(spark, lines)).drop("file_date", "feed", "line"),
        [
            (1, 1, 5, " ", None, None, "Go ", None),
            (2, 2, None, "", 5, -3, "", None),
            (3, 3, None, "", None, None, "", None),
            (4, 1, None, "", None, None, "", "bad_id"),
            (5, 2, 9, "", None, None, "", "bad_parent"),
            (6, None, None, "", None, None, "", "bad_type"),
            (7, None, None, "", None, None, "", "empty"),
        ],
    )


def test_parse_visits_accepts_short_lines_and_treats_quotes_as_literals(spark):
    visits_df = parse_visits(make_lines_df(spark, ['"DOE, JR",JO', "", None]))
    assert_rows(
        visits_df.select("visitor", "visitee", "appt_ts"), [('"DOE  JR" JO', " ", None)]
    )

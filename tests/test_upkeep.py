"""Tests for load and merge jobs. The malformed input lines are synthetic."""

from datetime import date
from hashlib import sha512

import pytest
from pyspark.sql.functions import day, lit, udf

from linemill.jobs import loads, merges
from linemill.settings import overridden
from linemill.sinks.store import Store, Update
from linemill.sources.links import parse_links
from linemill.sources.tables import SCHEMAS
from linemill.sources.text import read_lines
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    make_lines_df,
    measure_shuffle_bytes,
    make_visit_line,
)


@pytest.mark.parametrize(
    "load, good, bad",
    [
        (
            loads.load_links,
            ["1: 2", "1: 2"],
            {"1: x": "bad_id", " ": "no_page", None: "empty"},
        ),
        (loads.load_posts, ["1,1,,,0,Go", "5"], {"type,id": "bad_type", "": "empty"}),
        (loads.load_visits, [make_visit_line(), "short"], {"": "empty", None: "empty"}),
    ],
)
def test_every_input_row_is_loaded_or_quarantined(spark, tmp_path, load, good, bad):
    load(make_lines_df(spark, [*bad, *good], first_id=100), str(tmp_path))
    loaded_df = load(make_lines_df(spark, [*good, *bad]), str(tmp_path))
    assert_rows(loaded_df.select("line_id"), [(1,), (2,)])
    quarantine_df = loads.read_quarantine(spark, str(tmp_path))
    assert_rows(quarantine_df.select("line", "reason"), bad.items())
    assert [path.parent for path in tmp_path.rglob("_SUCCESS")] == [tmp_path]


@pytest.mark.parametrize(
    "load, line", [(loads.load_links, "1: x"), (loads.load_posts, "1,x,,,0,")]
)
def test_strict_load_writes_nothing_on_malformed_input(spark, tmp_path, load, line):
    with pytest.raises(loads.MalformedInput, match=line):
        load(make_lines_df(spark, ["", line]), str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


@pytest.fixture
def deliver(spark, tmp_path):
    def merge_lines(merge_fn, first_id, *lines):
        file_date = lit(date(2023, 1, first_id))
        batch_df = make_lines_df(spark, lines, first_id).withColumn(
            "file_date", file_date
        )
        return merges.merge_delivery(batch_df, str(tmp_path), merge_fn)

    return merge_lines


def test_links_and_counts_stay_consistent_after_replays_failures_and_late_data(
    spark, tmp_path, deliver, monkeypatch
):
    def fail_commit(*args):
        raise OSError("a stop made up for the test")

    deliver(merges.in_link_counts, 10, "1: 2 2 3", "4: 3")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Update, "commit", fail_commit)
        deliver(merges.in_link_counts, 20, "1: 3", "4:", "1: x")
    assert_rows(Store(spark, str(tmp_path)).read("in_links"), [(2, 2), (3, 2)])

    deliver(merges.in_link_counts, 20, "1: 3", "4:", "1: x")
    deliver(merges.in_link_counts, 20, "1: 3", "4:", "1: x")
    tables = deliver(merges.in_link_counts, 1, "1: 9")
    assert_rows(
        tables.read("links").drop("file_date"), [(1, 20, [3], 3), (4, 21, [], 2)]
    )
    assert_rows(tables.read("in_links"), [(3, 1)])


def test_duplicate_lines_across_batches_are_counted_once(deliver):
    deliver(merges.recrawled_links, 10, "1: 2", "3: 4")
    deliver(merges.recrawled_links, 11, "3: 4")
    tables = deliver(merges.recrawled_links, 11, "3: 4", "1: 5")
    assert_rows(
        tables.read("links").select("page", "links", "crawls"),
        [(1, [5], 2), (3, [4], 1)],
    )


def test_page_ids_are_stable_and_output_parses_as_links(spark, tmp_path, deliver):
    deliver(merges.numbered_pages, 1, "b: a a B", "c:")
    deliver(merges.numbered_pages, 5, "A: c z")
    names_df = deliver(merges.numbered_pages, 5, "A: c z").read("names")
    assert_rows(names_df, zip("BabcAz", range(1, 7)))
    encoded_links_df = parse_links(
        read_lines(spark, str(tmp_path / "text")), on_malformed="fail"
    )
    assert_rows(encoded_links_df, [(3, [2, 2, 1]), (4, []), (5, [4, 6])])


def test_late_arriving_edit_splits_history_version(deliver):
    deliver(merges.post_history, 1, "1,5,,,0,Go")
    assert deliver(merges.post_history, 9, "1,5,,,00,Go").read("history").count() == 1
    history_df = deliver(merges.post_history, 4, "1,5,,,0,C").read("history")
    assert_rows(
        history_df.select("version", "tag", day("valid_from"), day("valid_to")),
        [(1, "Go", 1, 4), (2, "C", 4, 9), (3, "Go", 9, None)],
    )


def test_cancelled_visit_is_restored_only_by_newer_line(deliver):
    fields = {"booking": "B1", "appt_ts": "1/5/2023 9:00"}
    booked_line = make_visit_line(**fields)
    cancelled_line = make_visit_line(**fields, cancelled_ts="1/4/2023 9:00")
    deliver(
        merges.visit_corrections,
        10,
        cancelled_line,
        make_visit_line(booking="B2"),
        make_visit_line(),
        "",
    )
    assert merges.booked_visits(
        deliver(merges.visit_corrections, 1, booked_line)
    ).isEmpty()
    tables = deliver(merges.visit_corrections, 20, booked_line)
    assert_rows(merges.booked_visits(tables).select("booking", "line_id"), [("B1", 20)])
    assert_rows(
        tables.read("quarantine").select("line_id", "reason"),
        [(11, "no_appointment"), (12, "no_booking"), (13, "empty")],
    )


def booking_line(number, **fields):
    return make_visit_line(booking=number, appt_ts="1/5/2023 9:00", **fields)


def test_corrections_read_each_input_line_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @udf
    def count_reads(line):
        read_count.add(1)
        return line

    for first_id in (1, 3):
        lines_df = make_lines_df(spark, [booking_line("B1"), "short"], first_id)
        lines_df = lines_df.withColumn("line", count_reads("line"))
        merges.merge_delivery(lines_df, str(tmp_path), merges.visit_corrections)
    assert read_count.value == 4


def test_corrections_do_not_shuffle_bookings_older_than_batch(spark, deliver):
    # Use hashes as synthetic booking numbers so compression does not mask the shuffle size.
    booking_numbers = [sha512(b"%d" % number).hexdigest() for number in range(20)]
    existing_lines = [booking_line(number) for number in booking_numbers]
    deliver(merges.visit_corrections, 1, *existing_lines)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: deliver(merges.visit_corrections, 30, booking_line("B1"))
        )
    assert shuffle_bytes < sum(map(len, booking_numbers))


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_corrections_handle_null_duplicate_and_out_of_order_ids(
    spark, tmp_path, settings
):
    a, b, c, d = map(booking_line, "ABCD")
    batches = [
        [],
        [(-5, a), (-5, a), (10, b), (2, None), (2, None), (None, d)],
        [
            (20, booking_line("B", cancelled_ts="1/4/2023 9:00")),
            (None, a),
            (None, "short"),
        ],
        [(15, b), (30, c), (0, d), (2, None)],
        [(15, b), (30, c)],
        [],
    ]
    with overridden(spark, settings):
        for batch in batches:
            rows = [
                (line_id, date(2023, 1, 1), "front", line) for line_id, line in batch
            ]
            lines_df = spark.createDataFrame(rows, SCHEMAS["visit_lines"])
            tables = merges.merge_delivery(
                lines_df, str(tmp_path), merges.visit_corrections
            )
    booked_df = merges.booked_visits(tables).select("booking", "line_id")
    assert_rows(booked_df, [("A", -5), ("C", 30), ("D", 0)])
    assert_rows(
        tables.read("quarantine").drop("file_date"),
        [(2, "front", None, "empty")] * 2 + [(None, "front", "short", "no_booking")],
    )

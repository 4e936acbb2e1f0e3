"""Tests for streaming job state across micro-batches and after crash recovery."""

from datetime import date, datetime, timedelta
from hashlib import sha512
from itertools import count, repeat

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trim

from linemill.settings import overridden
from linemill.sinks import store
from linemill.sinks.store import Update
from linemill.sources.tables import read_table_stream
from linemill.streaming import links, posts, visits
from linemill.streaming.runtime import RESULT, open_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    make_lines_df,
    measure_shuffle_bytes,
    make_visit_line,
)


class StreamHarness:
    """Write input lines for a streaming job and restart the job for each batch."""

    def __init__(self, spark, base_dir, start_job):
        self.spark, self.start_job = spark, start_job
        self.inbox = str(base_dir / "inbox")
        self.folder = str(base_dir / "job")
        self.ids = count(1, 100)

    def put(self, day, *lines):
        file_date = lit(date(2022, 12, 31) + timedelta(day))
        lines_df = make_lines_df(self.spark, lines, next(self.ids)).withColumn(
            "file_date", file_date
        )
        lines_df.coalesce(1).write.mode("append").parquet(self.inbox)

    def start(self, files_per_batch=None, **options):
        stream_df = read_table_stream(
            self.spark, self.inbox, "visit_lines", files_per_batch
        )
        self.job = self.start_job(stream_df, self.folder, **options)
        return self.job

    def deliver(self, day, *lines):
        self.put(day, *lines)
        return self.start().wait().read(RESULT)

    def side_table(self, name):
        return self.spark.read.parquet(f"{self.folder}/{name}")


def test_orphan_page_is_removed_once_linked(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, links.orphan_pages)
    assert_rows(harness.deliver(1, "1: 2", "3:", "4: x").select("page"), [(1,), (3,)])
    orphans_df = harness.deliver(2, "2: 1", "3: 9", "5:")
    assert_rows(orphans_df.select("page", F.day("declared_on")), [(3, 1), (5, 2)])
    assert_rows(
        harness.side_table("quarantine").select("line", "reason"), [("4: x", "bad_id")]
    )


def test_answer_stats_are_reassigned_to_tag_when_question_arrives(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, posts.tag_answer_stats)
    assert_rows(harness.deliver(1, "2,8,,5,0,"), [("", 0, None, 1, 1.0)])
    assert_rows(
        harness.deliver(2, "1,5,8,,0,Go", "2,9,,5,0,"), [("Go", 1, 2.0, 0, None)]
    )


def test_alert_is_emitted_once_and_only_after_deadline(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, posts.unanswered_questions)
    harness.put(1, "1,1,,,0,Go", "1,2,,,0,Go", "2,30,,3,0,")
    assert harness.deliver(8, "1,3,,,0,Go", "1,1,,,0,Zig").isEmpty()
    harness.put(8, "2,20,,2,0,")
    expected_alerts = [(1, "Go", date(2023, 1, 1))]
    assert_rows(harness.deliver(9, "2,21,,2,0,"), expected_alerts)
    assert_rows(
        harness.deliver(30, "2,10,,1,0,", "1,1,10,,0,Go", "1,4,,,0,Go"), expected_alerts
    )
    assert_rows(open_tables(spark, harness.folder).read("open").select("id"), [(4,)])


def test_ingest_deduplicates_lines_regardless_of_lateness(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, visits.ingest)
    line = make_visit_line(appt_ts="1/1/22 9:00")
    harness.deliver(1, line, line, make_visit_line())
    assert_rows(
        harness.deliver(400, line).select("line", "file_date"),
        [(line, date(2023, 1, 1))],
    )
    quarantine_df = open_tables(spark, harness.folder).read("quarantine")
    assert_rows(quarantine_df.select("reason"), [("no_appointment",)])


@pytest.mark.usefixtures("as_if_large")
def test_ingest_prunes_month_partitions_not_in_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, visits.ingest)
    january_lines, may_lines = (
        [make_visit_line(appt_ts=f"{m}/{d}/2023 9:00") for d in range(1, 9)]
        for m in (1, 5)
    )
    harness.deliver(1, *january_lines, *may_lines[:6])
    january_files = list(tmp_path.rglob("appt_month=2023-01-01/*.parquet"))
    assert january_files
    for file in january_files:
        # Corrupt the file so the test fails if the job reads it.
        file.write_bytes(b"damaged")
    assert_rows(
        harness.deliver(2, *may_lines)
        .filter("appt_month = '2023-05-01'")
        .select("line"),
        zip(may_lines),
    )


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_ingest_handles_null_lines_duplicate_ids_and_batches_without_new_rows(
    spark, tmp_path, settings
):
    harness = StreamHarness(spark, tmp_path, visits.ingest)
    harness.ids = repeat(1)
    early_line = make_visit_line(appt_ts="1/1/2023 9:00", arrival_ts="1/1/2023 8:55")
    no_show_line = make_visit_line(",,", ",", appt_ts="2/30/2023 9:00")
    with overridden(spark, settings):
        assert harness.deliver(1).isEmpty()
        harness.put(3, early_line, None, early_line)
        harness.deliver(2, early_line, None)
        harness.deliver(4, "", "short")
        harness.deliver(5, early_line)
        result_df = harness.deliver(6, no_show_line, early_line, no_show_line)
    assert_rows(
        result_df.select(
            "line", F.day("file_date"), "visitor", "visitee", "appt_ts", "minutes_early"
        ),
        [
            (early_line, 2, "DOE JO A", "KIM LEE", datetime(2023, 1, 1, 9), 5),
            (no_show_line, 6, "  ", " ", datetime(2023, 3, 2, 9), None),
        ],
    )
    assert_rows(
        open_tables(spark, harness.folder)
        .read("quarantine")
        .select("line_id", "line", "reason"),
        [
            (2, None, "empty"),
            (2, None, "empty"),
            (1, "", "empty"),
            (2, "short", "no_appointment"),
        ],
    )


def test_ingest_shuffles_batch_twice_regardless_of_prior_batch_count(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, visits.ingest)
    for day in (1, 2, 3):
        harness.deliver(day, make_visit_line(f"{day},,", appt_ts="1/1/2023 9:00"))
    # Use hashes as synthetic names so compression does not mask the shuffle size.
    names = [sha512(b"%d" % i).hexdigest() for i in range(3000)]
    lines = [make_visit_line(f"{name},,", appt_ts="1/1/2023 9:00") for name in names]
    harness.put(4, *lines)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert measure_shuffle_bytes(spark, lambda: harness.start().wait()) < 3 * sum(
            map(len, names)
        )
    assert open_tables(spark, harness.folder).read(RESULT).count() == 3003


@pytest.mark.usefixtures("as_if_large")
def test_ingest_writes_large_batch_directly_to_buckets(spark, tmp_path, monkeypatch):
    harness = StreamHarness(spark, tmp_path, visits.ingest)
    line = make_visit_line(appt_ts="1/1/2023 9:00")
    original_parquet = DataFrameWriter.parquet
    unbucketed_paths = []

    def spy_on_parquet(writer, path):
        unbucketed_paths.append(path)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_parquet)
    assert_rows(harness.deliver(1, line).select("line"), [(line,)])
    assert unbucketed_paths and not [
        path for path in unbucketed_paths if f"/tables/{RESULT}/" in path
    ]


def test_closed_daily_windows_keep_counts_and_evict_state(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, visits.daily_visits)
    first_line = make_visit_line(appt_ts="1/1/2023 9:00")
    future_line = make_visit_line(appt_ts="1/1/2033 9:00")
    harness.deliver(
        8, first_line, future_line, make_visit_line(appt_ts="1/8/2023 23:59")
    )
    harness.put(8, first_line)
    daily_counts_df = harness.deliver(
        30, first_line, make_visit_line(appt_ts="1/30/2023 9:00")
    )
    assert_rows(
        daily_counts_df.select(F.day("day"), "visits"), [(1, 2), (8, 1), (30, 1)]
    )
    assert_rows(
        harness.side_table("diverted").select("reason"),
        [("future_dated",), ("too_late",)],
    )
    assert harness.job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 1


def test_late_arriving_visit_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, visits.visitor_sessions)
    timestamps = ["1/1/2023 9:00", "1/15/2023 9:00", "1/22/2023 9:01"]
    assert (
        harness.deliver(23, *(make_visit_line(appt_ts=ts) for ts in timestamps)).count()
        == 3
    )
    sessions_df = harness.deliver(90, make_visit_line(appt_ts="1/8/2023 9:00"))
    session_bounds_df = sessions_df.select(
        F.day("first_appt"), F.day("last_appt"), "visits"
    )
    assert_rows(session_bounds_df, [(1, 15, 3), (22, 22, 1)])


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    "job, column",
    [(visits.visitor_history, "appointments"), (visits.visitor_sessions, "visits")],
)
def test_crash_before_or_after_commit_does_not_double_count(
    spark, tmp_path, monkeypatch, job, column, committed
):
    harness = StreamHarness(spark, tmp_path, job)
    line = make_visit_line(appt_ts="1/1/2023 9:00")
    original_commit = Update.commit

    def simulate_crash(update, *args):
        if committed:
            original_commit(update, *args)
        raise OSError("a crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Update, "commit", simulate_crash)
        harness.deliver(1, line, line)
    assert_rows(harness.deliver(2, line).select(column), [(3,)])


def test_backlog_is_processed_in_micro_batches_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AT", 3)
    harness = StreamHarness(spark, tmp_path, visits.visitor_history)
    for day, names in enumerate(["AB", "A", "C", "AC"], 1):
        harness.put(
            day,
            *(make_visit_line(f"{name},,", appt_ts="1/1/2023 9:00") for name in names),
        )
    history_df = harness.start(files_per_batch=1).wait().read(RESULT)
    assert harness.job.queries[0].lastProgress.batchId == 3
    assert_rows(
        history_df.select(trim("visitor"), "appointments"),
        [("A", 3), ("B", 1), ("C", 2)],
    )


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, visits.hourly_punctuality)
    late_visitor_line = make_visit_line(
        appt_ts="1/1/2023 9:00", arrival_ts="1/1/2023 9:10"
    )
    harness.put(1, late_visitor_line)
    job = harness.start(every="100 milliseconds")
    try:
        for expected_count in (1, 2):
            job.queries[0].processAllAvailable()
            hourly_df = open_tables(spark, harness.folder).read(RESULT)
            assert_rows(
                hourly_df, [(9, expected_count, expected_count, -10.0, 0, None, 10.0)]
            )
            harness.put(2, late_visitor_line)
    finally:
        job.stop()

"""Visitor co-occurrence and overlapping appointments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from linemill.functions.frames import explode_variants
from linemill.operators.ordered import with_running_totals
from linemill.operators.skew import find_hot_keys, salted_join
from linemill.operators.visits.selection import (
    EMPTY_NAME,
    filter_booked,
    filter_not_null,
)
from linemill.sinks.workspace import Workspace

# A task can generate this many pairs for the cost of shuffling one row.
_PAIRS_PER_ROW = 10


def co_visitors(visits: DataFrame) -> DataFrame:
    """Find visitor pairs who share at least two meetings, keyed by booking and appointment time.

    A full self-join is too expensive because one meeting may account for much of the log, so this
    uses a set similarity join with prefix filtering. Each visitor's largest meeting is excluded
    from candidate generation: two visitors who share two meetings must share one that is the
    largest for neither. One-time visitors are therefore never paired, and the largest meetings
    generate very few candidates. Of a pair's two excluded meetings, only the smaller can also be
    shared, which a single lookup checks.
    """
    attendance = _attendance_outside_largest_meeting(visits)
    meeting_sizes = attendance.groupBy("meeting").count()
    candidates = (
        salted_join(
            attendance.toDF("visitor_a", "meeting", "largest_a"),
            attendance.toDF("visitor_b", "meeting", "largest_b"),
            ["meeting"],
            spread_by="visitor_a",
            hot=find_hot_keys(
                meeting_sizes, ["meeting"], F.pow("count", 2) / _PAIRS_PER_ROW
            ),
        )
        .filter("visitor_a < visitor_b")
        .groupBy("visitor_a", "visitor_b", "largest_a", "largest_b")
        .agg(
            count("*").alias("meetings"),
            F.min("meeting.appt_ts").alias("first_appt"),
            F.max("meeting.appt_ts").alias("last_appt"),
        )
        .selectExpr(
            "*",
            "if(largest_a < largest_b, visitor_b, visitor_a) AS visitor",
            "if(largest_a < largest_b, visitor_a, visitor_b) AS partner",
            "least(largest_a, largest_b) AS meeting",
        )
    )
    attendance_lookup = attendance.select(
        "visitor", "meeting", lit(True).alias("attends")
    )
    return (
        salted_join(
            candidates,
            attendance_lookup,
            ["visitor", "meeting"],
            spread_by="partner",
            how="left",
        )
        .withColumn(
            "extra", expr("if(attends OR largest_a = largest_b, meeting.appt_ts, null)")
        )
        .selectExpr(
            "visitor_a",
            "visitor_b",
            "meetings + int(extra IS NOT NULL) AS meetings",
            "least(first_appt, extra) AS first_appt",
            "greatest(last_appt, extra) AS last_appt",
        )
        .filter("meetings >= 2")
    )


def _attendance_outside_largest_meeting(visits: DataFrame) -> DataFrame:
    """Return ``visitor, meeting, largest`` rows, excluding each visitor's largest meeting.

    Meetings are structs that sort by size.
    """
    workspace = Workspace(visits.sparkSession, "co-visitors")
    meeting_keys = ["booking", "appt_ts"]
    named_visits = filter_booked(visits, "visitor", "booking").filter(
        col("visitor") != EMPTY_NAME
    )
    attendance = named_visits.filter("booking != ''").distinct()
    meeting_sizes = (
        attendance.groupBy(*meeting_keys)
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    attendance_with_size = workspace.save(
        salted_join(
            attendance,
            meeting_sizes,
            meeting_keys,
            spread_by="visitor",
            hot=find_hot_keys(meeting_sizes, meeting_keys, "size"),
        ).select("visitor", struct("size", *meeting_keys).alias("meeting"))
    )
    repeat_visitors = (
        attendance_with_size.groupBy("visitor")
        .agg(F.max("meeting").alias("largest"), count("*").alias("meetings"))
        .filter("meetings > 1")
    )
    hot_keys = find_hot_keys(repeat_visitors, ["visitor"], "meetings")
    filtered_attendance = workspace.save(
        salted_join(
            attendance_with_size,
            repeat_visitors,
            ["visitor"],
            spread_by="meeting",
            hot=hot_keys,
        )
        .filter("meeting != largest")
        .select("visitor", "meeting", "largest")
    )
    workspace.discard(attendance_with_size)
    return filtered_attendance


def overlapping_appointments(visits: DataFrame) -> DataFrame:
    """Find appointments that overlap the same visitor's appointments with other visitees.

    A sweep line counts the overlaps without enumerating pairs. An appointment's overlap count is
    the number that start before it ends minus the number that have ended by its start, both of
    which are running counts per visitor. The same count per visitor and visitee is then subtracted
    to exclude overlaps with the same visitee.
    """
    appointment_cols = ("visitor", "visitee", "start_ts", "end_ts")
    appointments = (
        filter_not_null(visits, ["appt_ts", "appt_end_ts"], "visitor", "visitee")
        .filter((col("visitor") != EMPTY_NAME) & (col("appt_end_ts") > col("appt_ts")))
        .selectExpr(
            "visitor", "visitee", "appt_ts AS start_ts", "appt_end_ts AS end_ts"
        )
        .distinct()
    )
    # A visitee name always contains a space, so '' is a safe sentinel for "all visitees".
    events = explode_variants(
        *(
            {
                "timeline": timeline,
                "at": col(ts_col),
                "opens": lit(ts_col == "start_ts"),
            }
            for timeline in (lit(""), col("visitee"))
            for ts_col in ("start_ts", "end_ts")
        )
    )
    running_counts = with_running_totals(
        appointments.select(*appointment_cols, events),
        keys=["visitor", "timeline"],
        order=["at", "opens", *appointment_cols[1:]],
        amounts={"started": expr("int(opens)"), "ended": expr("int(NOT opens)")},
    )
    overlap_count = expr(
        "sum(if(timeline = '', 1, -1) * if(opens, -ended, started)) AS clashes"
    )
    return (
        running_counts.groupBy(*appointment_cols)
        .agg(overlap_count)
        .filter("clashes > 0")
    )

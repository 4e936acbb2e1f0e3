"""Parsers for comma-separated visitor log lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr

from linemill.functions.frames import prevent_filter_pushdown, with_fields
from linemill.functions.strings import as_integer
from linemill.functions.times import minutes_between, parse_timestamp
from linemill.sources.faults import EMPTY

# Position of each field in a line. Fields ending in _ts are timestamps.
FIELDS = {
    "name_last": 0,
    "name_first": 1,
    "name_mid": 2,
    "booking": 3,
    "access_type": 5,
    "arrival_ts": 6,
    "exit_ts": 8,
    "booked_ts": 10,
    "appt_ts": 11,
    "appt_end_ts": 12,
    "cancelled_ts": 13,
    "group_size": 14,
    "channel": 16,
    "visitee_last": 19,
    "visitee_first": 20,
    "building": 21,
}

_IS_EMPTY = "line IS NULL OR line = ''"

# Optional rejection rules that a job can enable, keyed by reason.
REJECTION_RULES = {"no_booking": "booking = ''", "no_appointment": "appt_ts IS NULL"}


def with_visit_fields(lines: DataFrame, noon_as_midnight: bool = False) -> DataFrame:
    """Add the typed fields, ``visitor``, ``visitee`` and ``minutes_early`` to every row.

    Invalid timestamps become null. Spark parses only the columns used downstream.
    """
    timestamps = {
        name: parse_timestamp(name, noon_as_midnight)
        for name in FIELDS
        if name.endswith("_ts")
    }
    return (
        with_fields(lines, FIELDS)
        .withColumns({**timestamps, "group_size": as_integer("group_size")})
        .select(
            "*",
            concat_ws(" ", "name_last", "name_first", "name_mid").alias("visitor"),
            concat_ws(" ", "visitee_last", "visitee_first").alias("visitee"),
            minutes_between("arrival_ts", "appt_ts").alias("minutes_early"),
        )
    )


def classify_visits(lines: DataFrame, rules: Sequence[str] = ()) -> DataFrame:
    """Add the typed fields, and a ``reason`` if the line is empty or rejected by ``rules``."""
    checks = {EMPTY: _IS_EMPTY} | {rule: REJECTION_RULES[rule] for rule in rules}
    when_clauses = " ".join(
        f"WHEN {check} THEN '{reason}'" for reason, check in checks.items()
    )
    parsed = with_visit_fields(lines)
    if "no_appointment" in rules:
        parsed = prevent_filter_pushdown(parsed, "appt_ts")
    return parsed.withColumn("reason", expr(f"CASE {when_clauses} END"))


def parse_visits(lines: DataFrame, noon_as_midnight: bool = False) -> DataFrame:
    """Parse every non-empty line as a visit, including headers and lines with missing fields."""
    return with_visit_fields(lines.filter(~expr(_IS_EMPTY)), noon_as_midnight)

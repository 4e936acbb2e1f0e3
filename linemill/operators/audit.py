"""Data quality counts of valid, invalid and duplicate lines, for review before running reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sha2, unhex, when

from linemill.functions.frames import prevent_filter_pushdown, with_fields
from linemill.functions.times import month_of
from linemill.sources.links import classify_links
from linemill.sources.posts import classify_posts
from linemill.sources.visits import FIELDS, with_visit_fields

_DIGEST_BYTES = 16

_EMPTY_STATUS_CLAUSE = "WHEN line IS NULL OR line = '' THEN 'empty'"
_PARSED_STATUS = f"CASE {_EMPTY_STATUS_CLAUSE} WHEN reason IS NOT NULL THEN 'malformed' ELSE 'ok' END"
_VISIT_STATUS = f"""
    CASE {_EMPTY_STATUS_CLAUSE}
         WHEN octet_length(line) - octet_length(replace(line, ',')) < {FIELDS["visitee_first"]}
              THEN 'short'
         WHEN appt_ts IS NULL THEN 'no_appointment'
         WHEN arrival = '' THEN 'no_arrival'
         WHEN arrival_ts IS NULL THEN 'bad_arrival'
         ELSE 'ok' END"""


def link_status(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column: empty, malformed or ok."""
    return classify_links(lines).withColumn("status", expr(_PARSED_STATUS))


def post_status(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column: empty, malformed or ok."""
    return classify_posts(lines).withColumn("status", expr(_PARSED_STATUS))


def visit_status(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column: empty, short, no_appointment, no_arrival, bad_arrival or ok."""
    typed = with_fields(with_visit_fields(lines), {"arrival": FIELDS["arrival_ts"]})
    timestamp_cols = ("appt_ts", "arrival_ts")
    parsed = prevent_filter_pushdown(
        typed.select(*lines.columns, "arrival", *timestamp_cols), *timestamp_cols
    )
    return parsed.withColumn("status", expr(_VISIT_STATUS))


def audit_lines(
    lines: DataFrame, source: str, with_status: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count ``lines`` and duplicates of earlier lines (``repeats``) by delivery month and status.

    Lines are classified during the scan, so only digests and pre-aggregated counts are shuffled.
    """
    digest = unhex(sha2("line", 256)).substr(1, _DIGEST_BYTES).alias("text")
    digest_counts = (
        with_status(lines)
        .groupBy(digest, month_of("file_date").alias("month"), "status")
        .agg(count("*").alias("lines"), F.min("line_id").alias("first_line_id"))
    )
    # Window partitions stay small: each digest has at most one row per month here.
    is_first_occurrence = col("first_line_id") == F.min("first_line_id").over(
        Window.partitionBy("text")
    )
    duplicate_count = when(col("text").isNull(), 0).otherwise(
        col("lines") - is_first_occurrence.cast("int")
    )
    return (
        digest_counts.withColumn("repeats", duplicate_count)
        .groupBy(lit(source).alias("source"), "month", "status")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("repeats").alias("repeats"),
            F.min("first_line_id").alias("first_line_id"),
        )
    )

"""Reconciliation of bookings against the outcomes of their listed visitors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from linemill.operators.visits.selection import filter_booked

_OUTCOME = """CASE WHEN cancelled_ts IS NOT NULL THEN 'cancelled'
                   WHEN arrival_ts IS NULL THEN 'no_show'
                   WHEN exit_ts >= arrival_ts THEN 'signed_out' ELSE 'not_signed_out' END"""


def reconcile_bookings(visits: DataFrame) -> DataFrame:
    """Compare each booking's stated size with its listed, cancelled, arrived and no-show counts.

    Rows are deduplicated to the latest line per booking and visitor. ``visitee`` and
    ``booked_size`` come from the booking's latest line. A visitor who arrived counts as
    ``not_signed_out`` if the exit time is missing or before the arrival.
    """
    columns = ("line_id", "booking", "visitor", "visitee", "group_size")
    latest_records = (
        filter_booked(visits, *columns, "cancelled_ts", "arrival_ts", "exit_ts")
        .filter("booking != ''")
        .withColumn("outcome", expr(_OUTCOME))
        .groupBy("booking", "visitor")
        .agg(expr("max(struct(line_id, visitee, group_size, outcome)) AS last"))
    )
    bookings = latest_records.groupBy("booking").agg(
        F.max("last").alias("stated"),
        count("*").alias("listed"),
        expr("count_if(last.outcome = 'cancelled') AS cancelled"),
        expr("count_if(last.outcome = 'no_show') AS no_shows"),
        expr("count_if(last.outcome = 'not_signed_out') AS not_signed_out"),
    )
    return bookings.selectExpr(
        "booking",
        "stated.visitee",
        "stated.group_size AS booked_size",
        "listed",
        "listed = stated.group_size AS size_matches",
        "cancelled",
        "listed - cancelled - no_shows AS arrived",
        "no_shows",
        "not_signed_out",
    )

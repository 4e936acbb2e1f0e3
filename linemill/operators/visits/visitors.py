"""Visitor-level aggregations: history, rankings, retention, sessions and distinct counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    months_between,
    when,
)

from linemill.functions.strings import trim_and_lower
from linemill.functions.times import (
    MINUTES_PER_DAY,
    day_of,
    to_minute_number,
    minutes_between,
    month_of,
)
from linemill.operators.ranking import top_n, top_per_group
from linemill.operators.visits.selection import filter_booked

NAME_PARTS = ("name_last", "name_first", "name_mid")

# An inactivity gap longer than this ends a session.
SESSION_GAP_MINUTES = 7 * MINUTES_PER_DAY


def visitor_history(visits: DataFrame) -> DataFrame:
    """Return each visitor's first and last appointment and appointment count.

    Only non-null timestamps are counted, so the count may be zero. The ``visitor`` column holds
    the first, middle and last name, each followed by a space.
    """
    full_name = concat_ws(" ", "name_first", "name_mid", "name_last", lit(""))
    return (
        visits.select(full_name.alias("visitor"), "appt_ts")
        .groupBy("visitor")
        .agg(
            F.min("appt_ts").alias("first_appt"),
            F.max("appt_ts").alias("last_appt"),
            count("appt_ts").alias("appointments"),
        )
    )


def clean_visitor_history(visits: DataFrame) -> DataFrame:
    """Aggregate history by trimmed, lowercased name, with distinct appointments and spellings."""
    raw_name = concat_ws(",", *NAME_PARTS).alias("spelling")
    return (
        filter_booked(visits, *NAME_PARTS)
        .select(
            "appt_ts",
            raw_name,
            *(trim_and_lower(part).alias(part) for part in NAME_PARTS)
        )
        .filter(concat(*NAME_PARTS) != "")
        .groupBy(*NAME_PARTS)
        .agg(
            F.min("appt_ts").alias("first_appt"),
            F.max("appt_ts").alias("last_appt"),
            count_distinct("appt_ts").alias("appointments"),
            count_distinct("spelling").alias("spellings"),
        )
    )


def latest_visits(visits: DataFrame) -> DataFrame:
    """Return each visitor's appointment count, first and last appointment, and latest visitee.

    Supports streaming DataFrames.
    """
    return (
        filter_booked(visits, "visitor", "visitee")
        .groupBy("visitor")
        .agg(
            count("*").alias("appointments"),
            F.min("appt_ts").alias("first_appt"),
            expr(
                "max(struct(appt_ts AS last_appt, visitee AS last_visitee)) AS latest"
            ),
        )
        .select("visitor", "appointments", "first_appt", "latest.*")
    )


def top_meetings(visits: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent ``visitor; visitee`` pairs as ``pair, count, position``."""
    pair_counts = visits.groupBy(
        concat_ws("; ", "visitor", "visitee").alias("pair")
    ).count()
    return top_n(pair_counts, "count", "pair", n)


def top_visitors_per_visitee(visits: DataFrame, n: int = 10) -> DataFrame:
    """Return each visitee's ``n`` most frequent visitors and their share of its total visits."""
    pair_counts = visits.groupBy("visitee", "visitor").agg(count("*").alias("visits"))
    totals = pair_counts.groupBy("visitee").agg(F.sum("visits").alias("total"))
    top = top_per_group(pair_counts, ["visitee"], [desc("visits"), desc("visitor")], n)
    return (
        top.join(totals, "visitee")
        .withColumn("share", expr("visits / total"))
        .drop("total")
    )


def return_gaps(visits: DataFrame) -> DataFrame:
    """Compute days-between-visits statistics and the longest daily streak per returning visitor."""
    visitor_window = Window.partitionBy("visitor").orderBy("day")
    streak_start = F.max(when(~col("gap").eqNullSafe(1), col("day"))).over(
        visitor_window
    )
    return (
        filter_booked(visits, "visitor")
        .select("visitor", day_of("appt_ts").alias("day"))
        .distinct()
        .withColumn("gap", datediff("day", lag("day").over(visitor_window)))
        .withColumn("streak", datediff("day", streak_start) + 1)
        .groupBy("visitor")
        .agg(
            count("*").alias("days"),
            F.min("gap").alias("min_gap"),
            avg("gap").alias("avg_gap"),
            F.max("gap").alias("max_gap"),
            F.max("streak").alias("longest_streak"),
        )
        .filter("days > 1")
    )


def cohorts(visits: DataFrame) -> DataFrame:
    """Compute monthly retention, with visitors grouped into cohorts by month of first visit."""
    months_later = months_between("month", "cohort").cast("int").alias("months_later")
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort"))
    return (
        filter_booked(visits, "visitor")
        .select("visitor", month_of("appt_ts").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("visitor")))
        .groupBy("cohort", months_later)
        .agg(count("*").alias("visitors"))
        .withColumn("share", col("visitors") / cohort_size)
    )


def build_partial_sessions(visits: DataFrame) -> DataFrame:
    """Pre-aggregate each visitor's visits into fixed time buckets.

    A bucket is one session gap wide, so its visits always belong to the same session.
    """
    time_bucket = floor(to_minute_number("appt_ts") / SESSION_GAP_MINUTES).alias(
        "period"
    )
    return (
        filter_booked(visits, "visitor")
        .groupBy("visitor", time_bucket)
        .agg(
            F.min("appt_ts").alias("first_appt"),
            F.max("appt_ts").alias("last_appt"),
            count("*").alias("visits"),
        )
        .drop("period")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each visitor's partial or full sessions that overlap or are within the session gap."""
    visitor_window = Window.partitionBy("visitor").orderBy("first_appt")
    preceding_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_session = minutes_between("reached", "first_appt") > SESSION_GAP_MINUTES
    return (
        sessions.withColumn("reached", F.max("last_appt").over(preceding_window))
        .withColumn("session", count_if(is_new_session).over(visitor_window))
        .groupBy("visitor", "session")
        .agg(
            F.min("first_appt").alias("first_appt"),
            F.max("last_appt").alias("last_appt"),
            F.sum("visits").alias("visits"),
        )
        .drop("session")
    )


def visitor_sketches(visits: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Count visits and build a HyperLogLog visitor sketch (8 KB, 1% error) per feed and month."""
    return (
        filter_booked(visits, "feed", "visitor")
        .groupBy("feed", month_of("appt_ts").alias("month"))
        .agg(
            count("*").alias("visits"),
            hll_sketch_agg("visitor", precision_bits).alias("sketch"),
        )
    )


def distinct_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors from sketches, cubed by feed and month (null means "all")."""
    return sketches.cube("feed", "month").agg(
        F.sum("visits").alias("visits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
    )

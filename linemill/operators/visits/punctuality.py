"""Visitor punctuality metrics. ``minutes_early`` is negative for a late arrival."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, weekday, when

from linemill.functions.times import MINUTES_PER_DAY, day_of, minutes_between
from linemill.operators.ranking import with_cumulative_counts, median, percentile
from linemill.operators.visits.selection import IS_TIMED, filter_booked, filter_timed

_MEASURES = {
    "visits": "count(*)",
    "late": "count_if(minutes_early < 0)",
    "avg_late_min": "avg(if(minutes_early < 0, minutes_early, null))",
    "early": "count_if(minutes_early > 0)",
    "avg_early_min": "avg(if(minutes_early > 0, minutes_early, null))",
    "avg_abs_min": "avg(abs(minutes_early))",
}


def _build_measure_columns(*names: str) -> list[Column]:
    return [expr(_MEASURES[name]).alias(name) for name in names]


def hourly_punctuality(visits: DataFrame) -> DataFrame:
    """Compute late and early arrival counts and average minutes by appointment hour.

    Supports streaming DataFrames.
    """
    return filter_timed(visits).groupBy("hour").agg(*_build_measure_columns(*_MEASURES))


def punctuality_cube(visits: DataFrame) -> DataFrame:
    """Build a punctuality cube by building, weekday (Monday is 1) and hour, with null for "all".

    Pre-aggregates to the finest grain so that visits are not copied into all eight grouping sets.
    """
    count_cols = ("visits", "late", "early")
    return (
        filter_timed(visits, "building")
        .groupBy("building", (weekday("appt_ts") + 1).alias("weekday"), "hour")
        .agg(
            *_build_measure_columns(*count_cols),
            F.sum(F.abs("minutes_early")).alias("minutes_off"),
        )
        .cube("building", "weekday", "hour")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            (F.sum("minutes_off") / F.sum("visits")).alias("avg_abs_min"),
        )
    )


def delay_quantiles(
    visits: DataFrame, percents: Sequence[int] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Compute percentiles of ``minutes_early`` by appointment hour.

    There are only 2,880 possible values, so an exact histogram is as small as a quantile sketch.
    """
    histogram = filter_timed(visits).groupBy("hour", "minutes_early").count()
    quantiles = (percentile("minutes_early", p).alias(f"p{p:02d}") for p in percents)
    return (
        with_cumulative_counts(histogram, ["hour"], "minutes_early")
        .groupBy("hour")
        .agg(F.sum("count").alias("visits"), *quantiles)
    )


def estimate_late_share(sample: DataFrame, fraction: float) -> DataFrame:
    """Estimate the visit count and share of late arrivals per hour from a random sample."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, but is {fraction}")
    return (
        filter_timed(sample)
        .groupBy("hour")
        .agg(*_build_measure_columns("visits", "late"))
        .select(
            "hour",
            col("visits").alias("sampled"),
            F.round(col("visits") / fraction).cast("bigint").alias("est_visits"),
            (col("late") / col("visits")).alias("late_share"),
        )
        .withColumn("std_error", expr("sqrt(late_share * (1 - late_share) / sampled)"))
    )


def outcomes_by_lead_time(visits: DataFrame) -> DataFrame:
    """Count no-shows and cancellations by access type and booking lead time.

    ``lead_days`` is the lower bound of a bucket of whole days: 0, 1, 2 to 3, 4 to 7, and so on. It
    is null if the booking time is unparseable or after the appointment, so ``visits`` sums to all
    booked visits. Each visit has one outcome: ``cancelled``, else ``arrived``, else a no-show.
    """
    lead_days = minutes_between("booked_ts", "appt_ts") / MINUTES_PER_DAY
    lead_bucket = expr(
        "if(days = 0, 0L, shiftleft(1L, length(bin(days)) - 1)) AS lead_days"
    )
    return (
        filter_booked(visits, "booked_ts", "access_type", "arrival_ts", "cancelled_ts")
        .withColumn("days", when(lead_days >= 0, floor(lead_days)))
        .groupBy("access_type", lead_bucket)
        .agg(
            count("*").alias("visits"),
            count("cancelled_ts").alias("cancelled"),
            expr(
                "count_if(cancelled_ts IS NULL AND arrival_ts IS NOT NULL) AS arrived"
            ),
            expr("count_if(cancelled_ts IS NULL AND arrival_ts IS NULL) AS no_shows"),
        )
        .withColumn("no_show_share", expr("no_shows / visits"))
    )


def visitee_scorecard(visits: DataFrame) -> DataFrame:
    """Report visits, distinct visitors and days, no-shows and exact median punctuality per visitee.

    Grouping sets count visits by visitor, by day and by minutes early in one scan. Visitors are
    then aggregated to a count, so the median's window has at most 2,881 rows per visitee.
    """
    dimensions = ("visitor", "day", "minutes")
    histogram = (
        filter_booked(visits, "visitee", "visitor", "minutes_early")
        .withColumns(
            {
                "day": day_of("appt_ts"),
                "minutes": expr(f"if({IS_TIMED}, minutes_early, null)"),
            }
        )
        .groupingSets(
            [["visitee", dimension] for dimension in dimensions], "visitee", *dimensions
        )
        .agg(count("*").alias("count"), count("minutes_early").alias("arrived"))
        .withColumn("by_minutes", expr("visitor IS NULL AND day IS NULL"))
        .groupBy("visitee", "minutes")
        .agg(
            count("visitor").alias("visitors"),
            count("day").alias("days"),
            expr("sum(if(by_minutes, count, 0)) AS count"),
            expr("sum(if(by_minutes, count - arrived, 0)) AS no_shows"),
        )
    )
    return (
        with_cumulative_counts(histogram, ["visitee"], "minutes")
        .groupBy("visitee")
        .agg(
            F.sum("count").alias("visits"),
            *(F.sum(name).alias(name) for name in ("visitors", "days", "no_shows")),
            expr("sum(if(minutes < 0, count, 0)) AS late"),
            median("minutes").alias("median_early"),
        )
    )

"""Visit trends and occupancy per building."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    unix_date,
)

from linemill.functions.frames import explode_variants
from linemill.functions.times import (
    MINUTES_PER_DAY,
    day_of,
    to_minute_number,
    from_minute_number,
)
from linemill.operators.visits.selection import filter_booked, filter_not_null


def daily_trend(visits: DataFrame) -> DataFrame:
    """Count daily visits per building, with a 7-day moving average, 7-day lag and running total."""
    day_window = Window.partitionBy("building").orderBy(unix_date("day"))

    def sum_visits_between(start_offset: int, end_offset: int) -> Column:
        return coalesce(
            F.sum("visits").over(day_window.rangeBetween(start_offset, end_offset)),
            lit(0),
        )

    return (
        filter_booked(visits, "building")
        .groupBy("building", day_of("appt_ts").alias("day"))
        .agg(count("*").alias("visits"))
        .select(
            "*",
            (sum_visits_between(-6, 0) / 7).alias("avg_7_days"),
            sum_visits_between(-7, -7).alias("week_before"),
            sum_visits_between(Window.unboundedPreceding, 0).alias("running_total"),
        )
    )


def peak_occupancy(visits: DataFrame) -> DataFrame:
    """Compute each building's daily peak occupancy and the time it was first reached.

    A stay is a half-open interval ``[arrival, exit)`` in minutes, lasting at most a day. Stays are
    split at midnight and each part emits an entry and an exit event, so the running sum covers at
    most 1,441 rows per building and day.
    """
    stays = (
        filter_not_null(visits, ["arrival_ts", "exit_ts"], "visitor", "building")
        .select(
            "visitor",
            "building",
            to_minute_number("arrival_ts").alias("enters"),
            to_minute_number("exit_ts").alias("leaves"),
        )
        .filter(f"leaves - enters BETWEEN 1 AND {MINUTES_PER_DAY}")
        .distinct()
    )
    day_numbers = expr(
        f"sequence(enters div {MINUTES_PER_DAY}, (leaves - 1) div {MINUTES_PER_DAY})"
    )
    day_start = col("day_number") * MINUTES_PER_DAY
    events = explode_variants(
        {"minute": greatest("enters", day_start), "move": lit(1)},
        {"minute": least("leaves", day_start + MINUTES_PER_DAY), "move": lit(-1)},
    )
    running_window = Window.partitionBy("building", "day_number").orderBy("minute")
    return (
        stays.withColumn("day_number", explode(day_numbers))
        .select("building", "day_number", events)
        .groupBy("building", "day_number", "minute")
        .agg(F.sum("move").alias("net"), count_if(col("move") > 0).alias("entries"))
        .withColumn("present", F.sum("net").over(running_window))
        .groupBy("building", "day_number")
        .agg(
            F.sum("entries").alias("stays"),
            F.max("present").alias("peak"),
            min_by("minute", struct(-col("present"), "minute")).alias("minute"),
        )
        .withColumn("peak_at", from_minute_number("minute"))
        .select("building", day_of("peak_at").alias("day"), "stays", "peak", "peak_at")
    )

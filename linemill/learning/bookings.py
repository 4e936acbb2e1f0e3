"""Daily booking forecasts per building."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    sequence,
    when,
)

from linemill.functions.times import day_of
from linemill.operators.visits.selection import filter_booked


def daily_bookings(visits: DataFrame) -> DataFrame:
    """Count distinct booking numbers as ``building, day, actual``, omitting days with none."""
    return (
        filter_booked(visits, "building", "booking")
        .filter("booking != ''")
        .groupBy("building", day_of("appt_ts").alias("day"))
        .agg(count_distinct("booking").alias("actual"))
    )


def forecast_bookings(
    daily: DataFrame,
    start: date,
    days: int = 28,
    level_half_life: float = 4.0,
    pattern_half_life: float = 26.0,
) -> DataFrame:
    """Return forecast and actual bookings for ``days`` days from ``start``.

    Only buildings with earlier bookings are included. The forecast is the building's weekly level
    times the weekday's share of its bookings. Both are fitted on all days before ``start`` with
    exponentially decaying weights, whose half-lives are in weeks: the level tracks recent weeks,
    while the weekly seasonality is more stable.
    """
    if min(level_half_life, pattern_half_life) <= 0:
        raise ValueError("half-lives must be positive")
    days_ago = datediff(lit(start), "day")
    weeks_ago = floor((days_ago - 1) / 7)

    def apply_decay(half_life: float) -> Column:
        return col("actual") * F.pow(0.5, weeks_ago / half_life)

    weekday_totals = (
        F.sum(when(F.weekday("day") == weekday, apply_decay(pattern_half_life)))
        for weekday in range(7)
    )
    # Total weight of all weeks since the first booking, including weeks with no bookings.
    decay = 0.5 ** (1 / level_half_life)
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    models = (
        daily.filter(days_ago > 0)
        .groupBy("building")
        .agg(
            (F.sum(apply_decay(level_half_life)) / total_weight).alias("per_week"),
            array(*weekday_totals).alias("pattern"),
            F.sum(apply_decay(pattern_half_life)).alias("pattern_total"),
        )
    )
    # Additive smoothing (one booking split over the week) keeps shares defined for sparse history.
    weekday_total = coalesce(get("pattern", F.weekday("day")), lit(0))
    weekday_share = (weekday_total + 1 / 7) / (col("pattern_total") + 1)
    horizon = sequence(lit(start), date_add(lit(start), days - 1))
    return (
        models.withColumn("day", explode(horizon))
        .join(daily, ["building", "day"], "left")
        .fillna(0, ["actual"])
        .select(
            "building",
            "day",
            "actual",
            (col("per_week") * weekday_share).alias("forecast"),
        )
    )

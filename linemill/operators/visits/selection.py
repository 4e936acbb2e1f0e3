"""Filters shared by the visit analyses. Each selects only its required and requested columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hour

from linemill.functions.frames import prevent_filter_pushdown
from linemill.functions.times import MINUTES_PER_DAY

# An arrival outside this range around its appointment is treated as a data entry error.
IS_TIMED = f"minutes_early > -{MINUTES_PER_DAY} AND minutes_early <= {MINUTES_PER_DAY}"

# The value of the visitor column when all three name fields are empty.
EMPTY_NAME = "  "


def filter_not_null(
    visits: DataFrame, required_cols: list[str], *columns: str
) -> DataFrame:
    """Return visits with no nulls in ``required_cols``."""
    selected_cols = list(dict.fromkeys([*required_cols, *columns]))
    predicate = " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    return prevent_filter_pushdown(
        visits.select(*selected_cols), *selected_cols
    ).filter(predicate)


def filter_booked(visits: DataFrame, *columns: str) -> DataFrame:
    """Return visits with a valid appointment timestamp, ``appt_ts``."""
    return filter_not_null(visits, ["appt_ts"], *columns)


def filter_attended(visits: DataFrame, *columns: str) -> DataFrame:
    """Return visits with valid appointment and arrival timestamps (non-null ``minutes_early``)."""
    return filter_not_null(visits, ["minutes_early"], *columns)


def filter_timed(visits: DataFrame, *columns: str) -> DataFrame:
    """Return visits arriving within a day of the appointment, adding the appointment ``hour``."""
    timed_visits = filter_attended(visits, "appt_ts", *columns).filter(IS_TIMED)
    return timed_visits.withColumn("hour", hour("appt_ts"))

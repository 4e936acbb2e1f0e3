"""No-show and arrival time models that use only features available at booking time.

``model`` is the path where a model is saved after training and loaded from to score new data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.functions.times import minutes_between
from linemill.learning.linear import fit_classifier, fit_regressor, save_model, score
from linemill.operators.visits.selection import filter_booked, filter_timed

_BOOKING = ("line_id", "access_type", "building", "channel", "group_size", "booked_ts")

# Columns of the parsed log required for training and scoring.
COLUMNS = (*_BOOKING, "appt_ts", "arrival_ts", "minutes_early")

# Lead times and group sizes are limited to a plausible range because of data entry errors.
_FEATURE_EXPRESSIONS = {
    "access_type": "access_type",
    "building": "building",
    "channel": "channel",
    "weekend": "weekday(appt_ts) >= 5",
    "hours_from_noon": "double(hour(appt_ts) - 12)",
    "lead_unknown": "(lead_minutes BETWEEN 0 AND 525600) IS NOT TRUE",
    "log_lead_days": "if(lead_minutes BETWEEN 0 AND 525600, log1p(lead_minutes / 1440), 0D)",
    "log_group_size": "if(group_size BETWEEN 1 AND 100000, ln(group_size), 0D)",
}


def fit_no_shows(visits: DataFrame, model: str) -> None:
    """Train and save a classifier for no-shows: booked visits with no parseable arrival time."""
    save_model(
        fit_classifier(_bookings(visits), "no_show", list(_FEATURE_EXPRESSIONS)), model
    )


def score_no_shows(visits: DataFrame, model: str) -> DataFrame:
    """Return ``line_id, no_show, probability`` for each booked visit."""
    scored = score(model, _bookings(visits), "probability")
    return scored.select("line_id", "no_show", "probability")


def fit_minutes_early(visits: DataFrame, model: str) -> None:
    """Train and save a ``minutes_early`` regressor on arrivals within a day of the appointment."""
    save_model(
        fit_regressor(_arrivals(visits), "minutes_early", list(_FEATURE_EXPRESSIONS)),
        model,
    )


def score_minutes_early(visits: DataFrame, model: str) -> DataFrame:
    """Return ``line_id, minutes_early, predicted`` for arrivals within a day of the appointment."""
    scored = score(model, _arrivals(visits), "predicted")
    return scored.select("line_id", "minutes_early", "predicted")


def _bookings(visits: DataFrame) -> DataFrame:
    return _with_features(
        filter_booked(visits, *_BOOKING, "arrival_ts"), "arrival_ts IS NULL AS no_show"
    )


def _arrivals(visits: DataFrame) -> DataFrame:
    return _with_features(filter_timed(visits, *_BOOKING), "minutes_early")


def _with_features(visits: DataFrame, label_expr: str) -> DataFrame:
    features = (expr(sql).alias(name) for name, sql in _FEATURE_EXPRESSIONS.items())
    with_lead_time = visits.withColumn(
        "lead_minutes", minutes_between("booked_ts", "appt_ts")
    )
    return with_lead_time.select("line_id", expr(label_expr), *features)

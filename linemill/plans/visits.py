"""Queries on the visitor log."""

from pyspark.sql import DataFrame, SparkSession

from linemill.operators.visits import (
    buildings,
    identities,
    meetings,
    punctuality,
    reconciliation,
    samples,
    visitors,
)
from linemill.plans.inputs import SEED, DataFolder
from linemill.sinks.outputs import write_table
from linemill.sources.visits import parse_visits


def visitor_history_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated visitor history, with names cleaned and noon times preserved."""
    return visitors.clean_visitor_history(DataFolder(spark, data_dir).visits())


def sample_visits_repeatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid visits for a deterministic 10% sample of visitors."""
    return samples.sample_by_visitor(DataFolder(spark, data_dir).visits(), 0.1, SEED)


def sample_visits_per_visitee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 valid visits per visitee, with sampling weights to recover the totals."""
    return samples.sample_per_visitee(DataFolder(spark, data_dir).visits(), 20, SEED)


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate punctuality by building, weekday and hour, including all subtotals."""
    return punctuality.punctuality_cube(DataFolder(spark, data_dir).visits())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of minutes early for each appointment hour."""
    return punctuality.delay_quantiles(DataFolder(spark, data_dir).visits())


def punctuality_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the late arrival rate for each hour from a 10% random sample of the log."""
    fraction = 0.1
    sampled_lines = (
        DataFolder(spark, data_dir).table("visit_lines").sample(fraction, SEED)
    )
    return punctuality.estimate_late_share(parse_visits(sampled_lines), fraction)


def visitee_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visits, distinct visitors, no-shows and typical punctuality per visitee."""
    return punctuality.visitee_scorecard(DataFolder(spark, data_dir).visits())


def top_visitors_per_visitee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitors for each visitee."""
    return visitors.top_visitors_per_visitee(DataFolder(spark, data_dir).visits())


def visitor_return_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gaps between visits and the longest daily streak for returning visitors."""
    return visitors.return_gaps(DataFolder(spark, data_dir).visits())


def visitor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for each monthly cohort of first-time visitors."""
    return visitors.cohorts(DataFolder(spark, data_dir).visits())


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per feed and month, merging stored sketches for the totals."""
    data = DataFolder(spark, data_dir)
    sketches = write_table(
        visitors.visitor_sketches(data.visits()), data.new_path("sketches")
    )
    return visitors.distinct_visitors(sketches)


def visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants of visitor names into identities."""
    return identities.visitor_identities(DataFolder(spark, data_dir).visits())


def top_meetings_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitor-visitee pairs after identity resolution."""
    return identities.top_meetings_by_identity(DataFolder(spark, data_dir).visits())


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize no-shows and cancellations by booking lead time."""
    return punctuality.outcomes_by_lead_time(DataFolder(spark, data_dir).visits())


def daily_visit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits per building, with a seven-day moving average and a one-week lag."""
    return buildings.daily_trend(DataFolder(spark, data_dir).visits())


def building_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent visitors per building and day."""
    return buildings.peak_occupancy(DataFolder(spark, data_dir).visits())


def booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each booking's stated size with its listed, cancelled, arrived and no-show counts."""
    return reconciliation.reconcile_bookings(DataFolder(spark, data_dir).visits())


def co_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of visitors who were booked into the same meeting more than once."""
    return meetings.co_visitors(DataFolder(spark, data_dir).visits())


def overlapping_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appointments during which the visitor is also booked with another visitee."""
    return meetings.overlapping_appointments(DataFolder(spark, data_dir).visits())

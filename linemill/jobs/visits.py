"""Report jobs for visitor log text files.

Jobs that accept ``table`` also write their typed rows to that path as Parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit

from linemill import files
from linemill.functions.strings import tab_separated
from linemill.functions.times import format_twelve_hour
from linemill.operators.visits import punctuality, samples, visitors
from linemill.sinks.outputs import write_lines, write_report, write_table
from linemill.sources.text import read_lines, read_numbered_lines
from linemill.sources.visits import parse_visits

# Format string for one line of the punctuality report.
_HOUR_LINE = "%02d\t%d, %d, %.1f, %d, %.1f, %.1f"

# Placeholders in the history report for visitors with no parseable appointment time.
_NO_FIRST_APPOINTMENT = "01/01/3000 12:00"
_NO_LAST_APPOINTMENT = "01/01/1000 12:00"


def sample_visits(
    spark: SparkSession,
    visits: str,
    output: str,
    fraction: float,
    seed: int | None = None,
    numbered: bool = False,
    parts: int = 1,
) -> None:
    """Write a random sample of the visits with parseable arrival and appointment times.

    If ``numbered`` is set, each input and output line starts with its id and a tab. ``parts`` sets
    the number of output files, which defaults to one.
    """
    files.require_no_input_overlap(spark, output, visits)
    lines = (
        read_numbered_lines(spark, visits) if numbered else read_lines(spark, visits)
    )
    sampled = samples.sample_lines(lines, fraction, seed)
    write_report(sampled, tab_separated(*sampled.columns), output, parts=parts)


def hourly_punctuality(
    spark: SparkSession, visits: str, output: str, table: str | None = None
) -> None:
    """Write the count and mean minutes of late and early arrivals per appointment hour."""
    hourly = punctuality.hourly_punctuality(_read_visits(spark, visits, output, table))
    values = (coalesce(name, lit(0)) for name in hourly.columns)
    hourly = _with_report_line(hourly, format_string(_HOUR_LINE, *values), table)
    write_report(hourly, col("report_line"), output, ["hour"])


def visitor_history(
    spark: SparkSession,
    visits: str,
    output: str,
    noon_as_midnight: bool = True,
    table: str | None = None,
) -> None:
    """Write each visitor's first and last appointment and appointment count, sorted by visitor.

    The report uses a 12-hour clock without AM or PM, so 12:30 is parsed as 00:30 unless
    ``noon_as_midnight`` is false.
    """
    history = visitors.visitor_history(
        _read_visits(spark, visits, output, table, noon_as_midnight)
    )
    line = tab_separated(
        "visitor",
        coalesce(format_twelve_hour("first_appt"), lit(_NO_FIRST_APPOINTMENT)),
        coalesce(format_twelve_hour("last_appt"), lit(_NO_LAST_APPOINTMENT)),
        "appointments",
    )
    history = _with_report_line(history, line, table)
    write_lines(history.orderBy("visitor"), col("report_line"), output)


def top_meetings(spark: SparkSession, visits: str, output: str, n: int = 10) -> None:
    """Write the ``n`` most frequent visitor-visitee pairs in ascending order of frequency."""
    top_pairs = visitors.top_meetings(_read_visits(spark, visits, output), n)
    write_report(top_pairs, tab_separated("pair", "count"), output, ["position"])


def _read_visits(
    spark: SparkSession,
    visits: str,
    output: str,
    table: str | None = None,
    noon_as_midnight: bool = False,
) -> DataFrame:
    for output_path in filter(None, (output, table)):
        files.require_no_input_overlap(spark, output_path, visits)
    return parse_visits(read_lines(spark, visits), noon_as_midnight)


def _with_report_line(df: DataFrame, line: Column, table: str | None) -> DataFrame:
    df = df.withColumn("report_line", line)
    return write_table(df, table) if table else df

"""Load raw lines into a typed table and quarantine the invalid ones.

Each load uses a single pass and a single write, so its two partitions, ``output/part=table`` and
``output/part=quarantine``, are committed together and account for every input row. It returns the
table read back from storage. A ``strict`` load validates first and writes nothing if any line is
malformed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from linemill.sinks.outputs import build_overwrite_writer
from linemill.sources.faults import EMPTY
from linemill.sources.links import classify_links
from linemill.sources.posts import classify_posts
from linemill.sources.visits import classify_visits


class MalformedInput(ValueError):
    """Raised when a strict load encounters a line it cannot parse."""


def load_links(
    lines: DataFrame, output: str, named: bool = False, strict: bool = False
) -> DataFrame:
    """Load adjacency lines as ``page, links``, with integer ids or, if ``named``, string ids."""
    return _load(lines, classify_links(lines, named), output, strict)


def load_posts(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Load question and answer lines."""
    return _load(lines, classify_posts(lines), output, strict)


def load_visits(lines: DataFrame, output: str) -> DataFrame:
    """Load the visitor log, retaining the raw lines. Only empty lines are quarantined."""
    classified_df = classify_visits(lines).withColumn(
        "arrived", col("arrival_ts").isNotNull()
    )
    return _load(lines, classified_df, output, strict=False, keep_line=True)


def read_loaded(spark: SparkSession, output: str) -> DataFrame:
    """Read the typed table written by a load."""
    return _select_valid_rows(spark.read.parquet(output))


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined rows with their original columns and rejection ``reason``."""
    return spark.read.parquet(output).filter("part = 'quarantine'").select("rejected.*")


def _select_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter("part = 'table'").drop("part", "rejected")


def _load(
    lines: DataFrame,
    classified_df: DataFrame,
    output: str,
    strict: bool,
    keep_line: bool = False,
) -> DataFrame:
    malformed_df = classified_df.filter(col("reason") != EMPTY).select("reason", "line")
    if strict and (bad_row := malformed_df.first()):
        raise MalformedInput(f"malformed line ({bad_row.reason}): {bad_row.line}")
    is_valid = col("reason").isNull()
    excluded_cols = {"reason"} if keep_line else {"reason", "line"}
    output_df = classified_df.select(
        *(name for name in classified_df.columns if name not in excluded_cols),
        when(~is_valid, struct(*lines.columns, "reason")).alias("rejected"),
        when(is_valid, "table").otherwise("quarantine").alias("part"),
    )
    build_overwrite_writer(output_df, output).partitionBy("part").parquet(output)
    return _select_valid_rows(
        lines.sparkSession.read.schema(output_df.schema).parquet(output)
    )

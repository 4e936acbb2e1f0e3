"""Readers for text files: raw input, side files and saved reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import left, length, substring_index

from linemill import files
from linemill.operators.ordered import with_row_number


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob into a ``line`` column, with one row per line."""
    return spark.read.text(path).selectExpr("value AS line")


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read lines split on the first tab into ``key`` and ``value`` (``''`` if there is no tab)."""
    return read_lines(spark, path).selectExpr(
        r"substring_index(line, '\t', 1) AS key",
        r"nvl(get(split(line, '\t', 2), 1), '') AS value",
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines formatted as ``line_id TAB line``."""
    return read_key_values(spark, path).selectExpr(
        "bigint(key) AS line_id", "value AS line"
    )


def read_ordered_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an ordered report, adding each line's 1-based ``position`` across all part files."""
    order_by = ["file_name", "file_block_start", "row"]
    lines = spark.read.text(path).selectExpr(
        "value AS line",
        "_metadata.*",
        "monotonically_increasing_id() AS row",
        "0 AS report",
    )
    # The report's size in bytes is an upper bound on its line count.
    numbered = with_row_number(
        lines, ["report"], order_by, "position", files.total_bytes(spark, path)
    )
    return numbered.selectExpr("line", "int(position) AS position")


def split_key_value(lines: DataFrame, key_ddl: str, value_ddl: str) -> DataFrame:
    """Replace ``line`` (``key TAB value``) with two columns, each specified as ``"name type"``.

    Lines are split on the last tab, because keys may contain tabs but numeric values cannot.
    """
    (key_name, key_type), (value_name, value_type) = key_ddl.split(), value_ddl.split()
    value_col = substring_index("line", "\t", -1)
    key_col = left("line", length("line") - length(value_col) - 1)
    return lines.select(
        key_col.cast(key_type).alias(key_name),
        value_col.cast(value_type).alias(value_name),
        "*",
    ).drop("line")

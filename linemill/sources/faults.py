"""Handling of malformed lines, which parsers flag with a rejection ``reason``."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, raise_error, when

EMPTY = "empty"

OnMalformed = Literal["fail", "skip"]


def filter_valid(
    classified: DataFrame, on_malformed: OnMalformed = "skip"
) -> DataFrame:
    """Return the rows that have no rejection reason.

    With ``on_malformed="fail"``, reading a rejected line fails the job, unless the line is empty.
    """
    if on_malformed not in ("skip", "fail"):
        raise ValueError(f"on_malformed must be 'skip' or 'fail', not {on_malformed!r}")
    is_valid = col("reason").isNull()
    if on_malformed == "fail":
        error = raise_error(format_string("malformed line (%s): %s", "reason", "line"))
        is_valid = (
            when(is_valid, True).when(col("reason") == EMPTY, False).otherwise(error)
        )
    return classified.filter(is_valid).drop("reason")


def filter_rejected(classified: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Return the raw columns and ``reason`` of each rejected row."""
    return classified.filter(col("reason").isNotNull()).select(*raw_columns, "reason")

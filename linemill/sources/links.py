"""Parsers for adjacency lines (``page: target target ...``) and league lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size, when

from linemill.functions.frames import prevent_filter_pushdown
from linemill.functions.strings import as_integer
from linemill.sources.faults import EMPTY, OnMalformed, filter_valid

_TOKENS_EXPR = "array_remove(split(replace(line, ':', ' '), ' '), '')"

# The cast ignores whitespace around a number, so validate the line's characters as well.
# array_contains returns null for an absent value if and only if the array contains a null.
_HAS_BAD_ID = (
    r"line rlike r'[^0-9+\-: ]' OR array_contains(array_remove(ids, 0), 0) IS NULL"
)


def classify_links(lines: DataFrame, named: bool = False) -> DataFrame:
    """Add ``page``, ``links`` and a rejection ``reason`` for invalid lines.

    Lines are split on colons and spaces. IDs are 64-bit integers, or strings if ``named`` is set.
    """
    ids_expr = _TOKENS_EXPR if named else f"try_cast({_TOKENS_EXPR} AS array<bigint>)"
    reason = when(expr("line IS NULL OR line = ''"), EMPTY).when(
        size("ids") == 0, "no_page"
    )
    if not named:
        reason = reason.when(expr(_HAS_BAD_ID), "bad_id")
    return prevent_filter_pushdown(
        lines.withColumn("ids", expr(ids_expr)), "ids"
    ).select(
        *lines.columns,
        expr("get(ids, 0) AS page"),
        expr("slice(ids, 2, size(ids)) AS links"),
        reason.alias("reason"),
    )


def parse_links(
    lines: DataFrame, named: bool = False, on_malformed: OnMalformed = "skip"
) -> DataFrame:
    """Parse valid lines into adjacency lists, keeping all columns except ``line``."""
    return filter_valid(classify_links(lines, named), on_malformed).drop("line")


def format_adjacency_line() -> Column:
    """Format ``page`` and ``links`` as a line that :func:`parse_links` can read."""
    return expr("concat(page, ': ', array_join(cast(links AS array<string>), ' '))")


def parse_league(lines: DataFrame) -> DataFrame:
    """Parse integer lines as ``page`` IDs. Duplicates are kept and have no downstream effect."""
    return lines.select(as_integer("line").alias("page")).filter(
        col("page").isNotNull()
    )

"""Projection helpers shared by the parsers and the analyses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, inline, lit, struct


def explode_variants(*variants: Mapping[str, Column]) -> Column:
    """Return a generator column that explodes each row into one per variant, in a single scan."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in variants
    )
    return inline(array(*structs))


def prevent_filter_pushdown(df: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on the named columns so they are not evaluated twice.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    repeats the parsing for parsed columns. It cannot push a filter below the generator that
    produces the column, so the columns are passed through a single-row generator.
    """
    other_cols = [name for name in df.columns if name not in names]
    return df.select(*other_cols, inline(array(struct(*names)))).select(*df.columns)


def with_fields(lines: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Add columns from the comma-separated ``line``, ignoring quoting. Missing fields are ``''``.

    Each field is extracted independently, so column pruning eliminates any that are unused.
    """
    padded_line = concat("line", lit("," * max(positions.values())))
    field_exprs = (
        f"coalesce(substring_index(substring_index(_padded, ',', {i + 1}), ',', -1), '') AS {name}"
        for name, i in positions.items()
    )
    return (
        lines.withColumn("_padded", padded_line)
        .selectExpr("*", *field_exprs)
        .drop("_padded")
    )

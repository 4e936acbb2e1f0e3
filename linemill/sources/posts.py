"""Parsers for comma-separated question and answer lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linemill.functions.frames import prevent_filter_pushdown, with_fields
from linemill.functions.strings import as_integer
from linemill.sources.faults import EMPTY, OnMalformed, filter_valid

# Values of post_type.
QUESTION = 1
ANSWER = 2

# Position of each field in a line.
FIELDS = {
    "post_type": 0,
    "id": 1,
    "accepted_answer": 2,
    "parent_id": 3,
    "score": 4,
    "tag": 5,
}
_NUMERIC_FIELDS = ("post_type", "id", "parent_id", "score")


def classify_posts(lines: DataFrame) -> DataFrame:
    """Add the typed fields and a rejection ``reason`` for invalid lines.

    Every line requires an integer ``post_type``. Questions also require an integer ``id``, and
    answers an integer ``parent_id``. Other numeric fields become null if they cannot be parsed.
    """
    parsed = with_fields(lines, FIELDS).withColumns(
        {name: as_integer(name) for name in _NUMERIC_FIELDS}
    )
    reason = f"""CASE WHEN line IS NULL OR line = '' THEN '{EMPTY}'
                      WHEN post_type IS NULL THEN 'bad_type'
                      WHEN post_type = {QUESTION} AND id IS NULL THEN 'bad_id'
                      WHEN post_type = {ANSWER} AND parent_id IS NULL THEN 'bad_parent' END"""
    return prevent_filter_pushdown(parsed, *FIELDS).withColumn("reason", expr(reason))


def parse_posts(lines: DataFrame, on_malformed: OnMalformed = "skip") -> DataFrame:
    """Parse valid lines into typed rows, keeping all columns except ``line``."""
    return filter_valid(classify_posts(lines), on_malformed).drop("line")

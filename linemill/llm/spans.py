"""Helpers for spans: sorted, disjoint, half-open byte ranges to remove from texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    transform,
    zip_with,
)

from linemill.llm.arrays import merge_intervals
from linemill.llm.tasks import nest_by_row

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Size of one span in a Spark row.
SPAN_BYTES = 32


def span_lists(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Merge the ranges by row and return one span list for each of ``num_rows`` rows."""
    row_ids, starts, ends = merge_intervals(row_ids, starts, ends)
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    return nest_by_row(
        row_ids, pa.StructArray.from_arrays(bounds, ["start", "end"]), num_rows
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ranges. They must be sorted, and none may contain another."""

    def has_gap_after(index: Column) -> Column:
        has_gap = get(spans, index)["end"] < get(spans, index + 1)["start"]
        return coalesce(has_gap, lit(True))

    starts = F.filter(spans, lambda _, i: has_gap_after(i - 1))
    ends = F.filter(spans, lambda _, i: has_gap_after(i))
    return arrays_zip(starts["start"], ends["end"]).cast(SPANS_TYPE)


def spans_or_empty(spans: Column) -> Column:
    """Replace a null span array with an empty one."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def covered_bytes(spans: Column) -> Column:
    """Return the total length of the spans in bytes."""
    lengths = transform(spans, lambda span: span["end"] - span["start"])
    return aggregate(lengths, lit(0).cast("long"), lambda total, length: total + length)


def without_spans(content: Column, spans: Column) -> Column:
    """Return the binary ``content`` with the spans removed."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(content)))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: content.substr(start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps).cast("binary")

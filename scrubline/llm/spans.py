"""Column expressions for arrays of spans: structs of zero-based ``start`` and exclusive ``end``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from scrubline.llm.columns import bind_once

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently; a merged span closes at each end that is less than
    the next start.
    """

    def merge_sorted(boundaries: Column) -> Column:
        starts, ends = boundaries[0], boundaries[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        )
        return zip_with(merged_starts, merged_ends, span)

    return bind_once(
        spans,
        lambda arr: bind_once(
            array(sort_array(arr["start"]), sort_array(arr["end"])), merge_sorted
        ),
    )


def find_gaps(merged_spans: Column, length: Column) -> Column:
    """Return the possibly empty gaps before, between and after spans from :func:`merge_spans`."""
    starts = concat(array(lit(0)), merged_spans["end"])
    return zip_with(starts, concat(merged_spans["start"], array(length)), span)


def covered_length(merged_spans: Column) -> Column:
    """Return the total length of the spans from :func:`merge_spans`."""
    return aggregate(
        merged_spans, lit(0).cast("long"), lambda acc, s: acc + span_length(s)
    )


def span_length(interval: Column) -> Column:
    """Return the length of a span."""
    return interval["end"] - interval["start"]


def slice_by_span(items: Column, interval: Column) -> Column:
    """Return the array elements within a span, avoiding the full array scan of ``slice``."""
    repeated_starts = array_repeat(interval["start"], span_length(interval))
    return transform(repeated_starts, lambda start, i: items[start + i])

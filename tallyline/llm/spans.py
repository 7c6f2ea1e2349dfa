"""Extract spans from text using built-in Spark functions, in time linear in the text length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    decode,
    encode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from tallyline.functions.columns import evaluate_once


def gaps(spans: Column, length: Column) -> Column:
    """Return the ranges of ``[0, length)`` not covered by ``spans``, which may overlap or touch.

    Spans and gaps are arrays of ``(start, end)``. The first and last gaps are included even when
    empty, so there is always one more gap than there are merged spans.
    """
    # With starts and ends sorted independently, a gap occurs where an end precedes the next start.
    starts = concat(array(lit(0)), sort_array(spans["end"]))
    ends = concat(sort_array(spans["start"]), array(length))
    candidates = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(
        candidates,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans)),
    )


def extract_byte_ranges(data: Column, ranges: Column, unit: int = 1) -> Column:
    """Extract ``ranges`` from binary ``data``, with offsets in multiples of ``unit`` bytes."""

    def extract_range(value: Column, span: Column) -> Column:
        return substring(
            value, span["start"] * unit + 1, (span["end"] - span["start"]) * unit
        )

    return evaluate_once(
        data, lambda value: transform(ranges, lambda span: extract_range(value, span))
    )


def extract_text_ranges(text: Column, ranges: Column) -> Column:
    """Extract ``ranges`` from ``text``, with offsets in code points."""
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    bom = lit("\ufeff".encode("utf-32-be"))
    segments = extract_byte_ranges(encode(text, "UTF-32"), ranges, unit=4)
    return transform(segments, lambda segment: decode(concat(bom, segment), "UTF-32"))


def with_span_bytes(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``bytes`` column with the ``[start, end)`` slice of each ``doc``'s binary ``text``.

    Each text is shuffled once, regardless of how many spans reference it.
    """
    spans_by_doc = spans.groupBy("doc").agg(collect_list(struct("*")).alias("request"))
    span_bytes = extract_byte_ranges(col("text"), col("request")).alias("bytes")
    return (
        texts.dropDuplicates(["doc"])
        .join(spans_by_doc, "doc")
        .select(inline(arrays_zip("request", span_bytes)))
        .select("request.*", "bytes")
    )

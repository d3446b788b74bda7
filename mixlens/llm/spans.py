"""Merge, invert and remove spans. A span has a 0-based ``start`` and an exclusive ``end``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from mixlens.llm.documents import bind_once

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def spans_or_empty(spans: Column | str) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return coalesce(spans, array().cast(SPANS_SCHEMA))


def merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (doc, start, end) rows into a sorted ``spans`` array per doc."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = when(col("start") > col("reached"), struct("reached", "start"))
    boundaries = (
        spans.withColumn("reached", prev_max_end)
        .groupBy("doc")
        .agg(
            F.min("start").alias("first"),
            sort_array(collect_list(gap)).alias("gaps"),
            F.max("end").alias("last"),
        )
    )
    starts = concat(array("first"), "gaps.start")
    ends = concat("gaps.reached", array("last"))
    return boundaries.select(
        "doc", arrays_zip(starts, ends).cast(SPANS_SCHEMA).alias("spans")
    )


def complement(spans: Column, length: Column) -> Column:
    """Return the parts of [0, ``length``) not covered by the sorted, disjoint ``spans``."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return F.filter(
        arrays_zip(starts, ends).cast(SPANS_SCHEMA), lambda span: span_length(span) > 0
    )


def span_length(span: Column) -> Column:
    """Return the length of a span."""
    return span["end"] - span["start"]


def total_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans, as a long."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span_length(span)
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by the sorted, disjoint ``spans`` from ``data``."""

    def extract_segments(content: Column) -> Column:
        return transform(
            complement(spans, F.length(content)),
            lambda span: substring(content, span["start"] + 1, span_length(span)).cast(
                "string"
            ),
        )

    # array_join only accepts strings, but the casts preserve the bytes even if not valid UTF-8.
    return array_join(bind_once(data, extract_segments), "").cast("binary")

"""Helpers for half-open `[start, end)` spans of a document. The caller chooses the offset unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    lit,
    sort_array,
    struct,
    zip_with,
)

SPANS_TYPE = "array<struct<start:long,end:long>>"


def empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def merge_spans(ranges: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent `[start, end)` ranges into a sorted `spans` array for each `key`."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = ranges.select(
        key,
        "start",
        "end",
        coalesce(col("start") > prev_max_end, lit(True)).alias("opens"),
    )
    numbered = flagged.withColumn("span", count_if("opens").over(window))
    merged = numbered.groupBy(key, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(key).agg(
        sort_array(collect_list(struct("start", "end"))).cast(SPANS_TYPE).alias("spans")
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of `spans`, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def segments_outside_spans(content: Column, spans: Column) -> Column:
    """Return the segments of a string or binary column before, between and after its sorted, disjoint spans."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(content).cast("long"))
    return zip_with(
        starts,
        ends,
        lambda start, end: content.substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ),
    )

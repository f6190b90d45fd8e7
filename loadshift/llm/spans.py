"""Helpers for merging spans and removing them from documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_merged_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a sorted ``spans`` array built from ``(doc_id, start, end)`` rows, merging overlapping or adjacent spans."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_run_ids = flagged.withColumn("run", F.count_if("opens").over(window))
    merged = with_run_ids.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans_by_doc = merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    return texts.join(spans_by_doc, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def total_span_length() -> Column:
    """Sum the lengths of the spans in the ``spans`` column."""
    return F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def map_span_gaps(
    doc_length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``slice_fn(1-based position, length)`` for the gaps before, between and after ``spans``."""
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", doc_length)
    return F.zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))

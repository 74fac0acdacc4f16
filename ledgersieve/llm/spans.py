"""Utilities for document spans, represented as half-open intervals ``[start, end)``."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    sort_array,
)


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans in each document, computing ``aggregates`` over each merged group."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", col("start") > max_previous_end)
        .withColumn("span", count_if("apart").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("span")
    )


def with_span_bounds(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``bounds`` column with the sorted start and end offsets of each text's already merged spans."""
    bounds = sort_array(flatten(collect_list(array("start", "end")))).alias("bounds")
    joined = texts.join(
        spans.groupBy("doc_id").agg(bounds).hint("shuffle_hash"), "doc_id", "left"
    )
    return joined.withColumn("bounds", coalesce("bounds", array().cast("array<long>")))


def iter_uncovered_segments(
    symbols: Sequence, bounds: Sequence[int]
) -> Iterator[Sequence]:
    """Iterate over the segments of a text that no span covers."""
    offsets = [0, *bounds, len(symbols)]
    return (symbols[start:end] for start, end in zip(offsets[::2], offsets[1::2]))

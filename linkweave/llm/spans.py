"""Utilities for half-open intervals ``[start, end)`` within documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from linkweave.llm.arrays import interval_mask


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into ``(doc_id, spans)`` rows with sorted spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(coalesce(col("start") > prev_max_end, lit(True)), col("start"))
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.withColumn("opening", span_start)
        .select("doc_id", F.max("opening").over(running_window).alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's ``spans``, defaulting to an empty array.

    The spans table grows with the corpus, so this always uses a sort-merge join, never a broadcast.
    """
    joined = docs.drop("spans").join(spans.hint("merge"), "doc_id", "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def span_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of positions covered by ``spans`` in documents concatenated at ``offsets``."""
    doc_idx = np.repeat(np.arange(len(spans)), spans.value_lengths())
    starts, ends = (
        np.minimum(offsets[doc_idx] + bound.to_numpy(), offsets[doc_idx + 1])
        for bound in spans.flatten().flatten()
    )
    return interval_mask(starts, ends, offsets[-1])

"""Tumbling and hopping window aggregates in event time.

A hopping window of ``size`` sliding by ``slide`` covers every row
``size / slide`` times.  Rather than copying rows into every window they
belong to, rows are first aggregated per slide-wide step (map-side partial
aggregation keeps that shuffle small) and only the per-step results are
fanned out to the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.functions.eventtime import slice_of, slice_start


def tumbling(df: DataFrame, t: str, width_micros: int, keys: list[str],
             aggs: list[Column]) -> DataFrame:
    """Aggregate per key and epoch-aligned window ``[start, start + width)``."""
    out = df.groupBy(slice_of(F.col(t), width_micros).alias("_w"), *keys).agg(*aggs)
    rest = [c for c in out.columns if c != "_w"]
    return out.select(slice_start(F.col("_w"), width_micros).alias("window_start"),
                      slice_start(F.col("_w") + 1, width_micros).alias("window_end"),
                      *rest)


def hopping(df: DataFrame, t: str, size_micros: int, slide_micros: int, keys: list[str],
            step_aggs: list[Column], merge_aggs: list[Column]) -> DataFrame:
    """Aggregate per key over windows ``[s, s + size)`` for every ``s`` a multiple of ``slide``.

    ``step_aggs`` aggregate the rows of one slide-wide step; ``merge_aggs``
    combine the step results of a window (a sum of sums, a max of maxes).
    """
    if size_micros % slide_micros:
        raise ValueError("window size must be a multiple of the slide")
    per = size_micros // slide_micros
    steps = df.groupBy(slice_of(F.col(t), slide_micros).alias("_step"), *keys).agg(*step_aggs)
    fanned = steps.withColumn("_w", F.explode(F.sequence(F.col("_step") - (per - 1), F.col("_step"))))
    out = fanned.groupBy("_w", *keys).agg(*merge_aggs)
    rest = [c for c in out.columns if c != "_w"]
    return out.select(
        slice_start(F.col("_w"), slide_micros).alias("window_start"),
        slice_start(F.col("_w") + per, slide_micros).alias("window_end"),
        *rest)

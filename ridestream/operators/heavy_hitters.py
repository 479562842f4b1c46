"""Frequent items in bounded memory with mergeable Misra-Gries summaries.

Each partition keeps at most ``k`` counters (Misra and Gries, "Finding
repeated elements", 1982); summaries are merged by adding counters and
subtracting the (k+1)-th largest (Agarwal et al., "Mergeable summaries",
PODS 2012).  With ``k >= 1/error`` counters every estimate lies in
``[count - error * N, count]``.  Only the summaries are shuffled: at most
``k`` rows per partition, whatever the input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestream.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep at most ``k`` counters."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(keys: list[str], k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: pd.Series | None = None
        for pdf in batches:
            if pdf.empty:
                continue
            vc = pdf.groupby(keys, sort=False).size()
            acc = vc if acc is None else acc.add(vc, fill_value=0)
            if len(acc) > 2 * k:
                acc = _shrink(acc, k)
        if acc is None:
            return
        acc = _shrink(acc, k)
        out = acc.rename("count").reset_index()
        out["count"] = out["count"].astype("int64")
        yield out
    return summarize


def frequent_items(df: DataFrame, keys: list[str], support: float, error: float) -> DataFrame:
    """Items (rows of ``keys``) with estimated frequency at or above ``support - error``.

    Returns ``keys`` and ``estimate``.  Every item with a true count of at
    least ``support * N`` is reported and no item below ``(support - error) * N``.
    """
    k = math.ceil(1.0 / error)
    schema = T.StructType([df.schema[c] for c in keys] + [T.StructField("count", T.LongType())])
    rows = df.select(*keys)
    parts = rows.mapInPandas(_summaries(keys, k), schema)
    merged = parts.groupBy(*keys).agg(F.sum("count").alias("count"))
    # The (k+1)-th largest merged counter; zero when there are at most k.
    cut = (merged.orderBy(F.desc("count")).limit(k + 1)
           .agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0)).alias("cut"))
           .scalar())
    total = rows.agg(F.count(F.lit(1))).scalar()
    estimate = F.col("count") - cut
    return (merged.select(*keys, estimate.cast("long").alias("estimate"))
            .where((F.col("estimate") > 0)
                   & (F.col("estimate") >= F.lit(support - error) * total)))

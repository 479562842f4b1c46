"""Top-k and arg-max per group, and a global top-k.

``top_n_per_group`` filters on ``row_number``; Catalyst turns the filter into
a ``WindowGroupLimit`` that keeps only ``n`` rows per group before the
shuffle.  ``argmax_per_group`` is a plain aggregate of a struct, so partial
aggregation also runs map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int = 10,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order`` and number them 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def argmax_per_group(df: DataFrame, group: list[str], value: str, key: str) -> DataFrame:
    """The row with the largest ``value`` per group; ties go to the smaller ``key``.

    The minimum of ``(-value, key)`` picks the winner in one aggregate.
    """
    best = F.min(F.struct((-F.col(value)).alias("_neg"), F.col(key).alias("_key")))
    return (df.groupBy(*group).agg(best.alias("_best"))
            .select(*group, F.col("_best._key").alias(key), (-F.col("_best._neg")).alias(value)))


def top_n_overall(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` first rows of the whole input in ``order``, numbered 1..n.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps
    its own top ``n`` and only those rows are merged.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))

"""Joins on a key and a time band, as equi-joins on ``(key, time bucket)``.

Catalyst has no range-join strategy, so a band condition alone would pair
every row of a key with every other.  Bucketing time by the band width turns
it into an equi-join: one side is offered to the buckets its band can reach,
the other sits in its own bucket, and the exact band is a residual test.  The
work stays proportional to the output, and a busy key is spread over its
buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.functions.eventtime import micros, slice_of


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], within_micros: int,
                  left_t: str, right_t: str, how: str = "inner") -> DataFrame:
    """Pairs of one key with ``|left_t - right_t| < within``.

    ``keys`` must have the same names on both sides; all other column names
    must differ.  ``how`` is ``inner`` or ``left_anti`` / ``left_semi``.
    """
    s_l = slice_of(F.col(left_t), within_micros)
    s_r = slice_of(F.col(right_t), within_micros)
    lhs = left.withColumn("_bucket", s_l)
    rhs = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                       *[c for c in right.columns if c not in keys],
                       F.explode(F.array(s_r - 1, s_r, s_r + 1)).alias("_r_bucket"))
    cond: Column = F.col("_bucket") == F.col("_r_bucket")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_r_{k}"))
    cond = cond & (F.abs(micros(F.col(left_t)) - micros(F.col(right_t))) < within_micros)
    out = lhs.join(rhs, cond, how).drop("_bucket")
    if how in ("left_anti", "left_semi"):
        return out
    return out.drop("_r_bucket", *[f"_r_{k}" for k in keys])


def followed_within(left: DataFrame, right: DataFrame, keys: list[str], within_micros: int,
                    t: str = "t", seq: str = "seq", right_t: str = "b_t", right_seq: str = "b_seq",
                    how: str = "left_anti") -> DataFrame:
    """Left rows with (``left_semi``) or without (``left_anti``) a right row of the key after them.

    "After" is the ``(t, seq)`` order and at most ``within`` later.  Each right
    row is offered to its own bucket and the one before; the left row sits in
    its own bucket.
    """
    s_l = slice_of(F.col(t), within_micros)
    s_r = slice_of(F.col(right_t), within_micros)
    lhs = left.withColumn("_bucket", s_l)
    rhs = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                       *[c for c in right.columns if c not in keys],
                       F.explode(F.array(s_r - 1, s_r)).alias("_r_bucket"))
    later = (F.col(right_t) > F.col(t)) | ((F.col(right_t) == F.col(t)) & (F.col(right_seq) > F.col(seq)))
    soon = micros(F.col(right_t)) - micros(F.col(t)) <= within_micros
    cond = (F.col("_bucket") == F.col("_r_bucket")) & later & soon
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_r_{k}"))
    return lhs.join(rhs, cond, how).drop("_bucket")

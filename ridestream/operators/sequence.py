"""Ordered per-key operators that stay parallel when one key is very hot.

Every operator here orders a key's rows by ``(t, seq)``.  A plain
``Window.partitionBy(key)`` would send all rows of a key to one task, and one
taxi or one route may hold a large share of all rows.  The rows of such busy keys are cut
into epoch-aligned time slices: the ordered work runs per ``(key, slice)`` and
the slices are stitched together through a small table with one row per busy key
and slice (two-level prefix).  All other keys are one slice each and need no stitching.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions.eventtime import DEFAULT_SLICE, FLEET_SLICE, micros, slice_of

_UNBOUNDED = Window.unboundedPreceding
_SLICE = "_slice"

# Rows of one key that a task orders at once; a key with more is cut into slices.  At most one key in so many rows is
# busy, which keeps the list of busy keys small enough to broadcast.
BUSY_ROWS = 1_000_000


def _in_slices(df: DataFrame, keys: list[str], slice_by: Column) -> DataFrame:
    """Add the slice of every row; null for all rows of a key that is not busy."""
    busy = df.groupBy(*keys).agg((F.count("*") > BUSY_ROWS).alias("_busy")).where("_busy")
    return df.join(F.broadcast(busy), keys, "left").select(*df.columns, F.when(F.col("_busy"), slice_by).alias(_SLICE))


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``sum``, ``max`` or ``count``."""

    out: str
    kind: str
    value: Column

    def over(self, window) -> Column:
        fn = {"sum": F.sum, "max": F.max, "count": F.count}[self.kind]
        return fn(self.value).over(window)

    def total(self, col: Column) -> Column:
        """Aggregate of a slice."""
        fn = {"sum": F.sum, "max": F.max, "count": F.count}[self.kind]
        return fn(col)

    def carry(self, col: str, window) -> Column:
        """Combine the totals of earlier slices."""
        if self.kind == "max":
            return F.max(col).over(window)
        return F.sum(col).over(window)

    def merge(self, inside: Column, before: Column) -> Column:
        if self.kind == "max":
            return F.greatest(inside, before)
        zero = F.lit(0)
        return F.coalesce(inside, zero) + F.coalesce(before, zero)


def running(df: DataFrame, keys: list[str], aggs: list[Running], *,
            order: tuple[str, ...] = ("t", "seq"), slice_by: Column | None = None,
            exclusive: bool = False) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    Row ``r`` gets the aggregate over the rows of its key ordered at or before
    it (strictly before when ``exclusive``).  With ``keys=[]`` the aggregate
    runs over the whole input, still in parallel per slice.  Slices are hours of
    ``t`` for busy keys and minutes for the whole fleet; ``slice_by`` sets others for all
    rows and must be monotone in ``order``.
    """
    if slice_by is None and keys:
        sliced = _in_slices(df, keys, slice_of(F.col(order[0]), DEFAULT_SLICE))
    else:
        sliced = df.select("*", (slice_of(F.col(order[0]), FLEET_SLICE) if slice_by is None else slice_by).alias(_SLICE))
    upper = -1 if exclusive else Window.currentRow
    inside = Window.partitionBy(*keys, _SLICE).orderBy(*order).rowsBetween(_UNBOUNDED, upper)
    rows = sliced.select("*", *[a.over(inside).alias(f"_in_{a.out}") for a in aggs])

    totals = sliced.where(F.col(_SLICE).isNotNull()).groupBy(*keys, _SLICE).agg(
        *[a.total(a.value).alias(f"_tot_{a.out}") for a in aggs])
    by_key = Window.partitionBy(*keys) if keys else Window
    earlier = by_key.orderBy(_SLICE).rowsBetween(_UNBOUNDED, -1)
    carried = totals.select(
        *keys, _SLICE, *[a.carry(f"_tot_{a.out}", earlier).alias(f"_pre_{a.out}") for a in aggs])

    joined = rows.join(carried, on=[*keys, _SLICE], how="left")
    merged = [a.merge(F.col(f"_in_{a.out}"), F.col(f"_pre_{a.out}")).alias(a.out) for a in aggs]
    return joined.select(*df.columns, *merged)


def trailing_count(df: DataFrame, keys: list[str], width_micros: int, out: str = "n",
                   t: str = "t", seq: str = "seq", age_ms: str | None = None) -> DataFrame:
    """Count, for every row, the key's rows with t in ``(t0 - width, t0]`` ordered at or before it.

    Each row is counted in its own slice of ``width`` and once more, as a
    pending expiry at ``t + width``, in the next slice.  Per ``(key, slice)``
    the count is then the row's rank among the slice's own rows plus the
    carried rows that have not expired yet.  The input is read twice and
    shuffled once on ``(key, slice)``; a hot key is spread over its slices.

    ``age_ms`` names one more column: how many milliseconds the counted rows lie
    before the row, added up.
    """
    s = slice_of(F.col(t), width_micros)
    # Times count from the start of the slice, which keeps their sums small.
    since = F.unix_millis(F.col(t)) - s * F.lit(width_micros // 1000)
    own = df.select("*", s.alias(_SLICE), micros(F.col(t)).alias("_at"), F.lit(1).alias("_own"), since.alias("_since"))
    pending = df.select(
        *keys, F.col(seq), (s + 1).alias(_SLICE),
        (micros(F.col(t)) + F.lit(width_micros)).alias("_at"), F.lit(0).alias("_own"),
        (since - F.lit(width_micros // 1000)).alias("_since"))
    both = own.unionByName(pending, allowMissingColumns=True)
    upto = Window.partitionBy(*keys, _SLICE).orderBy("_at", "_own", seq).rowsBetween(
        _UNBOUNDED, Window.currentRow)
    whole = Window.partitionBy(*keys, _SLICE)

    def live(value: Column) -> Column:
        """Sum over the slice's own rows so far and the carried rows that have not expired."""
        carried = F.when(F.col("_own") == 0, value).otherwise(0)
        return F.sum(value - 2 * carried).over(upto) + F.sum(carried).over(whole)

    found = [live(F.lit(1)).cast("long").alias(out)]
    if age_ms:
        found.append((live(F.lit(1)) * F.col("_since") - live(F.col("_since"))).alias(age_ms))
    return both.select("_own", *df.columns, *found).where(F.col("_own") == 1).drop("_own")


def next_in_sequence(df: DataFrame, key: str, carry: list[str], *, t: str = "t",
                     seq: str = "seq", prefix: str = "next_",
                     slice_width: int = DEFAULT_SLICE) -> DataFrame:
    """Pair every row with the key's next row in ``(t, seq)`` order.

    Adds ``next_seq`` and ``next_<c>`` for every column in ``carry``; the
    key's last row gets nulls.  The lead runs per ``(key, slice)``; the last row
    of a busy key's slice takes the first row of the key's next non-empty slice, found
    on the small table of slice heads.
    """
    rows = _in_slices(df, [key], slice_of(F.col(t), slice_width))
    inside = Window.partitionBy(key, _SLICE).orderBy(t, seq)
    fields = [seq, *carry]
    rows = rows.select("*", *[F.lead(c).over(inside).alias(f"_lead_{c}") for c in fields])

    heads = rows.where(F.col(_SLICE).isNotNull()).groupBy(key, _SLICE).agg(
        F.min(F.struct(F.col(t).alias("_t"), *[F.col(c) for c in fields])).alias("_head"))
    later = Window.partitionBy(key).orderBy(_SLICE)
    heads = heads.select(key, _SLICE, F.lead("_head").over(later).alias("_next_head"))

    joined = rows.join(heads, on=[key, _SLICE], how="left")
    has_inside = F.col(f"_lead_{seq}").isNotNull()
    nexts = [F.when(has_inside, F.col(f"_lead_{c}")).otherwise(F.col("_next_head")[c]).alias(f"{prefix}{c}")
             for c in fields]
    return joined.select(*df.columns, *nexts)


def pairs_within(df: DataFrame, key: str, width_micros: int, left: list[str],
                 right: list[str], *, t: str = "t", seq: str = "seq") -> DataFrame:
    """Pair every row with each later row of its key less than ``width`` later.

    "Later" is the ``(t, seq)`` order.  A band join: rows are bucketed into
    slices of ``width``; the earlier row is offered to its own slice and the
    next one, so the equi-join on ``(key, slice)`` finds every candidate and
    the exact band test runs as a residual.  Work is proportional to the
    output, and a hot key is spread over its slices.  Columns of the earlier
    row get the prefix ``a_``, those of the later row ``b_``.
    """
    s = slice_of(F.col(t), width_micros)
    a = df.select(
        F.col(key).alias("_key"), F.explode(F.array(s, s + 1)).alias(_SLICE),
        F.col(t).alias("a_t"), F.col(seq).alias("a_seq"),
        *[F.col(c).alias(f"a_{c}") for c in left])
    b = df.select(
        F.col(key).alias("_key"), s.alias(_SLICE),
        F.col(t).alias("b_t"), F.col(seq).alias("b_seq"),
        *[F.col(c).alias(f"b_{c}") for c in right])
    after = (F.col("b_t") > F.col("a_t")) | (
        (F.col("b_t") == F.col("a_t")) & (F.col("b_seq") > F.col("a_seq")))
    close = micros(F.col("b_t")) - micros(F.col("a_t")) < F.lit(width_micros)
    return (a.join(b, on=["_key", _SLICE], how="inner")
            .where(after & close)
            .withColumnRenamed("_key", key)
            .drop(_SLICE))

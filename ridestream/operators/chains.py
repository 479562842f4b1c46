"""Next strictly greater row per key, and chains built from it.

``next_greater`` finds, for every row, the key's first later row (in
``(t, seq)`` order) with a strictly larger value, without handing a hot key
to one task.  It scans time slices of growing width:

1. Per ``(key, hour)`` a monotonic stack resolves every row whose answer lies
   in the same slice, and marks the slice's *records* (rows larger than
   everything before them in the slice).
2. A row left open finds its answer in a later slice, and that answer is a
   record of its slice: the first row of a later slice above some value is
   larger than every row before it there.  So the next, wider level (the
   whole key by default; days and months first for keys spanning years)
   scans only the open rows and the records, a few per slice, with the same
   stack.

Chains follow the pointer a fixed number of times with equi-joins on
``seq``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridestream.functions.eventtime import DAY, HOUR, slice_of
from ridestream.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Slice widths of the levels before the last, which is the whole key.  One
# hourly level suffices while a key spans weeks or months; for keys spanning
# years, add wider levels such as (HOUR, DAY, 32 * DAY) so that the last group
# holds a few rows per month rather than per hour.
LEVELS = (HOUR,)
LONG_SPAN_LEVELS = (HOUR, DAY, 32 * DAY)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Monotonic stack over rows sorted by ``(key, part, t, seq)``; it resets per group.

    Emits every row with ``ng_seq`` (its next larger row in the group, or
    null) and ``record`` (larger than all rows before it in the group).  The
    stack carries over batch boundaries, so a group may span batches.
    """
    stack: list[list] = []
    group = None
    best = None
    for pdf in batches:
        out: list[list] = []
        parts, keys, seqs, vals = (pdf["part"].to_numpy(), pdf["key"].to_numpy(),
                                   pdf["seq"].to_numpy(), pdf["v"].to_numpy())
        ts, opens = pdf["t"].to_numpy(), pdf["open"].to_numpy()
        for i in range(len(pdf)):
            here = (keys[i], parts[i])
            if here != group:
                out.extend(stack)
                stack, group, best = [], here, None
            v = vals[i]
            while stack and stack[-1][3] < v:
                row = stack.pop()
                row[5] = seqs[i]
                out.append(row)
            record = best is None or v > best
            if record:
                best = v
            stack.append([keys[i], ts[i], seqs[i], v, opens[i], None, record])
        yield _frame(out)
    yield _frame(stack)


def _frame(rows: list[list]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["key", "t", "seq", "v", "open", "ng_seq", "record"])
    return out.astype({"seq": "int64", "v": "int64", "open": "bool", "ng_seq": "Int64", "record": "bool"})


def _level(rows: DataFrame, part, key_type: T.DataType) -> DataFrame:
    """One scan level: hash-partition on ``(key, part)``, sort, and scan each partition once."""
    schema = T.StructType([
        T.StructField("key", key_type), T.StructField("t", T.TimestampType()),
        T.StructField("seq", T.LongType()), T.StructField("v", T.LongType()),
        T.StructField("open", T.BooleanType()), T.StructField("ng_seq", T.LongType()),
        T.StructField("record", T.BooleanType())])
    staged = (rows.select("key", "t", "seq", "v", "open", part.alias("part"))
              .repartition("key", "part").sortWithinPartitions("key", "part", "t", "seq")
              .select("part", "key", "t", "seq", "v", "open"))
    return staged.mapInPandas(_scan, schema)


def next_greater(df: DataFrame, key: str, value: str, *, t: str = "t", seq: str = "seq",
                 levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """``(seq, ng_seq)``: each row's first later row of the key with a larger value (or null)."""
    key_type = df.schema[key].dataType
    rows = df.select(F.col(key).alias("key"), F.col(t).alias("t"), F.col(seq).alias("seq"),
                     F.col(value).cast("long").alias("v"), F.lit(True).alias("open"))
    answers = []
    carried = rows
    for depth, width in enumerate([*levels, None]):
        part = slice_of(F.col("t"), width) if width else F.lit(0).cast("long")
        scanned = _level(carried, part, key_type)
        if depth == 0 and len(levels) > 1:
            # With several levels the first one, which holds every row, feeds
            # its answers and every later level; write it once to the shared
            # checkpoint folder rather than scanning it again for each.
            scanned = scanned.checkpoint()
        found = scanned.where(F.col("open") & F.col("ng_seq").isNotNull())
        answers.append(found.select("seq", "ng_seq"))
        carried = scanned.where(F.col("record") | (F.col("open") & F.col("ng_seq").isNull())).select(
            "key", "t", "seq", "v", (F.col("open") & F.col("ng_seq").isNull()).alias("open"))
    resolved = answers[0]
    for a in answers[1:]:
        resolved = resolved.unionByName(a)
    return rows.select("seq").join(resolved, "seq", "left")


def follow(pointers: DataFrame, steps: int) -> DataFrame:
    """``(seq, s1 .. s<steps>)``: the rows reached by following ``ng_seq`` ``steps`` times.

    Rows whose chain breaks before the last step are dropped.
    """
    hop = pointers.where(F.col("ng_seq").isNotNull())
    out = hop.select("seq", F.col("ng_seq").alias("s1"))
    for i in range(2, steps + 1):
        nxt = hop.select(F.col("seq").alias("_from"), F.col("ng_seq").alias(f"s{i}"))
        out = out.join(nxt, out[f"s{i - 1}"] == nxt["_from"]).drop("_from")
    return out

"""Ordered per-key state on a stream with ``applyInPandasWithState``.

Rows reach a key's state function in arrival order, but the questions are
defined in event-time order ``(t, seq)``.  The processor buffers a key's rows
until the watermark has passed them (no row that could precede them can still
arrive), then hands the final rows, sorted, to a *step* that updates the
key's accumulator and emits output rows.  An event-time timeout wakes the key
when the watermark passes its oldest buffered row, even if no new row comes.

Buffer and accumulator are pickled into one binary state column; state is
per key, so a hot key's state holds at most one watermark delay of its rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ridestream.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

STATE_SCHEMA = T.StructType([T.StructField("blob", T.BinaryType())])


@dataclass
class Step:
    """What to do with a key's final rows.

    ``init()`` gives a fresh accumulator; ``run(key, rows, acc, watermark_ms)``
    gets the final rows sorted by ``(t_ms, seq)`` and returns ``(output rows,
    accumulator, wake_ms)``; ``wake_ms`` asks to be called again once the
    watermark passes it (or ``None``).
    """

    init: Callable[[], Any]
    run: Callable[[tuple, pd.DataFrame, Any, int], tuple[list[tuple], Any, int | None]]


def _process(step: Step, columns: list[str], out_columns: list[str]):
    def func(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            buffered, acc = pickle.loads(state.get[0])
        else:
            buffered, acc = None, step.init()
        parts = [b for b in ([buffered] if buffered is not None else []) + list(batches) if len(b)]
        buffered = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=columns)
        watermark = state.getCurrentWatermarkMs()
        ready = buffered[buffered["t_ms"] <= watermark].sort_values(["t_ms", "seq"], kind="stable")
        buffered = buffered[buffered["t_ms"] > watermark]
        rows, acc, wake = step.run(key, ready, acc, watermark)
        state.update((pickle.dumps((buffered.reset_index(drop=True), acc)),))
        wakes = [w for w in (wake, buffered["t_ms"].min() if len(buffered) else None) if w is not None]
        if wakes:
            state.setTimeoutTimestamp(int(max(min(wakes), watermark + 1)))
        yield pd.DataFrame(rows, columns=out_columns)
    return func


def ordered_by_key(stream: DataFrame, keys: list[str], columns: list[str], step: Step,
                   output: T.StructType) -> DataFrame:
    """Run ``step`` over each key's rows in ``(t, seq)`` order; ``t`` must carry a watermark.

    ``columns`` are passed to the step (``t_ms`` and ``seq`` are always
    included).  The result is an append-mode stream of ``output`` rows.
    """
    cols = ["t_ms", "seq", *[c for c in columns if c not in ("t_ms", "seq", "t")]]
    rows = stream.withColumn("t_ms", F.unix_millis(F.col("t")))
    func = _process(step, [*keys, *cols], output.fieldNames())
    return (rows.select("t", *keys, *cols)
            .groupBy(*keys)
            .applyInPandasWithState(func, output, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))

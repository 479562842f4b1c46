"""Per-key steps for the ordered stream processor: rising chains and the no-pickup rule.

Each step sees a key's final rows in ``(t, seq)`` order and carries a small
accumulator between calls.  Output tuples follow the question's columns.
"""

from __future__ import annotations

import pandas as pd

from ridestream.functions.shipping import ship_with_tasks
from ridestream.streaming.keyed import Step

ship_with_tasks(__name__)

MINUTE_MS = 60_000


def _none(v):
    return None if pd.isna(v) else v


def rising_chains(length: int = 4) -> Step:
    """Chains of ``length`` ever longer trips; emits ``first_seq, last_seq, start x, start y``.

    Open chains are ``[first_seq, x, y, last value, trips so far]``; a row
    advances every open chain whose last value it exceeds, then opens its own.
    Open chains do not expire.
    """
    def run(key, rows, acc, wm):
        out = []
        for seq, v, x, y in zip(rows["seq"], rows["trip_time_in_secs"], rows["start_cell_x"],
                                rows["start_cell_y"]):
            kept = []
            for chain in acc:
                if chain[3] < v:
                    chain[3], chain[4] = v, chain[4] + 1
                    if chain[4] == length:
                        out.append((chain[0], int(seq), chain[1], chain[2]))
                        continue
                kept.append(chain)
            kept.append([int(seq), int(x), int(y), int(v), 1])
            acc = kept
        return out, acc, None
    return Step(list, run)


def no_pickup_within(width_ms: int) -> Step:
    """Trips after which the key starts no trip from the drop-off cell within ``width``.

    Emits ``seq, key, cell_x, cell_y`` once every row up to ``t + width`` is final.
    """
    def run(key, rows, acc, wm):
        out, pending = [], acc

        def settle(limit):
            nonlocal pending
            keep = []
            for p in pending:
                if p[1] + width_ms < limit:
                    out.append((p[0], *key, p[2], p[3]))
                else:
                    keep.append(p)
            pending = keep

        for r in rows.itertuples(index=False):
            settle(int(r.t_ms))
            pending = [p for p in pending
                       if not (p[2] == r.start_cell_x and p[3] == r.start_cell_y and r.t_ms - p[1] <= width_ms)]
            pending.append((int(r.seq), int(r.t_ms), int(r.ending_cell_x), int(r.ending_cell_y)))
        settle(wm + 1)
        wake = min((p[1] + width_ms for p in pending), default=None)
        return out, pending, wake
    return Step(list, run)

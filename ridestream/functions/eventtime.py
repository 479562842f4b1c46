"""Event time, arrival order and time slices.

Event time ``t`` is the drop-off instant; rows are ordered by ``(t, seq)``.
Windows are aligned to the epoch.  A *slice* is an epoch-aligned stretch of
event time used to cut a key's rows into independent pieces, so that no key,
however hot, is processed by one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60 * MICROS_PER_SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Default slice for per-key sequence work: one hour of event time.
DEFAULT_SLICE = HOUR
# Slice for work over the whole fleet with no key: one minute of event time.
FLEET_SLICE = MINUTE


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(ts)


def slice_of(ts: Column, width_micros: int) -> Column:
    """Index of the epoch-aligned slice of ``width_micros`` holding ``ts``."""
    return F.floor(micros(ts) / F.lit(width_micros)).cast("long")


def slice_start(index: Column, width_micros: int) -> Column:
    """Start instant of a slice."""
    return F.timestamp_micros(index * F.lit(width_micros))


def window_bounds(ts: Column, width_micros: int) -> tuple[Column, Column]:
    """Start and end of the tumbling window of ``width_micros`` holding ``ts``."""
    idx = slice_of(ts, width_micros)
    return slice_start(idx, width_micros), slice_start(idx + 1, width_micros)


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds (negative allowed, null if either is)."""
    return F.unix_millis(later) - F.unix_millis(earlier)

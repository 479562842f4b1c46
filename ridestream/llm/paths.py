"""Cut long sequences into short paths that equal stretches share.

Every window of neighbouring values has an anchor: the gram in it with the smallest
hash.  Equal windows have equal anchors wherever they stand, and neighbouring windows
mostly share theirs.  A path is a run of windows with one anchor.  Comparing paths by
anchor finds all equal windows while handling a small part as many rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

from ridestream.llm.words import scrambled, windows

# Values cut together; short sequences one by one would cost far more.
TOGETHER = 1 << 17


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values, from runs of 1, 2, 4, ... values."""
    run = 1
    while 2 * run <= width:
        values = np.minimum(values[:-run], values[run:])
        run *= 2
    left = width - run
    return np.minimum(values[:len(values) - left], values[left:])


def cut_into_paths(sequences: list[np.ndarray], window: int, gram: int) -> pd.DataFrame:
    """Paths of several sequences of 64-bit values, in order.

    ``sequence`` is the number of the sequence, ``anchor`` and ``path`` are the hashes of the
    anchor and of all values covered, ``first`` is the first window in the sequence and
    ``count`` the number of windows.  A sequence shorter than a window has no path.
    """
    sequences = sequences or [np.zeros(0, np.uint64)]
    values, lengths = np.concatenate(sequences), np.array([len(s) for s in sequences])
    if len(values) < window:
        return pd.DataFrame({name: np.zeros(0, np.int64) for name in ("sequence", "anchor", "path", "first", "count")})
    grams, hashes = windows(values, gram), windows(values, window)
    # The last bits of a gram's hash make way for its place, which tells equal grams of one
    # window apart.
    width = window - gram + 1
    bits = np.uint64(width.bit_length())
    places = np.arange(len(grams), dtype=np.uint64) & ((np.uint64(1) << bits) - np.uint64(1))
    lowest = smallest((grams >> bits << bits) | places, width)

    # A path also ends with its sequence; windows that reach into the next one are left out.
    ends = np.cumsum(lengths)
    starts = ends - lengths
    new = np.concatenate([[True], lowest[1:] != lowest[:-1], [True]])
    new[np.minimum(starts, len(lowest))] = True
    new[np.minimum(np.maximum(ends - window + 1, starts), len(lowest))] = True
    edges = np.flatnonzero(new)
    first, count = edges[:-1], np.diff(edges)
    sequence = np.searchsorted(ends, first, "right")
    inside = first + window <= ends[sequence]
    first, count, sequence = first[inside], count[inside], sequence[inside]
    # A path is shorter than two windows, so its first and last window cover it.
    path = scrambled(hashes[first] * np.uint64(3) + scrambled(hashes[first + count - 1] + count.astype(np.uint64)))
    return pd.DataFrame({"sequence": sequence, "anchor": (lowest[first] >> bits).view(np.int64),
                         "path": path.view(np.int64), "first": first - starts[sequence], "count": count})


def all_paths(sequences: Iterable[np.ndarray], window: int, gram: int) -> Iterator[pd.DataFrame]:
    """The paths of any number of sequences, some at a time, numbered through."""
    waiting, size, done = [], 0, 0
    for values in sequences:
        waiting.append(values)
        size += len(values)
        if size >= TOGETHER:
            yield cut_into_paths(waiting, window, gram).assign(sequence=lambda x: x["sequence"] + done)
            done += len(waiting)
            waiting, size = [], 0
    yield cut_into_paths(waiting, window, gram).assign(sequence=lambda x: x["sequence"] + done)


def covered(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie in any of the spans."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, stops, -1)
    return np.cumsum(change[:-1]) > 0

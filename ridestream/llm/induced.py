"""Suffix sorting by induction.

Only suffixes at local minima are sorted directly.  All others follow from them: a
suffix is handed on with its place in the order when the suffix one byte further on is
reached, first from small to large, then back.  The suffixes handed on wait in one
priority queue per first byte, kept on disk beyond a small part.  Within a queue they
arrive in order, which makes it first in, first out.  The text, its sorted suffixes and the
queue being read are held in memory, so a text must be small enough for that.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Suffixes that a queue holds in memory before it writes them out.
IN_MEMORY = 1 << 16


class SuffixQueue:
    """Suffix positions in order of arrival, on disk but for the last few."""

    def __init__(self):
        self.recent: list[np.ndarray] = []
        self.waiting = 0
        self.file = None

    def push(self, positions: np.ndarray) -> None:
        self.recent.append(positions)
        self.waiting += len(positions)
        if self.waiting > IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            for part in self.recent:
                self.file.write(part.astype(np.int64).tobytes())
            self.recent, self.waiting = [], 0

    def take(self) -> np.ndarray:
        """Everything that waits, in order; the queue is empty afterwards."""
        parts = self.recent
        if self.file:
            self.file.seek(0)
            parts = [np.frombuffer(self.file.read(), np.int64), *parts]
            self.file.close()
            self.file = None
        self.recent, self.waiting = [], 0
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def words_at(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The eight symbols from each position on as one number in the same order; ``text`` ends at least so far behind."""
    return np.lib.stride_tricks.sliding_window_view(text, 8)[positions].view(">u8").ravel().astype(np.uint64)


def padded(text: np.ndarray, depth: int) -> np.ndarray:
    return np.concatenate([text, np.zeros(depth + 8, np.uint8)])


def by_first_symbols(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` symbols, eight at a time; only those still tied are looked at further."""
    text = padded(text, depth)
    words = words_at(text, positions)
    order = np.argsort(words, kind="stable")
    positions, words = positions[order], words[order]
    new = np.concatenate([[True], words[1:] != words[:-1], [True]])[:len(positions) + 1]
    for at in range(8, depth, 8):
        tied = np.flatnonzero(~(new[:-1] & new[1:]))
        if not len(tied):
            break
        words, group = words_at(text, positions[tied] + at), np.cumsum(new[:-1])[tied]
        order = np.lexsort([words, group])
        positions[tied] = positions[tied][order]
        words = words[order]
        new[tied[1:]] |= words[1:] != words[:-1]
    return positions


def rising(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one; the last one counts as such."""
    ends = np.concatenate([np.flatnonzero(text[1:] != text[:-1]), [len(text) - 1]])
    up = np.concatenate([text[ends[:-1]] < text[ends[:-1] + 1], [True]])
    return np.repeat(up, np.diff(np.concatenate([[-1], ends])))


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` in order of their first ``depth`` symbols at least.

    ``text`` holds numbers from 1 to 255, and a single 0 after each of its strings.
    """
    up = rising(text)
    minima = np.flatnonzero(up[1:] & ~up[:-1]) + 1
    minima = by_first_symbols(text, minima, depth)
    symbols = np.unique(text)

    def hand_on(queues: dict[int, SuffixQueue], reached: np.ndarray, wanted_up: bool) -> None:
        before = reached[reached > 0] - 1
        before = before[up[before] == wanted_up]
        order = before[np.argsort(text[before], kind="stable")]
        starts = np.flatnonzero(np.concatenate([[True], np.diff(text[order]) != 0])) if len(order) else []
        for part in np.split(order, starts[1:]) if len(order) else []:
            queues[int(text[part[0]])].push(part)

    def drain(queues: dict[int, SuffixQueue], symbol: int, wanted_up: bool) -> np.ndarray:
        """Reach all suffixes of one queue, with those that runs of the symbol add meanwhile."""
        reached = []
        while len(batch := queues[symbol].take()):
            reached.append(batch)
            hand_on(queues, batch, wanted_up)
        return np.concatenate(reached) if reached else np.zeros(0, np.int64)

    by_symbol = {int(s): minima[text[minima] == s] for s in symbols}
    queues = {int(s): SuffixQueue() for s in symbols}
    falling = {}
    for symbol in map(int, symbols):
        falling[symbol] = drain(queues, symbol, False)
        hand_on(queues, by_symbol[symbol], False)
    parts = []
    for symbol in map(int, symbols[::-1]):
        upper = drain(queues, symbol, True)
        if symbol == 0:
            upper = np.append(upper, len(text) - 1)
        hand_on(queues, falling[symbol][::-1], True)
        parts += [upper[::-1], falling[symbol]]
    return np.concatenate(parts[::-1])


def agreeing(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix of ``order`` shares its first ``depth`` symbols with the one before it."""
    same = np.ones(len(order), bool)
    same[:1] = False
    text = padded(text, depth)
    for at in range(0, depth, 8):
        alike = np.flatnonzero(same)
        spare = np.uint64(8 * max(at + 8 - depth, 0))
        same[alike] = words_at(text, order[alike] + at) >> spare == words_at(text, order[alike - 1] + at) >> spare
    return same

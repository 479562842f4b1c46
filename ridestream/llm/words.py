"""Hash the words of many texts at once with numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

# Bytes hashed at a time; the arrays in between take some forty times as much.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
# Every byte as a space or as an x, for counting.
_MARKS = np.where(_SEPARATOR, ord(" "), ord("x")).astype(np.uint8).tobytes()


def scrambled(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64th."""
    return np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base, np.uint64)]).cumprod(dtype=np.uint64)[:n]


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and how many words each text has.

    Words are runs of bytes other than space and the control characters 9 to 13.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = ~_SEPARATOR[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = stops - starts
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    hashes = scrambled(np.add.reduceat(letters * powers(int(lengths.max()))[place], firsts) + lengths.astype(np.uint64))
    ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.concatenate([[0], np.searchsorted(starts, ends)]))


def word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The word hashes of each text, one array per text, in bounded memory."""
    waiting, size = [], 0
    for text in texts:
        if size + len(text) > BLOCK and waiting:
            yield from _per_text(waiting)
            waiting, size = [], 0
        if len(text) > BLOCK:
            yield np.concatenate([hashed_words([part])[0] for part in _parts(text)])
        else:
            waiting.append(text)
            size += len(text)
    yield from _per_text(waiting)


def _per_text(texts: list[bytes]) -> Iterator[np.ndarray]:
    hashes, counts = hashed_words(texts)
    return iter(np.split(hashes, np.cumsum(counts)[:-1]) if texts else [])


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, a bounded part of a long one at a time."""
    for part in _parts(text):
        yield part.split()


def count_words(text: bytes) -> int:
    """How many words a text has, without cutting them out."""
    marks = text.translate(_MARKS)
    return marks.count(b" x") + marks.startswith(b"x")


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text in parts of about a block, cut between words."""
    start = 0
    while start < len(text):
        space = re.compile(rb"[\x20\x09-\x0D]").search(text, start + BLOCK)
        stop = space.end() if space else len(text)
        yield text[start:stop]
        start = stop


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # Runs of 1, 2, 4, ... values, put together to the wanted size.
    run, width, total, done, base = hashes, 1, None, 0, np.uint64(_BASE)
    factor = {1: base}
    while True:
        if size & width:
            part = run[done:done + n]
            total = part if total is None else total * factor[width] + part
            done += width
        if 2 * width > size:
            return scrambled(total)
        with np.errstate(over="ignore"):
            factor[2 * width] = factor[width] * factor[width]
        run = run[:-width] * factor[width] + run[width:]
        width *= 2

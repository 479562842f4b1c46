"""Find and collapse stretches of words that repeat with a period.

A run is a stretch in which every word equals the one a period later, at least four periods and
six words long, that cannot be extended.  Short periods are found by comparing the text with
itself at every short lag.  Longer ones come from minimizers at several scales: the gram
with the smallest hash of every window.  Inside a run the windows repeat, so the same gram is
chosen again exactly one period later, and two neighbouring choices of one gram are the seed
from which the run is extended word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.llm.paths import covered
from ridestream.llm.text import whole_text
from ridestream.llm.words import scrambled, windows, word_lists

# A run has at least this many periods and this many words.
MIN_PERIODS = 4
MIN_WORDS = 6
# Periods up to this are found by comparing at every lag; a power of two.
SHORT = 8
# Words searched together; a longer text is searched alone.
TOGETHER = 1 << 17

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _stretches(codes: np.ndarray, lag: int) -> np.ndarray:
    """Rows of start, length and ``lag`` for all stretches long enough in which values repeat after ``lag``."""
    equal = np.concatenate([[False], codes[:-lag] == codes[lag:], [False]])
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2] + lag
    long = lengths >= max(MIN_WORDS, MIN_PERIODS * lag)
    return np.stack([starts[long], lengths[long], np.full(long.sum(), lag)], 1)


def minimizers(grams: np.ndarray, width: int) -> np.ndarray:
    """Places of the first smallest value in every ``width`` (a power of two) neighbouring ones, without repeats."""
    place, run = np.arange(len(grams)), 1
    while run < width:
        left = grams[:-run] <= grams[run:]
        place = np.where(left, place[:-run], place[run:])
        grams = np.where(left, grams[:-run], grams[run:])
        run *= 2
    return place[np.concatenate([[True], place[1:] != place[:-1]])] if len(place) else place


def _agreeing(codes: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many values from ``at`` on, forwards or backwards, equal the one ``lag`` later."""
    done, size = 0, 64
    while True:
        if step > 0:
            first, second = codes[at + done:at + done + size], codes[at + done + lag:at + done + lag + size]
            first = first[:len(second)]
        else:
            stop = at - done + 1
            low = max(stop - size, 0)
            first, second = codes[low:stop][::-1], codes[low + lag:stop + lag][::-1]
        different = first != second
        if different.any():
            return done + int(different.argmax())
        done += len(first)
        if len(first) < size:
            return done
        size *= 2


def _seeded(codes: np.ndarray, gram: int) -> list[tuple[int, int, int]]:
    """Runs with periods above half of ``gram`` and up to ``gram``, extended from pairs of minimizers."""
    grams = windows(scrambled(codes.astype(np.uint64)), gram)
    places = minimizers(grams, gram // 2)
    places = places[np.argsort(grams[places], kind="stable")]
    lags = np.diff(places)
    seeds = (grams[places[1:]] == grams[places[:-1]]) & (lags > gram // 2) & (lags <= gram)
    starts, lags = places[:-1][seeds], lags[seeds]
    runs, reached = [], {}
    for i in np.lexsort((starts, lags)):
        at, lag = int(starts[i]), int(lags[i])
        if at < reached.get(lag, 0):
            continue
        start = at + 1 - _agreeing(codes, at, lag, -1)
        stop = at + _agreeing(codes, at, lag, 1)
        reached[lag] = stop
        if stop + lag - start >= MIN_PERIODS * lag:
            runs.append((start, stop + lag - start, lag))
    return runs


def find_runs(sequences: list[np.ndarray]) -> np.ndarray:
    """All runs of several sequences of numbers from 0 on: rows of sequence, start, length and period, in order."""
    # A number of its own behind every sequence keeps runs from crossing into the next.
    lengths = np.array([len(s) for s in sequences], np.int64)
    last = max((int(s.max()) for s in sequences if len(s)), default=0)
    codes = np.concatenate([x for i, s in enumerate(sequences) for x in (s, [last + 1 + i])] or [np.zeros(0)]).astype(np.int64)
    begins = np.cumsum(lengths + 1) - lengths - 1
    longest = int(lengths.max(initial=0))
    found = [_stretches(codes, lag) for lag in range(1, SHORT + 1) if longest >= max(MIN_WORDS, MIN_PERIODS * lag)]
    gram = 2 * SHORT
    while longest >= MIN_PERIODS * (gram // 2 + 1):
        enough = lengths >= MIN_PERIODS * (gram // 2 + 1)
        places = np.flatnonzero(np.repeat(enough, lengths + 1))
        runs = np.array(_seeded(codes[places], gram), np.int64).reshape(-1, 3)
        runs[:, 0] = places[runs[:, 0]]
        found.append(runs)
        gram *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # A run also repeats after multiples of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    same = np.zeros(len(runs), bool)
    same[1:] = (runs[1:, :2] == runs[:-1, :2]).all(1)
    runs = runs[~same]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    sequence = np.searchsorted(begins, runs[:, 0], "right") - 1
    return np.column_stack([sequence, runs[:, 0] - begins[sequence], runs[:, 1:]])


def _numbered(text: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """Every word of a text as a number, equal for equal words."""
    return np.concatenate([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in word_lists(text)]
                          or [np.zeros(0, np.int64)])


def _without(text: bytes, dropped: np.ndarray) -> bytes:
    """The words of a text that are not dropped, joined by single spaces."""
    kept, done = [], 0
    for words in word_lists(text):
        kept.append(b" ".join([w for w, gone in zip(words, dropped[done:done + len(words)].tolist()) if not gone]))
        done += len(words)
    return b" ".join(filter(None, kept))


def search_texts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of every text (rows of start, length and period) and the text without their repeats."""
    waiting, size, numbers = [], 0, defaultdict(count().__next__)

    def search() -> Iterator[tuple[np.ndarray, bytes]]:
        runs = find_runs([codes for _, codes in waiting])
        ends = np.searchsorted(runs[:, 0], np.arange(len(waiting) + 1))
        for i, (text, codes) in enumerate(waiting):
            own = runs[ends[i]:ends[i + 1], 1:]
            if len(own):
                yield own, _without(text, covered(len(codes), own[:, 0] + own[:, 2], own[:, 0] + own[:, 1]))
            else:
                yield own, b" ".join(filter(None, (b" ".join(words) for words in word_lists(text))))

    for text in texts:
        codes = _numbered(text, numbers)
        waiting.append((text, codes))
        size += len(codes)
        if size >= TOGETHER:
            yield from search()
            waiting, size = [], 0
            numbers.clear()
    yield from search()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period, by start) and ``text`` with one period left of each run.

    The text comes back as its words with single spaces.  A null, empty or blank text has
    no runs and becomes the empty one.  Rows are independent, so repeated rows give repeated results and an
    empty table gives none.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for runs, text in search_texts(batch.column("text").to_pylist()):
                found.append(runs)
                texts.append(text)
            ends = pa.array(np.cumsum([0] + [len(runs) for runs in found]), pa.int32())
            columns = np.concatenate(found or [np.zeros((0, 3), np.int64)]).T
            values = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], fields=list(RUN_TYPE))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, values), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "text"])

    return docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    most = F.expr("""aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),
        (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')")
    found = collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
                                       F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")

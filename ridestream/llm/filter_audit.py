"""Audit how document filters overlap, for every order in which they may be applied.

Documents are counted once, by source and by the set of filters they fail.  All subsets of
the filters are then visited in Gray-code order, so that one filter is switched on or off at a
time: each set of failures keeps a counter of its active filters, and its documents leave or
rejoin the survivors when that counter leaves or reaches zero.  What a filter removes at any
step of any order is the difference between two of the stored survivor counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.llm.text import staged, whole_text
from ridestream.llm.words import word_lists

# What a text fails: too few words, too few different words, too many capitals, symbols, and
# being a copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DIFFERENT = 50
MAX_CAPITALS = 2
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))

# Sources reported together; each gives one row per order and step.
TOGETHER = 100


def text_failures(text: bytes) -> int:
    """The filters A to D that a text fails, one bit each."""
    n_words, different = 0, set()
    for words in word_lists(text):
        n_words += len(words)
        different.update(words)
    n_characters = len(text.translate(None, _CONTINUATION))
    n_capitals = len(text) - len(text.translate(None, _CAPITALS))
    failures = (n_words < MIN_WORDS, 100 * len(different) < MIN_DIFFERENT * n_words,
                100 * n_capitals > MAX_CAPITALS * n_characters, len(text.translate(None, SYMBOLS)) < len(text))
    return sum(failed << bit for bit, failed in enumerate(failures))


def document_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``failures``, a bit per filter, for every document.

    A null text counts as empty, a null source as the empty one.  A document is a copy if a
    smaller ``doc_id`` has the same text.  Rows without an id neither are copies nor make others so;
    rows that share an id and a text are no copies of each other.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failures, digests = [], []
            for value in batch.column("text"):
                text = value.as_py()
                failures.append(text_failures(text))
                digests.append(hashlib.sha256(text).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(failures, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "part", "failures", "digest"])

    judged = staged(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                                whole_text().cast("binary").alias("text"))
                    .mapInArrow(judge, "doc_id long, part string, failures int, digest binary"), "text-failures")
    # Joined by id, so that a text with many copies meets no single task.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.col("failures").bitwiseOR(F.when(copy, COPY).otherwise(0)).alias("failures"))


def subset_survivors(counts: np.ndarray) -> np.ndarray:
    """How many documents pass every subset of the filters.

    The last axis of ``counts`` goes over the sets of failed filters, that of the result over the sets of
    applied filters, both as bit masks.
    """
    masks = np.arange(counts.shape[-1])
    active = np.zeros(len(masks), int)
    alive, applied = counts.sum(-1), 0
    survivors = np.empty_like(counts)
    survivors[..., 0] = alive
    for step in masks[1:]:
        toggled = step & -step
        applied ^= toggled
        failing = masks & toggled > 0
        if applied & toggled:
            alive = alive - counts[..., failing & (active == 0)].sum(-1)
            active += failing
        else:
            active -= failing
            alive = alive + counts[..., failing & (active == 0)].sum(-1)
        survivors[..., applied] = alive
    return survivors


def _steps() -> pd.DataFrame:
    """Every order and step with its filter and the filters applied before and after it."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, bit in enumerate(order, 1):
            rows.append(("".join(FILTERS[i] for i in order), step, bit, before, before | 1 << bit))
            before |= 1 << bit
    return pd.DataFrame(rows, columns=["filter_order", "step", "bit", "before", "after"])


def order_report(parts: list[str], counts: np.ndarray) -> pd.DataFrame:
    """What each filter removes at each step of each order.

    ``counts`` has the documents, good documents and toxic documents of every part by set of
    failures: shape (parts, 3, sets).
    """
    steps, everything = _steps(), counts.shape[-1] - 1
    survivors = subset_survivors(counts)
    before, after = steps["before"].to_numpy(), steps["after"].to_numpy()
    own = 1 << steps["bit"].to_numpy()
    removed, good, toxic = (survivors[..., before] - survivors[..., after]).transpose(1, 0, 2)
    documents = survivors[:, 0]
    per_filter = np.stack([removed[:, steps["bit"] == bit].sum(1) for bit in range(len(FILTERS))], 1)
    columns = {
        "kept": documents[:, after], "removed": removed,
        "redundant": documents[:, :1] - documents[:, own] - removed,
        "unique_fails": documents[:, everything ^ own] - documents[:, [everything]],
        "good_lost": good, "toxic_lost": toxic, "shapley": per_filter[:, steps["bit"]],
    }
    return pd.DataFrame({
        "part": np.repeat(np.array(parts, object), len(steps)),
        "filter_order": np.tile(steps["filter_order"], len(parts)), "step": np.tile(steps["step"], len(parts)),
        **{name: values.reshape(-1) for name, values in columns.items()}})


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the filters and step.

    ``kept`` and ``removed`` count documents after and at the step, ``redundant`` those that fail its filter but
    left earlier, ``unique_fails`` those that fail no other filter; ``good_lost`` and ``toxic_lost`` count removed
    documents with those labels, and ``shapley`` sums what the filter removes over all orders.
    A document without labels is neither good nor toxic; with several, the larger values count.
    An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    cells = document_failures(docs).join(marks, "doc_id", "left").groupBy("part", "failures").agg(
        F.count("*").alias("n"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    # At most one entry per set of failures.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failures", "n", "good", "toxic")).alias("cells"))

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                some = batch.iloc[start:start + TOGETHER]
                counts = np.zeros((len(some), 3, 1 << len(FILTERS)), np.int64)
                for i, entries in enumerate(some["cells"]):
                    for cell in entries:
                        counts[i, :, cell["failures"]] = cell["n"], cell["good"], cell["toxic"]
                yield order_report(list(some["part"]), counts)

    return parts.mapInPandas(report, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                     "unique_fails long, good_lost long, toxic_lost long, shapley long")

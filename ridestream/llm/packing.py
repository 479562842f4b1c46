"""Pack tokenised documents into as few fixed-length sequences as possible.

Minimum bin slack: each sequence starts with the longest piece left, and a subset-sum
search over the lengths still available fills the rest as fully as possible.  Which
piece of a length is taken makes no difference, so the search only needs to know how
many pieces of each length there are.  That table has at most ``capacity`` rows
whatever the size of the corpus, and a combination is repeated for as long as its
lengths last.  Spark then deals the pieces out to the places so found.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestream.llm.byte_bpe import read_ranks, vocabulary_file
from ridestream.llm.chunks import PATTERN, ChunkEncoder
from ridestream.llm.text import staged, whole_text

CAPACITY = 2048
# The id that ends every document.
END_ID = 0
# Pieces of one length are numbered in groups of about this many rows.
NUMBERED_TOGETHER = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Ids of every whole text plus the end id, cut into pieces of at most ``capacity``.

    Only longer documents are cut; all their pieces are full but the first.  A null or
    empty text is a single piece holding the end id.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary or vocabulary_file()))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        encoder = ChunkEncoder(encoding.encode_ordinary)
        end = np.asarray([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % capacity + 1
                piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    piece, start, stop = piece + 1, stop, stop + capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(cut, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` as fully as the available counts allow.

    Bit s of ``reach`` says whether some choice among the lengths so far adds up to s.
    """
    within, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & within
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    filled, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> filled & 1:
            filled -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Runs of places, one row per combination and length in it.

    Pieces of ``length`` numbered ``first`` onwards go to sequences ``sequence``
    onwards, ``each`` to a sequence, from place ``base`` in it.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    runs, sequence = [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = fullest({length: n for length, n in rest.items() if n}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // each for length, each in chosen.items())
        base = 0
        for length, each in sorted(chosen.items(), reverse=True):
            runs.append((length, used[length], sequence, each, base))
            base += length * each
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(runs, columns=["length", "first", "sequence", "each", "base"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length`` and more).

    No sequence is longer than ``capacity``; its pieces lie side by side from place 0.
    Rows that repeat an id get places of their own.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = plan_sequences(counts, capacity)
    groups = max(1, max(counts.values(), default=0) // NUMBERED_TOGETHER)

    # Number the pieces of each length from 0: within groups first, then each group
    # goes on where the previous ones end, so a frequent length is spread over tasks.
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (grouped.withColumn("_nth", F.row_number().over(within) - 1)
                .join(starts, ["length", "_group"])
                .withColumn("_nth", F.col("_nth") + F.col("_before")).drop("_group", "_before"))

    by_length = {length: part.to_numpy() for length, part in runs.groupby("length")}
    names = [*pieces.columns, "_nth"]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), "int64"), np.zeros(len(batch), "int64")
            for length, rows in batch.groupby("length").indices.items():
                nth, table = batch["_nth"].to_numpy()[rows], by_length[length]
                _, first, start, each, base = table[np.searchsorted(table[:, 1], nth, "right") - 1].T
                sequence[rows] = start + (nth - first) // each
                offset[rows] = base + (nth - first) % each * length
            yield batch.drop(columns="_nth").assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.select(names).mapInPandas(place, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """All documents as pieces with their place in the packed sequences."""
    return pack(staged(token_pieces(docs, capacity, vocabulary), "token-pieces"), capacity)

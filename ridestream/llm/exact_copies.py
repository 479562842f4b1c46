"""Exact duplicates, with the most frequent texts split off before the shuffle.

A few texts (boilerplate, error pages, the empty text) can make up a large share
of a corpus.  Misra-Gries summaries find them in one pass; their exact group
sizes and survivors fit into a small table that is broadcast, so rows of those
groups are settled where they are read.  All other texts go through an ordinary
shuffle on their digest, where no group is large any more.

Two texts are equal when they agree after each run of white space is replaced by
one space.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestream.llm.text import SPACES, staged, whole_text

# Counters per summary.  At most this many digests are broadcast, and every digest
# holding more than 2 / COUNTERS of the rows is among them.
COUNTERS = 1024


def text_digest(text: str = "text") -> Column:
    """SHA-256 (binary) of the text with each run of white space made one space."""
    return F.unhex(F.sha2(F.regexp_replace(whole_text(text), SPACES, " "), 256))


def misra_gries(counters: int):
    """A mapInPandas function: the Misra-Gries summary of the ``digest`` column of a partition."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bytes, int] = {}
        for batch in batches:
            for digest, n in batch["digest"].value_counts().items():
                held[digest] = held.get(digest, 0) + n
            if len(held) > counters:
                # Taking the (counters + 1)-th largest count from all entries removes
                # at least counters + 1 rows per unit taken, as single decrements would.
                cut = sorted(held.values(), reverse=True)[counters]
                held = {digest: n - cut for digest, n in held.items() if n > cut}
        yield pd.DataFrame({"digest": list(held), "n": list(held.values())})

    return summarise


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests that hold a large share of the rows, with exact group size and smallest id.

    ``digests`` has ``doc_id`` and ``digest``.  The estimates of merged summaries
    add up to at most the number of rows, so at most ``counters`` digests can reach
    rows / counters; the result is never larger.
    """
    total = digests.count()
    summaries = digests.select("digest").mapInPandas(misra_gries(counters), "digest binary, n long")
    candidates = (summaries.groupBy("digest").agg(F.sum("n").alias("n"))
                  .where(F.col("n") * counters >= total).select("digest"))
    return (digests.join(F.broadcast(candidates), "digest")
            .groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .where("group_size > 1"))


def mark_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    The row with the smallest ``doc_id`` of equal texts stays.  When several rows
    share that id too, exactly one of them stays.  Null ids sort last.  Columns other
    than ``doc_id`` and ``text`` are ignored; an empty table gives an empty result.
    """
    digests = staged(docs.select("doc_id", text_digest().alias("digest")), "digests")
    frequent = staged(frequent_digests(digests, counters), "frequent-digests")

    # Rows of frequent texts: settled against the broadcast table. Rows that repeat
    # an id are counted first, so that one of them can be picked without a large group.
    hot = (digests.join(F.broadcast(frequent), "digest")
           .groupBy("digest", "doc_id", "keep_id", "group_size").agg(F.count("*").alias("times"))
           .select("*", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("nth"))
           .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)))

    group = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
            .withColumn("keep_id", F.min("doc_id").over(group))
            .withColumn("group_size", F.count("*").over(group))
            .withColumn("kept", F.row_number().over(group.orderBy(F.col("doc_id").asc_nulls_last())) == 1))

    columns = ["doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")]
    return hot.select(columns).unionByName(rest.select(columns))


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns unchanged.

    The same choice as ``mark_copies``, made on whole rows: frequent texts are
    reduced before the shuffle, and the rest is ranked within its digest.
    """
    digest, rank = "__digest", "__rank"
    marked = docs.withColumn(digest, text_digest())
    frequent = staged(frequent_digests(
        staged(docs.select("doc_id", text_digest().alias("digest")), "digests"), counters), "frequent-digests")
    winners = frequent.select(F.col("digest").alias(digest), F.col("keep_id").alias("__keep_id"))

    hot = (marked.join(F.broadcast(winners), digest)
           .where(F.col("doc_id").eqNullSafe(F.col("__keep_id"))).dropDuplicates([digest]))
    order = Window.partitionBy(digest).orderBy(F.col("doc_id").asc_nulls_last())
    rest = (marked.join(F.broadcast(winners), digest, "left_anti")
            .withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1))
    return hot.select(docs.columns).unionByName(rest.select(docs.columns))

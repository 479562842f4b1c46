"""Remove long passages that an earlier document already holds.

Token windows of 50 words are the edges of a de Bruijn graph over the whole corpus.
Runs of edges with a common anchor (see ``paths``) make up one path, which is settled by
a single comparison.  Only where paths with a common anchor differ, that is where shared
text begins, ends or was edited, are they opened into their single edges.  The edges are
read again at their source coordinates to tell which of them occur in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.llm.paths import all_paths, covered
from ridestream.llm.text import staged, whole_text
from ridestream.llm.words import windows, word_hashes

WINDOW = 50
GRAM = 8


def _encoded(texts: pd.Series) -> list[bytes]:
    return [text.encode("utf-8", "replace") for text in texts]


def compact_paths(docs: DataFrame) -> DataFrame:
    """Paths of every text: ``anchor``, ``path``, ``doc_id``, ``first`` window, ``count`` of windows."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for paths in all_paths(word_hashes(_encoded(batch["text"])), WINDOW, GRAM):
                yield paths.assign(doc_id=ids[paths["sequence"]]).drop(columns="sequence")

    return (docs.where("doc_id is not null").select("doc_id", whole_text().alias("text"))
            .mapInPandas(cut, "anchor long, path long, first long, count long, doc_id long"))


def shared_paths(paths: DataFrame) -> DataFrame:
    """Paths whose anchor occurs in several documents, with the ``earliest`` document of the
    same path and whether the anchor has ``branches``, other paths as well."""
    anchors = (paths.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                           (F.min("path") != F.max("path")).alias("branches")).where("low != high"))
    shared = staged(paths.join(anchors.select("anchor", "branches"), "anchor"), "shared-paths")
    earliest = shared.groupBy("anchor", "path").agg(F.min("doc_id").alias("earliest"))
    return staged(shared.join(earliest, ["anchor", "path"]), "shared-paths")


def open_edges(docs: DataFrame, branching: DataFrame) -> DataFrame:
    """The single windows of ``branching`` paths, read at their coordinates: ``anchor``, ``edge``, ``doc_id``, ``at``."""
    places = branching.groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("anchor", "first", "count")).alias("paths"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, paths, words in zip(batch["id"], batch["paths"], word_hashes(_encoded(batch["text"])), strict=True):
                edges = windows(words, WINDOW).view(np.int64)
                count = np.array([p["count"] for p in paths])
                first = np.array([p["first"] for p in paths])
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                parts.append(pd.DataFrame({"anchor": np.repeat([p["anchor"] for p in paths], count),
                                           "edge": edges[at], "doc_id": doc_id, "at": at}))
            if parts:
                yield pd.concat(parts)

    return (docs.select("doc_id", whole_text().alias("text")).join(places, F.col("doc_id") == F.col("id"))
            .dropDuplicates(["doc_id"]).select("id", "text", "paths")
            .mapInPandas(read, "anchor long, edge long, doc_id long, at int"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Word spans (``start``, ``stop``) covered by a window that an earlier document holds."""
    paths = shared_paths(staged(compact_paths(docs), "paths"))
    whole = paths.where("earliest < doc_id").select("doc_id", "first", "count")
    edges = staged(open_edges(docs, paths.where("branches and earliest = doc_id")), "edges")
    sources = edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    single = (edges.join(sources, ["anchor", "edge"]).where("low < doc_id")
              .select("doc_id", F.col("at").alias("first"), F.lit(1).alias("count")))
    return whole.union(single).select(
        "doc_id", F.col("first").alias("start"), (F.col("first") + F.col("count") + WINDOW - 1).alias("stop"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left.

    A null text has no words.  Rows that repeat an id are one document to the search
    (the spans of one of them); a row without an id is kept whole.
    """
    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, stops in zip(_encoded(batch["text"]), batch["starts"], batch["stops"], strict=True):
                words = text.split()
                if starts is None:
                    rows.append((len(words), 0, b" ".join(words)))
                    continue
                gone = covered(len(words), np.minimum(starts, len(words)), np.minimum(stops, len(words)))
                rows.append((len(words), int(gone.sum()), b" ".join([words[i] for i in np.flatnonzero(~gone)])))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"]).assign(
                doc_id=batch["doc_id"].astype("Int64").to_numpy(), kept_text=lambda x: [k.decode("utf-8", "replace") for k in x["kept"]])[
                    ["doc_id", "n_words", "n_removed", "kept_text"]]

    return (docs.select("doc_id", whole_text().alias("text")).join(spans, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "text", "starts", "stops")
            .mapInPandas(keep, "doc_id long, n_words long, n_removed long, kept_text string"))


def passage_report(docs: DataFrame) -> DataFrame:
    """Words removed per document and the digest of what is left."""
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

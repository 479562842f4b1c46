"""Remove byte strings that an earlier document already holds, by suffix arrays.

Every string of 50 bytes that occurs in a document with a smaller id is removed.  The
corpus is cut into pieces around anchors (see ``paths``), so equal strings always come
to the same shard; text whose anchors occur in one document only is left out early.
Only hashes and places of the pieces are compared at first.  Equal pieces are reduced to
the one in the document with the smallest id, so a string in very many documents is looked at once.
Text is read back for anchors that stand in different pieces: each shard
sorts their suffixes, where equal strings stand side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestream.llm.induced import agreeing, suffix_order
from ridestream.llm.paths import all_paths, covered
from ridestream.llm.text import staged, whole_text
from ridestream.llm.words import scrambled

LENGTH = 50
GRAM = 20
# Documents whose shared text makes up one shard, on average.
DOCS_PER_SHARD = 4000
# Bytes looked at together; a long text is cut into overlapping blocks of this size.
BLOCK = 1 << 17

# Texts whose pieces are read together.
TEXTS_READ = 500

_VALUES = scrambled(np.arange(1, 257, dtype=np.uint64))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``id``, ``row`` and ``text`` as UTF-8; ``row`` tells rows apart that share an id but not their text."""
    text = whole_text().cast("binary")
    return docs.select(F.col("doc_id").alias("id"), F.hash(text).alias("row"), text.alias("text"))


def byte_paths(texts: list[bytes]) -> Iterator[pd.DataFrame]:
    """``text`` (its number), ``anchor``, ``path``, ``first`` byte and ``stop`` of all paths."""
    parts = np.array([(i, start) for i, text in enumerate(texts) for start in range(0, len(text) - LENGTH + 1, BLOCK)],
                     np.int64).reshape(-1, 2)
    values = (_VALUES[np.frombuffer(texts[i], np.uint8)[start:start + BLOCK + LENGTH - 1]] for i, start in parts)
    for paths in all_paths(values, LENGTH, GRAM):
        text, start = parts[paths["sequence"]].T
        first = paths["first"].to_numpy() + start
        yield pd.DataFrame({"text": text, "anchor": paths["anchor"], "path": paths["path"], "first": first,
                            "stop": first + paths["count"].to_numpy() + LENGTH - 1})


def shared_anchors(texts: DataFrame) -> DataFrame:
    """``id`` and its ``anchors`` that occur in other documents as well."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for paths in byte_paths(list(batch["text"])):
                yield pd.DataFrame({"anchor": paths["anchor"], "id": ids[paths["text"]]}).drop_duplicates()

    group = Window.partitionBy("anchor")
    return (texts.where("id is not null").mapInPandas(find, "anchor long, id long")
            .withColumn("low", F.min("id").over(group)).withColumn("high", F.max("id").over(group))
            .where("low != high").groupBy("id").agg(F.collect_list("anchor").alias("anchors")))


def settle(shard: pd.DataFrame) -> pd.DataFrame:
    """What earlier documents hold of a shard's different pieces, as ``starts`` and ``stops`` within each.

    Pieces that hold nothing earlier are left out.
    """
    shard = shard.drop_duplicates(["anchor", "path"])
    pieces, earliest = shard["piece"].to_numpy(), shard["earliest"].to_numpy()
    length = np.array([len(piece) for piece in pieces])
    held = pd.DataFrame({"id": [], "start": [], "stop": []}, dtype=np.int64)

    if len(pieces):
        # Byte values that occur, numbered from 1; UTF-8 never uses all 256.
        joined = np.frombuffer(b"".join(pieces), np.uint8)
        symbol = np.zeros(256, np.uint8)
        present = np.unique(joined)
        symbol[present] = np.arange(1, len(present) + 1)
        owner = np.repeat(np.arange(len(pieces)), length + 1)
        ends = np.cumsum(length + 1) - 1
        text = np.zeros(len(owner), np.uint8)
        inside = np.ones(len(owner), bool)
        inside[ends] = False
        text[inside] = symbol[joined]

        order = suffix_order(text, LENGTH + 6)
        order = order[ends[owner[order]] - order >= LENGTH]
        string = np.cumsum(~agreeing(text, order, LENGTH))
        source = np.full(string[-1] + 1, np.iinfo(np.int64).max)
        held_by = earliest[owner[order]]
        np.minimum.at(source, string, held_by)
        gone = order[source[string] < held_by]
        start = gone - (ends - length)[owner[gone]]
        held = joined_spans(pd.DataFrame({"id": owner[gone], "start": start, "stop": start + LENGTH}))
    # The spans are in order, so those of a piece stand together.
    found, begin = np.unique(held["id"].to_numpy(np.int64), return_index=True)
    return pd.DataFrame({"anchor": shard["anchor"].to_numpy()[found], "path": shard["path"].to_numpy()[found],
                         "starts": np.split(held["start"].to_numpy(), begin[1:])[:len(found)],
                         "stops": np.split(held["stop"].to_numpy(), begin[1:])[:len(found)]})


def joined_spans(spans: pd.DataFrame) -> pd.DataFrame:
    """Overlapping and touching spans of one piece put together."""
    spans = spans.sort_values(["id", "start"], ignore_index=True)
    reach = spans.groupby("id")["stop"].cummax()
    new = (spans["id"] != spans["id"].shift()) | (spans["start"] > reach.shift(fill_value=-1))
    return spans.groupby(new.cumsum()).agg(id=("id", "first"), start=("start", "first"), stop=("stop", "max"))


def shared_pieces(texts: DataFrame) -> DataFrame:
    """The places of all pieces whose anchor other documents hold as well.

    Equal pieces have the same ``anchor`` and ``path``.  ``row`` tells rows apart that share an id but not their text.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["anchors"].notna()]
            if batch.empty:
                continue
            ids, rows = batch["id"].to_numpy(), batch["row"].to_numpy()
            shared = np.unique(np.concatenate(batch["anchors"].to_list()))
            for paths in byte_paths(list(batch["text"])):
                anchor = paths["anchor"].to_numpy()
                hit = paths[shared[np.minimum(np.searchsorted(shared, anchor), len(shared) - 1)] == anchor]
                yield hit.assign(id=ids[hit["text"]], row=rows[hit["text"]]).drop(columns="text")

    anchors = shared_anchors(texts).withColumnRenamed("id", "__id")
    return (texts.join(anchors, F.col("id") == F.col("__id"), "left").select("id", "row", "text", "anchors")
            .mapInPandas(cut, "anchor long, path long, id long, row int, first int, stop int"))


def different_pieces(pieces: DataFrame) -> DataFrame:
    """Each piece once: the ``latest`` document that holds it, and the ``earliest`` with the place there."""
    place = F.min(F.struct(F.col("id").alias("earliest"), "row", "first", "stop")).alias("place")
    return pieces.groupBy("anchor", "path").agg(place, F.max("id").alias("latest")).select("anchor", "path", "place.*", "latest")


def read_back(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """The text of ``pieces``, read at their places in the earliest document."""
    fields = ["anchor", "path", "first", "stop"]
    places = pieces.groupBy(F.col("earliest").alias("__id"), F.col("row").alias("__row")).agg(
        *[F.collect_list(name).alias(name) for name in fields])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_READ):
                part = batch[at:at + TEXTS_READ]
                found = [text[first:stop] for text, firsts, stops in zip(part["text"], part["first"], part["stop"], strict=True)
                         for first, stop in zip(firsts.tolist(), stops.tolist(), strict=True)]
                yield pd.DataFrame({"anchor": np.concatenate(part["anchor"].to_list()), "path": np.concatenate(part["path"].to_list()),
                                    "earliest": np.repeat(part["id"].to_numpy(), part["anchor"].map(len)), "piece": found})

    return (texts.join(places, (F.col("id") == F.col("__id")) & (F.col("row") == F.col("__row"))).select("id", "text", *fields)
            .mapInPandas(read, "anchor long, path long, earliest long, piece binary"))


def repeated_spans(texts: DataFrame, shards: int) -> DataFrame:
    """``id``, ``row``, ``start`` and ``stop`` of all bytes covered by a string of an earlier document."""
    pieces = staged(shared_pieces(texts), "shared-pieces")
    different = staged(different_pieces(pieces), "different-pieces")
    # Pieces alone with their anchor share no string with any other piece.
    mixed = different.groupBy("anchor").agg((F.count("*") > 1).alias("mixed")).where("mixed")
    settled = staged(
        read_back(texts, different.join(mixed, "anchor", "left_semi")).groupBy(F.pmod("anchor", F.lit(shards)).alias("shard"))
        .applyInPandas(lambda shard: settle(shard), "anchor long, path long, starts array<long>, stops array<long>"),
        "settled-pieces")
    repeated = different.select("anchor", "path", "earliest", "latest").join(settled, ["anchor", "path"], "left").where(
        "latest > earliest or starts is not null")
    first = F.col("first")
    whole = F.array(F.struct(first.cast("long").alias("start"), F.col("stop").cast("long").alias("stop")))
    parts = F.transform(F.arrays_zip("starts", "stops"), lambda span: F.struct(
        (first + span["starts"]).alias("start"), (first + span["stops"]).alias("stop")))
    return (pieces.join(repeated, ["anchor", "path"])
            .select("id", "row", F.inline(F.when(F.col("id") > F.col("earliest"), whole).otherwise(parts))))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    A null text is empty.  Rows that share an id never count as earlier than each other;
    a row without an id is kept whole.
    """
    shards = max(1, docs.count() // DOCS_PER_SHARD)
    texts = keyed_texts(docs)
    spans = staged(repeated_spans(texts, shards), "repeated-bytes").groupBy(F.col("id").alias("__id"), F.col("row").alias("__row")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data, starts, stops in zip(batch["text"], batch["starts"], batch["stops"], strict=True):
                if starts is None:
                    rows.append((len(data), 0, 0, data))
                    continue
                gone = covered(len(data), np.minimum(starts, len(data)), np.minimum(stops, len(data)))
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
                rows.append((len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            frame = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            frame.insert(0, "doc_id", batch["id"].astype("Int64").to_numpy())
            yield frame

    return (texts.join(spans, (F.col("id") == F.col("__id")) & (F.col("row") == F.col("__row")), "left")
            .select("id", "text", "starts", "stops")
            .mapInPandas(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Bytes removed per document and the digest of what is left."""
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

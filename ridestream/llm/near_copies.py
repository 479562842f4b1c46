"""Near duplicates by circulant MinHash, confirmed on full shingle sets.

A signature needs many random orders of all shingles.  Circulant MinHash makes do with
two permutations: one scatters the shingles, the other, shifted by one place more each
time, gives every further coordinate.  Texts that agree in all coordinates of a band
are candidates; their links are confirmed by the exact similarity of their sets.

Equal texts are one class from the start and take part once.  Within a bucket, all
classes are first compared with one of them, its center.  Classes that are still apart
after all buckets are joined up may yet be linked through others.  Their shingles are
put in order from rare to common; two sets that are similar enough share one among the
first quarter, and its places tell how much more they can share.  Only pairs that can
reach the similarity are compared, so a large group of near copies costs a few
comparisons per class, not one per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.llm.components import components
from ridestream.llm.text import staged, whole_text
from ridestream.llm.words import scrambled, windows, word_hashes

SHINGLE = 5
SIMILARITY = 75
# Bands and coordinates in each.  A pair at 75 % similarity is missed by all bands with
# a probability of 2e-5, one at 80 % with 1e-7.
BANDS, ROWS = 40, 5
# Counters that shingles share to tell rare from common ones; this bounds what is broadcast.
COUNTERS = 1 << 20

_C1, _C2 = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


def permuted(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of all unsigned 32-bit numbers."""
    values = values ^ (values >> np.uint32(16))
    values *= _C1
    values ^= values >> np.uint32(13)
    values *= _C2
    values ^= values >> np.uint32(16)
    return values


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Smallest place of any shingle in each of ``size`` shifts of one permutation."""
    scattered = permuted((shingles >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x5BD1E995))
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    lowest = np.full(size, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(scattered), 256):
        np.minimum(lowest, permuted(scattered[None, start:start + 256] + shifts).min(1), out=lowest)
    return lowest


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the signature."""
    rows = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = scrambled(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.view(np.int64)


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """The distinct 5-word shingles of each text; fewer words count as one shingle."""
    folded = [text.encode("utf-8", "replace").lower() for text in texts]
    for words in word_hashes(folded):
        yield np.unique(windows(words, min(SHINGLE, len(words)))) if len(words) else words


def sketches(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``n_shingles``, a digest of the word sequence and the band keys."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests = [hashlib.md5(b" ".join(text.encode("utf-8", "replace").lower().split())).digest()
                       for text in batch["text"]]
            sets, known = [], {}
            for digest, shingles in zip(digests, shingle_sets(batch["text"]), strict=True):
                if digest not in known:
                    known[digest] = (len(shingles), band_keys(shingles) if len(shingles) else [])
                sets.append(known[digest])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [n for n, _ in sets],
                                "digest": digests, "bands": [keys for _, keys in sets]})

    return (docs.select("doc_id", whole_text().alias("text"))
            .mapInPandas(sketch, "doc_id long, n_shingles long, digest binary, bands array<long>"))


def full_sets(docs: DataFrame) -> DataFrame:
    """``id`` and its sorted distinct ``shingles``."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start:start + 500]
                yield pd.DataFrame({"id": part["doc_id"], "shingles": [s.view(np.int64) for s in shingle_sets(part["text"])]})

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(sets, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= SIMILARITY * union).select("a", "b")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """The shingles by which a similar set can be found: ``id``, ``component``, ``size``, ``shingle``, ``at``.

    ``at`` is the place among the shingles of the set, rare ones first.  Any order that is
    the same for all sets gives all pairs; a good one gives few others.
    """
    slots = sets.select(F.explode("shingles").alias("s")).groupBy(F.pmod("s", F.lit(COUNTERS)).alias("slot")).count()
    counts = np.zeros(COUNTERS, np.int64)
    for slot, n in slots.toLocalIterator():
        counts[slot] = n
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for shingles in batch["shingles"]:
                order = np.lexsort((shingles, shared.value[shingles % COUNTERS]))
                found.append(shingles[order[:len(order) - -(-SIMILARITY * len(order) // 100) + 1]])
            taken = [len(f) for f in found]
            yield pd.DataFrame({
                "id": np.repeat(batch["id"].to_numpy(), taken), "component": np.repeat(batch["component"].to_numpy(), taken),
                "size": np.repeat(batch["shingles"].str.len().to_numpy(), taken),
                "shingle": np.concatenate(found), "at": np.concatenate([np.arange(n) for n in taken])})

    return (sets.select("id", "component", "shingles")
            .mapInPandas(pick, "id long, component long, size long, shingle long, at long"))


def promising_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of different components whose sets may be similar enough; none that are is missing."""
    rare = staged(rare_shingles(sets), "rare-shingles")
    # At least one side of a pair lies outside the largest component that holds the shingle.
    held = rare.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = (held.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                           F.count("*").alias("components")).where("components > 1").drop("components"))
    rows = staged(rare.join(largest, "shingle"), "rare-shingles")
    a, b = rows.where("component != largest").alias("a"), rows.alias("b")
    reach = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
                   & ((F.col("b.component") == F.col("b.largest")) | (F.col("a.id") < F.col("b.id")))
                   & ((100 + SIMILARITY) * reach >= SIMILARITY * (F.col("a.size") + F.col("b.size"))))
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    The component is the smallest id reachable over links.  A null, empty or blank text
    links with nothing and stays.  Rows that repeat an id are one document.  Ids are
    expected; a row without one is its own component and stays.
    """
    rows = staged(sketches(docs), "minhash-sketches")
    filled = rows.where("n_shingles > 0 and doc_id is not null")
    classes = staged(filled.groupBy("digest").agg(F.min("doc_id").alias("id")), "text-classes")
    members = (filled.join(classes.withColumnRenamed("id", "doc_id"), ["digest", "doc_id"]).dropDuplicates(["doc_id"])
               .select(F.col("doc_id").alias("id"), F.explode("bands").alias("band")))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = staged(members.join(shared, "band"), "minhash-buckets")
    # The center is the class that meets most others; the least edited copy of a group does.
    met = buckets.groupBy("id").agg(F.sum("n").alias("met"))
    centers = buckets.join(met, "id").groupBy("band").agg(F.max_by("id", F.struct("met", "id")).alias("center"))

    candidates = buckets.select("id").distinct()
    sets = staged(full_sets(docs.join(candidates, docs.doc_id == candidates.id, "left_semi").dropDuplicates(["doc_id"])),
                  "shingle-sets")
    around = (buckets.join(centers, "band").where("id != center")
              .select(F.least("center", "id").alias("a"), F.greatest("center", "id").alias("b")).distinct())
    links = staged(confirmed(around, sets), "near-links")
    joined = components(links)

    # Classes of buckets that are still apart may be linked with others than their centers.
    placed = buckets.join(joined, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    still_open = placed.join(apart, "band", "left_semi").select("id", "component").distinct()
    open_classes = staged(sets.join(still_open, "id"), "open-classes")
    more = confirmed(promising_pairs(open_classes), sets)
    # Each component counts as one from here on.
    for end in ("a", "b"):
        more = more.withColumnRenamed(end, "id").join(open_classes.select("id", F.col("component").alias(end)), "id").drop("id")
    bridges = components(staged(more.distinct(), "near-links")).select(F.col("id").alias("component"), F.col("component").alias("lowest"))

    placed_classes = (classes.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
                      .join(bridges, "component", "left")
                      .select("digest", F.coalesce("lowest", "component").alias("component_id")))
    return (rows.join(placed_classes, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, columns unchanged."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("__id"))
    return docs.join(dropped, F.col("doc_id") == F.col("__id"), "left_anti")

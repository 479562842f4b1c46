"""Toxicity by the nearest labelled examples, found exactly under TF-IDF cosine.

Terms are words and word beginnings that labelled toxic documents use more than
others.  Every document also holds one constant term, so the direction of its vector
tells how much of it the toxic terms make up.  The most similar labelled examples vote
with their similarity; the votes give the score, and the examples are its evidence.

The examples lie in an inverted index cut into blocks.  The largest weight of each term
per block bounds what any example there can reach.  The best block is scored first, then
all blocks that can still hold a nearer example, so results are exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.llm.text import staged, whole_text

# Labelled rows to learn from, at most; picked by a hash of their id.
EXAMPLES = 20_000
# Terms kept, and the toxic examples that a term must occur in.
TERMS = 1000
MIN_TOXIC = 4
# Log-likelihood that a term must gain by depending on the label; chance rarely reaches it.
MIN_GAIN = 8.0
NEIGHBOURS = 25
BLOCK = 64
# Word beginnings of these lengths are terms besides the whole word.
BEGINNINGS = (4, 5, 6, 7)

_WORDS = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> list[str]:
    """A word and its beginnings; ``$`` marks the end of a whole word."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if n < len(word))]


class BlockMaxIndex:
    """Exact search for the rows of ``vectors`` with the highest dot product."""

    def __init__(self, vectors: list[dict[int, float]], n_terms: int):
        # Rows with the same strongest term share blocks, which keeps the bounds tight.
        self.order = np.array(sorted(range(len(vectors)), key=lambda i: (max(vectors[i], key=vectors[i].get), i)))
        postings: dict[int, list[tuple[int, float]]] = {}
        for place, row in enumerate(self.order):
            for term, weight in vectors[row].items():
                postings.setdefault(term, []).append((place, weight))
        self.postings = {t: (np.array([p for p, _ in r]), np.array([w for _, w in r])) for t, r in postings.items()}
        self.highest = np.zeros((n_terms, -(-len(vectors) // BLOCK)))
        for term, (places, weights) in self.postings.items():
            np.maximum.at(self.highest[term], places // BLOCK, weights)

    def similarities(self, query: dict[int, float], start: int, stop: int) -> np.ndarray:
        """Dot products of the rows at places ``start`` to ``stop``."""
        scores = np.zeros(stop - start)
        for term, weight in query.items():
            if term in self.postings:
                places, held = self.postings[term]
                if stop - start < len(self.order):
                    part = slice(*np.searchsorted(places, (start, stop)))
                    places, held = places[part], held[part]
                scores[places - start] += weight * held
        return scores.round(12)

    def search(self, query: dict[int, float], sizes: np.ndarray, wanted: int) -> list[tuple[float, int]]:
        """Best rows as (similarity, row), best first, until their ``sizes`` add up to ``wanted``."""

        def best_of(scores: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if len(scores) > wanted:
                near = scores >= np.partition(scores, -wanted)[-wanted]
                scores, rows = scores[near], rows[near]
            order = np.lexsort((rows, -scores))
            order = order[:int(np.searchsorted(np.cumsum(sizes[rows[order]]), wanted)) + 1]
            return scores[order], rows[order]

        # The most promising block tells which others can still matter; those are scored together.
        bounds = np.array(list(query.values())) @ self.highest[list(query)]
        start = int(bounds.argmax()) * BLOCK
        stop = min(start + BLOCK, len(self.order))
        scores = self.similarities(query, start, stop)
        found = scores > 0
        scores, rows = best_of(scores[found], self.order[start:stop][found])
        others = bounds >= (scores[-1] - 1e-11 if sizes[rows].sum() >= wanted else 0)
        if others.sum() > 1:
            scores = self.similarities(query, 0, len(self.order))
            found = (scores > 0) & np.repeat(others, BLOCK)[:len(scores)]
            scores, rows = best_of(scores[found], self.order[found])
        return list(zip(scores.tolist(), rows.tolist(), strict=True))


@dataclass
class ToxicityModel:
    """Terms with their weights, and the labelled examples with equal vectors put together."""

    terms: dict[str, tuple[int, float]]
    rate: float = 0.0
    index: BlockMaxIndex | None = None
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0))
    toxic: np.ndarray = field(default_factory=lambda: np.zeros(0))
    doc_ids: list[int] = field(default_factory=list)

    def vectorizer(self):
        """A function from text to its unit vector, as a dict; term 0 is the constant one."""
        known: dict[str, tuple[str, ...]] = {}

        def vector(text: str) -> dict[int, float]:
            counts: Counter[str] = Counter()
            for word in _WORDS.findall(text.lower()):
                found = known.get(word)
                if found is None:
                    if len(known) > 300_000:
                        known.clear()
                    found = known[word] = tuple(t for t in word_terms(word) if t in self.terms)
                if found:
                    counts.update(found)
            weights = {0: 1.0}
            for term, n in counts.items():
                at, idf = self.terms[term]
                weights[at] = (1 + math.log(n)) * idf
            norm = math.sqrt(sum(w * w for w in weights.values()))
            return {at: w / norm for at, w in weights.items()}

        return vector

    def fit(self, texts: list[tuple[dict[int, float], int, int]]) -> None:
        """Index the examples, given as vector, label and doc_id."""
        groups: dict[tuple, list] = {}
        for vector, toxic, doc_id in texts:
            group = groups.setdefault(tuple(sorted((t, round(w, 9)) for t, w in vector.items())), [0, 0, doc_id])
            group[0] += 1
            group[1] += toxic
            group[2] = min(group[2], doc_id)
        ordered = sorted(groups.items(), key=lambda x: x[1][2])
        self.sizes = np.array([g[0] for _, g in ordered])
        self.toxic = np.array([g[1] for _, g in ordered])
        self.doc_ids = [g[2] for _, g in ordered]
        self.rate = self.toxic.sum() / max(1, self.sizes.sum())
        if ordered:
            self.index = BlockMaxIndex([dict(vector) for vector, _ in ordered], len(self.terms) + 1)

    def score(self, vector: dict[int, float]) -> tuple[float, list[int]]:
        """Share of toxic votes, with the overall rate as one more vote, and the nearest examples."""
        if self.index is None:
            return 0.0, []
        near = self.index.search(vector, self.sizes, NEIGHBOURS)
        # Large groups of equal examples vote by their rate, with the weight of the places they fill.
        # The overall rate has the weight of one nearest neighbour.
        votes, left = near[0][0] ** 2, NEIGHBOURS
        toxic = votes * self.rate
        for similarity, row in near:
            weight = similarity ** 2 * min(left, self.sizes[row])
            left -= min(left, self.sizes[row])
            votes += weight
            toxic += weight * self.toxic[row] / self.sizes[row]
        return float(toxic / votes), [self.doc_ids[row] for _, row in near[:3]]


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows never learned from: every fifth id by its CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def choose_terms(examples: DataFrame, terms: int = TERMS) -> dict[str, tuple[int, float]]:
    """The terms that tell toxic examples apart best (likelihood ratio), with index and weight."""
    totals = {row["toxic"]: row["count"] for row in examples.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return {}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                words = set(_WORDS.findall(text.lower()))
                found[label].update({term for word in words for term in word_terms(word)})
        for label, counts in found.items():
            yield pd.DataFrame({"term": list(counts), "toxic": label, "n": list(counts.values())})

    def part(seen: str, expected: Column) -> Column:
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / expected)).otherwise(0.0)

    total = toxic + clean
    rows = (examples.select("text", "toxic").mapInPandas(count, "term string, toxic int, n long")
            .groupBy("term").agg(F.sum(F.col("n") * F.col("toxic")).alias("a"),
                                 F.sum(F.col("n") * (1 - F.col("toxic"))).alias("b"))
            .where((F.col("a") >= MIN_TOXIC) & (F.col("a") * clean > F.col("b") * toxic))
            .withColumn("gain", part("a", (F.col("a") + F.col("b")) * toxic / total)
                        + part("b", (F.col("a") + F.col("b")) * clean / total))
            .where(F.col("gain") >= MIN_GAIN).orderBy(F.desc("gain"), "term").limit(8 * terms).collect())
    # Of beginnings found in just the same documents, one is enough.
    chosen: dict[str, tuple[int, float]] = {}
    seen: set[tuple] = set()
    for row in rows:
        key = (row["term"][:min(BEGINNINGS)], row["a"], row["b"])
        if key not in seen and len(chosen) < terms:
            seen.add(key)
            chosen[row["term"]] = (len(chosen) + 1, math.log((1 + total) / (row["a"] + row["b"])))
    return chosen


def learn(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Fit on at most ``examples`` labelled documents outside the held-out fifth.

    Rows without an id or a label are left out; a document labelled more than once
    counts as toxic if any label says so.
    """
    picked = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    rows = staged(docs.select("doc_id", whole_text().alias("text"))
                  .join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]), "toxicity-examples")
    model = ToxicityModel(choose_terms(rows))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vector = model.vectorizer()
        for batch in batches:
            found = [vector(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "at": [list(v) for v in found], "weight": [list(v.values()) for v in found]})

    fitted = rows.mapInPandas(vectors, "doc_id long, toxic int, at array<int>, weight array<double>").collect()
    model.fit([(dict(zip(r["at"], r["weight"], strict=True)), r["toxic"], r["doc_id"]) for r in fitted])
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``evidence`` (ids of the nearest examples) of every whole text.

    A null or empty text holds only the constant term and is scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vector = shared.value.vectorizer()
        seen: dict[tuple, tuple[float, list[int]]] = {}
        for batch in batches:
            results = []
            for text in batch["text"]:
                found = vector(text)
                key = tuple(sorted(found.items()))
                if key not in seen:
                    if len(seen) > 50_000:
                        seen.clear()
                    seen[key] = shared.value.score(found)
                results.append(seen[key])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": [s for s, _ in results],
                                "evidence": [e for _, e in results]})

    return (docs.select("doc_id", whole_text().alias("text"))
            .mapInPandas(score, "doc_id long, score double, evidence array<long>"))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and prediction of every document, learned from the labels outside the held-out fifth."""
    return score_documents(docs, learn(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence")

"""Language identification as a mixture: which languages make up a text, and how much of it each.

Every language is a distribution over letter trigrams, counted over all labelled
documents.  For each text, expectation-maximisation finds the proportions of a set of
languages under which its trigrams are likeliest.  A language joins the set only if it
raises the likelihood by more than a penalty, so most texts end with a single one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.llm.text import whole_text

# Trigrams are counted in this many classes, by a hash of their three bytes.
CLASSES = 1 << 16
# Log-likelihood that a further language must add, in units of half the log of the number
# of trigrams (the Bayesian criterion).  Neighbouring trigrams share letters, hence above 1.
PENALTY = 6.0
MAX_STEPS = 30
UNDETERMINED = "und"

# ASCII letters in lower case; all other ASCII bytes as spaces; the rest unchanged.
_FOLD = bytes(ord(chr(i).lower()) if chr(i).isalpha() and i < 128 else (32 if i < 128 else i) for i in range(256))


def trigrams(text: str) -> np.ndarray:
    """Class of every trigram of the folded text; runs of spaces count as one."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(_FOLD) + b" ", np.uint8)
    space = data == 32
    data = data[~(space & np.concatenate([[False], space[:-1]]))].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.uint32)
    mixed = ((data[:-2] << 16) | (data[1:-1] << 8) | data[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(16)


def has_letter(text: str) -> bool:
    """Whether any character is a letter, of any script."""
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``likelihood[c, l]``: probability of trigram class c in language l."""

    languages: list[str]
    likelihood: np.ndarray

    def proportions(self, text: str) -> dict[str, float]:
        """The chosen languages of a text with their shares, largest first."""
        if not self.languages or not has_letter(text):
            return {}
        grams = self.likelihood[trigrams(text)]
        n = len(grams)
        totals = np.log(grams).sum(0)
        chosen, shares, best = [int(totals.argmax())], np.ones(1), float(totals.max())
        penalty = PENALTY * 0.5 * math.log(n + 1)
        while len(chosen) < len(self.languages):
            # No mixture can gain more than this bound (the logarithm is concave).
            ratios = (grams / (grams[:, chosen] @ shares)[:, None]).mean(0)
            others = [i for i in range(len(self.languages)) if i not in chosen]
            if n * math.log(max(1.0, ratios[others].max())) <= penalty:
                break
            added = max(others, key=lambda i: ratios[i])
            wider = [*chosen, added]
            new_shares, likelihood = mix(grams[:, wider], np.append(shares * 0.8, 0.2))
            if likelihood - best <= penalty:
                break
            chosen, shares, best = wider, new_shares, likelihood
        order = np.argsort(-shares, kind="stable")
        return {self.languages[chosen[i]]: float(shares[i]) for i in order}


def mix(grams: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """Expectation-maximisation of the shares; returns them with the log-likelihood."""
    for _ in range(MAX_STEPS):
        weighted = grams * shares
        new = (weighted / weighted.sum(1, keepdims=True)).mean(0)
        moved = np.abs(new - shares).max()
        shares = new
        if moved < 1e-3:
            break
    return shares, float(np.log(grams @ shares).sum())


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows never learned from: a quarter of the ids by their CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame) -> LanguageModel:
    """Count trigrams per language over all documents with a language, held-out ones excepted.

    The model has one row per trigram class and language, whatever the corpus size.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                held = totals.setdefault(language, np.zeros(CLASSES, np.int64))
                # A few texts at a time keep the arrays in between small.
                for start in range(0, len(texts), 200):
                    held += np.bincount(trigrams(" ".join(texts[start:start + 200])), minlength=CLASSES)
        for language, held in totals.items():
            classes = np.flatnonzero(held)
            yield pd.DataFrame({"lang": language, "class": classes, "n": held[classes]})

    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
            .select("lang", "text").mapInPandas(count, "lang string, class int, n long")
            .groupBy("lang", "class").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((CLASSES, len(languages)), 0.1)
    counts[rows["class"], rows["lang"].map({x: i for i, x in enumerate(languages)})] += rows["n"]
    return LanguageModel(languages, counts / counts.sum(0))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``languages`` and ``shares`` (arrays, largest share first) of every whole text.

    Both are empty for a text that is null or has no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.proportions(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "languages": [list(x) for x in found],
                                "shares": [list(x.values()) for x in found]})

    return (docs.select("doc_id", whole_text().alias("text"))
            .mapInPandas(infer, "doc_id long, languages array<string>, shares array<double>"))


def main_languages(docs: DataFrame) -> DataFrame:
    """The language with the largest share per document, with that share as its score."""
    return identify(docs, learn(docs)).select(
        "doc_id", held_out().alias("held_out"),
        F.coalesce(F.get("languages", F.lit(0)), F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(F.get("shares", F.lit(0)), F.lit(0.0)).alias("score"), "languages", "shares")

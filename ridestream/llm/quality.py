"""Quality rules judged per host: rule failures by domain, shrunk rates, host verdicts.

A single document says little about the site it comes from, and a site with few
documents says little about itself.  Failure counts of each rule are therefore summed
per host and pulled towards the rate of all hosts by a beta prior fitted to them.
Hosts where a rule fails for most documents are rejected as a whole.

Everything is SQL on the rows as they are read; only counts per host are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.llm.text import SPACES, staged, whole_text

MIN_WORDS = 50
# More than this share of words in repeated three-word windows fails a document.
MAX_REPEATED = 0.5
# A host is rejected when the shrunk failure rate of a rule exceeds this.
MAX_HOST_RATE = 0.5

# Rules that count towards a host's verdict, over the columns of ``measure``.
HOST_RULES = {
    "too_short": f"n_words < {MIN_WORDS}",
    "repetitive": "2 * n_repeat_words > n_words",
    "symbols": "5 * n_symbols > n_words",
    "odd_words": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "same_lines": "n_dup_lines > 0 and 3 * n_dup_lines > n_lines",
}


def _barrier(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, which keeps the optimizer from computing them once per use."""
    return frame.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts per document: words, their characters, symbols, lines and repeats.

    A null text has no words.  Three-word windows are compared by 64-bit hashes
    within one document.
    """
    text = F.col("_text")
    frame = _barrier(docs.select("doc_id", F.col(host).alias("host"), whole_text().alias("_text")),
                     _words=F.array_remove(F.split(text, SPACES), ""),
                     _lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                     n_symbols=F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"))
    # Windows sorted by hash, so equal ones stand side by side; then the places of those
    # that occur more than once, in order.
    frame = _barrier(frame.drop("_text"), _windows=F.expr("""
        sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)),
                             (word, i) -> struct(xxhash64(word, _words[i + 1], _words[i + 2]) as h, i as at)))"""))
    frame = _barrier(frame, _places=F.expr("""
        sort_array(transform(
            filter(_windows, (w, i) -> (i > 0 and _windows[i - 1].h = w.h)
                                       or (i + 1 < size(_windows) and _windows[i + 1].h = w.h)),
            w -> w.at))"""))
    # Each window covers three words, fewer where the next repeated one starts sooner.
    repeated = F.expr("""
        aggregate(_places, struct(0L as n, -3 as last),
                  (a, at) -> struct(a.n + least(3, at - a.last) as n, at as last), a -> a.n)""")
    return frame.select(
        "doc_id", "host", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"))


def host_verdicts(measures: DataFrame) -> DataFrame:
    """One row per known host: ``host``, document count, shrunk failure rate per rule, ``host_kept``.

    The beta prior of a rule has the mean of all documents; its weight follows from how
    far host rates spread beyond chance (method of moments).  With one host, or no
    spread, the prior weighs as much as an average host.
    """
    names = list(HOST_RULES)
    hosts = measures.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), *[F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in HOST_RULES.items()])
    totals = hosts.agg(
        F.sum("n").alias("_n"), F.count("*").alias("_hosts"), F.sum(F.col("n") * F.col("n")).alias("_squares"),
        *[F.sum(name).alias(f"_{name}") for name in names],
        *[F.sum(F.col(name) * F.col(name) / F.col("n")).alias(f"_spread_{name}") for name in names])

    def weight(name: str) -> Column:
        mean = F.col(f"_{name}") / F.col("_n")
        chance = mean * (1 - mean)
        # Weighted sum of squares between hosts, beyond what binomial noise explains.
        between = F.col(f"_spread_{name}") - F.col("_n") * mean * mean - (F.col("_hosts") - 1) * chance
        variance = between / F.nullif(F.col("_n") - F.col("_squares") / F.col("_n"), F.lit(0))
        fitted = F.when(variance > 0, F.greatest(chance / variance - 1, F.lit(1.0)))
        average = F.col("_n") / F.col("_hosts")
        return F.coalesce(F.least(fitted, average), average)

    rates = hosts.join(F.broadcast(totals)).select("host", "n", *[
        ((F.col(name) + weight(name) * F.col(f"_{name}") / F.col("_n")) / (F.col("n") + weight(name))).alias(name)
        for name in names])
    kept = reduce(lambda a, b: a & b, [F.col(name) <= MAX_HOST_RATE for name in names])
    return rates.withColumn("host_kept", kept)


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts, base verdict and final verdict per document.

    A document stays when it passes the base rules and its host is not rejected.  A
    document without a host is judged by the base rules alone.
    """
    measures = staged(measure(docs, host), "quality-measures")
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (measures.join(host_verdicts(measures).select("host", "host_kept"), "host", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"),
                    (~base_failed & F.coalesce("host_kept", F.lit(True))).alias("kept")))

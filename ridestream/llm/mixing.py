"""Mix sources to target weights by systematic sampling.

Every source has a target number of words.  Its documents are expected to appear
``target / size of the source`` times each.  Those expected copies are added up along the
documents of the source, from the shortest to the longest; one random offset is added, and
a document appears once for every whole number that the sum passes at it.  A document so
appears the whole number of times just below or just above its expectation, and the words
taken from a source differ from the target by less than its longest document.

The order is cut into ranges of equal volume, however large a source or a group of equally
long documents is; sums run inside the ranges and are carried across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.llm.text import staged, whole_text
from ridestream.llm.words import count_words
from ridestream.operators.sequence import Running, running

# The sources in order of their names weigh 1, 2, 3, 1, 2, 3 and so on.
WEIGHTS = 3
# No document appears more often than this.
MAX_COPIES = 3
# Expected copies are added up exactly, to fifteen places.
EXACT = "decimal(17,15)"


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the whole text (null: 0)."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_words(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(counts, pa.int64())], ["doc_id", "source", "size"])

    return (docs.select("doc_id", "source", whole_text().cast("binary").alias("text"))
            .mapInArrow(sizes, "doc_id long, source string, size long"))


def _summed(frame: DataFrame, keys: list[str], order: tuple[str, ...], **sums: Column) -> DataFrame:
    """Add sums over the rows of each key up to the current one, along ranges of equal volume."""
    ranges = staged(frame.repartitionByRange(*keys, *order).select("*", F.spark_partition_id().alias("range")), "ranges")
    return running(ranges, keys, [Running(name, "sum", value) for name, value in sums.items()],
                   order=order, slice_by=F.col("range")).drop("range")


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: ``number`` (from 1, by code point, null last), ``source_size`` and ``target``.

    The targets share all words by weight.  A source gives at most ``MAX_COPIES`` times its
    size; what exceeds that is shared by the others.  With ``level`` words for each unit of weight
    a source gives ``least(cap, level * weight)``.  If the sources with the smallest caps by weight are
    taken as full, the others need a certain level for the rest; the highest of
    these levels is the one at which everything is given out.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    numbered = _summed(sources, [], ("unnamed", "source"), number=F.lit(1))
    weighted = numbered.withColumns({"weight": (F.col("number") - 1) % WEIGHTS + 1, "cap": MAX_COPIES * F.col("source_size")})
    filling = _summed(weighted.withColumn("full_at", F.col("cap") / F.col("weight")), [], ("full_at", "number"),
                      caps=F.col("cap"), weights=F.col("weight"))
    totals = filling.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("all_weights"))
    levels = filling.join(F.broadcast(totals)).agg(F.greatest(
        F.max(F.col("words") / F.col("all_weights")),
        F.max(F.when(F.col("all_weights") > F.col("weights"),
                     (F.col("words") - F.col("caps")) / (F.col("all_weights") - F.col("weights"))))).alias("level"))
    return filling.join(F.broadcast(levels)).select(
        "source", "number", "source_size",
        F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document how often the mix takes it: ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    The offset of a source and the order of equally long documents follow from ``seed``, so
    reruns agree.  A null or blank text has no words and its copies add none; a source
    without words has the target 0.  A null source is a source of its own.  Repeated rows are sampled one by one.
    An empty table gives no rows.
    """
    sizes = staged(document_sizes(docs), "document-sizes")
    targets = staged(source_targets(sizes).withColumnRenamed("source", "name"), "source-targets")
    expected = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).cast(EXACT)
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10 ** 9)) / F.lit(1e9)).cast(EXACT)
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", "number", expected.alias("expected"), offset.alias("offset"),
        F.xxhash64(F.lit(seed), "doc_id").alias("shuffled"))
    passed = _summed(rows, ["number"], ("size", "shuffled"), upto=F.col("expected"))
    after = F.col("upto") + F.col("offset")
    copies = (F.floor(after) - F.floor(after - F.col("expected"))).cast("long")
    return passed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))

"""Shared pieces of the text operators: the documents table, words and staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.session import scratch_folder
from ridestream.sources.tables import read_table

# Space and the five ASCII control characters that separate words.
SPACES = r"[\x20\x09-\x0D]+"

# Makes Spark remove the shuffle files of a query at its end, not at some later garbage collection.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def whole_text(text: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once to a fresh folder on the shared storage and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    several later steps can use the rows without computing them again.  Nothing needs the
    shuffle files behind the table once it is written, so Spark removes them then.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, purpose)
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)

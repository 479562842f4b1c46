"""Turn the raw documents into packed training sequences.

Toxic documents go first, then exact copies and near copies; personal data in what
is left is replaced, and the texts are packed.  Each stage is written as Parquet and
read again by the next one, so a lost executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.llm import exact_copies, jobs, near_copies, packing, surrogates, toxicity
from ridestream.llm.text import read_documents, staged
from ridestream.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    scores = toxicity.toxicity(docs, read_table(spark, data_dir, "labels"))
    toxic = scores.where("predicted = 1").select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(toxic, F.col("doc_id") == F.col("__id"), "left_anti")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_copies.drop_near_duplicates(docs)


def with_surrogates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data replaced."""
    return surrogates.replace_personal_data(docs, jobs.surrogate_key(spark)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their place in the training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("personal data", with_surrogates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Entry points of the text operators: functions of a session and the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestream.llm import byte_bpe, exact_copies, filter_audit, language_mix, mixing, near_copies, packing, passages, quality
from ridestream.llm import repeats, surrogates, toxicity
from ridestream.llm.text import read_documents
from ridestream.sources.tables import read_table


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret behind the surrogates, from the session setting ``ridestream.surrogate.key``.

    Without the setting a fixed, public key is used: surrogates are then repeatable, but
    anyone can test a guess of the original value.
    """
    return spark.conf.get("ridestream.surrogate.key", "public").encode()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_copies.mark_copies(read_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return byte_bpe.token_digests(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return packing.packed_documents(read_documents(spark, data_dir))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.judge(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return toxicity.toxicity(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_mix.main_languages(read_documents(spark, data_dir))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced: ``doc_id``, ``text``, ``n_replaced``."""
    return (surrogates.replace_personal_data(read_documents(spark, data_dir), surrogate_key(spark))
            .select("doc_id", "text", "n_replaced"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_copies.near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages.passage_report(read_documents(spark, data_dir))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeats.repeat_report(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixing.mix(read_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_audit.audit(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))

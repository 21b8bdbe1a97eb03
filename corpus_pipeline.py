"""Preparing a corpus of documents for training a language model, stage by stage.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``
and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import decontamination, language_id, lines, mixing, simhash
from ledgerlake.session import new_workspace


#: The languages of the corpus, named as in the labels of the documents.
LANGUAGES = ("en",)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the corpus' languages, whatever their label says."""
    return language_id.in_a_language(docs, languages=LANGUAGES)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier one, at most one word changed."""
    return lines.drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints lie within four bits."""
    return simhash.keep_one_of_each_group(docs, shingle=4, max_bits=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of ten words or more from a benchmark item."""
    return decontamination.remove_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts to train on: a row for each time the mix of sources uses a document, with the words it uses."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents; each one's result is written to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    workspace = new_workspace(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{workspace}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The stages that turn a table of documents into training data, in the order in which they run.

Each stage takes ``(spark, docs, folder)``, where the folder holds the tables
``labels`` and ``benchmark``, and returns the documents it keeps. The last one
adds the ids of a SentencePiece model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlex.llm import decontamination, pieces, secrets, simhash, toxicity
from parlex.llm.common import saved
from parlex.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with a toxicity score of 0.7 or more."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a passage of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in the place of passwords, keys and random tokens; every document stays."""
    return secrets.redacted(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of each text."""
    return pieces.encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

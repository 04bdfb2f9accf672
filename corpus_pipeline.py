"""From raw documents to token files: quality, near duplicates, benchmark leaks, mix, tokens.

Each stage takes the session, the documents that the stage before it kept, and the data folder
(for its labels and benchmark), and works on all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from narrata.llm import decontaminate, mixing, quality, simhash, token_files
from narrata.llm.texts import documents
from narrata.session import written
from narrata.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line field takes for good ones."""
    return quality.keep_good(docs, quality.train_on_labels(spark, docs, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample that meets the targets for sources, languages and topics."""
    return mixing.sample(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place, length and checksum in the token files."""
    return token_files.tokenised(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's documents. Each stage's result is written and read
    again, so a lost executor never sends the work back to an earlier stage."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name}")
    return docs

"""A training corpus from raw documents, in five stages.

Every stage takes the documents that the one before it kept. The last one
writes token files and returns what they hold per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, language_id, mixing, simhash, token_files
from tidemark.llm.common import stored, table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be determined."""
    return language_id.in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most two bits."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return decontaminate.without_benchmark(docs, table(spark, folder, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that every source has the same expected number of them."""
    number = "copy"
    while number in map(str.lower, docs.columns):
        number += "_"
    return mixing.mix_sources(docs, copy_col=number).drop(number)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids in the order of the mixture; returns the position, length and checksum of each document."""
    return token_files.tokenized(docs, keep_order=True)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mixing", balance_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

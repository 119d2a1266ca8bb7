"""Preparing a text corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. Its result is written and read
again as the next stage's documents, so a lost executor never reaches back past one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskdesk.llm.language import keep_identified
from riskdesk.llm.mixing import cycled_weights, mixed_documents
from riskdesk.llm.packing import pack_documents
from riskdesk.llm.simhash import one_of_each_group
from riskdesk.llm.templates import drop_recurring_lines
from riskdesk.llm.tokens import default_tokenizer
from riskdesk.session import new_work_dir
from riskdesk.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return keep_identified(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixed_documents(docs, cycled_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return pack_documents(docs, default_tokenizer(), keep_ids=True)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_common_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is kept as Parquet in the shared work folder."""
    folder, docs = new_work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""Jobs over a folder of tables: documents, labels, pages, embeddings and benchmark items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskdesk.llm import (exact_dedup, language, mixing, neighbours, packing, passages, ranking, simhash, templates, token_files, toxicity,
                          url_filter, vector_codes)
from riskdesk.llm.tokens import default_tokenizer
from riskdesk.session import new_work_dir
from riskdesk.sources.tables import read_table

URL_RULES = (url_filter.Rule("allow", "com"), url_filter.Rule("block", "example.com", "/en/"), url_filter.Rule("allow", "www.example.com", "/en/"),
             url_filter.Rule("block", "net", "/es/"), url_filter.Rule("block", "net", "/fr/"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from votes and the labels outside the held-out fold."""
    return toxicity.score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def texts_without_recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents, and both lengths in characters."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", F.char_length("text").cast("long").alias("chars_before"))
    return templates.drop_recurring_lines(docs).withColumn("chars_after", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document; sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.mix_sources(docs, mixing.cycled_weights(docs)).drop("source")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents' tokens, each document closed by id 2, and describes each document from the files."""
    docs = read_table(spark, base_dir, "documents")
    return token_files.round_trip(spark, docs, new_work_dir(spark, "tokens"), default_tokenizer(), end_id=2)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the documents with equal text stays, for every document."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1024."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), default_tokenizer())


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return passages.repeated_passages(read_table(spark, base_dir, "documents"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rules and by its host's labelled pages."""
    pages = read_table(spark, base_dir, "pages")
    labelled = url_filter.page_labels(pages, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return url_filter.judge_urls(pages, URL_RULES, labelled)


def coded_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """A code of four bytes for every vector, and what it loses."""
    return vector_codes.encode_vectors(read_table(spark, base_dir, "embeddings"))


def documents_of_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, as evidence of contamination."""
    return ranking.search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))

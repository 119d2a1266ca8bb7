"""Jobs turning ticket text into token ids and text vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskdesk.operators import features as ft
from riskdesk.operators import text as tx
from riskdesk.sources.tables import read_table, read_tickets


def tokenize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    texts = ft.combine_text(read_tickets(spark, base_dir))
    return tx.tokenize(texts, read_table(spark, base_dir, "wordpiece_vocab"))


def embed_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text vector per ticket row from its tokens (hashing encoder without supplied weights)."""
    return tx.embed(tokenize_text(spark, base_dir))

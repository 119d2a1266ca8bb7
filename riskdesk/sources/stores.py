"""Keyed Parquet stores for prepared splits and text vectors.

Writers refuse an existing path rather than replace it: each run writes into
folders of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk import schema as S


def write_splits(prepared: DataFrame, path: str, split_col: str = "split") -> None:
    """Features, label and text keyed by ticket_id, stored in one folder per split value."""
    prepared.write.mode("errorifexists").partitionBy(split_col).parquet(path)


def read_split(spark: SparkSession, path: str, split: str | None = None, split_col: str = "split") -> DataFrame:
    """The stored rows of one split (only its folder is listed and read), or all of them."""
    df = spark.read.parquet(path)
    return df if split is None else df.where(F.col(split_col) == split)


def write_embeddings(vectors: DataFrame, path: str, key: str = S.KEY) -> None:
    """(key, embedding array<float>) rows as Parquet; floats are stored bit for bit."""
    vectors.select(key, F.col("embedding").cast("array<float>").alias("embedding")) \
        .write.mode("errorifexists").parquet(path)


def read_embeddings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)

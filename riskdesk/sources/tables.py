"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table below base_dir; filters and projections push into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tickets")

"""The exploratory profile of the ticket table as one scheduled job.

Every section is an aggregation over the same Parquet table and is written
under the report folder as its own small table; the job returns one row per
section with its row count and location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskdesk.operators import profiling as pr

SECTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "column_profile": pr.column_profile,
    "value_counts": pr.value_counts,
    "distinct_counts": pr.distinct_counts,
    "describe_numeric": pr.describe_numeric,
    "histogram": pr.histogram,
    "box_stats": pr.box_stats,
    "skewness": pr.skewness,
    "duplicate_rows": pr.duplicate_rows,
    "label_balance": pr.label_balance,
    "rate_by_group": pr.rate_by_group,
    "correlation_matrix": pr.correlation_matrix,
    "target_correlation": pr.target_correlation,
    "word_count_stats": pr.word_count_stats,
}


def eda_report(spark: SparkSession, tickets: DataFrame, folder: str,
               sections: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Write each profile section below ``folder``; one (section, rows, path) row per section."""
    rows = []
    for name, build in (sections or SECTIONS).items():
        path = f"{folder}/{name}"
        build(tickets).write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "section string, rows bigint, path string")

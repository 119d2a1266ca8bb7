"""Rows chosen to learn from: how many of each group, and always the same ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskdesk.llm.common import chosen_by_hash, first_of_each


def test_rows_are_chosen_by_their_hashes(spark):
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 7 > 0, "common").alias("kind"))
    # A third of all rows are copies of one row.
    rows = rows.unionByName(spark.range(30_000).select(F.lit(5).cast("long").alias("doc_id"), F.lit("common").alias("kind")))
    some = chosen_by_hash(rows, F.col("kind"), 2000, "doc_id")
    assert some.where("pool = 'common'").count() < 3500
    chosen = first_of_each(some, 2000)
    assert {r["pool"]: r["count"] for r in chosen.groupBy("pool").count().collect()} == {"rare": 600, "common": 2000}
    wanted = rows.where("kind = 'common'").distinct().orderBy(F.xxhash64("doc_id")).limit(2000)
    assert {r[0] for r in chosen.where("pool = 'common'").select("doc_id").collect()} == {r[0] for r in wanted.select("doc_id").collect()}


def test_no_rows_to_choose_from(spark):
    none = spark.createDataFrame([(1, None)], "doc_id long, kind string")
    assert first_of_each(chosen_by_hash(none, F.col("kind"), 5, "doc_id"), 5).count() == 0

"""Round trips through CSV, the embedded database and the keyed stores, on made-up rows."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.session import new_work_dir
from riskdesk.sources import  stores


def tricky_tickets(spark):
    """Made-up tickets whose text needs quoting: commas, quotes, newlines, edge blanks, NA."""
    base = {c: None for c in S.TICKET_COLUMN_NAMES}
    rows = []
    for i, msg in enumerate(['He said "no", twice', "line one\nline two\r\nthree", "  padded  ", "NA", "null",
                             "None", "tab\there", "Ünïcödé 日本 😀", ""]):
        row = dict(base, ticket_id=f"T{i}", initial_message=msg, region="NA" if i % 2 else None,
                   resolution_time_hours=float(i) if i % 3 else None, reopened=i % 2, csat_score=i % 6)
        rows.append(tuple(row[c] for c in S.TICKET_COLUMN_NAMES))
    return spark.createDataFrame(rows + rows[:2], S.TICKET_SCHEMA)


def _normalised(df):
    return sorted(repr(tuple(None if v == "" else v for v in r)) for r in df.collect())


def test_split_store_reads_one_split(spark):
    df = spark.createDataFrame([(f"T{i}", "train" if i % 5 else "test", float(i)) for i in range(50)],
                               "ticket_id string, split string, x double")
    folder = new_work_dir(spark, "split-test")
    stores.write_splits(df, folder)
    test = stores.read_split(spark, folder, "test")
    plan = test._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(split" in plan and "(split" in plan
    assert sorted(r["ticket_id"] for r in test.collect()) == sorted(f"T{i}" for i in range(0, 50, 5))


def test_embedding_store_is_bit_exact(spark):
    vectors = spark.createDataFrame([(f"T{i}", [float(i) / 3.0, -1e-30, 3.4e38]) for i in range(5)],
                                    "ticket_id string, embedding array<float>")
    folder = new_work_dir(spark, "vec-test")
    stores.write_embeddings(vectors, folder)
    back = stores.read_embeddings(spark, folder)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, vectors.collect()))

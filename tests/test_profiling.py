"""Profiling edge cases on small made-up tables: empty input, constant columns, few rows, blank text."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.operators import profiling as pr


def tickets(spark, rows):
    full = [tuple(r.get(c) for c in S.TICKET_COLUMN_NAMES) for r in rows]
    return spark.createDataFrame(full, S.TICKET_SCHEMA)


def test_empty_table(spark):
    empty = tickets(spark, [])
    assert [r["null_pct"] for r in pr.column_profile(empty).collect()] == [None] * 20
    assert all(r["count"] == 0 and r["mean"] is None for r in pr.describe_numeric(empty).collect())
    bal = pr.label_balance(empty).first()
    assert (bal["rows"], bal["positive_rate"], bal["imbalance_ratio"]) == (0, None, None)
    assert pr.histogram(empty).count() == 0
    assert pr.duplicate_rows(empty).first()["row_count"] == 0


def test_constant_and_short_columns(spark):
    df = tickets(spark, [{"ticket_id": str(i), "reopened": 1, "csat_score": v, "resolution_time_hours": h}
                         for i, (v, h) in enumerate([(1, 1.0), (2, float("nan")), (3, 2.0), (10, None)])])
    hist = sorted((r for r in pr.histogram(df).collect() if r["column_name"] == "reopened"), key=lambda r: r["bin"])
    assert len(hist) == 40 and sum(r["count"] for r in hist) == 4
    assert math.isclose(hist[0]["lower"], 0.5) and math.isclose(hist[-1]["upper"], 1.5)
    skew = {r["column_name"]: r for r in pr.skewness(df).collect()}
    assert math.isclose(skew["csat_score"]["skew"], 1.7636, abs_tol=1e-4)
    assert skew["reopened"]["skew"] == 0.0 and skew["resolution_time_hours"]["skew"] is None
    corr = {(r["x"], r["y"]): r for r in pr.correlation_matrix(df).collect()}
    assert corr[("reopened", "reopened")]["correlation"] is None
    assert corr[("csat_score", "csat_score")]["correlation"] == 1.0


def test_word_counts_on_blank_text(spark):
    df = tickets(spark, [{"ticket_id": "1", "initial_message": " \t\n "}, {"ticket_id": "2", "initial_message": "a  b　c"},
                         {"ticket_id": "3"}])
    got = {r["column_name"]: r for r in pr.word_count_stats(df).collect()}
    assert (got["initial_message"]["texts"], got["initial_message"]["empty_texts"]) == (2, 1)
    assert got["initial_message"]["max_words"] == 3
    assert got["combined_text"]["min_words"] == 1


def test_value_counts_keep_top_ten_of_wide_columns(spark):
    rows = [{"ticket_id": f"T{i}", "customer_id": "HOT" if i % 3 == 0 else f"C{i}"} for i in range(600)]
    got = [r for r in pr.value_counts(tickets(spark, rows), ["customer_id"]).collect()]
    assert len(got) == 10 and min(got, key=lambda r: r["rank"])["value"] == "HOT"


def test_distinct_estimates_within_five_percent(spark, sf001):
    t = spark.read.parquet(f"{sf001}/tickets.parquet")
    exact = {r[0]: r[1] for r in pr.distinct_counts(t).collect()}
    estimate = {r[0]: r[1] for r in pr.approx_distinct_counts(t).collect()}
    assert set(exact) == set(estimate)
    for column, n in exact.items():
        assert abs(estimate[column] - n) <= 0.05 * n


def test_approximate_quartiles_within_rank_error(spark, sf001):
    t = spark.read.parquet(f"{sf001}/tickets.parquet")
    values = {c: sorted(r[0] for r in t.select(c).collect() if r[0] is not None and r[0] == r[0])
              for c in S.NUMERICAL_COLUMNS}
    for r in pr.approx_quartiles(t).collect():
        data = values[r["column_name"]]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in data
            below = sum(1 for v in data if v < q) / len(data)
            at_or_below = sum(1 for v in data if v <= q) / len(data)
            assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_quantiles_match_interpolated_order_statistics(spark, sf001):
    t = spark.read.parquet(f"{sf001}/tickets.parquet")
    values = pr._nan_free_values(t, S.NUMERICAL_COLUMNS)
    for row in pr.exact_quantiles(values, [0.25, 0.5, 0.75], S.NUMERICAL_COLUMNS).collect():
        column = [r[0] for r in values.where(F.col("column_name") == row[0]).select("value").collect()]
        assert row[1:] == pytest.approx(tuple(np.percentile(column, [25, 50, 75])), rel=1e-12, abs=1e-12)

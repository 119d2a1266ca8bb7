"""Distributed order index and running totals against plain Python on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskdesk.operators.ordering import with_first_rows, with_order_index, with_running_totals


def _rows(n=300, seed=7):
    rnd = random.Random(seed)
    # Groups with nulls, repeated order values and exact copies.
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1.0, 2.0, 2.0, 3.5, None]), rnd.randint(0, 5)) for _ in range(n)]
    return rows + rows[:20]


def test_order_index_positions_are_a_permutation_per_group(spark):
    df = spark.createDataFrame(_rows(), "g string, v double, w int").repartition(7)
    out = with_order_index(df, [F.col("v").asc_nulls_last(), F.col("w").asc()], "pos", ["g"], 5).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append(r)
    for group, rows in by_group.items():
        assert sorted(r["pos"] for r in rows) == list(range(len(rows)))
        ordered = sorted(rows, key=lambda r: r["pos"])
        keys = [(r["v"] is None, r["v"] or 0.0, r["w"]) for r in ordered]
        assert keys == sorted(keys)


def test_order_index_does_not_depend_on_partitioning(spark):
    rows = _rows()
    a = spark.createDataFrame(rows, "g string, v double, w int").repartition(3)
    b = spark.createDataFrame(list(reversed(rows)), "g string, v double, w int").repartition(11)
    key = [F.col("v").asc_nulls_last(), F.col("w").asc()]
    ra = sorted(repr(tuple(r)) for r in with_order_index(a, key, "pos", ["g"], 4).collect())
    rb = sorted(repr(tuple(r)) for r in with_order_index(b, key, "pos", ["g"], 9).collect())
    assert ra == rb


def test_running_totals_match_cumulative_sums(spark):
    rnd = random.Random(3)
    rows = [(g, float(v), rnd.randint(0, 9)) for g in ("x", "y", "z") for v in rnd.sample(range(1000), 150)]
    df = spark.createDataFrame(rows, "g string, v double, c int").repartition(6)
    out = with_running_totals(df, [F.col("v").asc()], ["c"], ["g"], index_col="i", bucket_rows=16,
                              num_partitions=5, lag_cols=["v"])
    out = out.collect()
    for g in ("x", "y", "z"):
        mine = sorted((r for r in out if r["g"] == g), key=lambda r: r["v"])
        expected = [r[2] for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[1])]
        total = 0
        for k, r in enumerate(mine):
            total += expected[k]
            assert r["cum_c"] == total
            assert r["i"] == k
            assert r["prev_v"] == (mine[k - 1]["v"] if k > 0 else None)


@pytest.mark.parametrize("copies", [1, 40])
def test_first_rows_fill_each_quota_in_order_even_among_copies(spark, copies):
    rows = _rows() + [("b", 2.0, 2)] * copies
    df = spark.createDataFrame(rows, "g string, v double, w int").repartition(7)
    key = lambda r: (r["v"] is None, r["v"] or 0.0)
    for quotas, group in (({"a": 0, "b": 70, None: 10_000}, "g"), ({None: 123}, None), ({None: 0}, None)):
        out = with_first_rows(df, [F.col("v")], quotas, "first", group).collect()
        assert sorted(map(repr, rows)) == sorted(repr(tuple(r)[:3]) for r in out)
        for g, quota in quotas.items():
            mine = [r for r in out if group is None or r["g"] == g]
            first, rest = [r for r in mine if r["first"]], [r for r in mine if not r["first"]]
            assert len(first) == min(quota, len(mine))
            assert not first or not rest or max(map(key, first)) <= min(map(key, rest))


def test_only_copies_are_numbered_on_the_edge(spark):
    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 50, "v int")
    out = with_first_rows(df, [F.col("v")], {None: 30}, "first").groupBy("v").agg(F.count_if("first").alias("n")).collect()
    assert {r["v"]: r["n"] for r in out} == {1: 30, 2: 0}

"""Tree scoring and Shapley values against brute force on a small made-up ensemble."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.operators import trees as tr

NODE_SCHEMA = ("model_name string, tree_id int, node_id int, feature int, threshold double, left int, right int, "
               "missing_left boolean, value double, cover double, gain double")
FEATURES = ["f0", "f1", "f2"]


def small_model(spark):
    """Two depth-2 trees over three features (made up for the test), one repeated feature on a path."""
    rows = [
        ("m", 0, 0, 0, 0.5, 1, 2, True, None, 100.0, 5.0),
        ("m", 0, 1, 1, 2.0, 3, 4, False, None, 60.0, 2.0),
        ("m", 0, 2, 0, 3.0, 5, 6, True, None, 40.0, 1.0),
        ("m", 0, 3, -1, None, None, None, None, 0.4, 20.0, None),
        ("m", 0, 4, -1, None, None, None, None, -0.3, 40.0, None),
        ("m", 0, 5, -1, None, None, None, None, 0.9, 30.0, None),
        ("m", 0, 6, -1, None, None, None, None, -1.2, 10.0, None),
        ("m", 1, 0, 2, 10.0, 1, 2, False, None, 100.0, 3.0),
        ("m", 1, 1, -1, None, None, None, None, 0.25, 70.0, None),
        ("m", 1, 2, 1, 1.0, 3, 4, True, None, 30.0, 1.5),
        ("m", 1, 3, -1, None, None, None, None, -0.5, 12.0, None),
        ("m", 1, 4, -1, None, None, None, None, 0.75, 18.0, None),
    ]
    return spark.createDataFrame(rows, NODE_SCHEMA)


def node_rows(nodes):
    """The nodes of each tree by number, for walking them one by one."""
    found = {}
    for r in nodes.collect():
        found.setdefault(r["tree_id"], {})[r["node_id"]] = r
    return found.values()


def goes_left(node, x):
    v = x[node["feature"]]
    return node["missing_left"] if v is None or math.isnan(v) else v <= node["threshold"]


def leaf_value(tree, x):
    node = tree[0]
    while node["feature"] >= 0:
        node = tree[node["left"] if goes_left(node, x) else node["right"]]
    return node["value"]


def expectation(tree, x, subset, nid=0):
    node = tree[nid]
    if node["feature"] < 0:
        return node["value"]
    left, right = node["left"], node["right"]
    if node["feature"] in subset:
        return expectation(tree, x, subset, left if goes_left(node, x) else right)
    return sum(tree[c]["cover"] / node["cover"] * expectation(tree, x, subset, c) for c in (left, right))


def brute_shap(trees, x, m):
    def v(s):
        return sum(expectation(tree, x, set(s)) for tree in trees)

    phi = []
    for i in range(m):
        others = [p for p in range(m) if p != i]
        total = 0.0
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                total += w * (v(s + (i,)) - v(s))
        phi.append(total)
    return v(()), phi


def feature_rows(spark):
    rnd = random.Random(4)
    rows = [(str(i), *(rnd.choice([None, float("nan"), rnd.uniform(-1, 12)]) for _ in range(3))) for i in range(40)]
    rows += [("edge", 0.5, 2.0, 10.0)]
    return spark.createDataFrame(rows, "ticket_id string, f0 double, f1 double, f2 double")


def test_scores_match_manual_traversal(spark):
    nodes, feats = small_model(spark), feature_rows(spark)
    trees = node_rows(nodes)
    got = tr.score(feats, nodes, "m", FEATURES).collect()
    data = {r["ticket_id"]: [r["f0"], r["f1"], r["f2"]] for r in feats.collect()}
    for r in got:
        margin = sum(leaf_value(tree, data[r["ticket_id"]]) for tree in trees)
        assert math.isclose(r["margin"], margin, abs_tol=1e-12)
        assert math.isclose(r["probability"], 1 / (1 + math.exp(-margin)), rel_tol=1e-12)


def test_deep_tree_is_walked_to_its_end(spark):
    rows = []
    for i in range(70):
        rows += [("m", 0, 2 * i, 0, float(i), 2 * i + 1, 2 * i + 2, False, None, 100.0 - i, 1.0),
                 ("m", 0, 2 * i + 1, -1, None, None, None, None, float(i), 1.0, None)]
    rows.append(("m", 0, 140, -1, None, None, None, None, 7.0, 30.0, None))
    feats = spark.createDataFrame([("end", 99.0), ("missing", None), ("first", -1.0), ("late", 65.5)], "ticket_id string, f0 double")
    nodes = spark.createDataFrame(rows, NODE_SCHEMA)
    got = {r["ticket_id"]: r["margin"] for r in tr.score(feats, nodes, "m", ["f0"]).collect()}
    assert got == {"end": 7.0, "missing": 7.0, "first": 0.0, "late": 66.0}
    for r in tr.shap_values(feats, nodes, "m", ["f0"]).collect():
        assert math.isclose(r["base_value"] + sum(r["contributions"]), got[r["ticket_id"]], abs_tol=1e-9)


def test_split_without_one_child_sends_all_rows_to_the_other(spark):
    rows = [("m", 0, 0, 0, 1.0, 1, None, False, None, 5.0, 1.0), ("m", 0, 1, -1, None, None, None, None, 1.5, 5.0, None)]
    feats = spark.createDataFrame([(str(i), v) for i, v in enumerate([0.0, 1.0, 2.0, None, float("nan")])], "ticket_id string, f0 double")
    got = [r["margin"] for r in tr.score(feats, spark.createDataFrame(rows, NODE_SCHEMA), "m", ["f0"]).collect()]
    assert got == [1.5] * 5


def test_model_size_does_not_reach_the_plan(spark):
    """A full tree of 2,047 nodes, whose leaves are numbered from left to right."""
    rows = []

    def grow(node, low, high):
        if high - low == 1:
            rows.append(("m", 0, node, -1, None, None, None, None, float(low), 1.0, None))
            return
        middle = (low + high) // 2
        rows.append(("m", 0, node, 0, middle - 0.5, 2 * node + 1, 2 * node + 2, True, None, float(high - low), 1.0))
        grow(2 * node + 1, low, middle)
        grow(2 * node + 2, middle, high)

    grow(0, 0, 1024)
    feats = spark.range(1024).select(F.col("id").cast("string").alias("ticket_id"), F.col("id").alias("f0"))
    scored = tr.score(feats, spark.createDataFrame(rows, NODE_SCHEMA), "m", ["f0"])
    assert len(scored._jdf.queryExecution().executedPlan().toString()) < 5000
    assert scored.where("margin = cast(ticket_id as double)").count() == 1024


def test_node_reached_twice_is_refused(spark):
    rows = [("m", 0, 0, 0, 1.0, 1, 0, False, None, 5.0, 1.0), ("m", 0, 1, -1, None, None, None, None, 1.5, 5.0, None)]
    with pytest.raises(ValueError, match="not a tree"):
        tr.load_trees(spark.createDataFrame(rows, NODE_SCHEMA))


def test_loss_after_every_tree_of_every_model(spark):
    nodes = small_model(spark)
    nodes = nodes.unionByName(nodes.where("tree_id = 1").withColumns({"model_name": F.lit("single"), "tree_id": F.lit(0)}))
    feats = feature_rows(spark).select("ticket_id", (F.length("ticket_id") % 2).alias("escalated"),
                                       *[F.col(FEATURES[i % 3]).alias(n) for i, n in enumerate(S.FEATURE_NAMES)])
    got = {(r["model_name"], r["rounds"]): r["log_loss"] for r in tr.holdout_loss(feats, nodes).collect()}
    want = {}
    for model, trees in (("m", 2), ("single", 1)):
        for t in range(1, trees + 1):
            part = nodes.where((F.col("model_name") == model) & (F.col("tree_id") < t))
            losses = [math.log1p(math.exp(-r["margin"] if r["escalated"] else r["margin"]))
                      for r in tr.score(feats, part, model, keep=["escalated"]).collect()]
            want[model, t] = sum(losses) / len(losses)
    assert got == pytest.approx(want)


def test_shap_matches_brute_force_and_adds_up(spark):
    nodes, feats = small_model(spark), feature_rows(spark)
    trees = node_rows(nodes)
    shap = {r["ticket_id"]: r for r in tr.shap_values(feats, nodes, "m", FEATURES).collect()}
    margins = {r["ticket_id"]: r["margin"] for r in tr.score(feats, nodes, "m", FEATURES).collect()}
    for r in feats.collect():
        x = [r["f0"], r["f1"], r["f2"]]
        base, phi = brute_shap(trees, x, 3)
        got = shap[r["ticket_id"]]
        assert math.isclose(got["base_value"], base, abs_tol=1e-12)
        for a, b in zip(got["contributions"], phi):
            assert math.isclose(a, b, abs_tol=1e-12)
        assert math.isclose(got["base_value"] + sum(got["contributions"]), margins[r["ticket_id"]], abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_shap_adds_up_on_saved_models(spark, request, folder):
    base = request.getfixturevalue(folder)
    from riskdesk.operators.features import serving_features
    feats = serving_features(spark.read.parquet(f"{base}/tickets.parquet"))
    nodes = spark.read.parquet(f"{base}/risk_trees.parquet")
    names = [c for c in feats.columns if c != "ticket_id"]
    for model in ("boost_balanced", "decision_tree"):
        scored = tr.score(feats, nodes, model, keep=["ticket_id", *names])
        shap = tr.shap_values(scored, nodes, model, keep=["ticket_id", "margin"]).withColumn(
            "total", F.col("base_value") + F.aggregate("contributions", F.lit(0.0), lambda a, c: a + c))
        assert shap.where(F.abs(F.col("total") - F.col("margin")) > 1e-9).count() == 0


def test_incomplete_nodes_follow_the_rules(spark):
    rows = [
        ("m", 0, 0, 0, None, 1, 2, True, None, 10.0, None),      # no threshold: missing branch (left)
        ("m", 0, 1, 1, 1.0, None, 3, None, None, 6.0, None),     # one child: always node 3
        ("m", 0, 2, -1, None, None, None, None, 5.0, 4.0, None),
        ("m", 0, 3, -1, None, None, None, None, None, 6.0, None),  # leaf without value adds 0
    ]
    nodes = spark.createDataFrame(rows, NODE_SCHEMA)
    feats = spark.createDataFrame([("a", 3.0, 0.0), ("b", None, 9.0)], "ticket_id string, f0 double, f1 double")
    got = {r["ticket_id"]: r["margin"] for r in tr.score(feats, nodes, "m", ["f0", "f1"]).collect()}
    assert got == {"a": 0.0, "b": 0.0}


def test_feature_importance_sums_to_one(spark, sf0001):
    fi = tr.feature_importance(spark.read.parquet(f"{sf0001}/risk_trees.parquet"))
    for r in fi.groupBy("model_name").agg(F.sum("importance").alias("s")).collect():
        assert math.isclose(r["s"], 1.0, rel_tol=1e-9)

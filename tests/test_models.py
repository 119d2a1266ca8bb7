"""MLlib training on small made-up data: held-out quality, weights, and the fused join."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.plans import training as tr


def synthetic(spark, n=600, seed=5):
    """Made-up feature rows whose label depends on two features, with 15% positives."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rnd.random() for _ in S.FEATURE_NAMES]
        y = 1 if x[3] + x[6] + rnd.gauss(0, 0.2) > 1.45 else 0
        rows.append((f"T{i}", "test" if i % 5 == 0 else "train", y, *x))
    cols = ", ".join(f"{c} double" for c in S.FEATURE_NAMES)
    return spark.createDataFrame(rows, f"ticket_id string, split string, escalated int, {cols}")


def test_fuse_matches_by_key(spark):
    feats = spark.createDataFrame([("b", *[1.0] * 12), ("a", *[2.0] * 12), ("a", *[3.0] * 12), ("c", *[4.0] * 12)],
                                  "ticket_id string, " + ", ".join(f"{c} double" for c in S.FEATURE_NAMES))
    vectors = spark.createDataFrame([("a", [0.5, 0.25]), ("b", [1.5, 1.25])], "ticket_id string, embedding array<float>")
    fused = {tuple(r["fused"]) for r in tr.fuse(feats.repartition(3), vectors.repartition(2)).collect()}
    assert fused == {tuple([1.0] * 12 + [1.5, 1.25]), tuple([2.0] * 12 + [0.5, 0.25]),
                     tuple([3.0] * 12 + [0.5, 0.25])}

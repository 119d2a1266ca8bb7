"""Scoring must work where executors don't have this package installed."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from riskdesk.jobs import models
from riskdesk.session import build_session

def importable(_):
    try:
        import riskdesk
        yield True
    except ImportError:
        yield False

spark = build_session("local[2]", shuffle_partitions=2)
assert spark.sparkContext.parallelize([1], 1).mapPartitions(importable).collect() == [False]
assert models.risk_score(spark, sys.argv[2]).count() and models.shap_values(spark, sys.argv[2]).count()
"""


def test_scoring_without_the_package_on_executors(sf0001, tmp_path):
    plain = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" and not k.startswith(("PYSPARK_GATEWAY", "SPARK_"))}
    root = str(Path(__file__).resolve().parent.parent)
    subprocess.run([sys.executable, "-c", SCRIPT, root, sf0001], cwd=tmp_path, env=plain, check=True, timeout=300)

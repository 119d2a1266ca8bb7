"""Jobs over the training run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskdesk.operators import runs
from riskdesk.sources.tables import read_table


def load_latest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.latest_finished_run(read_table(spark, base_dir, "training_runs"))


def select_best_model(spark: SparkSession, base_dir: str, gate: float = 0.80) -> DataFrame:
    """Best model of the newest finished run; fails when its recall is below the gate."""
    best = runs.select_best_model(load_latest_run(spark, base_dir), gate)
    return runs.enforce_gate(best)


# DuckDB SQL stating what the jobs above return (tests compare the jobs with it).
LOAD_LATEST_RUN_SQL = """
WITH f AS (SELECT * FROM training_runs WHERE finished_at IS NOT NULL),
latest AS (SELECT arg_max(run_id, started_at) AS run_id FROM f)
SELECT DISTINCT run_id, started_at, finished_at, model_name, accuracy, f1, precision, recall, roc_auc
FROM f WHERE run_id = (SELECT run_id FROM latest)
"""

SELECT_BEST_MODEL_SQL = f"""
WITH r AS ({LOAD_LATEST_RUN_SQL})
SELECT run_id, model_name, recall, roc_auc, recall >= 0.8 AS passed
FROM r WHERE recall IS NOT NULL
ORDER BY recall DESC, roc_auc DESC NULLS LAST, model_name LIMIT 1
"""

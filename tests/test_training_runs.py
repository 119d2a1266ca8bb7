"""Training runs: what the stages save, gates that fail after saving, and scoring from a run's own state."""

from __future__ import annotations

import glob
import math
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.jobs import drift, features, models
from riskdesk.plans import training
from riskdesk.plans.runs import start_run
from riskdesk.session import checkpoint_root, local_path
from riskdesk.sources.tables import read_tickets


@pytest.fixture(scope="module")
def prepared_run(spark, sf0001, tmp_path_factory):
    run = start_run(spark, str(tmp_path_factory.mktemp("runs")))
    return run, training.prepare(read_tickets(spark, sf0001), run=run)


def test_prepared_set_keeps_shares_and_scales_by_train_rows(prepared_run, spark, sf0001):
    _, prepared = prepared_run
    rows = prepared.table.groupBy("split").agg(F.count("*").alias("n"), F.avg(S.LABEL).alias("rate"))
    sides = {r["split"]: r for r in rows.collect()}
    total = read_tickets(spark, sf0001).count()
    assert sides["train"]["n"] + sides["test"]["n"] == total
    assert abs(sides["test"]["n"] - S.TEST_SHARE * total) <= 2
    assert math.isclose(sides["train"]["rate"], sides["test"]["rate"], abs_tol=2 / sides["test"]["n"])
    for name in S.SCALED_FEATURES:
        mean = prepared.split("train").agg(F.avg(name)).first()[0]
        assert math.isclose(mean, 0.0, abs_tol=1e-9)


def test_validation_saves_its_verdict_and_stops_on_missing_columns(spark, sf0001, tmp_path):
    tickets = read_tickets(spark, sf0001)
    good, bad = (start_run(spark, str(tmp_path / name)) for name in ("good", "bad"))
    assert training.validate(tickets, good).first()["status"] == "PASS"
    with pytest.raises(training.ValidationFailed, match="priority"):
        training.validate(tickets.drop("priority"), bad)
    assert [spark.read.json(run.path("validation", "status")).first()["status"] for run in (good, bad)] == ["PASS", "FAIL"]


def test_jobs_save_their_results_with_a_run(spark, sf0001):
    for job, folder in ((drift.drift_report, "validation/drift_report"), (features.label_encode_fit, "transformation/dictionaries"),
                        (models.predict_batch, "scored")):
        saved = job(spark, sf0001)
        assert saved.count() > 0
        assert all("/runs/" in f and f"/{folder}/" in f for f in saved.inputFiles())
    scalers = f"{local_path(checkpoint_root(spark))}/runs/*/transformation/scaler"
    before = set(glob.glob(scalers))
    features.standard_scale(spark, sf0001)
    new, = set(glob.glob(scalers)) - before
    assert {r["feature"] for r in spark.read.parquet(new).collect()} == set(S.SCALED_FEATURES)

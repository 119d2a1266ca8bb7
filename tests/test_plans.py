"""Physical plan checks: scoring stays narrow, scans read only what they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskdesk.jobs import models, profiling
from riskdesk.plans import training
from riskdesk.sources.tables import read_tickets


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_shuffle_and_no_row_udf(spark, sf001):
    plan = physical(models.risk_score(spark, sf001))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInArrow" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(profiling.escalation_rate_by_priority(spark, sf001))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "priority" in read_schema and "initial_message" not in read_schema and "customer_id" not in read_schema
    assert "PushedFilters: [IsNotNull(priority)]" in plan


def test_filters_reach_the_scan(spark, sf001):
    df = read_tickets(spark, sf001).where(F.col("status") == "open").select("ticket_id")
    plan = physical(df)
    assert "EqualTo(status,open)" in plan


def test_preparing_a_training_set_does_not_move_ticket_text(spark, sf001):
    plan = physical(training.prepare(read_tickets(spark, sf001)).table)
    assert "combined_text" in plan and "Exchange" not in plan

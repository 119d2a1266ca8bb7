"""Monthly monitoring of the scoring requests against the tickets the models were trained on."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.operators import drift as dr
from riskdesk.operators import features as ft
from riskdesk.operators import trees as tr
from riskdesk.plans.runs import Run
from riskdesk.sources.requests import distinct_requests, parse_requests, with_defaults

LOG = logging.getLogger(__name__)


def drift_by_month(tickets: DataFrame, accepted: DataFrame, months: DataFrame) -> DataFrame:
    """Drift report of each month's accepted requests against all tickets.

    Every month is compared with the same baseline, so the value counts of the tickets (one row per distinct value,
    not per ticket) are repeated for each of the calendar months there are.
    """
    columns = S.NUMERICAL_COLUMNS
    calendar = F.array(*[F.lit(r["month"]) for r in months.select("month").collect()]).cast("array<date>")
    baseline = dr.drift_counts(tickets.withColumn("side", F.lit("baseline")), columns)
    repeated = baseline.select("column_name", "value", "b", F.explode(calendar).alias("group")).select(
        F.struct("group", F.col("column_name").alias("column")).alias("column_name"), "value", "b", F.lit(0).alias("c"))
    current = dr.drift_counts(accepted.withColumn("side", F.lit("current")), columns, group=F.col("month"))
    counts = repeated.unionByName(current).groupBy("column_name", "value").agg(F.sum("b").alias("b"), F.sum("c").alias("c"))
    groups = months.select(F.col("month").alias("group"), F.lit(tickets.count()).alias("baseline_rows"))
    return dr.grouped_report(counts.cache(), groups, columns).withColumnRenamed("group", "month")


def monitor(tickets: DataFrame, requests: DataFrame, nodes: DataFrame, model: str, run: Run) -> DataFrame:
    """Per month of arrival: requests, rejects, share flagged by the model, and which values drifted from the tickets.

    The parsed requests and the drift report are kept in the run's folder. Drift is logged as a warning and stops nothing.
    """
    month = F.to_date(F.date_trunc("month", "received_at"))
    parsed = run.save(parse_requests(distinct_requests(requests).withColumn("month", month),
                                     keep=["request_id", "month"], defaults={}), "monitoring", "requests")
    volume = parsed.groupBy("month").agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("accepted")).alias("rejected"))
    accepted = parsed.where("accepted")
    scored = tr.score(ft.serving_features(with_defaults(accepted), ["month"], "request_id"), nodes, model, keep=["month"])
    flagged = scored.groupBy("month").agg(
        F.avg((F.col("probability") > S.ESCALATION_CUT).cast("double")).alias("flagged_share"))
    report = run.save(drift_by_month(tickets, accepted, volume), "monitoring", "drift_report")
    position = F.array_position(F.array(*map(F.lit, S.NUMERICAL_COLUMNS)), F.col("column_name"))
    drifted = F.array_sort(F.collect_list(F.when(F.col("drifted"), F.struct(position.alias("position"), "column_name"))))
    verdicts = report.groupBy("month").agg(drifted["column_name"].alias("drifted_columns"),
                                           F.any_value("dataset_drift").alias("dataset_drift"))
    result = run.save(volume.join(flagged, "month", "left").join(verdicts, "month").select(
        "month", "requests", "rejected", "flagged_share", "drifted_columns", "dataset_drift"), "monitoring", "months")
    for row in result.where("dataset_drift").orderBy("month").collect():
        LOG.warning("requests of %s drifted from the tickets in %s", row["month"], ", ".join(row["drifted_columns"]))
    return result

"""Jobs for the label, cleaning, encoding, split and scaling steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.jobs import sql_fragments as Q
from riskdesk.operators import features as ft
from riskdesk.plans.runs import start_run
from riskdesk.sources.tables import read_tickets


def proxy_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.proxy_label(read_tickets(spark, base_dir))


def fill_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.fill_missing(read_tickets(spark, base_dir))


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.calendar_features(read_tickets(spark, base_dir))


def combine_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.combine_text(read_tickets(spark, base_dir))


def drop_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.drop_leakage(read_tickets(spark, base_dir))


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.ordinal_encode(read_tickets(spark, base_dir))


def indicator_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.indicator_flags(read_tickets(spark, base_dir))


def serving_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.serving_features(read_tickets(spark, base_dir))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.class_weights(ft.proxy_label(read_tickets(spark, base_dir)))


def _dictionary_input(df: DataFrame) -> DataFrame:
    return ft.with_calendar(df.select(S.KEY, "created_at", *ft.DICTIONARY_COLUMNS[:-1]))


def label_encode_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code dictionaries over all ticket rows, saved with a new run."""
    return start_run(spark).save(ft.label_encode_fit(_dictionary_input(read_tickets(spark, base_dir))),
                                 "transformation", "dictionaries")


def label_encode_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionaries fitted on the baseline part of the creation order, applied to the current part."""
    tickets = _dictionary_input(read_tickets(spark, base_dir))
    sided = ft.ordered_sides(tickets).cache()
    dictionary = ft.label_encode_fit(sided.where(F.col("side") == "baseline"))
    current = sided.where(F.col("side") == "current")
    return ft.label_encode_apply(current, dictionary).select(S.KEY, *ft.DICTIONARY_COLUMNS)


def ordered_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.ordered_split(read_tickets(spark, base_dir))


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.stratified_split(read_tickets(spark, base_dir))


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving features scaled with figures from the baseline (train) part of the creation order.

    The figures are saved with a new run.
    """
    tickets = read_tickets(spark, base_dir)
    sided = ft.ordered_sides(ft.serving_features(tickets, keep=["created_at"])).withColumn(
        "split", F.when(F.col("side") == "baseline", F.lit("train")).otherwise(F.lit("test"))).cache()
    figures = start_run(spark).save(ft.fit_scaler(sided.where(F.col("split") == "train")), "transformation", "scaler")
    return ft.apply_scaler(sided, figures).select(S.KEY, "split", *S.FEATURE_NAMES)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return (tests compare the jobs with it).
# ---------------------------------------------------------------------------


PROXY_LABEL_SQL = f"SELECT ticket_id, {Q.LABEL} AS escalated FROM tickets"

FILL_MISSING_SQL = f"""
SELECT ticket_id, coalesce(resolution_summary, 'unresolved') AS resolution_summary,
       CAST({Q.HOURS_MISSING} AS INTEGER) AS is_unresolved,
       CASE WHEN {Q.HOURS_MISSING} THEN -1.0 ELSE resolution_time_hours END AS resolution_time_hours
FROM tickets
"""

CALENDAR_FEATURES_SQL = f"""
WITH p AS (SELECT ticket_id, {Q.CREATED_TS} AS ts FROM tickets)
SELECT ticket_id, ts AS created_ts, CAST(ts AS DATE) AS created_date, CAST(year(ts) AS INTEGER) AS created_year,
       CAST(month(ts) AS INTEGER) AS created_month, monthname(ts) AS month_name,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday_num
FROM p
"""

COMBINE_TEXT_SQL = f"SELECT ticket_id, {Q.COMBINED_TEXT} AS combined_text FROM tickets"

ORDINAL_ENCODE_SQL = f"SELECT ticket_id, {Q.PRIORITY_CODE} AS priority_code FROM tickets"

INDICATOR_FLAGS_SQL = """
SELECT ticket_id,
       CASE WHEN customer_sentiment IN ('positive', 'very_positive') THEN 1 ELSE 0 END AS positive_sentiment,
       CASE WHEN customer_sentiment IN ('negative', 'very_negative') THEN 1 ELSE 0 END AS negative_sentiment,
       CASE WHEN status = 'closed_no_action' THEN 1 ELSE 0 END AS closed_no_action,
       CASE WHEN status = 'resolved' THEN 1 ELSE 0 END AS resolved,
       CASE WHEN status IN ('open', 'on_hold') THEN 1 ELSE 0 END AS open_or_hold
FROM tickets
"""

SERVING_FEATURES_SQL = f"""
WITH p AS (SELECT *, {Q.CREATED_TS} AS ts FROM tickets)
SELECT ticket_id,
       CAST({Q.serving_code('customer_segment', S.SERVING_CATEGORIES['customer_segment'])} AS DOUBLE) AS customer_segment,
       CAST({Q.serving_code('product_area', S.SERVING_CATEGORIES['product_area'])} AS DOUBLE) AS product_area,
       CAST({Q.serving_code('issue_type', S.SERVING_CATEGORIES['issue_type'])} AS DOUBLE) AS issue_type,
       CAST({Q.PRIORITY_CODE} AS DOUBLE) AS priority,
       CAST({Q.serving_code('sla_plan', S.SERVING_CATEGORIES['sla_plan'])} AS DOUBLE) AS sla_plan,
       CASE WHEN {Q.HOURS_MISSING} THEN -1.0 ELSE resolution_time_hours END AS resolution_time_hours,
       CAST(coalesce(reopened, 0) AS DOUBLE) AS reopened,
       CAST(coalesce(has_attachment, 0) AS DOUBLE) AS has_attachment,
       CAST(CAST({Q.HOURS_MISSING} AS INTEGER) AS DOUBLE) AS is_unresolved,
       CAST(year(ts) AS DOUBLE) AS created_year, CAST(month(ts) AS DOUBLE) AS created_month,
       CAST(isodow(ts) - 1 AS DOUBLE) AS weekday_num
FROM p
"""

DROP_LEAKAGE_SQL = f"""
WITH p AS (SELECT *, {Q.CREATED_TS} AS ts FROM tickets)
SELECT ticket_id, customer_segment, product_area, issue_type, priority, sla_plan,
       CASE WHEN {Q.HOURS_MISSING} THEN -1.0 ELSE resolution_time_hours END AS resolution_time_hours,
       reopened, has_attachment, CAST({Q.HOURS_MISSING} AS INTEGER) AS is_unresolved,
       CAST(year(ts) AS INTEGER) AS created_year, CAST(month(ts) AS INTEGER) AS created_month,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday_num, {Q.LABEL} AS escalated
FROM p
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT {Q.LABEL} AS label, COUNT(*) AS count FROM tickets GROUP BY 1),
     t AS (SELECT SUM(count) AS n, SUM(CASE WHEN label = 1 THEN count ELSE 0 END) AS pos,
                  SUM(CASE WHEN label = 0 THEN count ELSE 0 END) AS neg FROM c)
SELECT c.label, CAST(c.count AS BIGINT) AS count, CAST(t.n AS DOUBLE) / (2.0 * c.count) AS weight,
       CASE WHEN t.pos > 0 THEN CAST(t.neg AS DOUBLE) / t.pos END AS pos_weight
FROM c, t
"""

LABEL_ENCODE_FIT_SQL = f"""
WITH v AS (
    SELECT 'customer_segment' AS column_name, customer_segment AS value, NULL::DOUBLE AS num FROM tickets
    UNION ALL SELECT 'product_area', product_area, NULL FROM tickets
    UNION ALL SELECT 'issue_type', issue_type, NULL FROM tickets
    UNION ALL SELECT 'sla_plan', sla_plan, NULL FROM tickets
    UNION ALL SELECT 'created_month', CAST(month({Q.CREATED_TS}) AS VARCHAR), month({Q.CREATED_TS}) FROM tickets),
d AS (SELECT DISTINCT column_name, value, num FROM v)
SELECT column_name, value,
       CAST(CASE WHEN value IS NOT NULL
                 THEN row_number() OVER (PARTITION BY column_name, value IS NULL ORDER BY num, value) - 1
                 ELSE COUNT(value) OVER (PARTITION BY column_name) END AS INTEGER) AS code
FROM d
"""

ORDERED_SPLIT_SQL = f"""
SELECT ticket_id,
       CASE WHEN row_number() OVER (ORDER BY {Q.CREATED_TS} NULLS LAST, ticket_id) <= floor(0.8 * COUNT(*) OVER ())
            THEN 'baseline' ELSE 'current' END AS side
FROM tickets
"""

_SIDED_SQL = f"""
WITH o AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY {Q.CREATED_TS} NULLS LAST, ticket_id)
                        <= floor(0.8 * COUNT(*) OVER ()) THEN 'baseline' ELSE 'current' END AS side
    FROM tickets)"""

LABEL_ENCODE_APPLY_SQL = _SIDED_SQL + f""",
b AS (SELECT *, month({Q.CREATED_TS}) AS m FROM o WHERE side = 'baseline'),
v AS (
    SELECT 'customer_segment' AS column_name, customer_segment AS value, NULL::DOUBLE AS num FROM b
    UNION ALL SELECT 'product_area', product_area, NULL FROM b
    UNION ALL SELECT 'issue_type', issue_type, NULL FROM b
    UNION ALL SELECT 'sla_plan', sla_plan, NULL FROM b
    UNION ALL SELECT 'created_month', CAST(m AS VARCHAR), m FROM b),
d AS (SELECT DISTINCT column_name, value, num FROM v),
codes AS (
    SELECT column_name, value,
           CASE WHEN value IS NOT NULL
                THEN row_number() OVER (PARTITION BY column_name, value IS NULL ORDER BY num, value) - 1
                ELSE COUNT(value) OVER (PARTITION BY column_name) END AS code
    FROM d),
c AS (SELECT *, CAST(month({Q.CREATED_TS}) AS VARCHAR) AS m FROM o WHERE side = 'current')
SELECT c.ticket_id,
       CAST(coalesce((SELECT code FROM codes WHERE column_name = 'customer_segment' AND value IS NOT DISTINCT FROM c.customer_segment), 0) AS INTEGER) AS customer_segment,
       CAST(coalesce((SELECT code FROM codes WHERE column_name = 'product_area' AND value IS NOT DISTINCT FROM c.product_area), 0) AS INTEGER) AS product_area,
       CAST(coalesce((SELECT code FROM codes WHERE column_name = 'issue_type' AND value IS NOT DISTINCT FROM c.issue_type), 0) AS INTEGER) AS issue_type,
       CAST(coalesce((SELECT code FROM codes WHERE column_name = 'sla_plan' AND value IS NOT DISTINCT FROM c.sla_plan), 0) AS INTEGER) AS sla_plan,
       CAST(coalesce((SELECT code FROM codes WHERE column_name = 'created_month' AND value IS NOT DISTINCT FROM c.m), 0) AS INTEGER) AS created_month
FROM c
"""

_SCALED = [f for f in S.FEATURE_NAMES if f not in S.UNSCALED_FEATURES]
STANDARD_SCALE_SQL = _SIDED_SQL.replace("FROM tickets)", f"FROM ({SERVING_FEATURES_SQL.replace('SELECT ticket_id,', 'SELECT ticket_id, created_at,', 1)}) s)", 1) + """,
fig AS (SELECT """ + ", ".join(
    f"AVG({f}) FILTER (WHERE side = 'baseline') AS m_{f}, "
    f"coalesce(NULLIF(STDDEV_POP({f}) FILTER (WHERE side = 'baseline'), 0), 1) AS s_{f}" for f in _SCALED) + """ FROM o)
SELECT ticket_id, CASE WHEN side = 'baseline' THEN 'train' ELSE 'test' END AS split, """ + ", ".join(
    f"({f} - m_{f}) / s_{f} AS {f}" if f in _SCALED else f for f in S.FEATURE_NAMES) + """
FROM o, fig
"""

"""Jobs over the saved tree-ensemble models: scores, levels, explanations and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskdesk import schema as S
from riskdesk.jobs import features
from riskdesk.jobs import sql_fragments as Q
from riskdesk.functions import labels
from riskdesk.operators import evaluation as ev
from riskdesk.operators import features as ft
from riskdesk.operators import outcomes as oc
from riskdesk.operators import reasons as rs
from riskdesk.operators import trees as tr
from riskdesk.plans.runs import start_run
from riskdesk.sources.tables import read_table, read_tickets

DEFAULT_MODEL = "boost_balanced"


def _features(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    return ft.serving_features(read_tickets(spark, base_dir), keep=keep)


def _nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "risk_trees")


def scored_tickets(spark: SparkSession, base_dir: str, models: list[str] | None = None) -> DataFrame:
    """(ticket_id, escalated, model_name, margin, probability) for every model and ticket row."""
    tickets = read_tickets(spark, base_dir)
    feats = ft.serving_features(tickets.withColumn(S.LABEL, labels.escalated()), keep=[S.LABEL])
    return tr.score_all(feats, _nodes(spark, base_dir), models, keep=[S.KEY, S.LABEL])


def risk_score(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return tr.score(_features(spark, base_dir), _nodes(spark, base_dir), model)


def risk_level(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return rs.risk_levels(risk_score(spark, base_dir, model))


def shap_values(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return tr.shap_values(_features(spark, base_dir), _nodes(spark, base_dir), model)


def top_reasons(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return rs.top_reasons(shap_values(spark, base_dir, model))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.confusion_matrix(scored_tickets(spark, base_dir))


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.binary_metrics(confusion_matrix(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_auc(scored_tickets(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_curve(scored_tickets(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.classification_report(confusion_matrix(spark, base_dir))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.feature_importance(_nodes(spark, base_dir))


def holdout_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    tickets = read_tickets(spark, base_dir)
    feats = ft.serving_features(tickets.withColumn(S.LABEL, labels.escalated()), keep=[S.LABEL])
    return tr.holdout_loss(feats, _nodes(spark, base_dir))


def compare_saved_models(spark: SparkSession, base_dir: str, gate: float = 0.80) -> DataFrame:
    counts = ev.score_counts(scored_tickets(spark, base_dir))
    return ev.leaderboard(ev.binary_metrics(ev.confusion_from_counts(counts)), ev.auc_from_counts(counts), gate)


def predict_batch(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Score, band, flag, reasons and model name for every ticket row with one saved model.

    The scored table is written into the folder of a new run.
    """
    from riskdesk.plans.scoring import predict
    return start_run(spark).save(predict(read_tickets(spark, base_dir), _nodes(spark, base_dir), model), "scored")


def review_queue(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL, k: int = 10) -> DataFrame:
    from riskdesk.plans.scoring import review_queue as queue
    return queue(read_tickets(spark, base_dir), _nodes(spark, base_dir), model, k)


def score_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed escalation rate per probability band of every saved model, to check the risk levels."""
    return oc.calibration(scored_tickets(spark, base_dir))


def review_queue_capacity(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL, share: float = 0.10) -> DataFrame:
    """Share of escalations caught when reviewers can look at a fixed share of each day's tickets."""
    from riskdesk.plans.scoring import review_capacity

    return review_capacity(read_tickets(spark, base_dir), _nodes(spark, base_dir), model, share)


def accounts_at_risk(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Flagged and escalated tickets and the riskiest ticket per customer."""
    labelled = read_tickets(spark, base_dir).withColumn(S.LABEL, labels.escalated())
    feats = ft.serving_features(labelled, keep=[S.LABEL, "customer_id"])
    return oc.accounts_at_risk(tr.score(feats, _nodes(spark, base_dir), model, keep=[S.KEY, S.LABEL, "customer_id"]))


# DuckDB SQL stating what feature_importance returns (tests compare the job with it).
FEATURE_IMPORTANCE_SQL = """
WITH n AS (SELECT DISTINCT model_name, tree_id, node_id, feature, gain FROM risk_trees WHERE feature >= 0),
f AS (SELECT model_name, feature, COUNT(*) AS splits, SUM(coalesce(gain, 0)) AS total_gain FROM n GROUP BY ALL),
r AS (SELECT *, total_gain / SUM(total_gain) OVER (PARTITION BY model_name) AS importance FROM f),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature) AS INTEGER) AS rank
      FROM r)
SELECT model_name, ['customer_segment', 'product_area', 'issue_type', 'priority', 'sla_plan',
                    'resolution_time_hours', 'reopened', 'has_attachment', 'is_unresolved', 'created_year',
                    'created_month', 'weekday_num'][feature + 1] AS feature,
       CAST(splits AS BIGINT) AS splits, total_gain, importance, rank
FROM k WHERE rank <= 20
"""


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the scoring and evaluation jobs return. A recursive
# walk of the node table gives every (ticket row, model, tree) its leaf; leaf
# values are added in tree order, as the scoring expression adds them.
# Incomplete nodes are read as the scoring operator reads them: a missing
# child sends rows to the other child, a split without threshold sends them
# down the missing-value branch, a null missing_left means right and a leaf
# without value adds 0.
# ---------------------------------------------------------------------------

_FEATURE_LIST = ", ".join(S.FEATURE_NAMES)
_SERVING_ROWS = features.SERVING_FEATURES_SQL.replace(
    "SELECT ticket_id,", f"SELECT ticket_id, {Q.LABEL} AS escalated, {Q.CREATED_TS} AS created_ts,", 1)

WALKED_LEAVES_SQL = f"""
WITH RECURSIVE
f AS (SELECT row_number() OVER () AS rid, ticket_id, escalated, CAST(created_ts AS DATE) AS day,
             [{_FEATURE_LIST}] AS x
      FROM ({_SERVING_ROWS}) s),
n0 AS (SELECT DISTINCT model_name, tree_id, node_id, feature, threshold, "left", "right", missing_left, value
       FROM risk_trees),
n AS (SELECT a.*,
             EXISTS (SELECT 1 FROM n0 b WHERE b.model_name = a.model_name AND b.tree_id = a.tree_id
                                         AND b.node_id = a."left") AS has_left,
             EXISTS (SELECT 1 FROM n0 b WHERE b.model_name = a.model_name AND b.tree_id = a.tree_id
                                         AND b.node_id = a."right") AS has_right
      FROM n0 a),
walk AS (
    SELECT f.rid, n.model_name, n.tree_id, n.node_id FROM f CROSS JOIN n WHERE n.node_id = 0
    UNION ALL
    SELECT w.rid, w.model_name, w.tree_id,
           CASE WHEN NOT n.has_left THEN n."right" WHEN NOT n.has_right THEN n."left"
                WHEN n.threshold IS NULL OR isnan(n.threshold)
                     OR f.x[n.feature + 1] IS NULL OR isnan(f.x[n.feature + 1])
                THEN CASE WHEN coalesce(n.missing_left, FALSE) THEN n."left" ELSE n."right" END
                WHEN f.x[n.feature + 1] <= n.threshold THEN n."left" ELSE n."right" END
    FROM walk w
    JOIN n ON n.model_name = w.model_name AND n.tree_id = w.tree_id AND n.node_id = w.node_id
    JOIN f ON f.rid = w.rid
    WHERE n.feature >= 0 AND (n.has_left OR n.has_right)),
leaves AS (
    SELECT w.rid, w.model_name, w.tree_id, coalesce(n.value, 0.0) AS value
    FROM walk w JOIN n ON n.model_name = w.model_name AND n.tree_id = w.tree_id AND n.node_id = w.node_id
    WHERE n.feature < 0 OR NOT (n.has_left OR n.has_right)),
margins AS (
    SELECT rid, model_name, list_reduce(list(value ORDER BY tree_id), lambda a, b: a + b) AS margin
    FROM leaves GROUP BY rid, model_name),
scores AS (
    SELECT f.rid, f.ticket_id, f.escalated, f.day, m.model_name, m.margin,
           1.0 / (1.0 + exp(-m.margin)) AS probability
    FROM margins m JOIN f ON f.rid = m.rid)
"""

RISK_SCORE_SQL = WALKED_LEAVES_SQL + """
SELECT ticket_id, model_name, margin, probability FROM scores WHERE model_name = 'boost_balanced'
"""

RISK_LEVEL_SQL = WALKED_LEAVES_SQL + """
SELECT ticket_id, round(probability, 4) AS risk_score,
       CASE WHEN probability > 0.75 THEN 'Critical' WHEN probability > 0.5 THEN 'High'
            WHEN probability > 0.2 THEN 'Medium' ELSE 'Low' END AS risk_level,
       probability > 0.5 AS escalated
FROM scores WHERE model_name = 'boost_balanced'
"""

_CONFUSION = """
confusion AS (
    SELECT model_name,
           CAST(COUNT(*) FILTER (WHERE escalated = 0 AND NOT probability > 0.5) AS BIGINT) AS tn,
           CAST(COUNT(*) FILTER (WHERE escalated = 0 AND probability > 0.5) AS BIGINT) AS fp,
           CAST(COUNT(*) FILTER (WHERE escalated = 1 AND NOT probability > 0.5) AS BIGINT) AS fn,
           CAST(COUNT(*) FILTER (WHERE escalated = 1 AND probability > 0.5) AS BIGINT) AS tp
    FROM scores GROUP BY model_name)"""

_METRICS = """
metrics AS (
    SELECT model_name,
           round(coalesce((tp + tn) / NULLIF(CAST(tp + tn + fp + fn AS DOUBLE), 0), 0), 4) AS accuracy,
           round(coalesce(tp / NULLIF(CAST(tp + fp AS DOUBLE), 0), 0), 4) AS precision,
           round(coalesce(tp / NULLIF(CAST(tp + fn AS DOUBLE), 0), 0), 4) AS recall,
           round(coalesce(2 * tp / NULLIF(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0), 4) AS f1
    FROM confusion)"""

_AUC = """
ranked AS (
    SELECT model_name, escalated,
           rank() OVER (PARTITION BY model_name ORDER BY probability)
           + (COUNT(*) OVER (PARTITION BY model_name, probability) - 1) / 2.0 AS midrank
    FROM scores),
auc AS (
    SELECT model_name, CAST(COUNT(*) FILTER (WHERE escalated = 1) AS BIGINT) AS positives,
           CAST(COUNT(*) FILTER (WHERE escalated = 0) AS BIGINT) AS negatives,
           CASE WHEN COUNT(*) FILTER (WHERE escalated = 1) > 0 AND COUNT(*) FILTER (WHERE escalated = 0) > 0
                THEN (SUM(midrank) FILTER (WHERE escalated = 1)
                      - COUNT(*) FILTER (WHERE escalated = 1) * (COUNT(*) FILTER (WHERE escalated = 1) + 1) / 2.0)
                     / (CAST(COUNT(*) FILTER (WHERE escalated = 1) AS DOUBLE) * COUNT(*) FILTER (WHERE escalated = 0))
           END AS roc_auc
    FROM ranked GROUP BY model_name)"""

CONFUSION_MATRIX_SQL = WALKED_LEAVES_SQL + "," + _CONFUSION + "\nSELECT * FROM confusion"

BINARY_METRICS_SQL = WALKED_LEAVES_SQL + "," + _CONFUSION + "," + _METRICS + "\nSELECT * FROM metrics"

ROC_AUC_SQL = WALKED_LEAVES_SQL + "," + _AUC + "\nSELECT * FROM auc"

CLASSIFICATION_REPORT_SQL = WALKED_LEAVES_SQL + "," + _CONFUSION + """,
c AS (SELECT model_name, tn, fp, fn, tp, tn + fp + fn + tp AS n, tp + fn AS s1, tn + fp AS s0,
             coalesce(tn / NULLIF(CAST(tn + fn AS DOUBLE), 0), 0) AS p0, coalesce(tn / NULLIF(CAST(tn + fp AS DOUBLE), 0), 0) AS r0,
             coalesce(2 * tn / NULLIF(CAST(2 * tn + fn + fp AS DOUBLE), 0), 0) AS f0,
             coalesce(tp / NULLIF(CAST(tp + fp AS DOUBLE), 0), 0) AS p1, coalesce(tp / NULLIF(CAST(tp + fn AS DOUBLE), 0), 0) AS r1,
             coalesce(2 * tp / NULLIF(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0) AS f1
      FROM confusion)
SELECT model_name, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM c
UNION ALL SELECT model_name, '1', p1, r1, f1, s1 FROM c
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, coalesce((tp + tn) / NULLIF(CAST(n AS DOUBLE), 0), 0), n FROM c
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM c
UNION ALL SELECT model_name, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / NULLIF(CAST(n AS DOUBLE), 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / NULLIF(CAST(n AS DOUBLE), 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / NULLIF(CAST(n AS DOUBLE), 0), 0), n FROM c
"""

COMPARE_SAVED_MODELS_SQL = WALKED_LEAVES_SQL + "," + _CONFUSION + "," + _METRICS + "," + _AUC + """
SELECT m.model_name, accuracy, precision, recall, f1, round(roc_auc, 4) AS roc_auc,
       CAST(row_number() OVER (ORDER BY recall DESC, round(roc_auc, 4) DESC NULLS LAST, m.model_name) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY recall DESC, round(roc_auc, 4) DESC NULLS LAST, m.model_name) = 1 AS selected,
       row_number() OVER (ORDER BY recall DESC, round(roc_auc, 4) DESC NULLS LAST, m.model_name) = 1
         AND recall >= 0.8 AS passes_gate
FROM metrics m JOIN auc a ON a.model_name = m.model_name
"""

HOLDOUT_LOSS_SQL = WALKED_LEAVES_SQL + """,
per_tree AS (
    SELECT l.rid, l.model_name, l.tree_id, f.escalated,
           SUM(l.value) OVER (PARTITION BY l.rid, l.model_name ORDER BY l.tree_id) AS margin
    FROM leaves l JOIN f ON f.rid = l.rid)
SELECT model_name, CAST(tree_id + 1 AS INTEGER) AS rounds,
       AVG(CASE WHEN escalated = 1 THEN ln(1 + exp(-margin)) ELSE ln(1 + exp(margin)) END) AS log_loss
FROM per_tree GROUP BY model_name, tree_id
"""

REVIEW_QUEUE_SQL = WALKED_LEAVES_SQL + """,
daily AS (SELECT day, CAST(COUNT(*) FILTER (WHERE escalated = 1) AS BIGINT) AS day_escalations
          FROM scores WHERE model_name = 'boost_balanced' AND day IS NOT NULL GROUP BY day),
top AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY probability DESC, ticket_id) AS INTEGER) AS rank,
               ticket_id, probability, escalated
        FROM scores WHERE model_name = 'boost_balanced' AND day IS NOT NULL AND probability > 0.5
        QUALIFY rank <= 10)
SELECT t.day, t.rank, t.ticket_id, t.probability, t.escalated, d.day_escalations,
       SUM(t.escalated) OVER (PARTITION BY t.day) / NULLIF(CAST(d.day_escalations AS DOUBLE), 0) AS caught_share
FROM top t JOIN daily d ON d.day = t.day
"""

_LEVEL = """CASE WHEN {p} > 0.75 THEN 'Critical' WHEN {p} > 0.5 THEN 'High' WHEN {p} > 0.2 THEN 'Medium' ELSE 'Low' END"""

SCORE_CALIBRATION_SQL = WALKED_LEAVES_SQL + f""",
edges AS (SELECT CAST(i AS INTEGER) AS band, (i - 1) / 20.0::DOUBLE AS lower, i / 20.0::DOUBLE AS upper FROM range(1, 21) r(i)),
b AS (SELECT model_name, band, lower, upper, {_LEVEL.format(p="upper - 0.01")} AS risk_level, COUNT(*) AS ticket_rows,
             COUNT(*) FILTER (WHERE escalated = 1) AS escalations, AVG(probability) AS mean_probability
      FROM scores JOIN edges ON (probability > lower OR band = 1) AND probability <= upper GROUP BY ALL)
SELECT *, escalations / ticket_rows AS observed_rate,
       SUM(escalations) OVER (PARTITION BY model_name, risk_level) / SUM(ticket_rows) OVER (PARTITION BY model_name, risk_level)
         AS level_rate
FROM b
"""

REVIEW_QUEUE_CAPACITY_SQL = WALKED_LEAVES_SQL + """,
own AS (SELECT * FROM scores WHERE model_name = 'boost_balanced' AND day IS NOT NULL),
daily AS (SELECT day, COUNT(*) AS day_tickets, CAST(ceil(COUNT(*) * 0.10) AS BIGINT) AS budget,
                 COUNT(*) FILTER (WHERE escalated = 1) AS day_escalations FROM own GROUP BY day),
queue AS (SELECT day, escalated, row_number() OVER (PARTITION BY day ORDER BY probability DESC, ticket_id, escalated) AS place
          FROM own WHERE probability > 0.5),
seen AS (SELECT q.day, COUNT(*) AS reviewed, COUNT(*) FILTER (WHERE escalated = 1) AS caught
         FROM queue q JOIN daily d ON d.day = q.day AND place <= budget GROUP BY q.day)
SELECT d.day, day_tickets, budget, coalesce(reviewed, 0) AS reviewed, day_escalations, coalesce(caught, 0) AS caught,
       coalesce(caught, 0) / NULLIF(day_escalations, 0) AS caught_share,
       SUM(coalesce(caught, 0)) OVER () / NULLIF(SUM(day_escalations) OVER (), 0) AS total_caught_share
FROM daily d LEFT JOIN seen s ON s.day = d.day
"""

ACCOUNTS_AT_RISK_SQL = WALKED_LEAVES_SQL.replace("ticket_id, escalated, CAST", "ticket_id, customer_id, escalated, CAST").replace(
    "f.ticket_id, f.escalated", "f.ticket_id, f.customer_id, f.escalated").replace(
    _SERVING_ROWS, _SERVING_ROWS.replace("SELECT ticket_id,", "SELECT ticket_id, customer_id,", 1)) + f""",
t AS (SELECT customer_id, ticket_id, MAX(probability) AS p, MAX(escalated) AS escalated
      FROM scores WHERE model_name = 'boost_balanced' GROUP BY ALL)
SELECT customer_id, COUNT(*) AS tickets, COUNT(*) FILTER (WHERE p > 0.5) AS flagged,
       COUNT(*) FILTER (WHERE escalated = 1) AS escalated, MAX(p) AS max_probability,
       first(ticket_id ORDER BY p DESC, ticket_id) AS riskiest_ticket, {_LEVEL.format(p="MAX(p)")} AS risk_level
FROM t GROUP BY customer_id
"""

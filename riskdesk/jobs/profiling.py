"""Jobs for the exploratory profile of the ticket table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskdesk import schema as S
from riskdesk.jobs import sql_fragments as Q
from riskdesk.operators import profiling as pr
from riskdesk.sources.tables import read_tickets

# Escalation rate per raw priority value, as DuckDB SQL over the tickets view.
ESCALATION_RATE_BY_PRIORITY_SQL = """
SELECT priority,
       COUNT(*)::BIGINT AS tickets,
       SUM(CASE WHEN customer_sentiment IN ('negative', 'very_negative') AND csat_score <= 2
                 AND status IN ('closed_no_action', 'open', 'on_hold') THEN 1 ELSE 0 END)::BIGINT AS escalated,
       SUM(CASE WHEN customer_sentiment IN ('negative', 'very_negative') AND csat_score <= 2
                 AND status IN ('closed_no_action', 'open', 'on_hold') THEN 1 ELSE 0 END)::DOUBLE
         / COUNT(*) AS escalation_rate
FROM tickets
WHERE priority IS NOT NULL
GROUP BY priority
"""


def escalation_rate_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.escalation_rate_by_priority(read_tickets(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.column_profile(read_tickets(spark, base_dir))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.value_counts(read_tickets(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.describe_numeric(read_tickets(spark, base_dir))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.distinct_counts(read_tickets(spark, base_dir))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.approx_distinct_counts(read_tickets(spark, base_dir))


def approx_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.approx_quartiles(read_tickets(spark, base_dir))


def label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.label_balance(read_tickets(spark, base_dir))


def rate_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.rate_by_group(read_tickets(spark, base_dir))


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.histogram(read_tickets(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.box_stats(read_tickets(spark, base_dir))


def skewness(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.skewness(read_tickets(spark, base_dir))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.duplicate_rows(read_tickets(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.correlation_matrix(read_tickets(spark, base_dir))


def target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.target_correlation(read_tickets(spark, base_dir))


def word_count_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.word_count_stats(read_tickets(spark, base_dir))


def eda_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All profile sections of the ticket table, written to a new report folder."""
    from riskdesk.plans.eda import eda_report as report
    from riskdesk.session import new_work_dir

    return report(spark, read_tickets(spark, base_dir), new_work_dir(spark, "eda-report"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return (tests compare the jobs with it).
# ---------------------------------------------------------------------------

def _union(template: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(template.replace("{c}", c) for c in columns)


_NUMERIC_VALUES = _union(
    "SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM tickets "
    "WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))", S.NUMERICAL_COLUMNS)
_FINITE_VALUES = _union(
    "SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM tickets "
    "WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))",
    S.NUMERICAL_COLUMNS)
_STRING_VALUES = _union("SELECT '{c}' AS column_name, {c} AS value FROM tickets", S.STRING_COLUMNS)

LABEL_BALANCE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM({Q.LABEL}) AS BIGINT) AS positives,
       CAST(COUNT(*) - SUM({Q.LABEL}) AS BIGINT) AS negatives,
       CAST(SUM({Q.LABEL}) AS DOUBLE) / NULLIF(COUNT(*), 0) AS positive_rate,
       CAST(COUNT(*) - SUM({Q.LABEL}) AS DOUBLE) / NULLIF(SUM({Q.LABEL}), 0) AS imbalance_ratio
FROM tickets
"""

RATE_BY_GROUP_SQL = "WITH v AS (" + _union(
    f"SELECT '{{c}}' AS column_name, {{c}} AS value, {Q.LABEL} AS y FROM tickets", S.GROUP_COLUMNS) + """)
SELECT column_name, value, CAST(COUNT(*) AS BIGINT) AS tickets, CAST(SUM(y) AS BIGINT) AS escalated,
       CAST(SUM(y) AS DOUBLE) / COUNT(*) AS escalation_rate
FROM v WHERE value IS NOT NULL GROUP BY column_name, value
"""

DISTINCT_COUNTS_SQL = "WITH v AS (" + _STRING_VALUES + """)
SELECT column_name, CAST(COUNT(DISTINCT value) AS BIGINT) AS distinct_count FROM v GROUP BY column_name
"""

VALUE_COUNTS_SQL = "WITH v AS (" + _STRING_VALUES + """),
c AS (SELECT column_name, value, COUNT(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT column_name, value, CAST(count AS BIGINT) AS count,
             CAST(count AS DOUBLE) / SUM(count) OVER (PARTITION BY column_name) AS share,
             CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank,
             COUNT(*) OVER (PARTITION BY column_name) AS distinct_values
      FROM c)
SELECT column_name, value, count, share, rank FROM r WHERE distinct_values < 200 OR rank <= 10
"""

DESCRIBE_NUMERIC_SQL = "WITH v AS (" + _NUMERIC_VALUES + """),
names AS (SELECT unnest(['resolution_time_hours', 'reopened', 'csat_score', 'has_attachment']) AS column_name)
SELECT names.column_name, CAST(COUNT(value) AS BIGINT) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS std,
       MIN(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, MAX(value) AS max
FROM names LEFT JOIN v ON names.column_name = v.column_name GROUP BY names.column_name
"""

SKEWNESS_SQL = "WITH v AS (" + _NUMERIC_VALUES + """),
m AS (SELECT column_name, COUNT(*) AS n, AVG(value) AS mean FROM v GROUP BY column_name),
c AS (SELECT v.column_name, m.n, AVG(power(value - mean, 2)) AS m2, AVG(power(value - mean, 3)) AS m3
      FROM v JOIN m ON v.column_name = m.column_name GROUP BY v.column_name, m.n)
SELECT column_name, CAST(n AS BIGINT) AS n,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE sqrt(n * (n - 1.0)) / (n - 2.0) * m3 / power(m2, 1.5) END AS skew
FROM c
"""

HISTOGRAM_SQL = "WITH v AS (" + _FINITE_VALUES + """),
r0 AS (SELECT column_name, MIN(value) AS lo0, MAX(value) AS hi0 FROM v GROUP BY column_name),
r AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
b AS (SELECT v.column_name, LEAST(CAST(floor((value - lo) / ((hi - lo) / 40)) AS INTEGER), 39) AS bin
      FROM v JOIN r ON v.column_name = r.column_name),
c AS (SELECT column_name, bin, COUNT(*) AS count FROM b GROUP BY ALL),
g AS (SELECT column_name, lo, hi, CAST(unnest(range(0, 40)) AS INTEGER) AS bin FROM r)
SELECT g.column_name, g.bin, lo + g.bin * (hi - lo) / 40 AS lower, lo + (g.bin + 1) * (hi - lo) / 40 AS upper,
       CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
"""

BOX_STATS_SQL = "WITH v AS (" + _NUMERIC_VALUES + """),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, q1, median, q3, iqr,
       MIN(CASE WHEN value >= lo THEN value END) AS lower_whisker,
       MAX(CASE WHEN value <= hi THEN value END) AS upper_whisker,
       CAST(COUNT(CASE WHEN value < lo THEN 1 END) AS BIGINT) AS outliers_low,
       CAST(COUNT(CASE WHEN value > hi THEN 1 END) AS BIGINT) AS outliers_high
FROM f JOIN v ON f.column_name = v.column_name GROUP BY ALL
"""

DUPLICATE_ROWS_SQL = """
WITH r AS (SELECT *, COUNT(*) AS copies FROM tickets GROUP BY ALL),
k AS (SELECT ticket_id, SUM(copies) AS rows, COUNT(*) AS versions FROM r GROUP BY ticket_id)
SELECT CAST(SUM(rows) AS BIGINT) AS row_count, CAST(SUM(versions) AS BIGINT) AS distinct_rows,
       CAST(SUM(rows) - SUM(versions) AS BIGINT) AS duplicate_rows,
       CAST(SUM(rows) - COUNT(*) AS BIGINT) AS duplicate_ticket_ids,
       CAST(COUNT(CASE WHEN versions >= 2 THEN 1 END) AS BIGINT) AS conflicting_ticket_ids
FROM k
"""

_CORRELATION_VARIABLES = S.NUMERICAL_COLUMNS + [S.LABEL]
CORRELATION_MATRIX_SQL = (
    f"WITH t AS (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in S.NUMERICAL_COLUMNS)}, "
    f"CAST({Q.LABEL} AS DOUBLE) AS {S.LABEL} FROM tickets),\n"
    "p AS (" + "\nUNION ALL\n".join(
        f"SELECT '{x}' AS x, '{y}' AS y, COUNT(*) AS pairs, regr_sxy({y}, {x}) AS sxy, "
        f"regr_sxx({y}, {x}) AS sxx, regr_syy({y}, {x}) AS syy FROM t "
        f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL AND NOT isnan({x}) AND NOT isnan({y})"
        for x in _CORRELATION_VARIABLES for y in _CORRELATION_VARIABLES) + ")\n"
    "SELECT x, y, CAST(pairs AS BIGINT) AS pairs, CASE WHEN pairs < 2 OR sxx <= 0 OR syy <= 0 THEN NULL "
    "ELSE GREATEST(-1.0, LEAST(1.0, sxy / sqrt(sxx * syy))) END AS correlation FROM p")

WORD_COUNT_STATS_SQL = "WITH w AS (" + _union(
    "SELECT '{c}' AS column_name, " + Q.word_count("{c}") + " AS words FROM tickets", S.TEXT_COLUMNS) + \
    "\nUNION ALL\nSELECT 'combined_text', " + Q.word_count(Q.COMBINED_TEXT) + " FROM tickets" + """)
SELECT column_name, CAST(COUNT(words) AS BIGINT) AS texts,
       CAST(COUNT(CASE WHEN words = 0 THEN 1 END) AS BIGINT) AS empty_texts,
       AVG(words) AS mean_words, STDDEV_SAMP(words) AS std_words, CAST(MIN(words) AS BIGINT) AS min_words,
       quantile_cont(words, 0.5) AS median_words, CAST(MAX(words) AS BIGINT) AS max_words
FROM w GROUP BY column_name
"""

COLUMN_PROFILE_SQL = _union(
    "SELECT '{c}' AS column_name, CAST(pos AS INTEGER) AS position, dtype AS data_type, kind, "
    "CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(CASE WHEN NOT miss THEN 1 END) AS BIGINT) "
    "AS null_count, 100.0 * (COUNT(*) - COUNT(CASE WHEN NOT miss THEN 1 END)) / NULLIF(COUNT(*), 0) AS null_pct "
    "FROM (SELECT {c}, MISSING_{c} AS miss, POS_{c} AS pos, 'TYPE_{c}' AS dtype, 'KIND_{c}' AS kind FROM tickets) "
    "GROUP BY ALL", [c for c, _ in S.TICKET_COLUMNS])
for _i, (_c, _t) in enumerate(S.TICKET_COLUMNS):
    _miss = f"({_c} IS NULL OR isnan({_c}))" if _t == "double" else f"({_c} IS NULL)"
    COLUMN_PROFILE_SQL = (COLUMN_PROFILE_SQL.replace(f"MISSING_{_c} ", f"{_miss} ")
                          .replace(f"POS_{_c} ", f"{_i + 1} ")
                          .replace(f"'TYPE_{_c}'", f"'{_t}'")
                          .replace(f"'KIND_{_c}'", "'numeric'" if _t in ("double", "bigint") else "'categorical'"))

def _features_sql() -> str:
    from riskdesk.jobs.features import SERVING_FEATURES_SQL

    return SERVING_FEATURES_SQL.replace("SELECT ticket_id,", f"SELECT ticket_id, CAST({Q.LABEL} AS DOUBLE) AS escalated,", 1)


TARGET_CORRELATION_SQL = (
    "WITH t AS (SELECT * FROM (" + _features_sql() + ")),\n"
    "p AS (" + "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, {i} AS idx, COUNT(*) AS n, regr_sxy(escalated, {f}) AS sxy, "
        f"regr_sxx(escalated, {f}) AS sxx, regr_syy(escalated, {f}) AS syy FROM t WHERE {f} IS NOT NULL"
        for i, f in enumerate(S.FEATURE_NAMES)) + ")\n"
    "SELECT feature, correlation, CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, idx) AS INTEGER) "
    "AS rank FROM (SELECT feature, idx, CASE WHEN n < 2 OR sxx <= 0 OR syy <= 0 THEN NULL "
    "ELSE GREATEST(-1.0, LEAST(1.0, sxy / sqrt(sxx * syy))) END AS correlation FROM p) QUALIFY rank <= 20")

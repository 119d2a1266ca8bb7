"""Jobs for schema and quality validation and the baseline-versus-current drift tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskdesk import schema as S
from riskdesk.jobs import features
from riskdesk.operators import drift as dr
from riskdesk.operators import features as ft
from riskdesk.operators import validation as va
from riskdesk.plans.monitoring import monitor
from riskdesk.plans.runs import start_run
from riskdesk.sources.tables import read_table, read_tickets


def sided_tickets(df: DataFrame, n: int | None = None) -> DataFrame:
    """The columns drift needs, with the creation-order side of each row."""
    cols = [c for c in [S.KEY, "created_at", *S.NUMERICAL_COLUMNS] if c in df.columns]
    return ft.ordered_sides(df.select(*cols), n=n)


def drift_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    tickets = read_tickets(spark, base_dir)
    n = tickets.count()
    return dr.sided_statistics(sided_tickets(tickets, n), baseline_rows=ft.baseline_size(n))


def drift_wasserstein(spark: SparkSession, base_dir: str) -> DataFrame:
    return dr.wasserstein(drift_statistics(spark, base_dir))


def drift_jensen_shannon(spark: SparkSession, base_dir: str) -> DataFrame:
    return dr.jensen_shannon(drift_statistics(spark, base_dir))


def drift_ks(spark: SparkSession, base_dir: str) -> DataFrame:
    return dr.kolmogorov_smirnov(drift_statistics(spark, base_dir))


def drift_proportions(spark: SparkSession, base_dir: str) -> DataFrame:
    return dr.proportions(drift_statistics(spark, base_dir))


def drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All drift tests with their verdicts, saved with a new run."""
    return start_run(spark).save(dr.drift_report(drift_statistics(spark, base_dir)), "validation", "drift_report")


def drift_report_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The drift tests on each customer segment alone, to find whose tickets moved."""
    tickets = read_tickets(spark, base_dir).select(S.KEY, "created_at", "customer_segment", *S.NUMERICAL_COLUMNS)
    report = dr.report_by_group(ft.ordered_sides(tickets), "customer_segment")
    return report.withColumnRenamed("dataset_drift", "segment_drift")


def monitor_serving(spark: SparkSession, base_dir: str, model: str = "boost_balanced") -> DataFrame:
    """Monthly volume, rejects, flagged share and drift of the scoring requests, kept with a new run."""
    return monitor(read_tickets(spark, base_dir), read_table(spark, base_dir, "ticket_requests"),
                   read_table(spark, base_dir, "risk_trees"), model, start_run(spark))


def validate_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.validate_schema(read_tickets(spark, base_dir))


def validate_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return va.validate_quality(read_tickets(spark, base_dir))


# DuckDB SQL stating what the validation jobs return (tests compare the jobs with it).
VALIDATE_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS expected_type, TRUE AS present, '{t}' AS actual_type, "
    f"TRUE AS type_ok, TRUE AS passed" for c, t in S.TICKET_COLUMNS)

VALIDATE_QUALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{'numerical' if c in S.NUMERICAL_COLUMNS else 'categorical'}' AS role, "
    f"{'TRUE' if c in S.LABEL_DEFINING_COLUMNS else 'FALSE'} AS defines_label, TRUE AS present, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''}) AS BIGINT) "
    f"AS null_count, COUNT(*) FILTER (WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if t == 'double' else ''}) = 0 "
    f"AS all_null, TRUE AS quality_ok FROM tickets" for c, t in S.TICKET_COLUMNS)

# DuckDB SQL stating what the distance drift jobs return: baseline and current
# counts per finite value, their ECDFs by window sums, then each distance.
_VALUE_COUNTS_BY_SIDE = "WITH o AS (" + features.ORDERED_SPLIT_SQL.replace(
    "SELECT ticket_id,", "SELECT ticket_id, " + ", ".join(S.NUMERICAL_COLUMNS) + ",", 1) + """),
v AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, side, CAST({c} AS DOUBLE) AS value FROM o "
    f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))"
    for c in S.NUMERICAL_COLUMNS) + """),
c AS (SELECT column_name, value, COUNT(*) FILTER (WHERE side = 'baseline') AS b,
             COUNT(*) FILTER (WHERE side = 'current') AS cc FROM v GROUP BY ALL),
z AS (SELECT column_name, SUM(b) AS nb, SUM(cc) AS nc FROM c GROUP BY column_name),
e AS (SELECT c.*, z.nb, z.nc,
             SUM(b) OVER (PARTITION BY c.column_name ORDER BY value) AS cb,
             SUM(cc) OVER (PARTITION BY c.column_name ORDER BY value) AS ccum,
             lead(value) OVER (PARTITION BY c.column_name ORDER BY value) AS next_value
      FROM c JOIN z ON z.column_name = c.column_name),
names AS (SELECT unnest(['resolution_time_hours', 'reopened', 'csat_score', 'has_attachment']) AS column_name)"""

DRIFT_WASSERSTEIN_SQL = _VALUE_COUNTS_BY_SIDE + """,
w AS (SELECT column_name,
             SUM(CASE WHEN next_value IS NOT NULL THEN abs(cb / nb - ccum / nc) * (next_value - value) ELSE 0 END) AS area,
             MAX(nb) AS nb, MAX(nc) AS nc FROM e GROUP BY column_name),
m AS (SELECT column_name, SUM(b * value) / SUM(b) AS mean FROM c GROUP BY column_name HAVING SUM(b) > 0),
s AS (SELECT c.column_name, sqrt(SUM(b * power(value - mean, 2)) / SUM(b)) AS std FROM c JOIN m USING (column_name)
      GROUP BY c.column_name)
SELECT names.column_name, CASE WHEN nb > 0 AND nc > 0 THEN area / GREATEST(std, 0.001) END AS distance,
       coalesce(nb > 0 AND nc > 0 AND area / GREATEST(std, 0.001) >= 0.1, FALSE) AS drifted
FROM names LEFT JOIN w USING (column_name) LEFT JOIN s USING (column_name)
"""

DRIFT_JENSEN_SHANNON_SQL = _VALUE_COUNTS_BY_SIDE + """,
j AS (SELECT column_name, MAX(nb) AS nb, MAX(nc) AS nc,
             SUM(0.5 * CASE WHEN b > 0 THEN (b / nb) * ln((b / nb) / ((b / nb + cc / nc) / 2)) ELSE 0 END
                 + 0.5 * CASE WHEN cc > 0 THEN (cc / nc) * ln((cc / nc) / ((b / nb + cc / nc) / 2)) ELSE 0 END) AS div
      FROM e GROUP BY column_name)
SELECT names.column_name, CASE WHEN nb > 0 AND nc > 0 THEN sqrt(GREATEST(div, 0)) END AS distance,
       coalesce(nb > 0 AND nc > 0 AND sqrt(GREATEST(div, 0)) >= 0.1, FALSE) AS drifted
FROM names LEFT JOIN j USING (column_name)
"""

DRIFT_KS_SQL = _VALUE_COUNTS_BY_SIDE + """,
k AS (SELECT column_name, MAX(abs(cb / nb - ccum / nc)) AS d, MAX(nb) AS nb, MAX(nc) AS nc FROM e GROUP BY column_name),
t AS (SELECT column_name, d, nb, nc, d * sqrt(nb * nc / (nb + nc)) AS t FROM k),
q AS (SELECT column_name, SUM(2 * power(-1, j - 1) * exp(-2 * j * j * t * t)) AS series
      FROM t, range(1, 200) r(j) WHERE t > 0 GROUP BY column_name)
SELECT names.column_name, CASE WHEN nb > 0 AND nc > 0 THEN d END AS statistic,
       CASE WHEN nb > 0 AND nc > 0 THEN CASE WHEN t <= 0 THEN 1.0 ELSE LEAST(1.0, GREATEST(0.0, series)) END END
         AS p_value,
       coalesce(nb > 0 AND nc > 0 AND (CASE WHEN t <= 0 THEN 1.0 ELSE LEAST(1.0, GREATEST(0.0, series)) END) < 0.05,
                FALSE) AS drifted
FROM names LEFT JOIN t USING (column_name) LEFT JOIN q USING (column_name)
"""


def _erfc_sql(x: str) -> str:
    """The complementary error function as the Spark expression computes it (Chebyshev fit)."""
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    t = f"(1.0 / (1.0 + 0.5 * abs({x})))"
    poly = f"({coeffs[-1]})"
    for c in reversed(coeffs[:-1]):
        poly = f"({c} + {t} * {poly})"
    ans = f"({t} * exp(-abs({x}) * abs({x}) + {poly}))"
    return f"(CASE WHEN {x} >= 0 THEN {ans} ELSE 2.0 - {ans} END)"


def _chi_tail_sql(x: str, dof: str) -> str:
    half = f"({x} / 2.0)"
    odd1 = _erfc_sql(f"sqrt({half})")
    return (f"(CASE WHEN {x} = 'Infinity'::DOUBLE THEN 0.0 ELSE LEAST(1.0, GREATEST(0.0, CASE "
            f"WHEN {dof} = 1 THEN {odd1} WHEN {dof} = 2 THEN exp(-{half}) "
            f"WHEN {dof} = 3 THEN {odd1} + sqrt(2.0 * {x} / pi()) * exp(-{half}) "
            f"WHEN {dof} = 4 THEN exp(-{half}) * (1.0 + {half}) END)) END)")


_PROPORTION_STATS = _VALUE_COUNTS_BY_SIDE + f""",
k AS (SELECT column_name, COUNT(*) AS k, MAX(nb) AS nb, MAX(nc) AS nc, MIN(value) AS vmin FROM e GROUP BY column_name),
zt AS (SELECT k.column_name, k.k, k.nb, k.nc,
              (SELECT b FROM c WHERE c.column_name = k.column_name AND c.value = k.vmin) AS b_min,
              (SELECT cc FROM c WHERE c.column_name = k.column_name AND c.value = k.vmin) AS c_min,
              (SELECT SUM(CASE WHEN b * nc / nb = 0 AND cc > 0 THEN 'Infinity'::DOUBLE
                               WHEN b * nc / nb = 0 THEN 0.0
                               ELSE power(cc - b * nc / nb, 2) / (b * nc / nb) END)
                 FROM e WHERE e.column_name = k.column_name) AS chi
       FROM k),
st AS (SELECT *, (b_min + c_min) / (nb + nc) AS pooled,
              CASE WHEN nb > 0 AND nc > 0 THEN
                   CASE WHEN (b_min + c_min) / (nb + nc) <= 0 OR (b_min + c_min) / (nb + nc) >= 1 THEN 0.0
                        ELSE (b_min / nb - c_min / nc) / sqrt((b_min + c_min) / (nb + nc)
                             * (1 - (b_min + c_min) / (nb + nc)) * (1.0 / nb + 1.0 / nc)) END END AS z
       FROM zt),
pv AS (SELECT *, CASE WHEN z IS NULL THEN NULL WHEN z = 0 THEN 1.0 ELSE {_erfc_sql('abs(z) / sqrt(2.0)')} END AS z_p,
              CASE WHEN nb > 0 AND nc > 0 THEN {_chi_tail_sql('chi', 'k - 1')} END AS chi_p
       FROM st)"""

DRIFT_PROPORTIONS_SQL = _PROPORTION_STATS + """
SELECT column_name, CAST(k AS BIGINT) AS k, CASE WHEN k <= 2 THEN 'z' ELSE 'chi_square' END AS test,
       CASE WHEN k <= 2 THEN z ELSE CASE WHEN nb > 0 AND nc > 0 THEN chi END END AS statistic,
       CASE WHEN k <= 2 THEN z_p ELSE chi_p END AS p_value,
       coalesce(CASE WHEN k <= 2 THEN z_p ELSE chi_p END < 0.05, FALSE) AS drifted
FROM pv WHERE k <= 5
"""

DRIFT_REPORT_SQL = _PROPORTION_STATS + """,
w AS (SELECT column_name,
             SUM(CASE WHEN next_value IS NOT NULL THEN abs(cb / nb - ccum / nc) * (next_value - value) ELSE 0 END) AS area
      FROM e GROUP BY column_name),
m AS (SELECT column_name, SUM(b * value) / SUM(b) AS mean FROM c GROUP BY column_name HAVING SUM(b) > 0),
sd AS (SELECT c.column_name, sqrt(SUM(b * power(value - mean, 2)) / SUM(b)) AS std FROM c JOIN m USING (column_name)
       GROUP BY c.column_name),
j AS (SELECT column_name,
             SUM(0.5 * CASE WHEN b > 0 THEN (b / nb) * ln((b / nb) / ((b / nb + cc / nc) / 2)) ELSE 0 END
                 + 0.5 * CASE WHEN cc > 0 THEN (cc / nc) * ln((cc / nc) / ((b / nb + cc / nc) / 2)) ELSE 0 END) AS div
      FROM e GROUP BY column_name),
ks AS (SELECT column_name, MAX(abs(cb / nb - ccum / nc)) * sqrt(MAX(nb) * MAX(nc) / (MAX(nb) + MAX(nc))) AS t
       FROM e GROUP BY column_name),
kq AS (SELECT column_name, CASE WHEN t <= 0 THEN 1.0 ELSE LEAST(1.0, GREATEST(0.0,
              (SELECT SUM(2 * power(-1, r.j - 1) * exp(-2 * r.j * r.j * t * t)) FROM range(1, 200) r(j)))) END AS ks_p
       FROM ks),
b AS (SELECT floor(0.8 * COUNT(*)) AS rows_b FROM tickets),
all_stats AS (
    SELECT names.column_name, coalesce(pv.k, 0) AS k, pv.nb, pv.nc, pv.z_p, pv.chi_p, kq.ks_p,
           CASE WHEN pv.nb > 0 AND pv.nc > 0 THEN sqrt(GREATEST(j.div, 0)) END AS js,
           CASE WHEN pv.nb > 0 AND pv.nc > 0 THEN w.area / GREATEST(sd.std, 0.001) END AS ws
    FROM names LEFT JOIN pv USING (column_name) LEFT JOIN kq USING (column_name) LEFT JOIN j USING (column_name)
    LEFT JOIN w USING (column_name) LEFT JOIN sd USING (column_name)),
chosen AS (
    SELECT column_name,
           CASE WHEN (SELECT rows_b FROM b) <= 1000
                THEN CASE WHEN k <= 2 THEN 'z' WHEN k <= 5 THEN 'chi_square' ELSE 'ks' END
                ELSE CASE WHEN k <= 5 THEN 'jensen_shannon' ELSE 'wasserstein' END END AS method,
           z_p, chi_p, ks_p, js, ws, nb, nc
    FROM all_stats),
scored AS (
    SELECT column_name, method,
           CASE method WHEN 'z' THEN z_p WHEN 'chi_square' THEN chi_p WHEN 'ks' THEN CASE WHEN nb > 0 AND nc > 0 THEN ks_p END
                       WHEN 'jensen_shannon' THEN js ELSE ws END AS score,
           CASE WHEN method IN ('z', 'chi_square', 'ks') THEN 0.05 ELSE 0.1 END AS threshold
    FROM chosen),
flagged AS (
    SELECT *, coalesce(CASE WHEN method IN ('z', 'chi_square', 'ks') THEN score < threshold ELSE score >= threshold END,
                       FALSE) AS drifted
    FROM scored)
SELECT column_name, method, score, threshold, drifted,
       SUM(CAST(drifted AS INTEGER)) OVER () / COUNT(*) OVER () >= 0.5 AS dataset_drift
FROM flagged
"""

"""Feature and split operators: edge cases and laws on small made-up tickets."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.operators import features as ft


def tickets(spark, rows):
    """Ticket rows from dicts; absent columns are null."""
    full = [tuple(r.get(c) for c in S.TICKET_COLUMN_NAMES) for r in rows]
    return spark.createDataFrame(full, S.TICKET_SCHEMA)


def test_calendar_parsing_rules(spark):
    texts = {
        "a": "2026-07-22T09:45:10", "b": "2026-07-19 08:00:00", "c": "2025-01-01T00:00:00Z",
        "d": "2025-03-01T12:00:00+02:00", "e": "2024-02-29T23:59:59", "f": "2025-02-29T10:00:00",
        "g": "2025-13-40T99:00:00", "h": "31/12/2025 08:00", "i": "", "j": "yesterday", "k": None,
        "l": "2025-01-01T24:00:00",
    }
    df = tickets(spark, [{"ticket_id": k, "created_at": v} for k, v in texts.items()])
    got = {r["ticket_id"]: r for r in ft.calendar_features(df).collect()}
    assert got["a"]["weekday_num"] == 2 and got["a"]["created_month"] == 7 and got["a"]["month_name"] == "July"
    assert got["b"]["weekday_num"] == 6
    assert got["c"]["created_ts"] == dt.datetime(2025, 1, 1, 0, 0, 0)
    assert got["d"]["created_ts"] == dt.datetime(2025, 3, 1, 12, 0, 0)
    assert got["e"]["created_date"] == dt.date(2024, 2, 29)
    for bad in "fghijkl":
        assert all(got[bad][c] is None for c in ("created_ts", "created_year", "weekday_num", "month_name"))


def test_fill_missing_and_label_rules(spark):
    df = tickets(spark, [
        {"ticket_id": "1", "resolution_time_hours": None, "resolution_summary": None,
         "customer_sentiment": "negative", "csat_score": 2, "status": "open"},
        {"ticket_id": "2", "resolution_time_hours": float("nan"), "resolution_summary": "",
         "customer_sentiment": "very_negative", "csat_score": 3, "status": "on_hold"},
        {"ticket_id": "3", "resolution_time_hours": 0.0, "customer_sentiment": "Negative", "csat_score": 1,
         "status": "open"},
        {"ticket_id": "4", "resolution_time_hours": -1.0, "customer_sentiment": "negative", "csat_score": None,
         "status": "closed_no_action"},
    ])
    filled = {r["ticket_id"]: r for r in ft.fill_missing(df).collect()}
    assert (filled["1"]["is_unresolved"], filled["1"]["resolution_time_hours"]) == (1, -1.0)
    assert filled["1"]["resolution_summary"] == "unresolved"
    assert (filled["2"]["is_unresolved"], filled["2"]["resolution_summary"]) == (1, "")
    assert (filled["3"]["is_unresolved"], filled["3"]["resolution_time_hours"]) == (0, 0.0)
    assert (filled["4"]["is_unresolved"], filled["4"]["resolution_time_hours"]) == (0, -1.0)
    labels = {r["ticket_id"]: r["escalated"] for r in ft.proxy_label(df).collect()}
    assert labels == {"1": 1, "2": 0, "3": 0, "4": 0}


def test_combined_text_rules(spark):
    df = tickets(spark, [
        {"ticket_id": "1"},
        {"ticket_id": "2", "initial_message": "  Hi\t", "agent_first_reply": "", "resolution_summary": "Done \n"},
        {"ticket_id": "3", "initial_message": "　 ", "agent_first_reply": " ", "resolution_summary": " "},
    ])
    got = {r["ticket_id"]: r["combined_text"] for r in ft.combine_text(df).collect()}
    assert got["1"] == "unresolved"
    assert got["2"] == "Hi\t  Done"
    assert got["3"] == "no text available"


def test_priority_and_serving_codes(spark):
    df = tickets(spark, [{"ticket_id": str(i), "priority": p, "sla_plan": s, "customer_segment": c}
                         for i, (p, s, c) in enumerate([("low", "gold", "education"), ("High", "premium", None),
                                                        (" high", "standard", "small_business"),
                                                        ("critical", None, "enterprise"), (None, "platinum", "x")])])
    codes = [r["priority_code"] for r in ft.ordinal_encode(df).orderBy("ticket_id").collect()]
    assert codes == [1, 2, 2, 2, 2]
    feats = ft.serving_features(df).orderBy("ticket_id").collect()
    assert [r["sla_plan"] for r in feats] == [0.0, 0.0, 2.0, 0.0, 1.0]
    assert [r["customer_segment"] for r in feats] == [0.0, 0.0, 4.0, 1.0, 0.0]


def test_label_encode_fit_and_apply(spark):
    base = spark.createDataFrame([("b", 10), ("a", 2), ("a", None), (None, 2)], "customer_segment string, created_month int")
    d = ft.label_encode_fit(base, ["customer_segment", "created_month"], {"created_month"})
    entries = {(r["column_name"], r["value"]): r["code"] for r in d.collect()}
    assert entries == {("customer_segment", "a"): 0, ("customer_segment", "b"): 1, ("customer_segment", None): 2,
                       ("created_month", "2"): 0, ("created_month", "10"): 1, ("created_month", None): 2}
    new = spark.createDataFrame([("c", 10), (None, None), ("b", 7)], "customer_segment string, created_month int")
    applied = ft.label_encode_apply(new, d, ["customer_segment", "created_month"]).collect()
    assert [(r[0], r[1]) for r in applied] == [(0, 1), (2, 2), (1, 0)]


def test_class_weights_example(spark):
    df = spark.createDataFrame([(0,)] * 900 + [(1,)] * 100, "escalated int")
    got = {r["label"]: r for r in ft.class_weights(df).collect()}
    assert math.isclose(got[0]["weight"], 1000 / 1800) and math.isclose(got[1]["weight"], 5.0)
    assert got[0]["pos_weight"] == got[1]["pos_weight"] == 9.0


def test_stratified_split_sizes_and_determinism(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/tickets.parquet")
    n = raw.count()
    a = ft.stratified_split(raw)
    rows = a.collect()
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for cls in (0, 1):
        members = [r for r in rows if r["escalated"] == cls]
        in_test = [r for r in test if r["escalated"] == cls]
        assert abs(len(in_test) - 0.2 * len(members)) <= 1
    shuffled = raw.orderBy(F.rand(5)).repartition(5)
    b = ft.stratified_split(shuffled)
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in b.collect())
    c = ft.stratified_split(raw, seed=7)
    assert sorted(tuple(r) for r in rows) != sorted(tuple(r) for r in c.collect())


def test_ordered_split_ignores_input_order(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/tickets.parquet")
    n = raw.count()
    a = sorted(tuple(r) for r in ft.ordered_split(raw).collect())
    b = sorted(tuple(r) for r in ft.ordered_split(raw.orderBy(F.rand(1)).repartition(6)).collect())
    assert a == b
    assert sum(1 for r in a if r[1] == "baseline") == math.floor(0.8 * n)


def test_scaler_uses_train_rows_only(spark):
    rows = [("train", float(v)) for v in (1, 2, 3)] + [("test", 100.0)]
    df = spark.createDataFrame(rows, "split string, x double")
    figures = ft.fit_scaler(df.where(F.col("split") == "train"), ["x"]).collect()
    changed = df.union(spark.createDataFrame([("test", -50.0)], "split string, x double"))
    again = ft.fit_scaler(changed.where(F.col("split") == "train"), ["x"]).collect()
    assert figures == again
    scaled = ft.apply_scaler(df, figures).where(F.col("split") == "train").agg(F.avg("x"), F.stddev_pop("x")).first()
    assert math.isclose(scaled[0], 0.0, abs_tol=1e-12) and math.isclose(scaled[1], 1.0)
    const = ft.fit_scaler(spark.createDataFrame([(4.0,), (4.0,)], "x double"), ["x"]).first()
    assert const["std"] == 1.0


def test_creation_time_with_a_trailing_newline_is_junk(spark):
    from riskdesk.functions.calendar import parse_created_at

    made = spark.createDataFrame([("2025-03-04T05:06:07",), ("2025-03-04T05:06:07\n",)], "text string")
    assert [r[0] is None for r in made.select(parse_created_at(F.col("text"))).collect()] == [False, True]


def test_creation_time_is_parsed_once_whatever_uses_it(spark, capsys):
    tickets = spark.createDataFrame([("t1", "2025-11-04T16:20:05")], "ticket_id string, created_at string")
    ft.with_calendar(tickets).where("created_year > 2000 and created_month < 12 and weekday_num < 5").explain()
    assert capsys.readouterr().out.count("RLIKE(") == 1

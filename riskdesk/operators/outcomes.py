"""What scores mean in practice: calibration by band, review capacity and accounts at risk."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.functions import risk
from riskdesk.operators.ordering import with_order_index

CALIBRATION_BANDS = 20


def calibration(scored: DataFrame, bands: int = CALIBRATION_BANDS) -> DataFrame:
    """Observed escalation rate per model and probability band, with the rate of the band's whole risk level.

    Band i holds (i - 1)/bands < p <= i/bands, and band 1 also p = 0. The product p * bands may be rounded across
    an edge, so the band found from it is compared with the edges themselves.
    """
    p = F.col("probability")
    near = F.ceil(p * bands)
    band = near + (p > near / bands).cast("int") - (p <= (near - 1) / bands).cast("int")
    counted = (scored.groupBy("model_name", F.greatest(band, F.lit(1)).cast("int").alias("band"),
                              risk.risk_level(p).alias("risk_level"))
               .agg(F.count(F.lit(1)).alias("ticket_rows"), F.count_if(F.col(S.LABEL) == 1).alias("escalations"),
                    F.avg(p).alias("mean_probability")))
    level = Window.partitionBy("model_name", "risk_level")
    return counted.select(
        "model_name", "band", ((F.col("band") - 1) / bands).alias("lower"), (F.col("band") / bands).alias("upper"),
        "risk_level", "ticket_rows", "escalations", "mean_probability",
        (F.col("escalations") / F.col("ticket_rows")).alias("observed_rate"),
        (F.sum("escalations").over(level) / F.sum("ticket_rows").over(level)).alias("level_rate"))


def review_capacity(daily: DataFrame, scored: DataFrame, share: float = 0.10) -> DataFrame:
    """Escalations caught per day when reviewers see a fixed share of the day's tickets, riskiest first.

    ``daily`` has every dated ticket row (day, label), ``scored`` the same rows with their probability. Only rows above
    the escalation cut are reviewed. A budget grows with its day, so places come from the distributed order
    index: a day that holds much of the table is not ranked in one task.
    """
    per_day = daily.groupBy("day").agg(F.count(F.lit(1)).alias("day_tickets"),
                                       F.count_if(F.col(S.LABEL) == 1).alias("day_escalations"))
    budget = F.ceil(F.lit(Decimal(str(share))) * F.col("day_tickets").cast("decimal(19,0)")).cast("long")
    per_day = per_day.withColumn("budget", budget)
    candidates = scored.where(F.col("probability") > S.ESCALATION_CUT).select("day", "probability", S.KEY, S.LABEL)
    order = [F.col("probability").desc(), F.col(S.KEY).asc(), F.col(S.LABEL).asc()]
    placed = with_order_index(candidates, order, "_place", ["day"])
    # One row per calendar day: safe to broadcast.
    reviewed = (placed.join(F.broadcast(per_day.select("day", "budget")), "day").where(F.col("_place") < F.col("budget"))
                .groupBy("day").agg(F.count(F.lit(1)).alias("reviewed"), F.count_if(F.col(S.LABEL) == 1).alias("caught")))
    none, everything = F.lit(0).cast("long"), Window.partitionBy()
    report = per_day.join(reviewed, "day", "left").withColumns(
        {name: F.coalesce(F.col(name), none) for name in ("reviewed", "caught")})
    rate = lambda part, whole: F.try_divide(part.cast("double"), whole.cast("double"))
    return report.select(
        "day", "day_tickets", "budget", "reviewed", "day_escalations", "caught",
        rate(F.col("caught"), F.col("day_escalations")).alias("caught_share"),
        rate(F.sum("caught").over(everything), F.sum("day_escalations").over(everything)).alias("total_caught_share"))


def accounts_at_risk(scored: DataFrame) -> DataFrame:
    """Per customer: tickets, flagged and escalated ones, and the riskiest ticket with its level.

    Rows of a customer that share a ticket_id are one ticket, with the highest probability and label among them.
    Both groupings are pre-aggregated in every task, so a customer with very many tickets costs no more.
    """
    tickets = scored.groupBy("customer_id", S.KEY).agg(F.max("probability").alias("p"), F.max(S.LABEL).alias(S.LABEL))
    riskiest = F.min(F.struct((-F.col("p")).alias("order"), F.col(S.KEY)))
    return tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("p") > S.ESCALATION_CUT).alias("flagged"),
        F.count_if(F.col(S.LABEL) == 1).alias("escalated"), F.max("p").alias("max_probability"),
        riskiest[S.KEY].alias("riskiest_ticket")).withColumn("risk_level", risk.risk_level(F.col("max_probability")))

"""Risk bands, rounding and display formats for scores and contributions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskdesk import schema as S


def valid_probability(p: Column) -> Column:
    """The probability with NaN turned into null (NaN compares above every number)."""
    return F.when(~F.isnan(p), p)


def risk_level(p: Column) -> Column:
    """Critical / High / Medium / Low on the unrounded probability; strict cuts."""
    p = valid_probability(p)
    expr = None
    for cut, name in S.RISK_BANDS:
        expr = F.when(p > cut, F.lit(name)) if expr is None else expr.when(p > cut, F.lit(name))
    return expr.when(p.isNotNull(), F.lit(S.RISK_FLOOR))


def escalation_flag(p: Column) -> Column:
    """True when the unrounded probability is above the escalation cut; null for null."""
    p = valid_probability(p)
    return F.when(p.isNotNull(), p > S.ESCALATION_CUT)


def signed_impact(value: Column, places: int = 3) -> Column:
    """Contribution as text: rounded half up, fixed decimals, '+' above 0 and '-' below."""
    magnitude = F.format_string(f"%.{places}f", F.round(F.abs(value), places))
    return (F.when(value > 0, F.concat(F.lit("+"), magnitude))
            .when(value < 0, F.concat(F.lit("-"), magnitude))
            .otherwise(magnitude))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

"""The escalation label and the profiling flags derived from the same columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskdesk import schema as S


def _flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def escalated(sentiment: str = "customer_sentiment", csat: str = "csat_score",
              status: str = "status") -> Column:
    """Proxy label: negative sentiment, CSAT at most 2 and an unresolved-looking status."""
    return _flag(F.col(sentiment).isin(S.NEGATIVE_SENTIMENTS)
                 & (F.col(csat) <= S.ESCALATION_MAX_CSAT)
                 & F.col(status).isin(S.ESCALATION_STATUSES))


def indicator_flags() -> dict[str, Column]:
    """Five 0/1 profiling flags; they restate the label's inputs so they are never features."""
    sentiment, status = F.col("customer_sentiment"), F.col("status")
    return {
        "positive_sentiment": _flag(sentiment.isin(S.POSITIVE_SENTIMENTS)),
        "negative_sentiment": _flag(sentiment.isin(S.NEGATIVE_SENTIMENTS)),
        "closed_no_action": _flag(status == "closed_no_action"),
        "resolved": _flag(status == "resolved"),
        "open_or_hold": _flag(status.isin("open", "on_hold")),
    }

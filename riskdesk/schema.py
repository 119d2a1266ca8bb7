"""The declared ticket schema: columns, types, roles and the model's feature order."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 ticket columns in declared order with their Spark types.
TICKET_COLUMNS: list[tuple[str, str]] = [
    ("ticket_id", "string"),
    ("created_at", "string"),
    ("customer_id", "string"),
    ("customer_segment", "string"),
    ("channel", "string"),
    ("product_area", "string"),
    ("issue_type", "string"),
    ("priority", "string"),
    ("status", "string"),
    ("sla_plan", "string"),
    ("initial_message", "string"),
    ("agent_first_reply", "string"),
    ("resolution_summary", "string"),
    ("resolution_time_hours", "double"),
    ("reopened", "bigint"),
    ("customer_sentiment", "string"),
    ("csat_score", "bigint"),
    ("has_attachment", "bigint"),
    ("platform", "string"),
    ("region", "string"),
]
TICKET_COLUMN_NAMES = [name for name, _ in TICKET_COLUMNS]

_SPARK_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType()}
TICKET_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in TICKET_COLUMNS])

# Column roles.
NUMERICAL_COLUMNS = ["resolution_time_hours", "reopened", "csat_score", "has_attachment"]
CATEGORICAL_COLUMNS = [n for n in TICKET_COLUMN_NAMES if n not in NUMERICAL_COLUMNS]
LABEL_DEFINING_COLUMNS = ["customer_sentiment", "csat_score", "status"]
STRING_COLUMNS = [n for n, t in TICKET_COLUMNS if t == "string"]
TEXT_COLUMNS = ["initial_message", "agent_first_reply", "resolution_summary"]

# Low-cardinality columns profiled against the label.
GROUP_COLUMNS = ["customer_segment", "channel", "product_area", "issue_type", "priority",
                 "status", "sla_plan", "customer_sentiment", "platform", "region"]

LABEL = "escalated"
KEY = "ticket_id"

# Label rule: sentiment, satisfaction and status values that mark an escalation.
NEGATIVE_SENTIMENTS = ["negative", "very_negative"]
POSITIVE_SENTIMENTS = ["positive", "very_positive"]
ESCALATION_STATUSES = ["closed_no_action", "open", "on_hold"]
ESCALATION_MAX_CSAT = 2

# Priority ordinal codes; anything else takes UNKNOWN_PRIORITY_CODE.
PRIORITY_CODES = {"low": 1, "medium": 2, "high": 3, "urgent": 4}
UNKNOWN_PRIORITY_CODE = 2

# Serving code lists: the known values of each encoded column in sorted order.
SERVING_CATEGORIES: dict[str, list[str]] = {
    "customer_segment": ["education", "enterprise", "individual", "non_profit", "small_business"],
    "product_area": ["analytics_dashboard", "api_integration", "billing", "data_export",
                     "login_auth", "mobile_app", "notifications"],
    "issue_type": ["account_access", "billing_problem", "bug", "feature_request", "how_to",
                   "other", "performance", "security_concern"],
    "sla_plan": ["gold", "platinum", "standard"],
}
ENCODED_COLUMNS = ["customer_segment", "product_area", "issue_type", "sla_plan"]

# The 12 model features in the order every saved model expects.
FEATURE_NAMES = [
    "customer_segment", "product_area", "issue_type", "priority", "sla_plan",
    "resolution_time_hours", "reopened", "has_attachment", "is_unresolved",
    "created_year", "created_month", "weekday_num",
]
# Features left unscaled by the standard scaler.
UNSCALED_FEATURES = ["priority", "reopened"]
SCALED_FEATURES = [f for f in FEATURE_NAMES if f not in UNSCALED_FEATURES]

# Columns removed before modelling.
LEAKAGE_COLUMNS = ["customer_id", "channel", "region", "platform", "customer_sentiment",
                   "csat_score", "status", "created_at", "created_date", "initial_message",
                   "agent_first_reply", "resolution_summary", "combined_text"]

# Serving request fields.
REQUEST_FIELDS: list[tuple[str, str]] = [
    ("customer_segment", "string"), ("product_area", "string"), ("issue_type", "string"),
    ("priority", "string"), ("status", "string"), ("sla_plan", "string"),
    ("initial_message", "string"), ("agent_first_reply", "string"),
    ("resolution_summary", "string"), ("resolution_time_hours", "double"),
    ("reopened", "bigint"), ("customer_sentiment", "string"), ("csat_score", "bigint"),
    ("has_attachment", "bigint"), ("platform", "string"), ("region", "string"),
    ("created_at", "string"),
]
REQUIRED_REQUEST_FIELDS = ["customer_segment", "product_area", "issue_type", "priority", "status",
                           "sla_plan", "initial_message", "agent_first_reply", "platform",
                           "created_at"]
REQUEST_DEFAULTS = {"reopened": 0, "has_attachment": 0, "csat_score": 3,
                    "customer_sentiment": "neutral"}

# Risk bands on the escalation probability (strictly above each cut).
RISK_BANDS = [(0.75, "Critical"), (0.50, "High"), (0.20, "Medium")]
RISK_FLOOR = "Low"
ESCALATION_CUT = 0.5

# Default random seed and split shares.
SEED = 42
TEST_SHARE = 0.2
BASELINE_SHARE = 0.8

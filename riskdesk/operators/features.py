"""Label, cleaning and feature operators over the ticket table.

Every operator keeps one output row per input row (repeats included) and
carries ``ticket_id`` so that features, labels, text and vectors are matched
by key, never by position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.functions import calendar, encoding, labels, text
from riskdesk.functions.once import worked_out_once
from riskdesk.operators.ordering import with_first_rows

# Dictionaries and scaler figures up to this many entries are applied as literal
# maps inside the projection; larger ones are joined by key.
LITERAL_LOOKUP_LIMIT = 50_000


def _missing(col: str) -> Column:
    return F.col(col).isNull() | F.isnan(F.col(col))


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn(S.LABEL, labels.escalated())


def proxy_label(df: DataFrame) -> DataFrame:
    """ticket_id and the 0/1 escalation label."""
    return df.select(S.KEY, labels.escalated().alias(S.LABEL))


def fill_missing(df: DataFrame) -> DataFrame:
    """Summary defaults to 'unresolved'; missing hours (null or NaN) are flagged, then set to -1."""
    return df.select(
        S.KEY,
        F.coalesce(F.col("resolution_summary"), F.lit(text.UNRESOLVED)).alias("resolution_summary"),
        _missing("resolution_time_hours").cast("int").alias("is_unresolved"),
        F.when(_missing("resolution_time_hours"), F.lit(-1.0))
        .otherwise(F.col("resolution_time_hours")).alias("resolution_time_hours"),
    )


def with_filled(df: DataFrame) -> DataFrame:
    """fill_missing applied in place, keeping every other column."""
    return (df.withColumn("is_unresolved", _missing("resolution_time_hours").cast("int"))
            .withColumn("resolution_time_hours",
                        F.when(_missing("resolution_time_hours"), F.lit(-1.0))
                        .otherwise(F.col("resolution_time_hours")))
            .withColumn("resolution_summary",
                        F.coalesce(F.col("resolution_summary"), F.lit(text.UNRESOLVED))))


def with_calendar(df: DataFrame, source: str = "created_at") -> DataFrame:
    out = df.withColumn("created_ts", worked_out_once(calendar.parse_created_at(F.col(source))))
    for name, expr in calendar.calendar_columns(F.col("created_ts")).items():
        out = out.withColumn(name, expr)
    return out


def calendar_features(df: DataFrame) -> DataFrame:
    """Parsed creation time with date, year, month, month name and Monday-0 weekday."""
    return with_calendar(df.select(S.KEY, "created_at")).select(
        S.KEY, "created_ts", "created_date", "created_year", "created_month", "month_name",
        "weekday_num")


def combine_text(df: DataFrame) -> DataFrame:
    return df.select(S.KEY, text.combined_text().alias("combined_text"))


def indicator_flags(df: DataFrame) -> DataFrame:
    return df.select(S.KEY, *[expr.alias(name) for name, expr in labels.indicator_flags().items()])


def ordinal_encode(df: DataFrame) -> DataFrame:
    return df.select(S.KEY, encoding.priority_code().alias("priority_code"))


def drop_leakage(df: DataFrame) -> DataFrame:
    """Model inputs only: the key, the unencoded features and the label."""
    prepared = with_calendar(with_filled(with_label(df)))
    kept = [S.KEY, "customer_segment", "product_area", "issue_type", "priority", "sla_plan",
            "resolution_time_hours", "reopened", "has_attachment", "is_unresolved",
            "created_year", "created_month", "weekday_num", S.LABEL]
    return prepared.drop(*S.LEAKAGE_COLUMNS).select(*kept)


def serving_feature_columns() -> dict[str, Column]:
    """The 12 unscaled model features as double expressions over raw ticket columns."""
    ts = calendar.parse_created_at(F.col("created_at"))
    parts = calendar.calendar_columns(ts)
    hours_missing = _missing("resolution_time_hours")
    cols = {
        "customer_segment": encoding.serving_code("customer_segment"),
        "product_area": encoding.serving_code("product_area"),
        "issue_type": encoding.serving_code("issue_type"),
        "priority": encoding.priority_code(),
        "sla_plan": encoding.serving_code("sla_plan"),
        "resolution_time_hours": F.when(hours_missing, F.lit(-1.0)).otherwise(F.col("resolution_time_hours")),
        "reopened": F.coalesce(F.col("reopened"), F.lit(0)),
        "has_attachment": F.coalesce(F.col("has_attachment"), F.lit(0)),
        "is_unresolved": hours_missing.cast("int"),
        "created_year": parts["created_year"],
        "created_month": parts["created_month"],
        "weekday_num": parts["weekday_num"],
    }
    return {name: cols[name].cast("double") for name in S.FEATURE_NAMES}


def serving_features(df: DataFrame, keep: list[str] | None = None, key: str = S.KEY) -> DataFrame:
    """The key (plus ``keep`` columns) and the 12 features in model order."""
    keep = [c for c in (keep or []) if c != key]
    return df.select(key, *keep, *[e.alias(n) for n, e in serving_feature_columns().items()])


# ---------------------------------------------------------------------------
# Fitted code dictionaries
# ---------------------------------------------------------------------------

DICTIONARY_COLUMNS = ["customer_segment", "product_area", "issue_type", "sla_plan", "created_month"]
_NUMERIC_DICTIONARY = {"created_month"}


def label_encode_fit(df: DataFrame, columns: list[str] | None = None,
                     numeric: set[str] | None = None) -> DataFrame:
    """Code dictionaries: sorted distinct values get 0..k-1 and null, when present, gets k.

    Text sorts by code point; numeric columns sort by number and are written
    as decimal text. Input needs the columns themselves (created_month from
    calendar_features). One aggregation over the distinct values, which are as
    few as the column's cardinality.
    """
    columns = columns or DICTIONARY_COLUMNS
    numeric = _NUMERIC_DICTIONARY if numeric is None else numeric
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(c).cast("string").alias("value"),
                 (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"))
        for c in columns]))
    distinct = df.select(entries.alias("e")).select("e.*").groupBy("column_name", "value", "num").count()
    order = Window.partitionBy("column_name").orderBy(F.col("num").asc_nulls_last(), F.col("value").asc_nulls_last())
    per_column = Window.partitionBy("column_name")
    known = F.col("value").isNotNull()
    return distinct.select(
        "column_name", "value",
        F.when(known, F.row_number().over(order) - 1)
        .otherwise(F.count("value").over(per_column)).cast("int").alias("code"))


def label_encode_apply(df: DataFrame, dictionary: DataFrame, columns: list[str] | None = None,
                       unseen_code: int = 0) -> DataFrame:
    """Replace each dictionary column with its code; unseen values take ``unseen_code``.

    A null takes the dictionary's null entry when there is one. Small
    dictionaries (checked by count) become literal maps in one projection;
    larger ones are joined per column.
    """
    columns = columns or DICTIONARY_COLUMNS
    size = dictionary.count()
    if size <= LITERAL_LOOKUP_LIMIT:
        entries = dictionary.collect()
        out = df
        for c in columns:
            known = {r["value"]: r["code"] for r in entries if r["column_name"] == c and r["value"] is not None}
            null_codes = [r["code"] for r in entries if r["column_name"] == c and r["value"] is None]
            value = F.col(c).cast("string")
            lookup = encoding._literal_map(known)[value] if known else F.lit(None).cast("int")
            null_code = F.lit(null_codes[0] if null_codes else unseen_code)
            out = out.withColumn(c, F.when(value.isNull(), null_code)
                                 .otherwise(F.coalesce(lookup, F.lit(unseen_code))).cast("int"))
        return out
    out = df
    for c in columns:
        d = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = (out.join(d, out[c].cast("string").eqNullSafe(d[f"_v_{c}"]), "left")
               .withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.lit(unseen_code)).cast("int"))
               .drop(f"_v_{c}", f"_c_{c}"))
    return out


# ---------------------------------------------------------------------------
# Class weights and scaling
# ---------------------------------------------------------------------------

def class_weights(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Balanced weight n / (2 count) per class and the negative-to-positive ratio."""
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    n = F.sum("count").over(everything)
    pos = F.sum(F.when(F.col("label") == 1, F.col("count"))).over(everything)
    neg = F.sum(F.when(F.col("label") == 0, F.col("count"))).over(everything)
    return counts.select(
        "label", "count",
        (n / (F.lit(2.0) * F.col("count"))).alias("weight"),
        F.try_divide(neg.cast("double"), pos.cast("double")).alias("pos_weight"))


def fit_scaler(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Mean and population deviation of each column over its non-null values; 0 becomes 1."""
    columns = columns or S.SCALED_FEATURES
    stats = df.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("std")).alias(c)
                     for c in columns])
    figures = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}.mean").alias("mean"),
                 F.when(F.col(f"{c}.std") == 0, F.lit(1.0)).otherwise(F.col(f"{c}.std")).alias("std"))
        for c in columns]))
    return stats.select(figures.alias("f")).select("f.*")


def apply_scaler(df: DataFrame, figures: DataFrame | list) -> DataFrame:
    """(value - mean) / std per fitted feature; nulls stay null. Figures are one row per feature."""
    rows = figures.collect() if isinstance(figures, DataFrame) else figures
    out = df
    for r in rows:
        mean = r["mean"] if r["mean"] is not None else 0.0
        std = r["std"] if r["std"] is not None else 1.0
        out = out.withColumn(r["feature"], ((F.col(r["feature"]) - F.lit(mean)) / F.lit(std)).cast("double"))
    return out


# ---------------------------------------------------------------------------
# Splits
# ---------------------------------------------------------------------------

def baseline_size(n: int, share: float = S.BASELINE_SHARE) -> int:
    """Rows on the baseline side for a table of n rows."""
    return math.floor(share * n)


def ordered_sides(df: DataFrame, share: float = S.BASELINE_SHARE,
                  time_col: str = "created_at", side_col: str = "side", n: int | None = None) -> DataFrame:
    """Add ``side``: baseline for the first floor(share n) rows in creation order, else current.

    Order: parsed creation time (unparseable last), then ticket_id. Only these keys are sorted, over all tasks.
    """
    n = df.count() if n is None else n
    keys = [calendar.parse_created_at(F.col(time_col)).cast("string"), F.col(S.KEY)]
    split = with_first_rows(df, keys, {None: baseline_size(n, share)}, "_first")
    return split.withColumn(side_col, F.when(F.col("_first"), F.lit("baseline")).otherwise(F.lit("current"))).drop("_first")


def ordered_split(df: DataFrame, share: float = S.BASELINE_SHARE) -> DataFrame:
    return ordered_sides(df.select(S.KEY, "created_at"), share).select(S.KEY, "side")


def _row_fingerprint(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def stratified_sides(df: DataFrame, label: str = S.LABEL, seed: int = S.SEED,
                     test_share: float = S.TEST_SHARE, split_col: str = "split") -> DataFrame:
    """Add ``split``: test for ceil(test_share n) rows chosen per class by a seeded hash, else train.

    Each row's place in its class is fixed by hashes of (seed, ticket_id) and
    of the whole row, so the assignment depends only on the seed and the rows,
    not on partitioning or order. All classes but the largest take
    ceil(share x count) test rows and the largest takes the remainder, which
    keeps every class within one row of its share.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    total_test = math.ceil(round(test_share * n, 9))
    classes = sorted(counts, key=lambda c: (counts[c], str(c)))
    quota = {}
    for c in classes[:-1]:
        quota[c] = min(counts[c], math.ceil(round(test_share * counts[c], 9)))
    if classes:
        quota[classes[-1]] = max(0, total_test - sum(quota.values()))
    split = with_first_rows(df, [F.xxhash64(F.lit(seed), F.col(S.KEY))], quota, "_first", label)
    return split.withColumn(split_col, F.when(F.col("_first"), F.lit("test")).otherwise(F.lit("train"))).drop("_first")


def stratified_split(df: DataFrame, seed: int = S.SEED, test_share: float = S.TEST_SHARE) -> DataFrame:
    labelled = df.select(S.KEY, labels.escalated().alias(S.LABEL), _row_fingerprint(df).alias("_row"))
    return stratified_sides(labelled, S.LABEL, seed, test_share).select(S.KEY, S.LABEL, "split")

"""Profiling aggregations over the ticket table.

Each report is built from one or two aggregations over a long (column, value)
view of the table instead of one pass per column: ``stack`` turns the
columns into rows inside the scan's stage, and partial aggregation combines
them before the shuffle, so a hot value (a customer holding a tenth of all
tickets) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.functions import labels, text
from riskdesk.operators.features import serving_feature_columns
from riskdesk.operators.ordering import with_running_totals


def _present(df: DataFrame, columns: list[str]) -> list[str]:
    return [c for c in columns if c in df.columns]


def _long(df: DataFrame, columns: list[str], value_type: str = "string") -> DataFrame:
    """(column_name, value) rows, one per input row and column."""
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
        for c in columns]))
    return df.select(entries.alias("_e")).select("_e.*")


def _numeric_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for numeric columns, nulls, NaN and infinities dropped."""
    long = _long(df, columns, "double")
    v = F.col("value")
    return long.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))


def _nan_free_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for numeric columns with null and NaN dropped (infinities kept)."""
    long = _long(df, columns, "double")
    v = F.col("value")
    return long.where(v.isNotNull() & ~F.isnan(v))


def _null_count(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    missing = F.col(c).isNull()
    if dtype in ("double", "float"):
        missing = missing | F.isnan(F.col(c))
    return F.count_if(missing)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type, numeric or categorical, nulls (NaN counted) and share."""
    types = df.dtypes
    stats = df.agg(F.count(F.lit(1)).alias("_n"),
                   *[_null_count(df, c).alias(f"_null_{i}") for i, (c, _) in enumerate(types)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(t).alias("data_type"),
                 F.lit("numeric" if t in ("double", "bigint", "int", "float", "smallint", "tinyint")
                       or t.startswith("decimal") else "categorical").alias("kind"),
                 F.col(f"_null_{i}").alias("null_count"))
        for i, (c, t) in enumerate(types)]))
    return stats.select("_n", rows.alias("r")).select(
        "r.column_name", F.col("r.position").cast("int").alias("position"), "r.data_type", "r.kind",
        F.col("_n").alias("row_count"), F.col("r.null_count").cast("long").alias("null_count"),
        F.try_divide(F.col("r.null_count") * 100.0, F.col("_n").cast("double")).alias("null_pct"))


def value_counts(df: DataFrame, columns: list[str] | None = None, top_n: int = 10,
                 wide_at: int = 200) -> DataFrame:
    """Frequencies per value; columns with ``wide_at`` or more distinct values keep the top ``top_n``.

    Per-(column, value) counts are partially aggregated before the shuffle.
    Per-column totals come from a second small aggregation, so no window
    ever spans all values of a column: narrow columns are ranked within at
    most ``wide_at`` values, and wide ones (one customer holding many
    tickets among millions of customers) go through a row_number <= top_n
    filter that Spark plans as a per-task group limit before the shuffle.
    """
    columns = columns or _present(df, S.STRING_COLUMNS)
    counts = (_long(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_distinct"),
                                               F.sum("count").alias("_total"))
    # One row per column: safe to broadcast.
    sized = counts.join(F.broadcast(totals), "column_name")
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    narrow = (sized.where(F.col("_distinct") < wide_at)
              .withColumn("rank", F.row_number().over(order).cast("int")))
    wide = (sized.where(F.col("_distinct") >= wide_at)
            .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top_n))
    out = narrow.unionByName(wide)
    return out.select("column_name", "value", "count", (F.col("count") / F.col("_total")).alias("share"), "rank")


def exact_quantiles(values: DataFrame, probs: list[float], names: list[str] | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (position p (n - 1)), per column.

    ``values`` is a long (column_name, value) table. Values are counted per
    distinct value, the counts get distributed running totals, and only the
    rows holding the needed order statistics (two per quantile and column)
    are read back, so no task ever holds all values of a column.
    """
    spark = values.sparkSession
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).cache()
    sizes = {r[0]: r[1] for r in counts.groupBy("column_name").agg(F.sum("n")).collect()}
    wanted = {}
    for column, n in sizes.items():
        for p in probs:
            pos = p * (n - 1)
            wanted.setdefault(column, set()).update({int(pos // 1), int(-(-pos // 1))})
    picked = {}
    if wanted:
        running = with_running_totals(counts, [F.col("value").asc()], ["n"], ["column_name"], prefix="cum_")
        cond = None
        for column, ranks in wanted.items():
            for r in ranks:
                c = ((F.col("column_name") == column) & (F.col("cum_n") - F.col("n") <= r) & (F.col("cum_n") > r))
                cond = c if cond is None else cond | c
        for row in running.where(cond).select("column_name", "value", "n", "cum_n").collect():
            for r in wanted[row["column_name"]]:
                if row["cum_n"] - row["n"] <= r < row["cum_n"]:
                    picked[(row["column_name"], r)] = row["value"]
    counts.unpersist()
    rows = []
    for column in (names or sorted(sizes)):
        n = sizes.get(column, 0)
        out = [column]
        for p in probs:
            if not n:
                out.append(None)
                continue
            pos = p * (n - 1)
            lo, hi = picked[(column, int(pos // 1))], picked[(column, int(-(-pos // 1)))]
            out.append(lo + (pos - pos // 1) * (hi - lo))
        rows.append(tuple(out))
    fields = ", ".join(f"q{i} double" for i in range(len(probs)))
    return spark.createDataFrame(rows, f"column_name string, {fields}")


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column (null and NaN left out)."""
    columns = columns or _present(df, S.NUMERICAL_COLUMNS)
    values = _nan_free_values(df, columns)
    stats = values.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(values, [0.25, 0.5, 0.75], columns).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").join(quart, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max")


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per string column."""
    columns = columns or _present(df, S.STRING_COLUMNS)
    row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])
    return _unpivot_one_row(row, columns, "distinct_count", "long")


def approx_distinct_counts(df: DataFrame, columns: list[str] | None = None,
                           relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per string column.

    One sketch per column over the long (column, value) view: tasks build
    partial sketches and only those small sketches are shuffled and merged.
    """
    columns = columns or _present(df, S.STRING_COLUMNS)
    estimates = (_long(df, columns).where(F.col("value").isNotNull())
                 .groupBy("column_name").agg(F.approx_count_distinct("value", relative_sd).alias("_n")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(estimates, "column_name", "left").select(
        "column_name", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("distinct_estimate"))


def _unpivot_one_row(row: DataFrame, columns: list[str], value_name: str, value_type: str) -> DataFrame:
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias(value_name))
        for c in columns]))
    return row.select(entries.alias("e")).select("e.*")


def approx_quartiles(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from Greenwald-Khanna summaries; rank error about 1 / accuracy."""
    columns = columns or _present(df, S.NUMERICAL_COLUMNS)
    values = _nan_free_values(df, columns)
    stats = values.groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def label_balance(df: DataFrame) -> DataFrame:
    """Rows, positives, negatives, positive rate and negatives per positive."""
    label = labels.escalated()
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(label == 1).alias("positives"),
                  F.count_if(label == 0).alias("negatives")).select(
        "rows", "positives", "negatives",
        F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")).alias("positive_rate"),
        F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")).alias("imbalance_ratio"))


def rate_by_group(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Escalation rate per value of each group column, all columns in one aggregation."""
    columns = columns or _present(df, S.GROUP_COLUMNS)
    labelled = df.select(*columns, labels.escalated().alias(S.LABEL))
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    long = labelled.select(S.LABEL, entries.alias("e")).select("e.*", S.LABEL)
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("tickets"), F.sum(S.LABEL).cast("long").alias("escalated"))
            .withColumn("escalation_rate", F.col("escalated") / F.col("tickets")))


def escalation_rate_by_priority(df: DataFrame) -> DataFrame:
    """Escalation rate per raw priority value as written; null priority left out."""
    return (df.where(F.col("priority").isNotNull())
            .groupBy("priority")
            .agg(F.count(F.lit(1)).alias("tickets"), F.sum(labels.escalated()).cast("long").alias("escalated"))
            .withColumn("escalation_rate", F.col("escalated") / F.col("tickets")))


def histogram(df: DataFrame, columns: list[str] | None = None, bins: int = 40) -> DataFrame:
    """Equal-width bins per numeric column; the last bin also holds the maximum; empty bins kept."""
    columns = columns or _present(df, S.NUMERICAL_COLUMNS)
    values = _numeric_values(df, columns)
    ranges = values.groupBy("column_name").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    ranges = ranges.select(
        "column_name",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    # One row per numeric column: safe to broadcast.
    w = (F.col("hi") - F.col("lo")) / bins
    binned = (values.join(F.broadcast(ranges), "column_name")
              .select("column_name", F.least(F.floor((F.col("value") - F.col("lo")) / w),
                                             F.lit(bins - 1)).cast("int").alias("bin")))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * (F.col("hi") - F.col("lo")) / bins).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Quartiles, whiskers at the last values inside 1.5 IQR, and outlier counts per column."""
    columns = columns or _present(df, S.NUMERICAL_COLUMNS)
    values = _nan_free_values(df, columns)
    quart = exact_quantiles(values, [0.25, 0.5, 0.75], columns).where(F.col("q0").isNotNull()).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = quart.select("*", (F.col("q3") - F.col("q1")).alias("iqr")).select(
        "*", (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"), (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"))
    # One row per numeric column: safe to broadcast.
    v, lo, hi = F.col("value"), F.col("_lo"), F.col("_hi")
    tails = values.join(F.broadcast(fences.select("column_name", "_lo", "_hi")), "column_name").groupBy(
        "column_name").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"), F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if(v < lo).alias("outliers_low"), F.count_if(v > hi).alias("outliers_high"))
    return fences.join(tails, "column_name").select(
        "column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("outliers_low").cast("long"), F.col("outliers_high").cast("long"))


def skewness(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bias-adjusted sample skewness sqrt(n(n-1))/(n-2) m3/m2^1.5; 0 for constant, null below 3."""
    columns = columns or _present(df, S.NUMERICAL_COLUMNS)
    values = _nan_free_values(df, columns)
    moments = values.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"))
    central = values.join(F.broadcast(moments), "column_name").groupBy("column_name", "n").agg(
        F.avg(F.pow(F.col("value") - F.col("mean"), 2)).alias("m2"),
        F.avg(F.pow(F.col("value") - F.col("mean"), 3)).alias("m3"))
    n = F.col("n").cast("double")
    skew = (F.when(F.col("n") < 3, F.lit(None).cast("double"))
            .when(F.col("m2") == 0, F.lit(0.0))
            .otherwise(F.sqrt(n * (n - 1)) / (n - 2) * F.col("m3") / F.pow(F.col("m2"), 1.5)))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(central, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), skew.alias("skew"))


def duplicate_rows(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """Exact-copy rows and repeated keys.

    Each row is reduced to its key and a SHA-256 digest of all its values
    (serialised as JSON, so null equals null, NaN equals NaN and text is
    compared exactly); only these short pairs are shuffled, after partial
    aggregation folds copies map-side.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)
    per_row = df.select(F.col(key).alias("_key"), digest.alias("_digest")).groupBy("_key", "_digest").agg(
        F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy("_key").agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    return per_key.agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.sum("_versions").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("_keys"),
        F.count_if(F.col("_versions") >= 2).cast("long").alias("conflicting_ticket_ids"),
    ).select(
        F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).alias("distinct_rows"),
        F.coalesce(F.col("row_count") - F.col("distinct_rows"), F.lit(0)).alias("duplicate_rows"),
        F.coalesce(F.col("row_count") - F.col("_keys"), F.lit(0)).alias("duplicate_ticket_ids"),
        F.coalesce(F.col("conflicting_ticket_ids"), F.lit(0)).alias("conflicting_ticket_ids"))


def _pearson_aggs(x: Column, y: Column, prefix: str) -> list[Column]:
    both = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    xs, ys = F.when(both, x), F.when(both, y)
    return [F.count_if(both).alias(f"{prefix}_n"), F.regr_sxy(ys, xs).alias(f"{prefix}_sxy"),
            F.regr_sxx(ys, xs).alias(f"{prefix}_sxx"), F.regr_syy(ys, xs).alias(f"{prefix}_syy")]


def _pearson(prefix: str) -> Column:
    sxx, syy, sxy, n = (F.col(f"{prefix}_{s}") for s in ("sxx", "syy", "sxy", "n"))
    r = sxy / F.sqrt(sxx * syy)
    return (F.when((n < 2) | (sxx <= 0) | (syy <= 0), F.lit(None).cast("double"))
            .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, in one aggregation."""
    columns = columns or _present(df, S.NUMERICAL_COLUMNS)
    variables = columns + [S.LABEL]
    src = df.select(*[F.col(c).cast("double").alias(c) for c in columns],
                    labels.escalated().cast("double").alias(S.LABEL))
    pairs = [(i, j) for i in range(len(variables)) for j in range(i, len(variables))]
    stats = src.agg(*[a for i, j in pairs for a in _pearson_aggs(F.col(variables[i]), F.col(variables[j]), f"p{i}_{j}")])
    rows = []
    for i, x in enumerate(variables):
        for j, y in enumerate(variables):
            a, b = min(i, j), max(i, j)
            rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                 F.col(f"p{a}_{b}_n").cast("long").alias("pairs"),
                                 _pearson(f"p{a}_{b}").alias("correlation")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def target_correlation(df: DataFrame, top_n: int = 20) -> DataFrame:
    """Signed Pearson correlation of each serving feature with the label, top by magnitude."""
    feats = serving_feature_columns()
    src = df.select(*[e.alias(n) for n, e in feats.items()], labels.escalated().cast("double").alias(S.LABEL))
    stats = src.agg(*[a for i, n in enumerate(S.FEATURE_NAMES)
                      for a in _pearson_aggs(F.col(n), F.col(S.LABEL), f"f{i}")])
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.lit(i).alias("_idx"), _pearson(f"f{i}").alias("correlation"))
        for i, n in enumerate(S.FEATURE_NAMES)]))
    ranked = stats.select(rows.alias("r")).select("r.*").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.abs("correlation").desc_nulls_last(), "_idx")).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("feature", "correlation", "rank")


def word_count_stats(df: DataFrame) -> DataFrame:
    """Word-count summary per text column and for the combined text."""
    src = df.select(*[F.col(c) for c in S.TEXT_COLUMNS], text.combined_text().alias("combined_text"))
    columns = S.TEXT_COLUMNS + ["combined_text"]
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), text.word_count(F.col(c)).alias("words")) for c in columns]))
    # Word counting is the costly part; the (column, count) rows are small and
    # feed both the summary and the median, so they are computed once.
    long = src.select(entries.alias("e")).select("e.*").persist()
    w = F.col("words")
    stats = long.groupBy("column_name").agg(
        F.count(w).alias("texts"), F.count_if(w == 0).alias("empty_texts"),
        F.avg(w).alias("mean_words"), F.stddev_samp(w).alias("std_words"),
        F.min(w).cast("long").alias("min_words"), F.max(w).cast("long").alias("max_words"))
    medians = exact_quantiles(long.where(w.isNotNull()).select("column_name", w.cast("double").alias("value")),
                              [0.5], columns).select("column_name", F.col("q0").alias("median_words"))
    return stats.join(medians, "column_name", "left").select(
        "column_name", "texts", "empty_texts", "mean_words", "std_words", "min_words", "median_words", "max_words")

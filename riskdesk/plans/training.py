"""The training stages: ingest, validate, transform, train tabular models, embed, fuse.

Each stage reads and writes keyed tables in the run's folder, so a stage can
be rerun alone and downstream stages never depend on row order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk import schema as S
from riskdesk.functions import encoding, text
from riskdesk.operators import drift as dr
from riskdesk.operators import encoder as en
from riskdesk.operators import evaluation as ev
from riskdesk.operators import features as ft
from riskdesk.operators import models as md
from riskdesk.operators import text as tx
from riskdesk.operators import validation as va
from riskdesk.plans.runs import Run
from riskdesk.sources import jdbc, stores


class ValidationFailed(RuntimeError):
    """The ticket table misses required columns."""


class AlignmentFailed(RuntimeError):
    """Feature rows and text vectors do not match one to one by key."""


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------

def ingest_snapshot(spark: SparkSession, run: Run, table: str = "tickets", url: str | None = None) -> DataFrame:
    """Read the whole ticket table from the database and write it as the run's raw snapshot.

    Returns one row: snapshot_path, row_count (from the written files' footers) and column_count.
    """
    tickets = jdbc.read_tickets_table(spark, table, url)
    path = run.path("ingestion", "raw_snapshot")
    stores.write_snapshot(tickets, path)
    rows = spark.read.parquet(path).count()
    return spark.createDataFrame([(path, rows, len(tickets.columns))],
                                 "snapshot_path string, row_count bigint, column_count int")


# ---------------------------------------------------------------------------
# Validate
# ---------------------------------------------------------------------------

def validation_summary(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one-row verdict, drift report) for a ticket table."""
    spark = tickets.sparkSession
    missing = [n for n in S.TICKET_COLUMN_NAMES if n not in tickets.columns]
    quality = va.validate_quality(tickets).collect()
    all_null = [r["column_name"] for r in quality if r["all_null"]]
    schema_ok = not missing
    quality_ok = not [n for n in missing if n in S.NUMERICAL_COLUMNS + S.CATEGORICAL_COLUMNS + S.LABEL_DEFINING_COLUMNS]
    present_numeric = [c for c in S.NUMERICAL_COLUMNS if c in tickets.columns]
    if present_numeric and "created_at" in tickets.columns and S.KEY in tickets.columns:
        sided = ft.ordered_sides(tickets.select(S.KEY, "created_at", *present_numeric))
        report = dr.drift_report(dr.sided_statistics(sided, present_numeric)).cache()
        rows = report.collect()
    else:
        report = spark.createDataFrame([], "column_name string, method string, score double, threshold double, "
                                           "drifted boolean, dataset_drift boolean")
        rows = []
    drifted = [r["column_name"] for r in sorted(rows, key=lambda r: S.NUMERICAL_COLUMNS.index(r["column_name"]))
               if r["drifted"]]
    detected = bool(rows and rows[0]["dataset_drift"])
    status = "PASS" if schema_ok and quality_ok else "FAIL"
    verdict = spark.createDataFrame(
        [(status, schema_ok, quality_ok, missing, all_null, detected, drifted)],
        "status string, schema_ok boolean, quality_ok boolean, missing_columns array<string>, "
        "all_null_columns array<string>, drift_detected boolean, drifted_columns array<string>")
    return verdict, report


def validate(tickets: DataFrame, run: Run) -> DataFrame:
    """Write the status, message and drift report to the run; stop the run when status is FAIL."""
    verdict, report = validation_summary(tickets)
    row = verdict.collect()[0]
    message = (f"missing columns: {row['missing_columns']}; all-null columns: {row['all_null_columns']}; "
               f"drift detected: {row['drift_detected']} in {row['drifted_columns']}")
    verdict.withColumn("message", F.lit(message)).write.mode("errorifexists").json(run.path("validation", "status"))
    report.write.mode("errorifexists").parquet(run.path("validation", "drift_report"))
    if row["status"] != "PASS":
        raise ValidationFailed(message)
    return verdict


# ---------------------------------------------------------------------------
# Transform
# ---------------------------------------------------------------------------

@dataclass
class PreparedSet:
    table: DataFrame
    dictionary: DataFrame
    scaler: DataFrame
    path: str | None = None

    def split(self, name: str) -> DataFrame:
        return self.table.where(F.col("split") == name)


def engineered(tickets: DataFrame) -> DataFrame:
    """Label, filled hours, calendar parts and combined text, before encoding."""
    return ft.with_calendar(ft.with_filled(ft.with_label(tickets))).withColumn(
        "combined_text", text.combined_text(summary="resolution_summary"))


def encoded_features(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Key, label, text and the 12 unscaled features of engineered rows, coded with the given dictionaries."""
    double = lambda name: F.col(name).cast("double").alias(name)
    return ft.label_encode_apply(rows, dictionary).select(
        S.KEY, S.LABEL, "combined_text",
        *map(double, ["customer_segment", "product_area", "issue_type"]),
        encoding.priority_code().cast("double").alias("priority"), *map(double, ["sla_plan", "resolution_time_hours"]),
        F.coalesce(F.col("reopened"), F.lit(0)).cast("double").alias("reopened"),
        F.coalesce(F.col("has_attachment"), F.lit(0)).cast("double").alias("has_attachment"),
        *map(double, ["is_unresolved", "created_year", "created_month", "weekday_num"]))


def prepare(tickets: DataFrame, seed: int = S.SEED, test_share: float = S.TEST_SHARE,
            run: Run | None = None) -> PreparedSet:
    """Encoded, split and scaled features with label and text, keyed by ticket_id.

    The summary is filled before the text is combined, so a missing summary
    reads 'unresolved' in training exactly as in serving. Dictionaries are
    fitted on all rows, the scaler on train rows only. The split depends on
    each row's values alone, so the scaler and the written table see the same
    assignment, and ticket text is never shuffled.
    """
    rows = engineered(tickets)
    dictionary = ft.label_encode_fit(rows).cache()
    feats = encoded_features(rows, dictionary)
    split = ft.stratified_sides(feats, S.LABEL, seed, test_share)
    scaler = ft.fit_scaler(split.where(F.col("split") == "train")).cache()
    scaled = ft.apply_scaler(split, scaler).select(
        S.KEY, "split", F.col(S.LABEL).cast("int").alias(S.LABEL), "combined_text", *S.FEATURE_NAMES)
    path = None
    if run is not None:
        path = run.path("transformation", "prepared")
        stores.write_splits(scaled, path)
        dictionary.write.mode("errorifexists").parquet(run.path("transformation", "dictionaries"))
        scaler.write.mode("errorifexists").parquet(run.path("transformation", "scaler"))
        scaled = stores.read_split(tickets.sparkSession, path).select(
            S.KEY, "split", S.LABEL, "combined_text", *S.FEATURE_NAMES)
    return PreparedSet(scaled, dictionary, scaler, path)


# ---------------------------------------------------------------------------
# Tabular models
# ---------------------------------------------------------------------------

def train_model(prepared: PreparedSet, spec: md.ModelSpec, run: Run | None = None,
                feature_cols: list[str] | None = None, seed: int = S.SEED,
                train: DataFrame | None = None, test: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Fit one candidate on train rows, score the test rows, and save it with the run."""
    train = train if train is not None else prepared.split("train")
    test = test if test is not None else prepared.split("test")
    model, params = md.fit(spec, train, feature_cols, seed)
    scored = md.predict(model, test, feature_cols)
    info = {"params": params, "model_path": None}
    if run is not None:
        info["model_path"] = md.save(model, run.path("models", spec.name))
        if spec.kind == "boost":
            run.save(md.boosting_loss_by_round(model, test, feature_cols), "models", f"{spec.name}_holdout_loss")
    return scored, info


def evaluate(scored: DataFrame) -> dict:
    """Rounded accuracy, precision, recall, F1 and AUC of a (label, probability) table."""
    tagged = scored.withColumn("model_name", F.lit("m"))
    metrics = ev.binary_metrics(ev.confusion_matrix(tagged)).collect()[0].asDict()
    auc = ev.roc_auc(tagged).collect()[0]["roc_auc"]
    metrics["roc_auc"] = round(auc, 4) if auc is not None else None
    metrics.pop("model_name", None)
    return metrics


class RecallBelowGate(RuntimeError):
    """No tabular model reaches the required recall; ``recall`` is the best one's."""

    def __init__(self, message: str, recall: float | None = None):
        super().__init__(message)
        self.recall = recall


def train_tabular(prepared: PreparedSet, run: Run | None = None, gate: float = 0.80,
                  specs: list[md.ModelSpec] | None = None, seed: int = S.SEED,
                  enforce: bool = True) -> DataFrame:
    """Fit the candidates on one cached train set, evaluate on test, rank by recall and gate.

    The candidates are fitted at the same time, so that one's small jobs fill the gaps between another's.
    """
    spark = prepared.table.sparkSession
    train = md.model_inputs(prepared.split("train"), S.FEATURE_NAMES).cache()
    test = prepared.split("test").cache()
    train.count(), test.count()

    def candidate(spec: md.ModelSpec) -> tuple[dict, dict]:
        scored, info = train_model(prepared, spec, run, seed=seed, train=train, test=test)
        return evaluate(scored), info

    specs, rows = specs or md.TABULAR_MODELS, []
    with ThreadPoolExecutor(len(specs)) as pool:
        fitted = list(pool.map(inheritable_thread_target(spark)(candidate), specs))
    for spec, (metrics, info) in zip(specs, fitted):
        rows.append((spec.name, metrics["accuracy"], metrics["f1"], metrics["precision"], metrics["recall"],
                     metrics["roc_auc"]))
        if run is not None:
            run.log_model(spec.name, metrics, info["params"], info["model_path"])
    train.unpersist()
    test.unpersist()
    board = spark.createDataFrame(rows, "model_name string, accuracy double, f1 double, precision double, "
                                        "recall double, roc_auc double").orderBy(F.col("recall").desc(),
                                                                                 F.col("roc_auc").desc(),
                                                                                 "model_name")
    best = max(rows, key=lambda r: (r[4] or 0.0, r[5] or 0.0, [-ord(ch) for ch in r[0]])) if rows else None
    if run is not None:
        board.write.mode("errorifexists").parquet(run.path("models", "leaderboard"))
    if enforce and best is not None and (best[4] or 0.0) < gate:
        raise RecallBelowGate(f"best model {best[0]} has recall {best[4]} below {gate}", best[4])
    return board


# ---------------------------------------------------------------------------
# Text vectors and fusion
# ---------------------------------------------------------------------------

def fit_run_encoder(texts: DataFrame, vocab: DataFrame, run: Run, width: int = en.WIDTH) -> Run:
    """Fit a text encoder on the rows' combined_text and save it with the run."""
    counted = run.save(en.count_tokens(texts, vocab), "encoder", "token_counts")
    run.save(en.fit_encoder(counted, vocab, width), "encoder", "directions")
    return run


def encode_with_run(rows: DataFrame, run: Run, keep: list[str] | None = None) -> DataFrame:
    """keep columns and the vector of every row's combined_text by the encoder that the run saved."""
    return en.encode(rows, run.spark.read.parquet(run.path("encoder", "directions")), keep=keep)


def embed_texts(prepared: PreparedSet, vocab: DataFrame, run: Run | None = None, dim: int = tx.EMBEDDING_DIM,
                onnx_model: str | None = None) -> DataFrame:
    """One vector per distinct ticket_id from its combined text, stored with the run.

    A ticket exported in several versions keeps the text of its version
    with the greatest combined text, a deterministic choice; the grouping is
    partially aggregated, so a much-repeated ticket costs one row per task.
    """
    texts = prepared.table.groupBy(S.KEY).agg(F.max("combined_text").alias("combined_text"))
    vectors = tx.embed(tx.tokenize(texts, vocab), dim=dim, onnx_model=onnx_model)
    if run is not None:
        path = run.path("embeddings", "vectors")
        stores.write_embeddings(vectors, path)
        return stores.read_embeddings(prepared.table.sparkSession, path)
    return vectors


def fuse(features: DataFrame, vectors: DataFrame, feature_cols: list[str] | None = None) -> DataFrame:
    """Features followed by the key's vector as fused (12 + d doubles); matched by key, never position."""
    feature_cols = feature_cols or S.FEATURE_NAMES
    joined = features.join(vectors.select(S.KEY, "embedding"), S.KEY, "inner")
    return joined.withColumn("fused", F.concat(F.array(*[F.col(c).cast("double") for c in feature_cols]),
                                               F.col("embedding").cast("array<double>")))


def fused_columns(dim: int, feature_cols: list[str] | None = None) -> list[str]:
    return list(feature_cols or S.FEATURE_NAMES) + [f"emb_{i}" for i in range(dim)]


def train_fusion(prepared: PreparedSet, vectors: DataFrame, run: Run | None = None, seed: int = S.SEED,
                 spec: md.ModelSpec = md.FUSION_MODEL) -> DataFrame:
    """Check alignment, fuse by key, train the served boosted model and score the test rows."""
    alignment = va.check_alignment(prepared.table, vectors).collect()
    if not all(r["aligned"] for r in alignment):
        raise AlignmentFailed(str([r.asDict() for r in alignment]))
    dim = len(vectors.select("embedding").first()["embedding"])
    cols = fused_columns(dim)
    fused = fuse(prepared.table, vectors)
    flat = fused.select(S.KEY, "split", S.LABEL,
                        *[F.col("fused")[i].alias(c) for i, c in enumerate(cols)])
    train = flat.where(F.col("split") == "train").cache()
    test = flat.where(F.col("split") == "test").cache()
    scored, info = train_model(prepared, spec, run, cols, seed, train=train, test=test)
    scored = scored.select(S.KEY, S.LABEL, "probability").cache()
    if run is not None:
        metrics = evaluate(scored)
        run.log_model(spec.name, metrics, info["params"], info["model_path"])
        report = ev.classification_report(ev.confusion_matrix(scored.withColumn("model_name", F.lit(spec.name))))
        report.write.mode("errorifexists").parquet(run.path("fusion", "classification_report"))
    return scored


STAGES = ("ingestion", "validation", "transformation", "tabular", "embedding", "fusion")


def train_end_to_end(spark: SparkSession, run: Run, vocab: DataFrame, table: str = "tickets",
                     url: str | None = None, gate: float = 0.80, enforce_gate: bool = True,
                     dim: int = tx.EMBEDDING_DIM, onnx_model: str | None = None,
                     specs: list[md.ModelSpec] | None = None, fusion: md.ModelSpec = md.FUSION_MODEL) -> DataFrame:
    """Ingest, validate, transform, train the tabular models, embed texts and train fusion.

    Returns one row per stage: position, stage, status (done, failed or skipped) and recall, which the tabular stage (its
    best model's) and the fusion stage have. The rows are saved with the run. When a stage fails, they are saved too; the
    run then stays unfinished and ends with the stage's error.
    """
    outcomes: list[tuple[str, float | None]] = []

    def save_outcomes() -> DataFrame:
        skipped = [("skipped", None)] * (len(STAGES) - len(outcomes))
        rows = [(i, stage, *outcome) for i, (stage, outcome) in enumerate(zip(STAGES, outcomes + skipped), 1)]
        return run.save(spark.createDataFrame(rows, "position int, stage string, status string, recall double").coalesce(1), "stages")

    try:
        snapshot = ingest_snapshot(spark, run, table, url).collect()[0]
        tickets = spark.read.parquet(snapshot["snapshot_path"])
        outcomes.append(("done", None))
        validate(tickets, run)
        outcomes.append(("done", None))
        prepared = prepare(tickets, run=run)
        outcomes.append(("done", None))
        board = train_tabular(prepared, run, gate, specs, enforce=enforce_gate)
        outcomes.append(("done", board.agg(F.max("recall")).first()[0]))
        vectors = embed_texts(prepared, vocab, run, dim, onnx_model)
        outcomes.append(("done", None))
        scored = train_fusion(prepared, vectors, run, spec=fusion)
        outcomes.append(("done", evaluate(scored)["recall"]))
    except Exception as error:
        outcomes.append(("failed", getattr(error, "recall", None)))
        save_outcomes()
        raise
    run.finish()
    return save_outcomes()

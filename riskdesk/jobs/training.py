"""Jobs for the training stages, each in a new run below the shared checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskdesk.jobs.io import TICKETS_TABLE, database_url, load_tickets_to_database
from riskdesk.operators import features as ft
from riskdesk.operators import models as md
from riskdesk.plans import serving
from riskdesk.plans import training as tr
from riskdesk.plans.runs import start_run
from riskdesk.plans.scoring import predict_with_run
from riskdesk.session import checkpoint_root
from riskdesk.sources.tables import read_table, read_tickets


def prepare_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.prepare(read_tickets(spark, base_dir), run=start_run(spark)).table


def validate_ticket_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.validate(read_tickets(spark, base_dir), start_run(spark))


def _train_one(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    run = start_run(spark)
    prepared = tr.prepare(read_tickets(spark, base_dir), run=run)
    scored, _ = tr.train_model(prepared, md.SPECS[name], run)
    return scored


def train_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train_one(spark, base_dir, "Decision_Tree")


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train_one(spark, base_dir, "Random_Forest")


def train_boost_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train_one(spark, base_dir, "XGBoost_Baseline")


def train_boost_tuned(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train_one(spark, base_dir, "XGBoost_Tuned")


def train_boost_balanced(spark: SparkSession, base_dir: str) -> DataFrame:
    return _train_one(spark, base_dir, "LightGBM")


def retrain_and_score(spark: SparkSession, base_dir: str, name: str = "Decision_Tree") -> DataFrame:
    """Train one model on the tickets in a new run, then score every ticket from what that run saved."""
    run = start_run(spark)
    tickets = read_tickets(spark, base_dir)
    tr.train_tabular(tr.prepare(tickets, run=run), run, specs=[md.SPECS[name]], enforce=False)
    run.finish()
    return predict_with_run(tickets, run.root, run.run_id)


def train_tabular_models(spark: SparkSession, base_dir: str, gate: float = 0.80) -> DataFrame:
    run = start_run(spark)
    prepared = tr.prepare(read_tickets(spark, base_dir), run=run)
    return tr.train_tabular(prepared, run, gate)


def embed_ticket_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared sets, then one text vector per ticket from its combined text, stored with the run."""
    run = start_run(spark)
    prepared = tr.prepare(read_tickets(spark, base_dir), run=run)
    return tr.embed_texts(prepared, read_table(spark, base_dir, "wordpiece_vocab"), run)


def fit_text_encoder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticket's vector by a text encoder that is fitted on the tickets' texts and saved with a new run."""
    run = start_run(spark)
    texts = ft.combine_text(read_tickets(spark, base_dir))
    return tr.encode_with_run(texts, tr.fit_run_encoder(texts, read_table(spark, base_dir, "wordpiece_vocab"), run))


def train_end_to_end(spark: SparkSession, base_dir: str, url: str | None = None, gate: float = 0.80) -> DataFrame:
    """The whole run from the database: the tickets are first loaded from a CSV export."""
    load_tickets_to_database(spark, base_dir, url, TICKETS_TABLE)
    run = start_run(spark)
    return tr.train_end_to_end(spark, run, read_table(spark, base_dir, "wordpiece_vocab"), TICKETS_TABLE,
                               database_url(url), gate)


def transform_new_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of the accepted requests by the dictionaries and scaler that preparing the tickets saved."""
    run = start_run(spark)
    tr.prepare(read_tickets(spark, base_dir), run=run)
    return serving.request_features(read_table(spark, base_dir, "ticket_requests"), run).drop("combined_text")


def _served_models(spark: SparkSession, base_dir: str) -> serving.ServedModels:
    """The models of the newest finished run; trains a run first if that has none to serve."""
    root = checkpoint_root(spark)
    return (serving.newest_models(spark, root)
            or serving.train_served_models(read_tickets(spark, base_dir), read_table(spark, base_dir, "wordpiece_vocab"), root))


def serve_trained_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted requests scored by the newest finished run's boosted model on the 12 features."""
    return serving.serve(read_table(spark, base_dir, "ticket_requests"), _served_models(spark, base_dir).tabular)


def serve_fused_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same with that run's model on features and text vectors."""
    return serving.serve(read_table(spark, base_dir, "ticket_requests"), _served_models(spark, base_dir).fused)


def shadow_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both models of that run on every accepted request, to see whose risk changes before switching."""
    return serving.compare_risk(read_table(spark, base_dir, "ticket_requests"), _served_models(spark, base_dir))


def fusion_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """What ticket text adds: the same model on features, on text vectors and on both."""
    return serving.fusion_gain(read_tickets(spark, base_dir), read_table(spark, base_dir, "wordpiece_vocab"), start_run(spark))

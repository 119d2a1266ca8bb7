"""Training runs: one folder per run below the shared checkpoint root, and an append-only run log.

A run id is the start time written day first (DD_MM_YYYY_HH_MM_SS) plus a
short suffix, so runs started in the same second stay apart. Nothing reads
run ids as times: the log carries started_at and finished_at, and the newest
finished run is picked by started_at.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskdesk.session import checkpoint_root

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()), T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("model_name", T.StringType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1", T.DoubleType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()), T.StructField("roc_auc", T.DoubleType()),
    T.StructField("params", T.StringType()), T.StructField("model_path", T.StringType()),
])


@dataclass
class Run:
    spark: SparkSession
    root: str
    run_id: str
    started_at: dt.datetime | None = None

    @property
    def folder(self) -> str:
        return f"{self.root}/runs/{self.run_id}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/run_log"

    def path(self, *parts: str) -> str:
        return "/".join([self.folder, *parts])

    def save(self, table: DataFrame, *parts: str) -> DataFrame:
        """Write a table into the run's folder and return it as read back."""
        path = self.path(*parts)
        table.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def log_model(self, model_name: str, metrics: dict, params: dict | None = None,
                  model_path: str | None = None, finished_at: dt.datetime | None = None) -> None:
        """Append one row for a model to the run log."""
        row = (self.run_id, self.started_at, finished_at, dt.datetime.now().replace(microsecond=0),
               model_name, metrics.get("accuracy"), metrics.get("f1"), metrics.get("precision"),
               metrics.get("recall"), metrics.get("roc_auc"), json.dumps(params or {}, sort_keys=True), model_path)
        self.spark.createDataFrame([row], RUN_LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def finish(self) -> None:
        """Mark the run finished by appending a closing row with finished_at set."""
        self.log_model("_run", {}, finished_at=dt.datetime.now().replace(microsecond=0))


def start_run(spark: SparkSession, root: str | None = None, now: dt.datetime | None = None) -> Run:
    now = (now or dt.datetime.now()).replace(microsecond=0)
    run_id = f"{now.strftime('%d_%m_%Y_%H_%M_%S')}_{uuid.uuid4().hex[:6]}"
    return Run(spark, root or checkpoint_root(spark), run_id, now)


def read_run_log(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Per model row of every run, with finished_at filled from the run's closing row."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    log = spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{root or checkpoint_root(spark)}/run_log")
    per_run = Window.partitionBy("run_id")
    return (log.withColumn("finished_at", F.max("finished_at").over(per_run))
            .where(F.col("model_name") != "_run"))

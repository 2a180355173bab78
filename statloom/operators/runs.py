"""The register of model runs, and saved statistical models.

A run record is one row: id, time, job, task, family, model name, target,
features, split, metrics (a map), warnings and notes, and a digest of the
table that the run read. All jobs append to one table, which any later
session reads back. Fitted statistical models are saved as their parameters
(terms, coefficients, covariance, training levels) in JSON, which is all later
scoring needs. Everything is written by Spark, in any store that it reaches.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.columns import c
from statloom.session import output_dir, path_exists

RUN_SCHEMA = ("run_id STRING, created_at TIMESTAMP, data STRING, task STRING, family STRING, model STRING, target STRING, "
              "features ARRAY<STRING>, split STRING, metrics MAP<STRING, DOUBLE>, warnings ARRAY<STRING>, "
              "notes STRING")


def table_digest(df: DataFrame) -> str:
    """A name for the content of a table: equal for equal rows in any order."""
    total = F.sum(F.xxhash64(*[c(name) for name in df.columns]).cast("decimal(38,0)"))
    return hashlib.md5(repr((df.columns, *df.agg(F.count("*"), total).first())).encode()).hexdigest()


def run_record(spark: SparkSession, task: str, family: str, model: str, target: str, features: list[str],
               split: str, metrics: dict, warnings: list[str] | None = None, notes: str = "", data: str = "",
               run_id: str | None = None) -> DataFrame:
    """``data`` is the :func:`table_digest` of the table that the run read."""
    clean = {k: (None if v is None else float(v)) for k, v in metrics.items()}
    row = (run_id or uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), data, task, family, model, target,
           list(features), split, clean, list(warnings or []), notes)
    return spark.createDataFrame([row], RUN_SCHEMA)


def append_run(spark: SparkSession, folder: str | None, record: DataFrame) -> None:
    """Add ``record`` to the register beside ``folder``, the output folder of the job that ran.

    Each record has a folder of its own, so jobs that end together don't meet.
    """
    if folder:
        home, job = folder.rstrip("/").rsplit("/", 1)
        record.withColumn("job", F.lit(job)).coalesce(1).write.parquet(f"{home}/runs/part={uuid.uuid4().hex}")


def latest_runs(spark: SparkSession, task: str | None = None, target: str | None = None, family: str | None = None,
                data: list[str] | None = None) -> DataFrame:
    """The last recorded run of each job and model on each table, filtered by what is given."""
    folder = output_dir(spark, "runs")
    if folder and path_exists(spark, folder):
        runs = spark.read.schema(f"{RUN_SCHEMA}, job STRING, part STRING").parquet(folder).drop("part")
    else:
        runs = spark.createDataFrame([], f"{RUN_SCHEMA}, job STRING")
    for column, wanted in (("task", task), ("target", target), ("family", family)):
        if wanted is not None:
            runs = runs.where(F.col(column) == wanted)
    if data is not None:
        runs = runs.where(F.col("data").isin(data))
    newest = Window.partitionBy("job", "data", "task", "family", "model").orderBy(F.desc("created_at"), "run_id")
    return runs.withColumn("__r", F.row_number().over(newest)).where("__r = 1").drop("__r")


def save_model(spark: SparkSession, folder: str, params: dict) -> None:
    """Write model parameters as JSON under ``folder``."""
    text = json.dumps(params, default=lambda v: v.tolist())
    spark.createDataFrame([(text,)], "params string").coalesce(1).write.mode("overwrite").text(folder)


def load_model(spark: SparkSession, folder: str) -> dict | None:
    """The parameters that :func:`save_model` wrote, or None if there are none."""
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        return None
    params = json.loads(spark.read.text(folder).first()[0])
    return {k: np.array(v, dtype=float) if k in ("beta", "cov") else v for k, v in params.items()}

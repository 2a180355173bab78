"""Incremental batch scoring that survives restarts.

Quote batches are processed in batch_id order. Each batch is scored with
the saved Poisson parameters and merged into a prediction table keyed by
quote_id, where a version replaces the stored one only when its quoted_at
is later. Many waiting batches are merged in a few stretches, as each merge
writes the whole table. After each stretch the table and then the set of versions seen are
written, named by a digest of the model and of all batches so far. A restarted
run goes on from the last of its batches whose versions were written whole, so the final table is the same for one run, several runs, or a run
stopped anywhere, and inputs that share a folder never mix.
"""

from __future__ import annotations

import hashlib
import json
import math
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.distributions import Z975
from statloom.plans.inference import saved_claims_model, score_counts
from statloom.session import materialize, output_dir, path_exists
from statloom.sources.tables import read_table


def _digest(*parts: object) -> str:
    """A name for ``parts``; numbers count with all their digits."""
    told = json.dumps(parts, default=lambda v: v.tolist() if isinstance(v, np.ndarray) else str(v))
    return hashlib.md5(told.encode()).hexdigest()


def _steps(quotes: DataFrame, start: str) -> list[tuple[int, str]]:
    """Every batch, in order, with a digest of ``start`` and of all rows up to its end."""
    content = F.sum(F.xxhash64(*quotes.columns).cast("decimal(38,0)"))
    steps, name = [], start
    for batch, rows, total in sorted(quotes.groupBy("batch_id").agg(F.count(F.lit(1)), content).collect()):
        name = _digest(name, batch, rows, total)
        steps.append((batch, name))
    return steps


#: In how many stretches waiting batches are taken; a stopped run repeats one of them at most.
STRETCHES = 8


def stretches(waiting: list) -> list[list]:
    """``waiting`` batches in order, cut into ``STRETCHES`` parts at most."""
    size = math.ceil(len(waiting) / STRETCHES) or 1
    return [waiting[i:i + size] for i in range(0, len(waiting), size)]


def _in_stretch(stretch: list[tuple]) -> Column:
    """Whether a row is of one of the batches of ``stretch``, which lie next to each other in order."""
    return F.col("batch_id").between(stretch[0][0], stretch[-1][0])


def merge_batch(state: DataFrame | None, seen: DataFrame | None, scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the latest version per quote_id and the set of versions seen."""
    keys = scored.select("quote_id", "quoted_at").distinct()
    seen = keys if seen is None else seen.unionByName(keys).distinct()
    cand = scored if state is None else state.unionByName(scored)
    w = Window.partitionBy("quote_id").orderBy(F.col("quoted_at").desc(), F.col("batch_id").desc())
    latest = cand.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")
    return latest, seen


def incremental_quote_scoring(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The latest scored version of each quote. ``folder`` keeps the model,
    the state and the log between runs."""
    params = saved_claims_model(spark, base_dir, folder)
    folder = folder or output_dir(spark, "incremental_quote_scoring")
    quotes = read_table(spark, base_dir, "policy_quotes")
    steps = _steps(quotes, _digest(sorted(params.items())))
    quotes = quotes.dropDuplicates(["quote_id", "quoted_at"])
    done = next((i for i in reversed(range(len(steps))) if folder and path_exists(spark, f"{folder}/seen/{steps[i][1]}/_SUCCESS")), -1)
    state = seen = None
    if done >= 0:
        state, seen = (spark.read.parquet(os.path.join(folder, kind, steps[done][1])) for kind in ("state", "seen"))
    for stretch in stretches(steps[done + 1:]):
        name = stretch[-1][1]
        scored = score_counts(quotes.where(_in_stretch(stretch)), params)
        scored = scored.select("quote_id", "quoted_at", "batch_id", F.exp("__eta").alias("expected_claims"),
                               F.exp(F.col("__eta") - Z975 * F.col("__se")).alias("ci_low"),
                               F.exp(F.col("__eta") + Z975 * F.col("__se")).alias("ci_high"), "status",
                               "exposure", "risk_score", "vehicle_age", "region")
        state, seen = merge_batch(state, seen, scored)
        if folder:
            scored.withColumn("logged_at", F.current_timestamp()).withColumn("model", F.lit("poisson")) \
                .withColumn("threshold", F.lit(None).cast("double")) \
                .write.mode("overwrite").parquet(os.path.join(folder, "log", name))
            state.write.mode("overwrite").parquet(os.path.join(folder, "state", name))
            seen.write.mode("overwrite").parquet(os.path.join(folder, "seen", name))
            state = spark.read.parquet(os.path.join(folder, "state", name))
            seen = spark.read.parquet(os.path.join(folder, "seen", name))
        else:
            state, seen = materialize(state), materialize(seen)
    if state is None:
        return spark.createDataFrame([], "quote_id BIGINT, quoted_at TIMESTAMP_NTZ, batch_id BIGINT, "
                                         "expected_claims DOUBLE, status STRING, versions BIGINT")
    versions = seen.groupBy("quote_id").agg(F.count(F.lit(1)).alias("versions"))
    return state.join(versions, "quote_id").select("quote_id", "quoted_at", "batch_id", "expected_claims",
                                                   "status", F.col("versions").cast("long"))


def with_validity(versions: DataFrame) -> DataFrame:
    """Distinct quote versions, each valid to the next later one of its quote."""
    following = Window.partitionBy("quote_id").orderBy("quoted_at")
    return versions.dropDuplicates(["quote_id", "quoted_at"]).withColumn("valid_to", F.lead("quoted_at").over(following))


def score_history(quotes: DataFrame, params: dict, folder: str | None = None) -> DataFrame:
    """Every version of each quote with its score and period of validity.

    With ``folder``, each batch is scored once and its versions are kept there,
    marked with a digest of the batch and the model. A register of finished
    batches, written after their versions, lets a restart skip them. Periods follow from all kept
    versions, so the order in which batches arrive doesn't matter.
    """
    def scored(rows: DataFrame) -> DataFrame:
        return score_counts(rows, params).select("quote_id", "quoted_at", "batch_id", F.exp("__eta").alias("expected_claims"), "status")

    spark, versions = quotes.sparkSession, scored(quotes)
    if folder:
        content = F.sum(F.xxhash64(*quotes.columns).cast("decimal(38,0)"))
        model = _digest(sorted(params.items()))
        batches = sorted(quotes.groupBy("batch_id").agg(F.count(F.lit(1)), content).collect())
        named = [(batch, _digest(model, batch, rows, total)) for batch, rows, total in batches]
        register = os.path.join(folder, "finished")
        finished = dict(spark.read.parquet(register).select("name", "path").collect()) if path_exists(spark, f"{register}/_SUCCESS") else {}
        for stretch in stretches([own for own in named if own[1] not in finished]):
            names = spark.createDataFrame(stretch, "batch_id LONG, name STRING")
            path = os.path.join(folder, "versions", _digest(*stretch))
            scored(quotes.join(F.broadcast(names.select("batch_id")), "batch_id", "left_semi")).join(F.broadcast(names), "batch_id") \
                .write.mode("overwrite").parquet(path)
            names.withColumn("path", F.lit(path)).coalesce(1).write.mode("append").parquet(register)
            finished |= {name: path for _, name in stretch}
        if named:
            wanted = spark.createDataFrame([(name,) for _, name in named], "name STRING")
            kept = spark.read.parquet(*sorted({finished[name] for _, name in named}))
            versions = kept.join(F.broadcast(wanted), "name", "left_semi").drop("name")
    return with_validity(versions).select("quote_id", "quoted_at", "valid_to", "batch_id", "expected_claims", "status")


def quote_score_history(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The scoring history of quotes whose revisions may arrive before the versions they replace."""
    params = saved_claims_model(spark, base_dir, folder)
    return score_history(read_table(spark, base_dir, "quote_arrivals"), params, folder or output_dir(spark, "quote_score_history"))

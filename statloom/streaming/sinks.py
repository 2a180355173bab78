"""An idempotent keyed sink for ``foreachBatch``.

Each micro-batch is written to its own folder named by the batch id, with
overwrite, so a batch replayed after a restart replaces its own output and
nothing is counted twice. Reading the table keeps, for every key, the row
from the latest batch, which makes the sink an upsert table keyed by the
given columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def keyed_batch_writer(path: str, keys: list[str], finish=None):
    """foreachBatch function: one overwrite per micro-batch, duplicates of a
    key inside a batch collapsed to one row. ``finish`` may transform the
    batch first (for example, a join to a static table)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish is not None else batch
        out.dropDuplicates(keys).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id:012d}"))
    return write


def read_keyed(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current table: the latest batch's row for every key."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r", "batch")

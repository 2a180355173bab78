"""Reading the input tables.

Tables are Parquet files named ``{name}.parquet`` under a base folder. The
stored schema is used as is, so timestamps without a zone stay
TIMESTAMP_NTZ, and filters and projections reach the Parquet scan.

A table stored as fewer splits than the cluster has cores (one small file
with one row group, say) would run every later per-row step in that many
tasks; such a table is spread over the cores once after the scan. Large
tables arrive in many splits and are read as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    from statloom.session import ship_package
    ship_package(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df

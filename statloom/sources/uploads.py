"""Ingest jobs for raw CSV upload lines."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.session import materialize, output_dir, path_exists
from statloom.sources.csv_uploads import parse_uploads, write_outputs
from statloom.sources.tables import read_table


def ingest_csv_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse upload_lines into one typed table per file (written aside with
    the quarantined lines) and report each file's columns."""
    report, cells, quarantine, headers = parse_uploads(read_table(spark, base_dir, "upload_lines"))
    out = output_dir(spark, "ingest_csv_uploads")
    if out:
        write_outputs(report, cells, quarantine, headers, out)
    return report


def newest_uploads(lines: DataFrame) -> DataFrame:
    """The lines of each file's upload with the highest number."""
    newest = lines.groupBy("file_id").agg(F.max("upload_no").alias("upload_no"))
    return lines.join(newest, ["file_id", "upload_no"])


def keep_uploads(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Ingest each file's newest upload: one row per file with its columns and
    numbers of lines.

    With ``folder``, typed tables and quarantined lines replace those of
    earlier uploads there. A log of finished uploads lets one that comes late
    change nothing.
    """
    spark = lines.sparkSession
    log = os.path.join(folder, "finished") if folder else None
    if log and path_exists(spark, os.path.join(log, "_SUCCESS")):
        done = spark.read.parquet(log).groupBy("file_id").agg(F.max("upload_no").alias("kept"))
        lines = lines.join(done, "file_id", "left").where("kept is null or upload_no >= kept").drop("kept")
    lines = materialize(newest_uploads(lines))
    report, cells, quarantine, headers = parse_uploads(lines)
    report = materialize(report)
    uploads = lines.select("file_id", "upload_no").distinct()
    quarantine = quarantine.join(uploads, "file_id")
    if folder:
        write_outputs(report, cells, quarantine, headers, folder)
        uploads.write.mode("append").parquet(log)
    columns = F.sort_array(F.collect_list(F.struct("position", "column_name", "inferred_type")))
    files = report.groupBy("file_id").agg(F.max("loaded_rows").alias("loaded_rows"), columns.alias("columns"))
    rejected = quarantine.groupBy("file_id").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    return (uploads.join(files, "file_id").join(rejected, "file_id", "left")
            .select("file_id", "upload_no", "loaded_rows", F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows"),
                    F.col("columns.column_name").alias("column_names"), F.col("columns.inferred_type").alias("column_types")))


def refresh_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest files that were uploaded again, so that only their newest upload counts."""
    out = output_dir(spark, "refresh_uploads")
    folder = os.path.join(out, hashlib.md5(base_dir.rstrip("/").encode()).hexdigest()) if out else None
    return keep_uploads(read_table(spark, base_dir, "upload_resends"), folder)

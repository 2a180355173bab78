"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.session import checkpoint_dir, materialize

#: ASCII white space, as a character class body: blank, tab to carriage return.
WHITE = r"\x20\x09-\x0D"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def text_of(column: str) -> Column:
    """The text of ``column``, with null as the empty text."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage (checkpointed where the
    session names a checkpoint folder)."""
    checkpoint_dir(df.sparkSession)
    return materialize(df)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there."""
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        raise ValueError("name a shared folder in spark.checkpoint.dir")
    path = f"{folder}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def slices(batch: pa.RecordBatch, text: int, limit: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``limit`` bytes of column ``text``, so that
    arrays built over a piece stay small; one longer text is a piece alone."""
    column, start, held = batch.column(text), 0, 0
    for i in range(batch.num_rows):
        value = column[i]
        n = value.as_buffer().size if value.is_valid else 0
        if held and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)

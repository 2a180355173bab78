"""From raw documents to training tokens.

Each stage takes a session, the documents that the stage before it kept and
the folder of the tables, and returns a DataFrame. Between stages the
documents are written as Parquet and read again, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import exact_dedup, mixing, queries, simhash, toxicity
from statloom.session import checkpoint_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity at which a text is rejected. Whole rows are scored, so ids play no part."""
    lexicon, restorer = queries.toxicity_model(spark, sf_dir, docs)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score(rows, lexicon, restorer, id_col="row").where(F.col("score") < queries.TOXIC).select("id.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the smallest id."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.

    Ids can be missing or shared, so each row gets a number of its own, which
    is written with it: rows without an id come last in their group.
    """
    path = f"{checkpoint_dir(spark)}/numbered-{uuid.uuid4().hex}"
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("number"))
    docs.select(key.alias("key"), F.struct("*").alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select("key", "row.text"), id_col="key", words=4, bits=4)
    kept = groups.where("id.number = component.number").select("id.number")
    return rows.join(kept, F.col("key.number") == F.col("number"), "left_semi").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, a row for each time that one is taken."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the mix."""
    return queries.tokens(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = queries.read(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

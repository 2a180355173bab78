"""Streaming scoring of quote versions with a saved count model.

The model parameters are loaded once when the stream is defined and never
refitted. Each quote version (quote_id, quoted_at) is scored independently
of its batch, repeated rows inside a micro-batch are dropped, and the keyed
sink keeps one row per version across replays and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.distributions import Z975
from statloom.plans.inference import score_counts


def quote_scores_stream(quotes: DataFrame, params: dict) -> DataFrame:
    scored = score_counts(quotes, params)
    return scored.select("quote_id", "quoted_at", "batch_id", F.exp("__eta").alias("expected_claims"),
                         F.exp(F.col("__eta") - Z975 * F.col("__se")).alias("ci_low"),
                         F.exp(F.col("__eta") + Z975 * F.col("__se")).alias("ci_high"), "status")

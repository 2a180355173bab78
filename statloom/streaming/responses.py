"""Streaming aggregates over survey responses that arrive in received_at order.

Daily counts use event time (responded_at) with a 21-day watermark: a row
is counted when it arrives at most 21 days after it was answered, and a
day's state is dropped only once the watermark has moved 21 days past it,
so every row inside the bound still finds its day in state. Agent
aggregates are running totals per agent joined to the static agent list.
Both write through the idempotent keyed sink and checkpoint their
progress, so a restarted query resumes without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statloom.streaming.sinks import keyed_batch_writer

LATE_BOUND = "21 days"
SATISFACTION = ["low", "medium", "high"]


def event_time(df: DataFrame, column: str):
    """A TIMESTAMP whose UTC wall clock equals the zone-less column, as
    watermarks need a zoned timestamp; day windows then align with the
    column's calendar days whatever the session time zone."""
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return F.to_utc_timestamp(F.col(column).cast("timestamp"), tz)


def daily_counts_stream(responses: DataFrame) -> DataFrame:
    """Per event day: counted rows and rows that arrived more than a day late."""
    within = responses.where(F.col("received_at") <= F.col("responded_at") + F.expr(f"INTERVAL {LATE_BOUND}"))
    late = F.col("received_at") > F.col("responded_at") + F.expr("INTERVAL 1 DAY")
    timed = within.withColumn("__event", event_time(within, "responded_at"))
    return (timed.withWatermark("__event", LATE_BOUND)
            .groupBy(F.window("__event", "1 day").alias("w"), F.to_date("responded_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("count"), F.count_if(late).alias("late_count"))
            .select("day", "count", "late_count"))


def agent_totals_stream(responses: DataFrame) -> DataFrame:
    """Running per-agent totals. Partial aggregation happens before the
    shuffle, so the agent with a tenth of all rows costs one partial row
    per task."""
    sat = F.col("satisfaction_level")
    return (responses.where(F.col("agent_id").isNotNull()).groupBy("agent_id")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if(sat.isin(*SATISFACTION)).alias("rated"),
                 *[F.count_if(sat == lv).alias(f"n_{lv}") for lv in SATISFACTION],
                 F.sum(F.col("response_time_minutes").cast("double")).alias("rt_sum"),
                 F.count("response_time_minutes").alias("rt_n")))


def agent_scorecard_rows(totals: DataFrame, agents: DataFrame) -> DataFrame:
    """Shares and mean response time from running totals, with agent names."""
    out = totals.join(agents.select("agent_id", "agent_name", "team"), "agent_id", "left")
    rated = F.col("rated")
    return out.select("agent_id", "agent_name", "team", F.col("responses").cast("long"),
                      F.col("rated").cast("long"),
                      *[F.when(rated > 0, F.col(f"n_{lv}") / rated).alias(f"share_{lv}") for lv in SATISFACTION],
                      F.when(F.col("rt_n") > 0, F.col("rt_sum") / F.col("rt_n")).alias("mean_response_time"))


def start(stream: DataFrame, sink_path: str, keys: list[str], checkpoint: str, output_mode: str = "update",
          available_now: bool = True, finish=None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(keyed_batch_writer(sink_path, keys, finish)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

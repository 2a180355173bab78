"""Association, distribution and per-group summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import as_double, c, present
from statloom.functions.dates import parse_date_text
from statloom.functions.quantiles import grouped_quantiles
from statloom.operators import distributions as dist
from statloom.operators import relate
from statloom.sources.tables import read_table

SALES_NUMERIC = ["sales", "target_score", "marketing_spend", "training_hours"]
SURVEY_NUMERIC = ["response_time_minutes", "issue_count", "agent_experience"]
LAB_COLUMNS = ["target_value", "predictor_a", "predictor_b", "predictor_c"]
SATISFACTION_LEVELS = ["low", "medium", "high"]


def pearson_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return relate.pearson_matrix(read_table(spark, base_dir, "sales_performance"), SALES_NUMERIC)


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return relate.spearman_matrix(read_table(spark, base_dir, "survey_responses"), SURVEY_NUMERIC)


def kendall_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return relate.kendall_matrix(read_table(spark, base_dir, "survey_responses"), SURVEY_NUMERIC)


def kendall_matrix_continuous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kendall tau-b among the measured value and predictors of lab_readings."""
    return relate.kendall_matrix(read_table(spark, base_dir, "lab_readings"), LAB_COLUMNS)


def correlation_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return relate.correlation_pairs(read_table(spark, base_dir, "lab_readings"), LAB_COLUMNS)


def numeric_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return relate.numeric_by_level(read_table(spark, base_dir, "sales_performance"), "target_score", "region")


def event_rate_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return relate.event_rate_by_level(read_table(spark, base_dir, "purchase_leads"), "purchased", "channel", "yes")


def crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return relate.crosstab(read_table(spark, base_dir, "survey_responses"), "service_channel", "satisfaction_level")


def chi_square_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independence of channel and satisfaction; of region and having a claim."""
    survey = read_table(spark, base_dir, "survey_responses")
    claims = read_table(spark, base_dir, "policy_claims")
    claims = claims.withColumn("has_claim", F.when(c("claims_count").isNotNull(), c("claims_count") > 0))
    rows = [("channel_by_satisfaction",) + relate.chi_square_test(survey, "service_channel", "satisfaction_level"),
            ("region_by_has_claim",) + relate.chi_square_test(claims, "region", "has_claim")]
    rows = [(t, s, d, p) for t, s, d, p in rows]
    return spark.createDataFrame(rows, "test STRING, statistic DOUBLE, dof INT, p_value DOUBLE")


def datetime_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span of the text dates of lab_readings rows that also have target_value."""
    df = read_table(spark, base_dir, "lab_readings")
    return relate.datetime_numeric_range(parse_date_text(c("measured_on")), as_double(df, "target_value"), df)


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "survey_responses")
    return dist.histogram(df, "response_time_minutes", bins=20, group="satisfaction_level")


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.box_stats(read_table(spark, base_dir, "sales_performance"), "target_score", "region")


def density_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.kernel_density(read_table(spark, base_dir, "saas_accounts"), "monthly_usage", "plan_type", 50)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.value_counts(read_table(spark, base_dir, "survey_responses"), "service_channel")


def daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.daily_counts(read_table(spark, base_dir, "survey_responses"), "responded_at")


def rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "sales_performance")
    out = dist.rolling_mean(df, "target_score", ["period_start", "record_id"],
                            ["record_id", "period_start", "target_score"], 7)
    return out


def trend_line(spark: SparkSession, base_dir: str) -> DataFrame:
    return dist.trend_line(read_table(spark, base_dir, "sales_performance"), "sales", "target_score")


def agent_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per support agent: volume, satisfaction shares and response times.

    Aggregation is partial (map-side) before the shuffle, so the agent that
    holds a tenth of all responses costs one small partial row per task; the
    medians use the bounded exact-quantile passes."""
    survey = read_table(spark, base_dir, "survey_responses").where(c("agent_id").isNotNull())
    agents = read_table(spark, base_dir, "support_agents")
    sat = c("satisfaction_level")
    counts = survey.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(sat.isin(*SATISFACTION_LEVELS)).alias("rated"),
        *[F.count_if(sat == lv).alias(f"n_{lv}") for lv in SATISFACTION_LEVELS],
        F.avg(as_double(survey, "response_time_minutes")).alias("mean_response_time"))
    med = grouped_quantiles(survey, ["agent_id"], ["response_time_minutes"], [0.5]) \
        .select("agent_id", F.col("value").alias("median_response_time"))
    stats = counts.join(med, "agent_id", "left")
    out = agents.select("agent_id", "agent_name", "team").join(stats, "agent_id", "left")
    rated = F.col("rated")
    return out.select(
        "agent_id", "agent_name", "team", F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"),
        F.coalesce(rated, F.lit(0)).cast("long").alias("rated"),
        *[F.when(rated > 0, F.col(f"n_{lv}") / rated).alias(f"share_{lv}") for lv in SATISFACTION_LEVELS],
        "mean_response_time", "median_response_time")


APPROX_COLUMNS = ["agent_id", "response_time_minutes", "issue_count", "agent_experience"]


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact row and missing counts with sketch-based distinct counts
    (HyperLogLog++, 1% target error) and quartiles (relative rank error
    1/10000), all in one pass without a shuffle."""
    df = read_table(spark, base_dir, "survey_responses")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, n in enumerate(APPROX_COLUMNS):
        v = as_double(df, n)
        aggs += [F.count_if(~present(df, n)).alias(f"m{i}"), F.approx_count_distinct(v, 0.01).alias(f"d{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], 10000).alias(f"q{i}")]
    r = df.agg(*aggs).collect()[0]
    rows = []
    for i, n in enumerate(APPROX_COLUMNS):
        q = r[f"q{i}"] or [None, None, None]
        rows.append((n, int(r["rows"]), int(r[f"m{i}"]), int(r[f"d{i}"]),
                     *[None if v is None else float(v) for v in q]))
    return spark.createDataFrame(rows, "column_name STRING, rows BIGINT, missing BIGINT, approx_distinct BIGINT, "
                                       "approx_q1 DOUBLE, approx_median DOUBLE, approx_q3 DOUBLE")


def _pearson_sql(table: str, cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            parts.append(f"""SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({b}, {a})::BIGINT AS n,
  CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
       THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r
FROM (SELECT {', '.join(f'CASE WHEN isnan({x}::DOUBLE) THEN NULL ELSE {x}::DOUBLE END AS {x}' for x in cols)}
      FROM {table})""")
    return "\nUNION ALL\n".join(parts)


PEARSON_MATRIX_SQL = _pearson_sql("sales_performance", SALES_NUMERIC)

NUMERIC_BY_LEVEL_SQL = """
SELECT region, count(*)::BIGINT AS row_count, avg(target_score::DOUBLE) AS mean,
       quantile_cont(target_score::DOUBLE, 0.5) AS median, stddev_samp(target_score::DOUBLE) AS std,
       min(target_score)::DOUBLE AS min, max(target_score)::DOUBLE AS max
FROM sales_performance WHERE target_score IS NOT NULL AND region IS NOT NULL GROUP BY region
"""

EVENT_RATE_BY_LEVEL_SQL = """
SELECT channel, count(*)::BIGINT AS row_count, count_if(purchased = 'yes')::BIGINT AS event_count,
       count_if(purchased = 'yes') / count(*) AS event_rate
FROM purchase_leads WHERE purchased IS NOT NULL AND channel IS NOT NULL GROUP BY channel
"""

CROSSTAB_SQL = """
WITH s AS (SELECT service_channel AS a, satisfaction_level AS b FROM survey_responses
           WHERE service_channel IS NOT NULL AND satisfaction_level IS NOT NULL),
     g AS (SELECT a, b FROM (SELECT DISTINCT a FROM s) CROSS JOIN (SELECT DISTINCT b FROM s)),
     cells AS (SELECT a, b, count(*) AS n FROM s GROUP BY a, b),
     f AS (SELECT g.a, g.b, coalesce(cells.n, 0) AS n FROM g LEFT JOIN cells USING (a, b))
SELECT a AS service_channel, b AS satisfaction_level, n::BIGINT AS count,
       100.0 * n / sum(n) OVER (PARTITION BY a) AS row_pct, 100.0 * n / sum(n) OVER (PARTITION BY b) AS col_pct
FROM f
"""

DATETIME_RANGE_SQL = """
WITH p AS (
  SELECT target_value, trim(measured_on) AS s FROM lab_readings),
q AS (
  SELECT target_value,
    CASE WHEN regexp_matches(s, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(s, '%Y-%m-%d')
         WHEN regexp_matches(s, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}$') THEN try_strptime(s, '%Y-%m-%d %H:%M')
         WHEN regexp_matches(s, '^(\\d{1,2})/(\\d{1,2})/(\\d{4})$') THEN
           CASE WHEN regexp_extract(s, '^(\\d{1,2})/', 1)::INT <= 12 THEN try_strptime(s, '%m/%d/%Y')
                ELSE try_strptime(s, '%d/%m/%Y') END END AS t
  FROM p)
SELECT count(*)::BIGINT AS complete_rows, min(t)::TIMESTAMP AS start, max(t)::TIMESTAMP AS "end"
FROM q WHERE t IS NOT NULL AND target_value IS NOT NULL AND NOT isnan(target_value)
"""

VALUE_COUNTS_SQL = """
SELECT service_channel, count(*)::BIGINT AS count,
       count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, service_channel)::INT AS rank
FROM survey_responses WHERE service_channel IS NOT NULL GROUP BY service_channel
"""

DAILY_COUNTS_SQL = """
SELECT responded_at::DATE AS day, count(*)::BIGINT AS count FROM survey_responses
WHERE responded_at IS NOT NULL GROUP BY 1
"""

ROLLING_MEAN_SQL = """
SELECT record_id, period_start, target_score,
       avg(target_score::DOUBLE) OVER (ORDER BY period_start, record_id
                                       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM sales_performance WHERE target_score IS NOT NULL
"""

TREND_LINE_SQL = """
SELECT regr_count(target_score, sales)::BIGINT AS n,
       CASE WHEN regr_count(target_score, sales) >= 3 THEN regr_slope(target_score, sales) END AS slope,
       CASE WHEN regr_count(target_score, sales) >= 3 THEN regr_intercept(target_score, sales) END AS intercept,
       CASE WHEN regr_count(target_score, sales) >= 3 THEN regr_r2(target_score, sales) END AS r2
FROM sales_performance
"""

AGENT_SCORECARD_SQL = """
WITH s AS (SELECT * FROM survey_responses WHERE agent_id IS NOT NULL),
a AS (SELECT agent_id, count(*) AS responses,
        count_if(satisfaction_level IN ('low', 'medium', 'high')) AS rated,
        count_if(satisfaction_level = 'low') AS nl, count_if(satisfaction_level = 'medium') AS nm,
        count_if(satisfaction_level = 'high') AS nh,
        avg(response_time_minutes::DOUBLE) AS mean_response_time,
        quantile_cont(response_time_minutes::DOUBLE, 0.5) AS median_response_time
      FROM s GROUP BY agent_id)
SELECT g.agent_id, g.agent_name, g.team, coalesce(a.responses, 0)::BIGINT AS responses,
       coalesce(a.rated, 0)::BIGINT AS rated,
       CASE WHEN a.rated > 0 THEN a.nl / a.rated END AS share_low,
       CASE WHEN a.rated > 0 THEN a.nm / a.rated END AS share_medium,
       CASE WHEN a.rated > 0 THEN a.nh / a.rated END AS share_high,
       a.mean_response_time, a.median_response_time
FROM support_agents g LEFT JOIN a USING (agent_id)
"""

BOX_STATS_SQL = """
WITH s AS (SELECT region AS g, target_score::DOUBLE AS x FROM sales_performance
           WHERE region IS NOT NULL AND target_score IS NOT NULL),
q AS (SELECT g, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM s GROUP BY g),
w AS (SELECT q.g, q.q1, q.median, q.q3,
        min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lower_whisker,
        max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS upper_whisker
      FROM s JOIN q USING (g) GROUP BY q.g, q.q1, q.median, q.q3)
SELECT w.g AS region, q1, median, q3, lower_whisker, upper_whisker,
       count_if(x < lower_whisker OR x > upper_whisker)::BIGINT AS outlier_count
FROM s JOIN w USING (g) GROUP BY ALL
"""

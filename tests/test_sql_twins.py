"""Each job with SQL beside it equals that SQL run by DuckDB on the same tables."""

import os

import pytest

from statloom.plans import anomalies, cleaning, profiling, relationships

from oracle import assert_matches

TWINS = [
    (profiling.dataset_overview, profiling.DATASET_OVERVIEW_SQL),
    (profiling.missing_by_row, profiling.MISSING_BY_ROW_SQL),
    (cleaning.drop_rows_any_missing, cleaning.DROP_ROWS_ANY_MISSING_SQL),
    (cleaning.fill_mode, cleaning.FILL_MODE_SQL),
    (relationships.pearson_matrix, relationships.PEARSON_MATRIX_SQL),
    (relationships.numeric_by_level, relationships.NUMERIC_BY_LEVEL_SQL),
    (relationships.event_rate_by_level, relationships.EVENT_RATE_BY_LEVEL_SQL),
    (relationships.crosstab, relationships.CROSSTAB_SQL),
    (relationships.datetime_range, relationships.DATETIME_RANGE_SQL),
    (relationships.box_stats, relationships.BOX_STATS_SQL),
    (relationships.value_counts, relationships.VALUE_COUNTS_SQL),
    (relationships.daily_counts, relationships.DAILY_COUNTS_SQL),
    (relationships.rolling_mean, relationships.ROLLING_MEAN_SQL),
    (relationships.trend_line, relationships.TREND_LINE_SQL),
    (relationships.agent_scorecard, relationships.AGENT_SCORECARD_SQL),
    (anomalies.shuffled_split, anomalies.SHUFFLED_SPLIT_SQL),
    (anomalies.stratified_split, anomalies.STRATIFIED_SPLIT_SQL),
    (anomalies.iqr_outliers_imputed, anomalies.IQR_OUTLIERS_IMPUTED_SQL),
]


@pytest.mark.parametrize("job,sql", TWINS, ids=[j.__name__ for j, _ in TWINS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, data_root, job, sql, scale):
    base = os.path.join(data_root, scale)
    assert_matches(job(spark, base), sql, base, rel=1e-7, abs_tol=1e-9)

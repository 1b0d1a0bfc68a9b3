"""Batch jobs against independent DuckDB statements, on the regular and the odd tables."""

import pytest

from skyblotter.plans import expected_sql as X
from skyblotter.plans import jobs as J
from tests.conftest import check_against_sql, data_dir

CASES = [
    (J.clean_incident_file, X.CLEAN_INCIDENT_FILE_SQL),
    (J.incidents_with_station, X.INCIDENTS_WITH_STATION_SQL),
    (J.incidents_with_weather_stage, X.INCIDENTS_WITH_WEATHER_SQL),
    (J.monthly_counts, X.MONTHLY_CONDITION_COUNTS_SQL),
    (J.monthly_text_roundtrip, X.MONTHLY_TEXT_ROUNDTRIP_SQL),
    (J.batch_rebuild_counters, X.BATCH_REBUILD_COUNTERS_SQL),
    (J.yearly_condition_counts, X.YEARLY_CONDITION_COUNTS_SQL),
    (J.daily_condition_counts, X.DAILY_CONDITION_COUNTS_SQL),
    (J.condition_counts_by_type, X.CONDITION_COUNTS_BY_TYPE_SQL),
    (J.condition_counts_by_district, X.CONDITION_COUNTS_BY_DISTRICT_SQL),
    (J.weekday_condition_counts, X.WEEKDAY_CONDITION_COUNTS_SQL),
    (J.condition_outcome_rates, X.CONDITION_OUTCOME_RATES_SQL),
    (J.condition_day_rates, X.CONDITION_DAY_RATES_SQL),
    (J.temperature_band_counts, X.TEMPERATURE_BAND_COUNTS_SQL),
    (J.top_blocks_by_condition, X.TOP_BLOCKS_BY_CONDITION_SQL),
    (J.month_over_month_change, X.MONTH_OVER_MONTH_CHANGE_SQL),
    (J.rolling_30_day_counts, X.ROLLING_30_DAY_COUNTS_SQL),
    (J.block_monthly_counts, X.BLOCK_MONTHLY_COUNTS_SQL),
    (J.monthly_weather_profile, X.MONTHLY_WEATHER_PROFILE_SQL),
    (J.station_name_conflicts, X.STATION_NAME_CONFLICTS_SQL),
    (J.repeated_incident_lines, X.REPEATED_INCIDENT_LINES_SQL),
    (J.incident_id_conflicts, X.INCIDENT_ID_CONFLICTS_SQL),
    (J.weather_duplicate_days, X.WEATHER_DUPLICATE_DAYS_SQL),
    (J.weather_coverage_gaps, X.WEATHER_COVERAGE_GAPS_SQL),
    (J.field_cast_failures, X.FIELD_CAST_FAILURES_SQL),
    (J.date_spelling_profile, X.DATE_SPELLING_PROFILE_SQL),
    (J.ingest_funnel_counts, X.INGEST_FUNNEL_COUNTS_SQL),
    (J.import_month_cells, X.IMPORT_MONTH_CELLS_SQL),
    (J.observed_daily_history, X.OBSERVED_DAILY_HISTORY_SQL),
    (J.incident_rates_by_observed_weather, X.INCIDENT_RATES_BY_OBSERVED_WEATHER_SQL),
    (J.fill_weather_gaps, X.FILL_WEATHER_GAPS_SQL),
    (J.near_repeat_risk, X.NEAR_REPEAT_RISK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    check_against_sql(spark, job, sql, data_dir(scale))

"""Live-layer jobs against a one-pass SQL replay of both topics."""

import pytest

from skyblotter.plans import expected_live_sql as X
from skyblotter.plans import live_jobs as LJ
from tests.conftest import check_against_sql, data_dir

CASES = [
    (LJ.stream_report_intake, X.STREAM_REPORT_INTAKE_SQL),
    (LJ.message_quarantine, X.MESSAGE_QUARANTINE_SQL),
    (LJ.stream_latest_weather, X.STREAM_LATEST_WEATHER_SQL),
    (LJ.lookup_day_weather, X.LOOKUP_DAY_WEATHER_SQL),
    (LJ.weather_version_ranges, X.WEATHER_VERSION_RANGES_SQL),
    (LJ.stream_outcomes, X.STREAM_OUTCOMES_SQL),
    (LJ.stream_monthly_counters, X.STREAM_MONTHLY_COUNTERS_SQL),
    (LJ.stream_condition_shares, X.STREAM_CONDITION_SHARES_SQL),
    (LJ.live_daily_outcomes, X.LIVE_DAILY_OUTCOMES_SQL),
    (LJ.status_counts_by_arrival_day, X.STATUS_COUNTS_BY_ARRIVAL_DAY_SQL),
    (LJ.weather_reclassified_incidents, X.WEATHER_RECLASSIFIED_INCIDENTS_SQL),
    (LJ.day_key_collisions, X.DAY_KEY_COLLISIONS_SQL),
    (LJ.late_report_lag, X.LATE_REPORT_LAG_SQL),
    (LJ.possible_resends, X.POSSIBLE_RESENDS_SQL),
    (LJ.resume_from_store_dump, X.RESUME_FROM_STORE_DUMP_SQL),
    (LJ.form_post_validation, X.FORM_POST_VALIDATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_live_job_matches_sql(spark, job, sql, scale):
    check_against_sql(spark, job, sql, data_dir(scale))

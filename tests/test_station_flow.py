import pytest

from delaylake.plans import station_jobs as sj
from tests.helpers import assert_matches_sql

CASES = [
    (sj.parse_station_messages, sj.PARSE_STATION_MESSAGES_SQL),
    (sj.bronze_station_events, sj.BRONZE_STATION_EVENTS_SQL),
    (sj.station_message_rejects, sj.STATION_MESSAGE_REJECTS_SQL),
    (sj.silver_station_events, sj.SILVER_STATION_EVENTS_SQL),
    (sj.silver_dedup_whole_seconds, sj.SILVER_DEDUP_WHOLE_SECONDS_SQL),
    (sj.station_gold, sj.STATION_GOLD_SQL),
    (sj.silver_quality_report, sj.SILVER_QUALITY_REPORT_SQL),
    (sj.silver_delay_outliers, sj.SILVER_DELAY_OUTLIERS_SQL),
    (sj.gold_rows_per_station, sj.GOLD_ROWS_PER_STATION_SQL),
    (sj.check_gold, sj.GOLD_ROWS_PER_STATION_SQL),
    (sj.refresh_lake, sj.STATION_GOLD_SQL),
    (sj.lake_row_counts, sj.LAKE_ROW_COUNTS_SQL),
    (sj.gold_schema, sj.GOLD_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_station_job_matches_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)

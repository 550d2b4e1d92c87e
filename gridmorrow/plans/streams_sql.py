"""DuckDB reference SQL for the expected output of each stream after it has processed all its input."""

from gridmorrow.plans.readings_sql import DAY_AVAILABILITY
from gridmorrow.plans.reconciliation_sql import BACKLOG_METRICS
from gridmorrow.plans.shared_sql import (
    FEATURES,
    HOURLY,
    LINES,
    LOAD_FEATURES,
    MERGED_HOURLY,
    NEWEST_RUNS,
    SLOTS,
    TODAY,
    WEATHER,
    local_day_hours,
    local_day,
)

STREAM_LOAD_UPSERT = f"""WITH {LINES}
SELECT series_key, observed_at, actual_load_mw, fetched_at, line_id FROM load_winners"""

STREAM_WEATHER_UPSERT = f"""WITH {WEATHER}
SELECT series_key, observed_at, apparent_temperature, dew_point_2m, fetched_at, response_id FROM weather_winners"""

STREAM_HOURLY_LOAD = f"""WITH {HOURLY}
SELECT series_key, valid_at AS observed_at, readings, valid_readings, actual_load_mw FROM hourly"""

STREAM_DAY_COMPLETENESS = DAY_AVAILABILITY

STREAM_LATEST_RUNS = f"""WITH {NEWEST_RUNS}
SELECT series_key, forecast_date, run_id, model_version, issued_at, run_count, first_issued_at FROM newest"""

STREAM_HOURLY_REVISIONS = f"""WITH {MERGED_HOURLY}, touched AS (
    SELECT DISTINCT series_key, date_trunc('hour', observed_at) AS valid_at FROM load_winners)
SELECT series_key, valid_at AS observed_at, hourly.actual_load_mw, hourly.valid_readings,
    previous.actual_load_mw AS previous_load_mw
FROM touched JOIN hourly USING (series_key, valid_at)
LEFT JOIN (WITH {HOURLY} FROM hourly) previous USING (series_key, valid_at)"""

STREAM_RECONCILE = f"WITH {MERGED_HOURLY}, {BACKLOG_METRICS}"

STREAM_NEXT_DAY_FEATURES = f"""WITH {MERGED_HOURLY}, {SLOTS}, targets AS (
    SELECT series_key, unnest({local_day_hours(TODAY)}) AS valid_at
    FROM hourly WHERE {local_day("hourly.valid_at")} BETWEEN {TODAY} - 7 AND {TODAY} - 1
    GROUP BY series_key HAVING count(actual_load_mw) = 169
), {FEATURES}
SELECT series_key, valid_at, {LOAD_FEATURES} FROM features"""

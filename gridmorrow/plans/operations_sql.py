"""DuckDB statement for the live forecast columns that do not depend on the fitted tree models."""

from gridmorrow.plans.ingestion_sql import (
    ENSURE_FORECAST_HISTORY,
    INGEST_WEATHER_WINDOW,
)
from gridmorrow.plans.registry_sql import LATEST_MODEL_VERSION
from gridmorrow.plans.shared_sql import (
    FEATURES,
    LINES,
    SLOTS,
    TODAY,
    hourly_load_subquery,
    local_day_hours,
    local_day,
    upsert_load_subquery,
)
from gridmorrow.plans.training_sql import DATED_FEATURES

SERVED_HOURS = f"""WITH history AS MATERIALIZED ({ENSURE_FORECAST_HISTORY}), covered AS (
    WITH {DATED_FEATURES}
    SELECT series_key FROM dated WHERE usable GROUP BY series_key
    HAVING min(day) < DATE '2026-07-01' AND bool_or(day BETWEEN DATE '2026-07-01' AND DATE '2026-09-15')
), with_weather AS (
    SELECT series_key FROM ({INGEST_WEATHER_WINDOW}) WHERE list_contains({local_day_hours(TODAY)}, observed_at)
    GROUP BY series_key HAVING count(apparent_temperature + dew_point_2m) = 24
), targets AS (
    SELECT series_key, model_version, unnest({local_day_hours(TODAY)}) AS valid_at
    FROM history JOIN covered USING (series_key) JOIN with_weather USING (series_key)
    JOIN ({LATEST_MODEL_VERSION}) USING (series_key) WHERE status <> 'blocked' AND servable
), {LINES}, fetched AS (
    FROM load_winners JOIN history USING (series_key) WHERE {local_day("observed_at")} >= first_missing_day
), hourly AS {hourly_load_subquery(upsert_load_subquery("fetched"))}, {SLOTS}, {FEATURES}
SELECT series_key, valid_at, model_version,
    (SELECT arg_max(run_id, issued_at) FROM forecast_runs r
        WHERE (r.series_key, r.model_version, forecast_date) = (t.series_key, t.model_version, {TODAY}))
        AS reused_run_id,
    load_lag_1d_same_clock_hour AS lag_1d_mw, load_lag_7d_same_clock_hour AS lag_7d_mw
FROM targets t JOIN features USING (series_key, valid_at)"""

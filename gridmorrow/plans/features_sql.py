"""DuckDB statements for the feature queries."""

from gridmorrow.plans.shared_sql import (
    ARCHIVE_END,
    CALENDAR,
    FEATURES,
    HOURLY,
    LABELED,
    LOAD_FEATURES,
    MERGED_HOURLY,
    SLOTS,
    SPLITS,
    TODAY,
    explode_date_range,
    local_day_hours,
    local_day,
    midnight,
)

_COMPARED_COLUMNS = [*LOAD_FEATURES.split(", "), "actual_load_mw"]
_HAS_CHANGED = (
    f"{' + '.join(_COMPARED_COLUMNS)} + apparent_temperature + dew_point_2m IS NULL"
)
_DIFFERS = " OR ".join(
    f"(n.{c} IS NULL) <> (o.{c} IS NULL) OR abs(n.{c} - o.{c}) > 0.000001"
    for c in _COMPARED_COLUMNS
)

CLOCK_SLOT_GRID = f"""WITH {HOURLY}, {SLOTS}
SELECT series_key, slot::DATE AS local_date, hour(slot)::INT AS hour, slot_kind, load_mw FROM slots"""

LOAD_HISTORY_FEATURES = f"""WITH {HOURLY}, {SLOTS}, targets AS (FROM spanned), {FEATURES}
SELECT series_key, valid_at, {LOAD_FEATURES} FROM features"""

CALENDAR_HOLIDAY_FEATURES = f"""WITH hours AS (
    SELECT *, unnest({local_day_hours("local_date")}) AS valid_at, len({local_day_hours("local_date")})::INT AS day_hours
    FROM (SELECT series_key, {explode_date_range("train_start", TODAY)} AS local_date FROM load_series))
SELECT series_key, valid_at, local_date, day_hours, {CALENDAR}
FROM hours LEFT JOIN holiday_calendar ON holiday_date = local_date"""

LABELED_FEATURES = f"WITH {HOURLY}, {LABELED} FROM features"

FORECAST_DAY_FEATURES = f"""WITH {HOURLY}, {SLOTS}, days AS (
    SELECT *, unnest(['2026-01-11', '2026-03-29', '2026-03-30', '2026-04-05', '2026-10-25', '2026-10-26',
        '2026-11-01']::DATE[]) AS day
    FROM load_series
), targets AS (SELECT series_key, unnest({local_day_hours("day")}) AS valid_at FROM days WHERE day >= train_start), {FEATURES}
SELECT series_key, valid_at, {local_day("valid_at")} AS forecast_date, * EXCLUDE (series_key, valid_at, actual_load_mw)
FROM features"""

MATERIALIZE_FEATURES = f"""WITH {HOURLY}, {SLOTS}, targets AS (
    SELECT series_key, unnest(range({midnight("train_start")}, {midnight(ARCHIVE_END)}, INTERVAL 1 HOUR)) AS valid_at
    FROM load_series
), {FEATURES}, archives AS (
    SELECT series_key,
        len(range({midnight("train_start - 7")}, {midnight(ARCHIVE_END)}, INTERVAL 1 HOUR)) AS hourly_load_rows,
        (SELECT count(*) FROM raw_weather w WHERE w.series_key = s.series_key
            AND {local_day("observed_at")} BETWEEN train_start AND {ARCHIVE_END} - 1) AS hourly_weather_rows
    FROM load_series s)
SELECT series_key, hourly_load_rows, hourly_weather_rows, count(*) AS feature_rows,
    count(*) FILTER (NOT ({_HAS_CHANGED})) AS complete_rows,
    avg(load_lag_1d_same_clock_hour) AS mean_lag_1d, avg(load_lag_7d_same_clock_hour) AS mean_lag_7d,
    avg(load_mean_24_clock_hours_ending_1d_ago) AS mean_24_slots, avg(actual_load_mw) AS mean_label,
    'hourly_mean_v1' AS processing_version, 'calendar_load_v1' AS feature_version
FROM features JOIN archives USING (series_key) GROUP BY ALL"""

REFRESH_FEATURES_AFTER_REVISIONS = f"""
SELECT series_key, valid_at, CASE WHEN o.hour IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
    {", ".join(f"n.{column}" for column in _COMPARED_COLUMNS)}
FROM (WITH {MERGED_HOURLY}, {LABELED} FROM features) n LEFT JOIN ({LABELED_FEATURES}) o USING (series_key, valid_at)
WHERE o.hour IS NULL OR {_DIFFERS}"""

SPLIT_ASSIGNMENT = f"""WITH {HOURLY}, {LABELED}, {SPLITS}, placed AS (
    SELECT *, CASE WHEN valid_at >= {midnight("first_day")} AND valid_at < {midnight("end_day")} THEN valid_at END
        AS inside_at
    FROM features, splits)
SELECT series_key, profile, split_name, count(inside_at) AS row_count,
    count(inside_at) FILTER ({_HAS_CHANGED}) AS incomplete_rows, min(inside_at) AS first_at, max(inside_at) AS last_at,
    row_count > 0 AND incomplete_rows = 0 AS passed
FROM placed GROUP BY series_key, profile, split_name"""

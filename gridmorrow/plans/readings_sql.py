"""DuckDB statements for the queries on stored readings."""

from gridmorrow.plans.shared_sql import (
    HOURLY,
    OPERATOR_HOURLY,
    SPANNED_HOURS,
    TODAY,
    explode_date_range,
    finite_or_null,
    local_day_hours,
    local,
    local_day,
    midnight,
)

EXPORT_LOAD_WINDOW = f"""
SELECT series_key, observed_at, row_number() OVER (PARTITION BY series_key ORDER BY observed_at) AS reading_no,
    strftime({local("observed_at")}, '%Y-%m-%dT%H:%M:%S')
        || printf('+%02d:00', date_diff('hour', timezone('UTC', observed_at), {local("observed_at")})) AS local_time,
    {finite_or_null("actual_load_mw")} AS actual_load_mw
FROM raw_load WHERE {local_day("observed_at")} BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'"""

HOURLY_LOAD = f"""WITH {HOURLY}, {SPANNED_HOURS}
SELECT series_key, valid_at AS observed_at, actual_load_mw, coalesce(valid_readings, 0) AS valid_readings
FROM spanned LEFT JOIN hourly USING (series_key, valid_at)"""

HOURLY_OPERATOR_FORECAST = f"""WITH {OPERATOR_HOURLY}, hourly AS (FROM operator_hourly), {SPANNED_HOURS}
SELECT series_key, valid_at, forecast_mw, coalesce(valid_readings, 0) AS valid_readings,
    coalesce(conflicting_instants, 0) AS conflicting_instants
FROM spanned LEFT JOIN hourly USING (series_key, valid_at)"""

INCOMPLETE_DAYS = f"""WITH {HOURLY}, hours AS (
    SELECT *, unnest({local_day_hours("local_date")}) AS valid_at
    FROM (SELECT series_key, {explode_date_range("train_start - 7", f"{TODAY} - 1")} AS local_date FROM load_series))
SELECT series_key, local_date, count(*)::INT AS expected_hours,
    (count(*) - count(actual_load_mw))::INT AS missing_hours,
    min(valid_at) FILTER (actual_load_mw IS NULL) AS first_missing_at,
    row_number() OVER (PARTITION BY series_key ORDER BY local_date) = 1 AS catch_up_start
FROM hours LEFT JOIN hourly USING (series_key, valid_at) GROUP BY series_key, local_date HAVING missing_hours > 0"""

LOAD_OUTAGES = f"""WITH {HOURLY}, {SPANNED_HOURS}, missing AS (
    SELECT *, epoch(valid_at) / 3600 - row_number() OVER (PARTITION BY series_key ORDER BY valid_at) AS island
    FROM spanned LEFT JOIN hourly USING (series_key, valid_at) WHERE actual_load_mw IS NULL
), gaps AS (
    SELECT series_key, min(valid_at) AS gap_start, max(valid_at) + INTERVAL 1 HOUR AS gap_end,
        count(*) AS missing_hours, coalesce(sum(readings), 0)::BIGINT AS invalid_rows
    FROM missing GROUP BY series_key, island)
SELECT gaps.*, b.actual_load_mw AS load_before_mw, a.actual_load_mw AS load_after_mw
FROM gaps LEFT JOIN hourly b ON b.series_key = gaps.series_key AND b.valid_at = gap_start - INTERVAL 1 HOUR
LEFT JOIN hourly a ON a.series_key = gaps.series_key AND a.valid_at = gap_end"""

WEATHER_GAPS_BY_DAY = f"""WITH hours AS (
    SELECT *, unnest({local_day_hours("local_date")}) AS observed_at
    FROM (SELECT series_key, {explode_date_range("train_start", TODAY)} AS local_date FROM load_series)
), days AS (
    SELECT series_key, local_date, count(*)::INT AS expected_hours, (count(*) - count(source))::INT AS absent_hours,
        (count(source) - count(*) FILTER (isfinite(apparent_temperature) AND isfinite(dew_point_2m)))::INT
            AS invalid_hours
    FROM hours LEFT JOIN raw_weather USING (series_key, observed_at) GROUP BY ALL
), off_hour AS (
    SELECT series_key, {local_day("observed_at")} AS local_date, count(*) AS found
    FROM raw_weather WHERE observed_at <> date_trunc('hour', observed_at) GROUP BY ALL)
SELECT days.*, coalesce(found, 0) AS off_hour_rows
FROM days LEFT JOIN off_hour USING (series_key, local_date) WHERE absent_hours > 0 OR invalid_hours > 0"""

DAY_AVAILABILITY = f"""WITH hours AS (
    SELECT series_key, {local_day("observed_at")} AS local_date, date_trunc('hour', observed_at) AS hour,
        min(source_fetched_at) FILTER (isfinite(actual_load_mw)) AS known_since
    FROM raw_load GROUP BY ALL)
SELECT series_key, local_date, len({local_day_hours("local_date")})::INT AS expected_hours,
    count(known_since)::INT AS present_hours, present_hours = expected_hours AS complete,
    CASE WHEN complete THEN max(known_since) END AS available_at
FROM hours GROUP BY series_key, local_date"""

ACTUALS_SETTLING_TIME = f"""WITH delays AS (
    SELECT *, (floor(epoch(available_at)) - epoch({midnight("local_date + 1")})) / 3600 AS delay
    FROM ({DAY_AVAILABILITY}))
SELECT series_key, count(*) AS reported_days, count(delay) AS complete_days, median(delay) AS median_delay_hours,
    quantile_cont(delay, 0.95) AS p95_delay_hours, max(delay) AS max_delay_hours
FROM delays GROUP BY ALL"""

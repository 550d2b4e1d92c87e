"""DuckDB reference queries for the dashboard datasets."""

from gridmorrow.plans.shared_sql import (
    FORECAST_COLUMNS,
    HOURLY,
    NEWEST_RUNS,
    TODAY,
    coverage,
    local_day,
    mae,
    mape,
    mape_of_nonzero,
)

_DASHBOARD_CTES = f"""{HOURLY}, {NEWEST_RUNS}, points AS (
    SELECT series_key, forecast_date, valid_at,
        row_number() OVER (PARTITION BY series_key ORDER BY valid_at, forecast_date) AS point_no, {FORECAST_COLUMNS},
        CASE WHEN run_id IN (SELECT run_id FROM reconciled_runs) AND {local_day("valid_at")} = forecast_date
            THEN actual_load_mw END AS actual_load_mw
    FROM newest JOIN forecast_values USING (run_id) LEFT JOIN hourly USING (series_key, valid_at)
), bars AS (
    SELECT series_key, forecast_date AS valid_date,
        row_number() OVER (PARTITION BY series_key ORDER BY forecast_date) AS bar_no, count(*) AS evaluated_rows,
        {mae("point_forecast_mw")} AS point_mae_mw, {mape("point_forecast_mw")} AS point_mape_percent,
        {coverage()} AS interval_coverage
    FROM points WHERE actual_load_mw IS NOT NULL GROUP BY series_key, forecast_date
), ranges AS (
    SELECT series_key, unnest(['today', 'yesterday', '7', '30', '90', 'all']) AS range_name,
        unnest([{TODAY}, {TODAY} - 1, {TODAY} - 6, {TODAY} - 29, {TODAY} - 89, DATE '-infinity']) AS first_day,
        unnest([{TODAY}, {TODAY} - 1, {TODAY}, {TODAY}, {TODAY}, DATE 'infinity']) AS last_day
    FROM (SELECT DISTINCT series_key FROM forecast_runs)
), range_points AS (
    SELECT r.*, p.* EXCLUDE (series_key)
    FROM ranges r LEFT JOIN points p ON p.series_key = r.series_key AND forecast_date BETWEEN first_day AND last_day)"""

DASHBOARD_FORECAST_ROWS = f"WITH {_DASHBOARD_CTES} FROM points"

DASHBOARD_DAILY_METRICS = f"WITH {_DASHBOARD_CTES} FROM bars"

DASHBOARD_SUMMARY_CARDS = f"""WITH {_DASHBOARD_CTES}
SELECT series_key, range_name, count(*) FILTER (actual_load_mw <> 0) AS evaluated_rows,
    count(DISTINCT forecast_date) FILTER (actual_load_mw <> 0) AS evaluated_days,
    {mape_of_nonzero("point_forecast_mw")} AS mape_percent,
    count(actual_load_mw + q10_forecast_mw + q90_forecast_mw) AS coverage_rows,
    count(*) FILTER (actual_load_mw BETWEEN q10_forecast_mw AND q90_forecast_mw) / nullif(coverage_rows, 0) AS coverage
FROM range_points GROUP BY series_key, range_name"""

DASHBOARD_CHART_BOUNDS = f"""WITH {_DASHBOARD_CTES}, load_axes AS (
    SELECT series_key, range_name, count(valid_at) AS point_rows, min(valid_at) AS first_at, max(valid_at) AS last_at,
        coalesce(0.98 * least(min(point_forecast_mw), min(actual_load_mw)), 0) AS axis_min_mw,
        coalesce(1.02 * greatest(max(point_forecast_mw), max(actual_load_mw)), 1.02) AS axis_max_mw
    FROM range_points GROUP BY ALL
), mape_axes AS (
    SELECT r.series_key, range_name, count(valid_date) AS metric_days,
        greatest(1, max(point_mape_percent)) AS max_mape_percent
    FROM ranges r LEFT JOIN bars b ON b.series_key = r.series_key AND valid_date BETWEEN first_day AND last_day
    GROUP BY ALL)
FROM load_axes JOIN mape_axes USING (series_key, range_name)"""

DASHBOARD_HEADER = f"""WITH {_DASHBOARD_CTES}, last_issued AS (
    FROM forecast_runs QUALIFY row_number() OVER (PARTITION BY series_key ORDER BY issued_at DESC, run_id DESC) = 1)
SELECT series_key, model_version, forecast_date, issued_at,
    (SELECT count(*) FROM newest WHERE series_key = s.series_key) AS shown_days,
    (SELECT count(*) FROM points WHERE series_key = s.series_key) AS total_rows,
    (SELECT count(actual_load_mw) FROM points WHERE series_key = s.series_key) AS actual_rows
FROM load_series s LEFT JOIN last_issued USING (series_key)"""

DASHBOARD_RECENT_RUNS = """
SELECT run_id, series_key,
    row_number() OVER (PARTITION BY series_key ORDER BY issued_at DESC, run_id DESC)::INT AS recency,
    model_version, forecast_date, issued_at,
    row_number() OVER (PARTITION BY series_key, forecast_date ORDER BY issued_at DESC, run_id DESC) = 1 AS shown
FROM forecast_runs QUALIFY recency <= 365"""

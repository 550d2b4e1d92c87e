"""DuckDB reference queries for the accuracy reports."""

from gridmorrow.plans.shared_sql import (
    CALENDAR,
    HOURLY,
    LABELED,
    LOAD_FEATURES,
    OPERATOR_HOURLY,
    SCORED_LATEST_RUNS,
    SCORED_LATEST_RUNS_PER_MODEL,
    SPLITS,
    local_day,
    mae,
    mape,
    mape_of_nonzero,
    pinball,
)

POINT_METRICS = f"""WITH {SCORED_LATEST_RUNS_PER_MODEL}
SELECT series_key, model_version, count(*) AS scored_rows, count(*) FILTER (actual_load_mw = 0) AS zero_actuals,
    {mae("point_forecast_mw")} AS mae_mw, {mape("point_forecast_mw")} AS mape_percent
FROM scored GROUP BY series_key, model_version"""

QUANTILE_METRICS = f"""WITH {SCORED_LATEST_RUNS_PER_MODEL}, levels AS (
    SELECT *, unnest(['q10', 'q50', 'q90']) AS level, unnest([0.1, 0.5, 0.9]) AS q,
        unnest([q10_forecast_mw, q50_forecast_mw, q90_forecast_mw]) AS forecast
    FROM scored)
SELECT series_key, model_version, level, count(*) AS scored_rows, {mae("forecast")} AS mae_mw,
    {mape("forecast")} AS mape_percent, {pinball("forecast", "q")} AS pinball_loss
FROM levels WHERE forecast IS NOT NULL GROUP BY series_key, model_version, level"""

INTERVAL_COVERAGE = f"""WITH {SCORED_LATEST_RUNS_PER_MODEL}
SELECT series_key, model_version, count(*) AS scored_rows,
    count(*) - count(q10_forecast_mw + q90_forecast_mw) AS unbounded_rows,
    count(*) FILTER (q10_forecast_mw > q90_forecast_mw) AS crossed_rows,
    count(*) FILTER (q10_forecast_mw <= q90_forecast_mw AND actual_load_mw < q10_forecast_mw) AS below_rows,
    count(*) FILTER (q10_forecast_mw <= q90_forecast_mw AND actual_load_mw > q90_forecast_mw) AS above_rows,
    count(*) FILTER (actual_load_mw BETWEEN q10_forecast_mw AND q90_forecast_mw) AS covered_rows,
    covered_rows / scored_rows AS coverage, avg(q90_forecast_mw - q10_forecast_mw) AS mean_width_mw
FROM scored GROUP BY series_key, model_version"""

STORED_VS_OPERATOR = f"""WITH {SCORED_LATEST_RUNS}, {OPERATOR_HOURLY}
SELECT series_key, date_trunc('month', forecast_date)::DATE AS month_start, count(*) AS rows_compared,
    {mae("point_forecast_mw")} AS our_mae_mw, {mape("point_forecast_mw")} AS our_mape_percent,
    {mae("forecast_mw")} AS operator_mae_mw, {mape("forecast_mw")} AS operator_mape_percent,
    operator_mape_percent - our_mape_percent AS mape_difference_points
FROM scored JOIN operator_hourly USING (series_key, valid_at)
WHERE forecast_mw IS NOT NULL GROUP BY series_key, month_start"""

ERROR_BY_CALENDAR = f"""WITH {SCORED_LATEST_RUNS}, dated AS (
    SELECT series_key, actual_load_mw, point_forecast_mw, {CALENDAR}
    FROM scored LEFT JOIN holiday_calendar ON holiday_date = {local_day("valid_at")}
), categories AS (
    SELECT *, unnest(['hour', 'day_of_week', 'month', 'holiday_name']) AS feature,
        unnest([hour::TEXT, day_of_week::TEXT, month::TEXT, holiday_name]) AS category
    FROM dated)
SELECT series_key, feature, category, count(*) AS scored_rows,
    count(*) FILTER (point_forecast_mw > actual_load_mw) AS over_rows, {mae("point_forecast_mw")} AS mae_mw,
    {mape_of_nonzero("point_forecast_mw")} AS mape_percent
FROM categories GROUP BY ALL"""

NAIVE_BASELINE_SCORES = f"""WITH {HOURLY}, {LABELED}, {SPLITS}, baselines AS (
    SELECT *, unnest(['lag_1d', 'lag_7d', 'mean_24']) AS baseline, unnest([{LOAD_FEATURES}]) AS forecast
    FROM features JOIN splits ON {local_day("valid_at")} BETWEEN first_day AND end_day - 1
    WHERE profile = 'historical' AND list_count([{LOAD_FEATURES}, actual_load_mw]) = 4)
SELECT series_key, split_name, baseline, count(*) AS scored_rows, {mae("forecast")} AS mae_mw,
    {mape("forecast")} AS mape_percent
FROM baselines GROUP BY series_key, split_name, baseline"""

# Sorted errors per month, used to validate the approximate percentiles.
SORTED_MONTHLY_ERRORS = f"""WITH {SCORED_LATEST_RUNS}
SELECT date_trunc('month', forecast_date)::DATE AS month_start,
    list_sort(list(100 * abs((actual_load_mw - point_forecast_mw) / actual_load_mw))) AS errors
FROM scored WHERE actual_load_mw <> 0 GROUP BY ALL"""

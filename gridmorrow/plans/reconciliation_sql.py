"""DuckDB reference SQL for the forecast run reconciliation queries."""

from gridmorrow.plans.shared_sql import (
    DAY_SCORES,
    FORECAST_COLUMNS,
    HOURLY,
    LINES,
    NEWEST_RUNS,
    OPEN_RUNS,
    TODAY,
    hourly_load_subquery,
    local_day_hours,
    local_day,
    upsert_load_subquery,
    midnight,
)

# Requires the `chosen` CTE. Scores those runs after backfilling days with missing hours from the load feed.
_CAUGHT_UP_SCORES = f"""{LINES}, short_days AS (
    SELECT DISTINCT series_key, forecast_date
    FROM (SELECT *, unnest({local_day_hours("forecast_date")}) AS valid_at FROM chosen)
    LEFT JOIN {hourly_load_subquery("raw_load")} USING (series_key, valid_at) WHERE actual_load_mw IS NULL
), fetched AS (
    FROM (SELECT *, {local_day("observed_at")} AS forecast_date FROM load_winners)
    SEMI JOIN short_days USING (series_key, forecast_date)
), hourly AS {hourly_load_subquery(upsert_load_subquery("fetched"))}, {DAY_SCORES}, outcomes AS (
    FROM (SELECT DISTINCT series_key FROM forecast_runs)
    LEFT JOIN statuses USING (series_key) LEFT JOIN metrics USING (run_id))"""

# Requires the `hourly` CTE.
BACKLOG_METRICS = f"""{OPEN_RUNS}, chosen AS (FROM open_runs), {DAY_SCORES}
SELECT run_id, series_key, forecast_date AS valid_date, metrics.* EXCLUDE (run_id)
FROM statuses JOIN metrics USING (run_id)"""

FORECAST_RUN_AUDIT = f"""WITH runs AS (SELECT *, {local_day_hours("forecast_date")} AS expected FROM forecast_runs)
SELECT run_id, series_key, forecast_date, len(expected)::INT AS expected_hours,
    horizon_start = {midnight("forecast_date")} AND horizon_end = {midnight("forecast_date + 1")} AS horizon_ok,
    (len(expected) - count(*) FILTER (list_contains(expected, valid_at)))::INT AS missing_hours,
    count(valid_at) FILTER (NOT list_contains(expected, valid_at)) AS stray_rows,
    count(valid_at) - count(q10_forecast_mw + q50_forecast_mw + q90_forecast_mw) AS null_quantile_rows,
    horizon_ok AND missing_hours = 0 AND stray_rows = 0 AS whole_day
FROM runs LEFT JOIN forecast_values USING (run_id)
GROUP BY run_id, series_key, forecast_date, expected, horizon_start, horizon_end"""

UNRECONCILED_RUNS = f"""WITH {OPEN_RUNS}
SELECT run_id, series_key, model_version, forecast_date,
    row_number() OVER (PARTITION BY series_key ORDER BY forecast_date) AS queue_position,
    ({TODAY} - forecast_date)::INT AS days_waiting, run_count - 1 AS superseded_runs
FROM open_runs"""

MERGE_FORECAST_RERUNS = f"""WITH runs AS (
    SELECT *, arg_max(run_id, issued_at) OVER (PARTITION BY series_key, model_version, forecast_date) AS newest_id
    FROM forecast_runs)
SELECT newest_id AS run_id, valid_at, series_key, model_version, forecast_date, runs.run_id AS source_run_id,
    {FORECAST_COLUMNS}
FROM runs JOIN forecast_values USING (run_id)
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY newest_id, valid_at)"""

ATTACH_ACTUALS = f"""WITH {HOURLY}, actuals AS (SELECT *, {local_day("valid_at")} AS forecast_date FROM hourly)
SELECT run_id, valid_at, series_key, {FORECAST_COLUMNS}, actual_load_mw,
    CASE WHEN actual_load_mw IS NOT NULL THEN valid_at END AS actual_observed_at
FROM forecast_runs JOIN forecast_values USING (run_id) LEFT JOIN actuals USING (series_key, forecast_date, valid_at)"""

RECONCILE_OLDEST_RUN = f"""WITH {OPEN_RUNS}, chosen AS (
    FROM open_runs QUALIFY forecast_date = min(forecast_date) OVER (PARTITION BY series_key)
), {_CAUGHT_UP_SCORES}
SELECT series_key, run_id, forecast_date, coalesce(status, 'nothing_to_reconcile') AS status, evaluated_rows,
    point_mae_mw, point_mape_percent, interval_coverage
FROM outcomes"""

RECONCILE_GIVEN_DATE = f"""WITH {NEWEST_RUNS}, chosen AS (
    FROM newest WHERE forecast_date = DATE '2026-10-25'
), {_CAUGHT_UP_SCORES}
SELECT * EXCLUDE (forecast_date) REPLACE (coalesce(status, 'no_run') AS status) FROM outcomes"""

RECONCILE_UNTIL_BLOCKED = f"""WITH {OPEN_RUNS}, chosen AS (FROM open_runs), {_CAUGHT_UP_SCORES}, walked AS (
    SELECT *, bool_and(status = 'reconciled') OVER (PARTITION BY series_key ORDER BY forecast_date) AS closed
    FROM outcomes)
SELECT series_key, count(run_id) AS open_before, count(run_id) FILTER (NOT closed) AS open_after,
    count(run_id) FILTER (closed) AS reconciled_days,
    coalesce(arg_min(status, forecast_date) FILTER (NOT closed), 'nothing_to_reconcile') AS final_status,
    min(forecast_date) FILTER (NOT closed) AS blocked_date,
    coalesce(sum(evaluated_rows) FILTER (closed), 0)::BIGINT AS evaluated_rows,
    avg(point_mae_mw) FILTER (closed) AS mean_daily_mae_mw
FROM walked GROUP BY series_key"""

RECONCILE_BACKLOG = f"WITH {HOURLY}, {BACKLOG_METRICS}"

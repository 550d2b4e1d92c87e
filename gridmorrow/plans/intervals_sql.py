"""DuckDB statements for interval calibration."""

from gridmorrow.plans.shared_sql import (
    ARCHIVE_END,
    SCORED_ALL_RUNS,
    SCORED_LATEST_RUNS,
    coverage,
)

_USABLE = """usable AS (
    SELECT *, greatest(q10_forecast_mw - actual_load_mw, actual_load_mw - q90_forecast_mw, 0) AS score
    FROM scored WHERE q10_forecast_mw IS NOT NULL AND q90_forecast_mw IS NOT NULL)"""

_ADJUSTMENT = """count(*) AS calibration_rows,
        least(ceil((count(*) + 1) * 0.8::DOUBLE), count(*))::BIGINT AS score_rank,
        list_sort(list(score))[score_rank] AS adjustment_mw"""

_FITTED = f"""{SCORED_LATEST_RUNS}, {_USABLE}, calibration AS (
    FROM usable WHERE forecast_date >= DATE '2026-07-01' AND forecast_date < {ARCHIVE_END}
), fitted AS (SELECT series_key, {_ADJUSTMENT} FROM calibration GROUP BY series_key)"""

CONFORMAL_CALIBRATION = f"""WITH {_FITTED}
SELECT fitted.*, {coverage()} AS coverage_before, {coverage("adjustment_mw")} AS coverage_after
FROM fitted JOIN calibration USING (series_key) GROUP BY ALL"""

FROZEN_INTERVAL_TEST = f"""WITH {_FITTED}
SELECT series_key, adjustment_mw, count(*) AS test_rows, {coverage()} AS raw_coverage,
    {coverage("adjustment_mw")} AS coverage, avg(q90_forecast_mw - q10_forecast_mw + 2 * adjustment_mw) AS mean_width_mw
FROM fitted JOIN usable USING (series_key) WHERE forecast_date >= {ARCHIVE_END} GROUP BY ALL"""

ROLLING_CONFORMAL_ADJUSTMENT = f"""WITH {SCORED_LATEST_RUNS}, {_USABLE}, fitted AS (
    SELECT series_key, forecast_date, {_ADJUSTMENT}
    FROM (SELECT series_key, forecast_date + unnest(range(1, 29))::INT AS forecast_date, score FROM usable)
    GROUP BY series_key, forecast_date)
SELECT series_key, forecast_date, count(*) AS day_rows, coalesce(calibration_rows, 0) AS calibration_rows,
    adjustment_mw, CASE WHEN adjustment_mw IS NOT NULL THEN {coverage("adjustment_mw")} END AS coverage
FROM usable LEFT JOIN fitted USING (series_key, forecast_date)
GROUP BY series_key, forecast_date, fitted.calibration_rows, adjustment_mw"""

POOLED_CONFORMAL_ADJUSTMENT = f"""WITH {SCORED_ALL_RUNS}, {_USABLE}, pool AS (
    SELECT unnest([50, 80, 90, 95, 99, 100]) AS coverage_percent, count(*) AS calibration_rows FROM usable
), wanted AS (
    SELECT *, least(ceil((calibration_rows + 1) * (coverage_percent / 100)), calibration_rows)::BIGINT AS score_rank
    FROM pool)
SELECT wanted.*, score AS adjustment_mw
FROM wanted JOIN (SELECT score, row_number() OVER (ORDER BY score) AS score_rank FROM usable) USING (score_rank)"""

# Sorted scores per series, used to verify the approximate adjustments.
SORTED_SERIES_SCORES = f"""WITH {SCORED_ALL_RUNS}, {_USABLE}
SELECT series_key, list_sort(list(score)) AS scores FROM usable GROUP BY ALL"""

"""DuckDB reference SQL for the training job output columns that do not depend on fitted models."""

from gridmorrow.plans.shared_sql import (
    HOURLY,
    LABELED,
    LOAD_FEATURES,
    OPERATOR_HOURLY,
    SPLITS,
    local_day,
    mae,
    mape,
)

_LAG_MAE = mae("load_lag_1d_same_clock_hour")

DATED_FEATURES = f"""{HOURLY}, {LABELED}, dated AS (
    SELECT *, {local_day("valid_at")} AS day,
        list_count([{LOAD_FEATURES}, apparent_temperature, dew_point_2m]) = 5 AS has_features,
        has_features AND actual_load_mw IS NOT NULL AS usable
    FROM features)"""


def _eligibility_query(profile: str, split_count: int, eval_split: str) -> str:
    return f"""WITH {DATED_FEATURES}, {SPLITS}
SELECT series_key, bool_and(usable) AND count(DISTINCT split_name) = {split_count} AS accepted,
    CASE WHEN accepted THEN count(*) FILTER (split_name IN ('train', 'val')) END AS fit_rows,
    CASE WHEN accepted THEN count(*) FILTER (split_name = '{eval_split}') END AS {eval_split}_rows,
    CASE WHEN accepted THEN {_LAG_MAE} FILTER (split_name = '{eval_split}') END AS lag_mae_mw
FROM dated JOIN splits ON day >= first_day AND day < end_day WHERE profile = '{profile}' GROUP BY series_key"""


HISTORICAL_ELIGIBILITY = _eligibility_query("historical", 4, "test")

PRODUCTION_ELIGIBILITY = _eligibility_query("production", 2, "calibration")

SELECTION_ROWS = f"""WITH {DATED_FEATURES}
SELECT series_key, count(*) FILTER (year(day) < 2026) AS train_rows, count(*) FILTER (year(day) = 2026) AS val_rows,
    {_LAG_MAE} FILTER (year(day) = 2026) AS lag_loss
FROM dated WHERE usable AND day BETWEEN DATE '2019-01-01' AND DATE '2026-03-31'
GROUP BY series_key HAVING train_rows > 0 AND val_rows > 0"""

BACKTEST_FOLDS = f"""WITH {DATED_FEATURES}, folds AS (
    SELECT *, unnest(['2026-01-01', '2026-04-01', '2026-07-01', '2026-10-01']::DATE[]) AS origin_date FROM dated)
SELECT series_key, origin_date, count(*) FILTER (day < origin_date) AS fit_rows,
    count(*) FILTER (day >= origin_date) AS test_rows, {_LAG_MAE} FILTER (day >= origin_date) AS lag_mae_mw
FROM folds WHERE usable AND day < origin_date + INTERVAL 3 MONTH
GROUP BY series_key, origin_date HAVING fit_rows > 0 AND test_rows > 0"""

OPERATOR_TEST_ERRORS = f"""WITH {DATED_FEATURES}, {OPERATOR_HOURLY}, tested AS (
    FROM dated WHERE day BETWEEN DATE '2026-07-01' AND DATE '2026-09-15'
        AND series_key IN (SELECT series_key FROM dated WHERE usable AND day < DATE '2026-04-01')
    QUALIFY bool_and(has_features) OVER (PARTITION BY series_key))
SELECT series_key, count(*) AS rows_compared, {mae("forecast_mw")} AS operator_mae_mw,
    {mape("forecast_mw")} AS operator_mape_percent
FROM tested JOIN operator_hourly USING (series_key, valid_at) WHERE usable AND forecast_mw IS NOT NULL
GROUP BY series_key"""

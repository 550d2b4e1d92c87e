"""DuckDB statements for validating model input frames."""

from gridmorrow.plans.shared_sql import (
    LOAD_FEATURES,
    finite_or_null,
    local_day_hours,
    local_day,
)

_CATEGORY_CONSTRAINTS = {
    "hour": "BETWEEN 0 AND 23",
    "day_of_week": "BETWEEN 0 AND 6",
    "month": "BETWEEN 1 AND 12",
    "weekend": "IN (0, 1)",
    "is_holiday": "IN (0, 1)",
    "holiday_name": "IN (SELECT holiday_name FROM holiday_calendar UNION SELECT 'none')",
}
_COLUMNS = [
    *LOAD_FEATURES.split(", "),
    *_CATEGORY_CONSTRAINTS,
    "apparent_temperature",
    "dew_point_2m",
    "actual_load_mw",
]


def _null_if_invalid(column: str) -> str:
    value = (
        f"CASE WHEN {column} {_CATEGORY_CONSTRAINTS[column]} THEN {column} END"
        if column in _CATEGORY_CONSTRAINTS
        else finite_or_null(column)
    )
    return f"{value} AS {column}"


def _invalid_values_query(column: str) -> str:
    invalid_cases = (
        f"WHEN isnan({column}) THEN 'missing' WHEN isinf({column}) THEN 'infinite'"
    )
    if column in _CATEGORY_CONSTRAINTS:
        invalid_cases = f"WHEN NOT ({column} {_CATEGORY_CONSTRAINTS[column]}) THEN 'unknown_category'"
    return f"""SELECT dataset_id, frame_name, row_no, '{column}' AS column_name,
        CASE WHEN {column} IS NULL THEN 'missing' {invalid_cases} END AS problem FROM feature_frames"""


READ_FEATURE_VERSION = f"""
SELECT dataset_id, frame_name, row_no, valid_at, {", ".join(map(_null_if_invalid, _COLUMNS))}
FROM feature_frames WHERE feature_version = 'calendar_load_v1'"""

FRAME_TIME_KEY_CHECK = """WITH steps AS (
    SELECT *, epoch_us(valid_at) - lag(epoch_us(valid_at)) OVER (PARTITION BY dataset_id, frame_name ORDER BY row_no)
        AS step
    FROM feature_frames)
SELECT dataset_id, frame_name, count(*) AS row_count, count(*) - count(valid_at) AS null_times,
    count(valid_at) - count(DISTINCT valid_at) AS repeated_times, count(*) FILTER (step < 0) AS backward_steps,
    count(*) FILTER (valid_at <> date_trunc('hour', valid_at)) AS off_hour_rows,
    count(*) FILTER (step > 3600000000) AS long_steps,
    CASE WHEN null_times > 0 THEN 'null_time' WHEN repeated_times > 0 OR backward_steps > 0 THEN 'not_sorted_unique'
        WHEN off_hour_rows > 0 THEN 'off_hour' WHEN long_steps > 0 THEN 'gap' ELSE 'ok' END AS verdict
FROM steps GROUP BY dataset_id, frame_name"""

FRAME_VALUE_CHECK = f"""
SELECT dataset_id, frame_name, column_name, problem, count(*) AS bad_rows, min(row_no) AS first_row_no
FROM ({" UNION ALL ".join(map(_invalid_values_query, _COLUMNS))})
WHERE problem IS NOT NULL AND NOT (frame_name = 'predict' AND column_name = 'actual_load_mw') GROUP BY ALL"""

_FRAMES = f"""frames AS (
    FROM (
        SELECT dataset_id, frame_name, min(valid_at) AS first_at, max(valid_at) AS last_at,
            list(valid_at ORDER BY row_no) AS times, bool_or(NOT isnan(actual_load_mw)) AS has_label
        FROM feature_frames GROUP BY ALL)
    JOIN ({FRAME_TIME_KEY_CHECK}) USING (dataset_id, frame_name)
    LEFT JOIN (SELECT DISTINCT dataset_id, frame_name, true AS bad_value FROM ({FRAME_VALUE_CHECK}))
        USING (dataset_id, frame_name))"""

VALIDATE_TRAINING_SETS = f"""WITH {_FRAMES}, wanted AS (
    SELECT dataset_id, unnest(['train', 'val', 'calibration', 'test']) AS frame_name, unnest(range(4)) AS place
    FROM (SELECT DISTINCT dataset_id FROM feature_frames)
), graded AS (
    SELECT *, CASE WHEN row_count IS NULL THEN 1 WHEN verdict <> 'ok' THEN 2
        WHEN first_at <= lag(last_at) OVER (PARTITION BY dataset_id ORDER BY place) THEN 3
        WHEN bad_value THEN 4 ELSE 5 END AS grade
    FROM wanted LEFT JOIN frames USING (dataset_id, frame_name))
SELECT dataset_id, ['empty_split', 'bad_time_key', 'out_of_order', 'bad_value', 'ok'][min(grade)] AS verdict,
    first(frame_name ORDER BY grade, place) FILTER (grade < 5) AS failed_split,
    coalesce(sum(row_count), 0)::BIGINT AS labeled_rows, min(first_at) AS first_at, max(last_at) AS last_at
FROM graded GROUP BY dataset_id"""

VALIDATE_PREDICTION_FRAMES = f"""WITH {_FRAMES}, dated AS (
    SELECT *, {local_day("first_at")} AS forecast_date FROM frames WHERE frame_name = 'predict')
SELECT dataset_id, row_count, forecast_date, len({local_day_hours("forecast_date")})::INT AS expected_hours,
    CASE WHEN verdict <> 'ok' THEN 'bad_time_key' WHEN times <> {local_day_hours("forecast_date")} THEN 'not_one_day'
        WHEN has_label THEN 'has_label' WHEN bad_value THEN 'bad_value' ELSE 'ok' END AS verdict
FROM dated"""

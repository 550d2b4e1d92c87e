"""Common table expressions (CTEs) shared by the DuckDB reference SQL. They assume ``TimeZone = 'UTC'``.

The queries favour a simple, hour-by-hour implementation of each rule over speed, so that they validate
the Spark plans independently instead of duplicating their logic.
"""

from gridmorrow.settings import TIME_ZONE


def local(timestamp: str) -> str:
    return f"timezone('{TIME_ZONE}', {timestamp})"


def local_day(timestamp: str) -> str:
    return f"{local(timestamp)}::DATE"


def midnight(day: str) -> str:
    return f"timezone('{TIME_ZONE}', ({day})::TIMESTAMP)"


def local_day_hours(day: str) -> str:
    """Return a SQL expression listing the start timestamp of each hour in a local day."""
    return f"range({midnight(day)}, {midnight(f'{day} + 1')}, INTERVAL 1 HOUR)"


def explode_date_range(first_date: str, last_date: str) -> str:
    return f"unnest(generate_series({first_date}, {last_date}, INTERVAL 1 DAY))::DATE"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_number(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?"
    parsed_offset = rf"try_cast(regexp_extract({text}, '-?\d\d:\d\d$') AS INTERVAL)"
    offset = rf"CASE WHEN regexp_matches({text}, '[+-]\d\d:\d\d$') THEN {parsed_offset} ELSE INTERVAL 0 HOUR END"
    naive_timestamp = (
        rf"try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND abs(epoch({offset})) <= 18 * 3600
        THEN timezone('UTC', {naive_timestamp} - {offset}) END"""


def mae(forecast: str) -> str:
    return f"avg(abs(actual_load_mw - {forecast}))"


def mape_of_nonzero(forecast: str) -> str:
    return f"100 * avg(abs((actual_load_mw - {forecast}) / nullif(actual_load_mw, 0)))"


def mape(forecast: str) -> str:
    return (
        f"CASE WHEN bool_and(actual_load_mw <> 0) THEN {mape_of_nonzero(forecast)} END"
    )


def coverage(margin: str = "0") -> str:
    in_interval = f"actual_load_mw BETWEEN q10_forecast_mw - {margin} AND q90_forecast_mw + {margin}"
    return f"avg(coalesce({in_interval}, false)::INT)"


def pinball(forecast: str, level: str) -> str:
    error = f"(actual_load_mw - {forecast})"
    return f"CASE WHEN count({forecast}) = count(*) THEN avg(greatest({level} * {error}, ({level} - 1) * {error})) END"


def hourly_load_subquery(readings: str) -> str:
    return f"""(
    SELECT series_key, date_trunc('hour', observed_at) AS valid_at, count(*) AS readings,
        count({finite_or_null("actual_load_mw")}) AS valid_readings, avg({finite_or_null("actual_load_mw")}) AS actual_load_mw
    FROM {readings} GROUP BY ALL)"""


def upsert_load_subquery(updates: str) -> str:
    return f"""(
    SELECT series_key, observed_at, actual_load_mw, fetched_at AS source_fetched_at FROM {updates}
    UNION ALL
    SELECT series_key, observed_at, {finite_or_null("actual_load_mw")}, source_fetched_at
    FROM raw_load ANTI JOIN {updates} USING (series_key, observed_at))"""


TODAY = "DATE '2026-11-01'"
ARCHIVE_END = "DATE '2026-09-16'"
FORECAST_COLUMNS = (
    "point_forecast_mw, q10_forecast_mw, q50_forecast_mw, q90_forecast_mw"
)
LOAD_FEATURES = "load_lag_1d_same_clock_hour, load_lag_7d_same_clock_hour, load_mean_24_clock_hours_ending_1d_ago"
IN_WINDOW = "observed_at >= window_start AND observed_at < window_end"

HOURLY = f"hourly AS {hourly_load_subquery('raw_load')}"

# Requires the `hourly` CTE.
SPANNED_HOURS = """spans AS (
    SELECT series_key, min(valid_at) AS first_hour, max(valid_at) AS last_hour FROM hourly GROUP BY ALL
), spanned AS (
    SELECT series_key, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS valid_at FROM spans)"""

LINES = f"""lines AS MATERIALIZED (
    SELECT DISTINCT *, {parse_timestamp("time_text")} AS observed_at, {parse_number("load_text")} AS actual_load_mw
    FROM load_feed
), load_winners AS (
    FROM lines WHERE {IN_WINDOW}
    QUALIFY row_number() OVER (PARTITION BY series_key, observed_at ORDER BY fetched_at DESC, line_id DESC) = 1)"""

MERGED_HOURLY = (
    f"{LINES}, hourly AS {hourly_load_subquery(upsert_load_subquery('load_winners'))}"
)

WEATHER = f"""bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc, unnest(range(2, 8))::INT AS lead_days
    FROM (SELECT DISTINCT * FROM weather_responses)
), arrays AS (
    SELECT *, doc -> '$.hourly.time' AS times,
        doc -> ('$.hourly.apparent_temperature_previous_day' || lead_days) AS temperatures,
        doc -> ('$.hourly.dew_point_2m_previous_day' || lead_days) AS dew_points,
        [doc ->> ('$.hourly_units.apparent_temperature_previous_day' || lead_days),
         doc ->> ('$.hourly_units.dew_point_2m_previous_day' || lead_days)] AS units
    FROM bodies
), judged AS MATERIALIZED (
    SELECT * EXCLUDE (body, doc), CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(doc, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
        WHEN [json_type(times), json_type(temperatures), json_type(dew_points)]
            IS DISTINCT FROM ['ARRAY', 'ARRAY', 'ARRAY'] THEN 'missing_column'
        WHEN json_array_length(times) <> json_array_length(temperatures)
            OR json_array_length(times) <> json_array_length(dew_points) THEN 'ragged'
        WHEN units IS DISTINCT FROM ['°C', '°C'] THEN 'bad_unit'
        ELSE 'ok' END AS verdict
    FROM arrays
), position_texts AS (
    SELECT response_id, series_key, lead_days, fetched_at, window_start, window_end,
        unnest(range(json_array_length(times)::BIGINT)) AS position, unnest(times ->> '$[*]') AS time_text,
        unnest(temperatures ->> '$[*]') AS temperature, unnest(dew_points ->> '$[*]') AS dew_point
    FROM judged WHERE verdict = 'ok'
), positions AS (
    FROM (SELECT *, {parse_timestamp("time_text")} AS observed_at, {parse_number("temperature")} AS apparent_temperature,
        {parse_number("dew_point")} AS dew_point_2m FROM position_texts)
    WHERE {IN_WINDOW}
), lead_winners AS (
    FROM positions QUALIFY row_number() OVER (
        PARTITION BY series_key, lead_days, observed_at ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
), weather_winners AS (FROM lead_winners WHERE lead_days = 2)"""

# Requires the `hourly` CTE.
SLOTS = f"""{SPANNED_HOURS}, real_slots AS (
    SELECT series_key, {local("valid_at")} AS slot, avg(actual_load_mw) AS load_mw FROM hourly GROUP BY ALL
), slot_grid AS (
    SELECT series_key, unnest(generate_series({local("first_hour")}, {local("last_hour")}, INTERVAL 1 HOUR)) AS slot
    FROM spans
), slot_counts AS (
    SELECT {local("valid_at")} AS slot, count(*) AS occurrences
    FROM (SELECT unnest({local_day_hours("day")}) AS valid_at FROM (SELECT DISTINCT slot::DATE AS day FROM slot_grid))
    GROUP BY ALL
), slots AS (
    SELECT series_key, slot,
        CASE occurrences WHEN 1 THEN 'normal' WHEN 2 THEN 'repeated' ELSE 'skipped' END AS slot_kind,
        CASE WHEN occurrences IS NULL THEN (lag(load_mw) OVER w + lead(load_mw) OVER w) / 2 ELSE load_mw END AS load_mw
    FROM slot_grid LEFT JOIN slot_counts USING (slot) LEFT JOIN real_slots USING (series_key, slot)
    WINDOW w AS (PARTITION BY series_key ORDER BY slot))"""

CALENDAR = f"""hour({local("valid_at")})::INT AS hour, (isodow({local("valid_at")}) - 1)::INT AS day_of_week,
        month({local("valid_at")})::INT AS month, (isodow({local("valid_at")}) >= 6)::INT AS weekend,
        (holiday_date IS NOT NULL)::INT AS is_holiday, coalesce(holiday_name, 'none') AS holiday_name"""

# Requires the `slots` CTE and a `targets` CTE with series_key and valid_at.
FEATURES = f"""rolled AS (
    SELECT *, CASE WHEN count(load_mw) OVER w = 24 THEN avg(load_mw) OVER w END AS mean_mw
    FROM slots WINDOW w AS (PARTITION BY series_key ORDER BY slot ROWS 23 PRECEDING)
), features AS (
    SELECT t.series_key, t.valid_at, d.load_mw AS load_lag_1d_same_clock_hour,
        k.load_mw AS load_lag_7d_same_clock_hour, d.mean_mw AS load_mean_24_clock_hours_ending_1d_ago, {CALENDAR},
        {finite_or_null("apparent_temperature")} AS apparent_temperature, {finite_or_null("dew_point_2m")} AS dew_point_2m,
        actual_load_mw
    FROM targets t LEFT JOIN hourly USING (series_key, valid_at)
    LEFT JOIN rolled d ON d.series_key = t.series_key AND d.slot = {local("valid_at")} - INTERVAL 1 DAY
    LEFT JOIN rolled k ON k.series_key = t.series_key AND k.slot = {local("valid_at")} - INTERVAL 7 DAY
    LEFT JOIN raw_weather w ON w.series_key = t.series_key AND w.observed_at = valid_at
    LEFT JOIN holiday_calendar ON holiday_date = {local_day("valid_at")})"""

# Requires the `hourly` CTE.
LABELED = f"""{SLOTS}, first_days AS (
    SELECT *, {local_day("first_hour")} + (hour({local("first_hour")}) > 0)::INT + 7 AS first_day FROM spans
), targets AS (
    SELECT series_key,
        unnest(range({midnight("first_day")}, {midnight(local_day("last_hour") + " + 1")}, INTERVAL 1 HOUR)) AS valid_at
    FROM first_days
), {FEATURES}"""

SPLITS = """splits(profile, split_name, first_day, end_day) AS (VALUES
    ('historical', 'train', DATE '2019-01-01', DATE '2026-01-01'),
    ('historical', 'val', DATE '2026-01-01', DATE '2026-04-01'),
    ('historical', 'calibration', DATE '2026-04-01', DATE '2026-07-01'),
    ('historical', 'test', DATE '2026-07-01', DATE '2026-09-16'),
    ('production', 'train', DATE '2019-01-01', DATE '2026-07-01'),
    ('production', 'calibration', DATE '2026-07-01', DATE '2026-09-16'))"""

OPERATOR_HOURLY = f"""operator_instants AS (
    SELECT series_key, valid_at, count(*) > 1 AS conflict, CASE WHEN count(*) = 1 THEN max(value) END AS value
    FROM (SELECT DISTINCT series_key, valid_at, nullif(forecast_mw, 'NaN'::DOUBLE) AS value FROM operator_forecasts)
    WHERE valid_at IS NOT NULL GROUP BY series_key, valid_at
), operator_hourly AS (
    SELECT series_key, date_trunc('hour', valid_at) AS valid_at, avg({finite_or_null("value")}) AS forecast_mw,
        count({finite_or_null("value")}) AS valid_readings, count(*) FILTER (conflict) AS conflicting_instants
    FROM operator_instants GROUP BY ALL)"""

NEWEST_RUNS = """newest AS (
    SELECT *, count(*) OVER d AS run_count, min(issued_at) OVER d AS first_issued_at FROM forecast_runs
    WINDOW d AS (PARTITION BY series_key, forecast_date)
    QUALIFY row_number() OVER (d ORDER BY issued_at DESC, run_id DESC) = 1)"""

OPEN_RUNS = f"""{NEWEST_RUNS}, open_runs AS (
    FROM newest ANTI JOIN reconciled_runs USING (run_id) WHERE forecast_date < {TODAY})"""

_WITH_ACTUALS = """JOIN forecast_values USING (run_id) JOIN hourly USING (series_key, valid_at)
    WHERE actual_load_mw IS NOT NULL"""
SCORED_LATEST_RUNS = f"{HOURLY}, {NEWEST_RUNS}, scored AS (FROM newest {_WITH_ACTUALS})"
SCORED_ALL_RUNS = f"{HOURLY}, scored AS (FROM forecast_runs {_WITH_ACTUALS})"
SCORED_LATEST_RUNS_PER_MODEL = f"""{HOURLY}, last_words AS (
    FROM forecast_runs QUALIFY issued_at = max(issued_at) OVER (PARTITION BY series_key, model_version, forecast_date)
), scored AS (FROM last_words {_WITH_ACTUALS})"""

# Requires the `hourly` CTE and a `chosen` CTE with the runs to score.
DAY_SCORES = f"""run_hours AS (
    FROM (SELECT run_id, series_key, forecast_date, unnest({local_day_hours("forecast_date")}) AS valid_at FROM chosen)
    LEFT JOIN hourly USING (series_key, valid_at) LEFT JOIN forecast_values USING (run_id, valid_at)
), statuses AS (
    SELECT run_id, series_key, forecast_date, CASE
        WHEN count(actual_load_mw) < count(*) THEN 'incomplete'
        WHEN count(point_forecast_mw) = 0 THEN 'no_values'
        WHEN bool_or(actual_load_mw = 0 AND point_forecast_mw IS NOT NULL) THEN 'zero_actual'
        ELSE 'reconciled' END AS status
    FROM run_hours GROUP BY run_id, series_key, forecast_date
), metrics AS (
    SELECT run_id, count(*) AS evaluated_rows, {mae("point_forecast_mw")} AS point_mae_mw,
        {mape("point_forecast_mw")} AS point_mape_percent,
        {pinball("q10_forecast_mw", "0.1")} AS q10_pinball_loss,
        {pinball("q50_forecast_mw", "0.5")} AS q50_pinball_loss,
        {pinball("q90_forecast_mw", "0.9")} AS q90_pinball_loss, {coverage()} AS interval_coverage
    FROM run_hours JOIN statuses USING (run_id)
    WHERE status = 'reconciled' AND point_forecast_mw IS NOT NULL GROUP BY run_id)"""

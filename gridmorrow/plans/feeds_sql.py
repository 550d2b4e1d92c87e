"""DuckDB statements for the queries on landed responses."""

from gridmorrow.plans.shared_sql import (
    IN_WINDOW,
    LINES,
    WEATHER,
    finite_or_null,
    local,
    local_day,
)

_INSTANTS = """instants AS (
    SELECT series_key, fetch_id, observed_at, count(*) AS line_count,
        count(DISTINCT load_text) + bool_or(load_text IS NULL)::INT AS distinct_texts,
        count(DISTINCT actual_load_mw) AS distinct_numbers, min(actual_load_mw) AS min_mw, max(actual_load_mw) AS max_mw
    FROM lines WHERE observed_at IS NOT NULL GROUP BY ALL)"""

DECODE_LOAD_FEED = f"""WITH {LINES}
SELECT line_id, series_key, fetch_id, observed_at, {local_day("observed_at")} AS local_date,
    date_diff('minute', timezone('UTC', observed_at), {local("observed_at")})::INT AS utc_offset_minutes,
    actual_load_mw,
    CASE WHEN observed_at IS NULL THEN 'bad_time' WHEN {IN_WINDOW} THEN 'ok' ELSE 'outside_window' END AS status
FROM lines"""

CLEAN_LOAD_READINGS = f"""WITH {LINES}, {_INSTANTS}
SELECT series_key, fetch_id, observed_at, line_count AS copies, min_mw AS actual_load_mw
FROM instants WHERE distinct_texts = 1"""

CONFLICTING_READINGS = (
    f"WITH {LINES}, {_INSTANTS} FROM instants WHERE distinct_texts > 1"
)

HOURLY_LOAD_FROM_FEED = f"""WITH {LINES}, {_INSTANTS}, accepted AS (
    SELECT series_key, fetch_id, min(window_start) AS opens, max(window_end) AS closes
    FROM lines ANTI JOIN (FROM instants WHERE distinct_texts > 1) USING (series_key, fetch_id) GROUP BY ALL
    HAVING count(observed_at) = count(*) AND opens = date_trunc('hour', opens) AND closes = date_trunc('hour', closes)
), hours AS (SELECT series_key, fetch_id, unnest(range(opens, closes, INTERVAL 1 HOUR)) AS observed_at FROM accepted)
SELECT series_key, fetch_id, observed_at, avg(min_mw) AS actual_load_mw, count(min_mw) AS valid_readings
FROM hours LEFT JOIN (SELECT * REPLACE (date_trunc('hour', observed_at) AS observed_at) FROM instants)
    USING (series_key, fetch_id, observed_at)
GROUP BY ALL"""

LOAD_REVISION_REPORT = f"""WITH {LINES}, pairs AS (
    SELECT series_key, {local_day("observed_at")} AS local_date, source IS NOT NULL AS known,
        w.actual_load_mw AS fresh, {finite_or_null("r.actual_load_mw")} AS kept
    FROM load_winners w LEFT JOIN raw_load r USING (series_key, observed_at))
SELECT series_key, local_date, count(*) FILTER (NOT known) AS inserted,
    count(fresh) FILTER (known AND kept IS NULL) AS filled, count(kept) FILTER (fresh IS NULL) AS erased,
    count(*) FILTER (fresh <> kept) AS revised,
    count(*) FILTER (known AND fresh IS NOT DISTINCT FROM kept) AS unchanged,
    max(abs(fresh - kept)) FILTER (fresh <> kept) AS max_revision_mw
FROM pairs GROUP BY ALL"""

WEATHER_RESPONSE_AUDIT = f"""WITH {WEATHER}
SELECT response_id, series_key, verdict, CASE WHEN verdict = 'ok' THEN json_array_length(times)::INT END AS positions,
    CASE WHEN verdict = 'ok' THEN coalesce(delivered, 0)::INT END AS window_positions
FROM judged LEFT JOIN (SELECT response_id, lead_days, count(*) AS delivered FROM positions GROUP BY ALL)
    USING (response_id, lead_days)
WHERE lead_days = 2"""

CLEAN_WEATHER_RESPONSES = f"""WITH {WEATHER}
SELECT response_id, observed_at, series_key, count(*)::INT AS copies,
    count(DISTINCT [apparent_temperature, dew_point_2m]) > 1 AS conflict,
    CASE WHEN NOT conflict THEN min(apparent_temperature) END AS apparent_temperature,
    CASE WHEN NOT conflict THEN min(dew_point_2m) END AS dew_point_2m
FROM positions WHERE lead_days = 2 GROUP BY response_id, observed_at, series_key"""

WEATHER_BY_LEAD = f"""WITH {WEATHER}
SELECT series_key, lead_days, observed_at, apparent_temperature, dew_point_2m FROM lead_winners"""

WEATHER_LEAD_DRIFT = f"""WITH {WEATHER}
SELECT series_key, o.lead_days, count(*) AS hours_compared,
    avg(abs(o.apparent_temperature - w.apparent_temperature)) AS apparent_temperature_drift,
    avg(abs(o.dew_point_2m - w.dew_point_2m)) AS dew_point_2m_drift
FROM lead_winners o JOIN weather_winners w USING (series_key, observed_at)
WHERE o.lead_days > 2 AND o.apparent_temperature + w.apparent_temperature + o.dew_point_2m + w.dew_point_2m IS NOT NULL
GROUP BY ALL"""

"""DuckDB statements for request plans and upserts into the raw stores."""

from gridmorrow.plans.shared_sql import (
    ARCHIVE_END,
    HOURLY,
    LINES,
    TODAY,
    WEATHER,
    finite_or_null,
    hourly_load_subquery,
    local_day,
    upsert_load_subquery,
    midnight,
)

_MERGED_WEATHER = f"""(
    SELECT series_key, observed_at, apparent_temperature, dew_point_2m, fetched_at AS source_fetched_at
    FROM weather_winners
    UNION ALL
    SELECT series_key, observed_at, {finite_or_null("apparent_temperature")}, {finite_or_null("dew_point_2m")}, source_fetched_at
    FROM raw_weather ANTI JOIN weather_winners USING (series_key, observed_at))"""


def _backfill_summary_query(
    store_name: str, merged_subquery: str, value_column: str, first_day: str
) -> str:
    archive_filter = f"series_key = s.series_key AND {local_day('observed_at')} BETWEEN {first_day} AND {ARCHIVE_END} - 1"
    return f"""
SELECT series_key, '{store_name}' AS store, (SELECT count(*) FROM {store_name}_winners WHERE {archive_filter}) AS upserted_rows,
    (SELECT count(*) FROM {store_name}_winners ANTI JOIN raw_{store_name} USING (series_key, observed_at) WHERE {archive_filter})
        AS inserted_rows,
    (SELECT count(*) FROM {merged_subquery} WHERE {archive_filter}) AS stored_rows,
    (SELECT sum({value_column}) FROM {merged_subquery} WHERE {archive_filter}) AS value_sum
FROM load_series s WHERE train_start < {ARCHIVE_END}"""


def _catch_up_ctes(first_day: str, end_day: str) -> str:
    """Build CTEs that check each expected hour's load before and after the backfill and derive each series' status."""
    return f"""{HOURLY}, {LINES}, wanted AS (
    SELECT series_key, unnest(range({midnight(first_day)}, {midnight(end_day)}, INTERVAL 1 HOUR)) AS valid_at
    FROM load_series
), gaps AS (
    SELECT series_key, min({local_day("valid_at")}) FILTER (actual_load_mw IS NULL) AS first_missing_day,
        count(actual_load_mw)::INT AS hours_before
    FROM wanted LEFT JOIN hourly USING (series_key, valid_at) GROUP BY ALL
), fetched AS (
    FROM load_winners JOIN gaps USING (series_key)
    WHERE observed_at >= {midnight("first_missing_day")} AND observed_at < {midnight(end_day)}
), afterwards AS (
    SELECT series_key, count(actual_load_mw)::INT AS hours_after, avg(actual_load_mw) AS mean_mw,
        nullif(array_to_string(list_sort(
            list(DISTINCT {local_day("valid_at")}) FILTER (actual_load_mw IS NULL)), ', '), '') AS missing_days
    FROM wanted LEFT JOIN {hourly_load_subquery(upsert_load_subquery("fetched"))} USING (series_key, valid_at) GROUP BY series_key
), gate AS (
    SELECT *, (SELECT count(*) FROM fetched f WHERE f.series_key = gaps.series_key) AS fetched_rows,
        CASE WHEN first_missing_day IS NULL THEN 'complete' WHEN missing_days IS NULL THEN 'caught_up'
            ELSE 'blocked' END AS status
    FROM gaps JOIN afterwards USING (series_key))"""


LOAD_REQUEST_PLAN = f"""WITH starts AS (
    SELECT series_key, unnest(range(train_start - 7, {ARCHIVE_END}, INTERVAL 14 DAY))::DATE AS day
    FROM load_series WHERE train_start < {ARCHIVE_END})
SELECT series_key, row_number() OVER (PARTITION BY series_key ORDER BY day)::INT AS chunk_no,
    {midnight("day")} AS window_start, {midnight(f"least(day + 14, {ARCHIVE_END})")} AS window_end,
    ((epoch(window_end) - epoch(window_start)) / 3600)::INT AS window_hours
FROM starts"""

WEATHER_REQUEST_PLAN = f"""WITH RECURSIVE chunks AS (
    SELECT series_key, 0 AS chunk_no, latitude, longitude, NULL::TIMESTAMPTZ AS window_start,
        {midnight("train_start")} AS window_end
    FROM load_series
    UNION ALL
    SELECT series_key, chunk_no + 1, latitude, longitude, window_end,
        least(date_trunc('day', window_end) + INTERVAL 14 DAY, {midnight(ARCHIVE_END)})
    FROM chunks WHERE window_end < {midnight(ARCHIVE_END)})
SELECT *, window_start::DATE AS start_date, (window_end - INTERVAL 1 HOUR)::DATE AS end_date
FROM chunks WHERE chunk_no > 0"""

INGEST_LOAD_WINDOW = f"WITH {LINES} FROM {upsert_load_subquery('load_winners')}"

INGEST_WEATHER_WINDOW = f"WITH {WEATHER} FROM {_MERGED_WEATHER}"

BACKFILL_RAW_STORE = f"""WITH {LINES}, {WEATHER}
{_backfill_summary_query("load", upsert_load_subquery("load_winners"), "actual_load_mw", "train_start - 7")}
UNION ALL {_backfill_summary_query("weather", _MERGED_WEATHER, "apparent_temperature", "train_start")}"""

ENSURE_FORECAST_HISTORY = f"""WITH {_catch_up_ctes(f"{TODAY} - 7", TODAY)}
SELECT series_key, status, first_missing_day, fetched_rows, missing_days FROM gate"""

ENSURE_ACTUAL_DAY = f"""WITH {_catch_up_ctes("DATE '2026-10-25'", "DATE '2026-10-26'")}
SELECT series_key, status, hours_before, hours_after, fetched_rows,
    CASE WHEN status <> 'blocked' THEN mean_mw END AS mean_load_mw
FROM gate"""

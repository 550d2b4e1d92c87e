"""Merge landed responses into the raw tables by full ingestion, archive backfill or incremental catch-up."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.decoding import finite_or_null
from gridmorrow.guards import ValidationResult
from gridmorrow.operators import load_feed, weather_feed
from gridmorrow.operators.archive import Archive
from gridmorrow.operators.completeness import load_coverage
from gridmorrow.operators.days import DAY_KEYS, explode_dates, filter_to_days
from gridmorrow.operators.hourly import hourly_means
from gridmorrow.periods import ALL_TIME, Period
from gridmorrow.session import checkpointed, run_concurrently
from gridmorrow.settings import LOOKBACK_DAYS
from gridmorrow.sources.store import Store

RowFilter = Callable[[DataFrame], DataFrame]


def merge_load(store: Store, feed_df: DataFrame, row_filter: RowFilter) -> DataFrame:
    """Upsert and return the latest readings that pass ``row_filter``. Quarantine unparseable lines."""
    parsed_df = checkpointed(
        _materialize_with_rejected_text(
            load_feed.decode(feed_df), "observed_at IS NULL", "time_text", "load_text"
        )
    )
    upserted_df, _ = run_concurrently(
        store.spark,
        lambda: store.raw_load.upsert(
            row_filter(load_feed.get_latest_readings(parsed_df))
        ),
        lambda: store.rejected_load_lines.upsert(
            load_feed.get_unparseable_lines(parsed_df)
        ),
    )
    return upserted_df


def merge_weather(
    store: Store, responses_df: DataFrame, row_filter: RowFilter
) -> DataFrame:
    """Upsert and return the latest forecasts that pass ``row_filter``. Quarantine invalid responses."""
    validated_df = checkpointed(
        _materialize_with_rejected_text(
            weather_feed.judge(responses_df), "verdict != 'ok'", "body"
        )
    )
    upserted_df, _ = run_concurrently(
        store.spark,
        lambda: store.raw_weather.upsert(
            row_filter(weather_feed.newest_forecasts(validated_df))
        ),
        lambda: store.rejected_weather_responses.upsert(
            weather_feed.rejected_responses(validated_df)
        ),
    )
    return upserted_df


def _materialize_with_rejected_text(
    parsed_df: DataFrame, reject_condition: str, *text_cols: str
) -> DataFrame:
    """Null out the raw text columns on rows that are not rejected.

    Rows are parsed once for both writes, after which only rejected rows need their raw text.
    """
    return parsed_df.withColumns(
        {name: F.when(F.expr(reject_condition), F.col(name)) for name in text_cols}
    )


def ingest_load(store: Store, period: Period = ALL_TIME) -> DataFrame:
    """Upsert the landed readings for a period. A revision overwrites the stored row, even if its value is null."""
    return merge_load(
        store, filter_by_request_window(store.load_feed, period), _during(period)
    )


def ingest_weather(store: Store, period: Period = ALL_TIME) -> DataFrame:
    """Upsert the landed weather forecasts for a period."""
    return merge_weather(
        store,
        filter_by_request_window(store.weather_responses, period),
        _during(period),
    )


def _during(period: Period) -> RowFilter:
    return lambda df: df.filter(period.contains("observed_at"))


def filter_by_request_window(landed_df: DataFrame, period: Period) -> DataFrame:
    """Return the landed rows whose request window overlaps the period. Only these need to be parsed."""
    return landed_df.filter(period.meets("window_start", "window_end"))


def backfill(store: Store, archive: Archive) -> DataFrame:
    """Merge the landed data for each series' archive. Return one summary row per series and raw table."""
    series_df, period = store.series, archive.period
    load_before_df = store.raw_load.read(period)
    weather_before_df = store.raw_weather.read(period)
    feed_df = filter_by_request_window(store.load_feed, period)
    responses_df = filter_by_request_window(store.weather_responses, period)
    load_merged_df, weather_merged_df, _ = run_concurrently(
        store.spark,
        lambda: merge_load(
            store, feed_df, lambda df: archive.load_inside(df, series_df)
        ),
        lambda: merge_weather(
            store, responses_df, lambda df: archive.weather_inside(df, series_df)
        ),
        lambda: store.report("load_requests", archive.load_requests(series_df)),
    )
    load_changes_df = _count_daily_changes(
        load_before_df, load_merged_df, store.raw_load.read(period), "actual_load_mw"
    )
    weather_changes_df = _count_daily_changes(
        weather_before_df,
        weather_merged_df,
        store.raw_weather.read(period),
        "apparent_temperature",
    )
    load_days_df = archive.load_days(series_df)
    weather_days_df = archive.feature_days(series_df)
    return _summarize_changes("load", load_days_df, load_changes_df).union(
        _summarize_changes("weather", weather_days_df, weather_changes_df)
    )


def _count_daily_changes(
    before_df: DataFrame, merged_df: DataFrame, after_df: DataFrame, value_col: str
) -> DataFrame:
    """Count upserted, inserted and stored rows and sum the stored values, per series and local day.

    An upsert never deletes, so the insert count is the row count after minus the row count before.
    """
    day = clock.local_date("observed_at").alias("local_date")
    state_dfs = (
        df.select(
            "series_key",
            day,
            F.lit(state).alias("state"),
            finite_or_null(value_col).alias("value"),
        )
        for state, df in {
            "before": before_df,
            "merged": merged_df,
            "after": after_df,
        }.items()
    )
    return (
        reduce(DataFrame.union, state_dfs)
        .groupBy(DAY_KEYS)
        .agg(
            F.expr("count_if(state = 'merged') AS upserted_rows"),
            F.expr(
                "count_if(state = 'after') - count_if(state = 'before') AS inserted_rows"
            ),
            F.expr("count_if(state = 'after') AS stored_rows"),
            F.expr("sum(IF(state = 'after', value, NULL)) AS value_sum"),
        )
    )


def _summarize_changes(
    store_name: str, days_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    count_cols = ["upserted_rows", "inserted_rows", "stored_rows"]
    per_series = days_df.join(changes_df, DAY_KEYS, "left").groupBy(
        "series_key", F.lit(store_name).alias("store")
    )
    return per_series.agg(
        *(F.sum(name).alias(name) for name in (*count_cols, "value_sum"))
    ).fillna(0, count_cols)


def catch_up(store: Store, days: list[date]) -> DataFrame:
    """Check consecutive local days and merge each series' feed from its first incomplete day onward.

    Returns one row per series with its ``status``: ``complete``, ``caught_up`` or ``blocked``. Complete
    series are not updated, regardless of the feed's contents, and missing values are never imputed.
    """
    period = Period.of_days(days[0], days[-1])
    expected_days_df = explode_dates(store.series.select("series_key"), days)
    incomplete_date = F.when(~F.col("complete"), F.col("local_date"))
    before_df = checkpointed(
        load_coverage(expected_days_df, store.raw_load.read(period))
        .groupBy("series_key")
        .agg(
            F.min(incomplete_date).alias("first_missing_day"),
            F.sum("present_hours").cast("int").alias("hours_before"),
        )
    )
    refetch_days_df = explode_dates(before_df, days).filter(
        "local_date >= first_missing_day"
    )
    incoming_df = load_feed.get_latest_readings(
        load_feed.decode(filter_by_request_window(store.load_feed, period))
    )
    merged_df = store.raw_load.upsert(
        filter_to_days(
            incoming_df.filter(period.contains("observed_at")), refetch_days_df
        )
    )
    after_df = (
        load_coverage(expected_days_df, store.raw_load.read(period))
        .groupBy("series_key")
        .agg(
            F.sort_array(F.collect_list(incomplete_date)).alias("still_missing"),
            F.sum("present_hours").cast("int").alias("hours_after"),
        )
    )
    is_blocked = F.size("still_missing") > 0
    status = (
        F.when(is_blocked, "blocked")
        .when(F.col("first_missing_day").isNull(), "complete")
        .otherwise("caught_up")
    )
    return (
        before_df.join(after_df, "series_key")
        .join(
            merged_df.groupBy("series_key").agg(F.count("*").alias("fetched_rows")),
            "series_key",
            "left",
        )
        .fillna(0, ["fetched_rows"])
        .withColumns(
            {
                "status": status,
                "missing_days": F.when(is_blocked, F.array_join("still_missing", ", ")),
            }
        )
    )


def ensure_history(
    store: Store, forecast_date: date, strict: bool = False
) -> DataFrame:
    """Catch up load data for the seven local days before a forecast and check that it is complete."""
    days = [
        forecast_date - timedelta(days=offset) for offset in range(LOOKBACK_DAYS, 0, -1)
    ]
    status_df = catch_up(store, days).select(
        "series_key", "status", "first_missing_day", "fetched_rows", "missing_days"
    )
    return store.admit(
        "series_with_incomplete_history", _split_blocked_series(status_df), strict
    )


def ensure_actuals(store: Store, day: date, strict: bool = False) -> DataFrame:
    """Catch up load data for a finished local day and check that every hour has an actual before scoring."""
    status_df = store.admit(
        "series_with_incomplete_actuals",
        _split_blocked_series(catch_up(store, [day])),
        strict,
    )
    hourly_df = hourly_means(store.raw_load.read(Period.of_days(day)))
    mean_load_df = hourly_df.groupBy("series_key").agg(
        F.avg("actual_load_mw").alias("mean_load_mw")
    )
    return status_df.join(mean_load_df, "series_key", "left").selectExpr(
        "series_key",
        "status",
        "hours_before",
        "hours_after",
        "fetched_rows",
        "IF(status = 'blocked', NULL, mean_load_mw) AS mean_load_mw",
    )


def _split_blocked_series(status_df: DataFrame) -> ValidationResult:
    """Return all status rows as accepted, and blocked series as rejected with their missing days as the reason."""
    status_df = checkpointed(status_df)
    return ValidationResult(
        status_df,
        status_df.filter("status = 'blocked'").selectExpr(
            "series_key", "missing_days AS reason"
        ),
    )

"""Hourly load, computed as the mean of the finite readings in each elapsed hour. Gaps are never imputed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.decoding import finite_or_null
from gridmorrow.guards import require_columns
from gridmorrow.operators.days import (
    DAY_KEYS,
    explode_date_range,
    explode_hours,
    aggregate_daily_arrays,
    with_local_date_and_hour_index,
)
from gridmorrow.periods import ALL_TIME, Period
from gridmorrow.session import repartition_across_cores
from gridmorrow.settings import TIME_ZONE

READING_COLUMNS = ("series_key", "observed_at", "actual_load_mw")


def aggregate_load_by_day(
    readings: DataFrame, with_counts: bool = False, zone: str = TIME_ZONE
) -> DataFrame:
    """Aggregate readings per series and local day into a ``loads`` array and, optionally, ``reading_counts``.

    ``first_at`` and ``last_at`` are the day's earliest and latest timestamps, including invalid readings.
    """
    require_columns(readings, READING_COLUMNS, "Load readings")
    cleaned_df = readings.select(
        "series_key", "observed_at", finite_or_null("actual_load_mw").alias("reading")
    )
    count_aggs = {"reading_counts": "count(reading)"} if with_counts else {}
    time_bounds = F.min("observed_at").alias("first_at"), F.max("observed_at").alias(
        "last_at"
    )
    return aggregate_daily_arrays(
        cleaned_df, *time_bounds, zone=zone, loads="avg(reading)", **count_aggs
    )


def get_hour_spans(df: DataFrame, time_column: str = "observed_at") -> DataFrame:
    """Return the ``first_hour`` and ``last_hour`` of each series, including rows with invalid values."""
    return _aggregate_spans(df, time_column, time_column)


def get_hour_spans_from_daily(daily_load: DataFrame) -> DataFrame:
    """Compute :func:`get_hour_spans` from daily rows to avoid rescanning the readings."""
    return _aggregate_spans(daily_load, "first_at", "last_at")


def _aggregate_spans(df: DataFrame, start_column: str, end_column: str) -> DataFrame:
    time_bounds = clock.hour_start(F.min(start_column)).alias(
        "first_hour"
    ), clock.hour_start(F.max(end_column)).alias("last_hour")
    return df.groupBy("series_key").agg(*time_bounds)


def explode_span_days(spans: DataFrame) -> DataFrame:
    return explode_date_range(
        spans, clock.local_date("first_hour"), clock.local_date("last_hour")
    )


def is_within_span(time_column: str) -> Column:
    return F.col(time_column).between(F.col("first_hour"), F.col("last_hour"))


def hourly_load_for_days(
    days: DataFrame, daily_load: DataFrame, zone: str = TIME_ZONE
) -> DataFrame:
    """Return the load (null if missing) and valid reading count for every hour of the given days."""
    return _explode_daily_load(
        days.join(daily_load, DAY_KEYS, "left"), days.columns, zone
    )


def _explode_daily_load(
    days: DataFrame, passthrough_columns: Sequence[str], zone: str = TIME_ZONE
) -> DataFrame:
    return explode_hours(days, "observed_at", zone).select(
        *passthrough_columns,
        "observed_at",
        F.get("loads", "elapsed").alias("actual_load_mw"),
        F.coalesce(F.get("reading_counts", "elapsed"), F.lit(0)).alias(
            "valid_readings"
        ),
    )


def hourly_load(readings: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Resample readings to one row per series and hour, with a null load for hours without a finite reading.

    If ``period`` has both bounds, the output covers exactly its hours. Otherwise it runs from each series'
    first reading to its last. Readings are scanned only once, because each daily row also generates the
    missing days that follow it.
    """
    period.require_whole_hours()
    daily_load = aggregate_load_by_day(
        readings.filter(period.contains("observed_at")), with_counts=True
    )
    is_bounded = period.start and period.end
    first_hour = F.lit(period.start) if is_bounded else clock.hour_start("first_at")
    last_hour = (
        clock.add_hours(F.lit(period.end), -1)
        if is_bounded
        else clock.hour_start("last_at")
    )
    series_window = Window.partitionBy("series_key").orderBy("local_date")
    midnight = clock.local_midnight("local_date")
    spans = repartition_across_cores(daily_load, "series_key").withColumns(
        {
            "first_hour": F.when(
                F.lag("local_date").over(series_window).isNull(), first_hour
            ).otherwise(midnight),
            "last_hour": F.coalesce(
                clock.add_hours(F.lead(midnight).over(series_window), -1), last_hour
            ),
        }
    )
    span_dates = F.explode(
        F.sequence(clock.local_date("first_hour"), clock.local_date("last_hour"))
    )
    daily_df = spans.withColumnRenamed("local_date", "own_date").withColumn(
        "local_date", span_dates
    )
    is_source_date = F.col("local_date") == F.col("own_date")
    daily_df = daily_df.withColumns(
        {
            name: F.when(is_source_date, F.col(name))
            for name in ("loads", "reading_counts")
        }
    )
    hourly_df = _explode_daily_load(daily_df, ["series_key", "first_hour", "last_hour"])
    return hourly_df.filter(is_within_span("observed_at")).select(
        *READING_COLUMNS, "valid_readings"
    )


def hourly_means(
    readings: DataFrame, keys: Sequence[str] = ("series_key",)
) -> DataFrame:
    """Compute the hourly mean load and the total and valid reading counts, omitting hours without readings."""
    finite_load = finite_or_null("actual_load_mw")
    return readings.groupBy(
        *keys, clock.hour_start("observed_at").alias("observed_at")
    ).agg(
        F.count("*").alias("readings"),
        F.count(finite_load).alias("valid_readings"),
        F.avg(finite_load).alias("actual_load_mw"),
    )


def explode_span_hours(
    spans: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Explode each span to one row per hour from ``first_hour`` through ``last_hour``, keeping ``keys``."""
    epoch_seconds = F.sequence(
        F.unix_seconds("first_hour"),
        F.unix_seconds("last_hour"),
        F.lit(clock.HOUR_SECONDS),
    )
    hourly_df = repartition_across_cores(spans).select(
        *keys, F.explode(epoch_seconds).alias(time_column)
    )
    return hourly_df.withColumn(time_column, F.timestamp_seconds(time_column))


def join_actuals(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Join forecasts to their series' actual load for the hour starting at ``valid_at``, dropping rows without one."""
    aligned_forecasts = with_local_date_and_hour_index(
        forecasts.filter(clock.is_whole_hour("valid_at")), "valid_at"
    )
    joined_df = aligned_forecasts.join(aggregate_load_by_day(readings), DAY_KEYS)
    with_actuals = joined_df.select(
        *forecasts.columns, F.get("loads", "elapsed").alias("actual_load_mw")
    )
    return with_actuals.filter(F.col("actual_load_mw").isNotNull())


def find_outages(readings: DataFrame) -> DataFrame:
    """Find gaps of consecutive hours without a finite reading, with the load before and after each.

    Uses gaps-and-islands grouping, so missing hours are never generated. Each valid hour starts a group
    that includes the invalid hours after it, and groups with an invalid or missing hour are outages.
    The window processes one row per series and hour, regardless of reading frequency.
    """
    series_window = Window.partitionBy("series_key").orderBy("observed_at")
    hourly_df = hourly_means(readings).withColumns(
        {
            "stretch": F.count("actual_load_mw").over(
                series_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_at": F.lead("observed_at").over(series_window),
            "next_load": F.lead("actual_load_mw").over(series_window),
        }
    )
    is_invalid = F.col("actual_load_mw").isNull()
    hour_end = clock.add_hours("observed_at", 1)
    precedes_gap = F.col("next_at").isNotNull() & (
        (F.col("next_at") > hour_end) | F.col("next_load").isNull()
    )
    gaps = (
        hourly_df.filter(is_invalid | precedes_gap)
        .groupBy("series_key", "stretch")
        .agg(
            F.min(F.when(is_invalid, F.col("observed_at")).otherwise(hour_end)).alias(
                "gap_start"
            ),
            F.max(F.coalesce("next_at", hour_end)).alias("gap_end"),
            F.sum(F.when(is_invalid, F.col("readings")).otherwise(0)).alias(
                "invalid_rows"
            ),
            F.max("actual_load_mw").alias("load_before_mw"),
            F.max("next_load").alias("load_after_mw"),
        )
    )
    missing_hours = (
        clock.hours_between("gap_start", "gap_end").cast("long").alias("missing_hours")
    )
    return gaps.select(
        "series_key",
        "gap_start",
        "gap_end",
        missing_hours,
        "invalid_rows",
        "load_before_mw",
        "load_after_mw",
    )

"""Dashboard datasets, built from the latest run for each series and forecast date.

Runs are deduplicated first, so the downstream data for a series scales with the number of dates
rather than the number of runs issued.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import accuracy
from gridmorrow.operators import actuals
from gridmorrow.operators.runs import (
    DATE_KEYS,
    ISSUE_ORDER,
    RUN_COLUMNS,
    get_latest_per_date,
)
from gridmorrow.settings import FORECAST_COLUMNS, LABEL

MAX_RECENT_RUNS = 365
# Preset date ranges as (min, max) age in days; "all" is unbounded.
DATE_RANGES = {
    "today": (0, 0),
    "yesterday": (1, 1),
    "7": (0, 6),
    "30": (0, 29),
    "90": (0, 89),
    "all": None,
}
# Padding factors for the load axis, and the minimum upper limit of the MAPE axis in percent.
AXIS_MARGINS = (0.98, 1.02)
MIN_MAPE_AXIS_LIMIT = 1.0


def get_displayed_hours(
    runs: DataFrame,
    forecast_values: DataFrame,
    reconciled_runs: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Return the hourly forecasts of the displayed runs, with actuals for reconciled runs only.

    A run without forecast values is kept as one row with a null ``valid_at`` so it can still be counted.
    """
    reconciled_flags = reconciled_runs.selectExpr(
        "run_id", "true AS reconciled"
    ).distinct()
    latest_runs = (
        get_latest_per_date(runs)
        .select(RUN_COLUMNS)
        .join(reconciled_flags, "run_id", "left")
    )
    return actuals.join_actuals(
        latest_runs, forecast_values, readings, "left"
    ).withColumn(LABEL, F.when(F.col("reconciled"), F.col(LABEL)))


def build_forecast_rows(hourly_df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("series_key").orderBy("valid_at", "forecast_date")
    )
    return hourly_df.filter("valid_at IS NOT NULL").select(
        *DATE_KEYS,
        "valid_at",
        row_number.cast("long").alias("point_no"),
        *FORECAST_COLUMNS,
        LABEL,
    )


def daily_metrics(hourly_df: DataFrame) -> DataFrame:
    metrics = {
        name: metric
        for name, metric in actuals.daily_metrics().items()
        if name not in actuals.PINBALL_COLUMNS
    }
    daily_df = (
        hourly_df.filter(F.col(LABEL).isNotNull())
        .groupBy("series_key", F.col("forecast_date").alias("valid_date"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    row_number = F.row_number().over(
        Window.partitionBy("series_key").orderBy("valid_date")
    )
    return daily_df.select(
        "series_key", "valid_date", row_number.cast("long").alias("bar_no"), *metrics
    )


def build_summary_cards(hourly_df: DataFrame, today: date) -> DataFrame:
    """Compute MAPE (non-zero actuals only) and coverage (rows with both interval bounds) per series and date range."""
    percentage_error = accuracy.absolute_percentage_error("point_forecast_mw")
    has_interval = F.expr("q10_forecast_mw IS NOT NULL AND q90_forecast_mw IS NOT NULL")
    in_interval = F.when(
        has_interval, F.expr(f"{LABEL} BETWEEN q10_forecast_mw AND q90_forecast_mw")
    )
    daily_df = _aggregate_days_by_range(
        hourly_df,
        today,
        evaluated=F.count(percentage_error),
        error=F.sum(percentage_error),
        bounded=F.count(in_interval),
        held=F.count_if(in_interval),
    )
    return daily_df.groupBy("series_key", "range_name").agg(
        _sum_or_zero("day.evaluated").alias("evaluated_rows"),
        F.count_if(F.col("day.evaluated") > 0).alias("evaluated_days"),
        F.try_divide(F.sum("day.error"), F.sum("day.evaluated")).alias("mape_percent"),
        _sum_or_zero("day.bounded").alias("coverage_rows"),
        F.try_divide(F.sum("day.held"), F.sum("day.bounded")).alias("coverage"),
    )


def compute_chart_bounds(hourly_df: DataFrame, today: date) -> DataFrame:
    """Compute axis bounds for the load and daily MAPE charts per series and date range."""
    daily_df = _aggregate_days_by_range(
        hourly_df,
        today,
        rows=F.count("valid_at"),
        first_at=F.min("valid_at"),
        last_at=F.max("valid_at"),
        least=F.min(F.least("point_forecast_mw", LABEL)),
        greatest=F.max(F.greatest("point_forecast_mw", LABEL)),
        evaluated=F.count(LABEL),
        mape=accuracy.mape("point_forecast_mw"),
    )
    lower_margin, upper_margin = AXIS_MARGINS
    return daily_df.groupBy("series_key", "range_name").agg(
        _sum_or_zero("day.rows").alias("point_rows"),
        F.min("day.first_at").alias("first_at"),
        F.max("day.last_at").alias("last_at"),
        (F.coalesce(F.min("day.least"), F.lit(0.0)) * lower_margin).alias(
            "axis_min_mw"
        ),
        (F.coalesce(F.max("day.greatest"), F.lit(1.0)) * upper_margin).alias(
            "axis_max_mw"
        ),
        F.count_if(F.col("day.evaluated") > 0).alias("metric_days"),
        F.greatest(F.max("day.mape"), F.lit(MIN_MAPE_AXIS_LIMIT)).alias(
            "max_mape_percent"
        ),
    )


def build_series_headers(series: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Return each series' most recently issued run (always a displayed run) and its displayed row counts."""
    daily_df = hourly_df.groupBy(RUN_COLUMNS).agg(
        F.count("valid_at").alias("rows"), F.count(LABEL).alias("actuals")
    )
    latest_run = F.max_by(
        F.struct("model_version", "forecast_date", "issued_at"), F.struct(*ISSUE_ORDER)
    )
    counts = {
        "shown_days": F.count("*"),
        "total_rows": F.sum("rows"),
        "actual_rows": F.sum("actuals"),
    }
    series_stats = daily_df.groupBy("series_key").agg(
        latest_run.alias("run"), *(count.alias(name) for name, count in counts.items())
    )
    return (
        series.join(series_stats, "series_key", "left")
        .select("series_key", "run.*", *counts)
        .fillna(0, list(counts))
    )


def get_recent_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently issued runs per series, flagging the latest for each date as ``shown``.

    Spark applies the window limit within each task before the shuffle, so even for a series with many
    runs, each task shuffles only its most recent ones.
    """
    recency_window = Window.partitionBy("series_key").orderBy(*map(F.desc, ISSUE_ORDER))
    recent_runs = runs.withColumn(
        "recency", F.row_number().over(recency_window)
    ).filter(F.col("recency") <= MAX_RECENT_RUNS)
    is_latest_for_date = F.col("recency") == F.min("recency").over(
        Window.partitionBy(DATE_KEYS)
    )
    return recent_runs.select(
        "run_id",
        "series_key",
        "recency",
        "model_version",
        "forecast_date",
        "issued_at",
        is_latest_for_date.alias("shown"),
    )


def _aggregate_days_by_range(
    hourly_df: DataFrame, today: date, **aggregates: Column
) -> DataFrame:
    """Return one row per displayed day and date range, with ``aggregates`` in a ``day`` struct (null if out of range)."""
    daily_df = hourly_df.groupBy(actuals.RUN_DAY_KEYS).agg(
        F.struct(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        ).alias("day")
    )
    age_days = F.date_diff(F.lit(today), "forecast_date")
    range_structs = [
        F.struct(
            F.lit(name).alias("range_name"),
            (age_days.between(*age_bounds) if age_bounds else F.lit(True)).alias(
                "inside"
            ),
        )
        for name, age_bounds in DATE_RANGES.items()
    ]
    return daily_df.select(
        "series_key", "day", F.inline(F.array(*range_structs))
    ).withColumn("day", F.when(F.col("inside"), F.col("day")))


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))

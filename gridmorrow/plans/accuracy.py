"""Accuracy reports for stored forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.jobs.comparison import operator_forecasts
from gridmorrow.operators import (
    features,
    hourly,
    operator_forecast,
    runs,
    scoring,
    splits,
)
from gridmorrow.periods import Period
from gridmorrow.settings import FEATURE_KEYS, LABEL, LOAD_FEATURES
from gridmorrow.sources.store import Store

MODEL_KEYS = ("series_key", "model_version")


def scored(store: Store, selected_runs: DataFrame) -> DataFrame:
    """Return the selected runs' forecast values that have an actual, regardless of reconciliation status."""
    return hourly.join_actuals(
        runs.join_forecast_values(selected_runs, store.forecast_values.read()),
        store.raw_load.read(),
    )


def score_latest_runs(store: Store) -> DataFrame:
    """Join actuals to the forecasts of the latest run per series and date."""
    return scored(store, runs.get_latest_per_date(store.forecast_runs.read()))


def score_latest_runs_in_range(
    store: Store, start: date, end: date = date.max
) -> DataFrame:
    """Join actuals to the latest runs' forecasts for dates from ``start`` (inclusive) to ``end`` (exclusive).

    Load readings are scanned only for the time range of the forecast values, which may extend beyond those dates.
    """
    runs_in_range = store.forecast_runs.read().filter(
        (F.col("forecast_date") >= start) & (F.col("forecast_date") < end)
    )
    values = runs.join_forecast_values(
        runs.get_latest_per_date(runs_in_range), store.forecast_values.read()
    )
    first_day, last_day = values.agg(
        clock.local_date(F.min("valid_at")), clock.local_date(F.max("valid_at"))
    ).first()
    return hourly.join_actuals(
        values, store.raw_load.read(Period.of_days(first_day or start, last_day))
    )


def score_latest_runs_per_model(store: Store) -> DataFrame:
    """Join actuals to the forecasts of the latest run per series, model and date."""
    return scored(store, runs.get_latest_per_model_and_date(store.forecast_runs.read()))


def point_metrics(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute MAE and MAPE of each model's point forecasts over its full history."""
    return scoring.point_errors(
        score_latest_runs_per_model(Store(spark, inputs_dir, store_dir)), MODEL_KEYS
    )


def quantile_metrics(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute MAE, MAPE and pinball loss per model and quantile level."""
    return scoring.quantile_errors(
        score_latest_runs_per_model(Store(spark, inputs_dir, store_dir)), MODEL_KEYS
    )


def interval_coverage(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each model's prediction interval coverage and count misses by type."""
    return scoring.interval_outcomes(
        score_latest_runs_per_model(Store(spark, inputs_dir, store_dir)), MODEL_KEYS
    )


def stored_vs_operator(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare monthly errors of the issued point forecasts with the grid operator's over the same hours."""
    store = Store(spark, inputs_dir, store_dir)
    scored_forecasts = scoring.with_month(score_latest_runs(store))
    return operator_forecast.compare_forecast_errors(
        scored_forecasts, operator_forecasts(store), ["series_key", "month_start"]
    )


def error_by_calendar(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Break down the issued forecasts' errors by hour, weekday, month and holiday to show where accuracy is low."""
    store = Store(spark, inputs_dir, store_dir)
    return scoring.calendar_errors(score_latest_runs(store), store.holidays)


def approx_error_percentiles(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate monthly median and tail absolute percentage errors across all series."""
    return scoring.error_percentiles(
        scoring.with_month(score_latest_runs(Store(spark, inputs_dir, store_dir))),
        ["month_start"],
    )


def naive_baseline_scores(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate the three load features as naive baseline forecasts that a model must outperform."""
    readings = Store(spark, inputs_dir, store_dir).raw_load.read()
    days = features.find_eligible_days(hourly.get_hour_spans(readings)).accepted
    labeled = features.build_load_features(
        days, hourly.aggregate_load_by_day(readings)
    ).select(*FEATURE_KEYS, *LOAD_FEATURES, LABEL)
    complete_rows = labeled.filter(features.has_no_null(labeled))
    return scoring.baseline_errors(
        splits.assign_splits(complete_rows, splits.HISTORICAL_SPLITS),
        ["series_key", "split_name"],
    )

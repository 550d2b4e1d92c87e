"""Queries that build the dashboard datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridmorrow.operators import dashboard
from gridmorrow.periods import resolve_date
from gridmorrow.sources.store import Store


def dashboard_forecast_rows(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return forecast-versus-actual chart data for each series, using the latest run per date."""
    return dashboard.build_forecast_rows(
        _read_displayed_hours(Store(spark, inputs_dir, store_dir))
    )


def dashboard_daily_metrics(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute daily error and coverage metrics for dates whose latest run is reconciled."""
    return dashboard.daily_metrics(
        _read_displayed_hours(Store(spark, inputs_dir, store_dir))
    )


def dashboard_summary_cards(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Build the MAPE and coverage summary cards for each series and preset date range."""
    return dashboard.build_summary_cards(
        _read_displayed_hours(Store(spark, inputs_dir, store_dir)), resolve_date(today)
    )


def dashboard_chart_bounds(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Compute axis bounds of the load and daily MAPE charts for each series and preset date range."""
    return dashboard.compute_chart_bounds(
        _read_displayed_hours(Store(spark, inputs_dir, store_dir)), resolve_date(today)
    )


def dashboard_header(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each series' most recently issued run and the series' count of displayed hours with actuals."""
    store = Store(spark, inputs_dir, store_dir)
    return dashboard.build_series_headers(store.series, _read_displayed_hours(store))


def dashboard_recent_runs(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the 365 most recently issued runs per series, flagging the latest run for each date."""
    return dashboard.get_recent_runs(
        Store(spark, inputs_dir, store_dir).forecast_runs.read()
    )


def _read_displayed_hours(store: Store) -> DataFrame:
    return dashboard.get_displayed_hours(
        store.forecast_runs.read(),
        store.forecast_values.read(),
        store.reconciled_runs(),
        store.raw_load.read(),
    )

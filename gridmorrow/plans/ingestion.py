"""Plan source requests and upsert the responses into the raw stores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridmorrow.functions.decoding import finite_or_null
from gridmorrow.jobs import ingest
from gridmorrow.operators.archive import Archive
from gridmorrow.operators.features import nullify_non_finite_weather
from gridmorrow.periods import Bound, Period, resolve_date
from gridmorrow.settings import (
    ARCHIVE_END,
    LABEL,
    LOOKBACK_DAYS,
    REQUEST_DAYS,
    WEATHER_FEATURES,
)
from gridmorrow.sources.store import READING_KEYS, Store


def load_request_plan(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    archive_end: date = ARCHIVE_END,
    chunk_days: int = REQUEST_DAYS,
) -> DataFrame:
    """Plan the load requests that cover each series' archive, in windows of local calendar days."""
    return Archive(archive_end, chunk_days=chunk_days).load_requests(
        Store(spark, inputs_dir, store_dir).series
    )


def weather_request_plan(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    archive_end: date = ARCHIVE_END,
    chunk_days: int = REQUEST_DAYS,
) -> DataFrame:
    """Plan the weather requests that cover each series' archive, with inclusive UTC date bounds."""
    return Archive(archive_end, chunk_days=chunk_days).weather_requests(
        Store(spark, inputs_dir, store_dir).series
    )


def ingest_load_window(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    start: Bound | None = None,
    end: Bound | None = None,
) -> DataFrame:
    """Upsert the landed load into the raw store, overwriting revised readings, and return all stored rows."""
    store = Store(spark, inputs_dir, store_dir)
    ingest.ingest_load(store, Period(start, end))
    return store.raw_load.read().select(
        *READING_KEYS, finite_or_null(LABEL).alias(LABEL), "source_fetched_at"
    )


def ingest_weather_window(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    start: Bound | None = None,
    end: Bound | None = None,
) -> DataFrame:
    """Validate, decode and upsert the landed weather into the raw store, and return all stored rows."""
    store = Store(spark, inputs_dir, store_dir)
    ingest.ingest_weather(store, Period(start, end))
    return nullify_non_finite_weather(store.raw_weather.read()).select(
        *READING_KEYS, *WEATHER_FEATURES, "source_fetched_at"
    )


def backfill_raw_store(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    archive_end: date = ARCHIVE_END,
    history_days: int = LOOKBACK_DAYS,
    chunk_days: int = REQUEST_DAYS,
) -> DataFrame:
    """Backfill both raw stores over each series' training archive and return a summary of the upserted rows."""
    return ingest.backfill(
        Store(spark, inputs_dir, store_dir),
        Archive(archive_end, history_days, chunk_days),
    )


def ensure_forecast_history(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    forecast_date: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Backfill load for the seven days before a forecast date and report which series are still blocked."""
    return ingest.ensure_history(
        Store(spark, inputs_dir, store_dir), resolve_date(forecast_date), strict
    )


def ensure_actual_day(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    day: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Backfill load for one past day (default: yesterday) and report which series are still blocked."""
    return ingest.ensure_actuals(
        Store(spark, inputs_dir, store_dir), resolve_date(day, days_ago=1), strict
    )

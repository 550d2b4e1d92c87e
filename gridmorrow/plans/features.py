"""Build, materialize and split model features."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.guards import require_no_violations
from gridmorrow.jobs import ingest, materialize
from gridmorrow.operators import features, hourly, splits
from gridmorrow.operators.archive import Archive
from gridmorrow.operators.days import explode_date_range, explode_dates
from gridmorrow.periods import Bound, Period, resolve_date, require_zone, to_local_day
from gridmorrow.settings import (
    ARCHIVE_END,
    CATEGORICAL_FEATURES,
    FEATURE_KEYS,
    FEATURE_VERSION,
    FEATURES,
    LOAD_FEATURES,
    TIME_ZONE,
)
from gridmorrow.sources.store import Store


def clock_slot_grid(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return hourly load in 24 local clock slots per day, showing how repeated and skipped DST hours are handled."""
    return features.build_clock_slot_grid(
        Store(spark, inputs_dir, store_dir).raw_load.read()
    )


def load_history_features(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the daily lag, weekly lag and 24-slot mean for each series and hour."""
    readings = Store(spark, inputs_dir, store_dir).raw_load.read()
    features_df = features.build_load_features(
        hourly.explode_span_days(hourly.get_hour_spans(readings)),
        hourly.aggregate_load_by_day(readings),
    )
    return features_df.filter(hourly.is_within_span("valid_at")).select(
        *FEATURE_KEYS, *LOAD_FEATURES
    )


def calendar_holiday_features(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    today: date | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Build hourly calendar and holiday features for each series from its training start through today."""
    require_zone(time_zone)
    store = Store(spark, inputs_dir, store_dir)
    days = features.with_calendar_features(
        explode_date_range(
            store.series, F.col("train_start"), F.lit(resolve_date(today))
        ),
        store.holidays,
    )
    features_df = features.explode_horizon_hours(
        days.withColumn("day_hours", clock.hours_in_day("local_date", time_zone)),
        time_zone,
    )
    return features_df.select(
        *FEATURE_KEYS, "local_date", "day_hours", *CATEGORICAL_FEATURES
    )


def labeled_features(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Build leakage-free features and labels for every eligible day, and report series with no eligible days."""
    require_zone(time_zone)
    store = Store(spark, inputs_dir, store_dir)
    return store.admit(
        "series_too_short", materialize.derive_features(store, zone=time_zone), strict
    )


def forecast_day_features(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    days: Sequence[Bound] = (),
) -> DataFrame:
    """Unlabeled serving features for whole local days, by default today, from only the seven days before each."""
    days = sorted(map(to_local_day, days)) or [resolve_date(None)]
    store = Store(spark, inputs_dir, store_dir)
    readings = store.raw_load.read(*map(Period.history_of, days))
    weather = store.raw_weather.read(*map(Period.of_days, days))
    target_days = explode_dates(store.series, days).filter("local_date >= train_start")
    features_df = features.build_day_features(
        target_days, hourly.aggregate_load_by_day(readings), store.holidays, weather
    )
    return features_df.select(
        *FEATURE_KEYS, clock.local_date("valid_at").alias("forecast_date"), *FEATURES
    )


def materialize_features(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    since: Bound | None = None,
    archive_end: Bound = ARCHIVE_END,
    feature_version: str = FEATURE_VERSION,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Materialize hourly load, hourly weather and one feature version for the training archive."""
    archive = Archive(archive_end, zone=time_zone)
    return materialize.materialize(
        Store(spark, inputs_dir, store_dir), archive, since, feature_version
    )


def refresh_features_after_revisions(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the landed load, refresh the stored features and return the changed rows.

    Days with no stored features are first backfilled from the pre-upsert readings.
    """
    store = Store(spark, inputs_dir, store_dir)
    materialize.ensure_features(store)
    return materialize.refresh_features(store, ingest.ingest_load(store))


def split_assignment(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    profiles: Mapping[str, splits.Splits] = splits.PROFILES,
    strict: bool = False,
) -> DataFrame:
    """Summarize feature rows per series, profile and split, and flag whether each split is valid for training."""
    summary = splits.summarize_splits(
        materialize.derive_features(Store(spark, inputs_dir, store_dir)).accepted,
        profiles,
    )
    if strict:
        require_no_violations(
            summary.filter("fault IS NOT NULL"), "Splits unfit for training"
        )
    return summary.withColumn("passed", F.col("fault").isNull()).drop("fault")

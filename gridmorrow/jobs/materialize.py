"""Materialize the derived tables: hourly load, hourly weather and versioned features."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.guards import DataQualityError, ValidationResult
from gridmorrow.operators import features, hourly
from gridmorrow.operators.archive import Archive
from gridmorrow.operators.days import (
    DAY_KEYS,
    DaySelection,
    day_overlaps_period,
    get_distinct_days,
)
from gridmorrow.periods import ALL_TIME, Bound, Period, require_zone
from gridmorrow.session import checkpointed, run_concurrently, repartition_across_cores
from gridmorrow.settings import (
    FEATURE_KEYS,
    FEATURE_VERSION,
    LABEL,
    LOAD_FEATURES,
    LOOKBACK_DAYS,
    PROCESSING_VERSION,
    TIME_ZONE,
)
from gridmorrow.sources import files
from gridmorrow.sources.store import Store

# A day's load is the label for that day (offset 0) and feeds the lag features at the other offsets.
AFFECTED_DAY_OFFSETS = (0, 1, 2, LOOKBACK_DAYS)
# Differences within this tolerance are floating-point error from summation order, not revisions.
LOAD_TOLERANCE_MW = 0.000001


@dataclass(frozen=True)
class FeatureSet:
    """A feature version and the time zone used for all its local dates and times."""

    version: str = FEATURE_VERSION
    zone: str = TIME_ZONE

    def __post_init__(self) -> None:
        require_zone(self.zone)
        if not self.version or (
            self.version == FEATURE_VERSION and self.zone != TIME_ZONE
        ):
            raise ValueError(
                f"Features for {self.zone} need a version name of their own."
            )


CURRENT_FEATURE_SET = FeatureSet()


def derive_features(
    store: Store,
    *periods: Period,
    with_weather: bool = True,
    zone: str = TIME_ZONE,
    skipped_days: DataFrame | None = None,
    for_writing: bool = False,
    reread: bool = False,
) -> ValidationResult:
    """Build labeled features directly from the raw tables, rejecting series with insufficient history."""
    readings_df = store.raw_load.read()
    weather_df = store.raw_weather.read(*periods) if with_weather else None
    return features.labeled_features(
        readings_df,
        store.holidays,
        weather_df,
        periods,
        zone,
        skipped_days,
        for_writing,
        reread,
    )


def store_hourly_load(
    store: Store, hourly_df: DataFrame, rebalance: bool = True
) -> DataFrame:
    versioned_df = hourly_df.withColumn("processing_version", F.lit(PROCESSING_VERSION))
    return store.hourly_load.upsert(versioned_df, rebalance=rebalance)


def store_hourly_weather(
    store: Store, weather_df: DataFrame, rebalance: bool = True
) -> DataFrame:
    versioned_df = features.nullify_non_finite_weather(weather_df).withColumn(
        "processing_version", F.lit(PROCESSING_VERSION)
    )
    return store.hourly_weather.upsert(versioned_df, rebalance=rebalance)


def store_features(
    store: Store,
    features_df: DataFrame,
    period: Period = ALL_TIME,
    feature_set: FeatureSet = CURRENT_FEATURE_SET,
) -> DataFrame:
    """Upsert feature rows for a period, preserving stored labels if the input has no label column.

    The version is part of the key, so other feature versions are unaffected. The first write of a
    version pins its time zone. Hourly rows are written by the tasks that exploded them from daily rows,
    because shuffling them would move more data than all upstream steps combined.
    """
    metadata = _timezone_metadata(store, feature_set.version)
    if metadata.newest() is None:
        with metadata.new() as metadata_dir:
            files.write_text(store.spark, f"{metadata_dir}/time_zone", feature_set.zone)
    elif (existing := read_feature_set(store, feature_set.version)) != feature_set:
        raise ValueError(
            f"{existing.version} is stored for {existing.zone}, not {feature_set.zone}."
        )
    versioned_df = features_df.withColumn("feature_version", F.lit(feature_set.version))
    preserved_cols = () if LABEL in features_df.columns else (LABEL,)
    upserted_df = store.features.upsert(
        versioned_df, keep=preserved_cols, period=period, rebalance=False
    )
    return upserted_df.drop("feature_version")


def read_feature_set(store: Store, version: str) -> FeatureSet:
    """Return a feature version with its stored time zone. Raise if the version was never written."""
    metadata_dir = _timezone_metadata(store, version).newest()
    if metadata_dir is None:
        raise DataQualityError(
            f"The store has no features of version {version}; materialize them first."
        )
    return FeatureSet(
        version, files.read_text(store.spark, f"{metadata_dir}/time_zone")
    )


def read_stored_features(
    store: Store, period: Period = ALL_TIME, version: str = FEATURE_VERSION
) -> DataFrame:
    return store.features.read(period, partition=version).drop("feature_version")


def ensure_features(
    store: Store,
    period: Period = ALL_TIME,
    feature_set: FeatureSet = CURRENT_FEATURE_SET,
) -> None:
    """Build and store features for each eligible day in the period that is missing or not fully labeled.

    Checking labels prevents days written by a live forecast, or with late-arriving readings, from
    being treated as complete.
    """
    day = clock.local_date("valid_at", feature_set.zone).alias("local_date")
    stored_by_day = read_stored_features(store, period, feature_set.version).groupBy(
        "series_key", day
    )
    label_counts_df = stored_by_day.agg(F.count(LABEL).alias("labels"))
    complete_days_df = label_counts_df.filter(
        F.col("labels") == clock.hours_in_day("local_date", feature_set.zone)
    )
    missing_df = derive_features(
        store,
        period,
        zone=feature_set.zone,
        skipped_days=complete_days_df,
        for_writing=True,
    ).accepted
    store_features(store, missing_df, feature_set=feature_set)


def materialize(
    store: Store,
    archive: Archive,
    since: Bound | None = None,
    version: str = FEATURE_VERSION,
) -> DataFrame:
    """Materialize all three derived tables for each series' archive, optionally starting at ``since``.

    Returns one row of write statistics per series. The raw tables are not modified.
    """
    feature_set = FeatureSet(version, archive.zone)
    zone = archive.zone
    period = Period(since, archive.end, zone)
    period.require_whole_hours()
    series_df = store.series
    weather_df = store.raw_weather.read(period)
    readings_df = store.raw_load.read(period.with_history())
    daily_load_df = checkpointed(
        hourly.aggregate_load_by_day(readings_df, with_counts=True, zone=zone)
    )
    load_days_df = repartition_across_cores(
        archive.load_days(series_df).filter(day_overlaps_period(period, zone)),
        *DAY_KEYS,
    )
    hourly_df = hourly.hourly_load_for_days(load_days_df, daily_load_df, zone)
    feature_days_df = archive.feature_days(series_df).filter(
        day_overlaps_period(period, zone)
    )
    labeled_df = features.build_day_features(
        feature_days_df,
        daily_load_df,
        store.holidays,
        weather_df,
        zone,
        for_writing=True,
    )
    written_load_df, written_weather_df, written_features_df = run_concurrently(
        store.spark,
        lambda: store_hourly_load(
            store, hourly_df.filter(period.contains("observed_at")), rebalance=False
        ),
        lambda: store_hourly_weather(
            store, archive.weather_inside(weather_df, series_df), rebalance=False
        ),
        lambda: store_features(
            store,
            labeled_df.filter(period.contains("valid_at")),
            feature_set=feature_set,
        ),
    )

    mean_cols = dict(
        zip(
            ("mean_lag_1d", "mean_lag_7d", "mean_24_slots", "mean_label"),
            (*LOAD_FEATURES, LABEL),
        )
    )
    feature_stats_df = written_features_df.groupBy("series_key").agg(
        F.count("*").alias("feature_rows"),
        F.count_if(features.has_no_null(written_features_df)).alias("complete_rows"),
        *(F.avg(column).alias(name) for name, column in mean_cols.items()),
    )
    return (
        written_load_df.groupBy("series_key")
        .agg(F.count("*").alias("hourly_load_rows"))
        .join(
            written_weather_df.groupBy("series_key").agg(
                F.count("*").alias("hourly_weather_rows")
            ),
            "series_key",
            "left",
        )
        .fillna(0)
        .join(feature_stats_df, "series_key")
        .withColumns(
            {
                "processing_version": F.lit(PROCESSING_VERSION),
                "feature_version": F.lit(version),
            }
        )
    )


def refresh_features(store: Store, revised_df: DataFrame) -> DataFrame:
    """Incrementally refresh the stored features after readings are merged into the raw table.

    Only days affected by ``revised_df`` and newly eligible days are recomputed. Returns the changed
    rows with their ``change_kind``.
    """
    affected_days_df = _shift_days(get_distinct_days(revised_df), AFFECTED_DAY_OFFSETS)
    up_to_date_days_df = get_distinct_days(
        read_stored_features(store), "valid_at"
    ).join(affected_days_df, DAY_KEYS, "left_anti")
    eligible_days_df = features.find_eligible_days(
        hourly.get_hour_spans(store.raw_load.read())
    ).accepted
    stale_days_df = checkpointed(
        eligible_days_df.join(up_to_date_days_df, DAY_KEYS, "left_anti")
    )

    source_days = DaySelection(
        _shift_days(stale_days_df, [-offset for offset in AFFECTED_DAY_OFFSETS])
    )
    target_days = DaySelection(stale_days_df)
    readings_df = source_days.narrow(store.raw_load.read(source_days.period))
    weather_df = target_days.narrow(store.raw_weather.read(target_days.period))
    recomputed_df = features.build_day_features(
        stale_days_df,
        hourly.aggregate_load_by_day(readings_df),
        store.holidays,
        weather_df,
    )

    compare_cols = (*LOAD_FEATURES, LABEL)
    stored_df = target_days.narrow(
        read_stored_features(store, target_days.period), "valid_at"
    )
    old_values_df = stored_df.select(
        *FEATURE_KEYS, F.struct(*compare_cols).alias("old")
    )
    change_condition = " OR ".join(
        f"isnull({name}) != isnull(old.{name}) OR abs({name} - old.{name}) > {LOAD_TOLERANCE_MW}"
        for name in compare_cols
    )
    change_kind = F.when(F.col("old").isNull(), "insert").when(
        F.expr(change_condition), "update"
    )
    changes_df = (
        recomputed_df.join(old_values_df, list(FEATURE_KEYS), "left")
        .withColumn("change_kind", change_kind)
        .drop("old")
    )
    changes_df = checkpointed(changes_df.filter("change_kind IS NOT NULL"))
    store_features(store, changes_df)
    return changes_df.select(*FEATURE_KEYS, "change_kind", *compare_cols)


def _timezone_metadata(store: Store, version: str) -> files.VersionedDirectory:
    return files.VersionedDirectory(
        store.spark, f"{store.folder}/feature_versions/{quote(version, safe='')}"
    )


def _shift_days(days_df: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Shift each day by every offset and return the distinct series and date pairs."""
    exploded_df = days_df.withColumn("offset", F.explode(F.lit(list(offsets))))
    return exploded_df.selectExpr(
        "series_key", "date_add(local_date, offset) AS local_date"
    ).distinct()

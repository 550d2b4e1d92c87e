"""Jobs that evaluate all registered model bundles and reissue forecasts using the latest versions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import accuracy, clock
from gridmorrow.guards import ValidationResult, require_no_violations
from gridmorrow.jobs import forecast, materialize
from gridmorrow.models.bundle import widen
from gridmorrow.models.registered import OK, RegisteredBundles
from gridmorrow.operators import features, hourly, registry, runs
from gridmorrow.operators.days import (
    DAY_KEYS,
    explode_date_range,
    explode_hours,
    count_non_null_hours,
)
from gridmorrow.operators.sieve import BloomFilter
from gridmorrow.periods import Period
from gridmorrow.session import checkpointed, run_concurrently, repartition_across_cores
from gridmorrow.settings import (
    FEATURE_KEYS,
    FEATURES,
    FORECAST_COLUMNS,
    LABEL,
    LOOKBACK_DAYS,
    QUANTILES,
    WEATHER_FEATURES,
)
from gridmorrow.sources.store import Store

SERVED = "served"


def evaluate(store: Store, strict: bool = False) -> DataFrame:
    """Return the validation status of each registered version, with error metrics for usable versions.

    Metrics cover all complete hourly rows since the version's training.
    """
    bundles = RegisteredBundles.load(store, store.model_versions.read())
    status_df = bundles.versions.select("model_version", "series_key", "verdict")
    if strict:
        require_no_violations(
            status_df.filter(F.col("verdict") != OK),
            "Registered bundles that cannot be served",
        )
    labeled_df = features.split_complete_rows(
        materialize.derive_features(store).accepted
    ).accepted
    pinball_losses = (
        accuracy.pinball_loss(f"{model}_forecast_mw", quantile).alias(
            f"{model}_pinball_loss"
        )
        for model, quantile in QUANTILES.items()
    )
    scores_df = (
        bundles.predict_labeled(labeled_df, since_training=True)
        .groupBy("model_version")
        .agg(
            F.count("*").alias("evaluated_rows"),
            accuracy.mae("point_forecast_mw").alias("point_mae_mw"),
            accuracy.mape("point_forecast_mw").alias("point_mape_percent"),
            *pinball_losses,
            accuracy.coverage().alias("coverage_before"),
            accuracy.coverage(F.col("adjustment_mw")).alias("coverage_after"),
        )
    )
    evaluated_count = F.when(F.col("verdict") == OK, F.zeroifnull("evaluated_rows"))
    return status_df.join(scores_df, "model_version", "left").withColumn(
        "evaluated_rows", evaluated_count
    )


def reissue(
    store: Store, start_date: date, end_date: date, strict: bool = False
) -> DataFrame:
    """Generate and store forecasts for an inclusive date range in one pass, using each series' latest bundle.

    Returns every hour in the range with its day's ``status``. Unserved days are reported and, if
    ``strict``, fail the job before any forecast is written.
    """
    latest_versions_df = registry.get_latest_versions(store.model_versions.read()).join(
        store.series, "series_key", "left_semi"
    )
    bundles, (features_df, days_with_history_df) = run_concurrently(
        store.spark,
        lambda: RegisteredBundles.load(store, latest_versions_df),
        lambda: _build_model_inputs(store, start_date, end_date),
    )
    bundles.require_any_usable()

    has_weather = F.expr(
        " AND ".join(f"count({name}) = count(*)" for name in WEATHER_FEATURES)
    ).alias("has_weather")
    days_df = (
        features_df.groupBy(runs.DATE_KEYS)
        .agg(has_weather)
        .join(days_with_history_df, runs.DATE_KEYS, "left")
    )
    status = (
        F.when(F.col("has_history").isNull(), "no_history")
        .when(F.col("verdict").isNull(), "no_model")
        .when(F.col("verdict") != OK, "unusable_bundle")
        .when(~F.col("has_weather"), "no_weather")
        .otherwise(SERVED)
    )
    status_df = days_df.join(bundles.versions, "series_key", "left").select(
        *runs.RERUN_KEYS, status.alias("status")
    )
    stored_runs_df = store.forecast_runs.read().filter(
        F.col("forecast_date").between(start_date, end_date)
    )
    planned_df = checkpointed(runs.assign_runs(status_df, stored_runs_df))
    is_served = F.col("status") == SERVED
    unserved_df = planned_df.filter(~is_served).selectExpr(
        *runs.DATE_KEYS, "status AS reason"
    )
    served_df = store.admit(
        "unserved_days",
        ValidationResult(planned_df.filter(is_served), unserved_df),
        strict,
    )

    # Collect each series' dates into one row so all joins up to prediction use series_key as the join key
    # and the features are shuffled only once.
    served_dates_df = served_df.groupBy("series_key").agg(
        F.collect_set("forecast_date").alias("served_dates")
    )
    inputs_df = repartition_across_cores(
        BloomFilter(served_df, *runs.DATE_KEYS).possible(features_df), "series_key"
    ).join(served_dates_df, "series_key")
    inputs_df = inputs_df.filter(
        F.array_contains("served_dates", F.col("forecast_date"))
    )
    forecasts_df = widen(bundles.predict(inputs_df.select(*FEATURE_KEYS, *FEATURES)))
    common_cols = (*FEATURE_KEYS, "forecast_date", "model_version", "status")
    issued_df = checkpointed(
        forecasts_df.withColumns(
            {"forecast_date": clock.local_date("valid_at"), "status": F.lit(SERVED)}
        )
        .join(
            served_df.select(*runs.DATE_KEYS, "reused_run_id", "run_id"), runs.DATE_KEYS
        )
        .select(*common_cols, "reused_run_id", "run_id", *FORECAST_COLUMNS)
    )
    forecast.store_runs(
        store, served_df, issued_df, Period.of_days(start_date, end_date)
    )
    unserved_hours_df = explode_hours(
        planned_df.filter(~is_served).withColumn("local_date", F.col("forecast_date")),
        "valid_at",
    )
    return issued_df.unionByName(
        unserved_hours_df.select(*common_cols), allowMissingColumns=True
    )


def _build_model_inputs(
    store: Store, start_date: date, end_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the hourly features for the date range and the days with a complete week of history."""
    history_period = Period(start_date - timedelta(days=LOOKBACK_DAYS), end_date)
    daily_load_df = checkpointed(
        hourly.aggregate_load_by_day(store.raw_load.read(history_period))
    )
    days_df = explode_date_range(
        store.series.select("series_key"), F.lit(start_date), F.lit(end_date)
    )
    features_df = features.build_day_features(
        days_df,
        daily_load_df,
        store.holidays,
        store.raw_weather.read(Period.of_days(start_date, end_date)),
    )

    complete_days_df = daily_load_df.filter(
        count_non_null_hours("loads") == clock.hours_in_day("local_date")
    ).select(DAY_KEYS)
    week_start = F.lag("local_date", LOOKBACK_DAYS - 1).over(
        Window.partitionBy("series_key").orderBy("local_date")
    )
    history_flags_df = complete_days_df.select(
        "series_key",
        F.date_add("local_date", 1).alias("forecast_date"),
        (F.datediff("local_date", week_start) == LOOKBACK_DAYS - 1).alias(
            "has_history"
        ),
    )
    inputs_df = features_df.drop(LABEL).withColumn(
        "forecast_date", clock.local_date("valid_at")
    )
    return checkpointed(inputs_df), history_flags_df.filter("has_history")

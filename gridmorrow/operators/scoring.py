"""Accuracy reports for forecast rows that include ``actual_load_mw``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow import settings
from gridmorrow.functions import accuracy, clock
from gridmorrow.operators.features import with_calendar_features
from gridmorrow.settings import LABEL, QUANTILES

CALENDAR_BREAKDOWN = ("hour", "day_of_week", "month", "holiday_name")
NAIVE_BASELINE_COLUMNS = {
    "lag_1d": settings.LAG_1D,
    "lag_7d": settings.LAG_7D,
    "mean_24": settings.MEAN_24,
}
ERROR_PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def with_month(scored: DataFrame) -> DataFrame:
    return scored.withColumn("month_start", F.trunc("forecast_date", "month"))


def point_errors(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count("*").alias("scored_rows"),
        accuracy.zero_actuals().alias("zero_actuals"),
        *_error_metrics("point_forecast_mw"),
    )


def quantile_errors(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAE, MAPE and pinball loss per quantile level, skipping that level's null forecasts."""
    levels = [
        F.struct(
            F.lit(name).alias("level"),
            F.lit(level).alias("quantile"),
            F.col(f"{name}_forecast_mw").alias("forecast"),
        )
        for name, level in QUANTILES.items()
    ]
    return (
        scored.select(*keys, LABEL, F.inline(F.array(*levels)))
        .filter("forecast IS NOT NULL")
        .groupBy(*keys, "level")
        .agg(
            F.count("*").alias("scored_rows"),
            *_error_metrics("forecast"),
            accuracy.pinball_loss("forecast", F.col("quantile")).alias("pinball_loss"),
        )
    )


def interval_outcomes(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute coverage, mean width and row counts by outcome for the q10 to q90 prediction interval."""
    actual = F.col(LABEL)
    lower = F.col("q10_forecast_mw")
    upper = F.col("q90_forecast_mw")
    outcome = (
        F.when(lower.isNull() | upper.isNull(), "unbounded")
        .when(lower > upper, "crossed")
        .when(actual < lower, "below")
        .when(actual > upper, "above")
        .otherwise("covered")
    )
    outcome_names = ("unbounded", "crossed", "below", "above", "covered")
    return (
        scored.withColumn("outcome", outcome)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("scored_rows"),
            *(
                F.count_if(F.col("outcome") == name).alias(f"{name}_rows")
                for name in outcome_names
            ),
            accuracy.coverage().alias("coverage"),
            F.avg(upper - lower).alias("mean_width_mw"),
        )
    )


def calendar_errors(scored: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute point forecast errors per series for each value of each calendar feature."""
    localized = scored.withColumns(
        {
            "local_date": clock.local_date("valid_at"),
            "hour": clock.clock_hour("valid_at"),
        }
    )
    return (
        with_calendar_features(localized, holidays)
        .withColumns({name: F.col(name).cast("string") for name in CALENDAR_BREAKDOWN})
        .unpivot(
            ["series_key", LABEL, "point_forecast_mw"],
            list(CALENDAR_BREAKDOWN),
            "feature",
            "category",
        )
        .groupBy("series_key", "feature", "category")
        .agg(
            F.count("*").alias("scored_rows"),
            F.count_if(F.col("point_forecast_mw") > F.col(LABEL)).alias("over_rows"),
            accuracy.mae("point_forecast_mw").alias("mae_mw"),
            accuracy.mape_of_nonzero("point_forecast_mw").alias("mape_percent"),
        )
    )


def error_percentiles(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate median and tail absolute percentage errors using one mergeable sketch per group."""
    errors = scored.select(
        *keys, accuracy.absolute_percentage_error("point_forecast_mw").alias("error")
    ).dropna()
    estimates = F.percentile_approx(
        "error",
        [percentile / 100 for percentile in ERROR_PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    aggregated = errors.groupBy(*keys).agg(
        F.count("*").alias("scored_rows"), estimates.alias("estimates")
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(ERROR_PERCENTILES)), "estimates")
    )
    exploded = aggregated.select(
        "*", by_percentile.alias("percentile", "error_percent")
    )
    return exploded.select(*keys, "percentile", "scored_rows", "error_percent")


def baseline_errors(labeled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAE and MAPE using each load feature as a naive baseline forecast."""
    baselines = [
        F.struct(
            F.lit(name).alias("baseline"),
            F.count("*").alias("scored_rows"),
            *_error_metrics(feature),
        )
        for name, feature in NAIVE_BASELINE_COLUMNS.items()
    ]
    return (
        labeled.groupBy(*keys)
        .agg(F.array(*baselines).alias("baselines"))
        .select(*keys, F.inline("baselines"))
    )


def _error_metrics(forecast_column: str) -> tuple[Column, Column]:
    return accuracy.mae(forecast_column).alias("mae_mw"), accuracy.mape(
        forecast_column
    ).alias("mape_percent")

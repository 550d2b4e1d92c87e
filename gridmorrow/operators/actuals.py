"""Join each run's forecasts to the actual load for its local day and compute daily accuracy metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import accuracy, clock
from gridmorrow.operators import hourly
from gridmorrow.operators.days import count_non_null_hours
from gridmorrow.operators.runs import DATE_KEYS, join_forecast_values
from gridmorrow.settings import QUANTILES

RUN_DAY_KEYS = ["run_id", *DATE_KEYS]
ACTUAL_COLUMNS = ("actual_load_mw", "actual_observed_at")
PINBALL_COLUMNS = tuple(f"{name}_pinball_loss" for name in QUANTILES)
METRIC_COLUMNS = (
    "evaluated_rows",
    "point_mae_mw",
    "point_mape_percent",
    *PINBALL_COLUMNS,
    "interval_coverage",
)


def join_actuals(
    runs: DataFrame, forecast_values: DataFrame, readings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return each run's forecast values with the actual load for each whole hour of its day, plus ``day_complete``.

    Daily load is joined per run rather than per hour. With ``how="left"``, a run without forecast values
    is kept as a single row with a null ``valid_at``.
    """
    daily_load = hourly.aggregate_load_by_day(readings).selectExpr(
        "series_key", "local_date AS forecast_date", "loads"
    )
    run_days = runs.join(daily_load, DATE_KEYS, "left").withColumns(
        {
            "midnight": clock.local_midnight("forecast_date"),
            "day_complete": count_non_null_hours("loads")
            == clock.hours_in_day("forecast_date"),
        }
    )
    actual = F.when(
        clock.is_whole_hour("valid_at"),
        F.get("loads", clock.hours_between("midnight", "valid_at")),
    )
    matched = (
        join_forecast_values(run_days, forecast_values, how)
        .withColumn("actual_load_mw", actual)
        .drop("loads", "midnight")
    )
    return matched.withColumn(
        "actual_observed_at", F.expr("IF(actual_load_mw IS NOT NULL, valid_at, NULL)")
    )


def daily_metrics() -> dict[str, Column]:
    """Return the aggregate expressions stored for a scored day, by column name. Rows without an actual are ignored."""
    pinball_losses = (
        accuracy.pinball_loss(f"{name}_forecast_mw", quantile)
        for name, quantile in QUANTILES.items()
    )
    point_metrics = accuracy.mae("point_forecast_mw"), accuracy.mape(
        "point_forecast_mw"
    )
    return dict(
        zip(
            METRIC_COLUMNS,
            (
                F.count("actual_load_mw"),
                *point_metrics,
                *pinball_losses,
                accuracy.coverage(),
            ),
        )
    )


def score_runs(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Return one row per run with its ``status`` and metrics. Metrics are null unless the run is ``reconciled``."""
    status = (
        F.when(~F.bool_and("day_complete"), "incomplete")
        .when(F.count("actual_load_mw") == 0, "no_values")
        .when(accuracy.zero_actuals() > 0, "zero_actual")
        .otherwise("reconciled")
    )
    scores = forecasts_with_actuals.groupBy(RUN_DAY_KEYS).agg(
        status.alias("status"),
        *(metric.alias(name) for name, metric in daily_metrics().items()),
    )
    return scores.withColumns(
        {
            name: F.expr(f"IF(status = 'reconciled', {name}, NULL)")
            for name in METRIC_COLUMNS
        }
    )


def truncate_after_first_failure(scores: DataFrame) -> DataFrame:
    """Keep each series' runs up to and including its earliest failed day. Window partitions hold one row per day."""
    failed_date = F.when(F.col("status") != "reconciled", F.col("forecast_date"))
    with_cutoff = scores.withColumn(
        "blocked_date", F.min(failed_date).over(Window.partitionBy("series_key"))
    )
    return with_cutoff.filter(
        "blocked_date IS NULL OR forecast_date <= blocked_date"
    ).drop("blocked_date")

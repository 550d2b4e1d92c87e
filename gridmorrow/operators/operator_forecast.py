"""Clean the grid operator's load forecast and compare it with our forecast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import accuracy, clock
from gridmorrow.functions.decoding import finite_or_null
from gridmorrow.guards import SchemaError, ValidationResult, require_columns
from gridmorrow.operators import hourly
from gridmorrow.operators.ranking import has_conflicting_values

KEYS = ["series_key", "valid_at"]


def select_forecast_column(
    df: DataFrame, column_name: str = "forecast_mw"
) -> DataFrame:
    """Select the keys and ``column_name`` as ``forecast_mw``, falling back to the only non-key column."""
    require_columns(df, KEYS, "Operator forecast")
    candidates = (
        [column_name]
        if column_name in df.columns
        else [column for column in df.columns if column not in KEYS]
    )
    if len(candidates) != 1:
        raise SchemaError(
            f"Operator forecast: no column {column_name!r}, and the value columns are {candidates}."
        )
    return df.select(*KEYS, df[candidates[0]].try_cast("double").alias("forecast_mw"))


def deduplicate_instants(forecasts: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp, flagging differing values as a ``conflict``. NaN is treated as null."""
    value = F.when(~F.isnan("forecast_mw"), F.col("forecast_mw"))
    conflict = has_conflicting_values(value)
    return (
        forecasts.filter("valid_at IS NOT NULL")
        .groupBy(KEYS)
        .agg(
            conflict.alias("conflict"),
            F.when(~conflict, finite_or_null(F.max(value))).alias("forecast_mw"),
        )
    )


def hourly_means(deduplicated: DataFrame) -> DataFrame:
    """Average the finite, non-conflicting forecasts for each series and hour present in the input."""
    return deduplicated.groupBy(
        "series_key", clock.hour_start("valid_at").alias("valid_at")
    ).agg(
        F.avg("forecast_mw").alias("forecast_mw"),
        F.count("forecast_mw").alias("valid_readings"),
        F.count_if("conflict").alias("conflicting_instants"),
    )


def hourly_forecast(forecasts: DataFrame, deduplicated: DataFrame) -> ValidationResult:
    """Return one row per hour from each series' first to last timestamp, along with the rejected rows."""
    hours = hourly.explode_span_hours(
        hourly.get_hour_spans(deduplicated, "valid_at"), ["series_key"], "valid_at"
    )
    accepted = hours.join(hourly_means(deduplicated), KEYS, "left").fillna(
        0, ["valid_readings", "conflicting_instants"]
    )
    missing_time = forecasts.filter("valid_at IS NULL").withColumn(
        "reason", F.lit("missing_time")
    )
    conflicting = forecasts.join(deduplicated.filter("conflict"), KEYS, "left_semi")
    return ValidationResult(
        accepted,
        missing_time.unionByName(
            conflicting.withColumn("reason", F.lit("conflicting_duplicate"))
        ),
    )


def compare_forecast_errors(
    scored: DataFrame, forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare our errors with the operator's, using only hours that have an actual and both forecasts."""
    operator_hourly = hourly_means(deduplicate_instants(forecasts)).filter(
        "forecast_mw IS NOT NULL"
    )
    errors = (
        scored.join(operator_hourly, KEYS)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows_compared"),
            accuracy.mae("point_forecast_mw").alias("our_mae_mw"),
            accuracy.mape("point_forecast_mw").alias("our_mape_percent"),
            accuracy.mae("forecast_mw").alias("operator_mae_mw"),
            accuracy.mape("forecast_mw").alias("operator_mape_percent"),
        )
    )
    return errors.withColumn(
        "mape_difference_points", F.expr("operator_mape_percent - our_mape_percent")
    )

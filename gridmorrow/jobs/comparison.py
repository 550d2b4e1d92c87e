"""Benchmark a saved point model against the grid operator's forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.guards import ValidationResult
from gridmorrow.models.bundle import resolve
from gridmorrow.models.series_models import SeriesModels
from gridmorrow.operators import frames, operator_forecast
from gridmorrow.operators.features import has_no_null
from gridmorrow.periods import Period
from gridmorrow.session import checkpointed
from gridmorrow.settings import LABEL
from gridmorrow.sources.store import Store


def operator_forecasts(store: Store, column: str = "forecast_mw") -> DataFrame:
    return operator_forecast.select_forecast_column(
        store.inputs.read_unchecked("operator_forecasts"), column
    )


def compare_saved_model(
    store: Store, labeled_df: DataFrame, period: Period, model_dir: str
) -> DataFrame:
    """Score both forecasts per series over the hours in ``period`` that have both forecasts and an actual.

    A series is included only if all its features in the period are valid; labels may be missing.
    Excluded series are reported with a reason. No store tables are modified.
    """
    period.require_whole_hours()
    model = SeriesModels.load(store.spark, resolve(store.spark, model_dir)).only(
        "point"
    )
    features_df = frames.with_fixed_categories(
        labeled_df.filter(period.contains("valid_at")), store.holidays
    )
    series_df = checkpointed(
        features_df.groupBy("series_key").agg(
            F.bool_and(has_no_null(features_df, ignoring=(LABEL,))).alias("valid")
        )
    )

    scorable_df = features_df.filter(F.col(LABEL).isNotNull()).join(
        series_df.filter("valid"), "series_key", "left_semi"
    )
    operator_df = operator_forecasts(store).filter(period.contains("valid_at"))
    scores_df = checkpointed(
        operator_forecast.compare_forecast_errors(
            model.predict_labeled(scorable_df), operator_df, ["series_key"]
        )
    )

    reason = (
        F.when(~F.col("valid"), "invalid_features")
        .when(F.col("model").isNull(), "no_model")
        .otherwise("no_common_hours")
    )
    excluded_df = series_df.join(scores_df, "series_key", "left_anti").join(
        model.table, "series_key", "left"
    )
    return store.admit(
        "series_not_compared",
        ValidationResult(
            scores_df, excluded_df.select("series_key", reason.alias("reason"))
        ),
    )

"""Calibrate the stored forecast intervals and evaluate the calibration."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.operators import conformal
from gridmorrow.plans.accuracy import (
    scored,
    score_latest_runs,
    score_latest_runs_in_range,
)
from gridmorrow.plans.defaults import CALIBRATION_END, CALIBRATION_START
from gridmorrow.settings import TARGET_COVERAGE
from gridmorrow.sources.store import Store


def conformal_calibration(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    start: date = CALIBRATION_START,
    end: date = CALIBRATION_END,
    coverage: float = TARGET_COVERAGE,
) -> DataFrame:
    """Fit and save each series' conformal adjustment, with its coverage before and after calibration."""
    store = Store(spark, inputs_dir, store_dir)
    calibration = conformal.calibrate(
        score_latest_runs_in_range(store, start, end), coverage
    )
    return store.report("interval_adjustments", calibration).drop("target_coverage")


def frozen_interval_test(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    start: date = CALIBRATION_START,
    end: date = CALIBRATION_END,
    coverage: float = TARGET_COVERAGE,
) -> DataFrame:
    """Evaluate the coverage of each series' fixed adjustment on forecasts after the calibration period."""
    scored_df = score_latest_runs_in_range(Store(spark, inputs_dir, store_dir), start)
    return conformal.frozen_coverage(scored_df, F.col("forecast_date") < end, coverage)


def rolling_conformal_adjustment(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    days: int = conformal.ROLLING_DAYS,
    coverage: float = TARGET_COVERAGE,
) -> DataFrame:
    """Recalibrate each series daily on a rolling window of preceding days and track the resulting coverage."""
    return conformal.rolling_adjustment(
        score_latest_runs(Store(spark, inputs_dir, store_dir)), days, coverage
    )


def pooled_conformal_adjustment(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute one exact conformal adjustment per target coverage, pooled across all series and runs."""
    store = Store(spark, inputs_dir, store_dir)
    return conformal.pooled_adjustments(scored(store, store.forecast_runs.read()))


def approx_conformal_adjustment(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    coverage: float = TARGET_COVERAGE,
) -> DataFrame:
    """Estimate each series' conformal adjustment across all of its runs, within a small rank error."""
    store = Store(spark, inputs_dir, store_dir)
    return conformal.estimate_adjustment(
        scored(store, store.forecast_runs.read()), coverage
    )

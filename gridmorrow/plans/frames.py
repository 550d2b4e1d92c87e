"""Validate model input frames that callers supply for their own series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.guards import require_no_violations
from gridmorrow.operators import frames
from gridmorrow.session import checkpointed, run_concurrently
from gridmorrow.settings import FEATURE_VERSION
from gridmorrow.sources.store import Store


def read_feature_version(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    feature_version: str = FEATURE_VERSION,
) -> DataFrame:
    """Read one feature version, replacing unknown categories and non-finite numbers with nulls."""
    store = Store(spark, inputs_dir, store_dir)
    features_df = store.inputs.read("feature_frames").filter(
        F.col("feature_version") == feature_version
    )
    return frames.with_fixed_categories(
        features_df.drop("feature_version"), store.holidays
    )


def frame_time_key_check(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check that each frame's timestamps are complete, sorted, unique and aligned to the hour."""
    validation_results = frames.validate_time_keys(
        Store(spark, inputs_dir, store_dir).inputs.read_unchecked("feature_frames")
    )
    return _enforce_validation(validation_results, strict, "Frames with a bad time key")


def frame_value_check(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report missing values, infinite values and unknown categories per frame and column."""
    store = Store(spark, inputs_dir, store_dir)
    violations = frames.value_problems(
        store.inputs.read_unchecked("feature_frames"), store.holidays
    )
    if strict:
        require_no_violations(violations, "Frames with bad values")
    return violations


def validate_training_sets(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each dataset's four splits and write the features and labels of the valid datasets."""
    store = Store(spark, inputs_dir, store_dir)
    features_df = store.inputs.read_unchecked("feature_frames")
    validation_results = _enforce_validation(
        checkpointed(frames.judge_training_sets(features_df, store.holidays)),
        strict,
        "Data sets unfit for training",
    )
    valid_sets = frames.get_valid_training_sets(features_df, validation_results)
    run_concurrently(
        spark,
        lambda: store.report("admitted_training_features", valid_sets.features),
        lambda: store.report("admitted_training_labels", valid_sets.labels),
    )
    return validation_results


def validate_prediction_frames(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each prediction frame and write those that contain exactly one full day of valid features."""
    store = Store(spark, inputs_dir, store_dir)
    features_df = store.inputs.read_unchecked("feature_frames")
    validation_results = _enforce_validation(
        checkpointed(frames.judge_prediction_frames(features_df, store.holidays)),
        strict,
        "Frames unfit for prediction",
    )
    store.report(
        "admitted_prediction_features",
        frames.get_valid_prediction_frames(features_df, validation_results),
    )
    return validation_results


def _enforce_validation(
    validation_results: DataFrame, strict: bool, message: str
) -> DataFrame:
    if strict:
        require_no_violations(validation_results.filter("verdict != 'ok'"), message)
    return validation_results

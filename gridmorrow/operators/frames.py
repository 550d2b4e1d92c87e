"""Model input validation for caller-supplied feature frames.

Upstream stages tolerate missing data. These checks detect it before it reaches a model.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, TimestampType

from gridmorrow import settings
from gridmorrow.functions import clock
from gridmorrow.guards import SchemaError, require_columns
from gridmorrow.settings import CATEGORY_RANGES, FEATURES, LABEL

FRAME_KEYS = ["dataset_id", "frame_name"]
ROW_KEYS = [*FRAME_KEYS, "row_no", "valid_at"]
TRAINING_FRAMES = ("train", "val", "calibration", "test")
PREDICTION_FRAME = "predict"

# Row numbers are 32-bit, so this bounds both the rows per block and the blocks per frame.
BLOCK_ROWS = 2**16

COLUMN_TYPES = {
    "valid_at": TimestampType,
    **dict.fromkeys(
        (*settings.LOAD_FEATURES, *settings.WEATHER_FEATURES, LABEL), NumericType
    ),
    **dict.fromkeys(CATEGORY_RANGES, IntegralType),
    "holiday_name": StringType,
}


class TrainingSets(NamedTuple):
    features: DataFrame
    labels: DataFrame


def require_typed_columns(
    df: DataFrame, columns: Sequence[str], input_name: str, exact: bool = False
) -> None:
    """Raise ``SchemaError`` for missing, duplicate or mistyped columns, and for unexpected ones if ``exact`` is set."""
    require_columns(df, columns, input_name, exact)
    mistyped_columns = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, COLUMN_TYPES.get(name, object))
    ]
    if mistyped_columns:
        raise SchemaError(f"{input_name}: wrongly typed columns {mistyped_columns}.")


def with_fixed_categories(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Replace unknown categories, NaN and infinite values with null."""
    columns_to_check = [name for name in (*FEATURES, LABEL) if name in df.columns]
    cleaned_columns = {
        name: F.when(_validation_error(name).isNull(), F.col(name))
        for name in columns_to_check
    }
    return (
        _with_known_holiday(df, holidays)
        .withColumns(cleaned_columns)
        .selectExpr(*df.columns)
    )


def value_problems(frames: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the invalid row count and first invalid row number per frame, column and error type."""
    require_typed_columns(frames, (*ROW_KEYS, *FEATURES, LABEL), "Feature frames")
    error_columns = {name: _validation_error(name) for name in FEATURES}
    error_columns[LABEL] = F.when(
        F.col("frame_name") != PREDICTION_FRAME, _validation_error(LABEL)
    )
    return (
        _with_known_holiday(frames, holidays)
        .withColumns(error_columns)
        .filter(F.coalesce(*error_columns).isNotNull())
        .unpivot([*FRAME_KEYS, "row_no"], list(error_columns), "column_name", "problem")
        .filter("problem IS NOT NULL")
        .groupBy(*FRAME_KEYS, "column_name", "problem")
        .agg(F.count("*").alias("bad_rows"), F.min("row_no").alias("first_row_no"))
    )


def validate_time_keys(frames: DataFrame) -> DataFrame:
    """Check that each frame's timestamps are non-null, unique, consecutive whole hours in ``row_no`` order.

    Time deltas are checked within blocks of rows and then across block boundaries, so a very large
    frame is never sorted by a single task.
    """
    require_typed_columns(frames, ROW_KEYS, "Feature frames")
    block_keys = [*FRAME_KEYS, "block"]
    timestamps_df = frames.select(
        *ROW_KEYS,
        F.floor(F.col("row_no") / BLOCK_ROWS).alias("block"),
        F.unix_micros("valid_at").alias("at"),
    )
    is_out_of_order = F.col("step") < 0
    is_gap = F.col("step") > clock.HOUR_MICROS
    block_stats = (
        timestamps_df.withColumn(
            "step",
            F.col("at")
            - F.lag("at").over(Window.partitionBy(block_keys).orderBy("row_no")),
        )
        .groupBy(block_keys)
        .agg(
            F.count_if(is_out_of_order).alias("backward"),
            F.count_if(is_gap).alias("long"),
            F.min_by("at", "row_no").alias("first_at"),
            F.max_by("at", "row_no").alias("last_at"),
        )
    )
    step_counts = (
        block_stats.withColumn(
            "step",
            F.col("first_at")
            - F.lag("last_at").over(Window.partitionBy(FRAME_KEYS).orderBy("block")),
        )
        .groupBy(FRAME_KEYS)
        .agg(
            (F.sum("backward") + F.count_if(is_out_of_order)).alias("backward_steps"),
            (F.sum("long") + F.count_if(is_gap)).alias("long_steps"),
        )
    )
    row_counts = frames.groupBy(FRAME_KEYS).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("valid_at").isNull()).alias("null_times"),
        (F.count("valid_at") - F.count_distinct("valid_at")).alias("repeated_times"),
        F.count_if(~clock.is_whole_hour("valid_at")).alias("off_hour_rows"),
    )
    status = (
        F.when(F.col("null_times") > 0, "null_time")
        .when(
            F.col("repeated_times") + F.col("backward_steps") > 0, "not_sorted_unique"
        )
        .when(F.col("off_hour_rows") > 0, "off_hour")
        .when(F.col("long_steps") > 0, "gap")
        .otherwise("ok")
    )
    return row_counts.join(step_counts, FRAME_KEYS).select(
        *FRAME_KEYS,
        "row_count",
        "null_times",
        "repeated_times",
        "backward_steps",
        "off_hour_rows",
        "long_steps",
        status.alias("verdict"),
    )


def judge_training_sets(frames: DataFrame, holidays: DataFrame) -> DataFrame:
    """Validate each dataset's four splits, reporting the most severe error and the first split that has it."""
    require_typed_columns(frames, (*ROW_KEYS, *FEATURES, LABEL), "Training frames")
    split_profile = F.struct(
        "row_count",
        "first_at",
        "last_at",
        "bad_time_key",
        F.expr("bad_feature OR bad_label AS bad_value"),
    )
    dataset_profiles = (
        _profile_frames(frames, holidays)
        .groupBy("dataset_id")
        .agg(
            *(
                F.max(F.when(F.col("frame_name") == split, split_profile)).alias(split)
                for split in TRAINING_FRAMES
            )
        )
    )
    checks = [
        *(("empty_split", split, f"{split} IS NULL") for split in TRAINING_FRAMES),
        *(
            ("bad_time_key", split, f"{split}.bad_time_key")
            for split in TRAINING_FRAMES
        ),
        *(
            ("out_of_order", split, f"{split}.first_at <= {prev_split}.last_at")
            for prev_split, split in zip(TRAINING_FRAMES, TRAINING_FRAMES[1:])
        ),
        *(("bad_value", split, f"{split}.bad_value") for split in TRAINING_FRAMES),
    ]
    return dataset_profiles.select(
        "dataset_id",
        F.coalesce(
            *(
                F.when(F.expr(condition), error_code)
                for error_code, _, condition in checks
            ),
            F.lit("ok"),
        ).alias("verdict"),
        F.coalesce(
            *(F.when(F.expr(condition), split) for _, split, condition in checks)
        ).alias("failed_split"),
        sum(
            F.coalesce(f"{split}.row_count", F.lit(0)) for split in TRAINING_FRAMES
        ).alias("labeled_rows"),
        F.least(*(f"{split}.first_at" for split in TRAINING_FRAMES)).alias("first_at"),
        F.greatest(*(f"{split}.last_at" for split in TRAINING_FRAMES)).alias("last_at"),
    )


def get_valid_training_sets(
    frames: DataFrame, validation_results: DataFrame
) -> TrainingSets:
    """Return the splits of valid datasets as separate feature and label DataFrames with the same keys."""
    valid_df = _filter_valid_datasets(
        frames.filter(F.col("frame_name").isin(*TRAINING_FRAMES)), validation_results
    )
    return TrainingSets(
        valid_df.select(*ROW_KEYS, *FEATURES), valid_df.select(*ROW_KEYS, LABEL)
    )


def judge_prediction_frames(frames: DataFrame, holidays: DataFrame) -> DataFrame:
    """One verdict per prediction frame, which must be one whole local day without labels."""
    optional_columns = ("feature_version", LABEL)
    require_typed_columns(
        frames.drop(*optional_columns),
        (*ROW_KEYS, *FEATURES),
        "Prediction frames",
        exact=True,
    )
    if LABEL not in frames.columns:
        frames = frames.withColumn(LABEL, F.lit(None).cast("double"))
    forecast_date = clock.local_date("first_at")
    is_full_day = (F.col("first_at") == clock.local_midnight(forecast_date)) & (
        F.col("row_count") == clock.hours_in_day(forecast_date)
    )
    status = (
        F.when(F.col("bad_time_key"), "bad_time_key")
        .when(~is_full_day, "not_one_day")
        .when(F.col("has_label"), "has_label")
        .when(F.col("bad_feature"), "bad_value")
        .otherwise("ok")
    )
    return _profile_frames(
        frames.filter(F.col("frame_name") == PREDICTION_FRAME), holidays
    ).select(
        "dataset_id",
        "row_count",
        forecast_date.alias("forecast_date"),
        clock.hours_in_day(forecast_date).alias("expected_hours"),
        status.alias("verdict"),
    )


def get_valid_prediction_frames(
    frames: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the valid prediction frames without the label, in the column order the models expect."""
    return _filter_valid_datasets(
        frames.filter(F.col("frame_name") == PREDICTION_FRAME), validation_results
    ).select(*ROW_KEYS, *FEATURES)


def _filter_valid_datasets(df: DataFrame, validation_results: DataFrame) -> DataFrame:
    return df.join(
        validation_results.filter("verdict = 'ok'"), "dataset_id", "left_semi"
    )


def _profile_frames(frames: DataFrame, holidays: DataFrame) -> DataFrame:
    value_stats = (
        _with_known_holiday(frames, holidays)
        .groupBy(FRAME_KEYS)
        .agg(
            F.min("valid_at").alias("first_at"),
            F.max("valid_at").alias("last_at"),
            F.bool_or(F.coalesce(*map(_validation_error, FEATURES)).isNotNull()).alias(
                "bad_feature"
            ),
            F.bool_or(_validation_error(LABEL).isNotNull()).alias("bad_label"),
            F.bool_or(~_validation_error(LABEL).eqNullSafe("missing")).alias(
                "has_label"
            ),
        )
    )
    time_key_stats = validate_time_keys(frames).selectExpr(
        *FRAME_KEYS, "row_count", "verdict != 'ok' AS bad_time_key"
    )
    return value_stats.join(time_key_stats, FRAME_KEYS)


def _with_known_holiday(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a ``known_holiday`` flag. The lookup is safe to broadcast because the calendar has at most one name per date."""
    holiday_lookup = holidays.selectExpr(
        "holiday_name", "true AS known_holiday"
    ).distinct()
    return df.join(F.broadcast(holiday_lookup), "holiday_name", "left")


def _validation_error(name: str) -> Column:
    """Return the error code for the value in column ``name``, or null if the value is valid."""
    if name == "holiday_name":
        when_clauses = f"WHEN known_holiday IS NULL AND {name} != '{settings.NO_HOLIDAY}' THEN 'unknown_category'"
    elif name in CATEGORY_RANGES:
        min_value, max_value = CATEGORY_RANGES[name]
        when_clauses = f"WHEN {name} NOT BETWEEN {min_value} AND {max_value} THEN 'unknown_category'"
    else:
        when_clauses = f"WHEN isnan({name}) THEN 'missing' WHEN abs({name}) = double('inf') THEN 'infinite'"
    return F.expr(f"CASE WHEN {name} IS NULL THEN 'missing' {when_clauses} END")

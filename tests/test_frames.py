"""Tests for validating model input frames."""

from datetime import timedelta

import pytest

from gridmorrow.guards import DataQualityError, SchemaError
from gridmorrow.operators import frames
from gridmorrow.plans import frames as queries
from gridmorrow.settings import FEATURES, LABEL
from gridmorrow.sources.store import Store
from tests.samples import (
    AUTUMN,
    INF,
    NAN,
    make_feature_rows,
    instants,
    collect_as_dict,
    collect_rows,
)

HOURLY_TIMESTAMPS = instants(AUTUMN)


def make_dataset_rows(dataset_id: int, **overrides) -> list[dict]:
    splits = {
        name: make_feature_rows(
            dataset_id, name, HOURLY_TIMESTAMPS[4 * index : 4 * index + 3]
        )
        for index, name in enumerate(frames.TRAINING_FRAMES)
    }
    return [row for rows in (splits | overrides).values() for row in rows]


def test_time_key_validation_classifies_frames(frame):
    cases = {
        "ok": HOURLY_TIMESTAMPS,
        "null_time": [HOURLY_TIMESTAMPS[0], None, HOURLY_TIMESTAMPS[5]],
        "not_sorted_unique": [
            HOURLY_TIMESTAMPS[0],
            HOURLY_TIMESTAMPS[1],
            HOURLY_TIMESTAMPS[0],
        ],
        "off_hour": [
            HOURLY_TIMESTAMPS[0],
            HOURLY_TIMESTAMPS[0] + timedelta(microseconds=1),
        ],
        "gap": [HOURLY_TIMESTAMPS[0], HOURLY_TIMESTAMPS[2]],
    }
    rows = [
        row
        for verdict, times in cases.items()
        for row in make_feature_rows(1, verdict, times)
    ]
    verdicts = collect_as_dict(
        frames.validate_time_keys(frame("feature_frames", rows)),
        "frame_name",
        "verdict",
        "long_steps",
    )
    assert verdicts == {verdict: (verdict, int(verdict == "gap")) for verdict in cases}


def test_time_steps_are_counted_across_row_block_boundaries(frame):
    block_size = frames.BLOCK_ROWS
    times = {
        -1: HOURLY_TIMESTAMPS[3],
        0: HOURLY_TIMESTAMPS[1],
        block_size - 1: HOURLY_TIMESTAMPS[2],
        block_size: HOURLY_TIMESTAMPS[9],
        block_size + 1: None,
        5 * block_size: HOURLY_TIMESTAMPS[0],
        2**31 - 1: HOURLY_TIMESTAMPS[4],
    }
    rows = [
        make_feature_rows(1, "train", [time], row_no=row_no)[0]
        for row_no, time in times.items()
    ]
    step_counts = collect_as_dict(
        frames.validate_time_keys(frame("feature_frames", rows)),
        "dataset_id",
        "backward_steps",
        "long_steps",
    )
    assert step_counts == {1: (1, 2)}


def test_invalid_values_are_reported_and_read_as_null(spark, inputs):
    invalid_values = {
        "hour": 24,
        "month": None,
        "holiday_name": "None",
        "dew_point_2m": -INF,
        LABEL: NAN,
    }
    input_dir = inputs(
        feature_frames=make_feature_rows(
            1, "train", HOURLY_TIMESTAMPS[:1], **invalid_values
        )
        + make_feature_rows(1, "predict", HOURLY_TIMESTAMPS[:1])
    )
    assert collect_as_dict(
        queries.frame_value_check(spark, input_dir), "column_name", "problem"
    ) == dict(
        zip(
            invalid_values,
            ("unknown_category", "missing", "unknown_category", "infinite", "missing"),
        )
    )
    _, train_row = collect_rows(queries.read_feature_version(spark, input_dir))
    assert {name for name, value in train_row.items() if value is None} == set(
        invalid_values
    )
    unknown_version_df = queries.read_feature_version(
        spark, input_dir, feature_version="other"
    )
    assert unknown_version_df.isEmpty() and unknown_version_df.columns == list(
        train_row
    )
    with pytest.raises(DataQualityError, match='"train","column_name":"hour"'):
        queries.frame_value_check(spark, input_dir, strict=True)


def test_accepts_only_valid_training_sets_with_chronological_splits(
    spark, inputs, store_dir
):
    rows = [
        *make_dataset_rows(1, predict=make_feature_rows(1, "predict", [None])),
        *make_dataset_rows(2, test=[], train=make_feature_rows(2, "train", [None])),
        *make_dataset_rows(
            3,
            val=make_feature_rows(
                3, "val", [HOURLY_TIMESTAMPS[4], HOURLY_TIMESTAMPS[6]]
            ),
        ),
        *make_dataset_rows(
            4,
            calibration=make_feature_rows(
                4, "calibration", HOURLY_TIMESTAMPS[6:9], hour=99
            ),
        ),
        *make_dataset_rows(
            5,
            test=make_feature_rows(
                5, "test", HOURLY_TIMESTAMPS[20:], actual_load_mw=None
            ),
        ),
    ]
    input_dir = inputs(feature_frames=rows)
    assert collect_as_dict(
        queries.validate_training_sets(spark, input_dir, store_dir),
        "dataset_id",
        "verdict",
        "failed_split",
    ) == {
        1: ("ok", None),
        2: ("empty_split", "test"),
        3: ("bad_time_key", "val"),
        4: ("out_of_order", "calibration"),
        5: ("bad_value", "test"),
    }
    features_df, labels_df = (
        Store(spark, input_dir, store_dir).last_report(f"admitted_training_{part}")
        for part in ("features", "labels")
    )
    assert LABEL not in features_df.columns and labels_df.count() == 12
    assert collect_rows(features_df.select(frames.ROW_KEYS)) == collect_rows(
        labels_df.drop(LABEL)
    )
    with pytest.raises(DataQualityError):
        queries.validate_training_sets(spark, input_dir, strict=True)


def test_accepts_only_complete_unlabeled_days_for_prediction(spark, inputs, store_dir):
    cases = {
        "ok": (HOURLY_TIMESTAMPS, {LABEL: NAN}),
        "bad_time_key": (HOURLY_TIMESTAMPS[::-1], {}),
        "not_one_day": (HOURLY_TIMESTAMPS[:24], {}),
        "has_label": (HOURLY_TIMESTAMPS, {LABEL: INF}),
        "bad_value": (HOURLY_TIMESTAMPS, {"holiday_name": ""}),
    }
    rows = [
        row
        for dataset_id, (times, overrides) in enumerate(cases.values())
        for row in make_feature_rows(dataset_id, "predict", times, **overrides)
    ]
    input_dir = inputs(feature_frames=rows)
    verdicts = collect_as_dict(
        queries.validate_prediction_frames(spark, input_dir, store_dir),
        "dataset_id",
        "verdict",
    )
    assert verdicts == dict(enumerate(cases))
    accepted_df = Store(spark, input_dir, store_dir).last_report(
        "admitted_prediction_features"
    )
    assert (
        accepted_df.columns == [*frames.ROW_KEYS, *FEATURES]
        and accepted_df.count() == 25
    )


@pytest.mark.parametrize(
    "check, change",
    [
        (frames.value_problems, lambda df: df.drop("hour")),
        (frames.value_problems, lambda df: df.select("*", "month")),
        (frames.judge_training_sets, lambda df: df.drop(LABEL)),
        (
            frames.judge_training_sets,
            lambda df: df.withColumn("hour", df.hour.cast("string")),
        ),
        (frames.judge_prediction_frames, lambda df: df.selectExpr("*", "1 AS wind")),
    ],
)
def test_rejects_invalid_schema(frame, check, change):
    with pytest.raises(SchemaError):
        check(change(frame("feature_frames", [])), frame("holiday_calendar", []))

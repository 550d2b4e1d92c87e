"""Tests for error metrics, conformal calibration and model registry JSON parsing."""

import random
from math import ceil

import pytest
from pyspark.sql import functions as F

from gridmorrow.functions import accuracy
from gridmorrow.operators import registry
from gridmorrow.plans.accuracy import approx_error_percentiles
from gridmorrow.plans.accuracy_sql import SORTED_MONTHLY_ERRORS
from gridmorrow.plans.intervals import approx_conformal_adjustment
from gridmorrow.plans.intervals_sql import SORTED_SERIES_SCORES
from tests.comparing import connect_duckdb
from tests.samples import collect_as_dict, collect_rows, version

INTERVAL_SCHEMA = (
    "actual_load_mw double, q10_forecast_mw double, q90_forecast_mw double"
)


def create_intervals_df(spark, rows):
    return spark.createDataFrame(rows, INTERVAL_SCHEMA).withColumn(
        "series_key", F.lit("A")
    )


def is_within_rank_tolerance(
    estimate: float, sorted_values: list[float], rank: int, tolerance: int
) -> bool:
    lower = sorted_values[max(1, rank - tolerance) - 1]
    upper = sorted_values[min(len(sorted_values), rank + tolerance) - 1]
    return lower - 1e-9 <= estimate <= upper + 1e-9


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(100.0, 90.0), (200.0, 220.0)], (15, 10, 10, 7.5)),
        ([(0.0, 2.0), (-4.0, -2.0)], (2, None, 50, 1)),
        ([(1.0, None), (1.0, 2.0)], (1, 100, 100, None)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    df = spark.createDataFrame(pairs, "actual_load_mw double, f double")
    metrics = (
        accuracy.mae("f"),
        accuracy.mape("f"),
        accuracy.mape_of_nonzero("f"),
        accuracy.pinball_loss("f", 0.5),
    )
    assert tuple(df.agg(*metrics).first()) == pytest.approx(expected)


def test_approx_conformal_adjustments_are_within_rank_tolerance(spark, small_inputs):
    sorted_scores = dict(
        connect_duckdb(small_inputs).sql(SORTED_SERIES_SCORES).fetchall()
    )
    estimates = collect_as_dict(
        approx_conformal_adjustment(spark, small_inputs),
        "series_key",
        "calibration_rows",
        "score_rank",
        "adjustment_mw",
    )
    assert estimates.keys() == sorted_scores.keys()
    for series, (row_count, rank, adjustment) in estimates.items():
        assert (row_count, rank) == (
            len(sorted_scores[series]),
            min(ceil((row_count + 1) * 0.8), row_count),
        )
        assert is_within_rank_tolerance(
            adjustment, sorted_scores[series], rank, ceil(0.005 * row_count) + 2
        )


def test_approx_percentiles_are_within_rank_tolerance(spark, small_inputs):
    sorted_errors = dict(
        connect_duckdb(small_inputs).sql(SORTED_MONTHLY_ERRORS).fetchall()
    )
    estimates = collect_rows(approx_error_percentiles(spark, small_inputs))
    assert len(estimates) == 3 * len(sorted_errors)
    for month, percentile, row_count, estimate in map(dict.values, estimates):
        assert row_count == len(sorted_errors[month])
        assert is_within_rank_tolerance(
            estimate,
            sorted_errors[month],
            ceil(row_count * percentile / 100),
            ceil(0.002 * row_count) + 1,
        )


def test_invalid_boosting_round_count_does_not_affect_other_counts(frame):
    expected = {
        '{"point": 3, "quantile": {"0.1": 1, "0.5": 2, "0.9": 2147483647}}': (
            3,
            1,
            2,
            2147483647,
            True,
        ),
        '{"point": -1, "quantile": {"0.1": "5", "0.5": 2.0, "0.9": 2147483648}}': (
            -1,
            None,
            None,
            None,
            False,
        ),
        '{"Point": 3, "quantile": {"0.10": 1, "0.5": true, "0.9": 1e2}}': (
            None,
            None,
            None,
            None,
            False,
        ),
        '{"point": 3, "quantile": [1, 2, 3]}': (3, None, None, None, False),
        '{"point": 3': (None, None, None, None, False),
    }
    parsed_df = registry.parse_boosting_rounds(
        frame(
            "model_versions",
            [
                version(rounds_json, training_rounds=rounds_json)
                for rounds_json in expected
            ],
        )
    )
    assert (
        collect_as_dict(parsed_df, "model_version", *parsed_df.columns[2:]) == expected
    )


def test_flattens_only_numeric_metrics_directly_under_a_split(frame):
    split_json = (
        '{"a.b": 1, "A.B": -2.5e1, "text": "3", "flag": true, "deep": {"x": 4}}'
    )
    metrics_json = (
        '{"n": 5, "list": [{"x": 6}], "note": "{\\"x\\": 7}", "été": {"é": 8}, "Test": '
        + split_json
        + "}"
    )
    flattened_df = registry.flatten_metrics(
        frame(
            "model_versions",
            [version("m", training_metrics=metrics_json), version("none")],
        )
    )
    assert collect_as_dict(flattened_df, "metric_name", "metric_value") == {
        "Test_a.b": 1.0,
        "Test_A.B": -25.0,
        "été_é": 8.0,
    }


def test_unservable_latest_version_does_not_fall_back_to_older_version(frame):
    latest_df = registry.get_latest_versions(
        frame("model_versions", [version("B"), version("a", artifact_uri="")])
    )
    assert collect_as_dict(latest_df, "model_version", "version_count", "servable") == {
        "a": (2, False)
    }

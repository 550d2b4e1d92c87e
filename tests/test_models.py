"""Tests for model training, persistence and inference on Spark."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridmorrow.models import boosting, series_tasks
from gridmorrow.periods import Period
from gridmorrow.settings import (
    FEATURE_KEYS,
    FEATURES,
    FORECAST_COLUMNS,
    LABEL,
    MODELS,
    WEATHER_FEATURES,
)
from tests.samples import (
    collect_column,
    make_feature_rows,
    instants,
    local,
    collect_rows,
)

ROUNDS_BY_MODEL = dict(zip(MODELS, (60, 5, 6, 7)))
WINDOWS = {
    "train": Period("2026-01-01", "2026-01-21"),
    "calibration": Period("2026-01-21", "2026-02-01"),
}


@pytest.fixture
def rows(frame):
    """Build labeled features for two series with opposite temperature slopes and higher load in odd-numbered hours."""
    rng, records = np.random.default_rng(7), []
    for slope in (-10, 10):
        for row in make_feature_rows(
            slope, "train", instants(date(2026, 1, 1), date(2026, 1, 31))
        ):
            hour = local(row["valid_at"]).hour
            temperature = rng.normal(10, 5)
            records.append(
                row
                | {
                    "hour": hour,
                    "apparent_temperature": temperature,
                    LABEL: 1000 + slope * temperature + 80 * (hour % 2),
                }
            )
    return (
        frame("feature_frames", records)
        .withColumn("series_key", F.col("dataset_id").cast("string"))
        .select(*FEATURE_KEYS, *FEATURES, LABEL)
    )


@pytest.fixture
def early(rows):
    return rows.filter(WINDOWS["train"].contains("valid_at"))


@pytest.fixture
def late(rows):
    return rows.filter(WINDOWS["calibration"].contains("valid_at"))


def collect_forecasts(predictions_df) -> list[dict]:
    return collect_rows(predictions_df.select(*FEATURE_KEYS, *FORECAST_COLUMNS))


def test_models_for_same_series_share_feature_bins(rows, monkeypatch):
    binning_calls = []
    original_cut_points = boosting._cut_points
    monkeypatch.setattr(
        boosting,
        "_cut_points",
        lambda values: binning_calls.append(values) or original_cut_points(values),
    )
    config_columns = {"held_out": WINDOWS["calibration"].contains("valid_at")} | {
        f"{name}_rounds": F.lit(3) for name in MODELS
    }
    series_table = (
        rows.filter("series_key = '10'").withColumns(config_columns).toArrow()
    )
    series_tasks.select_series_rounds(series_table, FEATURES, dict.fromkeys(MODELS, 3))
    jointly_fitted_models = series_tasks.fit_series(
        series_table, FEATURES, MODELS
    ).to_pylist()
    assert len(binning_calls) == 2 * len(FEATURES)
    assert jointly_fitted_models == [
        series_tasks.fit_series(series_table, FEATURES, [name]).to_pylist()[0]
        for name in MODELS
    ]

"""Grouped-map functions that Spark runs on the feature rows of one series.

A series has one row per hour, so group size is bounded (8,760 rows a year) regardless of the
frequency of the source readings.

The trees predict the residual from a baseline, the mean of the three load features. This lets a
forecast extrapolate to load levels not seen in training, which trees alone cannot do.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa

from gridmorrow.models.boosting import (
    BinnedMatrix,
    Tree,
    optimal_constant,
    boost,
    predict_sum,
    run_early_stopping,
    validation_loss,
)
from gridmorrow.settings import (
    CATEGORICAL_FEATURES,
    LABEL,
    LAG_1D,
    LOAD_FEATURES,
    QUANTILES,
)

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
# The last three columns hold the fields of all trees, concatenated in round order.
MODEL_SCHEMA = pa.schema(
    {
        "series_key": pa.string(),
        "model": pa.string(),
        "fit_rows": pa.int64(),
        "first_at": UTC_TIMESTAMP,
        "last_at": UTC_TIMESTAMP,
        "rounds": pa.int32(),
        "constant": pa.float64(),
        "category_scores": pa.string(),
        "features": pa.list_(pa.int32()),
        "thresholds": pa.list_(pa.float64()),
        "leaves": pa.list_(pa.float64()),
    }
)
SELECTION_SCHEMA = pa.schema(
    {
        "series_key": pa.string(),
        "model": pa.string(),
        "train_rows": pa.int64(),
        "val_rows": pa.int64(),
        "round_limit": pa.int32(),
        "best_round": pa.int32(),
        "rounds_run": pa.int32(),
        "val_loss": pa.float64(),
        "lag_loss": pa.float64(),
    }
)
FOLD_SCHEMA = pa.schema(
    {
        "series_key": pa.string(),
        LABEL: pa.float64(),
        LAG_1D: pa.float64(),
        "point_forecast_mw": pa.float64(),
        "origin_date": pa.date32(),
        "fit_rows": pa.int64(),
    }
)


def fit_series(
    rows: pa.Table, features: Sequence[str], models: Sequence[str]
) -> pa.Table:
    """Fit each named model for the number of boosting rounds in its ``<model>_rounds`` column."""
    frame = rows.sort_by("valid_at").to_pandas()
    encodings = _fit_target_encoding(frame)
    matrix = BinnedMatrix(_build_feature_matrix(frame, features, encodings))
    residual = _residual(frame)
    fitted = []
    for model in models:
        quantile = QUANTILES.get(model)
        rounds = int(frame[f"{model}_rounds"].iat[0])
        constant = optimal_constant(residual, quantile)
        trees = islice(boost(matrix, residual - constant, quantile), rounds)
        fitted.append(
            {
                "series_key": frame["series_key"].iat[0],
                "model": model,
                "fit_rows": len(frame),
                "first_at": frame["valid_at"].iat[0],
                "last_at": frame["valid_at"].iat[-1],
                "rounds": rounds,
                "constant": constant,
                "category_scores": json.dumps(encodings),
                **dict(zip(Tree._fields, map(np.concatenate, zip(*trees)))),
            }
        )
    return pa.Table.from_pylist(fitted, MODEL_SCHEMA)


def select_series_rounds(
    rows: pa.Table, features: Sequence[str], limits: Mapping[str, int]
) -> pa.Table:
    """Select each model's number of boosting rounds, up to its limit, by early stopping on the ``held_out`` rows."""
    frame = rows.sort_by("valid_at").to_pandas()
    train = frame[~frame["held_out"]]
    val = frame[frame["held_out"]]
    if train.empty or val.empty:
        return SELECTION_SCHEMA.empty_table()
    encodings = _fit_target_encoding(train)
    matrix = BinnedMatrix(_build_feature_matrix(train, features, encodings))
    residual = _residual(train)
    val_matrix = _build_feature_matrix(val, features, encodings)
    val_residual = _residual(val)
    selected = []
    for model, max_rounds in limits.items():
        quantile = QUANTILES.get(model)
        constant = optimal_constant(residual, quantile)
        trees = boost(matrix, residual - constant, quantile)
        stopping_result = run_early_stopping(
            trees, val_matrix, val_residual - constant, quantile, max_rounds
        )
        lag_loss = validation_loss((val[LABEL] - val[LAG_1D]).to_numpy(), quantile)
        fields = (
            frame["series_key"].iat[0],
            model,
            len(train),
            len(val),
            max_rounds,
            *stopping_result,
            lag_loss,
        )
        selected.append(dict(zip(SELECTION_SCHEMA.names, fields)))
    return pa.Table.from_pylist(selected, SELECTION_SCHEMA)


def predict_series(
    rows: pa.Table, fitted: pa.Table, features: Sequence[str], models: Sequence[str]
) -> pa.Table:
    """Add a ``<model>_forecast_mw`` column per model. Return an empty table if the series has no fitted models."""
    forecast_columns = [f"{model}_forecast_mw" for model in models]
    # Spark passes timestamps in with the session time zone, but only accepts UTC in the result.
    rows = rows.set_column(
        rows.column_names.index("valid_at"),
        "valid_at",
        rows["valid_at"].cast(UTC_TIMESTAMP),
    )
    if not (rows.num_rows and fitted.num_rows):
        return pa.schema(
            [*rows.schema, *(pa.field(name, pa.float64()) for name in forecast_columns)]
        ).empty_table()
    index_by_model = {
        model: idx for idx, model in enumerate(fitted["model"].to_pylist())
    }
    encodings = json.loads(fitted["category_scores"][index_by_model[models[0]]].as_py())
    matrix = _build_feature_matrix(rows, features, encodings)
    baseline = _baseline_load(rows)
    for name, idx in zip(forecast_columns, map(index_by_model.get, models)):
        rounds, constant = (
            fitted[field][idx].as_py() for field in ("rounds", "constant")
        )
        tree_arrays = (
            fitted[field][idx].values.to_numpy().reshape(rounds, -1)
            for field in Tree._fields
        )
        rows = rows.append_column(
            name, pa.array(baseline + constant + predict_sum(*tree_arrays, matrix))
        )
    return rows


def predict_series_folds(
    rows: pa.Table, features: Sequence[str], folds: Mapping[date, date]
) -> pa.Table:
    """Predict each fold with a point model trained only on earlier rows. Folds without earlier rows are skipped."""
    days = rows["local_date"].to_numpy()
    results = [FOLD_SCHEMA.empty_table()]
    for origin, end in folds.items():
        test_start = np.datetime64(origin)
        test_end = np.datetime64(end)
        train, test = rows.filter(days < test_start), rows.filter(
            (days >= test_start) & (days < test_end)
        )
        if train.num_rows and test.num_rows:
            predictions = predict_series(
                test, fit_series(train, features, ["point"]), features, ["point"]
            )
            fold_metadata = (
                pa.repeat(value, predictions.num_rows)
                for value in (origin, train.num_rows)
            )
            results.append(
                pa.table(
                    [
                        *predictions.select(FOLD_SCHEMA.names[:-2]).columns,
                        *fold_metadata,
                    ],
                    schema=FOLD_SCHEMA,
                )
            )
    return pa.concat_tables(results)


def _baseline_load(frame: pd.DataFrame | pa.Table) -> np.ndarray:
    return np.mean([np.asarray(frame[name], float) for name in LOAD_FEATURES], axis=0)


def _residual(frame: pd.DataFrame) -> np.ndarray:
    return _require_finite(frame[LABEL].to_numpy(float) - _baseline_load(frame))


def _fit_target_encoding(frame: pd.DataFrame) -> dict[str, list]:
    """Encode each category as its mean residual minus the overall mean, in (category, score) pairs per feature.

    A threshold on the score splits the categories into two sets, regardless of how they are numbered.
    """
    residual = pd.Series(_residual(frame), frame.index)
    means = {
        name: residual.groupby(frame[name]).mean() - residual.mean()
        for name in CATEGORICAL_FEATURES
    }
    return {name: list(scores.items()) for name, scores in means.items()}


def _build_feature_matrix(
    frame: pd.DataFrame | pa.Table, features: Sequence[str], encodings: dict[str, list]
) -> np.ndarray:
    """Build the numeric feature matrix. Categories not seen in training get the neutral score 0."""
    columns = []
    for name in features:
        if name in encodings:
            category_scores, (codes, categories) = dict(encodings[name]), pd.factorize(
                frame[name].to_numpy()
            )
            columns.append(
                np.array(
                    [
                        *(
                            category_scores.get(category, 0.0)
                            for category in categories
                        ),
                        np.nan,
                    ]
                )[codes]
            )
        else:
            columns.append(np.asarray(frame[name], float))
    return _require_finite(np.stack(columns))


def _require_finite(values: np.ndarray) -> np.ndarray:
    if not np.isfinite(values).all():
        raise ValueError("Model input holds a missing or infinite value.")
    return values

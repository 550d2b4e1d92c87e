"""Tests for validating, evaluating and serving registered model bundles."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from gridmorrow.guards import DataQualityError
from gridmorrow.periods import to_instant
from gridmorrow.plans import registry
from gridmorrow.plans.features_sql import LABELED_FEATURES
from gridmorrow.settings import FEATURES, LAG_1D, MODELS
from tests.samples import (
    AUTUMN,
    NAN,
    TODAY,
    area,
    instants,
    collect_as_dict,
    readings,
    run,
    version,
    weather,
)

SATURDAY = AUTUMN - timedelta(days=1)
MONDAY = AUTUMN + timedelta(days=1)
# Predicts 5 when hour is 2; otherwise 10 if the 1-day lag is at most 100, else 20.
BRANCHING_TREE_NODES = [
    {"feature": "hour", "categories": ["2"], "yes_node": 1, "no_node": 2},
    {"value": 5.0},
    {"feature": LAG_1D, "threshold": 100.0, "yes_node": 4, "no_node": 3},
    {"value": 20.0},
    {"value": 10.0},
]
LEVELS_BY_MODEL = dict(zip(MODELS, (88.0, 91.0, 90.0, 99.0)))


def bundle(name: str, **changes) -> dict:
    return {
        "artifact_uri": f"bundles/{name}",
        "feature_names": FEATURES[::-1],
        "adjustment_mw": 1.0,
    } | changes


def trees(
    name: str,
    second_tree_nodes: list = BRANCHING_TREE_NODES,
    models: tuple = MODELS,
    offset: float = 0.0,
) -> list[dict]:
    return [
        {
            "artifact_uri": f"bundles/{name}",
            "model": model,
            "tree_no": tree_no,
            "nodes": nodes,
        }
        for model in models
        for tree_no, nodes in enumerate(
            ([{"value": LEVELS_BY_MODEL.get(model, 0) + offset}], second_tree_nodes)
        )
    ]


def test_reports_verdicts_for_invalid_bundles_and_metrics_for_valid_bundles(
    spark, inputs
):
    invalid_trees = {
        "backward": [
            {"value": 1.0},
            BRANCHING_TREE_NODES[0] | {"yes_node": 0},
            {"value": 1.0},
        ],
        "cut_off": BRANCHING_TREE_NODES[:4],
        "no_nodes": [],
        "null_node": [None],
        "not_finite": [{"value": NAN}],
        "wrong_kind": [
            BRANCHING_TREE_NODES[0] | {"feature": LAG_1D},
            *BRANCHING_TREE_NODES[1:],
        ],
    }
    first_trained_at = to_instant(AUTUMN)
    shared_bundle_versions = [
        version(
            f"copy{n}",
            artifact_uri="bundles/ok",
            trained_at=first_trained_at + timedelta(hours=n),
        )
        for n in range(20)
    ]
    invalid_version_names = [
        "no_bundle",
        "no_calibration",
        "bad_model",
        "bad_schema",
        *invalid_trees,
    ]
    input_dir = inputs(
        raw_load=readings(AUTUMN - timedelta(days=8), AUTUMN),
        raw_weather=weather(SATURDAY, AUTUMN),
        model_versions=[
            version("ok"),
            version("no_location", artifact_uri=""),
            *shared_bundle_versions,
            *map(version, invalid_version_names),
        ],
        model_bundles=[
            *map(bundle, ["ok", "bad_model", *invalid_trees]),
            bundle("no_calibration", adjustment_mw=NAN),
            bundle("bad_schema", feature_names=[*FEATURES, "hour"]),
        ],
        model_trees=[
            *trees("ok"),
            *trees("ok", [], ("stray",)),
            *trees("bad_schema"),
            *trees("bad_model", models=MODELS[:3]),
            *(
                tree
                for name, nodes in invalid_trees.items()
                for tree in trees(name, nodes)
            ),
        ],
    )
    columns = (
        "verdict",
        "evaluated_rows",
        "point_mae_mw",
        "q90_pinball_loss",
        "coverage_before",
        "coverage_after",
    )
    results = collect_as_dict(
        registry.evaluate_registered_bundles(spark, input_dir),
        "model_version",
        *columns,
    )
    assert results["copy0"][1:] == pytest.approx(
        (25, (23 * 2 + 2 * 7) / 25, (23 * 0.9 + 2 * 0.4) / 25, 2 / 25, 1)
    )
    assert [results[f"copy{n}"][:2] for n in range(20)] == [
        ("ok", 25 - n) for n in range(20)
    ]
    assert results["ok"] == ("ok", 0, None, None, None, None)
    for name in ["no_location", *invalid_version_names]:
        assert results[name] == (
            "bad_model" if name in invalid_trees else name,
            *[None] * 5,
        )
    with pytest.raises(DataQualityError, match="cannot be served"):
        registry.evaluate_registered_bundles(spark, input_dir, strict=True)

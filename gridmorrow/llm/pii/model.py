"""Gradient-boosted trees for scoring spans, trained with Spark ML and compiled into a column expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.guards import require_positive
from gridmorrow.llm.expressions import null_to_empty
from gridmorrow.llm.frames import sample_by_hash
from gridmorrow.llm.pii.candidates import find_candidate_spans
from gridmorrow.session import checkpointed

SPAN_KEYS = ("kind", "start", "end")
# Texts are hashed into this many folds; one is held out of training to calibrate the thresholds.
CALIBRATION_FOLDS = 4
THRESHOLD_STEPS = 100
# Fallback for a kind that never reaches the target precision, so only its validated spans are redacted.
UNREACHABLE_THRESHOLD = 2.0


class Split(NamedTuple):
    feature: int
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class PiiModel:
    """A tree ensemble whose leaf values sum to log odds, with a redaction threshold per PII kind."""

    trees: tuple[Split | float, ...]
    thresholds: dict[str, float]

    def scored(self, candidates_sql: str) -> Column:
        """Score the array given by ``candidates_sql``, replacing each span's ``features`` with a ``score``."""
        log_odds = " + ".join(
            ["0D", *(_tree_to_sql(tree, "span.features") for tree in self.trees)]
        )
        fields = f"span.kind, span.start, span.`end`, span.proven, 1 / (1 + exp(-({log_odds}))) AS score"
        return F.expr(f"transform({candidates_sql}, span -> struct({fields}))")

    def threshold(self, kind: Column) -> Column:
        cases = (
            F.when(kind == name, threshold)
            for name, threshold in self.thresholds.items()
        )
        return F.coalesce(*cases, F.lit(UNREACHABLE_THRESHOLD))


def fit_pii_model(
    annotated: DataFrame,
    target_precision: float = 0.98,
    num_trees: int = 20,
    max_candidates: int = 200_000,
) -> PiiModel:
    """Fit a model on rows of ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs.

    A candidate is labelled positive if it exactly matches an annotated span; null ``spans`` means no PII.
    The ``max_candidates`` candidates with the lowest hashes are sampled. Each kind's threshold is the lowest
    score, at least 0.5, at which held-out candidates reach ``target_precision``, excluding those already
    validated (``proven``). Without training examples, the model is empty and only validated spans are redacted.
    """
    require_positive(max_candidates, "max_candidates")
    candidates = annotated.select(
        "spans",
        F.xxhash64("text").alias("lot"),
        F.inline(find_candidate_spans(null_to_empty("text"))),
    )
    is_match = F.exists(
        "spans",
        lambda span: F.struct(*(span[name].alias(name) for name in SPAN_KEYS))
        == F.struct(*SPAN_KEYS),
    )
    labelled = candidates.withColumn(
        "label", F.coalesce(is_match, F.lit(False)).cast("double")
    ).drop("spans")
    sample = checkpointed(
        sample_by_hash(
            checkpointed(labelled),
            F.xxhash64("lot", *SPAN_KEYS, "proven"),
            max_candidates,
        )
    )
    is_held_out = F.pmod("lot", F.lit(CALIBRATION_FOLDS)) == 0
    training = sample.filter(~is_held_out).select(
        "label", array_to_vector("features").alias("features")
    )
    if training.isEmpty():
        return PiiModel((), {})
    gbt_model = GBTClassifier(
        maxIter=num_trees, maxDepth=5, stepSize=0.3, minInstancesPerNode=5, seed=0
    ).fit(training)
    uncalibrated = PiiModel(extract_trees(gbt_model), {})
    scored_fields = F.inline(
        uncalibrated.scored("array(struct(kind, start, `end`, proven, features))")
    )
    scored = sample.filter(is_held_out & ~F.col("proven")).select(
        "label", scored_fields
    )
    return PiiModel(uncalibrated.trees, calibrate(scored, target_precision))


def calibrate(scored: DataFrame, target_precision: float) -> dict[str, float]:
    """Return the lowest binned ``score`` threshold per ``kind`` that achieves ``target_precision``."""
    bins = scored.filter(F.col("score") >= 0.5).groupBy(
        "kind", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    )
    bins = bins.agg(F.sum("label").alias("right"), F.count("*").alias("proposed"))
    window = Window.partitionBy("kind").orderBy(F.desc("step"))
    precision_curve = bins.select(
        "kind",
        # Extend the threshold down through empty score bins, assuming they do not reduce precision.
        F.coalesce(
            (F.lead("step").over(window) + 1) / THRESHOLD_STEPS, F.lit(0.5)
        ).alias("threshold"),
        (F.sum("right").over(window) / F.sum("proposed").over(window)).alias(
            "precision"
        ),
    )
    return dict(
        precision_curve.filter(F.col("precision") >= target_precision)
        .groupBy("kind")
        .min("threshold")
        .collect()
    )


def extract_trees(gbt_model: GBTClassificationModel) -> tuple[Split | float, ...]:
    """Extract the trees as Python values, doubling the weights because Spark ML's margin is half the log odds."""
    return tuple(
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]), 2 * weight)
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )


def _parse_tree(lines: Iterator[str], scale: float) -> Split | float:
    line = next(lines)
    split_match = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
    if not split_match:
        return scale * float(line.partition("Predict:")[2])
    left_child = _parse_tree(lines, scale)
    next(lines)
    return Split(
        int(split_match[1]),
        float(split_match[2]),
        left_child,
        _parse_tree(lines, scale),
    )


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    branches = ", ".join(
        _tree_to_sql(branch, features) for branch in (tree.at_most, tree.above)
    )
    return f"IF({features}[{tree.feature}] <= {tree.threshold!r}D, {branches})"

"""Gradient-boosted trees, fitted on the hourly rows of one series within a single task.

Spark ML's boosting supports neither pinball loss nor one model per key, so this step uses NumPy. The
trees are symmetric (oblivious): all nodes at a level share one split, so a tree is ``DEPTH`` splits
and a table of leaf values. Feature matrices have one row per feature and one column per hour.
"""

from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np

LEARNING_RATE = 0.05
PATIENCE = 50
DEPTH = 4
LEAVES = 2**DEPTH
NODES = LEAVES // 2
BINS = 24
LEAST_LEAF_ROWS = 10
TREES_AT_ONCE = 32
# Relative tolerance within which split gains count as a near tie.
CLOSE = 1e-4
# Masks that sum a feature's bins to the left and right of each cut point.
SIDES = np.stack([np.triu(np.ones((BINS, BINS))), np.tril(np.ones((BINS, BINS)), -1)])


class Tree(NamedTuple):
    features: Sequence[int]
    thresholds: Sequence[float]
    leaves: Sequence[float]

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        leaf = np.uint8(0)
        for feature, threshold in zip(self.features, self.thresholds):
            leaf = leaf + leaf + (matrix[feature] > threshold)
        return np.take(self.leaves, leaf)


def predict_sum(
    features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Sum the predictions of trees given as one array row per tree. Shared splits are evaluated once."""
    # Pack each (feature, threshold) pair into a complex number to deduplicate on both.
    unique_splits, split_idx = np.unique(
        features + 1j * thresholds, return_inverse=True
    )
    goes_right = (
        matrix[unique_splits.real.astype(int)] > unique_splits.imag[:, None]
    ).view(np.uint8)
    split_idx = split_idx.reshape(features.shape)
    total = np.zeros(matrix.shape[1])
    for start in range(0, len(leaves), TREES_AT_ONCE):
        batch = slice(start, start + TREES_AT_ONCE)
        leaf = np.uint8(0)
        for level_splits in split_idx[batch].T:
            leaf = leaf + leaf + goes_right[level_splits]
        for values, leaf_idx in zip(leaves[batch], leaf):
            total += values.take(leaf_idx)
    return total


def validation_loss(residual: np.ndarray, quantile: float | None) -> float:
    """Return the pinball loss at ``quantile``, or the mean absolute error for the point model (``None``)."""
    if quantile is None:
        return float(np.abs(residual).mean())
    return float(np.maximum(quantile * residual, (quantile - 1) * residual).mean())


def optimal_constant(residual: np.ndarray, quantile: float | None) -> float:
    return float(
        residual.mean() if quantile is None else np.quantile(residual, quantile)
    )


class BinnedMatrix:
    """A feature matrix encoded as ``cells``, or (feature, bin) ids. An id also denotes the split after that bin."""

    def __init__(self, matrix: np.ndarray):
        self.cuts = np.stack([_cut_points(values) for values in matrix])
        bins = np.stack(
            [np.searchsorted(edges, values) for edges, values in zip(self.cuts, matrix)]
        )
        self.cells = (bins + BINS * np.arange(len(matrix))[:, None]).astype(
            np.min_scalar_type(NODES * self.cuts.size)
        )
        self.occupied = np.bincount(self.cells.ravel(), minlength=self.cuts.size) > 0
        self._sides = {}

    def split(self, split_id: int) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
        """Return each row's side of the split, the smaller side, and that side's row indices and cells."""
        if split_id not in self._sides:
            goes_right = (self.cells[split_id // BINS] > split_id).view(np.uint8)
            smaller_side = int(2 * np.count_nonzero(goes_right) < len(goes_right))
            rows = np.flatnonzero(goes_right == smaller_side)
            self._sides[split_id] = (
                goes_right,
                smaller_side,
                rows,
                self.cells.take(rows, axis=1),
            )
        return self._sides[split_id]


def boost(
    matrix: np.ndarray | BinnedMatrix, residual: np.ndarray, quantile: float | None
) -> Iterator[Tree]:
    """Yield one tree per round indefinitely, each fitted to the residual left by the previous trees.

    Each tree reuses all but the oldest split of the previous tree and searches for one new split. On held-out
    load this performs about as well as searching for all of them, and lets the histogram be updated incrementally:
    only the smaller side of the new split and the rows whose pinball gradient changed are scanned.
    """
    binned = matrix if isinstance(matrix, BinnedMatrix) else BinnedMatrix(matrix)
    cells, splits, node = binned.cells, [], np.zeros(len(residual), np.uint8)
    while len(splits) < DEPTH - 1:
        splits.append(_find_best_split(cells, residual, quantile, node))
        node = node + node + binned.split(splits[-1])[0]
    # Row weights are 1 + scale * gradient, so each sum packs a row count with a gradient term smaller than 0.25.
    scale = (
        0.25
        / len(residual)
        / ((np.abs(residual).max() or 1.0) if quantile is None else 1.0)
    )
    histogram = _histogram(cells, node, 1 + scale * _gradient(residual, quantile))
    abs_tolerance = (CLOSE / 4 / len(residual)) ** 2
    while True:
        gains = _split_gains(histogram) * binned.occupied
        best_split = int(gains.argmax())
        # Recompute on a near tie so that accumulated rounding error cannot determine the split.
        if (
            np.count_nonzero(gains >= gains[best_split] * (1 - CLOSE) - abs_tolerance)
            != 1
        ):
            best_split = _find_best_split(cells, residual, quantile, node)
        goes_right, smaller_side, rows, smaller_cells = binned.split(best_split)
        splits, leaf = [*splits[1 - DEPTH :], best_split], node + node + goes_right
        smaller_hist = _histogram(
            smaller_cells,
            node.take(rows),
            1 + scale * _gradient(residual.take(rows), quantile),
        )
        leaf_hist = np.empty((LEAVES, histogram.shape[1]))
        leaf_hist[smaller_side::2], leaf_hist[1 - smaller_side :: 2] = (
            smaller_hist,
            histogram - smaller_hist,
        )

        leaves = LEARNING_RATE * _compute_leaf_values(
            leaf, np.rint(leaf_hist[:, :BINS].sum(axis=1)), residual, quantile
        )
        prev_residual = residual
        residual = residual - leaves.take(leaf)
        node = leaf & (NODES - 1)
        yield Tree([cell // BINS for cell in splits], binned.cuts.take(splits), leaves)

        if quantile is None:
            leaf_hist -= np.rint(leaf_hist) * (scale * leaves)[:, None]
        elif len(flipped_rows := ((prev_residual > 0) != (residual > 0)).nonzero()[0]):
            weight_delta = np.where(residual.take(flipped_rows) > 0, scale, -scale)
            leaf_hist[:NODES] += _histogram(
                cells.take(flipped_rows, axis=1), node.take(flipped_rows), weight_delta
            )
        histogram = leaf_hist[:NODES] + leaf_hist[NODES:]


def run_early_stopping(
    trees: Iterator[Tree],
    matrix: np.ndarray,
    residual: np.ndarray,
    quantile: float | None,
    max_rounds: int,
) -> tuple[int, int, float]:
    """Evaluate ``trees`` on held-out rows and return the earliest best round, the rounds run and the best loss."""
    best_round, best_loss = 1, np.inf
    for round_number, tree in enumerate(trees, start=1):
        residual = residual - tree.predict(matrix)
        if (loss := validation_loss(residual, quantile)) < best_loss:
            best_round, best_loss = round_number, loss
        if round_number == min(best_round + PATIENCE, max_rounds):
            return best_round, round_number, best_loss


def _cut_points(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of ``BINS`` bins: the distinct values at low cardinality, otherwise quantiles."""
    distinct = np.unique(values)
    if len(distinct) <= BINS:
        return np.pad(distinct, (0, BINS - len(distinct)), "edge")
    return np.quantile(values, np.arange(1, BINS + 1) / BINS, method="lower")


def _gradient(residual: np.ndarray, quantile: float | None) -> np.ndarray:
    return residual if quantile is None else quantile - (residual <= 0)


def _histogram(cells: np.ndarray, node: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the row weights per node and cell."""
    size = len(cells) * BINS
    flat_idx = (cells + node * cells.dtype.type(size)).ravel()
    return np.bincount(
        flat_idx, weights[None].repeat(len(cells), axis=0).ravel(), NODES * size
    ).reshape(NODES, size)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of each candidate split, summed over all nodes."""
    side_sums = (histogram.reshape(-1, BINS) @ SIDES).reshape(LEAVES, -1)
    side_counts = np.rint(side_sums)
    side_sums -= side_counts
    np.putmask(side_sums, side_counts < LEAST_LEAF_ROWS, 0.0)
    side_counts += 1
    return np.einsum("sc,sc->c", side_sums, side_sums / side_counts)


def _find_best_split(
    cells: np.ndarray, residual: np.ndarray, quantile: float | None, node: np.ndarray
) -> int:
    """Return the split with the highest gain across all nodes, rebuilding the histogram from all rows.

    Gradients lie in [-1, 1], so after adding a large ``offset`` to each, one histogram holds both the
    row counts (the multiples of the offset) and the gradient sums (the remainder).
    """
    gradient = _gradient(
        residual / (np.abs(residual).max() or 1.0) if quantile is None else residual,
        quantile,
    )
    offset = 4.0 * len(gradient)
    left_sums = (
        _histogram(cells, node, gradient + offset)
        .reshape(-1, BINS)
        .cumsum(axis=1)
        .reshape(NODES, -1)
    )
    side_sums = np.concatenate([left_sums, left_sums[:, -1:] - left_sums])
    side_counts = np.rint(side_sums / offset)
    gain = (
        (side_sums - side_counts * offset) ** 2
        / (side_counts + 1)
        * (side_counts >= LEAST_LEAF_ROWS)
    )
    return int(gain.sum(axis=0).argmax())


def _compute_leaf_values(
    leaf: np.ndarray, rows: np.ndarray, residual: np.ndarray, quantile: float | None
) -> np.ndarray:
    """Return the mean or the given ``quantile`` of each leaf's residuals; 0 for a leaf with too few ``rows``."""
    if quantile is None:
        return np.where(
            rows >= LEAST_LEAF_ROWS,
            np.bincount(leaf, residual, LEAVES) / np.maximum(rows, 1),
            0.0,
        )
    residuals_by_leaf = residual.take(leaf.argsort(kind="stable"))
    leaf_values = np.zeros(LEAVES)
    start = 0
    for leaf_idx, count in enumerate(rows.astype(int).tolist()):
        if count >= LEAST_LEAF_ROWS:
            leaf_residuals = residuals_by_leaf[start : start + count]
            rank = ceil(quantile * count) - 1
            leaf_residuals.partition(rank)
            leaf_values[leaf_idx] = leaf_residuals[rank]
        start += count
    return leaf_values

"""The regression forest of one region, as arrays.

Tasks import this module for each group of rows that they fit, so it needs little else.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridcast.schemas import PREDICTORS

# A split is sought among so many ranges of a predictor, and each node tries a third of the predictors.
MAX_BINS = 32


def _ranges(column: np.ndarray) -> np.ndarray:
    """The thresholds to try: between all values if they are few, else between equal shares of the rows."""
    values, counts = np.unique(column, return_counts=True)
    last = np.arange(len(values) - 1)
    if len(values) > MAX_BINS:
        shares = np.arange(1, MAX_BINS) * len(column) / MAX_BINS
        last = np.unique(np.minimum(np.searchsorted(np.cumsum(counts), shares), len(values) - 2))
    return (values[last] + values[last + 1]) / 2


def _grow(bins: np.ndarray, load: np.ndarray, max_depth: int, rng: np.random.Generator):
    """One tree on a bootstrap sample: for each node the feature, the last bin that goes left, and the mean load."""
    n_nodes, n_features = 2 ** (max_depth + 1) - 1, bins.shape[1]
    feature, split, value = np.full(n_nodes, -1, np.int32), np.zeros(n_nodes, np.int64), np.zeros(n_nodes)
    weight = rng.poisson(1.0, len(load)).astype(float)
    if not weight.any():
        weight[:] = 1.0
    drawn = weight > 0
    bins, weight, total = bins[drawn], weight[drawn], (weight * load)[drawn]
    least_gain = 1e-12 * np.sum(total**2 / weight)
    node = np.zeros(len(weight), np.int64)  # counted from the first of its level
    for depth in range(max_depth + 1):
        first, width = 2**depth - 1, 2**depth
        n, s = np.bincount(node, weight, width), np.bincount(node, total, width)
        value[first : first + width] = s / np.maximum(n, 1)
        if depth == max_depth or not len(node):
            break
        tried = rng.random((width, n_features)).argsort(axis=1)[:, : -(-n_features // 3)]
        best, flat, rows, cells = np.full(width, least_gain), bins.ravel(), np.arange(len(node)) * n_features, node * MAX_BINS
        whole = (s**2 / np.maximum(n, 1))[:, None]
        for f in tried.T:
            # All places are valid; with "clip" numpy spares a copy that it makes to be able to raise.
            cell = cells + flat.take(rows + f.take(node, mode="clip"), mode="clip")
            left_n = np.bincount(cell, weight, width * MAX_BINS).reshape(width, MAX_BINS).cumsum(axis=1)
            left_s = np.bincount(cell, total, width * MAX_BINS).reshape(width, MAX_BINS).cumsum(axis=1)
            right_n, right_s = n[:, None] - left_n, s[:, None] - left_s
            gain = left_s**2 / np.maximum(left_n, 1) + right_s**2 / np.maximum(right_n, 1) - whole
            gain[(left_n == 0) | (right_n == 0)] = 0
            at = gain.argmax(axis=1)
            gain = gain[np.arange(width), at]
            better = np.flatnonzero(gain > best)
            best[better] = gain[better]
            feature[first + better], split[first + better] = f[better], at[better]
        chosen = feature[first : first + width].take(node, mode="clip")
        goes_on = chosen >= 0
        if not goes_on.all():
            node, bins, weight, total, chosen = node[goes_on], bins[goes_on], weight[goes_on], total[goes_on], chosen[goes_on]
            flat, rows = bins.ravel(), rows[: len(node)]
        right = flat.take(rows + chosen, mode="clip") > split[first : first + width].take(node, mode="clip")
        node = 2 * node + right
    return feature, split, value


def fit_forest(x: np.ndarray, load: np.ndarray, n_trees: int, max_depth: int, seed: int) -> dict[str, np.ndarray]:
    """A forest of regression trees that split where the squared error falls most."""
    ranges = [_ranges(column) for column in x.T]
    bins = np.column_stack([np.searchsorted(r, column) for r, column in zip(ranges, x.T)]).astype(np.uint8)
    thresholds = np.zeros((x.shape[1], MAX_BINS))
    for row, r in zip(thresholds, ranges):
        row[: len(r)] = r
    mean = load.mean()
    trees = [_grow(bins, load - mean, max_depth, np.random.default_rng([seed, tree])) for tree in range(n_trees)]
    feature, split, value = (np.stack(part) for part in zip(*trees))
    return {
        "feature": feature,
        "threshold": thresholds[feature, split],
        "value": np.clip(value + mean, load.min(), load.max()),
    }


def apply_forest(forest: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The mean of what the trees predict for each row."""
    predicted = []
    for feature, threshold, value in zip(forest["feature"], forest["threshold"], forest["value"]):
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while (inner := feature[node] >= 0).any():
            right = x[rows, feature[node]] > threshold[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        predicted.append(value[node])
    return np.clip(np.mean(predicted, axis=0), np.min(predicted, axis=0), np.max(predicted, axis=0))


def smaller_forest(forest: dict[str, np.ndarray], n_trees: int, max_depth: int) -> dict[str, np.ndarray]:
    """The forest that a fit with fewer trees or less depth gives on the same rows with the same seed.

    Each tree has random numbers of its own and grows level by level, so it is a part of the larger one.
    """
    n_inner, n_nodes = 2**max_depth - 1, 2 ** (max_depth + 1) - 1
    found = {name: a[:n_trees, :n_nodes].copy() for name, a in forest.items()}
    found["feature"][:, n_inner:] = -1
    return found


def predictors_of(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows[c].to_numpy().astype(float) for c in PREDICTORS])


def fit_region(rows: pa.Table, n_trees: int, max_depth: int, seed: int) -> dict[str, np.ndarray]:
    """One region's forest on its complete training rows, in the order of time."""
    rows = rows.sort_by("ts")
    return fit_forest(predictors_of(rows), rows["load"].to_numpy(), n_trees, max_depth, seed)


def judge_forests(rows: pa.Table, settings: Sequence[tuple[int, int]], seed: int) -> pa.Table:
    """Fit one region's forest of each size and depth on the history, and measure its error on the judged rows."""
    history, judged = rows.filter(pc.invert(rows["is_judged"])), rows.filter(rows["is_judged"])
    found = []
    if history.num_rows and settings:
        # One forest with the most trees and the greatest depth holds the forests of all settings.
        largest = fit_region(history, *map(max, zip(*settings)), seed)
        x, actual = predictors_of(judged), judged["load"].to_numpy()
        for trees, depth in settings:
            off = np.abs(apply_forest(smaller_forest(largest, trees, depth), x) - actual)
            mae = float(off.mean()) if len(off) else None
            found.append((history["region"][0].as_py(), trees, depth, len(off), mae))
    types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
    columns = zip(*found) if found else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["region", "n_trees", "max_depth", "n_valid", "mae"])

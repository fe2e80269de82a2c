"""Gradient-boosted tree training on label counts per distinct feature vector. Runs on executors.

A tree is a dict of equal-length node arrays with the root at index 0. ``split_feature`` is 1-based,
with 0 marking a leaf. Values strictly below ``split_value`` go to ``left_child``.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np


def fit_boosted_trees(
    vectors: np.ndarray, positives: np.ndarray, negatives: np.ndarray, settings
) -> Iterator[dict]:
    """Fit trees by Newton boosting with logistic loss (Friedman, Hastie and Tibshirani, 2000).

    ``vectors`` holds the distinct feature vectors, and ``positives`` and ``negatives`` hold their
    label counts. A binomial draw from these counts is equivalent to sampling individual examples.
    """
    rng = np.random.default_rng(settings.seed)
    values, codes = np.unique(vectors, return_inverse=True)
    features = range(vectors.shape[1])
    # Each tree uses a subset of the features, so deduplicate the vectors on each subset.
    projections = [
        (np.array(subset), *np.unique(codes[:, subset], axis=0, return_inverse=True))
        for subset in combinations(
            features, max(1, int(settings.feature_sampling * len(features)))
        )
    ]
    prior = np.log((positives.sum() + 0.5) / (negatives.sum() + 0.5))
    margin = np.full(len(vectors), prior)
    for tree_id in range(settings.trees):
        subset, unique_codes, inverse = projections[rng.integers(len(projections))]
        sampled_positives = rng.binomial(positives, settings.row_sampling)
        sampled_counts = sampled_positives + rng.binomial(
            negatives, settings.row_sampling
        )
        probability = 1 / (1 + np.exp(-margin))
        gradient = np.bincount(
            inverse, sampled_counts * probability - sampled_positives
        )
        hessian = np.bincount(inverse, sampled_counts * probability * (1 - probability))
        leaf_ids, (feature, split_code, left, weight, gain) = _grow_tree(
            unique_codes.T.copy(), gradient, hessian, settings
        )
        margin += weight[leaf_ids][inverse]
        is_leaf = left < 0
        yield {
            "tree_id": tree_id,
            "split_feature": np.where(is_leaf, 0, subset[feature] + 1),
            "split_value": np.where(
                is_leaf, 0.0, values.take(split_code + 1, mode="clip")
            ),
            "left_child": left,
            "right_child": np.where(is_leaf, -1, left + 1),
            "leaf_value": np.where(
                is_leaf, weight + (prior if tree_id == 0 else 0.0), 0.0
            ),
            "split_gain": np.where(is_leaf, 0.0, gain),
        }


def _grow_tree(codes: np.ndarray, slope: np.ndarray, hessian: np.ndarray, settings):
    """Grow one tree level by level.

    ``codes`` has shape (features, samples) and ``slope`` is the loss gradient. Returns the leaf
    index of each sample, and each node's split feature, split code (the highest code that goes
    left), left child, weight and gain.
    """
    leaf_ids = np.zeros(len(slope), dtype=np.intp)
    samples = np.arange(len(slope))
    node = leaf_ids.copy()
    levels, level_start, width = [], 0, 1
    while width:
        g, h = slope[samples], hessian[samples]
        feature = np.zeros(width, np.intp)
        split_code = np.zeros(width, np.intp)
        gain = np.zeros(width)
        if len(levels) < settings.max_depth:
            feature, split_code, gain = _find_best_splits(
                codes.take(samples, axis=1), node, width, g, h, settings
            )
        should_split = gain > 1e-6
        left = np.where(
            should_split, level_start + width + 2 * (should_split.cumsum() - 1), -1
        )
        weight = -np.bincount(node, g, width) / (
            np.bincount(node, h, width) + settings.l2_penalty
        )
        levels.append(
            (feature, split_code, left, settings.learning_rate * weight, gain)
        )

        active = np.flatnonzero(should_split[node])
        samples, node = samples[active], node[active]
        child = left[node] + (
            codes.take((feature * len(slope))[node] + samples) > split_code[node]
        )
        level_start = level_start + width
        width = 2 * np.count_nonzero(should_split)
        leaf_ids[samples], node = child, child - level_start
    return leaf_ids, [np.concatenate(arrays) for arrays in zip(*levels, strict=True)]


def _unique_with_inverse(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices for integers in ``[0, upper_bound)``."""
    if upper_bound > 32 * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.zeros(upper_bound, bool)
    index_by_value = np.empty(upper_bound, np.intp)
    is_present[values] = True
    unique_values = np.flatnonzero(is_present)
    index_by_value[unique_values] = np.arange(len(unique_values))
    return unique_values, index_by_value[values]


def _find_best_splits(codes, node, width, slope, hessian, settings):
    """Return the best split feature, split code and gain for each of a level's ``width`` nodes.

    Every value present in a node is evaluated. Histogram bins are grouped into segments, one per
    (node, feature) pair. ``slope`` is the loss gradient.
    """
    num_features = len(codes)
    num_codes = codes.max() + 1
    bins = codes + num_codes * (num_features * node + np.arange(num_features)[:, None])
    bins, bin_idx = _unique_with_inverse(bins.ravel(), num_codes * num_features * width)
    segment = bins // num_codes
    offsets = segment.searchsorted(np.arange(width * num_features + 1))

    def sum_left_and_right(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.append(
            0.0, np.bincount(bin_idx, np.tile(weights, num_features)).cumsum()
        )
        start_sums = prefix_sums[offsets]
        return (
            prefix_sums[1:] - start_sums[segment],
            start_sums[segment + 1] - prefix_sums[1:],
        )

    (g_left, g_right), (h_left, h_right) = sum_left_and_right(
        slope
    ), sum_left_and_right(hessian)
    score = g_left * g_left / (h_left + settings.l2_penalty) + g_right * g_right / (
        h_right + settings.l2_penalty
    )
    gains = (score - score[offsets[1:] - 1][segment]) * (
        np.minimum(h_left, h_right) >= settings.min_child_weight
    )
    node_starts = offsets[::num_features]
    best_gain = np.maximum.reduceat(gains, node_starts[:-1])
    best_idx = np.flatnonzero(gains == best_gain.repeat(np.diff(node_starts)))
    best_bin = bins[best_idx[best_idx.searchsorted(node_starts[:-1])]]
    return best_bin // num_codes % num_features, best_bin % num_codes, best_gain

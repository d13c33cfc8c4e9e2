"""Brute-force reference implementations that compute each statistic from its definition."""

import math
import statistics
from bisect import bisect_right
from collections import defaultdict

import numpy as np

from tests.support import read_rows, run_reference_sql
from wearlens.domain import FEATURES


def load_current_trees(data_dir):
    trees = read_rows(data_dir, "forest_trees")
    latest_model_id = max(tree["model_id"] for tree in trees)
    return [tree["nodes"] for tree in trees if tree["model_id"] == latest_model_id]


def to_feature_arrays(rows):
    return {name: np.array([row[name] for row in rows], float) for name in FEATURES}


def _node_weight(node):
    return node["weight_ok"] + node["weight_failure"]


def expected_forest_value(trees, values, known=None):
    """Return the mean prediction across trees. ``values`` and ``known`` map each feature to a scalar or an array."""

    def predict_subtree(nodes, node):
        if node["feature"] is None:
            return node["weight_failure"] / _node_weight(node)
        left = nodes[node["left_child"]]
        right = nodes[node["right_child"]]
        left_value = predict_subtree(nodes, left)
        right_value = predict_subtree(nodes, right)
        branch_value = np.where(
            values[node["feature"]] <= node["threshold"], left_value, right_value
        )
        if known is None:
            return branch_value
        weighted_mean = (
            _node_weight(left) * left_value + _node_weight(right) * right_value
        ) / (_node_weight(left) + _node_weight(right))
        return np.where(known[node["feature"]], branch_value, weighted_mean)

    return sum(predict_subtree(nodes, nodes[0]) for nodes in trees) / len(trees)


def shapley_values(trees, reading):
    """Return the base value and each feature's exact Shapley value, enumerating all 1024 coalitions."""
    n_features = len(FEATURES)
    coalitions = np.arange(2**n_features)
    known = {name: (coalitions >> bit) & 1 == 1 for bit, name in enumerate(FEATURES)}
    coalition_values = expected_forest_value(trees, reading, known)
    contributions = {}
    for bit, name in enumerate(FEATURES):
        subsets = coalitions[~known[name]]
        weights = [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in np.bitwise_count(subsets)
        ]
        contributions[name] = float(
            (coalition_values[subsets | 1 << bit] - coalition_values[subsets]) @ weights
        )
    return float(coalition_values[0]), contributions


def ks_statistic(first, second):
    first, second = sorted(first), sorted(second)
    cdf_diffs = (
        bisect_right(first, x) / len(first) - bisect_right(second, x) / len(second)
        for x in {*first, *second}
    )
    return max(map(abs, cdf_diffs))


def limiting_p_value(statistic, n, m):
    scaled = statistic * math.sqrt(n * m / (n + m))
    return (
        1.0
        if scaled < 0.2
        else 2
        * sum((-1) ** (j - 1) * math.exp(-2 * (j * scaled) ** 2) for j in range(1, 100))
    )


def exact_p_value(statistic, n, m):
    """Compute the exact KS p-value from an integer count of lattice paths whose CDF gap stays below the statistic."""
    bound = round(statistic * n * m)
    path_counts = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            path_counts[j] = (
                path_counts[j] + (path_counts[j - 1] if j else 0)
                if abs(i * m - j * n) < bound
                else 0
            )
    return 1 - path_counts[m] / math.comb(n + m, n)


def measured_values(data_dir, key_func):
    """Group non-imputed feature values by ``key_func(row)``, dropping rows whose key is None."""
    groups = defaultdict(list)
    for row in run_reference_sql("measured_values", data_dir):
        groups[key_func(row)].append(row["value"])
    groups.pop(None, None)
    return groups


def fill_values(rows):
    values = {
        name: [row[name] for row in rows if row[name] is not None] or [0]
        for name in FEATURES
    }
    medians = {
        name: statistics.median(feature_values)
        for name, feature_values in values.items()
    }
    return medians | {"type_code": min(statistics.multimode(values["type_code"]))}


def classification_metrics(rows, label_col="machine_failure", score_col="failure_prob"):
    """Return recall, precision and ROC AUC."""
    positives, negatives = (
        np.sort([row[score_col] for row in rows if row[label_col] == label])
        for label in (1, 0)
    )
    tp = (positives > 0.5).sum()
    fp = (negatives > 0.5).sum()
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return (
        tp / len(positives),
        tp / max(tp + fp, 1),
        doubled_ranks.mean() / 2 / len(negatives),
    )

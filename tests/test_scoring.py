"""Test forest scores against a reference tree traversal, and check the scoring cost. All data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from wearlens.models import scoring
from wearlens.models.forest import Forest

NUM_LEAVES = 256


def make_full_tree(rng, samples):
    """Build a tree with one leaf per integer ``rpm`` below ``NUM_LEAVES``, each with ``samples(rpm)`` training rows."""
    nodes, ranges = [], [(0, NUM_LEAVES)]
    for low, high in ranges:
        node = dict.fromkeys(("feature", "threshold", "left_child", "right_child"))
        if high - low > 1:
            middle = (low + high) // 2
            node.update(
                feature="rpm",
                threshold=middle - 0.5,
                left_child=len(ranges),
                right_child=len(ranges) + 1,
            )
            ranges += [(low, middle), (middle, high)]
        nodes.append(
            node
            | {
                "samples": samples(low),
                "weight_ok": 1.0,
                "weight_failure": rng.random(),
            }
        )
    return nodes


def make_trees_and_forest(samples, num_trees=70):
    rng = np.random.default_rng(1)
    trees = [make_full_tree(rng, samples) for _ in range(num_trees)]
    table = pa.table(
        {"tree_id": range(num_trees), "model_id": [1] * num_trees, "nodes": trees}
    )
    return trees, Forest.from_arrow(table, ["rpm"])


@pytest.mark.parametrize(
    "samples", [lambda rpm: 1, lambda rpm: rpm * 37 % 101, lambda rpm: rpm % 2 or None]
)
def test_scores_are_independent_of_leaf_sample_counts(samples):
    trees, forest = make_trees_and_forest(samples)
    rpm = np.arange(-1, NUM_LEAVES + 1, 0.25)
    expected = brute_force.expected_forest_value(trees, {"rpm": rpm})
    assert scoring.score_matrix(forest, rpm[None]) == pytest.approx(expected, rel=1e-14)


def test_leaf_search_stops_early_for_readings_in_frequent_leaves(monkeypatch):
    trees, forest = make_trees_and_forest(lambda rpm: 1 if rpm % 8 else 1000)
    rpm = np.arange(0.0, NUM_LEAVES, 8)
    search_sizes = []
    original_reached_leaves = scoring._reached_leaves

    def spy_reached_leaves(*args):
        for rows, leaves in original_reached_leaves(*args):
            search_sizes.append(leaves.size)
            yield rows, leaves

    monkeypatch.setattr(scoring, "_reached_leaves", spy_reached_leaves)
    expected = brute_force.expected_forest_value(trees, {"rpm": rpm})
    assert scoring.score_matrix(forest, rpm[None]) == pytest.approx(expected, rel=1e-14)
    assert sum(search_sizes) == len(rpm) * scoring._WORDS_PER_BLOCK

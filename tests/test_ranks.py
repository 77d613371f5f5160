"""Tests for scoring synthetic rows with rank-encoded features."""

import numpy as np
import pytest

from rinkside.models import boosted
from rinkside.models.boosted import BoostedModel
from rinkside.models.trees import NODE, add_trees


def stump(feature, threshold, leaf_value):
    leaves = [
        (0, np.nan, index, value, 0, 0, 0)
        for index, value in ((1, -leaf_value), (2, leaf_value))
    ]
    return np.array([(feature, threshold, 1, 0, 0, 0, 0), *leaves], NODE)


@pytest.mark.parametrize(("thresholds", "width"), [(1, 1), (30, 1), (300, 2)])
def test_large_batches_are_rank_encoded_in_compact_dtype_without_changing_scores(
    monkeypatch, thresholds, width
):
    rng = np.random.default_rng(4)
    cut_points = [*rng.normal(size=thresholds), 0.0, np.inf, -np.inf]
    ensemble = [
        stump(feature, cut, rng.random() / 20)
        for feature in (0, 2)
        for cut in cut_points
    ]
    ensemble.append(np.array([(0, np.nan, 0, 0.01, 0, 0, 0)], NODE))
    matrix = rng.choice(
        [*cut_points, *np.nextafter(cut_points, -np.inf), -0.0, np.nan], (2_000, 3)
    )
    logits = add_trees(np.full(len(matrix), 0.1), ensemble, matrix)
    item_sizes = set()

    def add_trees_spy(logits, trees, features):
        item_sizes.add(features.itemsize)
        return add_trees(logits, trees, features)

    monkeypatch.setattr(boosted, "add_trees", add_trees_spy)
    stages = [0, 2, len(ensemble)]
    actual = BoostedModel(0.1, tuple(ensemble)).probabilities(matrix, stages)
    assert np.array_equal(actual, 0.5 + 0.5 * np.tanh(logits[stages].T / 2))
    assert item_sizes == {width}

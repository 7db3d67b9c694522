"""Trees grown on binned rows: limits, cut-back trees and boosting on counted patterns."""

import numpy as np
import pytest

from tidemark.models.grower import Cuts, cut_back, grow


@pytest.fixture
def rows():
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 8, (500, 4)).astype(np.uint8)
    label = ((bins[:, 0] > 3) ^ (bins[:, 1] > 5) | (rng.random(500) < 0.1)).astype(float)
    return bins, label, rng.integers(0, 3, 500).astype(float)


def values(tree, at):
    return tree.total[at] / tree.weight[at]


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
@pytest.mark.parametrize("limit", [{"max_depth": 3}, {"min_split": 40}])
def test_cutting_back_equals_growing_with_the_limit(rows, criterion, limit):
    full, at = grow(*rows, criterion=criterion)
    small, small_at = grow(*rows, criterion=criterion, **limit)
    assert np.allclose(values(full, cut_back(full, **limit)[at]), values(small, small_at))


@pytest.mark.parametrize("limit", [{"max_depth": 4}, {"min_leaf": 9}, {"min_split": 30}])
def test_joint_patterns_give_the_same_tree(rows, limit):
    bins, label, weight = rows
    plain, at = grow(*rows, **limit)
    joint, joint_at = grow(*rows, cuts=Cuts.of(bins), **limit)
    seen = weight > 0
    assert np.allclose(values(plain, at[seen]), values(joint, joint_at[seen]))


def test_first_split_is_the_best_of_all(rows):
    bins, label, weight = rows
    tree, _ = grow(*rows, max_depth=1)

    def impurity(mask):
        w = weight[mask].sum()
        p = (weight * label)[mask].sum() / w if w else 0
        return 2 * w * p * (1 - p)

    best = min(impurity(bins[:, f] <= c) + impurity(bins[:, f] > c) for f in range(4) for c in range(7))
    assert np.isclose(impurity(bins[:, tree.feature[0]] <= tree.cut[0]) + impurity(bins[:, tree.feature[0]] > tree.cut[0]), best)


def test_leaf_limits_hold(rows):
    tree, at = grow(*rows, min_leaf=25)
    assert tree.weight.min() >= 25
    for leaves in (2, 3, 5, 7):
        assert len(set(cut_back(tree, max_leaves=leaves)[at])) == leaves

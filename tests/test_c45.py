"""C4.5 trees: rules worked out by hand, the published error estimates, and both ways to grow a tree."""

from __future__ import annotations

import numpy as np
import pytest

from timberline.operators import c45

SCHEMA = "label string, trained boolean, x double, y double"


def _nodes(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def _shape(nodes: list[tuple], at: int = 0) -> tuple:
    """A tree without its node numbers."""
    own = next(n for n in nodes if n[0] == at)
    return own[3:], [_shape(nodes, n[0]) for n in sorted((n for n in nodes if n[1] == at), key=lambda n: n[2])]


def test_one_clean_split(spark):
    # y tells nothing; x parts the labels after 4, with test points on both sides.
    rows = [("a" if x <= 4 else "b", True, float(x), float(x % 2)) for x in range(1, 9)]
    rows += [("a", False, 4.0, 0.0), ("b", False, 4.0, 0.0), ("b", False, 4.5, 0.0), ("c", False, 9.0, 0.0)]
    nodes = _nodes(c45.c45_tree(spark.createDataFrame(rows, SCHEMA), ["x", "y"]))
    assert nodes[0] == (0, None, None, "x", 4.0, "a", 8, 4, 4, 3)
    assert sorted(n[1:] for n in nodes[1:]) == [(0, False, None, None, "a", 4, 0, 2, 1), (0, True, None, None, "b", 4, 0, 2, 1)]


def test_threshold_gain_is_lowered_by_the_choice(spark):
    # Thresholds 2 to 6 leave two points on each side, so log2(5) / 8 is taken off a gain of one bit.
    counts = np.array([[1, 0]] * 4 + [[0, 1]] * 4)
    threshold, gain, ratio = c45.best_threshold(np.arange(1.0, 9.0), counts)
    assert threshold == 4.0 and gain == ratio == pytest.approx(1 - np.log2(5) / 8)
    assert c45.best_threshold(np.arange(3.0), np.array([[1, 0], [0, 1], [1, 0]])) is None


def test_attribute_needs_average_gain():
    # The best ratio belongs to a gain below average.
    assert c45.choose([("x", 1.0, 0.5, 0.6), ("y", 2.0, 0.1, 0.9)]) == ("x", 1.0)
    assert c45.choose([("x", 1.0, 0.5, 0.6), ("y", 2.0, 0.4, 0.3), ("z", 3.0, -0.2, 5.0)]) == ("x", 1.0)
    assert c45.choose([("x", 1.0, -0.1, 0.6)]) is None


def test_error_estimates():
    # Upper limits at a confidence of 0.25: 0.206 of 6, 0.143 of 9 and 0.750 of 1 without errors, 0.157 of 16 with one.
    for points, errors, share in [(6, 0, 0.206), (9, 0, 0.143), (1, 0, 0.750), (16, 1, 0.157)]:
        assert (errors + c45.added_errors(points, errors)) / points == pytest.approx(share, abs=0.003)


def test_a_split_that_saves_no_errors_is_pruned():
    leaves = [c45.Node(np.array([9, 0]), np.zeros(2), parent=0), c45.Node(np.array([3, 2]), np.zeros(2), parent=0)]
    root = c45.Node(np.array([12, 2]), np.zeros(2), "x", 1.0, [1, 2])
    c45.prune([root, *leaves])
    assert root.children == [] and root.attribute is None


@pytest.fixture(scope="module")
def points(spark):
    draw = np.random.default_rng(6)
    x, y = draw.integers(0, 60, 2500), draw.normal(size=2500).round(2)
    labels = np.where(draw.random(2500) < 0.15, draw.choice(list("abc"), 2500), np.where(x > 30, np.where(y > 0, "a", "b"), "c"))
    trained = draw.random(2500) < 0.8
    rows = [(str(a), bool(b), float(c), float(d)) for a, b, c, d in zip(labels, trained, x, y, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_nodes_split_by_spark_give_the_same_tree(points):
    whole = _nodes(c45.c45_tree(points, ["x", "y"]))
    parted = _nodes(c45.c45_tree(points, ["x", "y"], large=300))
    assert _shape(whole) == _shape(parted) and len(whole) == 5
    leaves = [n for n in parted if n[3] is None]
    assert sum(n[6] for n in leaves) == parted[0][6] and sum(n[8] for n in leaves) == parted[0][8]
    assert sum(n[9] for n in leaves) < 0.2 * parted[0][8]


def test_no_training_points(spark):
    assert c45.c45_tree(spark.createDataFrame([("a", False, 1.0, 1.0)], SCHEMA), ["x", "y"]).collect() == []

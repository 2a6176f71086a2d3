"""C4.5 decision trees over numeric attributes.

A node is split where the gain ratio is best, from counts of each label at each
value of an attribute. Nodes with many points are split by Spark: counting goes on
where the points are, for all such nodes of a level at once, and only one candidate
for each attribute comes back. Once a node has few enough points, a single task
grows its whole subtree. Both ways use the same rule and give the same tree.
Afterwards, subtrees that promise no fewer errors than a leaf become leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Points that each side of a split needs.
LEAST_POINTS = 2
#: Nodes with more training points are split by Spark jobs.
LARGE = 100_000
#: Deviate of the normal distribution that C4.5 uses for a confidence of 0.25.
DEVIATE = 0.6925
CONFIDENCE = 0.25

NODE = (
    "node long, parent long, above boolean, attribute string, threshold double, label string, "
    "points long, errors long, test_points long, test_errors long"
)


def entropy(counts: np.ndarray) -> np.ndarray:
    """Bits to tell the labels of a point apart, for counts along the last axis."""
    share = counts / np.maximum(counts.sum(-1, keepdims=True), 1)
    return -(share * np.log2(share, where=share > 0, out=np.zeros_like(share))).sum(-1)


def best_threshold(values: np.ndarray, counts: np.ndarray) -> tuple[float, float, float] | None:
    """Threshold of highest gain, its gain and its gain ratio; ``values`` ascend, ``counts`` has a column per label.

    The gain is lowered by the cost of naming one of the possible thresholds.
    """
    below = np.cumsum(counts, 0)[:-1]
    above = counts.sum(0) - below
    size = np.stack([below.sum(1), above.sum(1)], 1)
    possible = np.flatnonzero(size.min(1) >= LEAST_POINTS)
    if not len(possible):
        return None
    below, above, size = below[possible], above[possible], size[possible]
    points = size[0].sum()
    gain = entropy(counts.sum(0)) - (size[:, 0] * entropy(below) + size[:, 1] * entropy(above)) / points
    best = int(np.argmax(np.round(gain, 12)))
    lowered = float(gain[best] - np.log2(len(possible)) / points)
    return float(values[possible[best]]), lowered, lowered / float(entropy(size[best]))


def choose(found: Sequence[tuple[str, float, float, float]]) -> tuple[str, float] | None:
    """Attribute and threshold of the best gain ratio among gains that are positive and not below average."""
    useful = [x for x in found if x[2] > 1e-9]
    if not useful:
        return None
    average = sum(x[2] for x in useful) / len(useful)
    attribute, threshold, _, _ = max((x for x in useful if x[2] >= average - 1e-9), key=lambda x: round(x[3], 12))
    return attribute, threshold


def added_errors(points: float, errors: float) -> float:
    """Errors to expect beyond those seen: the upper limit of C4.5's confidence interval."""
    if errors < 1:
        none = points * (1 - CONFIDENCE ** (1 / points))
        return none + errors * (added_errors(points, 1) - none) if errors else none
    if errors + 0.5 >= points:
        return 0.67 * (points - errors)
    seen, square = errors + 0.5, DEVIATE**2
    spread = np.sqrt(square * (seen * (1 - seen / points) + square / 4))
    return float(points * (seen + square / 2 + spread) / (points + square) - errors)


@dataclass
class Node:
    """A node with the numbers of its training and test points of each label."""

    train: np.ndarray
    test: np.ndarray
    attribute: str | None = None
    threshold: float | None = None
    children: list[int] = field(default_factory=list)
    parent: int | None = None
    above: bool | None = None
    #: Errors expected of the pruned subtree, where it was grown elsewhere.
    expected: float | None = None

    @property
    def as_leaf(self) -> float:
        errors = self.train.sum() - self.train.max()
        return errors + added_errors(self.train.sum(), errors)


def prune(nodes: list[Node]) -> float:
    """Make leaves of subtrees that promise no fewer errors; children come after their parents. The root's expected errors."""
    for node in reversed(nodes):
        if node.children:
            below = sum(nodes[i].expected for i in node.children)
            if node.as_leaf <= below + 1e-9:
                node.children, node.attribute, node.threshold, node.expected = [], None, None, node.as_leaf
            else:
                node.expected = below
        elif node.expected is None:
            node.expected = node.as_leaf
    return nodes[0].expected


def reachable(nodes: list[Node]) -> list[int]:
    """Nodes that are left after pruning."""
    left, wanted = [], [0]
    while wanted:
        left.append(wanted.pop())
        wanted += nodes[left[-1]].children
    return sorted(left)


def grow(values: np.ndarray, labels: np.ndarray, trained: np.ndarray, attributes: Sequence[str], kinds: int) -> list[Node]:
    """The unpruned tree of the points at hand; those not ``trained`` on are only counted."""
    count = lambda rows: np.bincount(labels[rows], minlength=kinds)
    nodes: list[Node] = []
    waiting = [(np.arange(len(labels)), None, None)]
    while waiting:
        rows, parent, above = waiting.pop()
        own = rows[trained[rows]]
        node = Node(count(own), count(rows[~trained[rows]]), parent=parent, above=above)
        if parent is not None:
            nodes[parent].children.append(len(nodes))
        nodes.append(node)
        if len(own) < 2 * LEAST_POINTS or node.train.max() == len(own):
            continue
        found = []
        for j, name in enumerate(attributes):
            distinct, at = np.unique(values[own, j], return_inverse=True)
            counts = np.bincount(at * kinds + labels[own], minlength=len(distinct) * kinds).reshape(-1, kinds)
            best = best_threshold(distinct, counts)
            found += [(name, *best)] if best else []
        split = choose(found)
        if split:
            node.attribute, node.threshold = split
            side = values[rows, list(attributes).index(node.attribute)] > node.threshold
            waiting += [(rows[side], len(nodes) - 1, True), (rows[~side], len(nodes) - 1, False)]
    return nodes


def _rows(nodes: list[Node], number: dict[int, int], labels: Sequence[str]) -> list[tuple]:
    """Rows of the result for the nodes that have a number."""
    out = []
    for i in sorted(number):
        node = nodes[i]
        best = int(node.train.argmax())
        total, test = int(node.train.sum()), int(node.test.sum())
        out.append(
            (number[i], number.get(node.parent), node.above, node.attribute, node.threshold, labels[best])
            + (total, total - int(node.train[best]), test, test - int(node.test[best]))
        )
    return out


def _split_large(points: DataFrame, attributes: Sequence[str], labels: Sequence[str], large: int) -> tuple[DataFrame, list[Node]]:
    """Split nodes by Spark until none has more than ``large`` training points; points get the ``node`` they are in."""
    kinds = len(labels)
    points = points.withColumn("node", F.lit(0).cast("long"))
    nodes: list[Node] = []
    level: list[tuple[int | None, bool | None]] = [(None, None)]
    while level:
        first = len(nodes)
        counts = np.zeros((len(level), 2, kinds), np.int64)
        sizes = points.where(F.col("node") >= first).groupBy("node", "trained", "kind").count()
        for r in sizes.collect():
            counts[r["node"] - first, int(not r["trained"]), r["kind"]] = r["count"]
        for i, (parent, above) in enumerate(level):
            nodes.append(Node(counts[i, 0], counts[i, 1], parent=parent, above=above))
            if parent is not None:
                nodes[parent].children.append(first + i)
        open_nodes = [i for i in range(first, len(nodes)) if nodes[i].train.sum() > max(large, nodes[i].train.max())]
        level = []
        if not open_nodes:
            break

        def best(frame: pd.DataFrame) -> pd.DataFrame:
            values, at = np.unique(frame["value"], return_inverse=True)
            table = np.zeros((len(values), kinds), np.int64)
            np.add.at(table, (at, frame["kind"].to_numpy()), frame["count"].to_numpy())
            found = best_threshold(values, table)
            keys = (int(frame["node"].iloc[0]), int(frame["attribute"].iloc[0]))
            return pd.DataFrame([keys + found] if found else [], columns=["node", "attribute", "threshold", "gain", "ratio"])

        each = F.posexplode(F.array(*(F.col(name) for name in attributes))).alias("attribute", "value")
        # As many rows for an attribute as it has different values, however many points there are.
        histogram = points.where(F.col("trained") & F.col("node").isin(open_nodes)).select("node", "kind", each)
        histogram = histogram.groupBy("node", "attribute", "value", "kind").count()
        candidates = histogram.groupBy("node", "attribute").applyInPandas(
            best, "node long, attribute int, threshold double, gain double, ratio double"
        )
        found: dict[int, list] = {}
        for r in sorted(candidates.collect()):
            found.setdefault(r["node"], []).append((attributes[r["attribute"]], r["threshold"], r["gain"], r["ratio"]))
        moved = F.col("node")
        for i in open_nodes:
            split = choose(found.get(i, []))
            if split:
                nodes[i].attribute, nodes[i].threshold = split
                at = len(nodes) + len(level)
                moved = F.when(F.col("node") == i, F.when(F.col(split[0]) > split[1], at).otherwise(at + 1).cast("long")).otherwise(moved)
                level += [(i, True), (i, False)]
        points = points.withColumn("node", moved).checkpoint()
    return points, nodes


def c45_tree(points: DataFrame, attributes: Sequence[str], large: int = LARGE) -> DataFrame:
    """Grow and prune a tree; one row for each remaining node.

    ``points`` has ``label``, ``trained`` and the attributes, without nulls. Nodes
    count the training points of another label than their own as ``errors``, and
    the other points likewise as ``test_errors``. The root has number 0.
    """
    spark = points.sparkSession
    labels = sorted(r["label"] for r in points.where("trained").select("label").distinct().collect())
    if not labels:
        return spark.createDataFrame([], NODE)
    # Labels that only test points have can't be right; they share a number of their own.
    kind = F.coalesce(F.array_position(F.array(*map(F.lit, labels)), F.col("label")), F.lit(0)).cast("int")
    kind = F.when(kind > 0, kind - 1).otherwise(len(labels))
    names = [*labels, ""]
    coded = points.select(kind.alias("kind"), "trained", *(F.col(name).cast("double").alias(name) for name in attributes)).checkpoint()
    placed, top = _split_large(coded, attributes, names, large)

    def subtree(frame: pd.DataFrame) -> pd.DataFrame:
        nodes = grow(frame[list(attributes)].to_numpy(), frame["kind"].to_numpy(), frame["trained"].to_numpy(bool), attributes, len(names))
        expected, root = prune(nodes), int(frame["node"].iloc[0])
        number = {i: (root + 1 << 32) + i if i else root for i in reachable(nodes)}
        out = pd.DataFrame(_rows(nodes, number, names), columns=[x.split()[0] for x in NODE.split(", ")])
        return out.assign(top=root, expected=expected)

    small = [i for i, node in enumerate(top) if not node.children and node.train.sum() <= large]
    grown = placed.where(F.col("node").isin(small)).groupBy("node").applyInPandas(subtree, f"{NODE}, top long, expected double").checkpoint()
    for r in grown.where(F.col("node") == F.col("top")).select("top", "expected").collect():
        top[r["top"]].expected = r["expected"]
    prune(top)
    left = reachable(top)
    inner = [i for i in left if i not in small]
    # A subtree's root learned nothing of its parent in its own task.
    edges = spark.createDataFrame([(i, top[i].parent, top[i].above) for i in left if i in small], "top long, upper long, side boolean")
    root = F.col("node") == F.col("top")
    below = grown.join(F.broadcast(edges), "top").withColumns(
        {"parent": F.when(root, F.col("upper")).otherwise(F.col("parent")), "above": F.when(root, F.col("side")).otherwise(F.col("above"))}
    )
    columns = [x.split()[0] for x in NODE.split(", ")]
    return spark.createDataFrame(_rows(top, {i: i for i in left}, names), NODE).where(F.col("node").isin(inner)).union(below.select(columns))

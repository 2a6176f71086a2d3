"""Hard negatives against scoring everything, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from timberline.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score double, rank string, dims int"


def _vectors() -> list[tuple]:
    """Three made-up groups with ties, copies, another length, and rows that can't take part."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(3, 20))
    rows = []
    for i in range(400):
        label = int(draw.integers(3))
        vector = centres[label] * draw.choice([0.4, 1.0]) + draw.normal(size=20) * 0.6
        rows.append((i, np.round(vector, 1).astype(np.float32).tolist(), (label + (i % 7 == 0)) % 3))
    rows[21] = (21, rows[20][1], rows[20][2])
    rows += [(i, [0.5, float(i % 3)], i % 2) for i in range(400, 420)]
    return [*rows, (420, None, 1), (421, rows[0][1], None), (422, [None] + rows[0][1][1:], 1), (430, [float("nan")] * 20, 1), (440, [float("inf")] * 20, 1)]


def _expected(rows: list[tuple], every: int) -> list[tuple]:
    usable = [(i, np.floor(256 * np.array(v, float)).astype(np.int64), x) for i, v, x in rows if v and x is not None and None not in v and np.isfinite(v).all()]
    out = []
    for anchor, vector, label in usable:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ v), i, x) for i, v, x in usable if i != anchor and len(v) == len(vector))
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, x in scored if x != label and 50 * -best <= 100 * -s <= 95 * -best][:3]
            out += [(anchor, positive, k + 1, i, -best, -s) for k, (s, i) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("row_block", [64, 4096])
def test_hard_negatives(spark, monkeypatch, row_block):
    monkeypatch.setattr(H, "ROW_BLOCK", row_block)
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 16)
    rows = _vectors()
    table = spark.createDataFrame([(*r, 0.5, "x", 1) for r in rows] + [(None, rows[0][1], 1, None, None, None)], SCHEMA)
    got = sorted(map(tuple, H.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0).collect()))
    assert got == _expected(rows, 10) and len(got) > 100


def test_repeated_rows_count_each(spark):
    rows = [(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2), (2, [0.9], 2), (3, [0.6], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, H.hard_negatives(table, F.col("vec_id") == 0, scale=10).collect()))
    assert got == [(0, 1, 1, 2, 100, 90), (0, 1, 2, 2, 100, 90), (0, 1, 3, 3, 100, 60)]


def test_no_rows_and_no_positives(spark):
    schema = "vec_id long, embedding array<double>, label int"
    assert H.hard_negatives(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    alone = spark.createDataFrame([(0, [1.0], 1), (1, [0.9], 2)], schema)
    assert H.hard_negatives(alone, F.lit(True)).collect() == []


def test_anchors_are_not_copied_to_every_executor(spark):
    table = spark.createDataFrame(_vectors(), "vec_id long, embedding array<float>, label int")
    plan = H.hard_negatives(table, F.col("vec_id") % 50 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [dims" in plan and "BroadcastHashJoin [dims" not in plan

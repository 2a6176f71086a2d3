"""Mines hard negatives: rows of another label that score just below an anchor's own positives.

An anchor's positives are its best rows of the same label. For each, the search is
for the best rows of other labels whose score lies in a window below the positive's.

Vectors are stored by column, and each anchor reads the dimensions in the order in
which its own components matter, largest first. The parts not yet read can add no
less and no more than the smallest and largest value of each dimension allow. A row
whose score can no longer reach the best ones, or can't fall into any window, drops
out of the candidates, so that later dimensions are read for fewer and fewer rows.

Components are multiplied by ``scale`` and rounded down, so scores are whole
numbers. Rows with a null id, label or vector, or with a null or non-finite
component, take no part; vectors meet only those of their own length. A row isn't
compared with rows of its own id. Repeated rows count each: as anchors they are
searched for each, as positives and negatives they take a rank each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timberline.llm import blocks

ROW_BLOCK = 4096
ANCHOR_BLOCK = 512
#: Dimensions read between two looks at the candidates.
STRIDE = 16


def _by_column(vectors: DataFrame, rows_each: int, scale: int) -> DataFrame:
    """Vectors of one length in numbered blocks: ``dims``, ``block``, ``ids``, ``labels`` and the ``columns`` of whole numbers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
            for dims in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == dims))
                for a in range(0, part.num_rows, rows_each):
                    piece = part.slice(a, rows_each)
                    flat = np.floor(scale * piece["embedding"].flatten().to_numpy())
                    yield pa.RecordBatch.from_pydict(
                        {
                            "dims": pa.array([int(dims)], pa.int32()),
                            "block": pa.array([number], pa.int64()),
                            "ids": blocks.packed(piece["vec_id"].to_numpy()),
                            "labels": blocks.packed(piece["label"].to_numpy()),
                            "columns": blocks.packed(flat.reshape(piece.num_rows, dims).T),
                        }
                    )
                    number += 1

    return vectors.mapInArrow(rows, "dims int, block long, ids binary, labels binary, columns binary")


class VerticalScan:
    """A block of vectors by column, read for one anchor at a time."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.low, self.high = columns.min(1, initial=0), columns.max(1, initial=0)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, hopeful) -> tuple[np.ndarray, np.ndarray]:
        """The rows that stay candidates to the end, with their exact scores.

        ``hopeful(least, most)`` gets the bounds of the candidates' scores and tells which may still matter.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        # What all dimensions from a place in the order on can add, at least and at most.
        rest = np.append(np.cumsum(np.sort(ends, 0)[:, ::-1], 1)[:, ::-1], np.zeros((2, 1), ends.dtype), 1)
        columns, inside = self.columns, rows
        read = np.zeros(columns.shape[1], anchor.dtype)
        for at in range(0, len(order), STRIDE):
            some = order[at : at + STRIDE]
            read = read + anchor[some] @ columns[some]
            left = rest[:, min(at + STRIDE, len(order))]
            keep = hopeful(read[inside] + left[0], read[inside] + left[1])
            if not keep.all():
                rows, inside = rows[keep], inside[keep]
            if not len(rows):
                break
            if 2 * len(rows) < len(read):
                # Few candidates are left, so only their columns are read on.
                columns, read, inside = columns[:, inside], read[inside], np.arange(len(rows))
        return rows, read[inside]


def _best(k: int):
    """Candidates that may be among the ``k`` best."""

    def hopeful(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= np.partition(least, -k)[-k] if len(least) > k else np.ones(len(least), bool)

    return hopeful


def _windows(low: np.ndarray, high: np.ndarray, k: int):
    """Candidates that may be among the ``k`` best of a window of scores."""

    def hopeful(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(least), bool)
        for a, b in zip(low, high, strict=True):
            sure = least[(most <= b) & (least >= a)]
            a = max(a, np.partition(sure, -k)[-k]) if len(sure) >= k else a
            keep |= (most >= a) & (least <= b)
        return keep

    return hopeful


def _exact(anchors: np.ndarray, rows: np.ndarray) -> type:
    """Floats while whole numbers stay exact in them, else integers."""
    most = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * len(rows)
    return np.float64 if most < 2**53 else np.int64


def _scans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each anchor of each pair of blocks: the cells, its place, id, label and vector, and the block's ids, labels and scan."""
    for batch in batches:
        for i in range(batch.num_rows):
            cells = {name: batch[name][i] for name in batch.schema.names}
            ids, labels, own_ids, own_labels = (
                blocks.unpacked(cells[x], np.int64) for x in ("ids", "labels", "anchor_ids", "anchor_labels")
            )
            rows = blocks.unpacked(cells["columns"], np.float64).reshape(-1, len(ids))
            anchors = blocks.unpacked(cells["anchors"], np.float64).reshape(-1, len(own_ids))
            kind = _exact(anchors, rows)
            scan, anchors = VerticalScan(rows.astype(kind)), np.ascontiguousarray(anchors.T.astype(kind))
            for j, anchor in enumerate(anchors):
                yield cells, j, own_ids[j], own_labels[j], anchor, ids, labels, scan


def _rank(*per: str) -> Column:
    return F.row_number().over(Window.partitionBy(*per).orderBy(F.desc("score"), "vec_id"))


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` scoring ``least`` to ``most`` percent of it.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``; ties go to smaller ids.
    """
    blocks.small_batches(vectors.sparkSession)
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        anchors.alias("asks"),
    ).where(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    columns = ["vec_id", "label", "embedding"]
    rows = blocks.stored(_by_column(usable.select(columns), ROW_BLOCK, scale), "vectors")
    asked = _by_column(usable.where("asks").select(columns), ANCHOR_BLOCK, scale).select(
        "dims",
        F.col("block").alias("anchor_block"),
        F.col("ids").alias("anchor_ids"),
        F.col("labels").alias("anchor_labels"),
        F.col("columns").alias("anchors"),
    )
    asked = blocks.stored(asked, "anchors")

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, j, own, label, anchor, ids, labels, scan in _scans(batches):
            found, score = scan.scores(anchor, np.flatnonzero((labels == label) & (ids != own)), _best(positives))
            first = np.lexsort((ids[found], -score))[:positives]
            yield pa.RecordBatch.from_pydict(
                {
                    "anchor_block": pa.array([cells["anchor_block"].as_py()] * len(first), pa.int64()),
                    "place_in_block": pa.array([j] * len(first), pa.int32()),
                    "vec_id": ids[found[first]],
                    "score": score[first].astype(np.int64),
                }
            )

    same = blocks.facing(rows, asked).mapInArrow(nearest, "anchor_block long, place_in_block int, vec_id long, score long")
    same = same.withColumn("nth", _rank("anchor_block", "place_in_block")).where(F.col("nth") <= positives)
    # The windows of an anchor travel with its block.
    chosen = same.groupBy("anchor_block").agg(F.collect_list(F.struct("place_in_block", "nth", "vec_id", "score")).alias("positives"))
    chosen = blocks.stored(asked.join(chosen, "anchor_block"), "positives")

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, j, own, label, anchor, ids, labels, scan in _scans(batches):
            if j == 0:
                given = pa.array(cells["positives"].values)
                place, nth, positive, target = (given.field(x).to_numpy() for x in range(4))
                # Whole scores of which the percentage holds exactly.
                low, high = -(-least * target // 100), most * target // 100
            mine = np.flatnonzero((place == j) & (low <= high))
            if not len(mine):
                continue
            others = np.flatnonzero((labels != label) & (ids != own))
            found, score = scan.scores(anchor, others, _windows(low[mine], high[mine], negatives))
            order = np.lexsort((ids[found], -score))
            found, score = found[order], score[order].astype(np.int64)
            for i in mine:
                first = np.flatnonzero((score >= low[i]) & (score <= high[i]))[:negatives]
                if len(first):
                    same = lambda value, kind: pa.array([value] * len(first), kind)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "anchor_block": same(cells["anchor_block"].as_py(), pa.int64()),
                            "place_in_block": same(j, pa.int32()),
                            "nth": same(int(nth[i]), pa.int32()),
                            "anchor_id": same(int(own), pa.int64()),
                            "positive_id": same(int(positive[i]), pa.int64()),
                            "positive_score": same(int(target[i]), pa.int64()),
                            "vec_id": ids[found[first]],
                            "score": score[first],
                        }
                    )

    found = blocks.facing(rows, chosen).mapInArrow(
        within,
        "anchor_block long, place_in_block int, nth int, anchor_id long, positive_id long, positive_score long, vec_id long, score long",
    )
    return (
        found.withColumn("rank", _rank("anchor_block", "place_in_block", "nth"))
        .where(F.col("rank") <= negatives)
        .select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )

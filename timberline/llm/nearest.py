"""Exact top-k search by distributed histogram selection.

Every query is scored against every row, in blocks, by matrix products. Nothing
is sorted to find a query's k-th best score: blocks count scores in a few hundred
bins, the counts are added up across the cluster, and the bin that holds the k-th
score is divided again until few rows lie above its lower end. A last pass keeps
the scores above that value, and of the rows tied with it the smallest ids. The
first bins begin at a score that enough rows are known to reach, so that few scores
are counted at all.

Components are multiplied by ``scale`` and rounded down, so scores are whole
numbers. Vectors that are null, or hold a null or non-finite component, take no
part; vectors meet only those of their own length. A row isn't compared with rows
of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberline.llm import blocks

QUERY_BLOCK = 1024
ROW_BLOCK = 8192
BINS = 256
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _packed(vectors: DataFrame, rows_each: int, scale: int) -> DataFrame:
    """Vectors of one length in blocks of at most ``rows_each``: ``dims``, ``ids`` and their whole-number ``matrix``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
            for dims in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == dims))
                for a in range(0, part.num_rows, rows_each):
                    piece = part.slice(a, rows_each)
                    flat = np.floor(scale * piece["embedding"].flatten().to_numpy().astype(np.float64))
                    ids = piece["vec_id"].to_numpy()
                    yield pa.RecordBatch.from_pydict(
                        {"dims": pa.array([int(dims)], pa.int32()), "ids": blocks.packed(ids), "matrix": blocks.packed(flat)}
                    )

    return vectors.mapInArrow(rows, "dims int, ids binary, matrix binary")


def _exact(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest kind of number in which whole-number inner products stay exact."""
    most = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each pair of blocks: the query block's cells, its ids, the rows' ascending ids, and the scores.

    A query's own rows score :func:`_none`.
    """
    for batch in batches:
        for i in range(batch.num_rows):
            dims = batch["dims"][i].as_py()
            ids, query_ids = (blocks.unpacked(batch[x][i], np.int64) for x in ("ids", "query_ids"))
            rows, queries = (blocks.unpacked(batch[x][i], np.float64).reshape(-1, dims) for x in ("matrix", "queries"))
            order, kind = np.argsort(ids, kind="stable"), _exact(queries, rows)
            ids = ids[order]
            scores = queries.astype(kind) @ rows[order].astype(kind).T
            first, last = np.searchsorted(ids, query_ids, "left"), np.searchsorted(ids, query_ids, "right")
            for query in np.flatnonzero(last > first):
                scores[query, first[query] : last[query]] = _none(scores)
            yield batch.slice(i, 1), query_ids, ids, scores


def _none(scores: np.ndarray) -> float:
    """Less than any score."""
    return _LEAST if scores.dtype == np.int64 else -np.inf


def _whole(scores: np.ndarray, none: int) -> np.ndarray:
    """Scores as integers, with ``none`` where there is none."""
    there = scores > _none(scores)
    return np.where(there, np.where(there, scores, 0).astype(np.int64), none)


def _reaching(scores: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score where a score is at least its query's ``least``, by query and row."""
    query, row = np.nonzero(scores >= np.maximum(least, _LEAST + 1).astype(scores.dtype)[:, None])
    return query, row, scores[query, row].astype(np.int64)


def top_k(vectors: DataFrame, queries: F.Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best rows; ties go to smaller ids."""
    blocks.small_batches(vectors.sparkSession)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks")).where(
        F.col("vec_id").isNotNull()
        & F.col("embedding").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    rows = blocks.stored(_packed(usable.select("vec_id", "embedding"), ROW_BLOCK, scale), "vectors")
    asked = _packed(usable.where("asks").select("vec_id", "embedding"), QUERY_BLOCK, scale)
    asked = blocks.stored(
        asked.select("dims", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), F.expr("uuid()").alias("block")), "queries"
    )
    # Every query block meets every block of rows of its length.
    pairs = lambda limits: blocks.facing(rows, asked.join(limits, "block") if limits else asked)

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, _, _, scores in _scored(batches):
            # The best of each of k groups of rows: k rows reach the smallest of these.
            each = scores.shape[1] // k
            sure = np.full(len(scores), _LEAST)
            if each:
                sure = _whole(scores[:, : k * each].reshape(len(scores), k, each).max(2).min(1), _LEAST)
            low = sure
            if (sure == _LEAST).any():
                low = np.where(sure == _LEAST, _whole(scores, _MOST).min(1), sure)
            found = {"low": low, "high": _whole(scores.max(1), _LEAST), "sure": sure}
            yield pa.RecordBatch.from_pydict({"block": cells["block"]} | {name: blocks.packed(x) for name, x in found.items()})

    def widest(table: pa.Table) -> pa.Table:
        low = np.min([blocks.unpacked(x, np.int64) for x in table["low"]], axis=0)
        high = np.max([blocks.unpacked(x, np.int64) for x in table["high"]], axis=0)
        sure = np.max([blocks.unpacked(x, np.int64) for x in table["sure"]], axis=0)
        # A query without any other row has nothing to search.
        low = np.minimum(np.maximum(low, sure), high)
        return pa.table({"block": table["block"][:1], "low": blocks.packed(low), "width": blocks.packed(high - low + 1), "above": blocks.packed(0 * low), "open": pa.array([bool((high > low).any())])})

    state = "block string, low binary, width binary, above binary, open boolean"
    limits = blocks.stored(
        pairs(None).mapInArrow(bounds, "block string, low binary, high binary, sure binary").groupBy("block").applyInArrow(widest, state), "limits"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, query_ids, _, scores in _scored(batches):
            low, width = (blocks.unpacked(cells[x][0], np.int64) for x in ("low", "width"))
            query, _, score = _reaching(scores, low)
            inside = score < (low + width)[query]
            query, score = query[inside], score[inside]
            at = query * BINS + (score - low[query]) // -(-width // BINS)[query]
            counts = np.bincount(at, minlength=len(query_ids) * BINS)
            yield pa.RecordBatch.from_pydict(
                {"block": cells["block"], "counts": blocks.packed(counts)} | {x: cells[x] for x in ("low", "width", "above")}
            )

    def refine(table: pa.Table) -> pa.Table:
        counts = np.sum([blocks.unpacked(x, np.int64) for x in table["counts"]], axis=0).reshape(-1, BINS)
        low, width, above = (blocks.unpacked(table[x][0], np.int64) for x in ("low", "width", "above"))
        step = -(-width // BINS)
        from_top = np.cumsum(counts[:, ::-1], 1) + above[:, None]
        nth = np.where(from_top[:, -1] >= k, (from_top >= k).argmax(1), BINS - 1)
        rows_at = np.arange(len(low))
        passed = np.where(nth > 0, from_top[rows_at, nth - 1], above)
        # A last pass may keep a few rows more than it has to.
        many = (step > 1) & (from_top[rows_at, nth] > 4 * k)
        return pa.table(
            {"block": table["block"][:1], "low": blocks.packed(low + (BINS - 1 - nth) * step), "width": blocks.packed(step), "above": blocks.packed(passed), "open": pa.array([bool(many.any())])}
        )

    while limits.where("open").head(1):
        counted = pairs(limits).mapInArrow(count, "block string, counts binary, low binary, width binary, above binary")
        limits = blocks.stored(counted.groupBy("block").applyInArrow(refine, state), "limits")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, query_ids, ids, scores in _scored(batches):
            least = blocks.unpacked(cells["low"][0], np.int64)
            query, row, score = _reaching(scores, least)
            tied = score == least[query]
            ties = np.cumsum(tied)
            before = np.append(0, ties)[np.searchsorted(query, query, "left")]
            keep = ~tied | (ties - before <= k)
            yield pa.RecordBatch.from_pydict({"query_id": query_ids[query[keep]], "vec_id": ids[row[keep]], "score": score[keep]})

    found = pairs(limits).mapInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 rows with the largest inner product for every twentieth vector."""
    return top_k(blocks.read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)

"""Quality classifier: a generalised additive model with pairwise interactions.

Each text becomes a few numbers (shares of kinds of characters, repetition,
word lengths). Cyclic boosting fits one shallow tree at a time to one feature's
bins and adds it to that feature's lookup table; then the same is done for the
pairs of features that explain most of what is left. A score is a sum of table
entries through the logistic function, so it can be read feature by feature.

Texts are scored whole. Null and empty texts have the features of an empty text.
Rows without ``doc_id`` can't be named in a result and are left out; repeated
rows are scored each. Without any usable label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm import blocks, text

#: Labelled rows that a fit uses at most, chosen by a hash of their id.
FIT_ROWS = 20_000

FEATURES = [
    "length", "words", "upper", "digits", "marks", "symbols", "bars", "lines", "other_letters",
    "word_length", "distinct_words", "repeated_next", "distinct_runs", "sentence_ends",
]


def _kinds() -> np.ndarray:
    kinds = np.zeros((256, 8))
    for column, members in enumerate(
        [range(65, 91), range(48, 58), b"!?", b"#$%&*@^~_=+<>{}[]\\", b"|", b"\n", range(128, 256), b"."]
    ):
        kinds[list(members), column] = 1
    return kinds


def features(texts: pa.ChunkedArray) -> np.ndarray:
    """A row of :data:`FEATURES` for each text."""
    data, offsets = text.utf8(texts)
    words, starts = text.word_hashes(data, offsets)
    runs, run_starts = text.shingle_hashes(words, starts, 3)
    size, count = np.diff(offsets), np.diff(starts)
    found = np.zeros((len(size), 256))
    for i in range(len(size)):
        found[i] = np.bincount(data[offsets[i] : offsets[i + 1]], minlength=256)
    kinds = found @ _kinds() / np.maximum(size, 1)[:, None]
    same = np.append(0, np.cumsum(np.append(words[1:] == words[:-1], False)))
    own = lambda hashes, at: np.diff(text.distinct(hashes, at)[1]) / np.maximum(np.diff(at), 1)
    return np.column_stack(
        [
            np.log1p(size), np.log1p(count), kinds[:, :7], size / np.maximum(count, 1), own(words, starts),
            (same[np.maximum(starts[1:] - 1, starts[:-1])] - same[starts[:-1]]) / np.maximum(count, 1),
            own(runs, run_starts), kinds[:, 7],
        ]
    )


@dataclass
class AdditiveModel:
    """Lookup tables over binned features, single and in pairs."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]
    intercept: float

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """The bin of each value."""
        return np.column_stack([np.searchsorted(e, rows[:, j], "right") for j, e in enumerate(self.edges)])

    def logits(self, binned: np.ndarray) -> np.ndarray:
        """Sum of the table entries of each row."""
        out = np.full(len(binned), self.intercept)
        for j, table in enumerate(self.tables):
            out += table[binned[:, j]]
        for a, b, table in self.pairs:
            out += table[binned[:, a], binned[:, b]]
        return out

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-self.logits(self.bins(rows))))


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int, penalty: float = 2.0) -> tuple[np.ndarray, float]:
    """Step for each bin from a tree with ``leaves`` leaves over ordered bins, and its gain."""
    value = lambda a, b: slope[a:b].sum() ** 2 / (weight[a:b].sum() + penalty)
    cuts, gain = [0, len(slope)], 0.0
    while len(cuts) <= leaves:
        best = (1e-9, 0)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            left_s, left_w = np.cumsum(slope[a:b])[:-1], np.cumsum(weight[a:b])[:-1]
            if len(left_s):
                right_s, right_w = slope[a:b].sum() - left_s, weight[a:b].sum() - left_w
                gains = left_s**2 / (left_w + penalty) + right_s**2 / (right_w + penalty) - value(a, b)
                best = max(best, (float(gains.max()), a + 1 + int(gains.argmax())))
        if not best[1]:
            break
        cuts, gain = sorted([*cuts, best[1]]), gain + best[0]
    step = np.zeros(len(slope))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        step[a:b] = slope[a:b].sum() / (weight[a:b].sum() + penalty)
    return step, gain


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Two leaves along the first feature, each cut again along the second."""
    first, _ = _tree(slope.sum(1), weight.sum(1), 2)
    at = int(np.flatnonzero(np.diff(first))[0]) + 1 if np.ptp(first) else len(first)
    step, gain = np.zeros(slope.shape), 0.0
    for side in (slice(0, at), slice(at, None)):
        if slope[side].size:
            part, more = _tree(slope[side].sum(0), weight[side].sum(0), 2)
            step[side], gain = part, gain + more
    return step, gain


def fit(
    rows: np.ndarray, labels: np.ndarray, cycles: int = 60, pair_cycles: int = 20, most_pairs: int = 8, rate: float = 0.2
) -> AdditiveModel:
    """Boost the tables of single features, then those of the pairs with the largest gain."""
    if not len(labels):
        return AdditiveModel([np.zeros(0)] * len(FEATURES), [np.zeros(1)] * len(FEATURES), [], 0.0)
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, 33)[1:-1])) for x in rows.T]
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], [], float(np.log(share / (1 - share))))
    binned = model.bins(rows)
    logits = model.logits(binned)

    def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logits))
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(cycles):
        for j, table in enumerate(model.tables):
            step, _ = _tree(*slopes(binned[:, j], len(table)), 4)
            table += rate * step
            logits += rate * step[binned[:, j]]
    found = []
    for a, b in combinations(range(len(edges)), 2):
        shape = (len(edges[a]) + 1, len(edges[b]) + 1)
        at = binned[:, a] * shape[1] + binned[:, b]
        found.append((_pair_tree(*(x.reshape(shape) for x in slopes(at, shape[0] * shape[1])))[1], a, b, shape))
    chosen = [(a, b, np.zeros(shape)) for _, a, b, shape in sorted(found, reverse=True)[:most_pairs]]
    for _ in range(pair_cycles):
        for a, b, table in chosen:
            at = binned[:, a] * table.shape[1] + binned[:, b]
            step, _ = _pair_tree(*(x.reshape(table.shape) for x in slopes(at, table.size)))
            table += rate * step
            logits += rate * step[binned[:, a], binned[:, b]]
    model.pairs = chosen
    return model


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Rows whose labels a fit never sees: a fifth, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, most_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on at most ``most_rows`` labelled documents that aren't held out."""
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out())
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(most_rows)
    )
    width = len(FEATURES)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.cut(batches):
            found = np.column_stack([features(table["text"]), table["quality"].to_numpy()])
            yield pa.RecordBatch.from_pydict({"row": pa.array(list(found), pa.list_(pa.float64()))})

    joined = blocks.documents(docs).join(F.broadcast(sample), "doc_id")
    found = np.array([x[0] for x in joined.mapInArrow(rows, "row array<double>").collect()]).reshape(-1, width + 1)
    found = found[np.lexsort(found.T)]
    return fit(found[:, :width], found[:, width])


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.cut(batches):
            made = model.score(features(table["text"]))
            yield from pa.table({"doc_id": table["doc_id"], "score": pa.array(made)}).to_batches()

    return blocks.documents(docs).mapInArrow(rows, "doc_id long, score double")


def good(docs: DataFrame, model: AdditiveModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.cut(batches):
            yield from table.filter(pa.array(model.score(features(table["text"])) >= least)).to_batches()

    blocks.small_batches(docs.sparkSession)
    return docs.mapInArrow(rows, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; 1 is predicted from a score of 0.3."""
    docs = blocks.read(spark, tables_dir, "documents")
    model = fit_on_labels(docs, blocks.read(spark, tables_dir, "labels"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )

"""Benchmark items inside training documents, by size-partitioned MinHash containment search.

A test item is short and a document may be long, so their sets of shingles are
hardly similar even where the document holds the whole item. Items are therefore
parted into classes by size, and for each class documents are cut into
overlapping windows that fit it: every stretch as long as an item of the class
lies in one window, of which the item is a large part. An item is a candidate
where one of its :data:`COORDINATES` minima is also the window's; that misses an
item at the threshold once in more than 10,000 times, and a whole one practically
never. Candidates are verified exactly: ``share`` of the item's distinct
five-word shingles must occur in the document.

Items are searched in blocks of bounded size, one pass over the documents for
each. Null and empty items and texts match nothing. An item or text with fewer
words than a shingle has its whole sequence as its only one, so it only matches a
text that is the same. Rows without an id are left out; repeated rows give
repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm import blocks, text

COORDINATES = 32
#: Items searched in one pass, and bytes of their texts at most.
ITEMS = 20_000
ITEM_BYTES = 16 << 20
#: Cells in a window; the largest items of a class are one cell shorter.
CELLS = 5

_FACTORS = text.mix(np.arange(COORDINATES, dtype=np.uint64), 31).astype(np.uint32) | np.uint32(1)
_MASKS = text.mix(np.arange(COORDINATES, dtype=np.uint64), 32).astype(np.uint32)


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    return text.shingle_hashes(*text.word_hashes(*text.utf8(texts)), words)


class ItemIndex:
    """Minima of a block of items by size class, and the items' shingles."""

    def __init__(self, ids: list[int], texts: list[str], words: int, share: float):
        self.ids, self.words, self.share = np.array(ids, np.int64), words, share
        hashes, offsets = text.distinct(*_shingles(pa.array(texts, pa.string()), words))
        self.items = [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        sizes = np.diff(offsets)
        # Classes end at 4, 6, 9, 14 ... shingles: half as many again each time.
        self.classes = []
        low, high = 0, CELLS - 1
        while low < sizes.max(initial=0):
            members = np.flatnonzero((sizes > low) & (sizes <= high))
            if len(members):
                minima = np.array([_minima(self.items[i], np.zeros(1, np.int64))[:, 0] for i in members])
                order = np.argsort(minima, axis=0)
                flags = np.zeros((COORDINATES, 1 << 16), bool)
                for k in range(COORDINATES):
                    flags[k, minima[:, k] & np.uint32(0xFFFF)] = True
                self.classes.append((-(-high // (CELLS - 1)), members, np.take_along_axis(minima, order, 0), order, flags))
            low, high = high, high + max(high // 2, 1)

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """Rows (text, item, shared shingles, the item's shingles)."""
        hashes, offsets = _shingles(texts, self.words)
        candidates = set()
        if len(hashes):
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            found = {cell: self._cells(len(hashes), offsets, cell) for cell, *_ in self.classes}
            for k in range(COORDINATES):
                values = (short ^ _MASKS[k]) * _FACTORS[k]
                for cell, members, minima, order, flags in self.classes:
                    starts, place, document = found[cell]
                    low = np.append(np.minimum.reduceat(values, starts), np.full(CELLS, 2**32 - 1, np.uint32))
                    window = reduce(np.minimum, (low[place + j] for j in range(CELLS)))
                    for w in np.flatnonzero(flags[k, window & np.uint32(0xFFFF)]).tolist():
                        a, b = np.searchsorted(minima[:, k], window[w]), np.searchsorted(minima[:, k], window[w], "right")
                        candidates.update((int(document[w]), int(members[i])) for i in order[a:b, k])
        rows, last, own = [], -1, hashes[:0]
        for document, item in sorted(candidates):
            if document != last:
                own, last = np.unique(hashes[offsets[document] : offsets[document + 1]]), document
            wanted = self.items[item]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            shared = int((own[at] == wanted).sum())
            if shared >= self.share * len(wanted):
                rows.append((document, item, shared, len(wanted)))
        return rows

    @staticmethod
    def _cells(size: int, offsets: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where cells begin (documents begin one), each window's first cell, and its document.

        A document's last windows reach into the next one, which adds candidates but loses none.
        """
        count = -(-np.diff(offsets) // cell)
        document = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
        return offsets[:-1][document] + nth * cell, np.arange(len(document)), document


def _minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.array([np.minimum.reduceat((short ^ m) * f, starts) for f, m in zip(_FACTORS, _MASKS, strict=True)])


def _item_blocks(items: DataFrame) -> Iterator[list]:
    """Items in lists of bounded number and size."""
    rows, size, held = items.toLocalIterator(), 0, []
    while part := list(islice(rows, 256)):
        held += part
        size += sum(len(x.text) for x in part)
        if len(held) >= ITEMS or size >= ITEM_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def contaminated(docs: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``shared`` and ``item_shingles`` for every item that a document holds."""
    schema = "doc_id long, item_id long, shared long, item_shingles long"
    prepared = blocks.documents(docs)
    named = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for part in _item_blocks(named):
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex([x[0] for x in part], [x[1] for x in part], words, share))

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for table in blocks.cut(batches):
                hits = np.array(index.find(table["text"]), np.int64).reshape(-1, 4)
                columns = (table["doc_id"].to_numpy()[hits[:, 0]], index.ids[hits[:, 1]], hits[:, 2], hits[:, 3])
                names = ("doc_id", "item_id", "shared", "item_shingles")
                yield pa.RecordBatch.from_pydict({n: pa.array(np.ascontiguousarray(c)) for n, c in zip(names, columns, strict=True)})

        found = found.union(prepared.mapInArrow(rows, schema))
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of its shingles found there."""
    found = contaminated(blocks.read(spark, tables_dir, "documents"), blocks.read(spark, tables_dir, "benchmark"))
    return found.withColumn("containment", F.col("shared") / F.col("item_shingles"))

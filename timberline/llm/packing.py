"""Cost-balanced packing of tokenised documents into training sequences.

The work that a document causes in a sequence is a linear part (its tokens) and
a quadratic one (attention within the document). Long documents are cut into
full sequences first. The rest are dealt by descending cost, each to the
sequence with the lowest cost so far that still has room; where no sequence has
room for the whole document it is cut. A block of documents has exactly as many
full sequences as its tokens fill; what is left over, less than one sequence,
goes to sequences whose lengths are powers of two, so nothing is padded.

Blocks are packed by themselves in one pass without a shuffle. Null and empty
texts are a single end token. Rows without ``doc_id`` are left out; repeated rows
are packed each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm import blocks
from timberline.llm.tokens import block_tokenizer

LENGTH = 1024
END = 0
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def arrange(sizes: np.ndarray, length: int = LENGTH, linear: float = 1.0, quadratic: float = 1 / LENGTH) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that place every token once."""
    full = sizes // length
    which = np.repeat(np.arange(len(sizes)), full)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(full) - full, full)
    fixed = np.column_stack([which, nth * length, np.full_like(which, length), np.arange(len(which)), 0 * which])
    rest = sizes - full * length
    count = int(rest.sum()) // length
    room, cost = np.full(count, length), np.zeros(count)
    placed, left = [], []
    for i in np.argsort(-rest, kind="stable").tolist():
        start, size = int(full[i]) * length, int(rest[i])
        while size:
            fits = room >= size
            if not fits.any():
                fits = room > 0
            if not fits.any():
                left.append((i, start, size))
                break
            at = int(np.where(fits, cost, np.inf).argmin())
            part = min(size, int(room[at]))
            placed.append((i, start, part, len(which) + at, length - int(room[at])))
            room[at] -= part
            cost[at] += linear * part + quadratic * part * part
            start, size = start + part, size - part
    sequence, tail = len(which) + count, sum(x[2] for x in left)
    widths = [1 << b for b in range(tail.bit_length() - 1, -1, -1) if tail >> b & 1]
    used = 0
    for i, start, size in left:
        while size:
            part = min(size, widths[0] - used)
            placed.append((i, start, part, sequence, used))
            start, size, used = start + part, size - part, used + part
            if used == widths[0]:
                widths, used, sequence = widths[1:], 0, sequence + 1
    return np.concatenate([fixed, np.array(placed, np.int64).reshape(-1, 5)])


def pack(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """Pieces of documents with their token ids (little-endian uint32) and places in sequences."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = block_tokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 32
        for table in blocks.cut(batches):
            ids, ends = tokenizer.encode(table["text"].to_pylist())
            sizes = np.diff(ends) + 1
            ids, ends = np.insert(ids, ends[1:], END), np.append(0, np.cumsum(sizes))
            pieces = arrange(sizes, length)
            pieces = pieces[np.lexsort(pieces.T[1::-1])]
            cuts = np.append(0, np.cumsum(pieces[:, 2]))
            column = lambda values: pa.array(np.ascontiguousarray(values), pa.int64())
            yield from pa.table(
                {
                    "doc_id": table["doc_id"].take(column(pieces[:, 0])),
                    "start": column(pieces[:, 1]),
                    "length": column(pieces[:, 2]),
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(pieces), [None, pa.py_buffer(cuts * 4), pa.py_buffer(ids.astype("<u4"))]
                    ).cast(pa.binary()),
                    "doc_tokens": column(sizes[pieces[:, 0]]),
                    "sequence_id": column(pieces[:, 3] + sequence),
                    "offset": column(pieces[:, 4]),
                }
            ).to_batches()
            sequence += int(pieces[:, 3].max()) + 1

    return blocks.documents(docs).mapInArrow(rows, PIECES)


def default_tokenizer() -> str:
    """Path of the byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = pack(blocks.read(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

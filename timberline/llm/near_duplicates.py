"""Near duplicates by an inverted join over MinHash signature coordinates.

Every text has a set of word shingles and a signature of :data:`COORDINATES`
minima. Texts with equal sets are one class, represented by its smallest id. A
representative is posted under pairs of coordinate and value. Two texts whose
sets overlap by the threshold agree in at least ``least_matches`` coordinates
(all but a few in a million do), so

* a text of which fewer values occur elsewhere has no partner and is skipped;
* of the others only the rarest values are posted, as many as it takes to share
  one posting with every partner. Values of a passage that many texts hold are
  common, and so are hardly ever posted.

Members of a posting list are first compared with the list's smallest id. Links
confirmed on the full sets join texts into components. Lists whose members are
still in different components form families, and a family's texts are compared
with each other, in pieces of bounded size, over an index of their shingles. Only
links that join two components leave a piece. So large groups of near copies
aren't expanded into all their pairs, and no link that matters is left out.

Null or empty texts have no shingles and are linked with nothing. Rows without
``doc_id`` are left out; repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm import blocks, text
from timberline.llm.components import components

COORDINATES = 64
#: Texts that are compared with each other in one piece.
PIECE = 2048


def least_matches(percent: int) -> int:
    """Coordinates that agree for all but a few in a million pairs at the threshold: five deviations below the mean."""
    share = percent / 100
    return max(1, int(COORDINATES * share - 5 * (COORDINATES * share * (1 - share)) ** 0.5))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, number of distinct shingles, a 128-bit digest of their set, and the signature."""
    factors = text.mix(np.arange(COORDINATES, dtype=np.uint64), 11).astype(np.uint32) | np.uint32(1)
    masks = text.mix(np.arange(COORDINATES, dtype=np.uint64), 12).astype(np.uint32)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.cut(batches):
            sets, offsets = text.distinct(*shingles(table["text"], words))
            count = np.diff(offsets)
            full, starts = count > 0, offsets[:-1][count > 0]
            found = np.zeros((len(count), COORDINATES), np.uint32)
            digest = np.zeros((len(count), 2), np.uint64)
            if len(starts):
                short = (sets >> np.uint64(32)).astype(np.uint32)
                for i in range(COORDINATES):
                    found[full, i] = np.minimum.reduceat((short ^ masks[i]) * factors[i], starts)
                digest[full, 0] = np.add.reduceat(text.mix(sets, 13), starts)
                digest[full, 1] = np.add.reduceat(text.mix(sets, 14), starts)
            yield from pa.table(
                {
                    "doc_id": table["doc_id"],
                    "n_shingles": pa.array(count, pa.int64()),
                    "digest": fixed_rows(digest),
                    "signature": fixed_rows(found),
                }
            ).to_batches()

    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    return blocks.documents(docs).mapInArrow(rows, schema)


def shingles(texts: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of each text."""
    return text.shingle_hashes(*text.word_hashes(*text.utf8(texts)), words)


def fixed_rows(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary cell."""
    data = np.ascontiguousarray(values)
    width = data.dtype.itemsize * data.shape[1]
    ends = pa.py_buffer((np.arange(len(data) + 1) * width).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(data), [None, ends, pa.py_buffer(data)])


def matrix(cells: pa.ChunkedArray) -> np.ndarray:
    """Signatures as the rows of a matrix."""
    return np.frombuffer(b"".join(cells.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _keys(found: np.ndarray) -> np.ndarray:
    return text.mix(found.astype(np.uint64) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)), 15)


def postings(classes: DataFrame, matches: int) -> DataFrame:
    """``key`` and ``doc_id``: each class under its rarest coordinate values that occur elsewhere."""

    def encode(table: pa.Table) -> dict[str, object]:
        found = _keys(matrix(table["signature"]))
        keys, places, counts = np.unique(found, return_inverse=True, return_counts=True)
        return {
            "doc_ids": table["doc_id"].to_numpy(),
            "places": places.astype(np.uint32).ravel(),
            "keys": keys,
            "values": counts.astype(np.uint32),
            "distinct": len(keys),
        }

    def add(group: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.bincount(group, values, len(first)).astype(np.uint64)[group]

    def finish(cells: dict, counts: np.ndarray) -> pa.Table:
        doc_ids, keys = blocks.unpacked(cells["doc_ids"], np.int64), blocks.unpacked(cells["keys"], np.uint64)
        places = blocks.unpacked(cells["places"], np.uint32).reshape(-1, COORDINATES)
        often = counts[places]
        keep = (often > 1).sum(1) >= matches
        places, often, doc_ids = places[keep], often[keep], doc_ids[keep]
        rarest = np.lexsort((keys[places], often))[:, : COORDINATES - matches + 1]
        shared = np.take_along_axis(often, rarest, 1) > 1
        posted = keys[np.take_along_axis(places, rarest, 1)][shared]
        return pa.table({"key": posted.view(np.int64), "doc_id": np.repeat(doc_ids, shared.sum(1))})

    fields = "doc_ids binary, places binary, keys binary, values binary, distinct long"
    encoded = blocks.stored(blocks.per_block(classes, encode, fields, column="signature"), "signature-blocks")
    answers = blocks.ask(encoded, add, np.uint32, blocks.buckets_for(blocks.total(encoded, "distinct")))
    found = blocks.with_answers(
        encoded.select("block", "doc_ids", "places", "keys"), answers, finish, np.uint64, "key long, doc_id long"
    )
    return blocks.stored(found, "postings")


def confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int, matches: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose signatures agree often enough and whose full sets reach the threshold."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                same = (matrix(batch["left"]) == matrix(batch["right"])).sum(1) >= matches
                yield batch.select(["a", "b"]).filter(pa.array(same))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.cut(batches, size=blocks.STEP_BYTES // 2):
            left, left_at = text.distinct(*shingles(table["text"], words))
            right, right_at = text.distinct(*shingles(table["other"], words))
            keep = np.zeros(len(table), bool)
            for i in range(len(table)):
                a, b = left[left_at[i] : left_at[i + 1]], right[right_at[i] : right_at[i + 1]]
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * common >= percent * (len(both) - common)
            yield from table.select(["a", "b"]).filter(pa.array(keep)).to_batches()

    signed = lambda side, name: classes.select(F.col("doc_id").alias(side), F.col("signature").alias(name))
    worded = lambda side, name: texts.select(F.col("doc_id").alias(side), F.col("text").alias(name))
    close = pairs.join(signed("a", "left"), "a").join(signed("b", "right"), "b").mapInArrow(agree, "a long, b long")
    joined = close.join(worded("a", "text"), "a").join(worded("b", "other"), "b")
    return joined.select("a", "b", "text", "other").mapInArrow(check, "a long, b long")


def apart(posted: DataFrame, labels: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between different components, of texts that posting lists bring together."""
    member = posted.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = member.groupBy("key").agg(F.min("doc_id").alias("first"), F.min("component").alias("low"), F.max("component").alias("high"))
    together = blocks.stored(
        member.join(mixed.where("low < high"), "key").select("doc_id", "component", "first").distinct(), "together"
    )
    families = components(together.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    parts = families.groupBy("family").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("parts"))
    pieces = (
        together.select("doc_id", "component").distinct()
        .join(families, "doc_id")
        .join(parts, "family")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("piece", F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other")))
        .join(texts, "doc_id")
        .select("piece", "doc_id", "component", "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "piece"):
            ids = table["doc_id"].to_numpy()
            found = _links(*text.distinct(*shingles(table["text"], words)), table["component"].to_numpy(), percent)
            left, right = ids[[a for a, _ in found]], ids[[b for _, b in found]]
            yield pa.RecordBatch.from_pydict({"a": np.maximum(left, right), "b": np.minimum(left, right)})

    return pieces.repartition("piece").sortWithinPartitions("piece").mapInArrow(compare, "a long, b long")


def _links(sets: np.ndarray, offsets: np.ndarray, component: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of sets that reach the threshold and join two components, counted over an index of the shingles."""
    component, sizes = component.copy(), np.diff(offsets)
    keys, codes, often = np.unique(sets, return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(codes, kind="stable")]
    begin, found = np.cumsum(often) - often, []
    for i in range(len(sizes)):
        if (component == component[i]).all():
            break
        own = codes[offsets[i] : offsets[i + 1]]
        own = own[often[own] > 1]
        count = often[own]
        at = np.repeat(begin[own] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
        common = np.bincount(owners[at], minlength=len(sizes))
        for j in np.flatnonzero(100 * common >= percent * np.maximum(sizes + sizes[i] - common, 1)).tolist():
            if component[j] != component[i]:
                component[component == component[j]] = component[i]
                found.append((i, j))
    return found


def runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same value, from rows in that order."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[column].to_numpy()
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if held and held[-1][column][0].as_py() != values[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a document is linked with.

    Documents are linked if their sets of ``words``-word shingles have
    ``100 * intersection >= percent * union``. A component is what links reach.
    """
    matches = least_matches(percent)
    signed = blocks.stored(signatures(docs, words), "signatures")
    classes = (
        signed.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    )
    classes = blocks.stored(classes.select("digest", "first.*"), "classes")
    posted = postings(classes.select("doc_id", "signature"), matches)
    able = posted.select("doc_id").distinct()
    texts = blocks.stored(
        blocks.documents(docs).join(able, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text"), "posted-texts"
    )
    lists = posted.groupBy("key").agg(F.min("doc_id").alias("b"))
    stars = posted.join(lists, "key").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()
    links = blocks.stored(confirmed(stars, classes, texts, words, percent, matches), "links")
    labels = components(links)
    more = blocks.stored(apart(posted, labels, texts, words, percent), "links")
    if more.head(1):
        labels = components(links.union(more))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(classes.select("digest", F.col("doc_id").alias("node")), "digest", "left")
        .join(labels, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under four-word shingles; the smallest id of each is kept."""
    found = near_duplicates(blocks.read(spark, tables_dir, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

"""Blocks of documents, and questions that blocks ask about keys of the whole corpus.

A block is a run of documents of one partition, bounded by its bytes, whose
results are stored as one row. To learn something about a key from all blocks
(how often a word occurs, which document has a passage first), each block sends
each of its distinct keys once, with what it knows of it. Keys are dealt to
buckets by their value; a bucket combines what it got and answers every block in
the order in which it asked. However often a key occurs, a bucket gets it at
most once from each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timberline.session import work_dir

BLOCK_BYTES = 4 << 20
#: Texts that one step in a task works on, and what Spark hands a task's Python side at once.
STEP_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
#: Short texts take more memory for each row than for their bytes, so rows are bounded too.
STEP_ROWS = 1 << 14
BUCKET_KEYS = 1 << 20
#: Steps that shuffle a whole corpus can do so for one of these parts after another, so that the others take no disk.
PARTS = 4

#: Has Spark remove the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Lets a task write to several folders at once, instead of sorting its rows by folder.
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def stored(df: DataFrame, job: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new shared folder and read it again, which cuts its lineage."""
    return stored_at(df, work_dir(df.sparkSession, job), compression)


def stored_at(df: DataFrame, path: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to ``path`` and read it again. What was shuffled for it is not needed any more and goes."""
    with _set(df.sparkSession, {_CLEANUP: "true"}):
        df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of one write."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that the running job wrote to a :func:`work_dir` of its own and has replaced."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@dataclass
class Parts:
    """A stored table of the running job in :data:`PARTS` parts, by its blocks or buckets."""

    spark: SparkSession
    path: str
    schema: T.StructType

    def table(self) -> DataFrame:
        """All parts."""
        return self._read().drop("part")

    def each(self) -> Iterator[DataFrame]:
        """One part after another."""
        for part in range(PARTS):
            yield self._read().where(F.col("part") == part).drop("part")

    def used_up(self) -> Iterator[DataFrame]:
        """One part after another; a part is deleted when the next one is asked for."""
        for part, rows in enumerate(self.each()):
            yield rows
            discard(self.spark, f"{self.path}/part={part}")

    def _read(self) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema, T.StructField("part", T.IntegerType())])).parquet(self.path)


def stored_in_parts(spark: SparkSession, tables: Iterable[DataFrame], by: str, job: str) -> Parts:
    """Write tables one after another to one new shared folder, in parts by their column ``by``."""
    path = work_dir(spark, job)
    for df in tables:
        schema, part = df.schema, F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int")
        with _set(spark, {_CLEANUP: "true", _WRITERS: str(PARTS)}):
            rows = df.withColumn("part", part).write.mode("append").partitionBy("part")
            rows.option("compression", "zstd").parquet(path)
    return Parts(spark, path, schema)


def small_batches(spark: SparkSession) -> None:
    """Bound the bytes of a batch, as rows of text may be large: sets ``spark.sql.execution.arrow.maxBytesPerBatch``."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def documents(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id`` as long and ``text`` (null: empty), without rows that have no id."""
    small_batches(docs.sparkSession)
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *columns
    )


def cut(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = STEP_BYTES) -> Iterator[pa.Table]:
    """Consecutive rows in tables of at most ``size`` bytes of ``column`` and :data:`STEP_ROWS`; a larger row is alone."""
    held, held_bytes, held_rows = [], 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            upto = min(int(np.searchsorted(ends, before + size - held_bytes, "right")), row + STEP_ROWS - held_rows)
            if upto <= row:
                if held:
                    yield pa.Table.from_batches(held)
                    held, held_bytes, held_rows = [], 0, 0
                    continue
                upto = row + 1
            held.append(batch.slice(row, upto - row))
            held_bytes += int(ends[upto - 1] - before)
            held_rows += upto - row
            row = upto
            if held_bytes >= size or held_rows >= STEP_ROWS:
                yield pa.Table.from_batches(held)
                held, held_bytes, held_rows = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def per_block(
    docs: DataFrame,
    encode: Callable[[pa.Table], dict[str, object]],
    fields: str,
    size: int = BLOCK_BYTES,
    column: str = "text",
) -> DataFrame:
    """One row for each block: its number and what ``encode`` makes of its documents."""
    names = [field.split()[0] for field in fields.split(",")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for table in cut(batches, column, size):
            made = encode(table)
            yield pa.RecordBatch.from_pydict(
                {"block": pa.array([number], pa.int64())} | {name: packed(made[name]) for name in names}
            )
            number += 1

    return docs.mapInArrow(rows, f"block long, {fields}")


def packed(value: object) -> pa.Array:
    """One cell: an array as its bytes, a number as it is."""
    if isinstance(value, np.ndarray):
        return pa.array([np.ascontiguousarray(value).tobytes()], pa.binary())
    return pa.array([value])


def unpacked(cell: pa.Scalar, kind: type) -> np.ndarray:
    """The array whose bytes a cell holds."""
    return np.frombuffer(cell.as_buffer(), kind)


def buckets_for(keys: int) -> int:
    """Buckets so that each gets about :data:`BUCKET_KEYS` keys."""
    return max(8, -(-keys // BUCKET_KEYS))


def ask(
    blocks: DataFrame,
    answer: Callable[..., np.ndarray],
    value_type: type,
    buckets: int,
    with_senders: bool = False,
    question: Callable[[dict], tuple[np.ndarray, np.ndarray]] | None = None,
) -> DataFrame:
    """Answer every block about its keys; rows ``(block, bucket, answers)``.

    ``blocks`` holds ``block``, ``keys`` (ascending distinct uint64) and
    ``values`` (one of ``value_type`` for each key), or ``question`` makes these
    two from a block's cells. ``answer(group, values, first)`` gets, for one bucket, the number of each entry's key, the values,
    and where each key's entries begin when sorted by key; it returns one answer
    for each entry. With ``with_senders`` it also gets the block that sent each
    entry. Answers of a block, joined by ascending bucket, are in the order of
    its keys.
    """

    return answered(dealt(blocks, value_type, buckets, question), answer, value_type, with_senders)


def dealt(
    blocks: DataFrame,
    value_type: type,
    buckets: int,
    question: Callable[[dict], tuple[np.ndarray, np.ndarray]] | None = None,
) -> DataFrame:
    """The first half of :func:`ask`: each block's keys and values, a row for each bucket.

    Keys are made and dealt in one step. Two steps in a row would run in two Python
    processes for each core, which keep their memory for the steps that follow.
    """
    if question is None:
        blocks = blocks.select("block", "keys", "values")

        def question(cells: dict) -> tuple[np.ndarray, np.ndarray]:
            return unpacked(cells["keys"], np.uint64), unpacked(cells["values"], value_type)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
        for batch in batches:
            for i in range(batch.num_rows):
                keys, values = question({name: batch[name][i] for name in batch.schema.names})
                at = [0, *np.searchsorted(keys, edges[1:]).tolist(), len(keys)]
                full = [b for b in range(buckets) if at[b + 1] > at[b]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([batch["block"][i].as_py()] * len(full), pa.int64()),
                        "bucket": pa.array(full, pa.int32()),
                        "keys": pa.array([keys[at[b] : at[b + 1]].tobytes() for b in full], pa.binary()),
                        "values": pa.array([values[at[b] : at[b + 1]].tobytes() for b in full], pa.binary()),
                    }
                )

    return blocks.mapInArrow(deal, "block long, bucket int, keys binary, values binary")


def answered(
    asked: DataFrame, answer: Callable[..., np.ndarray], value_type: type, with_senders: bool = False
) -> DataFrame:
    """The second half of :func:`ask`: what each bucket answers to the rows that it got."""

    def combine(table: pa.Table) -> pa.Table:
        keys = [unpacked(x, np.uint64) for x in table["keys"]]
        values = np.concatenate([unpacked(x, value_type) for x in table["values"]])
        ends = np.cumsum([len(x) for x in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        group = np.empty(len(keys), np.int64)
        group[order] = np.cumsum(new) - 1
        senders = [np.repeat(table["block"].to_numpy(), np.diff(ends, prepend=0))] if with_senders else []
        found = answer(group, values, order[np.flatnonzero(new)], *senders)
        return pa.table(
            {
                "block": table["block"],
                "bucket": table["bucket"],
                "answers": pa.array([x.tobytes() for x in np.split(found, ends[:-1])], pa.binary()),
            }
        )

    return asked.groupBy("bucket").applyInArrow(combine, "block long, bucket int, answers binary")


def ask_in_parts(
    blocks: Iterable[DataFrame], answer: Callable[..., np.ndarray], value_type: type, buckets: int, spark: SparkSession, job: str
) -> Parts:
    """:func:`ask` for all blocks of several tables. Questions are stored, and some buckets at a time answer them."""
    asked = stored_in_parts(spark, (dealt(some, value_type, buckets) for some in blocks), "bucket", f"{job}-asked")
    return stored_in_parts(spark, (answered(some, answer, value_type) for some in asked.used_up()), "block", job)


def with_answers(
    blocks: DataFrame, answers: DataFrame, finish: Callable[[dict, np.ndarray], pa.Table], kind: type, schema: str
) -> DataFrame:
    """Hand each block, as a dict of cells, its answers in the order of its keys."""

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        order = np.argsort(right["bucket"].to_numpy())
        parts = [unpacked(right["answers"][int(i)], kind) for i in order]
        cells = {name: left[name][0] for name in left.column_names}
        return finish(cells, np.concatenate(parts) if parts else np.zeros(0, kind))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(join, schema)


def keyed(blocks: DataFrame, answers: DataFrame, kind: type) -> DataFrame:
    """Each block's keys beside its answers."""
    return with_answers(
        blocks.select("block", "keys"),
        answers,
        lambda cells, found: pa.table({"keys": packed_cell(cells["keys"]), "answers": packed(found)}),
        kind,
        "keys binary, answers binary",
    )


def packed_cell(cell: pa.Scalar) -> pa.Array:
    """A column with one cell."""
    return pa.array([cell.as_py()], pa.binary())


def facing(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """Every block of ``asked`` beside every block of ``rows`` with vectors of its length (``dims``).

    Row blocks are dealt to a few places for each core, and asking blocks visit each
    place once. They go there by a shuffle: all their copies would be too much to
    collect and send to every executor at once.
    """
    places = max(1, min(rows.count(), 4 * rows.sparkSession.sparkContext.defaultParallelism))
    dealt = rows.withColumn("place", F.pmod(F.xxhash64("ids"), F.lit(places)).cast("int")).repartition(places, "dims", "place")
    visits = asked.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(places - 1)))).hint("merge")
    return dealt.join(visits, ["dims", "place"])


def total(df: DataFrame, column: str) -> int:
    """Sum of a column, 0 for an empty table."""
    return int(df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0])


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")

"""License notices in documents, by MinHash bands over overlapping windows of words.

Only DataFrame functions are used. A text's words are its runs of letters and
digits in lower case; each run of five is hashed. Notices fall into classes by
size, and windows of a class are a quarter longer than its largest notice and
overlap by four fifths, so every notice lies wholly in one window and makes up at
least a third of it. Each of :data:`COORDINATES` minima is a band of its own: a
window with a notice shares one with it in all but a few of a million cases.
What a band retrieves is verified exactly: :data:`SHARE` of the notice's shingles
must be in the window. Notices of different licenses or versions may differ in one
word only. So a window must also hold more than half of the shingles that tell the
notice from each similar one of another license.

A band can only agree where the window holds a shingle that is a notice's minimum
in some coordinate. So only windows around such shingles are signed; all others
couldn't be retrieved.

Null and empty texts, and texts with fewer than five words, hold no notice. Rows
without ``doc_id`` are left out; repeated rows count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm import blocks
from timberline.llm.license_texts import NOTICES

WORDS = 5
SHARE = 0.8
COORDINATES = 32
CELLS = 5


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; empty for shorter texts."""
    words = F.transform(F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " "), lambda word: F.xxhash64(word))
    return _runs(words)


def _runs(words: Column) -> Column:
    # The words are bound once, as the only element of an array.
    return F.element_at(
        F.transform(
            F.array(words),
            lambda w: F.when(
                F.size(w) >= WORDS,
                F.transform(
                    F.slice(w, F.lit(1), F.size(w) - (WORDS - 1)),
                    lambda first, i: F.xxhash64(first, *(F.get(w, i + j) for j in range(1, WORDS))),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        ),
        1,
    )


def _signature(window: Column) -> Column:
    """Each coordinate's minimum over the window's shingles."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(COORDINATES)), lambda k: F.array_min(F.transform(window, lambda x: F.xxhash64(x, k)))
    )


def notices(spark: SparkSession, texts: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``license``, distinct ``wanted`` shingles, what is ``telling``, the class's ``cell``, and the ``signature`` of every notice.

    ``telling`` has, for each notice of another license that shares half of the shingles, those that it lacks.
    """
    listed = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(notice).alias("notice")) for name, notice in texts))
    found = spark.range(1).select(F.inline(listed)).select(
        "license", F.array_distinct(shingles(F.col("notice"))).alias("wanted")
    )
    # Classes end at 4, 8, 16 ... shingles; a cell is a quarter of that.
    cell = F.greatest(F.lit(1), F.pow(2, F.ceil(F.log2(F.size("wanted"))) - 2)).cast("int")
    found = found.where(F.size("wanted") > 0)
    everything = found.agg(F.collect_list(F.struct("license", "wanted")).alias("others"))

    def similar(other: Column) -> Column:
        shared = F.size(F.array_intersect("wanted", other.wanted))
        return (other.license != F.col("license")) & (2 * shared >= F.size("wanted")) & (shared < F.size("wanted"))

    telling = F.array_distinct(F.transform(F.filter("others", similar), lambda x: F.array_except("wanted", x.wanted)))
    return found.crossJoin(everything).select(
        "license", "wanted", telling.alias("telling"), cell.alias("cell"), _signature(F.col("wanted")).alias("signature")
    )


def license_notices(docs: DataFrame, texts: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id``, ``license``, first ``word`` of the window with the notice, and the ``containment`` found there."""
    known = notices(docs.sparkSession, texts)
    smallest = known.select("cell", F.explode("wanted").alias("shingle"), "signature").where(
        F.exists(F.sequence(F.lit(1), F.lit(COORDINATES)), lambda k: F.xxhash64("shingle", k) == F.get("signature", k - 1))
    )
    # The list of notices bounds these: at most one shingle for each notice and coordinate.
    cells = smallest.groupBy("shingle").agg(F.collect_set("cell").alias("cells")).collect()
    by_cell = {c: [x.shingle for x in cells if c in x.cells] for c in sorted({c for x in cells for c in x.cells})}
    all_of_them = [x.shingle for x in cells]

    hashed = blocks.documents(docs).select("doc_id", shingles(F.col("text")).alias("s"))
    hit = F.filter(F.transform("s", lambda x, i: F.when(x.isin(all_of_them), i)), lambda i: i.isNotNull())

    def windows(c: int) -> Column:
        """Windows of one class that hold a hit of that class."""
        firsts = F.flatten(
            F.transform(
                F.filter("hits", lambda i: F.get("s", i).isin(by_cell[c])),
                lambda i: F.sequence(F.greatest(F.lit(0), F.floor(i / c) - (CELLS - 1)), F.floor(i / c)),
            )
        )
        return F.transform(
            F.array_distinct(firsts),
            lambda w: F.struct(
                F.lit(c).alias("cell"),
                (w * c).cast("long").alias("word"),
                F.slice("s", (w * c + 1).cast("int"), F.lit(CELLS * c)).alias("window"),
            ),
        )

    signed = (
        hashed.withColumn("hits", hit)
        .select("doc_id", F.explode(F.concat(*(windows(c) for c in by_cell))).alias("w"))
        .select("doc_id", "w.*", _signature(F.col("w.window")).alias("signature"))
    )
    bands = known.select("cell", "license", "wanted", "telling", F.posexplode("signature").alias("band", "least"))
    retrieved = (
        signed.select("doc_id", "cell", "word", "window", F.posexplode("signature").alias("band", "least"))
        .join(F.broadcast(bands), ["cell", "band", "least"])
        .withColumn("containment", F.size(F.array_intersect("window", "wanted")) / F.size("wanted"))
        .where(F.col("containment") >= SHARE)
        .where(F.forall("telling", lambda own: 2 * F.size(F.array_intersect("window", own)) > F.size(own)))
    )
    return retrieved.groupBy("doc_id", "license").agg(F.min("word").alias("word"), F.max("containment").alias("containment"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license whose notice a document holds."""
    return license_notices(blocks.read(spark, tables_dir, "documents"))

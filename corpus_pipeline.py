"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, is written as Parquet in the shared
working folder and read again; it goes once the next stage is stored. All but the last return documents with the columns
they came with. Documents without an id are left out where a stage has to name
its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm import blocks, contamination, near_duplicates, packing, quality, repeated_text
from timberline.session import work_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    return quality.good(docs, quality.fit_on_labels(docs, blocks.read(spark, sf_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    found = near_duplicates.near_duplicates(docs)
    return docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those of which nothing is left go."""
    texts = repeated_text.unrepeated(docs).where("text != '' or n_bytes = 0").select("doc_id", "text")
    joined = docs.drop("text").join(texts.dropDuplicates(["doc_id"]), "doc_id")
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contamination.contaminated(docs, blocks.read(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, before = blocks.read(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        docs = blocks.stored_at(stage(spark, docs, sf_dir), path)
        if before:
            blocks.discard(spark, before)
        before = path
    return docs

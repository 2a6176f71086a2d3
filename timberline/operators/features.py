"""Labelled points for MLlib and reproducible train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timberline.functions.species import DEFAULT_VOCABULARY, normalize_species_column

_NUMERIC = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Integer and floating columns of ``df`` in table order, minus ``exclude``."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, _NUMERIC) and f.name not in set(exclude)
    ]


def prepare_features(
    df: DataFrame,
    label: str | None = "SpeciesGroupName",
    features: Sequence[str] | None = None,
    vocabulary: Sequence[str] | None = DEFAULT_VOCABULARY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn a flat table into ``(label, features)`` points.

    ``features`` defaults to every numeric column other than the label, in
    table order; values become doubles with null as 0.0 and no scaling. The
    label is normalised with the species vocabulary (null gives ``unknown``);
    without a label column it is the empty string. ``features`` is an MLlib
    dense vector. ``keep`` columns pass through unchanged and are never
    features.
    """
    has_label = label is not None and label in df.columns
    skip = [*([label] if has_label else []), *keep]
    cols = list(features) if features is not None else numeric_columns(df, skip)
    values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    label_col = normalize_species_column(label, vocabulary) if has_label else F.lit("")
    return df.select(label_col.alias("label"), array_to_vector(values).alias("features"), *keep)


def features_as_array(points: DataFrame, column: str = "features") -> DataFrame:
    """Replace a vector column by an ``array<double>`` (for export and checks)."""
    return points.withColumn(column, vector_to_array(F.col(column)))


def train_test_split(points: DataFrame, ratio: float = 0.77, seed: int | None = 12345) -> DataFrame:
    """Tag each row ``train`` with probability ``ratio``, else ``test``.

    A seeded uniform draw per row, after the rows of each partition are put in
    order: the same seed, input and partitioning give the same split, in
    whatever order a shuffle delivers rows. ``seed=None`` draws a random seed.
    Persist or checkpoint the result before using both sides.
    """
    draw = F.rand(seed) if seed is not None else F.rand()
    order = [
        vector_to_array(F.col(f.name)) if isinstance(f.dataType, VectorUDT) else F.col(f.name)
        for f in points.schema.fields
    ]
    return points.sortWithinPartitions(*order).withColumn("split", F.when(draw < F.lit(ratio), "train").otherwise("test"))


def keyed_split(key: Column, ratio: float = 0.77, salt: str = "12345") -> Column:
    """``train``/``test`` from a hash of ``salt:key``: the same under any partitioning.

    The first eight hex digits of the MD5 of the text are compared with
    ``ratio`` scaled to 2^32, written the same way.
    """
    threshold = f"{int(ratio * 2**32):08x}"
    digest = F.substring(F.md5(F.concat(F.lit(salt + ":"), key)), 1, 8)
    return F.when(digest < F.lit(threshold), "train").otherwise("test")


def keyed_train_test_split(attached: DataFrame, ratio: float = 0.77, salt: str = "12345") -> DataFrame:
    """Split attached stems by a hash of ``worksite_id:stem_key``.

    Two versions of one stem key fall on the same side.
    """
    key = F.concat_ws(":", F.col("worksite_id"), F.col("stem_key").cast("string"))
    return attached.select(
        "worksite_id",
        "stem_key",
        normalize_species_column("SpeciesGroupName").alias("label"),
        keyed_split(key, ratio, salt).alias("split"),
    )

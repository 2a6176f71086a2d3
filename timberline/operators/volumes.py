"""Volume functions per species, to estimate stems whose volumes weren't all reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberline.functions import stems as S
from timberline.functions.species import normalize_species_column
from timberline.operators.species import species_lookup
from timberline.schema import UNDER_BARK


def _has_volume(log: Column, category: str) -> Column:
    return F.coalesce(F.exists(S.log_volume_entries(log, category), lambda e: e["_VALUE"].isNotNull()), F.lit(False))


def measured_stems(stems: DataFrame, category: str = UNDER_BARK) -> DataFrame:
    """Measures of distinct valid stems, and which parts of them are missing.

    ``has_lengths``: every log has a length; ``has_volumes``: every log has a volume
    of ``category``. ``stems`` are valid stem occurrences; repeats are removed here.
    """
    stem = F.col("stem")
    logs = stem["SingleTreeProcessedStem"]["Log"]
    return (
        stems.select(
            "worksite_id",
            S.stem_digest("stem").alias("content"),
            stem["StemKey"].alias("stem_key"),
            stem["SpeciesGroupKey"].alias("species_key"),
            stem["SingleTreeProcessedStem"]["DBH"].alias("DBH"),
            S.stem_total_length("stem").alias("Length"),
            S.stem_volume("stem", category).alias("Volume"),
            F.forall(logs, lambda log: log["LogMeasurement"]["LogLength"].isNotNull()).alias("has_lengths"),
            F.forall(logs, lambda log: _has_volume(log, category)).alias("has_volumes"),
        )
        .distinct()
        .drop("content")
    )


def with_label(measured: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``label``, the normalized species name; stems of an undefined species stay, as ``unknown``."""
    names = species_lookup(groups).select(F.col("ID").alias("worksite_id"), F.col("GroupKey").alias("species_key"), "SpeciesGroupName")
    return measured.join(names, ["worksite_id", "species_key"], "left").withColumn("label", normalize_species_column("SpeciesGroupName"))


def volume_functions(labelled: DataFrame) -> DataFrame:
    """Least squares of ``ln(Volume) = a + b ln(DBH) + c ln(Length)`` per label, over complete stems.

    The fit needs only means and covariances, which add up across partitions: a
    species that holds most stems costs no more than a rare one. A label whose
    stems don't determine the function has no row.
    """
    complete = labelled.where("has_lengths and has_volumes and Volume > 0 and DBH > 0 and Length > 0")
    logs = complete.select("label", F.ln("DBH").alias("x"), F.ln("Length").alias("y"), F.ln("Volume").alias("z"))
    sums = logs.groupBy("label").agg(
        *(F.avg(n).alias(f"mean_{n}") for n in "xyz"),
        *(F.covar_pop(a, b).alias(a + b) for a, b in ("xx", "yy", "xy", "xz", "yz")),
    )
    # Rounding leaves a trace where values are all equal or in line.
    varied = "xx > 1e-20 and yy > 1e-20 and xx * yy - xy * xy > 1e-10 * xx * yy"
    slopes = sums.where(varied).selectExpr(
        "*", "(xz * yy - yz * xy) / (xx * yy - xy * xy) as b", "(yz * xx - xz * xy) / (xx * yy - xy * xy) as c"
    )
    return slopes.selectExpr("label", "mean_z - b * mean_x - c * mean_y as a", "b", "c")


def complete_stem_volumes(labelled: DataFrame) -> DataFrame:
    """Measured and estimated volume of the stems that have a log without a volume."""
    usable = F.col("has_lengths") & (F.col("DBH") > 0) & (F.col("Length") > 0)
    estimate = F.exp(F.col("a") + F.col("b") * F.ln("DBH") + F.col("c") * F.ln("Length"))
    # There is one function for each species of the vocabulary.
    return (
        labelled.where("not has_volumes")
        .join(F.broadcast(volume_functions(labelled)), "label", "left")
        .select("worksite_id", "stem_key", "label", F.col("Volume").alias("measured_volume"), F.when(usable, estimate).alias("estimated_volume"))
    )

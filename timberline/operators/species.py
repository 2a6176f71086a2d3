"""The species dimension and the stem-to-species join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.functions.stems import is_valid_stem, worksite_id_of

#: The fields of ``Machine`` that :func:`species_groups` needs.
SPECIES_INPUT = (
    "ObjectDefinition",
    "SpeciesGroupDefinition.SpeciesGroupKey",
    "SpeciesGroupDefinition.SpeciesGroupName",
    "Stem.StemCoordinates",
    "Stem.SingleTreeProcessedStem.Log.LogMeasurement.LogLength",
)


def species_groups(valid: DataFrame) -> DataFrame:
    """Distinct ``(ID, SpeciesGroupName, GroupKey)`` of reports with a valid stem.

    Input: valid reports. Names are taken as written, so one key may carry
    several names in a worksite; null names and keys give rows too.
    """
    with_stem = valid.filter(F.exists("Stem", is_valid_stem))
    return (
        with_stem.select(
            worksite_id_of("ObjectDefinition").alias("ID"),
            F.explode("SpeciesGroupDefinition").alias("d"),
        )
        .select(
            "ID",
            F.col("d")["SpeciesGroupName"].alias("SpeciesGroupName"),
            F.col("d")["SpeciesGroupKey"].alias("GroupKey"),
        )
        .distinct()
    )


def species_lookup(groups: DataFrame) -> DataFrame:
    """One name per ``(ID, GroupKey)``: the smallest non-null name in code-point order."""
    return (
        groups.filter(F.col("GroupKey").isNotNull())
        .groupBy("ID", "GroupKey")
        .agg(F.min("SpeciesGroupName").alias("SpeciesGroupName"))
    )


def attach_species(measures: DataFrame, groups: DataFrame) -> DataFrame:
    """Inner-join stem measures to species names by worksite and species key.

    Stems whose key is null or not defined in their worksite vanish. The
    dimension has a handful of rows per worksite; the planner broadcasts it
    when its measured size is small and otherwise sort-merges, with skewed
    worksites split by adaptive execution.
    """
    lookup = species_lookup(groups).withColumnRenamed("ID", "worksite_id").withColumnRenamed(
        "GroupKey", "species_key"
    )
    extra = [c for c in measures.columns if c not in _MEASURE_COLUMNS]
    joined = measures.join(lookup, ["worksite_id", "species_key"], "inner")
    return joined.select(*_MEASURE_COLUMNS, "SpeciesGroupName", *extra)


_MEASURE_COLUMNS = ["worksite_id", "stem_key", "Length", "Volume", "DBH", "species_key"]


def species_name_conflicts(groups: DataFrame) -> DataFrame:
    """Species keys with two or more distinct non-null names in one worksite."""
    return (
        groups.filter(F.col("SpeciesGroupName").isNotNull())
        .groupBy("ID", "GroupKey")
        .agg(F.array_sort(F.collect_set("SpeciesGroupName")).alias("names"))
        .filter(F.size("names") > 1)
        .select("ID", "GroupKey", "names", F.col("names")[0].alias("chosen"))
    )

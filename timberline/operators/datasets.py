"""The stem dataset and the tables derived from it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timberline.operators.measures import distinct_stem_measures
from timberline.operators.reports import (
    explode_stems,
    select_report_worksites,
    valid_reports,
    valid_stems,
)
from timberline.operators.species import SPECIES_INPUT, attach_species, species_groups

DATASET_COLUMNS = ["Length", "Volume", "DBH", "SpeciesGroupName"]


def attached_stems(
    reports: DataFrame,
    worksites: Sequence[str] | None = None,
    length: str = "total",
    extra: Sequence[str] = (),
    lists: DataFrame | None = None,
) -> DataFrame:
    """Distinct valid stems with measures and species names, keys kept.

    The whole extraction: valid reports, worksite selection (applied to the
    reports before anything is exploded), explode, stem checks, in-stem
    measures, dedup, species dimension and join. The reports are read twice,
    once for stems and once for the species lists; ``lists`` may be the same
    reports read with only the fields that :data:`SPECIES_INPUT` names, a small
    part of them.
    """
    selected = valid_reports(select_report_worksites(reports, worksites))
    named = selected if lists is None else valid_reports(select_report_worksites(lists, worksites))
    measures = distinct_stem_measures(valid_stems(explode_stems(selected)), length=length, extra=extra)
    return attach_species(measures, species_groups(named))


def stem_dataset(
    reports: DataFrame, worksites: Sequence[str] | None = None, length: str = "total", lists: DataFrame | None = None
) -> DataFrame:
    """``Length, Volume, DBH, SpeciesGroupName`` per distinct valid stem with known species.

    ``worksites=None`` selects every worksite; an empty list selects none and
    returns an empty table with the same columns. Equal rows are all kept.
    """
    return attached_stems(reports, worksites, length, lists=lists).select(*DATASET_COLUMNS)


# Feature names a dataset request may ask for, and the columns each adds.
FEATURE_COLUMNS = {
    "stem": ["stem_key"],
    "length": ["length"],
    "coordinates": ["latitude", "longitude"],
    "dbh": ["dbh"],
}


def select_features(attached: DataFrame, features: Sequence[str]) -> DataFrame:
    """Project attached stems to the requested features, then ``species``.

    Names are exact lower-case words from :data:`FEATURE_COLUMNS`; an unknown
    or empty name raises ``ValueError``. Input must carry ``latitude`` and
    ``longitude`` when ``coordinates`` is requested.
    """
    source: dict[str, Column] = {
        "stem_key": F.col("stem_key"),
        "length": F.col("Length"),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "dbh": F.col("DBH"),
    }
    cols: list[Column] = []
    for name in features:
        if name not in FEATURE_COLUMNS:
            raise ValueError(f"unknown feature {name!r}; expected one of {sorted(FEATURE_COLUMNS)}")
        cols.extend(source[c].alias(c) for c in FEATURE_COLUMNS[name])
    return attached.select(*cols, F.col("SpeciesGroupName").alias("species"))


def worksite_dataset(attached: DataFrame) -> DataFrame:
    """Minimum, maximum and mean stem length and tree count per worksite."""
    return attached.groupBy("worksite_id").agg(
        F.min("Length").alias("min_length"),
        F.max("Length").alias("max_length"),
        F.avg("Length").alias("mean_length"),
        F.count(F.lit(1)).alias("trees"),
    )


def species_percentages(attached: DataFrame) -> DataFrame:
    """Each species name's percentage of its worksite's stems.

    Counts aggregate first; the window then runs over one row per species and
    worksite, never over stems.
    """
    counts = attached.groupBy("worksite_id", "SpeciesGroupName").agg(
        F.count(F.lit(1)).alias("stems")
    )
    total = F.sum("stems").over(Window.partitionBy("worksite_id"))
    return counts.withColumn("percent", F.col("stems") * 100.0 / total)


def describe_dataset(df: DataFrame, name: str) -> DataFrame:
    """One row: ``name``, ``instances`` (row count) and ``attributes`` (column names)."""
    return df.agg(F.count(F.lit(1)).alias("instances")).select(
        F.lit(name).alias("name"),
        "instances",
        F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("attributes"),
    )


def filter_harvest_dates(
    attached: DataFrame, start: dt.date | str, end: dt.date | str, column: str = "harvest_date"
) -> DataFrame:
    """Rows harvested in ``[start, end)``; null dates are dropped.

    On a table partitioned by harvest month the same predicate prunes
    partitions.
    """
    d = F.col(column)
    return attached.filter((d >= F.lit(start).cast("date")) & (d < F.lit(end).cast("date")))

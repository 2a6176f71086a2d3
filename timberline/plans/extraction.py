"""Extraction jobs over the stored report table: stems, logs, species, datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.functions.species import normalize_species_column
from timberline.operators import datasets as D
from timberline.operators import measures as M
from timberline.operators import reports as R
from timberline.operators import species as SP
from timberline.plans import stored
from timberline.schema import BUTT_OB, BUTT_UB, OVER_BARK, TOP_OB, TOP_UB, UNDER_BARK
from timberline.sources.tables import read_harvest_reports

# Worksite ids used by the published selection job: exact matches only, so
# the lower-case, leading-space and zero-padded ids select what they spell.
SELECTED_WORKSITES = ["Älvhöjden 3:12", "SÖ-0000000", "sö-0000008", " NO-0000001", "0000007"]

# Harvest window of the published date-filter job: summer 2025, end excluded.
HARVEST_WINDOW = ("2025-06-01", "2025-09-01")

# Feature request of the published feature-selection job.
REQUESTED_FEATURES = ["stem", "length", "coordinates", "dbh"]


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_harvest_reports(spark, tables_dir)


def _stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_valid_stems(_reports(spark, tables_dir))


def _logs(spark: SparkSession, tables_dir: str, *categories: Sequence[str]) -> DataFrame:
    """The distinct valid stems with no more than their logs' lengths, volumes and diameters of some categories."""
    return R.distinct_valid_stems(_reports(spark, tables_dir), part=M.log_part(*categories))


def _species_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The species dimension, read without log volumes and bark functions."""
    return SP.species_groups(R.valid_reports(read_harvest_reports(spark, tables_dir, *SP.SPECIES_INPUT)))


def valid_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with stems, species and a worksite id, projected to those parts."""
    return R.valid_reports(_reports(spark, tables_dir))


def complete_species_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reports whose species definition list is present."""
    return R.complete_species_reports(R.valid_reports(_reports(spark, tables_dir)))


def complete_species_reports_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reports whose every species definition has all twelve fields."""
    return R.complete_species_reports(R.valid_reports(_reports(spark, tables_dir)), strict=True)


def explode_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stem element of each valid report."""
    return R.explode_stems(R.valid_reports(_reports(spark, tables_dir)))


def valid_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploded stems that are processed, positioned and first-log measured."""
    return R.valid_stems(R.explode_stems(R.valid_reports(_reports(spark, tables_dir))))


def dedup_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid stems per worksite."""
    return _stems(spark, tables_dir)


def select_worksites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid stems of :data:`SELECTED_WORKSITES`, by exact id."""
    return R.select_worksites(_stems(spark, tables_dir), SELECTED_WORKSITES)


def log_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Under-bark (m3sub) volume entries of every log of the distinct valid stems."""
    return M.log_volumes(_logs(spark, tables_dir, ["m3sub"]), "m3sub")


def log_volumes_m3sob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-bark (m3sob) volume entries of every log of the distinct valid stems."""
    return M.log_volumes(_logs(spark, tables_dir, ["m3sob"]), "m3sob")


def species_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The species dimension of reports holding a valid stem."""
    return _species_groups(spark, tables_dir)


def stem_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total length, volume, DBH and species key per distinct valid stem."""
    return M.distinct_stem_measures(R.valid_stem_occurrences(_reports(spark, tables_dir)))


def stem_measures_first_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stem measures with the first-log length formula."""
    return M.distinct_stem_measures(R.valid_stem_occurrences(_reports(spark, tables_dir)), length="first_log")


def attach_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stem measures with species names; undefined species dropped."""
    return stored.attached_stems(spark, tables_dir)


def stem_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stem dataset over all worksites."""
    return stored.stem_dataset(spark, tables_dir)


def stem_dataset_first_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stem dataset with the first-log length formula."""
    return stored.stem_dataset(spark, tables_dir, length="first_log")


def normalize_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw species name with its vocabulary label."""
    names = _species_groups(spark, tables_dir)
    return names.select("SpeciesGroupName").distinct().select(
        "SpeciesGroupName", normalize_species_column("SpeciesGroupName").alias("label")
    )


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stem key, length, coordinates, DBH and species of every attached stem."""
    attached = stored.attached_stems(spark, tables_dir, extra=("latitude", "longitude"))
    return D.select_features(attached, REQUESTED_FEATURES)


def worksite_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stem length range, mean and tree count per worksite."""
    return D.worksite_dataset(stored.attached_stems(spark, tables_dir))


def species_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each species' share of its worksite's stems, in percent."""
    return D.species_percentages(stored.attached_stems(spark, tables_dir))


def log_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log of the distinct valid stems."""
    return M.log_dataset(_logs(spark, tables_dir, [UNDER_BARK]))


def bark_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Butt and top diameters and volumes, under and over bark, per stem."""
    return M.bark_measures(_logs(spark, tables_dir, [UNDER_BARK, OVER_BARK], [BUTT_UB, BUTT_OB, TOP_UB, TOP_OB]))


def filter_harvest_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attached stems harvested within :data:`HARVEST_WINDOW`."""
    attached = stored.attached_stems(spark, tables_dir, extra=("harvest_date",))
    kept = D.filter_harvest_dates(attached, *HARVEST_WINDOW)
    return kept.select(
        "worksite_id", "stem_key", "harvest_date", "Length", "Volume", "DBH", "SpeciesGroupName"
    )


def describe_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, row count and columns of the stem dataset, named ``stems``."""
    return D.describe_dataset(stored.stem_dataset(spark, tables_dir), "stems")


def species_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species keys with several names in one worksite, and the name used."""
    return SP.species_name_conflicts(_species_groups(spark, tables_dir))



def stem_taper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Under-bark diameter loss per metre for every distinct valid stem."""
    return M.stem_taper(_logs(spark, tables_dir, [], [BUTT_UB, TOP_UB]))

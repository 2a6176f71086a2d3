"""Jobs over the stem register: corrections, restatements, and datasets that fell behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timberline.operators import areas as AR
from timberline.operators import register as RG
from timberline.operators import reports as R
from timberline.operators import requests as RQ
from timberline.operators import species as SP
from timberline.operators import volumes as V
from timberline.plans.store import list_stored_datasets
from timberline.sources.tables import read_harvest_reports, read_table


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.stem_versions(RG.stem_occurrences(read_harvest_reports(spark, tables_dir)))


def current_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stem once, in its newest version, so that re-measured stems aren't counted twice."""
    return RG.current_stems(_versions(spark, tables_dir))


def volume_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each harvest month's stems and volume changed as late and corrected reports arrived."""
    fields = ("ObjectDefinition", "SpeciesGroupDefinition.SpeciesGroupKey", "Stem.StemKey")
    valid = R.valid_reports(read_harvest_reports(spark, tables_dir, *fields), keep=("received_at",))
    return RG.volume_restatements(_versions(spark, tables_dir), valid)


def dataset_refresh_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested datasets that were never stored, or that stems arrived for after they were written."""
    requests = RQ.review_extract_requests(read_table(spark, tables_dir, "extract_requests")).where("accepted")
    return RG.dataset_refresh_plan(requests, list_stored_datasets(spark, tables_dir), _versions(spark, tables_dir))


def worksite_harvested_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested area of each worksite, with stems and under-bark volume per hectare."""
    return AR.worksite_harvested_area(AR.positioned_stems(R.valid_stem_occurrences(read_harvest_reports(spark, tables_dir))))


def complete_stem_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated volume of stems with logs that lack one, by a volume function per species."""
    valid = R.valid_reports(read_harvest_reports(spark, tables_dir))
    narrow = R.valid_reports(read_harvest_reports(spark, tables_dir, *SP.SPECIES_INPUT))
    measured = V.measured_stems(R.valid_stems(R.explode_stems(valid)))
    return V.complete_stem_volumes(V.with_label(measured, SP.species_groups(narrow)))

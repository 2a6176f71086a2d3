"""Worksite jobs: the map view's summary and its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timberline.operators import reports as R
from timberline.operators import worksites as W
from timberline.sources.tables import read_harvest_reports

# Selection of the published selection-totals job; the last id exists nowhere.
SELECTION = ["Älvhöjden 3:12", "SÖ-0000000", "NO-0000001", "nonexistent"]


def _stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_valid_stems(read_harvest_reports(spark, tables_dir), fields=W.SUMMARY_INPUT)


def worksite_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and distinct valid stem count of every worksite."""
    return W.worksite_summary(_stems(spark, tables_dir))


def name_worksites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worksite summary with a display name for blank ids."""
    return W.name_worksites(W.worksite_summary(_stems(spark, tables_dir)))


def worksite_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON text per worksite summary row."""
    return W.worksite_json_records(W.worksite_summary(_stems(spark, tables_dir)))


def selection_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worksite and stem totals overall and within :data:`SELECTION`."""
    return W.selection_totals(W.worksite_summary(_stems(spark, tables_dir)), SELECTION)


def worksite_bounding_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extent and mean position of each worksite's stems."""
    return W.worksite_bounding_box(_stems(spark, tables_dir))


def worksite_harvest_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest dates, active days and last receipt per worksite."""
    reports = read_harvest_reports(spark, tables_dir)
    valid = R.valid_reports(reports, keep=("received_at",))
    stems = R.dedup_stems(R.valid_stems(R.explode_stems(valid)))
    return W.worksite_harvest_period(stems, valid)

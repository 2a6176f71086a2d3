"""Analytic jobs: rankings, distributions, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timberline.operators import analytics as A
from timberline.operators import audits as Q
from timberline.operators import measures as M
from timberline.operators import reports as R
from timberline.operators import species as SP
from timberline.operators import worksites as W
from timberline.plans import stored
from timberline.schema import TOP_UB, UNDER_BARK
from timberline.sources.tables import read_harvest_reports, read_table


def _stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_valid_stems(read_harvest_reports(spark, tables_dir))


def _measures(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return M.distinct_stem_measures(R.valid_stem_occurrences(read_harvest_reports(spark, tables_dir)), extra=extra)


def top_worksites_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten worksites with the most under-bark volume."""
    return A.top_worksites_by_volume(_measures(spark, tables_dir), 10)


def dbh_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems, volume and mean length per 20 mm DBH class and species label."""
    return A.dbh_class_distribution(stored.attached_stems(spark, tables_dir))


def log_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs, volume and stems per log position and length."""
    reports = read_harvest_reports(spark, tables_dir)
    return A.log_length_distribution(M.log_dataset(R.distinct_valid_stems(reports, part=M.log_part([UNDER_BARK]))))


def stem_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems, volume and worksites per 0.1 degree cell."""
    measures = _measures(spark, tables_dir, extra=("latitude", "longitude"))
    return A.stem_grid_density(measures, 0.1)


def monthly_harvest_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems, volume and worksites per harvest month and species label."""
    attached = stored.attached_stems(spark, tables_dir, extra=("harvest_date",))
    return A.monthly_harvest_volume(attached)


def worksite_species_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems, volume and mean DBH per worksite and species label."""
    return A.worksite_species_volume(stored.attached_stems(spark, tables_dir))


def worksite_volume_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log volume per worksite and volume category."""
    return A.worksite_volume_by_category(_stems(spark, tables_dir))


def approx_distinct_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stem keys per worksite over all occurrences."""
    exploded = R.explode_stems(R.valid_reports(read_harvest_reports(spark, tables_dir)))
    return A.approx_distinct_stems(exploded)


def approx_dbh_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate DBH quartiles per species label."""
    return A.approx_dbh_quantiles(stored.attached_stems(spark, tables_dir))


def report_rejection_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and stems dropped by the extraction, by reason."""
    return Q.report_rejection_audit(read_harvest_reports(spark, tables_dir))


def duplicate_stem_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received versus distinct stems per worksite."""
    reports = read_harvest_reports(spark, tables_dir)
    return Q.duplicate_stem_audit(R.valid_stems(R.explode_stems(R.valid_reports(reports))))


def conflicting_stem_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stem keys with differing versions in one worksite."""
    return Q.conflicting_stem_versions(_stems(spark, tables_dir))


def stems_without_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary stems missing from the dataset, by cause, per worksite."""
    valid = R.valid_reports(read_harvest_reports(spark, tables_dir))
    stems = R.dedup_stems(R.valid_stems(R.explode_stems(valid)))
    return Q.stems_without_volume(stems, SP.species_groups(valid))


def resent_report_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of reports sent more than once with identical content."""
    return Q.resent_report_groups(read_harvest_reports(spark, tables_dir))


def late_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports received over 30 days after their last harvest, per worksite."""
    fields = ("ObjectDefinition", "SpeciesGroupDefinition.SpeciesGroupKey", "Stem.HarvestDate")
    valid = R.valid_reports(read_harvest_reports(spark, tables_dir, *fields), keep=("received_at",))
    return Q.late_report_audit(valid, 30)


def request_selection_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extraction request: matched worksites, stems and dataset rows."""
    reports = read_harvest_reports(spark, tables_dir)
    summary = W.worksite_summary(R.distinct_valid_stems(reports, fields=W.SUMMARY_INPUT))
    attached = stored.attached_stems(spark, tables_dir)
    requests = read_table(spark, tables_dir, "extract_requests")
    return Q.request_selection_dataset(requests, summary, attached)


def worksite_daily_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems and under-bark volume per worksite and harvest day, for productivity follow-up."""
    return A.worksite_daily_production(M.stem_volumes(_stems(spark, tables_dir)))


def log_diameter_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs and under-bark volume per top diameter class and log length, the usual bucking outcome table."""
    part = M.log_part([UNDER_BARK], [TOP_UB])
    return A.log_diameter_classes(M.log_tops(R.distinct_valid_stems(read_harvest_reports(spark, tables_dir), part=part)))


def machine_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems and volume per harvester and harvest month, each stem credited to the machine that sent it first."""
    valid = R.valid_reports(read_harvest_reports(spark, tables_dir), keep=("received_at", "source_file"))
    stems = R.valid_stems(R.explode_stems(valid, keep=("received_at", "source_file")))
    return A.machine_production(M.stem_volumes(A.first_senders(stems), keep=("source_file",)))

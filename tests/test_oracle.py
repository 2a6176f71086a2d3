"""Jobs against their reference SQL, run by DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from timberline.plans import analytics, extraction, register, worksites
from timberline.plans import oracle_sql as sql

CASES = {
    "worksite_summary": (worksites.worksite_summary, sql.WORKSITE_SUMMARY_SQL),
    "stem_measures": (extraction.stem_measures, sql.STEM_MEASURES_SQL),
    "stem_measures_first_log": (extraction.stem_measures_first_log, sql.STEM_MEASURES_FIRST_LOG_SQL),
    "attach_species": (extraction.attach_species, sql.ATTACH_SPECIES_SQL),
    "stem_dataset": (extraction.stem_dataset, sql.STEM_DATASET_SQL),
    "species_groups": (extraction.species_groups, sql.SPECIES_GROUPS_SQL),
    "worksite_bounding_box": (worksites.worksite_bounding_box, sql.WORKSITE_BOUNDING_BOX_SQL),
    "duplicate_stem_audit": (analytics.duplicate_stem_audit, sql.DUPLICATE_STEM_AUDIT_SQL),
    "conflicting_stem_versions": (analytics.conflicting_stem_versions, sql.CONFLICTING_STEM_VERSIONS_SQL),
    "top_worksites_by_volume": (analytics.top_worksites_by_volume, sql.TOP_WORKSITES_BY_VOLUME_SQL),
    "worksite_species_volume": (analytics.worksite_species_volume, sql.WORKSITE_SPECIES_VOLUME_SQL),
    "dbh_class_distribution": (analytics.dbh_class_distribution, sql.DBH_CLASS_DISTRIBUTION_SQL),
    "stems_without_volume": (analytics.stems_without_volume, sql.STEMS_WITHOUT_VOLUME_SQL),
    "worksite_dataset": (extraction.worksite_dataset, sql.WORKSITE_DATASET_SQL),
    "species_percentages": (extraction.species_percentages, sql.SPECIES_PERCENTAGES_SQL),
    "filter_harvest_dates": (extraction.filter_harvest_dates, sql.FILTER_HARVEST_DATES_SQL),
    "late_report_audit": (analytics.late_report_audit, sql.LATE_REPORT_AUDIT_SQL),
    "current_stems": (register.current_stems, sql.CURRENT_STEMS_SQL),
    "volume_restatements": (register.volume_restatements, sql.VOLUME_RESTATEMENTS_SQL),
    "dataset_refresh_plan": (register.dataset_refresh_plan, sql.DATASET_REFRESH_PLAN_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    job, query = CASES[name]
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, sf001).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in duck.execute(query).fetchall()), key=repr)
    assert got == want

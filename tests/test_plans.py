"""Plan shape: JVM-only expressions, in-stem measures without shuffles."""

from __future__ import annotations

from timberline.operators import measures as M
from timberline.operators import reports as R
from timberline.plans import extraction
from timberline.schema import REPORT_SCHEMA
from timberline.sources.tables import table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_extraction(spark, sf0001):
    plan = _plan(extraction.stem_dataset(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stem_measures_add_no_exchange(spark, sf0001):
    raw = spark.read.schema(REPORT_SCHEMA).parquet(table_path(sf0001, "harvest_reports"))
    stems = R.valid_stems(R.explode_stems(R.valid_reports(raw)))
    plan = _plan(M.stem_measures(stems.select("worksite_id", "stem")))
    assert "Exchange" not in plan

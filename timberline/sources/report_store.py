"""Reports loaded from files, kept beside the stored report table.

Each load is a folder ``load=<n>`` that Spark's ``_SUCCESS`` marker commits. A file
is loaded once: loading the same files again adds nothing, and a load that was
interrupted is done again as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.schema import REPORT_SCHEMA
from timberline.sources.stem_store import committed_numbers


def as_reports(parsed: DataFrame) -> DataFrame:
    """Parsed files ``(path, received_at, Machine)`` in the layout of the stored table; a report's id follows from its path."""
    return parsed.select(F.xxhash64("path").alias("report_id"), F.col("path").alias("source_file"), "received_at", "Machine")


def loaded_reports(spark: SparkSession, store_dir: str) -> DataFrame:
    """All reports of committed loads."""
    paths = [f"{store_dir}/load={n}" for n in committed_numbers(spark, store_dir, "load")]
    return spark.read.schema(REPORT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], REPORT_SCHEMA)


def load_reports(spark: SparkSession, store_dir: str, reports: DataFrame, stored: DataFrame | None = None) -> bool:
    """Add the reports whose files neither the store nor ``stored`` has; ``False`` if there are none."""
    known = loaded_reports(spark, store_dir).select("source_file")
    if stored is not None:
        known = known.union(stored.select("source_file"))
    new = reports.join(known, "source_file", "left_anti").select(REPORT_SCHEMA.fieldNames())
    if new.isEmpty():
        return False
    done = committed_numbers(spark, store_dir, "load")
    new.write.mode("overwrite").parquet(f"{store_dir}/load={max(done, default=0) + 1}")
    return True

"""The extraction over the stored reports, which other jobs build on.

Species lists are read apart, with a schema that leaves out volumes, diameters and
most of the species fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timberline.operators import datasets as D
from timberline.sources.tables import read_harvest_reports


def attached_stems(spark: SparkSession, tables_dir: str, **options: object) -> DataFrame:
    """Distinct valid stems of the stored reports with measures and species names."""
    lists = read_harvest_reports(spark, tables_dir, *D.SPECIES_INPUT)
    return D.attached_stems(read_harvest_reports(spark, tables_dir), lists=lists, **options)


def stem_dataset(spark: SparkSession, tables_dir: str, **options: object) -> DataFrame:
    """The stem dataset of the stored reports."""
    lists = read_harvest_reports(spark, tables_dir, *D.SPECIES_INPUT)
    return D.stem_dataset(read_harvest_reports(spark, tables_dir), lists=lists, **options)

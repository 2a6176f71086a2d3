"""Read the stored tables a job works on.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Columns that a job doesn't use aren't read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from timberline.schema import MACHINE_TYPE, REPORT_SCHEMA, machine_part


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_harvest_reports(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """The stored report table with the fixed report schema (no inference).

    With ``fields``, ``Machine`` has only these, such as ``Stem.HarvestDate``.
    Spark doesn't prune fields that a job tests inside a list's elements, so a
    job that needs few of them names them here.
    """
    machine = T.StructField("Machine", machine_part(*fields) if fields else MACHINE_TYPE)
    schema = T.StructType([machine if f.name == "Machine" else f for f in REPORT_SCHEMA.fields])
    return spark.read.schema(schema).parquet(table_path(tables_dir, "harvest_reports"))

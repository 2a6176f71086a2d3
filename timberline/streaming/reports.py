"""Streams over stored report rows: worksite summary and daily intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from timberline.functions.stems import stem_digest
from timberline.operators import reports as R
from timberline.operators import worksites as W
from timberline.operators.audits import utc_date
from timberline.schema import REPORT_SCHEMA
from timberline.streaming import sinks

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stems", T.LongType()),
    ]
)

INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("reports", T.LongType()),
        T.StructField("valid_reports", T.LongType()),
        T.StructField("stem_elements", T.LongType()),
    ]
)


def report_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report rows arriving as Parquet files in ``source_dir``, in file order."""
    reader = spark.readStream.schema(REPORT_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def worksite_summary_stream(reports: DataFrame) -> DataFrame:
    """Streaming worksite summary: distinct valid stems kept in state, counted per worksite.

    The state holds a digest of every distinct stem, three numbers whatever the
    stem's size, and has no watermark, so a stem re-sent months later is still
    recognised; use the RocksDB state store for large state.
    """
    stems = R.valid_stems(R.explode_stems(R.valid_reports(reports)))
    part = F.struct(*(F.col("stem")[name].alias(name) for name in W.SUMMARY_INPUT)).alias("stem")
    digested = stems.select("worksite_id", part, stem_digest("stem").alias("content"))
    return W.worksite_summary(digested.dropDuplicates(["worksite_id", "content"]))


def daily_intake_stream(reports: DataFrame) -> DataFrame:
    """Reports, valid reports and stem elements received per UTC day."""
    valid = R.is_valid_report(F.col("Machine"))
    return (
        reports.select(
            utc_date(F.col("received_at")).alias("day"),
            valid.alias("valid"),
            F.when(valid, F.size(F.col("Machine")["Stem"])).alias("stems"),
        )
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if("valid").alias("valid_reports"),
            F.coalesce(F.sum("stems"), F.lit(0)).cast("bigint").alias("stem_elements"),
        )
    )


def _start(result: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool, keys: list[str]) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("update")
        .foreachBatch(sinks.current_writer(table_dir, result.schema, keys))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_worksite_summary(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the worksite summary in ``table_dir`` current as reports land in ``source_dir``."""
    stream = worksite_summary_stream(report_stream(spark, source_dir, max_files_per_trigger))
    return _start(stream, table_dir, checkpoint_dir, available_now, ["id"])


def start_daily_intake(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-day intake counts in ``table_dir`` current as reports land."""
    stream = daily_intake_stream(report_stream(spark, source_dir, max_files_per_trigger))
    return _start(stream, table_dir, checkpoint_dir, available_now, ["day"])


def read_worksite_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current worksite summary written by :func:`start_worksite_summary`."""
    return sinks.read_current(spark, table_dir, SUMMARY_SCHEMA, ["id"])


def read_daily_intake(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current daily intake written by :func:`start_daily_intake`."""
    return sinks.read_current(spark, table_dir, INTAKE_SCHEMA, ["day"])

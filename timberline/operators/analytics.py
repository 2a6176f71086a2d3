"""Distributions and rankings over stems and logs.

All of these aggregate with Spark's partial (map-side) aggregation, so a
worksite or species that holds a large share of the rows is combined inside
each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timberline.functions.species import normalize_species_column
from timberline.operators.reports import by_content


def _label() -> Column:
    return normalize_species_column("SpeciesGroupName").alias("label")


def top_worksites_by_volume(measures: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` worksites with the largest summed volume, ranked 1..n.

    Worksites with a null volume are never chosen; ties go to the smaller id.
    The ranking is a top-k (each task keeps its best ``n``), not a full sort.
    """
    totals = (
        measures.groupBy("worksite_id")
        .agg(F.sum("Volume").alias("volume"), F.count(F.lit(1)).alias("stems"))
        .filter(F.col("volume").isNotNull())
    )
    top = totals.orderBy(F.col("volume").desc(), F.col("worksite_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("volume").desc(), F.col("worksite_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "worksite_id", "volume", "stems")


def dbh_class_distribution(attached: DataFrame, width: int = 20) -> DataFrame:
    """Stem count, volume and mean length per DBH class of ``width`` mm and label."""
    dbh_class = (F.floor(F.col("DBH") / width) * width).cast("bigint")
    return (
        attached.select(_label(), dbh_class.alias("dbh_class"), "Volume", "Length")
        .groupBy("label", "dbh_class")
        .agg(
            F.count(F.lit(1)).alias("stems"),
            F.sum("Volume").alias("volume"),
            F.avg("Length").alias("mean_length"),
        )
    )


def log_length_distribution(logs: DataFrame) -> DataFrame:
    """Logs, volume and distinct stems per log position and length."""
    return logs.groupBy("log_no", "log_length").agg(
        F.count(F.lit(1)).alias("logs"),
        F.sum("volume").alias("volume"),
        F.count_distinct(F.struct("worksite_id", "stem_key")).alias("stems"),
    )


def stem_grid_density(measures: DataFrame, cell: float = 0.1) -> DataFrame:
    """Stems, volume and worksites per grid cell of ``cell`` degrees.

    Input: stem measures with ``latitude`` and ``longitude``. Cells are
    ``floor(value / cell) * cell`` as one-decimal numbers.
    """
    scale = round(1 / cell)

    def snap(c: str) -> Column:
        return (F.floor(F.col(c) * scale) / scale).cast("decimal(4,1)")

    return (
        measures.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(snap("latitude").alias("cell_lat"), snap("longitude").alias("cell_lon"), "Volume", "worksite_id")
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count(F.lit(1)).alias("stems"),
            F.sum("Volume").alias("volume"),
            F.count_distinct("worksite_id").alias("worksites"),
        )
    )


def monthly_harvest_volume(attached: DataFrame) -> DataFrame:
    """Stems, volume and worksites per harvest month and label.

    Input: attached stems with ``harvest_date``; a null date is its own month.
    """
    return (
        attached.select(
            F.trunc("harvest_date", "month").alias("month"), _label(), "Volume", "worksite_id"
        )
        .groupBy("month", "label")
        .agg(
            F.count(F.lit(1)).alias("stems"),
            F.sum("Volume").alias("volume"),
            F.count_distinct("worksite_id").alias("worksites"),
        )
    )


def worksite_species_volume(attached: DataFrame) -> DataFrame:
    """Stems, volume and mean DBH per worksite and label."""
    return (
        attached.select("worksite_id", _label(), "Volume", "DBH")
        .groupBy("worksite_id", "label")
        .agg(
            F.count(F.lit(1)).alias("stems"),
            F.sum("Volume").alias("volume"),
            F.avg("DBH").alias("mean_dbh"),
        )
    )


def worksite_volume_by_category(stems: DataFrame) -> DataFrame:
    """Volume, entry count and stem count per worksite and volume category.

    Each stem is reduced in place to one row per category it holds (its own
    sum and entry count), so counting stems needs no distinct over the whole
    stem value.
    """
    logs = F.col("stem")["SingleTreeProcessedStem"]["Log"]
    entries = F.flatten(F.transform(logs, lambda log: F.coalesce(log["LogVolume"], F.array().cast(
        "array<struct<_VALUE:double,_logVolumeCategory:string>>"))))
    per_stem = stems.select("worksite_id", entries.alias("entries")).select(
        "worksite_id",
        "entries",
        F.explode(F.array_distinct(F.transform("entries", lambda e: e["_logVolumeCategory"]))).alias(
            "category"
        ),
    )

    def of_category(e: Column) -> Column:
        return e["_logVolumeCategory"].eqNullSafe(F.col("category"))

    values = F.filter(
        F.transform(F.filter("entries", of_category), lambda e: e["_VALUE"]), lambda v: v.isNotNull()
    )
    per_stem = per_stem.select(
        "worksite_id",
        "category",
        F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, v: a + v)).alias("volume"),
        F.size(F.filter("entries", of_category)).alias("entries"),
    )
    return per_stem.groupBy("worksite_id", "category").agg(
        F.sum("volume").alias("volume"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.count(F.lit(1)).alias("stems"),
    )


def approx_distinct_stems(exploded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stem keys per worksite, over all occurrences."""
    return (
        exploded.filter(F.col("stem").isNotNull())
        .groupBy("worksite_id")
        .agg(F.approx_count_distinct(F.col("stem")["StemKey"], rsd).alias("approx_keys"))
    )


def approx_dbh_quantiles(attached: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate DBH quartiles per label; rank error at most ``stems / accuracy``."""
    q = F.percentile_approx("DBH", [0.25, 0.5, 0.75], accuracy)
    return (
        attached.filter(F.col("DBH").isNotNull())
        .select(_label(), "DBH")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("stems"), q.alias("q"))
        .select(
            "label",
            "stems",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
        )
    )


def worksite_daily_production(measures: DataFrame) -> DataFrame:
    """Stems and volume per worksite and harvest day; stems without a date share a null day."""
    return measures.groupBy("worksite_id", F.col("harvest_date").alias("day")).agg(
        F.count(F.lit(1)).alias("stems"), F.sum("Volume").alias("volume")
    )


def log_diameter_classes(logs: DataFrame, width: int = 20) -> DataFrame:
    """Logs and volume per class of ``width`` mm of top diameter and measured log length."""
    top_class = (F.floor(F.col("top_diameter") / width) * width).cast("bigint")
    return logs.groupBy(top_class.alias("top_class"), "log_length").agg(
        F.count(F.lit(1)).alias("logs"), F.sum("volume").alias("volume")
    )


def first_senders(stems: DataFrame) -> DataFrame:
    """Distinct stems with the file of the earliest-received report that has them (ties: lowest id)."""
    return (
        by_content(stems).groupBy("worksite_id", "content", "stem")
        .agg(F.min(F.struct("received_at", "report_id", "source_file")).alias("first"))
        .select("worksite_id", "stem", F.col("first.source_file").alias("source_file"))
    )


def machine_production(volumes: DataFrame) -> DataFrame:
    """Production per machine and month; a machine is the folder that directly holds its report files."""
    folder = F.regexp_extract("source_file", r"([^/]+)/[^/]*$", 1)
    return volumes.groupBy(
        F.when(folder != "", folder).alias("machine"), F.trunc("harvest_date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("stems"),
        F.sum("Volume").alias("volume"),
        F.countDistinct("worksite_id").alias("worksites"),
        F.countDistinct("harvest_date").alias("active_days"),
    )

"""Per-stem and per-log measures.

Stem measures are array expressions inside each stem row: no explode, no
regrouping, no shuffle. Log-level tables are produced with ``posexplode`` so
the position along the stem is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberline.functions import stems as S
from timberline.operators.reports import gathered
from timberline.schema import BUTT_OB, BUTT_UB, TOP_OB, TOP_UB, UNDER_BARK

LENGTH_MODES = ("total", "first_log")

# Extra per-stem columns that measure tables can carry along.
_EXTRA = {
    "harvest_date": lambda s: s["HarvestDate"],
    "latitude": lambda s: S.first_coordinate(s)["Latitude"]["_VALUE"],
    "longitude": lambda s: S.first_coordinate(s)["Longitude"]["_VALUE"],
}


def stem_measures(
    stems: DataFrame,
    length: str = "total",
    category: str = UNDER_BARK,
    extra: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Length, volume, DBH and species key of each stem with a volume entry.

    Input: distinct valid stems ``(worksite_id, stem)``. Stems without any
    volume entry of ``category`` are left out. ``Volume`` sums the non-null
    entry values over all logs (null if all are null). With
    ``length="total"`` ``Length`` sums the measured log lengths; with
    ``length="first_log"`` it is the first log's length times the number of
    entries, a formula that some harvest applications store, so extracts can
    be compared with theirs. ``extra`` may add ``harvest_date``, ``latitude`` and
    ``longitude`` (from the first coordinate); ``keep`` columns pass through.
    """
    if length not in LENGTH_MODES:
        raise ValueError(f"length must be one of {LENGTH_MODES}, not {length!r}")
    stem = F.col("stem")
    length_col = (
        S.stem_total_length(stem) if length == "total" else S.first_log_length(stem, category)
    )
    unknown = [e for e in extra if e not in _EXTRA]
    if unknown:
        raise ValueError(f"unknown extra columns {unknown}")
    return stems.filter(S.m3sub_entry_count(stem, category) > 0).select(
        "worksite_id",
        stem["StemKey"].alias("stem_key"),
        length_col.alias("Length"),
        S.stem_volume(stem, category).alias("Volume"),
        stem["SingleTreeProcessedStem"]["DBH"].alias("DBH"),
        stem["SpeciesGroupKey"].alias("species_key"),
        *[_EXTRA[e](stem).alias(e) for e in extra],
        *keep,
    )


def distinct_stem_measures(
    stems: DataFrame, length: str = "total", category: str = UNDER_BARK, extra: Sequence[str] = ()
) -> DataFrame:
    """:func:`stem_measures` of the distinct stems among valid stem occurrences.

    Stems are measured first and told apart by a digest of their content, so
    the shuffle that removes repeats carries a few numbers for each stem.
    """
    digested = stems.withColumn("content", S.stem_digest("stem"))
    measures = stem_measures(digested, length, category, extra, keep=("content",))
    return gathered(measures, "worksite_id", "content").distinct().drop("content")


def log_part(volumes: Sequence[str] = (), diameters: Sequence[str] = ()) -> Column:
    """The part of a ``stem`` that measures of its logs need: keys, lengths, and entries of these categories.

    It has the layout of the whole stem, so the functions below take either.
    """

    def measured(log: Column) -> Column:
        size = log["LogMeasurement"]
        entries = F.filter(log["LogVolume"], lambda e: e["_logVolumeCategory"].isin(*volumes))
        across = F.filter(size["LogDiameter"], lambda d: d["_logDiameterCategory"].isin(*diameters))
        lengths = [size["LogLength"].alias("LogLength"), *([across.alias("LogDiameter")] if diameters else [])]
        return F.struct(*([entries.alias("LogVolume")] if volumes else []), F.struct(*lengths).alias("LogMeasurement"))

    stem = F.col("stem")
    logs = F.transform(stem["SingleTreeProcessedStem"]["Log"], measured)
    return F.struct(
        stem["StemKey"].alias("StemKey"),
        stem["SpeciesGroupKey"].alias("SpeciesGroupKey"),
        F.struct(logs.alias("Log")).alias("SingleTreeProcessedStem"),
    )


def _logs(stems: DataFrame) -> DataFrame:
    """One row per ``Log`` element (null elements included) with 1-based position."""
    return stems.select(
        "worksite_id",
        F.col("stem"),
        F.posexplode(F.col("stem")["SingleTreeProcessedStem"]["Log"]).alias("pos", "log"),
    ).withColumn("log_no", (F.col("pos") + 1).cast("int"))


def log_volumes(stems: DataFrame, category: str = UNDER_BARK) -> DataFrame:
    """One row per log volume entry of ``category`` (exact, case-sensitive).

    Output: ``worksite_id, stem_key, log_no, volume, log_length``; a log with
    two entries of the category gives two rows, and a null value stays null.
    """
    logs = _logs(stems)
    entries = logs.select(
        "worksite_id",
        F.col("stem")["StemKey"].alias("stem_key"),
        "log_no",
        F.col("log")["LogMeasurement"]["LogLength"].alias("log_length"),
        F.explode(S.log_volume_entries(F.col("log"), category)).alias("entry"),
    )
    return entries.select(
        "worksite_id",
        "stem_key",
        "log_no",
        F.col("entry")["_VALUE"].alias("volume"),
        "log_length",
    )


def log_dataset(stems: DataFrame, category: str = UNDER_BARK) -> DataFrame:
    """One row per log: position from the butt, length and volume of ``category``."""
    logs = _logs(stems)
    return logs.select(
        "worksite_id",
        F.col("stem")["StemKey"].alias("stem_key"),
        "log_no",
        F.col("log")["LogMeasurement"]["LogLength"].alias("log_length"),
        S.log_volume(F.col("log"), category).alias("volume"),
        F.col("stem")["SpeciesGroupKey"].alias("species_key"),
    )


def stem_volumes(stems: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Harvest date and under-bark volume of every stem, also of those without a volume (null)."""
    stem = F.col("stem")
    return stems.select(
        "worksite_id",
        stem["HarvestDate"].alias("harvest_date"),
        S.stem_volume(stem, UNDER_BARK).alias("Volume"),
        *keep,
    )


def log_tops(stems: DataFrame) -> DataFrame:
    """Top diameter under bark, length and under-bark volume of every log."""
    log = F.col("log")
    return _logs(stems).select(
        S.log_diameter(log, TOP_UB).alias("top_diameter"),
        log["LogMeasurement"]["LogLength"].alias("log_length"),
        S.log_volume(log, UNDER_BARK).alias("volume"),
    )


def bark_measures(stems: DataFrame) -> DataFrame:
    """Under- and over-bark butt and top diameters and volumes per stem.

    Butt diameters come from the first log, top diameters from the last; a
    missing log, measurement or category entry gives null.
    """
    stem = F.col("stem")
    logs = stem["SingleTreeProcessedStem"]["Log"]
    first = F.get(logs, 0)
    last = F.get(logs, F.size(logs) - 1)
    return stems.select(
        "worksite_id",
        stem["StemKey"].alias("stem_key"),
        S.log_diameter(first, BUTT_UB).alias("butt_ub"),
        S.log_diameter(first, BUTT_OB).alias("butt_ob"),
        S.log_diameter(last, TOP_UB).alias("top_ub"),
        S.log_diameter(last, TOP_OB).alias("top_ob"),
        S.stem_volume(stem, "m3sub").alias("volume_ub"),
        S.stem_volume(stem, "m3sob").alias("volume_ob"),
    )


def stem_taper(stems: DataFrame) -> DataFrame:
    """Under-bark diameter loss per metre of stem, from butt to top.

    ``taper_mm_per_m`` is (first log's butt diameter - last log's top
    diameter) divided by the total measured length in metres; null when a
    diameter is missing or the length is not positive.
    """
    stem = F.col("stem")
    logs = stem["SingleTreeProcessedStem"]["Log"]
    butt = S.log_diameter(F.get(logs, 0), BUTT_UB)
    top = S.log_diameter(F.get(logs, F.size(logs) - 1), TOP_UB)
    length = S.stem_total_length(stem)
    taper = F.when(length > 0, (butt - top) / (length / F.lit(100.0)))
    return stems.select(
        "worksite_id",
        stem["StemKey"].alias("stem_key"),
        butt.alias("butt_ub"),
        top.alias("top_ub"),
        length.alias("length_cm"),
        taper.alias("taper_mm_per_m"),
    )

"""Expressions over one report or one stem struct.

Stem measures are computed with higher-order array functions inside each stem,
so they need no explode and no shuffle. Array sums skip null values explicitly:
Spark's ``aggregate`` would turn the whole sum null on one null element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timberline.schema import LOG_TYPE, UNDER_BARK

_VOLUME_ENTRY = LOG_TYPE["LogVolume"].dataType
_DIAMETER_ENTRY = LOG_TYPE["LogMeasurement"].dataType["LogDiameter"].dataType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_text(value: Column | str) -> Column:
    """A nested value's JSON text, nulls written out and negative zeros as zeros.

    Values with one text are equal in every nested field, as Spark compares them.
    """
    text = F.to_json(_col(value), {"ignoreNullFields": "false"})
    for end in (",", "}"):
        text = F.replace(text, F.lit(f":-0.0{end}"), F.lit(f":0.0{end}"))
    return text


def content_digest(value: Column | str) -> Column:
    """SHA-256 of :func:`content_text`: compares rows without sending their content over the network."""
    return F.sha2(content_text(value), 256)


def _has_gaps(values: Column, absent: Column) -> Column:
    """Whether a list is null or has null elements: only then is it unknown if it holds an ``absent`` value."""
    return F.array_contains(values, absent).isNull()


def stem_digest(stem: Column | str) -> Column:
    """Numbers that are equal for stems equal in every nested field, and only for them.

    Spark's hash passes over nulls, so it tells stems apart by their values but not
    by which fields hold them. Where fields within a stem's lists are null, its text
    is hashed too; most stems have no such gaps, and texts are slow to make.
    """
    s = _col(stem)
    logs = s["SingleTreeProcessedStem"]["Log"]
    volumes, diameters = F.flatten(logs["LogVolume"]), F.flatten(logs["LogMeasurement"]["LogDiameter"])
    number, real, word = F.lit(-(2**63)).cast("long"), F.lit(-1.7e308), F.lit("\x01")
    gaps = (
        _has_gaps(s["StemCoordinates"]["Latitude"]["_VALUE"], real)
        | _has_gaps(s["StemCoordinates"]["Longitude"]["_VALUE"], real)
        | _has_gaps(logs["LogMeasurement"]["LogLength"], number)
        | _has_gaps(volumes["_VALUE"], real)
        | _has_gaps(volumes["_logVolumeCategory"], word)
        | _has_gaps(diameters["_VALUE"], number)
        | _has_gaps(diameters["_logDiameterCategory"], word)
    )
    single = [s["StemKey"], s["SpeciesGroupKey"], s["SingleTreeProcessedStem"]["DBH"], s["HarvestDate"]]
    nulls = sum((F.when(x.isNull(), 1 << i).otherwise(0) for i, x in enumerate(single)), F.lit(0))
    return F.struct(
        F.xxhash64(s).alias("values"),
        F.xxhash64(nulls, s).alias("places"),
        F.when(gaps, F.xxhash64(content_text(s))).alias("text"),
    )


def worksite_id_of(object_definition: Column | str) -> Column:
    """The worksite id of a report: its first object's ``ObjectUserID`` text."""
    return F.get(_col(object_definition), 0)["ObjectUserID"]["_VALUE"]


def is_valid_stem(stem: Column | str) -> Column:
    """Single-tree processed, with coordinates, and a measured first log."""
    s = _col(stem)
    processed = s["SingleTreeProcessedStem"]
    return F.coalesce(
        s.isNotNull()
        & (F.size(s["StemCoordinates"]) > 0)
        & processed.isNotNull()
        & F.get(processed["Log"], 0)["LogMeasurement"].isNotNull(),
        F.lit(False),
    )


def first_coordinate(stem: Column | str) -> Column:
    """The first ``StemCoordinates`` element (null when there is none)."""
    return F.get(_col(stem)["StemCoordinates"], 0)


def _logs(stem: Column | str) -> Column:
    return _col(stem)["SingleTreeProcessedStem"]["Log"]


def _sum_non_null(values: Column, zero: Column) -> Column:
    """Sum of the non-null elements; null when there are none, as SQL ``sum``."""
    present = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(present) > 0, F.aggregate(present, zero, lambda acc, v: acc + v))


def log_volume_entries(log: Column, category: str = UNDER_BARK) -> Column:
    """A log's ``LogVolume`` entries whose category equals ``category`` exactly."""
    return F.coalesce(
        F.filter(log["LogVolume"], lambda e: e["_logVolumeCategory"] == F.lit(category)),
        F.array().cast(_VOLUME_ENTRY),
    )


def stem_volume_entries(stem: Column | str, category: str = UNDER_BARK) -> Column:
    """All volume entries of one category over every log of a stem."""
    return F.flatten(F.transform(_logs(stem), lambda log: log_volume_entries(log, category)))


def log_volume(log: Column, category: str = UNDER_BARK) -> Column:
    """Sum of one log's non-null volumes of a category; null if none."""
    return _sum_non_null(
        F.transform(log_volume_entries(log, category), lambda e: e["_VALUE"]), F.lit(0.0)
    )


def stem_volume(stem: Column | str, category: str = UNDER_BARK) -> Column:
    """Sum of a stem's non-null volumes of a category over all logs; null if none."""
    return _sum_non_null(
        F.transform(stem_volume_entries(stem, category), lambda e: e["_VALUE"]), F.lit(0.0)
    )


def m3sub_entry_count(stem: Column | str, category: str = UNDER_BARK) -> Column:
    """Number of volume entries of a category over all logs, null values included."""
    return F.size(stem_volume_entries(stem, category))


def stem_total_length(stem: Column | str) -> Column:
    """Sum of the measured log lengths of a stem; null if no log is measured."""
    return _sum_non_null(
        F.transform(_logs(stem), lambda log: log["LogMeasurement"]["LogLength"]),
        F.lit(0).cast(T.LongType()),
    )


def first_log_length(stem: Column | str, category: str = UNDER_BARK) -> Column:
    """First log's length times the number of volume entries of a category."""
    first = F.get(_logs(stem), 0)["LogMeasurement"]["LogLength"]
    return first * m3sub_entry_count(stem, category).cast(T.LongType())


def log_diameter(log: Column, category: str) -> Column:
    """The ``_VALUE`` of a log's first diameter entry of a category, or null."""
    entries = F.filter(
        log["LogMeasurement"]["LogDiameter"],
        lambda d: d["_logDiameterCategory"] == F.lit(category),
    )
    return F.get(entries, 0)["_VALUE"]

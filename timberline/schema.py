"""Schema of a parsed harvest production report.

One row per ``HarvestedProduction`` element. Field names follow Spark's XML
reader: element text lands in ``_VALUE`` and an attribute ``x`` in ``_x``.
The types are built in Python so that the schema is available before any
Spark session exists.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _value(data_type: T.DataType) -> T.StructType:
    """An element whose text is its only content."""
    return T.StructType([T.StructField("_VALUE", data_type)])


def _measured(value_type: T.DataType, attribute: str) -> T.StructType:
    """An element with text and one category attribute."""
    return T.StructType(
        [T.StructField("_VALUE", value_type), T.StructField("_" + attribute, T.StringType())]
    )


# The twelve fields a complete species definition carries.
SPECIES_FIELDS = (
    "SpeciesGroupKey",
    "SpeciesGroupName",
    "BarkFunction",
    "ButtEndProfileExtrapolation",
    "DBHHeight",
    "Grades",
    "SpeciesGroupInfo",
    "SpeciesGroupModificationDate",
    "SpeciesGroupPresentationOrder",
    "SpeciesGroupUserID",
    "SpeciesGroupVersion",
    "StemTypeDefinition",
)

SPECIES_TYPE = T.StructType(
    [T.StructField("SpeciesGroupKey", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in SPECIES_FIELDS[1:]]
)

LOG_TYPE = T.StructType(
    [
        T.StructField("LogVolume", T.ArrayType(_measured(T.DoubleType(), "logVolumeCategory"))),
        T.StructField(
            "LogMeasurement",
            T.StructType(
                [
                    T.StructField("LogLength", T.LongType()),
                    T.StructField(
                        "LogDiameter",
                        T.ArrayType(_measured(T.LongType(), "logDiameterCategory")),
                    ),
                ]
            ),
        ),
    ]
)

STEM_TYPE = T.StructType(
    [
        T.StructField("StemKey", T.LongType()),
        T.StructField("SpeciesGroupKey", T.LongType()),
        T.StructField(
            "StemCoordinates",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("Latitude", _value(T.DoubleType())),
                        T.StructField("Longitude", _value(T.DoubleType())),
                    ]
                )
            ),
        ),
        T.StructField(
            "SingleTreeProcessedStem",
            T.StructType(
                [T.StructField("DBH", T.LongType()), T.StructField("Log", T.ArrayType(LOG_TYPE))]
            ),
        ),
        T.StructField("HarvestDate", T.DateType()),
    ]
)

MACHINE_TYPE = T.StructType(
    [
        T.StructField(
            "ObjectDefinition",
            T.ArrayType(T.StructType([T.StructField("ObjectUserID", _value(T.StringType()))])),
        ),
        T.StructField("SpeciesGroupDefinition", T.ArrayType(SPECIES_TYPE)),
        T.StructField("Stem", T.ArrayType(STEM_TYPE)),
    ]
)

# Row layout of the stored report table.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("Machine", MACHINE_TYPE, True),
    ]
)


def machine_part(*paths: str) -> T.StructType:
    """The structure of ``Machine`` with only the named fields, such as ``Stem.HarvestDate``."""
    return _part(MACHINE_TYPE, [path.split(".") for path in paths])


def _part(data_type: T.DataType, paths: list[list[str]]) -> T.DataType:
    if [] in paths:
        return data_type
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_part(data_type.elementType, paths))
    inner = {f.name: [p[1:] for p in paths if p[0] == f.name] for f in data_type.fields}
    return T.StructType(
        [T.StructField(f.name, _part(f.dataType, inner[f.name])) for f in data_type.fields if inner[f.name]]
    )


# Volume categories: solid cubic metres under bark and over bark.
UNDER_BARK = "m3sub"
OVER_BARK = "m3sob"

# Log diameter categories of a StanForD log measurement.
BUTT_UB, BUTT_OB, TOP_UB, TOP_OB = "Butt ub", "Butt ob", "Top ub", "Top ob"

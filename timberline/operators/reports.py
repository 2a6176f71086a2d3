"""Report- and stem-level filters: validation, explode and deduplication.

The stem table these operators build, ``(worksite_id, stem)`` with ``stem`` the
whole ``Machine.Stem`` element, is the shared intermediate of every extraction.
Deduplication is the one shuffle of stem rows; it hashes the whole
``(worksite_id, stem)`` key, so a worksite that holds a large share of all
stems still spreads over every reducer. Stems are sent before they are compared:
the tasks that read reports, which may each read a very large file, hold none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberline.functions.stems import is_valid_stem, stem_digest, worksite_id_of
from timberline.schema import SPECIES_FIELDS

REPORT_PARTS = ("Stem", "ObjectDefinition", "SpeciesGroupDefinition")

#: Up to so many partitions, a task that deals rows out writes each at once instead of holding them to sort them.
UNSORTED_PARTITIONS = 200


def report_worksite_id(reports: DataFrame) -> Column:
    """Worksite id of a raw report row (its first ``ObjectUserID``)."""
    return worksite_id_of(reports["Machine"]["ObjectDefinition"])


def is_valid_report(machine: Column) -> Column:
    """A report with stems, a species list and a non-null first worksite id."""
    return F.coalesce(
        machine.isNotNull()
        & (F.size(machine["Stem"]) > 0)
        & (F.size(machine["SpeciesGroupDefinition"]) > 0)
        & worksite_id_of(machine["ObjectDefinition"]).isNotNull(),
        F.lit(False),
    )


def valid_reports(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Reports that can contribute stems, projected to their three used parts.

    Keeps rows whose ``Machine`` is present, has a non-empty ``Stem`` and
    ``SpeciesGroupDefinition`` list and a non-null first worksite id (an empty
    or blank id counts as present). Output: ``report_id``, the ``keep``
    columns, then ``Stem``, ``ObjectDefinition`` and ``SpeciesGroupDefinition``
    unchanged. Re-sent copies are all kept.
    """
    machine = F.col("Machine")
    return reports.filter(is_valid_report(machine)).select(
        "report_id", *keep, *[machine[p].alias(p) for p in REPORT_PARTS]
    )


def complete_species_reports(valid: DataFrame, strict: bool = False) -> DataFrame:
    """Valid reports whose species definitions are complete.

    By default only the presence of a non-empty definition list is required,
    whatever nulls its elements hold. With ``strict=True`` every element must
    carry all twelve species fields non-null (an empty string is present).
    """
    defs = F.col("SpeciesGroupDefinition")
    present = F.coalesce(F.size(defs) > 0, F.lit(False))
    if not strict:
        return valid.filter(present)

    def complete(d: Column) -> Column:
        cond = d.isNotNull()
        for name in SPECIES_FIELDS:
            cond = cond & d[name].isNotNull()
        return cond

    return valid.filter(present & F.coalesce(F.forall(defs, complete), F.lit(False)))


def explode_stems(valid: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per ``Stem`` element of each valid report.

    Every stem belongs to the report's first worksite id, however many objects
    the report names. Null elements give rows with a null ``stem``.
    """
    return valid.select(
        "report_id",
        *keep,
        worksite_id_of("ObjectDefinition").alias("worksite_id"),
        F.explode("Stem").alias("stem"),
    )


def valid_stems(stems: DataFrame) -> DataFrame:
    """Stems that are single-tree processed, positioned and first-log measured."""
    return stems.filter(is_valid_stem("stem"))


def gathered(stems: DataFrame, *columns: str) -> DataFrame:
    """The same rows with equal ``columns`` in one partition, so that grouping by these, or more, sends none again."""
    most = int(stems.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stems.repartition(UNSORTED_PARTITIONS, *columns) if most > UNSORTED_PARTITIONS else stems.repartition(*columns)


def by_content(stems: DataFrame) -> DataFrame:
    """Stems with a hash of their ``content``, equal ones in one partition; group by ``worksite_id, content, stem``."""
    return gathered(stems.withColumn("content", F.xxhash64("stem")), "worksite_id", "content")


def dedup_stems(stems: DataFrame) -> DataFrame:
    """Distinct ``(worksite_id, stem)`` pairs over the whole nested stem value.

    Stems equal in every nested field (nulls equal, lists in order) collapse to
    one row; versions of one ``StemKey`` that differ in any field all stay.
    """
    return by_content(stems.select("worksite_id", "stem")).distinct().drop("content")


def select_worksites(df: DataFrame, ids: Sequence[str] | None, column: str = "worksite_id") -> DataFrame:
    """Rows whose worksite id equals one of ``ids`` exactly.

    Matching is case-, space- and code-point exact. An empty list keeps
    nothing; ``None`` keeps everything.
    """
    if ids is None:
        return df
    wanted = [i for i in ids if i is not None]
    if not wanted:
        return df.filter(F.lit(False))
    return df.filter(F.col(column).isin(wanted))


def select_report_worksites(reports: DataFrame, ids: Sequence[str] | None) -> DataFrame:
    """Keep raw reports of the given worksites, before anything is exploded.

    A report's stems all carry its first worksite id, so selecting reports is
    the same as selecting their stems, and it prunes the scan much earlier.
    """
    if ids is None:
        return reports
    wanted = [i for i in ids if i is not None]
    if not wanted:
        return reports.filter(F.lit(False))
    return reports.filter(report_worksite_id(reports).isin(wanted))


def valid_stem_occurrences(reports: DataFrame) -> DataFrame:
    """Raw reports to valid stems, as often as they were sent."""
    return valid_stems(explode_stems(valid_reports(reports)))


def distinct_valid_stems(
    reports: DataFrame,
    worksites: Sequence[str] | None = None,
    fields: Sequence[str] | None = None,
    part: Column | None = None,
) -> DataFrame:
    """Raw reports to distinct valid stems: the standard extraction front end.

    With ``fields``, ``stem`` has only these; with ``part``, it is that part of the
    ``stem`` column. Stems are still told apart by their whole content, but only a
    digest of it is shuffled.
    """
    stems = valid_stem_occurrences(select_report_worksites(reports, worksites))
    if fields is not None:
        part = F.struct(*(F.col("stem")[name].alias(name) for name in fields))
    if part is None:
        return dedup_stems(stems)
    parts = stems.select("worksite_id", part.alias("stem"), stem_digest("stem").alias("content"))
    return gathered(parts, "worksite_id", "content").distinct().drop("content")

"""The stem register: which version of a stem holds, and since when.

A harvester sends a stem again when its measures were corrected, and whole reports
are sent again by mistake. A version of a stem therefore counts from the first
report that brought it: sending an old report once more never brings back an old
version, and makes nothing newer than it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timberline.functions import stems as S
from timberline.operators.reports import valid_reports
from timberline.schema import UNDER_BARK

VALUES = ["harvest_date", "Length", "Volume", "DBH", "species_key"]


def stem_occurrences(reports: DataFrame) -> DataFrame:
    """Every valid stem of every valid report, as often as it was sent.

    ``arrival`` orders occurrences: by receipt, report and place in the report.
    ``content`` is equal for equal stems only; ``VALUES`` are what the register
    keeps of a stem. Whole stems don't leave their task.
    """
    stem = F.col("stem")
    return (
        valid_reports(reports, keep=("received_at",))
        .select(
            "report_id",
            "received_at",
            S.worksite_id_of("ObjectDefinition").alias("worksite_id"),
            F.posexplode("Stem").alias("place", "stem"),
        )
        .where(S.is_valid_stem("stem"))
        .select(
            "worksite_id",
            stem["StemKey"].alias("stem_key"),
            S.stem_digest("stem").alias("content"),
            F.struct("received_at", "report_id", "place").alias("arrival"),
            stem["HarvestDate"].alias("harvest_date"),
            S.stem_total_length("stem").alias("Length"),
            S.stem_volume("stem", UNDER_BARK).alias("Volume"),
            stem["SingleTreeProcessedStem"]["DBH"].alias("DBH"),
            stem["SpeciesGroupKey"].alias("species_key"),
        )
    )


def stem_versions(occurrences: DataFrame) -> DataFrame:
    """One row per distinct stem of a worksite, with its first ``arrival``.

    All versions of a stem end up in one partition, so that later steps by
    ``worksite_id, stem_key, alone`` need no further shuffle. A stem without a key
    has no other versions; ``alone`` is its content, which also spreads such stems.
    """
    keyed = occurrences.withColumn("alone", F.when(F.col("stem_key").isNull(), F.col("content")))
    return (
        keyed.repartition("worksite_id", "stem_key", "alone")
        .groupBy("worksite_id", "stem_key", "alone", "content")
        .agg(F.min("arrival").alias("arrival"), *(F.first(name).alias(name) for name in VALUES))
    )


def current_stems(versions: DataFrame) -> DataFrame:
    """Each stem once, in the version that arrived last, with the number of its versions."""
    newest = F.max_by(F.struct(*VALUES), "arrival").alias("newest")
    return (
        versions.groupBy("worksite_id", "stem_key", "alone")
        .agg(F.count(F.lit(1)).alias("versions"), F.max("arrival").alias("arrival"), newest)
        .select("worksite_id", "stem_key", "versions", F.col("arrival.received_at").alias("received_at"), "newest.*")
    )


def _month_of(instant: Column) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def volume_restatements(versions: DataFrame, reports: DataFrame) -> DataFrame:
    """Stems and volume of each harvest month as the register stood at the end of each month of receipt.

    A version enters the register in the month it arrived and leaves it in the month
    the next one did. Both are changes to one harvest month, so that adding up the
    changes gives every past state from one pass over the stems.
    ``reports``: valid reports with ``received_at``.
    """
    order = Window.partitionBy("worksite_id", "stem_key", "alone").orderBy("arrival")
    month = F.trunc("harvest_date", "month")
    held = versions.select(
        month.alias("harvest_month"),
        "Volume",
        _month_of(F.col("arrival.received_at")).alias("entered"),
        _month_of(F.lead("arrival").over(order)["received_at"]).alias("left"),
    ).where(~F.col("entered").eqNullSafe(F.col("left")))
    change = lambda month, sign: F.struct(F.col(month).alias("as_of"), F.lit(sign).alias("sign"))
    changes = held.select(
        "harvest_month", "Volume", F.explode(F.array(change("entered", 1), change("left", -1))).alias("change")
    ).where(F.col("change.as_of").isNotNull())
    sign, exact = F.col("change.sign"), F.col("Volume").try_cast("decimal(28,12)")
    monthly = changes.groupBy("harvest_month", F.col("change.as_of").alias("as_of")).agg(
        F.sum(sign).alias("stems"),
        # Exact sums: what leaves takes away exactly what entered.
        F.sum(F.when(sign > 0, exact).otherwise(-exact)).alias("volume"),
        F.sum(F.when(F.col("Volume").isNotNull(), sign)).alias("measured"),
    )
    span = reports.agg(_month_of(F.min("received_at")).alias("first"), _month_of(F.max("received_at")).alias("last"))
    months = span.where(F.col("first").isNotNull()).select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("as_of"))
    # A few rows for each pair of months: these tables grow with time, not with stems.
    grid = months.join(monthly.groupBy("harvest_month").agg(F.min("as_of").alias("since")), F.col("as_of") >= F.col("since"))
    changed = monthly.withColumnsRenamed({"harvest_month": "month", "as_of": "at"})
    upto = Window.partitionBy("harvest_month").orderBy("as_of")
    total = lambda name: F.sum(F.coalesce(name, F.lit(0))).over(upto)
    return grid.join(changed, F.col("harvest_month").eqNullSafe(F.col("month")) & (F.col("as_of") == F.col("at")), "left").select(
        "harvest_month",
        "as_of",
        total("stems").cast("bigint").alias("stems"),
        F.when(total("measured") > 0, total("volume").cast("double")).alias("volume"),
    )


def dataset_refresh_plan(requests: DataFrame, stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Which requested datasets are missing or outdated, and how many stems they lack.

    ``requests``: accepted requests; ``stored``: datasets in the store. Stems are
    counted per worksite and time of arrival first, so that a worksite that many
    requests select is joined as a few counts.
    """
    wanted = requests.join(stored.select("name", "last_modified"), "name", "left")
    arrivals = versions.groupBy("worksite_id", F.col("arrival.received_at").alias("received_at")).agg(F.count(F.lit(1)).alias("n"))
    lacking = (
        wanted.select("name", "last_modified", F.explode(F.array_distinct("worksites")).alias("worksite_id"))
        .join(arrivals, "worksite_id")
        .where(F.col("last_modified").isNull() | (F.col("received_at") > F.col("last_modified")))
        .groupBy("name")
        .agg(F.sum("n").alias("new_stems"))
    )
    new = F.coalesce("new_stems", F.lit(0)).cast("bigint")
    status = F.when(F.col("last_modified").isNull(), "missing").when(new > 0, "outdated").otherwise("current")
    return wanted.join(lacking, "name", "left").select("name", "request_id", "last_modified", new.alias("new_stems"), status.alias("status"))


def backlog_summary(stored: DataFrame, waiting: DataFrame) -> DataFrame:
    """Per worksite, the stems that stored reports hold, and those that only ``waiting`` reports add.

    Both are report tables; ``files`` counts the waiting files with a valid report of the worksite.
    """
    occurrences = stem_occurrences(stored).select("worksite_id", "content", "Volume", F.lit(True).alias("stored"))
    added = stem_occurrences(waiting).select("worksite_id", "content", "Volume", F.lit(False).alias("stored"))
    stems = occurrences.union(added).groupBy("worksite_id", "content", "Volume").agg(F.max("stored").alias("stored"))
    counts = stems.groupBy("worksite_id").agg(
        F.count_if("stored").alias("stored_stems"),
        F.count_if(~F.col("stored")).alias("new_stems"),
        F.sum(F.when(~F.col("stored"), F.col("Volume"))).alias("new_volume"),
    )
    named = valid_reports(waiting, keep=("source_file",)).select(S.worksite_id_of("ObjectDefinition").alias("worksite_id"), "source_file")
    files = named.groupBy("worksite_id").agg(F.count_distinct("source_file").alias("files"))
    return counts.join(files, "worksite_id", "left").select(
        F.col("worksite_id").alias("id"), "stored_stems", "new_stems", "new_volume", F.coalesce("files", F.lit(0)).cast("bigint").alias("files")
    )

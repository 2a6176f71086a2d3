"""Preference pairs as one shared prompt and two masked completions.

Only DataFrame functions are used, and no conversation is gathered into one row,
however long it is. Both sides of a pair are tables of turns. The longest common
prefix ends before the first turn in which the sides differ in role or text, or
which only one of them has. Its turns are rendered once, as the prompt; each
side's other turns are its completion, in which only the assistant's text is
marked for training. Joined in order, a pair's ``prompt`` and ``chosen``
parts give the whole chosen text, and likewise ``rejected``.

A side's turns are ordered by number, then role, then text, so that different turns
with one number all stay; in the result that is the order of ``turn``, ``header``
and ``body``. Only exact repeats of a turn are removed.

Sides that are equal have a prompt and no completion. A turn's null role is
written as ``user`` and a null text as an empty one; turns with a null number
come first, as number -1. Rows without ``pair_id`` are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The marks around a turn.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _turns(side: DataFrame, name: str) -> DataFrame:
    return side.where(F.col("pair_id").isNotNull()).select(
        "pair_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(name == "chosen").alias("chosen"),
        F.lit(name == "rejected").alias("rejected"),
    )


def preference_parts(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``pair_id``, ``part`` (prompt, chosen or rejected), ``turn``, ``header``, ``body``, ``footer`` and ``trained``.

    Both inputs have ``pair_id``, ``turn``, ``role`` and ``text``. A turn is
    rendered as its header, body and footer; ``trained`` says whether body and
    footer count in the loss. The header never does.
    """
    both = (
        _turns(chosen, "chosen")
        .union(_turns(rejected, "rejected"))
        .groupBy("pair_id", "turn", "role", "text")
        .agg(F.max("chosen").alias("chosen"), F.max("rejected").alias("rejected"))
        .withColumn("header", F.concat(F.lit(OPEN), "role", F.lit("\n")))
    )
    # Both sides are in one order, so they agree up to the first turn that only one of them has.
    place = F.struct("turn", "header", "text")
    split = both.where("chosen != rejected").groupBy("pair_id").agg(F.min(place).alias("split"))
    # A table of one row for each pair; its longest conversations are split by adaptive execution.
    shared = F.col("split").isNull() | (place < F.col("split"))
    apart = F.array(F.when(F.col("chosen"), F.lit("chosen")), F.when(F.col("rejected"), F.lit("rejected")))
    parts = F.when(shared, F.array(F.lit("prompt"))).otherwise(F.array_compact(apart))
    rows = both.join(split, "pair_id", "left").withColumn("part", F.explode(parts))
    return rows.select(
        "pair_id",
        "part",
        "turn",
        "header",
        F.col("text").alias("body"),
        F.lit(CLOSE).alias("footer"),
        ((F.col("part") != "prompt") & (F.col("role") == "assistant")).alias("trained"),
    )

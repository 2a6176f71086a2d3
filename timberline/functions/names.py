"""Display names for worksites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_NAME = "No name"


def display_name(worksite_id: Column | str) -> Column:
    """``No name`` for a null, empty or all-white-space id, else the id itself."""
    col = F.col(worksite_id) if isinstance(worksite_id, str) else worksite_id
    return F.when(col.isNull() | ~col.rlike(r"\S"), F.lit(NO_NAME)).otherwise(col)

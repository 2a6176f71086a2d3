"""Species label normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Species words searched for in a lower-cased species name, in priority order:
# spruce, pine, birch, broadleaf, lodgepole pine.
DEFAULT_VOCABULARY: tuple[str, ...] = ("gran", "tall", "björk", "löv", "contorta")

UNKNOWN = "unknown"


def normalize_species_column(
    name: Column | str, vocabulary: Sequence[str] | None = DEFAULT_VOCABULARY
) -> Column:
    """Map a raw species name to the first vocabulary word it contains.

    The name is lower-cased with full Unicode case mapping, then searched for
    each word in order; the first hit wins, so ``Contortatall`` gives ``tall``.
    A name without any word, or a null name, gives ``unknown``. No trimming or
    Unicode normalisation is applied. With ``vocabulary=None`` the name is
    returned unchanged (null still becomes ``unknown``).
    """
    col = F.col(name) if isinstance(name, str) else name
    if vocabulary is None:
        return F.coalesce(col, F.lit(UNKNOWN))
    lowered = F.lower(col.cast("string"))
    result = F.lit(UNKNOWN)
    for word in reversed(list(vocabulary)):
        result = F.when(lowered.contains(word), F.lit(word)).otherwise(result)
    return F.when(col.isNull(), F.lit(UNKNOWN)).otherwise(result)

"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation with no Python
evaluation.
"""

from timberline.functions.names import display_name
from timberline.functions.species import DEFAULT_VOCABULARY, normalize_species_column
from timberline.functions.stems import (
    first_coordinate,
    first_log_length,
    is_valid_stem,
    log_volume_entries,
    m3sub_entry_count,
    stem_total_length,
    stem_volume,
    worksite_id_of,
)

__all__ = [
    "DEFAULT_VOCABULARY",
    "display_name",
    "first_coordinate",
    "first_log_length",
    "is_valid_stem",
    "log_volume_entries",
    "m3sub_entry_count",
    "normalize_species_column",
    "stem_total_length",
    "stem_volume",
    "worksite_id_of",
]

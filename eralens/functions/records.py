"""Column expressions over record fields."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract, size, xxhash64

from eralens.functions.vectors import all_finite, has_nulls
from eralens.schema import DATA_FILE_SUFFIX, FEATURE_COUNT


def group_key(name: str) -> Column:
    """Return the named grouping column, ``era`` or ``data_type``, falling back to ``id``."""
    return col(name if name in ("era", "data_type") else "id")


def parse_era_number() -> Column:
    """Extract the era number (12 from ``era12``); null for formats like ``Era12`` or ``era012``."""
    return regexp_extract("era", r"\Aera([1-9][0-9]{0,8})\z", 1).try_cast("int")


def has_id() -> Column:
    """True if the id is neither null nor empty."""
    return col("id").isNotNull() & (col("id") != "")


def has_binary_target() -> Column:
    """True if the target is 0 or 1."""
    return col("target").isin(0, 1)


def has_all_features(width: int = FEATURE_COUNT) -> Column:
    """True if there are exactly ``width`` features, none null. NaN and infinities are allowed."""
    return (size("features") == width) & ~has_nulls(col("features"))


def has_finite_features(width: int = FEATURE_COUNT) -> Column:
    """True if there are exactly ``width`` features, none null, NaN or infinite."""
    return (size("features") == width) & all_finite(col("features"))


def is_held_out(fraction: float = 0.25) -> Column:
    """True for a deterministic holdout fraction of records. Equal vectors get the same split."""
    return xxhash64("features") < int((fraction - 0.5) * 2**64)


def is_from_data_file() -> Column:
    """True if ``file_path`` has the data file suffix, which excludes e.g. notes and backups."""
    return col("file_path").endswith(DATA_FILE_SUFFIX)

"""Key uniqueness and referential integrity checks.

Rows are counted per key before any join, so even a heavily skewed key shuffles only one row
per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(
    df: DataFrame, keys: Sequence[str], count_as: str = "row_count"
) -> DataFrame:
    """Count the rows for each key."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_as))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    return count_by(df.dropna(subset=keys), keys).filter(F.col("row_count") > 1)


def find_duplicate_keys_with_variants(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``find_duplicate_keys``, with ``distinct_rows`` to identify conflicting duplicates."""
    variants = count_by(df.dropna(subset=keys), df.columns, "_copies")
    counts = F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    return variants.groupBy(*keys).agg(*counts).filter(F.col("row_count") > 1)


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the foreign keys missing from ``parent_df``, each with its child ``row_count``."""
    return count_by(child_df, keys).join(parent_df, list(keys), "left_anti")

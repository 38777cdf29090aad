"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls sorting lowest.

    Ties are broken by the remaining columns, so the result is deterministic. Partial aggregation
    means each task shuffles one row per key, regardless of skew.
    If set, ``count_as`` names an extra column with each key's row count before deduplication.
    """
    other_cols = [name for name in df.columns if name not in {*keys, *order_by}]
    count_cols = [count_as] if count_as else []
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest"),
        *(F.count("*").alias(name) for name in count_cols),
    )
    return latest.select(*keys, "_latest.*", *count_cols).select(
        *df.columns, *count_cols
    )

"""Merge batches into a table and use watermarks to select rows for incremental loads.

Watermark rows hold a ``source_name`` and its ``watermark``, the latest date loaded from it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import join_null_safe, join_skewed
from starmill.operators.keys import count_by

EPOCH = date(1970, 1, 1)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the batch into the target, replacing rows that match on a null-safe key comparison."""
    return join_null_safe(target, batch, keys, "left_anti").unionByName(batch)


def insert_missing(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the batch rows whose keys are not already in the target."""
    return target.unionByName(batch.join(target, list(keys), "left_anti"))


def with_watermarks(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add the ``watermark`` of each row's source, defaulting to the epoch."""
    lookup = watermarks.select("source_name", "watermark")
    source_counts = count_by(df, ["source_name"])
    joined = join_skewed(df, lookup, "source_name", source_counts, df.columns, "left")
    return joined.withColumn("watermark", F.coalesce("watermark", F.lit(EPOCH)))


def is_after_watermark(date_col: str, watermark: Column | date) -> Column:
    """Check whether a date is strictly after the watermark. Anything else is late-arriving."""
    return F.col(date_col) > F.lit(watermark)


def still_at_epoch(watermark: Column) -> Column:
    """Check whether a watermark indicates that its source has never been loaded."""
    return watermark <= F.lit(EPOCH)

"""Row numbers and running totals that avoid shuffling a whole table or group to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.schemas import BIGINT, columns
from starmill.session import checkpoint, create_literal_df

# monotonically_increasing_id() is (partition ID << PARTITION_SHIFT) + row index in the partition.
PARTITION_SHIFT = 33


def sort_with_salt(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows into balanced range partitions, even if the sort keys are skewed.

    Spark keeps rows with equal sort keys in one partition, so the input partition ID is appended
    to the sort keys as a salt.
    """
    salted = df.withColumn("_origin", F.spark_partition_id())
    return salted.orderBy(*order_by, "_origin").drop("_origin")


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 1,
) -> DataFrame:
    """Prepend a column of consecutive row numbers, ordered by ``order_by`` if given.

    Rows are numbered within each partition, then offset by the row counts of the preceding
    partitions. The result stays sorted by row number.
    """
    df = sort_with_salt(df, order_by) if order_by else df
    indexed = checkpoint(df.withColumn("_id", F.monotonically_increasing_id()))
    indexed = indexed.withColumn("_partition", F.shiftright("_id", PARTITION_SHIFT))
    partition_sizes = dict(sorted(indexed.groupBy("_partition").count().collect()))
    partition_starts = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=start)
    )
    offsets = create_literal_df(
        df.sparkSession,
        [
            (partition, first - (partition << PARTITION_SHIFT))
            for partition, first in partition_starts
        ],
        columns(_partition=BIGINT, _shift=BIGINT),
    )
    with_offsets = indexed.join(F.broadcast(offsets), "_partition")
    return with_offsets.select(
        (F.col("_id") + F.col("_shift")).alias(output_col), *df.columns
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add ``<value>_before``: the sum over the key's earlier timestamps, or 0 for its first row.

    ``df`` must have one row per key and timestamp. A window partitioned by the key alone would
    sort its whole history in one task. Instead, rows are sorted within short time buckets, and
    the pre-aggregated totals of earlier buckets are added as an offset.
    """

    def prefix_sums(*partition_by: str, order_by: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return {name: F.sum(name).over(window) - F.col(name) for name in value_cols}

    bucketed = df.withColumn(
        "_bucket", F.floor(F.unix_seconds(time_col) / bucket_seconds)
    )
    bucket_totals = bucketed.groupBy(key, "_bucket").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    bucket_offsets = bucket_totals.select(
        key,
        "_bucket",
        *(
            total.alias(f"_{name}")
            for name, total in prefix_sums(key, order_by="_bucket").items()
        ),
    )
    totals = (
        (F.col(f"_{name}") + total).alias(f"{name}_before")
        for name, total in prefix_sums(key, "_bucket", order_by=time_col).items()
    )
    return bucketed.join(bucket_offsets, [key, "_bucket"]).select(*df.columns, *totals)

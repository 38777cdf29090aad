"""Join and aggregation helpers that avoid shuffling text columns and mitigate key skew."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import BROADCAST_KEYS
from starmill.operators.key_filters import KeyBloomFilter, KeySet
from starmill.session import materialize, task_count


def selective_join(
    df: DataFrame, lookup_df: DataFrame, key: str, limit: int = BROADCAST_KEYS
) -> DataFrame:
    """Inner-join wide rows to a narrow, materialized lookup that matches only a subset of them."""
    if lookup_df.count() <= limit:
        return df.join(F.broadcast(lookup_df), key)
    return (
        KeyBloomFilter(lookup_df.select(key).distinct())
        .candidates(df)
        .join(lookup_df.hint("merge"), key)
    )


def deduplicate_by_key(df: DataFrame, key: str, prefer: str) -> DataFrame:
    """Keep the row with the greatest ``prefer`` value for each non-null key.

    Rows with a unique key are not shuffled.
    """
    counts_df = df.groupBy(key).agg(F.count("*").alias("_rows"))
    duplicate_keys = KeySet(
        materialize(counts_df.filter(F.col("_rows") > 1).select(key))
    )
    if not duplicate_keys.count:
        return df
    preferred_row = F.max_by(F.struct("*"), F.struct(prefer)).alias("_row")
    deduplicated_df = (
        duplicate_keys.matching(df).groupBy(key).agg(preferred_row).select("_row.*")
    )
    return duplicate_keys.others(df).unionByName(deduplicated_df)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to rows with non-null keys, like a window aggregation.

    Unlike a window, this never shuffles a whole group to one task. Groups are pre-aggregated, and
    the results are replicated to each salt derived from the group's ``salt_by`` values.
    """
    salted_df = _add_salt(df, salt_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated_df = salted_df.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"), *agg_exprs
    )
    replicated_df = aggregated_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the join key to spread its rows across all tasks.

    A lookup row is replicated only for the salts its key occurs with, so rare keys add no overhead.
    """
    salted_df = _add_salt(df, salt_by)
    salts_df = salted_df.groupBy(key).agg(F.collect_set("_salt").alias("_salt"))
    replicated_df = lookup_df.join(salts_df, key).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def map_groups(
    df: DataFrame, key: str, sort_cols: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow batches of complete groups, sorted by ``key`` and then ``sort_cols``.

    Intended for large numbers of bounded-size groups, where per-group call overhead would dominate.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            batch = pa.concat_batches([*buffered, batch])
            last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
            buffered = [batch[last_group_start:]]
            if last_group_start:
                yield from func(batch[:last_group_start])
        for batch in buffered:
            yield from func(batch)

    partitioned_df = df.repartition(task_count(df.sparkSession), key)
    return partitioned_df.sortWithinPartitions(key, *sort_cols).mapInArrow(
        process_partition, schema
    )


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), task_count(df.sparkSession))
    )

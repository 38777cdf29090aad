"""Scalable join helpers: row-count-based broadcasts, null-safe joins and skew handling."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.keys import count_by
from starmill.session import materialize, task_count

# Broadcast row limits for full rows and for key-only DataFrames.
BROADCAST_ROWS = 100_000
BROADCAST_KEYS = 500_000

# Spark scans map literals linearly, so only small lookups are inlined.
INLINE_ROWS = 256

HOT_KEYS = 100
HOT_KEY_ROWS = 1000


def as_lookup(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a lookup table for reuse across joins.

    A table of up to ``max_rows`` rows becomes a local relation. Larger ones go to shared Parquet.
    """
    head = rows.limit(max_rows + 1).toArrow()
    if len(head) > max_rows:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(head, rows.schema)


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    parts: Iterable[tuple[str, DataFrame]],
    how: str = "left",
    max_broadcast: int = BROADCAST_ROWS,
    *,
    inline: bool = False,
) -> DataFrame:
    """Enrich rows with subsets (``parts``) of an ``as_lookup`` result, each on its own join key.

    If the lookup is a local relation, every part is broadcast. Otherwise each part is counted, and
    only those with more than ``max_broadcast`` rows use a shuffle join, with hot keys salted.

    A broadcast join on a string key allocates a memory page of up to 64 MB regardless of row count.
    ``inline`` avoids this for left joins by replacing small all-string lookups with map literals.
    """
    joined = rows
    for key, part in parts:
        output_cols = dict.fromkeys([*joined.columns, *part.columns])
        if (
            inline
            and how == "left"
            and lookup.isLocal()
            and (inlined_cols := _try_inline_lookup(joined, part, key))
        ):
            joined = joined.withColumns(inlined_cols)
        elif lookup.isLocal():
            joined = joined.join(F.broadcast(part), key, how)
        else:
            key_counts = count_by(rows, [key])
            joined = join_skewed(
                joined, part, key, key_counts, rows.columns, how, max_broadcast
            )
        joined = joined.select(*output_cols)
    return joined


def _try_inline_lookup(
    rows: DataFrame, part: DataFrame, key: str
) -> dict[str, Column] | None:
    """Return a map lookup per non-key column if ``part`` is small, all-string and unique by key."""
    if any(dtype != "string" for _, dtype in [*rows.select(key).dtypes, *part.dtypes]):
        return None
    entries = part.filter(F.isnotnull(key)).take(INLINE_ROWS + 1)
    if len(entries) > INLINE_ROWS or len({entry[key] for entry in entries}) < len(
        entries
    ):
        return None

    def to_array_literal(name: str) -> Column:
        return F.lit([entry[name] for entry in entries]).cast("array<string>")

    keys = to_array_literal(key)
    value_cols = part.drop(key).columns
    return {
        name: F.map_from_arrays(keys, to_array_literal(name))[F.col(key)]
        for name in value_cols
    }


def sized_for_join(
    keys: DataFrame, count: int, max_rows: int = BROADCAST_KEYS
) -> DataFrame:
    """Hint a broadcast join if ``count`` is at most ``max_rows``, and a sort-merge join otherwise.

    Spark's own estimate is based on compressed file sizes and is far too low for a key column.
    """
    return keys.hint("broadcast" if count <= max_rows else "merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    frequencies: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
    max_broadcast: int = BROADCAST_ROWS,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on a potentially skewed key.

    A small lookup is broadcast. Otherwise the hottest keys, ranked by ``row_count`` in
    ``frequencies``, are salted across all tasks, and only their lookup rows are replicated. Any
    other key accounts for less than 1% of the rows. Rows with a null key are also salted.

    The salt is a hash of the ``spread_by`` columns and the input partition ID, so even identical
    rows are distributed and task retries are deterministic.
    """
    if lookup.count() <= max_broadcast:
        return rows.join(F.broadcast(lookup), key, how)
    frequent_keys = frequencies.filter(F.col("row_count") >= HOT_KEY_ROWS).orderBy(
        F.desc("row_count")
    )
    is_hot = F.col(key).isin(
        [row[key] for row in frequent_keys.select(key).take(HOT_KEYS)]
    )
    num_salts = 8 * task_count(rows.sparkSession)
    salt = F.pmod(F.hash(F.spark_partition_id(), *spread_by), F.lit(num_salts))
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted = rows.withColumn("_salt", F.when(is_hot | F.isnull(key), salt).otherwise(0))
    replicated = lookup.withColumn("_salt", F.explode(salt_values))
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")

"""Bulk-synchronous best-fit bin packing of token pieces into fixed-capacity sequences.

Each pass range-sorts the pending pieces together with the gaps (the free space in each sequence),
largest first. Assignment then reduces to bracket matching, with gaps as opening brackets and pieces
as closing ones: each piece matches its successor, the smallest gap that fits it and has not been
taken by a higher-ranked piece. Matching brackets have the same depth, so each depth can be processed
independently by any task. The gaps then shrink by the size of their assigned pieces, and the next
pass places the remaining pieces.

Only one count per size and range partition is collected to the driver: at most 2 * capacity counts,
plus one per partition. Each pass runs just one write and one such aggregation, because any extra
query or broadcast in the loop would retain driver memory long after the pass has finished.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.errors import StarmillError
from starmill.schemas import BIGINT, BOOLEAN, columns
from starmill.session import create_literal_df, materialize, create_temp_dir

_RUN_KEY = {"size": BIGINT, "is_piece": BOOLEAN, "part": BIGINT}
_RUN_DEPTH_SCHEMA = columns(**_RUN_KEY, first=BIGINT, seats=BIGINT, depth_before=BIGINT)
_PLACEMENT_SCHEMA = columns(
    **_RUN_KEY, position=BIGINT, item=BIGINT, sequence_id=BIGINT, offset=BIGINT
)

# New sequences have the highest ids, so they can follow all range partitions without a sort.
_LAST_PARTITION = 1 << 31


class _Run(NamedTuple):
    """A run of same-size pieces or gaps at consecutive positions in one range partition."""

    size: int
    is_piece: bool
    part: int
    first: int
    rows: int


def pack_pieces(
    pieces_df: DataFrame, capacity: int, length_col: str = "length"
) -> DataFrame:
    """Pack rows contiguously into few sequences, adding ``sequence_id`` and ``offset`` columns.

    Existing columns with these names are replaced; all others pass through. Rows are placed
    independently, so duplicates are each packed, and ties in length are broken by input order. Rows
    with a null or non-positive length get a null placement, a length above ``capacity`` raises
    ``StarmillError``, and empty input returns an empty result.
    """
    indexed_df = pieces_df.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.col(length_col).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("item"),
    )
    indexed_df = materialize(indexed_df)
    placements_df = _place(
        indexed_df.select("item", "size").filter(F.col("size") > 0), capacity
    )
    return indexed_df.join(placements_df, "item", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(placed_df: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Return the concatenated binary ``ids`` and piece ``offsets`` for each ``sequence_id``."""
    piece = F.struct("offset", F.col(ids_col).alias("ids"))
    by_sequence = placed_df.dropna(subset="sequence_id").groupBy("sequence_id")
    return by_sequence.agg(F.sort_array(F.collect_list(piece)).alias("pieces")).select(
        "sequence_id",
        F.reduce("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("pieces.offset").alias("offsets"),
    )


def _place(items_df: DataFrame, capacity: int) -> DataFrame:
    """Run packing passes until every piece is placed.

    Each state row is either a pending piece or the gap of the sequence whose id is ``item``.

    A piece is deferred until it is at least half as long as the longest pending piece. Short
    pieces are therefore placed last and fill gaps that nothing else can. This takes about
    log2(capacity) passes, regardless of the number of pieces.
    """
    spark = items_df.sparkSession
    is_piece, size = F.col("is_piece"), F.col("size")
    is_placed = is_piece & F.col("sequence_id").isNotNull()
    items_df = materialize(_range_sort(items_df.withColumn("is_piece", F.lit(True))))
    deferred_runs = _collect_runs(items_df, capacity)
    state_df, runs, num_sequences, cutoff = items_df.limit(0), [], 0, capacity + 1
    temp_dir, pass_paths = create_temp_dir(spark), []
    while unplaced_sizes := [run.size for run in runs + deferred_runs if run.is_piece]:
        min_size = max(unplaced_sizes) // 2
        eligible_df = items_df.filter((size >= min_size) & (size < cutoff))
        cutoff = min_size
        runs += [run for run in deferred_runs if run.size >= min_size]
        deferred_runs = [run for run in deferred_runs if run.size < min_size]

        num_new = min_new_sequences(*_count_by_size(runs, capacity))
        new_gaps_df = spark.range(num_sequences, num_sequences + num_new).toDF("item")
        new_gaps_df = new_gaps_df.withColumns(
            {"size": F.lit(capacity), "is_piece": F.lit(False)}
        )
        new_gaps_df = new_gaps_df.withColumns(
            {"part": F.lit(_LAST_PARTITION), "position": F.col("item")}
        )
        runs += (
            [_Run(capacity, False, _LAST_PARTITION, num_sequences, num_new)]
            if num_new
            else []
        )
        num_sequences += num_new

        depths_df = create_literal_df(
            spark, _run_depths(runs, capacity), _RUN_DEPTH_SCHEMA
        )
        matched_df = _match_pieces_to_gaps(
            state_df.unionByName(eligible_df).unionByName(new_gaps_df), depths_df
        )
        # Write to Parquet: a checkpoint would retain the plan's constraints, which double each pass.
        pass_paths.append(f"{temp_dir}/{len(pass_paths)}")
        _range_sort(_apply_placements(matched_df, capacity), is_placed).write.parquet(
            pass_paths[-1]
        )
        pass_df = spark.read.schema(_PLACEMENT_SCHEMA).parquet(pass_paths[-1])
        state_df = pass_df.filter(~is_placed & (size > 0)).select(*items_df.columns)
        runs = _collect_runs(state_df, capacity)
    all_passes_df = spark.read.schema(_PLACEMENT_SCHEMA).parquet(*pass_paths)
    return all_passes_df.filter(is_placed).select("item", "sequence_id", "offset")


def _range_sort(state_df: DataFrame, *leading_cols: Column) -> DataFrame:
    """Sort pieces and gaps together, adding the partition id (``part``) and ``position``."""
    sorted_df = state_df.orderBy(*leading_cols, F.desc("size"), "is_piece", "item")
    return sorted_df.withColumns(
        {
            "part": F.spark_partition_id().cast("long"),
            "position": F.monotonically_increasing_id(),
        }
    )


def _collect_runs(state_df: DataFrame, capacity: int) -> list[_Run]:
    """Collect the start position and row count of each run in a materialized, sorted state."""
    by_run = state_df.groupBy(F.least("size", F.lit(capacity + 1)), "is_piece", "part")
    runs = [_Run(*row) for row in by_run.agg(F.min("position"), F.count("*")).collect()]
    if num_oversized := sum(run.rows for run in runs if run.size > capacity):
        raise StarmillError(f"{num_oversized} pieces are longer than {capacity} tokens")
    return runs


def _count_by_size(runs: list[_Run], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece counts and gap counts, each indexed by size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for run in runs:
        counts[int(run.is_piece), run.size] += run.rows
    return counts[1], counts[0]


def min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given the counts per size.

    Pieces of at least a given size only fit in gaps of at least that size. Those gaps must provide
    both enough total space and enough slots for that many pieces.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(capacity + 1)

    def suffix_sum(counts: np.ndarray) -> np.ndarray:
        return np.cumsum(counts[::-1])[::-1]

    lower_bound = -(-suffix_sum((piece_counts - gap_counts) * sizes).max() // capacity)
    piece_suffix_sums = suffix_sum(piece_counts)
    gap_suffix_sums = suffix_sum(gap_counts)
    for size in np.flatnonzero(piece_counts):
        excess_pieces = piece_suffix_sums[size] - gap_suffix_sums[size::size].sum()
        lower_bound = max(lower_bound, -(-excess_pieces // (capacity // size)))
    return max(int(lower_bound), 0)


def _run_depths(runs: list[_Run], capacity: int) -> list[tuple]:
    """Compute the slots per row (``seats``) and the starting depth of each run.

    A gap gets at most as many slots as it could fill with the longest pending piece, so any pieces
    assigned to them fit together. Smaller gaps come first, and extra slots are only allocated while
    there are pieces left to use them. Every gap has at least one slot.
    """
    piece_counts, gap_counts = _count_by_size(runs, capacity)
    max_piece_size = int(np.flatnonzero(piece_counts)[-1])
    gap_counts = gap_counts.tolist()
    slots_by_size = {}
    num_unassigned = int(piece_counts.sum())
    for size in range(max_piece_size, len(gap_counts)):
        if gap_counts[size]:
            slots_by_size[size] = max(
                min(size // max_piece_size, -(-num_unassigned // gap_counts[size])), 1
            )
            num_unassigned -= slots_by_size[size] * gap_counts[size]

    depths, depth = [], 0
    for run in sorted(runs, key=lambda run: (-run.size, run.is_piece, run.part)):
        slots_per_row = 1 if run.is_piece else slots_by_size.get(run.size, 1)
        depths.append(
            (run.size, run.is_piece, run.part, run.first, slots_per_row, depth)
        )
        depth += -run.rows if run.is_piece else slots_per_row * run.rows
    return depths


def _match_pieces_to_gaps(state_df: DataFrame, depths_df: DataFrame) -> DataFrame:
    """Assign each piece the ``sequence_id`` of its successor gap, or null. Gaps keep their own id.

    Each depth has at most one slot and one piece per size, even when many pieces share a size.
    """
    slots_df = state_df.join(F.broadcast(depths_df), list(_RUN_KEY))
    slots_df = slots_df.withColumn("seat", F.explode(F.sequence(F.lit(1), "seats")))
    is_piece = F.col("is_piece")
    rank = F.col("position") - F.col("first")
    depth_delta = F.when(is_piece, -rank).otherwise(
        rank * F.col("seats") + F.col("seat")
    )
    ranked_df = slots_df.withColumn("depth", F.col("depth_before") + depth_delta)
    depth_window = Window.partitionBy("depth").orderBy(F.desc("size"), "is_piece")
    successor = F.when(
        ~F.lag("is_piece").over(depth_window), F.lag("item").over(depth_window)
    )
    matched_df = ranked_df.withColumn(
        "sequence_id", F.when(is_piece, successor).otherwise(F.col("item"))
    )
    return matched_df.filter(F.col("seat") == 1).select(
        "item", "size", "is_piece", "sequence_id"
    )


def _apply_placements(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets that append the matched pieces to their sequences, and shrink the gaps."""
    is_piece, size = F.col("is_piece"), F.col("size")
    # Each unmatched piece gets its own window partition.
    matched_df = matched_df.withColumn(
        "group", F.coalesce("sequence_id", -1 - F.col("item"))
    )
    window = Window.partitionBy("group").orderBy("is_piece", F.desc("size"), "item")
    free_space = F.sum(F.when(is_piece, -size).otherwise(size))
    free_before = free_space.over(window.rowsBetween(Window.unboundedPreceding, -1))
    free_after = free_space.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return matched_df.select(
        "item",
        "is_piece",
        "sequence_id",
        F.when(is_piece, size).otherwise(free_after).alias("size"),
        (capacity - free_before).alias("offset"),
    )

import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmill.errors import StarmillError
from starmill.llm import queries
from starmill.llm.packing import assemble_sequences, pack_pieces
from starmill.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import make_df, stored
from tests.support import collect_multiset, collect_tuples


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_contiguous_and_count_sequences(packed, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "lengths",
    [
        [random.Random(n).randint(1, 32) for n in range(600)],
        [1] * 3000 + [11] * 500 + [32, 17, 17],
    ],
    ids=["mixed", "mostly ties"],
)
def test_packing_efficiency_matches_sequential_best_fit(spark, lengths):
    packed = pack_pieces(make_df(spark, zip(lengths), "length long"), 32).toArrow()
    assert collect_multiset(
        collect_tuples(packed, "length", "item")
    ) == collect_multiset((length, "extra") for length in lengths)
    assert assert_contiguous_and_count_sequences(
        packed, 32
    ) <= 1.01 * best_fit_decreasing(lengths, 32)


def test_assigns_pieces_by_best_fit_and_concatenates_token_ids(spark):
    rows = [(len(ids), ids) for ids in (b"AAAAAAA", b"BBBBBB", b"cccc", b"ddd")]
    rows += [(None, b"?"), (0, b"")]
    packed_df = pack_pieces(make_df(spark, rows, "length long, ids binary"), 10)
    assert packed_df.filter("sequence_id IS NULL AND offset IS NULL").count() == 2
    sequences = collect_multiset(assemble_sequences(packed_df), "ids", "offsets")
    assert sequences == collect_multiset(
        [(b"AAAAAAAddd", (0, 7)), (b"BBBBBBcccc", (0, 6))]
    )


def test_runs_at_most_eight_spark_jobs_per_pass(spark):
    # Each length is less than half the previous one, so each is packed in a separate pass.
    lengths = [100, 40, 15, 6, 2]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "packing")
    try:
        packed_df = pack_pieces(make_df(spark, zip(lengths), "length long"), 128)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert assert_contiguous_and_count_sequences(packed_df.toArrow(), 128) == 2
    job_ids = sc.statusTracker().getJobIdsForGroup("packing")
    assert len(lengths) <= len(job_ids) <= 8 * (len(lengths) + 1)


def test_layout_is_unchanged_when_equal_lengths_span_partitions(spark, setting):
    pieces_df = make_df(
        spark, enumerate([5] * 40 + [3] * 70 + [1] * 90), "n long, length long"
    )
    single_partition = pack_pieces(pieces_df, 8).toArrow()
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    multi_partition = pack_pieces(pieces_df, 8).toArrow()
    layout_cols = "n", "sequence_id", "offset"
    assert collect_multiset(
        collect_tuples(multi_partition, *layout_cols)
    ) == collect_multiset(collect_tuples(single_partition, *layout_cols))
    assert assert_contiguous_and_count_sequences(multi_partition, 8) == 63


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(StarmillError, match="1 pieces are longer than 10"):
        pack_pieces(make_df(spark, [(10,), (5000,)], "length long"), 10)


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_VOCABULARY))
    expected = []
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_idx, piece in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (doc_id, piece_idx, 4096 * piece_idx, len(piece), zlib.crc32(piece))
            )
    packed = queries.packed_sequences(spark, sample_dir).toArrow()
    assert collect_multiset(
        collect_tuples(packed, "doc_id", "piece", "start", "length", "ids_crc32")
    ) == collect_multiset(expected)
    min_sequences = -(-sum(row[3] for row in expected) // 4096)
    assert assert_contiguous_and_count_sequences(packed, 4096) <= min_sequences + 1

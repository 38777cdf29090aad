import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starmill.llm.components import connected_components, union_pairs
from starmill.llm.shuffles import (
    selective_join,
    salted_join,
    map_groups,
    deduplicate_by_key,
    with_group_aggregates,
)
from tests.llm.corpus import find_connected_components, documents, make_df
from tests.support import collect_multiset, collect_tuples, values


def test_group_aggregates_are_exact_and_avoid_partition_skew(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(3000).withColumn("key", F.greatest(F.col("id") - 999, F.lit(0)))
    aggregated_df = with_group_aggregates(df, ["key"], "id", size=F.count("*"))
    actual = collect_tuples(aggregated_df.select("key", "size", F.spark_partition_id()))
    assert collect_multiset(row[1] for row in actual) == {1000: 1000, 1: 2000}
    assert (
        max(
            collect_multiset(
                partition_id for key, _, partition_id in actual if key == 0
            ).values()
        )
        < 500
    )


def test_salted_left_join_keeps_unmatched_and_null_keys(spark):
    df = make_df(
        spark, [(1, "a"), (2, "a"), (3, "b"), (4, None)], "id long, key string"
    )
    lookup_df = make_df(spark, [("a", 7), ("c", 8)], "key string, value long").select(
        "key", "value"
    )
    joined_df = salted_join(df, lookup_df, "key", "id", "left")
    assert collect_multiset(joined_df, "id", "value") == collect_multiset(
        [(1, 7), (2, 7), (3, None), (4, None)]
    )


def test_selective_join_is_correct_above_broadcast_limit(spark):
    df = spark.range(2000)
    lookup_df = spark.range(0, 4000, 7).withColumn("twice", F.col("id") * 2)
    assert collect_multiset(
        selective_join(df, lookup_df, "id", limit=0)
    ) == collect_multiset((n, 2 * n) for n in range(0, 2000, 7))


def test_deduplicate_keeps_one_row_per_non_null_key(spark):
    docs = documents(
        spark, ["a", None, "c"], (0, "b"), (1, None), (None, "x"), (None, "x")
    )
    deduplicated_df = deduplicate_by_key(docs, "doc_id", "text")
    assert deduplicated_df.columns == docs.columns
    expected = [(0, "b"), (1, None), (2, "c"), (None, "x"), (None, "x")]
    assert collect_multiset(deduplicated_df, "doc_id", "text") == collect_multiset(
        expected
    )


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")

    def get_group_sizes(batch):
        yield pa.record_batch({"size": batch["key"].value_counts().field("counts")})

    df = spark.range(200).withColumn("key", F.col("id") % 40)
    assert (
        values(map_groups(df, "key", ["id"], get_group_sizes, "size long"), "size")
        == [5] * 40
    )


def test_connected_components_handles_shuffled_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    edges_df = make_df(
        spark, [*edges, *edges[:5], (None, 3), (None, None)], "a long, b long"
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(edges_df.select("a", "b"))
    assert collect_multiset(actual) == collect_multiset(
        (node, root) for node, root in expected.items() if node != root
    )


def test_local_union_find_uses_smallest_node_as_root():
    edges = np.random.default_rng(2).integers(0, 300, (250, 2))
    roots = np.arange(300)
    for batch in np.array_split(edges, 3):
        union_pairs(roots, *batch.T)
    assert dict(enumerate(roots.tolist())) == find_connected_components(
        range(300), edges.tolist()
    )

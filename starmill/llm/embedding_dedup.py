"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated first. The rest are hash-partitioned into shards of bounded size,
each shard is indexed, and every vector queries every shard in its group. A task loads two shards,
validates its recall against brute force, and emits only a match count and one edge per vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from starmill.llm.components import connected_components, union_pairs
from starmill.llm.hnsw import BLOCK_SIZE, Graph, paired_dot_products
from starmill.llm.shuffles import salted_join, with_group_aggregates
from starmill.session import materialize, task_count

# Graph search uses single precision, and its flood fill also traverses vectors just below the threshold.
ROUNDING_TOLERANCE = 1e-4
FLOOD_FILL_MARGIN = 0.05


@dataclass(frozen=True)
class GraphSearchConfig:
    """Parameters for building and searching the HNSW graphs.

    The beam width starts at ``first_beam`` and doubles until samples of ``audit_queries`` queries
    reach ``min_recall``. If no width up to ``max_beam`` does, the shard is searched by brute force.
    """

    shard_size: int = 8192
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    max_beam: int = 1024
    audit_queries: int = 256
    min_recall: float = 0.98


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every integer id.

    Vectors with the same group and dimension are linked if the approximate search finds the pair
    and their double-precision cosine similarity meets the threshold. Each component is identified
    by its smallest id, which is the one kept.

    A vector has no links if its group is null, or if it is null, empty, all zeros or has a null or
    non-finite element. Duplicate ids resolve to the greatest (group, vector), rows with a null id
    are dropped, and empty input gives empty output. Cost scales with a group's vector count times
    its shard count, so group very large datasets, for example by language or topic.
    """
    group_key = F.col(group_col) if group_col else F.lit(0)
    content = F.struct(group_key.alias("group"), F.col(vector_col).alias("vector"))
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("vec_id"), content.alias("content")
    )
    vectors_df = (
        vectors_df.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max("content").alias("one"))
    )
    vectors_df = vectors_df.select("vec_id", "one.*")
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("group").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    aggregates = {"first": F.min("vec_id"), "copies": F.count("*")}
    members_df = with_group_aggregates(
        vectors_df.filter(is_valid), ["group", "vector"], "vec_id", **aggregates
    )
    members_df = materialize(members_df)

    graphs_df = materialize(
        _build_graphs(members_df.filter(F.col("vec_id") == F.col("first")), search)
    )
    matches_df = materialize(_query_graphs(graphs_df, threshold, search))
    components_df = connected_components(matches_df.select("first", "root")).toDF(
        "first", "component_id"
    )
    linked_df = matches_df.groupBy("first").agg(F.sum("links").alias("links"))
    linked_df = linked_df.join(components_df, "first", "left")
    enriched_df = salted_join(
        members_df.drop("group", "vector"), linked_df, "first", "vec_id", "left"
    )
    component_id = F.coalesce("component_id", "first", "vec_id")
    result_df = vectors_df.select("vec_id").join(enriched_df, "vec_id", "left")
    return result_df.select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )


def _build_graphs(vectors_df: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Add each vector's ``shard``, insertion ``order`` and per-layer ``neighbours``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        graph = Graph.build(
            _l2_normalize(_to_scaled_matrix(shard)), search.degree, search.build_beam
        )
        neighbors = [
            [layer[node] for layer in graph.layers if node < len(layer)]
            for node in range(len(shard))
        ]
        adjacency_lists = pa.array(neighbors, pa.list_(pa.list_(pa.int32())))
        return shard.append_column("neighbours", adjacency_lists)

    num_shards = F.ceil(F.count("*") / search.shard_size)
    vectors_df = vectors_df.drop("vec_id").withColumn("length", F.size("vector"))
    vectors_df = with_group_aggregates(
        vectors_df, ["group", "length"], "first", shards=num_shards
    )
    vectors_df = vectors_df.withColumns(
        {
            "shard": F.pmod(F.hash("first"), F.col("shards")),
            "order": F.xxhash64("first"),
        }
    )
    neighbors_field = StructField("neighbours", ArrayType(ArrayType(IntegerType())))
    schema = StructType([*vectors_df.schema, neighbors_field])
    return _repartition_and_group(vectors_df, "group", "length", "shard").applyInArrow(
        build_shard_graph, schema
    )


def _query_graphs(
    graphs_df: DataFrame, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    """Return each matched vector's ``links`` count and union-find ``root`` per shard pair in its group."""

    def query_shard_pair(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("side", "ascending"), ("order", "ascending")])
        shards = [
            tile.filter(pc.equal(tile["side"], side)) for side in tile["side"].unique()
        ]
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        if len(shards) == 2 or tile["side"][0].as_py() == 0:
            vectors = _to_scaled_matrix(tile)
            copy_counts = tile["copies"].to_numpy()
            norms = np.sqrt(np.einsum("nd,nd->n", vectors, vectors))
            pair_mask = _candidate_pairs(
                [_load_graph(shard) for shard in shards], threshold, search
            )
            for start in range(0, len(pair_mask), BLOCK_SIZE):
                left, right = np.nonzero(pair_mask[start : start + BLOCK_SIZE])
                left = left + start
                right = right + len(tile) - len(shards[-1])
                left, right = left[left < right], right[left < right]
                cosines = paired_dot_products(vectors, left, vectors, right) / (
                    norms[left] * norms[right]
                )
                left = left[cosines >= threshold]
                right = right[cosines >= threshold]
                np.add.at(link_counts, left, copy_counts[right])
                np.add.at(link_counts, right, copy_counts[left])
                union_pairs(roots, left, right)
        ids = tile["first"].to_numpy()
        return pa.table(
            {"first": ids, "links": link_counts, "root": ids[roots]}
        ).filter(link_counts > 0)

    replicated_df = graphs_df.withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    tiles = replicated_df.withColumns(
        {
            "low": F.least("shard", "met"),
            "high": F.greatest("shard", "met"),
            "side": F.sign(F.col("shard") - F.col("met")),
        }
    )
    tiles = _repartition_and_group(tiles, "group", "length", "low", "high")
    return tiles.applyInArrow(query_shard_pair, "first long, links long, root long")


def _repartition_and_group(df: DataFrame, *keys: str):
    """Spread groups over all tasks. Spark would coalesce partitions by size, ignoring compute cost."""
    return df.repartition(task_count(df.sparkSession), *keys).groupBy(*keys)


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as a float64 matrix, each scaled by a power of two to avoid overflow."""
    vectors = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _load_graph(shard: pa.Table) -> Graph:
    layer_counts = pc.list_value_length(shard["neighbours"]).to_numpy()
    layers = []
    for level in range(layer_counts[0]):
        neighbors = pc.list_element(
            shard["neighbours"][: np.count_nonzero(layer_counts > level)], level
        )
        layers.append(pc.list_flatten(neighbors).to_numpy().reshape(len(neighbors), -1))
    return Graph(_l2_normalize(_to_scaled_matrix(shard)), layers)


def _candidate_pairs(
    graphs: list[Graph], threshold: float, search: GraphSearchConfig
) -> np.ndarray:
    """Return a mask of candidate pairs between the first and last graph, found in either direction."""
    left, right = graphs[0], graphs[-1]
    pair_mask = np.zeros((len(left.points), len(right.points)), bool)
    for query_graph, target_graph, mask in [
        (left, right, pair_mask),
        (right, left, pair_mask.T),
    ][: len(graphs)]:
        beam_width = tune_beam_width(query_graph, target_graph, threshold, search)
        for start in range(0, len(query_graph.points), BLOCK_SIZE):
            query_ids = np.arange(
                start, min(start + BLOCK_SIZE, len(query_graph.points))
            )
            similarities = _compute_similarities(
                query_graph, query_ids, target_graph, threshold, beam_width
            )
            rows, nodes = np.nonzero(similarities >= threshold - ROUNDING_TOLERANCE)
            mask[query_ids[rows], nodes] = True
            if query_graph is target_graph:
                mask[nodes, query_ids[rows]] = True
    return pair_mask


def tune_beam_width(
    query_graph: Graph, target_graph: Graph, threshold: float, search: GraphSearchConfig
) -> int | None:
    """Return the smallest beam width that meets the recall target, or ``None`` to use brute force.

    Recall is measured against brute force on a sample of queries and averaged over queries, so a
    dense cluster cannot mask misses. Matches may be too rare to appear in the sample, so synthetic
    probes placed exactly at the threshold from sampled points must also retrieve those points.
    """
    sample_ids = np.arange(len(query_graph.points))[-search.audit_queries :]
    ground_truth = (
        _compute_similarities(query_graph, sample_ids, target_graph, threshold, None)
        >= threshold
    )
    if query_graph is target_graph:
        ground_truth[np.arange(len(sample_ids)), sample_ids] = False
    target_ids = np.arange(len(target_graph.points))[-search.audit_queries :]
    probes = _random_vectors_at_cosine(target_graph.points[target_ids], threshold)
    has_matches = ground_truth.any(axis=1)
    beam_width = search.first_beam
    while beam_width <= search.max_beam:
        retrieved = (
            _compute_similarities(
                query_graph, sample_ids, target_graph, threshold, beam_width
            )
            > -np.inf
        )
        query_recalls = (retrieved & ground_truth).sum(axis=1)[
            has_matches
        ] / ground_truth.sum(axis=1)[has_matches]
        probe_scores = target_graph.nearby(
            probes, threshold - FLOOD_FILL_MARGIN, beam_width
        )
        probe_hits = probe_scores[np.arange(len(target_ids)), target_ids] > -np.inf
        if all(
            recall.sum() >= search.min_recall * len(recall)
            for recall in (probe_hits, query_recalls)
        ):
            return beam_width
        beam_width *= 2
    return None


def _random_vectors_at_cosine(points: np.ndarray, cosine: float) -> np.ndarray:
    """Return one random unit vector per point, with the given cosine similarity to that point."""
    orthogonal = np.random.default_rng(0).normal(size=points.shape)
    orthogonal -= points * np.einsum("nd,nd->n", orthogonal, points)[:, None]
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    return (cosine * points + np.sqrt(1 - cosine**2) * orthogonal).astype(np.float32)


def _compute_similarities(
    query_graph: Graph,
    query_ids: np.ndarray,
    target_graph: Graph,
    threshold: float,
    beam_width: int | None,
) -> np.ndarray:
    queries = query_graph.points[query_ids]
    if beam_width is None:
        return queries @ target_graph.points.T
    return target_graph.nearby(
        queries,
        threshold - FLOOD_FILL_MARGIN,
        beam_width,
        query_ids if query_graph is target_graph else None,
    )

import numpy as np
import pytest

from starmill.llm.embedding_dedup import (
    GraphSearchConfig,
    tune_beam_width,
    find_embedding_duplicates,
)
from starmill.llm.hnsw import NO_NODE, Graph
from tests.llm.corpus import find_connected_components, make_df
from tests.support import collect_multiset

SCHEMA = "vec_id long, embedding array<double>, label long"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_duplicates(count: int, seed: int) -> np.ndarray:
    """Generate vectors with borderline near-duplicates, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(count, 32))
    near_dups = base[: count // 3] + rng.normal(size=(count // 3, 32)) * 0.38
    cluster = base[0] + rng.normal(size=(150, 32)) * 0.2
    return rng.permutation(
        np.vstack([base, near_dups, cluster, base[[1] * 20], base[2:3] * 1e200])
    )


@pytest.mark.parametrize("shard_size", [8192, 130])
def test_neighbor_counts_and_components_match_brute_force(spark, shard_size):
    vectors = make_vectors_with_duplicates(500, seed=1)
    labels = np.arange(len(vectors)) % 2
    unit_vectors = normalize_vectors(
        vectors / np.abs(vectors).max(axis=1, keepdims=True)
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]

    df = make_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result_df = find_embedding_duplicates(
        df, 0.93, group_col="label", search=GraphSearchConfig(shard_size)
    )
    assert collect_multiset(result_df) == collect_multiset(expected)


def test_invalid_vectors_never_match_even_when_identical(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [-np.inf, 1.0],
    ]
    singletons = [*((vector, 1) for vector in invalid), ([1.0, 0.0], None)] * 2
    singletons += [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1)]
    pair = [
        (100, [1.0, 0.0], 1),
        (100, [1.0, 0.0], 1),
        (101, [2.0, 0.1], 1),
        (None, [1.0, 0.0], 1),
    ]
    df = make_df(
        spark, [*((n, *row) for n, row in enumerate(singletons)), *pair], SCHEMA
    )
    expected = [(n, 0, n, True) for n in range(len(singletons))]
    expected += [(100, 1, 100, True), (101, 1, 100, False)]
    assert collect_multiset(
        find_embedding_duplicates(df, 0.93, group_col="label")
    ) == collect_multiset(expected)


@pytest.fixture(scope="module")
def graphs():
    points = normalize_vectors(np.random.default_rng(2).normal(size=(2300, 32))).astype(
        np.float32
    )
    return Graph.build(points[:300], 16, 48), Graph.build(points[300:], 16, 48)


def test_hnsw_layers_shrink_and_search_finds_near_duplicates_without_full_scan(graphs):
    graph = graphs[1]
    assert [len(layer) for layer in graph.layers] == [2000, 125, 8]
    noise = np.random.default_rng(3).normal(size=(250, 32)) * 0.06
    retrieved = (
        graph.nearby(
            normalize_vectors(graph.points[::8] + noise).astype(np.float32), 0.9, 16
        )
        > -np.inf
    )
    assert retrieved[np.arange(250), np.arange(0, 2000, 8)].mean() >= 0.98
    assert retrieved.mean() < 0.02


def test_tuning_widens_beam_for_higher_recall(graphs):
    lenient, strict = (
        GraphSearchConfig(first_beam=1, min_recall=recall) for recall in (0.3, 0.98)
    )
    assert tune_beam_width(*graphs, 0.93, lenient) < tune_beam_width(
        *graphs, 0.93, strict
    )


def test_tuning_falls_back_to_brute_force_for_edgeless_graph(graphs):
    edgeless_graph = Graph(
        graphs[1].points, [np.full_like(graphs[1].layers[0], NO_NODE)]
    )
    assert tune_beam_width(graphs[0], edgeless_graph, 0.93, GraphSearchConfig()) is None

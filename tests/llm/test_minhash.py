import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from starmill.llm import minhash, queries
from starmill.llm.minhash import MinHashConfig, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    make_random_words,
    stored,
)
from tests.support import collect_multiset


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def deduplicate_brute_force(rows, shingle_size: int) -> list[tuple]:
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    return [
        (n, len(sets[n]), root, n == root)
        for n, root in find_connected_components(sets, edges).items()
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        make_random_words(rng, 1)[0] if n in positions else word
        for n, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def texts():
    """Build near-threshold clusters, a transitive chain, a shared passage and boundary cases."""
    rng = random.Random(5)
    base, passage, boundary, long_doc = (
        make_random_words(rng, size) for size in (200, 150, 103, 30_000)
    )
    docs = [replace_random_words(rng, base, rng.randrange(9)) for _ in range(70)]
    docs += [passage + make_random_words(rng, rng.randrange(10, 60)) for _ in range(40)]
    docs += [
        boundary,
        boundary[:83],
        boundary[21:],
        long_doc,
        long_doc[:29_000],
        long_doc[:15_000],
    ]
    chain_doc = make_random_words(rng, 150)
    for _ in range(12):
        docs.append(chain_doc := replace_random_words(rng, chain_doc, 3))
    rng.shuffle(docs)
    short_texts = [
        "a b",
        "A \t B",
        "a b c",
        "É",
        "é",
        "x\u00a0y",
        "x y",
        "la " * 50,
        "la la la la",
    ]
    return [*map(" ".join, docs), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *short_texts]


@pytest.mark.parametrize(
    "method", [MinHashConfig(), MinHashConfig(shingle_words=4, tile_size=5)]
)
def test_components_match_brute_force(spark, texts, method):
    docs_df = documents(spark, texts, (0, texts[0]), (None, texts[1]))
    expected = deduplicate_brute_force(enumerate(texts), method.shingle_words)
    assert collect_multiset(
        find_near_duplicates(docs_df, method=method)
    ) == collect_multiset(expected)


def test_sample_components_match_brute_force(spark, sample_dir):
    expected = deduplicate_brute_force(
        stored(sample_dir, "documents", "doc_id", "text"), 4
    )
    assert collect_multiset(
        queries.near_duplicate_documents(spark, sample_dir)
    ) == collect_multiset(expected)


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    rng = random.Random(6)
    original_confirm = minhash._confirm
    candidate_counts = []

    def spy_confirm(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(minhash, "_confirm", spy_confirm)
    base = make_random_words(rng, 200)
    docs_df = documents(
        spark, [" ".join(replace_random_words(rng, base, 1)) for _ in range(1500)]
    )
    assert collect_multiset(find_near_duplicates(docs_df), "component_id") == {
        (0,): 1500
    }
    assert sum(candidate_counts) < 10 * 1500


def test_signature_match_rate_approximates_jaccard_similarity():
    words = make_random_words(random.Random(7), 1004)
    config = MinHashConfig()
    texts = pa.array([" ".join(words[: size + 4]) for size in (1000, 800, 500, 100)])
    signatures = config.matrix(config.sketch(texts).field("signature"))
    matches = signatures == signatures[0]
    assert matches.mean(axis=1) == pytest.approx([1, 0.8, 0.5, 0.1], abs=0.1)
    assert config.plausible(matches).tolist() == [True, True, False, False]

import pytest
from pyspark.sql import functions as F

from starmill.llm import exact_dedup
from starmill.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_multiset

LONG_PREFIX = "the same beginning " * 20_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ONE",
    "One",
    "two",
    "É",
    "é",
    LONG_PREFIX + "a",
    LONG_PREFIX + "b",
    LONG_PREFIX.upper() + "A",
]


@pytest.mark.parametrize("fold_case", [True, False])
def test_duplicate_groups_match_full_text_comparison(spark, fold_case):
    texts = TEXTS + ["hot"] * 50
    docs_df = documents(spark, texts, (3, "one"), (10, "two"), (None, "one"))
    keys = [(text or "").encode() for text in texts]
    keys = [key.lower() for key in keys] if fold_case else keys
    groups = [
        [doc_id for doc_id, other_key in enumerate(keys) if other_key == key]
        for key in keys
    ]
    expected = [
        (n, max(group), len(group), n == max(group)) for n, group in enumerate(groups)
    ]
    assert collect_multiset(
        find_exact_duplicates(docs_df, fold_case=fold_case)
    ) == collect_multiset(expected)


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    def guarded_hash(text, fold_case):
        error = F.raise_error(F.col(text))
        return F.when(F.col(text).startswith("ab"), F.md5(text)).otherwise(error)

    monkeypatch.setattr(exact_dedup, "text_sha256", guarded_hash)
    docs_df = documents(spark, ["abcd", "abcd", "abce", "xycd", "alone in length"])
    assert collect_multiset(
        find_exact_duplicates(docs_df, prefix_chars=2), "keep_id"
    ) == collect_multiset(zip([1, 1, 2, 3, 4]))


def test_duplicate_id_yields_one_row_per_distinct_text(spark):
    docs_df = documents(spark, ["a", "b"], (0, "b"))
    assert collect_multiset(
        find_exact_duplicates(docs_df), "doc_id", "keep_id"
    ) == collect_multiset([(0, 0), (0, 1), (1, 1)])

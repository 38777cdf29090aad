"""Toxicity classifier tests. The toxic words used here are synthetic."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import queries
from starmill.llm.toxicity import train_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, stored
from tests.support import collect_tuples

NON_TOXIC_WORDS = (
    "river stone bread window garden yellow quiet morning table letter".split()
)
TOXIC_WORDS = ["blargface", "snorkwit"]


def text(seed: int, toxic: bool, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choices(NON_TOXIC_WORDS, k=num_words) + [rng.choice(TOXIC_WORDS)] * toxic
    )


def score_texts(spark, model, texts) -> list[float]:
    scored_df = documents(spark, texts).select("doc_id", model.score("text"))
    return [score for _, score in sorted(collect_tuples(scored_df))]


def train(spark, labels, **options):
    texts = [text(n, n % 5 == 0) for n in range(400)] + EDGE_CASE_TEXTS
    docs = documents(spark, texts, (1, texts[1]), (None, "river"))
    return train_toxicity_model(
        docs, make_df(spark, labels, "doc_id long, toxic long"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0 and n < 400)) for n in range(408)]
    edge_case_labels = [(0, 0), (1, 0), (2, None), (None, 1), (9999, 1)]
    return train(spark, labels + edge_case_labels, max_fit_rows=300)


def test_classifies_unseen_texts_case_insensitively(spark, model):
    clean_score, toxic_score, uppercase_score = score_texts(
        spark, model, [text(-1, False), text(-1, True), "SNORKWIT!"]
    )
    assert clean_score < 0.1 and toxic_score > 0.9 and uppercase_score > 0.5


def test_detects_single_toxic_word_at_end_of_long_text(spark, model):
    clean_score, toxic_score = score_texts(
        spark, model, [text(-2, toxic, 400_000) for toxic in (False, True)]
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_edge_case_texts_score_low_and_null_is_treated_as_empty(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert scores[0] == scores[1]
    assert all(0 < score < queries.TOXICITY_THRESHOLD for score in scores)


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "only clean"]
)
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    assert max(score_texts(spark, train(spark, labels), ["", text(0, True)])) < 0.1


def test_held_out_recall_and_precision_on_sample(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(stored(larger_sample_dir, "labels", "doc_id", "toxic"))
    held_out = collect_tuples(
        queries.toxicity_scores(spark, larger_sample_dir).filter("held_out")
    )
    y_true, y_pred = np.array(
        [(labels[row[0]], row[-1]) for row in held_out if row[0] in labels]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9
    assert y_true[y_pred == 1].mean() >= 0.95


def test_training_releases_sample_memory(spark, sample_dir, monkeypatch):
    allocated_bytes = []
    pool = SimpleNamespace(
        release_unused=lambda: allocated_bytes.append(pa.total_allocated_bytes())
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    queries.toxicity_model(spark, sample_dir)
    assert len(allocated_bytes) == 2
    bytes_with_sample, bytes_without_sample = allocated_bytes
    assert bytes_without_sample < bytes_with_sample

import random
from dataclasses import replace

import numpy as np
import pytest

from starmill.llm import queries
from starmill.llm.language import train_language_model
from tests.llm.corpus import documents, make_df, stored
from tests.support import collect_tuples

# Use ten synthetic languages so that each bitmask spans more than one byte.
ALPHABETS = "abc def ghi jkl mno pqr stu äöß αβγ 日本語".split()


def make_sentence(alphabet: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def identify(spark, model, texts) -> list[tuple]:
    predictions_df = documents(spark, texts).select(
        "doc_id", model.identify("text").alias("found")
    )
    return collect_tuples(predictions_df.orderBy("doc_id").select("found.*"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_sentence(letters, 500 - 20 * n), letters)
        for n, letters in enumerate(ALPHABETS)
    ]
    noisy_row = make_sentence("abc", 5), "def"
    edge_cases = [
        noisy_row,
        noisy_row,
        (None, "abc"),
        ("", "abc"),
        ("123", "digits"),
        ("xyz", None),
    ]
    return train_language_model(
        make_df(spark, rows + edge_cases, "text string, lang string")
    )


def test_identifies_language_of_unseen_text_regardless_of_case(spark, model):
    predictions = identify(
        spark,
        model,
        [make_sentence(letters, 8, 1).title() + "!" for letters in ALPHABETS],
    )
    assert [lang for lang, _ in predictions] == ALPHABETS == model.languages
    assert min(score for _, score in predictions) > 0.7


def test_text_without_letters_is_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 3 = ½ 😀", "\u0301"]
    assert identify(spark, model, texts) == [("und", 0.0)] * len(texts)


def test_unknown_letters_score_zero_and_default_to_largest_language(spark, model):
    assert identify(spark, model, ["xyz xyzzy", "ж"]) == [("abc", 0.0)] * 2


def test_long_text_is_scored_without_truncation(spark, model):
    ((lang, score),) = identify(
        spark, model, [make_sentence("abc", 40_000) + make_sentence("ghi", 60_000)]
    )
    assert (lang, score) == ("ghi", pytest.approx(0.6, abs=0.01))


def test_corrects_for_false_positives_in_saturated_bloom_filter(spark, model):
    noise = (np.random.default_rng(0).random(len(model.masks)) < 0.9).astype(np.uint8)
    masks = model.masks | np.stack([noise, 0 * noise], axis=1)
    rates = np.append(0.9**3, model.false_positive_rates[1:])
    texts = [make_sentence("def", 300) + " " + make_sentence("абвгдежзиклмн", 300)]
    assert identify(spark, replace(model, masks=masks), texts)[0][0] == "abc"
    corrected_model = replace(model, masks=masks, false_positive_rates=rates)
    assert identify(spark, corrected_model, texts)[0][0] == "def"


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_model(make_df(spark, [], "text string, lang string"))
    assert identify(spark, empty_model, ["abc", None]) == [("und", 0.0)] * 2


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(stored(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_tuples(
        queries.document_languages(spark, sample_dir).filter("held_out")
    )
    assert len(predictions) > 150
    assert (
        np.mean([labels[doc_id] == lang for doc_id, _, lang, _ in predictions]) >= 0.98
    )

"""Toxicity scoring with a linear classifier over character n-grams.

Each feature is a binary indicator for a hashed n-gram, scaled by its naive Bayes log-count ratio,
following Wang and Manning, "Baselines and Bigrams" (2012). The classifier is a logistic regression,
so scores are probabilities.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.shuffles import selective_join
from starmill.llm.texts import (
    char_ngrams,
    expand_ranges,
    select_id_and_text,
    map_texts,
    release_memory,
    slice_batches,
    sorted_unique,
    split_by_size,
    split_words,
)
from starmill.session import materialize

NGRAM_ORDERS = (3, 4, 5, 6)
HASH_BITS = 22
MAX_FEATURES = 30_000
MAX_FIT_ROWS = 20_000

# A ratio must differ from zero by this many standard errors for its n-gram to be a feature.
SIGNIFICANCE_THRESHOLD = 3.0

# Counting holds all n-grams of a slice in memory, so it uses smaller slices than scoring.
COUNT_BATCH_BYTES = 512 << 10
FIT_BLOCK_VALUES = 1 << 20


@dataclass(frozen=True)
class NgramFeatures:
    """Feature extractor for hashed character n-grams.

    ``buckets`` holds the selected hash buckets in ascending order, or ``None`` to use all of them.
    """

    orders: Sequence[int]
    buckets: np.ndarray | None = None

    def of(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct features of each text as indices into ``buckets``."""
        words = split_words(texts)
        word_features = self._word_features(pc.utf8_lower(words.distinct))
        counts = np.bincount(word_features >> 32, minlength=len(words.distinct))
        has_features = counts[words.codes] > 0
        text_word_pairs = sorted_unique(
            _pack_pairs(words.owners[has_features], words.codes[has_features])
        )
        word_indices = text_word_pairs.astype(np.int32)
        features = word_features[
            expand_ranges(
                (np.cumsum(counts) - counts)[word_indices], counts[word_indices]
            )
        ]
        text_features = sorted_unique(
            _pack_pairs(
                np.repeat(text_word_pairs >> 32, counts[word_indices]), features
            )
        )
        offsets = np.searchsorted(text_features, np.arange(len(texts) + 1) << 32)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), text_features.astype(np.int32)
        )

    def _word_features(self, words: pa.Array) -> np.ndarray:
        bucket_mask = np.full(1 << HASH_BITS, self.buckets is None)
        if self.buckets is not None:
            bucket_mask[self.buckets] = True
        pairs = []
        for word_indices, hashes in char_ngrams(words, self.orders):
            buckets = (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
            is_selected = bucket_mask[buckets]
            buckets = buckets[is_selected]
            features = (
                buckets
                if self.buckets is None
                else np.searchsorted(self.buckets, buckets)
            )
            pairs.append(_pack_pairs(word_indices[is_selected], features))
        return np.sort(np.concatenate(pairs))


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack pairs of 32-bit integers into int64 values that sort by (high, low)."""
    return high.astype(np.int64) << 32 | low.astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier with its features, weights and bias."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts use only the bias."""
        return map_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                _sum_row_weights(self.features.of(texts), self.weights) + self.bias
            )
        )


def train_toxicity_model(
    docs_df: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    orders: Sequence[int] = NGRAM_ORDERS,
    max_features: int = MAX_FEATURES,
    max_fit_rows: int = MAX_FIT_ROWS,
    l2_penalty: float = 10.0,
) -> ToxicityModel:
    """Train a classifier on the documents labeled 1 (toxic) or 0 (clean) in ``labels``.

    Log-count ratios are computed over all labeled texts, and the ``max_features`` most significant
    are kept. Only the regression is fitted on a sample: at most ``max_fit_rows`` labeled ids,
    selected by hash. ``l2_penalty`` is its regularization strength.

    Labels that are null, have a null id or match no document are ignored. An id with conflicting
    labels is treated as toxic, and duplicate documents are each counted. If there are no labels,
    all texts score 0.
    """
    doc_labels_df = labels.select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("y")
    )
    doc_labels_df = doc_labels_df.filter(
        F.col("doc_id").isNotNull() & F.col("y").isin(0, 1)
    )
    doc_labels_df = materialize(
        doc_labels_df.groupBy("doc_id").agg(F.max("y").alias("y"))
    )
    texts_df = select_id_and_text(docs_df, id_col, text_col)

    buckets, ratios = _log_count_ratios(
        selective_join(texts_df, doc_labels_df, "doc_id"), orders, max_features
    )
    features = NgramFeatures(tuple(orders), buckets)
    sampled_labels_df = materialize(
        doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit_rows)
    )
    features_type = "array<smallint>" if len(buckets) <= 1 << 15 else "array<int>"
    features_col = (
        map_texts(features.of, "array<int>", "text")
        .cast(features_type)
        .alias("features")
    )
    sample_df = selective_join(texts_df, sampled_labels_df, "doc_id").select(
        "doc_id", "y", features_col
    )
    feature_rows, sample_labels = _collect_sample(sample_df)
    # Collecting and sorting create temporary copies several times the size of the sample.
    release_memory()
    model = ToxicityModel(
        features,
        *_fit_logistic_regression(feature_rows, sample_labels, ratios, l2_penalty),
    )
    del feature_rows, sample_labels
    release_memory()
    return model


def _collect_sample(sample_df: DataFrame) -> tuple[pa.ListArray, np.ndarray]:
    """Collect the sample's features and labels, deduplicated and sorted by ``doc_id``."""
    table = sample_df.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    return table["features"].combine_chunks(), table["y"].to_numpy()


def _log_count_ratios(
    labeled_df: DataFrame, orders: Sequence[int], max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative hash buckets and their log-count ratios."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in slice_batches(batches, COUNT_BATCH_BYTES):
            feature_rows = NgramFeatures(orders).of(batch["text"])
            for label, doc_freqs in enumerate(counts):
                buckets = (
                    feature_rows.filter(pc.equal(batch["y"], label))
                    .flatten()
                    .to_numpy()
                )
                np.add.at(doc_freqs, buckets, np.int32(1))
        nonzero = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "clean": counts[0, nonzero],
                "toxic": counts[1, nonzero],
            }
        )

    partial_counts_df = labeled_df.select("text", "y").mapInArrow(
        count_buckets, "bucket int, clean int, toxic int"
    )
    smoothed_counts = [(F.sum(name) + 1.0).alias(name) for name in ("clean", "toxic")]
    counts_df = materialize(partial_counts_df.groupBy("bucket").agg(*smoothed_counts))
    total_clean, total_toxic = counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    ratio = F.log(F.col("toxic") / (total_toxic or 1)) - F.log(
        F.col("clean") / (total_clean or 1)
    )
    lower_bound = F.abs(ratio) - SIGNIFICANCE_THRESHOLD * F.sqrt(
        1 / F.col("toxic") + 1 / F.col("clean")
    )
    top_buckets_df = (
        counts_df.filter(lower_bound > 0)
        .orderBy(lower_bound.desc(), "bucket")
        .limit(max_features)
    )
    table = (
        top_buckets_df.select("bucket", ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return table["bucket"].to_numpy(), table["ratio"].to_numpy()


def _fit_logistic_regression(
    feature_rows: pa.ListArray,
    labels: np.ndarray,
    ratios: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on scaled features. The returned weights include the scaling."""
    if not len(labels):
        return np.zeros(len(ratios)), -np.inf
    blocks = split_by_size(feature_rows.value_lengths().to_numpy(), FIT_BLOCK_VALUES)
    # The last parameter is the bias. A small penalty keeps it finite when all labels are the same.
    penalties = np.append(np.full(len(ratios), l2_penalty), 0.01)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss = penalties @ params**2 / 2
        gradient = penalties * params
        for block in blocks:
            block_features = feature_rows[block]
            block_labels = labels[block]
            logits = _sum_row_weights(block_features, params[:-1] * ratios) + params[-1]
            errors = _sigmoid(logits) - block_labels
            feature_errors = np.repeat(
                errors, block_features.value_lengths().to_numpy()
            )
            loss += np.sum(np.logaddexp(0, logits) - block_labels * logits)
            gradient[:-1] += ratios * np.bincount(
                block_features.flatten(), feature_errors, len(ratios)
            )
            gradient[-1] += errors.sum()
        return loss, gradient

    fitted_params = _minimize_lbfgs(loss_and_gradient, np.zeros(len(ratios) + 1))
    return fitted_params[:-1] * ratios, float(fitted_params[-1])


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, max_iter: int = 300, history_size: int = 10
):
    """Minimize a strictly convex function using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_delta @ direction / (step @ grad_delta)
            )
        for _ in range(60):
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss + 1e-4 * gradient @ direction:
                break
            direction = direction / 2
        if loss - new_loss <= 1e-7 * loss:
            break
        history = [*history, (direction, new_gradient - gradient)][-history_size:]
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params


def _sum_row_weights(feature_rows: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    """Sum the weights of the features in each row."""
    lengths = feature_rows.value_lengths().to_numpy()
    sums = np.zeros(len(feature_rows))
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    sums[lengths > 0] = np.add.reduceat(
        weights.take(feature_rows.flatten().to_numpy()), starts
    )
    return sums


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters share their hash functions and are
stored side by side, one bit per language in each slot. The bitwise AND of an n-gram's slots
therefore gives all languages that contain it in a single lookup.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.errors import StarmillError
from starmill.llm.texts import (
    char_ngrams,
    map_texts,
    sanitize_text,
    slice_batches,
    split_words,
)
from starmill.session import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
SLOT_BITS = 21
NUM_HASHES = 3
MAX_LANGUAGES = 512


@dataclass(frozen=True)
class LanguageModel:
    """Per-language Bloom filters, in descending order of training data size.

    Bit ``i % 8`` of ``masks[slot, i // 8]`` belongs to language ``i``. The model takes 2 MB per
    eight languages, regardless of corpus size.
    """

    languages: list[str]
    orders: Sequence[int]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang`` and ``score``, computed on the full, untruncated text.

        The score is the fraction of the text's n-grams found in the language's filter, corrected
        for false positives. Ties go to the language with more training data. Returns ``und`` with
        score 0 if the text is null or has no letters, or if the model is empty.
        """
        return map_texts(self._identify, "lang string, score double", text)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        normalized, is_word = _normalize_words(words.distinct)
        lookups = [
            (ids, self._lookup(hashes))
            for ids, hashes in char_ngrams(normalized, self.orders)
        ]
        word_ids, masks = (np.concatenate(parts) for parts in zip(*lookups))

        def count_per_document(ngram_word_ids: np.ndarray) -> np.ndarray:
            ngrams_per_word = (
                np.bincount(ngram_word_ids, minlength=len(normalized)) * is_word
            )
            return np.bincount(words.owners, ngrams_per_word[words.codes], len(texts))

        totals = count_per_document(word_ids)
        best_index = np.full(len(texts), len(self.languages))
        best_score = np.full(len(texts), -1.0)
        for index, fp_rate in enumerate(self.false_positive_rates):
            hits = count_per_document(
                word_ids[masks[:, index // 8] & (1 << index % 8) > 0]
            )
            score = (hits / np.maximum(totals, 1) - fp_rate) / max(1 - fp_rate, 1e-9)
            score = score.clip(0, 1)
            is_better = (score > best_score) & (totals > 0)
            best_index[is_better], best_score[is_better] = index, score[is_better]
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays(
            [labels, best_score.clip(0, 1)], ["lang", "score"]
        )

    def _lookup(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of the matching languages for each n-gram."""
        masks = np.full((len(ngram_hashes), self.masks.shape[1]), 0xFF, np.uint8)
        for probe in range(NUM_HASHES):
            slots = (ngram_hashes.view(np.int64) >> probe * SLOT_BITS) & (
                len(self.masks) - 1
            )
            masks &= self.masks.take(slots, axis=0)
        return masks


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    orders: Sequence[int] = NGRAM_ORDERS,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.25,
) -> LanguageModel:
    """Count the n-grams in labelled texts and build a Bloom filter for each language.

    Any large corpus quotes other languages, so an n-gram is added to a language's filter only if
    it accounts for at least ``min_rate`` of that language's n-grams and reaches at least
    ``min_relative_rate`` times its highest rate in any language. ``min_rate`` also bounds the
    filter's fill ratio.

    Rows with no label or no letters are ignored. Rows are not deduplicated.
    """
    language = F.col(lang_col).cast("string").alias("lang")
    labelled = docs.select(language, sanitize_text(text_col).alias("text")).dropna(
        subset="lang"
    )
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, orders),
        "lang string, gram long, count long",
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = dict(totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise StarmillError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")

    masks = np.zeros((1 << SLOT_BITS, (len(totals) + 7) // 8), np.uint8)
    fill_ratios = np.zeros(len(totals))
    for index, block, bitmap in (
        _bitmaps(counts, totals, min_rate, min_relative_rate) if totals else []
    ):
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        masks[block * len(bits) : (block + 1) * len(bits), index // 8] |= (
            bits << index % 8
        )
        fill_ratios[index] += np.count_nonzero(bits) / len(masks)
    return LanguageModel(list(totals), tuple(orders), masks, fill_ratios**NUM_HASHES)


def _bitmaps(
    counts: DataFrame, totals: dict[str, int], min_rate: float, min_relative_rate: float
) -> list:
    """Build the filters on the executors and collect (language index, block, bitmap) rows."""
    index = F.array_position(F.lit(list(totals)), F.col("lang")).cast("int") - 1
    rate = F.col("count") / F.get(
        F.lit([float(total) for total in totals.values()]), index
    )
    rates = counts.select(index.alias("index"), "gram", rate.alias("rate"))
    rates = rates.withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
    frequent_ngrams = rates.filter(
        F.col("rate")
        >= F.greatest(F.lit(min_rate), F.col("highest") * min_relative_rate)
    )
    probes = [F.shiftright("gram", probe * SLOT_BITS) for probe in range(NUM_HASHES)]
    # Spark's bitmap functions number both bits and blocks from 1.
    slots = F.array(*(probe.bitwiseAND((1 << SLOT_BITS) - 1) + 1 for probe in probes))
    return (
        frequent_ngrams.select("index", F.explode(slots).alias("slot"))
        .groupBy("index", F.bitmap_bucket_number("slot") - 1)
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")))
        .collect()
    )


def _normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase words stripped to letters and marks, and a mask of those with a letter."""
    not_alpha = pc.invert(pc.utf8_is_alpha(words))
    stripped = pc.replace_substring_regex(words.filter(not_alpha), r"[^\pL\pM]+", "")
    has_letter = pc.match_substring_regex(stripped, r"\pL")
    is_word = pc.replace_with_mask(pc.invert(not_alpha), not_alpha, has_letter)
    normalized = pc.utf8_lower(pc.replace_with_mask(words, not_alpha, stripped))
    return normalized, is_word.to_numpy(zero_copy_only=False)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = split_words(chunk["text"])
                normalized, is_word = _normalize_words(words.distinct)
                word_counts = np.bincount(words.codes, minlength=len(normalized))[
                    is_word
                ]
                for word_ids, ngrams in char_ngrams(normalized.filter(is_word), orders):
                    ngrams = pa.array(ngrams.view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        ngrams.indices.to_numpy(), word_counts[word_ids]
                    ).astype(np.int64)
                    labels = pa.repeat(language, len(counts))
                    yield pa.record_batch(
                        {"lang": labels, "gram": ngrams.dictionary, "count": counts}
                    )

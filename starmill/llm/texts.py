"""Text utilities for Spark tasks: size-bounded slicing, word splitting and character n-grams."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the input text, so this bounds task memory.
SLICE_BYTES = 2 << 20

# Holds a few slices. Arrow buffers grow by doubling, so leave headroom below 8 MB for the last row.
BATCH_BYTES = 7 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# 2^64 divided by the golden ratio: an odd multiplier that spreads any input over the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id as ``doc_id`` and the sanitized text as ``text``."""
    return docs_df.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured.

    A task holds several off-heap copies of a batch, each up to 64 MB by default.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
        release_memory()


def release_memory() -> None:
    """Release unused memory from the Arrow memory pools to the OS.

    Idle Python workers and the driver live as long as the application, and would otherwise retain
    this memory until it exits.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices whose total size, excluding the first item, is below ``limit``."""
    block_ids = np.cumsum(sizes, dtype=np.int64) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(boundaries) if end > start]


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to slices of sanitized text in an Arrow UDF, producing one value per row."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = split_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    return F.arrow_udf(apply_in_slices, return_type)(sanitize_text(text))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the ``len + 1`` offsets delimiting them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Word ``i`` is ``distinct[codes[i]]``, from text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Most words repeat, so processing only ``distinct`` is much cheaper.
    """
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_nonempty).dictionary_encode()
    text_indices = word_lists.value_parent_indices().filter(is_nonempty)
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer that scrambles both the high and low bits."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


def char_ngrams(
    words: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the word index and 64-bit hash of every n-gram, in word order.

    Words are padded with a space on both sides, so prefixes and suffixes get distinct n-grams.
    """
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = np.frombuffer(
        str(flatten_bytes(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    hashes = np.full(len(code_points) + 1, GOLDEN_RATIO_64)
    for order in range(1, max(orders) + 1):
        hashes = mix64(hashes[:-1] + code_points[order - 1 :])
        if order in orders:
            end_word_indices = word_indices[order - 1 :]
            in_same_word = end_word_indices == word_indices[: len(end_word_indices)]
            yield end_word_indices[in_same_word], hashes[in_same_word]


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values.

    Avoids ``numpy.unique``, whose hash table is several times slower on integers.
    """
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]

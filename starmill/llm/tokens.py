"""Tokenize Arrow batches with ``tokenizers`` and split the token ids into bounded-length pieces."""

import os
import string
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmill.llm.texts import (
    unflatten_bytes,
    expand_ranges,
    flatten_bytes,
    select_id_and_text,
    release_memory,
    slice_batches,
    split_by_size,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes of text encoded per batch, and the size limit of each task's word cache.
ENCODE_BATCH_BYTES = 3 << 20
MAX_CACHE_BYTES = 8 << 20

# The tokenizers library uses a few hundred bytes per token, so keep each call's input small.
TOKENIZER_CALL_BYTES = 4 << 10

# The code points of the Latin, Greek and Cyrillic alphabets.
ALPHABET_CODE_POINTS = range(0x500)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """A tokenizer scoped to a single task.

    With ``by_word``, texts are split at word boundaries and each distinct word is tokenized only
    once. This is many times faster and produces the same ids, provided the tokenizer adds no prefix
    space and its split pattern ends tokens at whitespace and makes each run of letters its own
    pre-token.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len + 1`` offsets delimiting the texts."""
        if not self._by_word:
            ids, offsets = flatten_bytes(_encode_to_binary(self._tokenizer, texts))
            return ids.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
        data, offsets = flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, caching new words up to the size limit."""
        match_indices = (
            pc.index_in(self._known_words, value_set=distinct_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(match_indices) + np.arange(
            len(new_words)
        )
        words = pa.concat_arrays([self._known_words, new_words])
        packed_ids = pa.concat_arrays([self._known_ids, self._new_ids(new_words)])
        if words.nbytes <= MAX_CACHE_BYTES:
            self._known_words, self._known_ids = words, packed_ids
        return packed_ids.take(cache_indices)

    def _new_ids(self, words: pa.Array) -> pa.Array:
        """Tokenize uncached words, passing purely alphabetic ones directly to the model.

        This fast path bypasses the normalizer and pre-tokenizer, which dominate the cost.
        """
        words = words.cast(pa.string())
        char_map = self._spelling
        letters = "".join(map(chr, char_map)).strip()
        is_alpha = pc.match_substring_regex(words, rf"\A ?[{letters}]+\z")
        lines = "\n".join(["", *words.filter(is_alpha).to_numpy(zero_copy_only=False)])
        normalized = pa.array(lines.translate(char_map).split("\n"))[
            1:
        ].dictionary_encode()
        model_only_tokenizer = Tokenizer(self._tokenizer.model)
        alpha_ids = _encode_to_binary(model_only_tokenizer, normalized.dictionary).take(
            normalized.indices
        )
        other_ids = _encode_to_binary(
            self._tokenizer, words.filter(pc.invert(is_alpha))
        )
        return pa.concat_arrays([other_ids, alpha_ids]).take(
            pc.sort_indices(pc.sort_indices(is_alpha))
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map a leading space and each in-word letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]

        pre_tokens = {
            code: pre_tokenize(f"a{chr(code)}a")
            for code in ALPHABET_CODE_POINTS
            if chr(code).isalpha()
        }
        letter_map = {
            code: tokens[0][1:-1]
            for code, tokens in pre_tokens.items()
            if len(tokens) == 1
        }
        return {ord(" "): pre_tokenize(" a")[0][:-1], **letter_map}


def _encode_to_binary(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Tokenize each text and pack its token ids into one binary value."""
    packed_ids = [pa.array([], pa.binary())]
    for row_slice in split_by_size(
        pc.binary_length(texts).to_numpy(), TOKENIZER_CALL_BYTES
    ):
        inputs = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
        encoding = tokenizer.encode(
            inputs, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(inputs) + 1))
        packed_ids.append(
            unflatten_bytes(
                np.array(encoding.ids, TOKEN_ID_DTYPE),
                offsets * TOKEN_ID_DTYPE.itemsize,
            )
        )
    return pa.concat_arrays(packed_ids)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over the ``len + 1`` offsets in UTF-8 bytes.

    Only ASCII and Latin-1 letters are considered, since any other byte may be part of a multi-byte
    whitespace character.
    """

    def match_bytes(characters: bytes) -> np.ndarray:
        table = bytes(byte in characters for byte in range(256))
        return np.frombuffer(text.translate(table), bool)

    text = data.tobytes()
    is_visible = (data > 0x20) & (data < 0x7F)
    is_whitespace = match_bytes(string.whitespace.encode())
    is_letter_end = match_bytes(string.ascii_letters.encode()).copy()
    is_letter_end[1:] |= (data[:-1] == 0xC3) & ~match_bytes("×÷".encode())[1:]
    # Exclude "|" so that special tokens like <|this|> are not split.
    is_punctuation = match_bytes(string.punctuation.replace("|", "").encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible | is_letter_end)[:-1] & is_whitespace[1:]
    is_boundary[1:-1] |= is_letter_end[:-1] & is_punctuation[1:]
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return is_boundary


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eod_token_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eod_token_id``, and split into pieces of up to ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (packed little-endian uint32). Only a document's last piece can be shorter
    than ``max_tokens``. A null or empty text produces one piece with just the end-of-document token.
    Every row is encoded regardless of its id, and the tokenizer file only needs to exist on the
    driver. See ``Encoder`` for ``by_word``.
    """
    texts_df = select_id_and_text(docs_df, id_col, text_col)
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value, by_word)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eod_token_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_tokens)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": unflatten_bytes(
                        ids, np.append(0, np.cumsum(lengths)) * TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )
        del encoder
        release_memory()

    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(tokenize_partition, schema)

"""Byte-level BPE: encoding with the tokenizers library and decoding with a byte lookup table."""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from starmill.llm.texts import (
    unflatten_bytes,
    flatten_bytes,
    select_id_and_text,
    slice_batches,
    split_by_size,
)
from starmill.llm.tokens import ENCODE_BATCH_BYTES, Encoder

# Standard byte-level pre-tokenization pattern: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DECODE_BATCH_TOKENS = 1 << 20

_BYTES_FIELD = StructField("bytes", BinaryType())


def bytes_to_unicode() -> list[str]:
    """Return the printable character that represents each byte in a vocabulary.

    Printable, non-space Latin-1 bytes map to themselves. The rest map to code points from U+0100.
    """
    fallback_chars = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    ]


def tokenizer_from_ranks(path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Build a tokenizer from a rank file with one Base64-encoded token and its rank per line.

    Rank files do not list merges: two adjacent tokens merge if their concatenation is a token,
    lowest rank first. Every split of a token into two others is therefore a merge of that rank.
    """
    byte_to_char = bytes_to_unicode()
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in filter(None, lines)
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class ByteBpe:
    """A byte-level BPE tokenizer, loaded on the driver and broadcast to the executors."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        tokenizer = tokenizer_from_ranks(ranks_path, pattern)
        char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        bytes_by_rank = {
            rank: token.translate(char_to_byte).encode("latin-1")
            for token, rank in tokenizer.get_vocab().items()
        }
        # The extra final entry is the fallback for out-of-vocabulary ids.
        token_bytes = [
            bytes_by_rank.get(rank, "\ufffd".encode())
            for rank in range(max(bytes_by_rank) + 2)
        ]
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())
        self._token_bytes = spark.sparkContext.broadcast(
            pa.array(token_bytes, pa.large_binary())
        )
        self._by_word = pattern == SPLIT_PATTERN

    def encode(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        offsets: bool = True,
        round_trip: bool = False,
    ) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each row's full text, without special tokens.

        With ``offsets``, ``starts`` and ``ends`` hold each token's character span. If a character
        is split across tokens, each of their spans includes it. With ``round_trip``, the same task
        also decodes the ids into ``bytes``.

        Null or empty text yields no tokens. Rows are encoded independently, so null and duplicate
        document ids pass through, and empty input yields empty output.
        """
        tokenizer_json = self._definition
        token_bytes = self._token_bytes
        by_word = self._by_word
        texts = select_id_and_text(docs, id_col, text_col)
        array_cols = ["ids", "starts", "ends"] if offsets else ["ids"]
        array_fields = [
            StructField(name, ArrayType(IntegerType())) for name in array_cols
        ]
        schema = StructType(
            [texts.schema["doc_id"], *array_fields, *[_BYTES_FIELD] * round_trip]
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            token_sizes = (
                pc.binary_length(token_bytes.value).to_numpy().astype(np.int32)
            )
            encoder = None
            for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
                encoder = encoder or Encoder(tokenizer_json.value, by_word)
                ids, row_offsets = encoder.encode(batch["text"])
                spans = (
                    _character_spans(batch["text"], token_sizes[ids], row_offsets)
                    if offsets
                    else ()
                )
                arrays = [
                    pa.ListArray.from_arrays(
                        row_offsets.astype(np.int32), values.view(np.int32)
                    )
                    for values in (ids, *spans)
                ]
                decoded = (
                    [_ids_to_bytes(arrays[0], token_bytes.value)] if round_trip else []
                )
                yield pa.record_batch(
                    [batch["doc_id"], *arrays, *decoded], schema.names
                )

        return texts.mapInArrow(encode_batches, schema)

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Replace a column of token ids with the decoded ``bytes`` and ``text`` columns.

        Bytes are concatenated before UTF-8 decoding, so characters split across tokens are
        restored. If the ids cover only part of a character, such as at a window boundary, ``bytes``
        is still exact and ``text`` contains U+FFFD. Null or unknown ids decode to U+FFFD, and a
        null list is treated as empty. Other columns pass through, except that existing ``bytes``
        and ``text`` columns are overwritten.
        """
        token_bytes = self._token_bytes
        df = df.drop(*{"bytes", "text"} - {ids_col})

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in split_by_size(
                    _list_lengths(batch[ids_col]), DECODE_BATCH_TOKENS
                ):
                    decoded_bytes = _ids_to_bytes(
                        batch[ids_col][row_slice], token_bytes.value
                    )
                    yield batch[row_slice].append_column(
                        "bytes", decoded_bytes
                    ).drop_columns(ids_col)

        decoded = df.mapInArrow(
            decode_batches, StructType([*df.drop(ids_col).schema, _BYTES_FIELD])
        )
        return decoded.withColumn(
            "text", F.make_valid_utf8(F.col("bytes").cast("string"))
        )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _ids_to_bytes(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lookup_ids = np.where(
        (ids >= 0) & (ids < len(token_bytes)), ids, len(token_bytes) - 1
    )
    data, token_offsets = flatten_bytes(token_bytes.take(lookup_ids))
    return unflatten_bytes(
        data, token_offsets[np.append(0, np.cumsum(_list_lengths(id_lists)))]
    )


def _character_spans(
    texts: pa.Array, token_sizes: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and exclusive end character offsets, relative to its own text."""
    data, text_offsets = flatten_bytes(texts)
    cum_chars = np.cumsum(np.append(False, data & 0xC0 != 0x80), dtype=np.int32)
    text_char_starts = np.repeat(cum_chars[text_offsets[:-1]], np.diff(row_offsets))
    byte_ends = np.cumsum(token_sizes, dtype=np.int32)
    return (
        cum_chars[byte_ends - token_sizes + 1] - 1 - text_char_starts,
        cum_chars[byte_ends] - text_char_starts,
    )

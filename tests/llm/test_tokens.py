import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm import queries
from starmill.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, tokenizer_from_ranks
from starmill.llm.tokens import Encoder, tokenize_and_split, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, stored
from tests.support import collect_multiset, collect_tuples

CHARACTERS = " \n\t\r\x0b\x1c\x85\xa0\u2003.,!?'1aZé×|#Σİж日😀\u0301"
FRAGMENTS = [*CHARACTERS, "'s", "'ll", "  ", "the", "aaa", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def by_ranks(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark, ranks_path):
    return ByteBpe(spark, ranks_path)


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_VOCABULARY))


@pytest.fixture(scope="module")
def encoders(ranks_path, by_ranks, word_tokenizer):
    return {
        Encoder(
            tokenizer_from_ranks(ranks_path).to_str(), by_word=True
        ): by_ranks.encode_ordinary,
        Encoder(word_tokenizer.to_str(), by_word=True): lambda s: word_tokenizer.encode(
            s
        ).ids,
    }


@settings(max_examples=500, deadline=None, database=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    for encoder, reference_encode in encoders.items():
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(reference_encode, texts))


def test_encoding_matches_reference_ids_and_offsets_and_round_trips(
    spark, codec, by_ranks, ranks_path
):
    texts = [*EDGE_CASE_TEXTS, "long ünd winding, " * 40_000]
    encoded_df = codec.encode(documents(spark, texts, (3, "one"), (None, "one")))
    reference_tokenizer = tokenizer_from_ranks(ranks_path)
    for doc_id, ids, starts, ends in collect_tuples(encoded_df):
        text = "one" if doc_id is None else texts[doc_id] or ""
        assert list(ids) == by_ranks.encode_ordinary(text)
        assert list(zip(starts, ends)) == reference_tokenizer.encode(text).offsets
    expected = [*enumerate(text or "" for text in texts), (3, "one"), (None, "one")]
    assert collect_multiset(
        codec.decode(encoded_df), "doc_id", "text"
    ) == collect_multiset(expected)


def test_partial_characters_and_unknown_ids_decode_to_replacement_characters(
    spark, codec, by_ranks
):
    ids = by_ranks.encode_ordinary("a𒀀")
    rows = [
        (0, ids[:-1], "old"),
        (1, [ids[0], -1, 10**6, None], "old"),
        (2, None, "old"),
    ]
    decoded_df = codec.decode(
        make_df(spark, rows, "n long, ids array<long>, text string")
    )
    assert collect_tuples(decoded_df.orderBy("n"), "bytes", "text") == [
        (by_ranks.decode_bytes(ids[:-1]), "a\ufffd"),
        ("a\ufffd\ufffd\ufffd".encode(), "a\ufffd\ufffd\ufffd"),
        (b"", ""),
    ]


def test_sample_digests_match_reference_encoder(spark, sample_dir, by_ranks):
    def build_expected_row(doc_id, text):
        ids = by_ranks.encode_ordinary(text)
        serialized_ids = ",".join(map(str, ids))
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_ids, text)
        )
        return doc_id, len(ids), *digests, len(text)

    expected = [
        build_expected_row(*row)
        for row in stored(sample_dir, "documents", "doc_id", "text")
    ]
    assert collect_multiset(
        queries.token_round_trip(spark, sample_dir)
    ) == collect_multiset(expected)


@pytest.mark.parametrize("by_word", [False, True])
def test_only_oversized_documents_are_split_into_max_length_chunks(
    spark, word_tokenizer, by_word
):
    texts = [*EDGE_CASE_TEXTS, "a " * 7, "a " * 8, "a " * 15]
    path = resolve_tokenizer_path(queries.PACKING_VOCABULARY)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array([*word_tokenizer.encode(text or "").ids, 1], "<u4")
        for chunk_index, chunk in enumerate(np.split(ids, range(8, len(ids), 8))):
            expected.append(
                (doc_id, chunk_index, 8 * chunk_index, len(chunk), chunk.tobytes())
            )
    assert collect_multiset(
        tokenize_and_split(documents(spark, texts), path, 8, 1, by_word=by_word)
    ) == collect_multiset(expected)

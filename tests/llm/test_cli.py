"""Tests for the LLM CLI. All texts, including the insult, are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starmill.llm import cli, queries
from starmill.llm.tokens import resolve_tokenizer_path

TEXTS = [
    "The river is quiet",
    "the river is quiet",
    "Licensed under the MIT License. 😀",
    None,
]


@pytest.fixture
def table(tmp_path):
    """Provide a helper that writes columns to a Parquet file and returns its path."""

    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        return tmp_path / f"{name}.parquet"

    return write_table


@pytest.fixture
def docs(table):
    return table("docs", doc_id=range(len(TEXTS)), text=TEXTS)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a helper that runs a command, checks its exit code and returns its output path."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, input_path, *options, exit_code=0):
        argv = [
            command,
            "--input",
            input_path,
            "--output",
            tmp_path / command,
            *options,
        ]
        assert cli.main(list(map(str, argv))) == exit_code
        return tmp_path / command

    return run_command


def column(path, name, sort_key="doc_id") -> list:
    return pq.read_table(path).sort_by(sort_key)[name].to_pylist()


def test_warc_round_trip_and_text_extraction(run, table):
    pages = table(
        "pages", page_id=[1], url=["http://example.test/"], html=["<ul><li>é"]
    )
    records_dir = run("read-warc", run("write-warc", pages))
    assert column(records_dir, "payload", "record_type")[0] == "<ul><li>é".encode()
    assert column(run("page-text", pages), "text", "page_id") == ["- é"]


def test_classifiers_train_and_predict_on_separate_tables(run, table):
    texts = ["the river is quiet", "der Fluss, du Snorkwicht"] * 200
    train = table("train", doc_id=range(400), text=texts, lang=["en", "de"] * 200)
    labels = table("labels", doc_id=range(400), toxic=[0, 1] * 200)
    docs = table("docs", doc_id=[0, 1], text=["Snorkwicht", "quiet river"])
    assert column(run("languages", docs, "--train", train), "lang") == ["de", "en"]
    toxic, clean = column(
        run("toxicity", docs, "--train", train, "--labels", labels), "score"
    )
    assert clean < 0.3 < toxic


def test_dedup_commands_flag_duplicates(run, docs, table):
    assert column(run("exact-copies", docs, "--match-case"), "kept") == [True] * 4
    assert column(run("near-copies", docs), "component_id") == [0, 0, 2, 3]
    vectors = table(
        "vectors", vec_id=[0, 1, 2], embedding=[[1.0, 0.0]] * 3, topic=[7, 8, 7]
    )
    output_dir = run("near-vectors", vectors, "--cosine", 0.9, "--within", "topic")
    assert column(output_dir, "component_id", "vec_id") == [0, 1, 0]


def test_encode_decode_round_trip(run, docs):
    ranks_args = "--ranks", resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    decoded = run("decode", run("encode", docs, *ranks_args), *ranks_args)
    assert column(decoded, "text") == [text or "" for text in TEXTS]


def test_pack_preserves_all_tokens(run, docs):
    path = resolve_tokenizer_path(queries.PACKING_VOCABULARY)
    packed = run("pack", docs, "--tokenizer", path, "--tokens", 6, "--end-id", 1)
    sequences = [
        np.frombuffer(ids, "<u4") for ids in column(packed, "ids", "sequence_id")
    ]
    encoded = Tokenizer.from_file(path).encode(
        " ".join(TEXTS[:-1]), add_special_tokens=False
    )
    assert sorted(np.concatenate(sequences)) == sorted(encoded.ids + [1] * len(TEXTS))
    assert max(map(len, sequences)) == 6


def test_fails_on_missing_input_or_existing_output(run, docs, tmp_path):
    run("licenses", tmp_path / "nothing", exit_code=1)
    output_dir = run("licenses", docs)
    run("licenses", docs, exit_code=1)
    assert column(output_dir, "licenses") == [[], [], ["MIT"], []]

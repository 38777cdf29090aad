import codecs
import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.session import checkpoint
from starmill.sources import file_tasks
from starmill.sources.files import (
    build_line_index,
    list_files,
    read_lines,
    with_checksums,
)
from tests.support import at, collect_multiset, write_file, collect_tuples, values

# Synthetic file contents, including deliberately invalid UTF-8.
BYTE_FRAGMENTS = [
    b"a",
    b"\r",
    b"\n",
    b"\r\n",
    "é".encode(),
    "😀".encode(),
    codecs.BOM_UTF8,
    b"\x0b",
]
FILE_CONTENTS = st.lists(
    st.sampled_from(BYTE_FRAGMENTS * 8 + [b"\xff"]), max_size=20
).map(b"".join)


def split_lines_reference(content: bytes) -> list[str] | None:
    """Decode a whole file and split it into lines, or return None if it is not valid UTF-8."""
    try:
        lines = re.split(r"\r\n|\r|\n", content.decode("utf-8-sig"))
    except UnicodeDecodeError:
        return None
    return lines if lines[-1] else lines[:-1]


@pytest.mark.parametrize("folders_per_task", [0, 2, 100])
def test_list_files_finds_all_files_under_prefix(spark, bucket, folders_per_task):
    expected_paths = [
        "in/.dot",
        "in/_tmp/_a",
        "in/a/b/c/d/deep.csv",
        "in/empty",
        "in/é *?[x]:%20.csv",
    ]
    for path in [*expected_paths, "inbox/other", "top"]:
        write_file(bucket, path, b"", modified="2025-06-24T00:00:00.5")
    files_df = list_files(
        spark, bucket.as_uri(), "in/", folders_per_task=folders_per_task
    )
    assert collect_multiset(
        files_df, "path", "size", "modified_at"
    ) == collect_multiset(
        (path, 0, at("2025-06-24T00:00:00.5")) for path in expected_paths
    )


def test_list_files_distributes_feed_subfolders_across_tasks(spark, bucket):
    for i in range(60):
        write_file(bucket, f"source/hot/2025/{i}/sales.csv", b"")
    files_df = list_files(spark, str(bucket), "source/", folders_per_task=5)
    files_per_partition = collect_multiset(files_df.selectExpr("spark_partition_id()"))
    assert files_per_partition.total() == 60
    assert len(files_per_partition) > spark.sparkContext.defaultParallelism / 2


def test_read_lines_fails_if_file_changes_after_indexing(spark, bucket):
    write_file(bucket, "a", ["one"])
    line_index_df = checkpoint(build_line_index(list_files(spark, str(bucket))))
    write_file(bucket, "a", ["one", "two"])
    with pytest.raises(Exception, match="a changed while being read"):
        read_lines(line_index_df).collect()


def test_checksum_is_none_for_missing_file(bucket):
    assert file_tasks.checksum(file_tasks.FileStore(str(bucket)), "gone") == (None,)


def test_list_files_matches_partial_name_prefix(spark, bucket):
    for path in ["in/sales_1.csv", "in/sales_2/part.csv", "in/stock.csv"]:
        write_file(bucket, path, b"x")
    listed_paths = values(list_files(spark, str(bucket), "in/sales"), "path")
    assert listed_paths == ["in/sales_1.csv", "in/sales_2/part.csv"]


def test_checksum_uses_raw_bytes_regardless_of_extension(spark, bucket):
    write_file(bucket, "not really.gz", bytes(range(256)))
    checksums = values(with_checksums(list_files(spark, str(bucket))), "sha256")
    assert checksums == [hashlib.sha256(bytes(range(256))).hexdigest()]


@pytest.mark.parametrize("block_bytes", [1, 7, 10_000])
def test_line_numbers_do_not_depend_on_block_size(spark, bucket, block_bytes):
    contents = {
        "mixed": "﻿one\r\ntwo\rthrée\n\n\r\na line longer than any block\nlast".encode(),
        "late fault": b"fine\n" * 5 + b"\xc3",
        "empty": b"",
    }
    for path, content in contents.items():
        write_file(bucket, path, content)
    lines_df = read_lines(
        build_line_index(list_files(spark, str(bucket)), block_bytes=block_bytes),
        "path",
    )
    assert collect_multiset(lines_df) == collect_multiset(
        (path, line_number, line)
        for path, content in contents.items()
        for line_number, line in enumerate(split_lines_reference(content) or [], 1)
    )


def test_read_lines_supports_cp1252_encoding(spark, bucket):
    write_file(bucket, "old.csv", "São Brelim,€5".encode("cp1252"))
    lines_df = read_lines(build_line_index(list_files(spark, str(bucket)), "cp1252"))
    assert collect_tuples(lines_df) == [(1, "São Brelim,€5")]


@settings(max_examples=400, deadline=None, database=None)
@given(content=FILE_CONTENTS, block=st.integers(1, 12), peek=st.integers(1, 5))
def test_block_reads_return_each_line_exactly_once(
    tmp_path_factory, content, block, peek
):
    folder = tmp_path_factory.getbasetemp()
    write_file(folder, "generated", content)
    size = len(content)
    file_args = file_tasks.FileStore(str(folder)), "generated", size, None
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(file_tasks, "PEEK_BYTES", peek)
        blocks = [
            file_tasks.measure_block(
                *file_args, offset, min(offset + block, size), "utf-8"
            )
            for offset in range(0, max(size, 1), block)
        ]
    expected = split_lines_reference(content)
    assert any(error for *_, error in blocks) == (expected is None)
    if expected is not None:
        blocks = [span for span in blocks if span[2]]
        payloads = [
            file_tasks.read_block(*file_args, *span[:2], "utf-8")[0] for span in blocks
        ]
        lines_by_block = [payload.decode().split("\n") for payload in payloads]
        assert [line for lines in lines_by_block for line in lines] == expected
        assert [len(lines) for lines in lines_by_block] == [
            count for _, _, count, _ in blocks
        ]


@settings(max_examples=50, deadline=None, database=None)
@given(content=st.binary(max_size=50_000))
def test_copy_preserves_content_and_is_idempotent(tmp_path_factory, content):
    folder = tmp_path_factory.mktemp("copy")
    write_file(folder, "original", content)
    store = file_tasks.FileStore(str(folder))
    for _ in range(2):
        result = file_tasks.copy(
            store, "original", len(content), None, store, "out/copy.gz"
        )
        assert result == (len(content), hashlib.sha256(content).hexdigest(), None)
    assert [file.read_bytes() for file in (folder / "out").iterdir()] == [content]


def test_copy_fails_if_file_grows_after_listing(bucket):
    write_file(bucket, "original", b"longer by now")
    store = file_tasks.FileStore(str(bucket))
    assert (
        "has changed"
        in file_tasks.copy(store, "original", 3, None, store, "out/copy")[2]
    )
    assert list((bucket / "out").iterdir()) == []


def test_copy_does_not_overwrite_existing_file(bucket):
    write_file(bucket, "original", b"new")
    write_file(bucket, "out/copy", b"old")
    store = file_tasks.FileStore(str(bucket))
    assert (
        "already exists"
        in file_tasks.copy(store, "original", 3, None, store, "out/copy")[2]
    )
    assert [file.read_bytes() for file in (bucket / "out").iterdir()] == [b"old"]


def test_copy_fails_and_cleans_up_on_checksum_mismatch(bucket):
    class CorruptingStore(file_tasks.FileStore):
        def chunks(self, path):
            return (chunk[::-1] for chunk in super().chunks(path))

    write_file(bucket, "original", b"abc")
    source = file_tasks.FileStore(str(bucket))
    archive = CorruptingStore(str(bucket))
    assert (
        "checksum"
        in file_tasks.copy(source, "original", 3, None, archive, "out/copy")[2]
    )
    assert list((bucket / "out").iterdir()) == []

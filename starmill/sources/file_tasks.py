"""Executor-side operations on individual directories, files and byte ranges.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and cannot
copy raw bytes. Archiving must include every file, so these functions use ``pyarrow.fs``.
"""

import codecs
import hashlib
import os
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 4 << 20
PEEK_BYTES = 16 << 10
ENTRIES_PER_BATCH = 10_000
ROWS_PER_BATCH = 8
LINE_END = re.compile(rb"\r\n|\r|\n")

# Reasons why a file's lines cannot be read.
CHANGED = "changed"
MISSING = "missing"
UNDECODABLE = "undecodable"


class FileStore:
    """File access relative to a root directory or bucket, given as a path or URI."""

    def __init__(self, root: str):
        location = re.sub(r"^file:(//)?", "", root)
        if "://" in location:
            uri = quote(re.sub(r"^s3[an]:", "s3:", root), safe=":/@")
            self.fs, base_path = fs.FileSystem.from_uri(uri)
        else:
            self.fs = fs.LocalFileSystem()
            base_path = os.path.abspath(location)
        self.base = base_path.rstrip("/") + "/"

    def entries(self, folder: str) -> Iterator[tuple]:
        """Yield (path, is_folder, size, mtime in microseconds) for each entry in a directory."""
        selector = fs.FileSelector(self.base + folder, allow_not_found=True)
        for info in self.fs.get_file_info(selector):
            path = info.path[len(self.base) :]
            if info.is_file:
                yield path, False, info.size, info.mtime_ns // 1000
            elif info.type == fs.FileType.Directory:
                yield path, True, None, None

    def departure(self, path: str, size: int, micros: int | None) -> str | None:
        """Check a file's size and optional mtime, returning ``MISSING``, ``CHANGED`` or None."""
        info = self.fs.get_file_info(self.base + path)
        if not info.is_file:
            return MISSING
        return (
            None
            if info.size == size and micros in (None, info.mtime_ns // 1000)
            else CHANGED
        )

    def exists(self, path: str) -> bool:
        """Return whether the path exists."""
        return self.fs.get_file_info(self.base + path).type != fs.FileType.NotFound

    def chunks(self, path: str) -> Iterator[bytes]:
        """Stream a file in chunks to keep memory usage bounded."""
        with self.fs.open_input_stream(self.base + path, compression=None) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk


def checksum(store: FileStore, path: str) -> tuple[str | None]:
    """Return a 1-tuple of the file's SHA-256, or (None,) if it was deleted after listing."""
    digest = hashlib.sha256()
    try:
        for chunk in store.chunks(path):
            digest.update(chunk)
    except FileNotFoundError:
        return (None,)
    return (digest.hexdigest(),)


def copy(
    store: FileStore,
    path: str,
    size: int,
    micros: int | None,
    archive: FileStore,
    target: str,
) -> tuple:
    """Copy a listed file and return (size, SHA-256, None), or (None, None, error) on failure."""

    def read_validated_chunks() -> Iterator[bytes]:
        yield from store.chunks(path)
        if store.departure(path, size, micros):
            raise OSError(f"{path} has changed since it was listed")

    try:
        return *_copy_and_verify(read_validated_chunks(), path, archive, target), None
    except (OSError, pa.ArrowException) as error:
        return None, None, str(error) or type(error).__name__


def _copy_and_verify(
    chunks: Iterator, path: str, archive: FileStore, target: str
) -> tuple[int, str]:
    """Write, verify and rename a temporary file, so an interruption leaves no partial target.

    Retries are idempotent: an identical target file left by an earlier task attempt is kept.
    """
    target_dir = posixpath.dirname(target)
    temp_path = posixpath.join(target_dir, f"_{uuid.uuid4().hex}.partial")
    digest, size = hashlib.sha256(), 0
    archive.fs.create_dir(archive.base + target_dir)
    try:
        with archive.fs.open_output_stream(
            archive.base + temp_path, compression=None
        ) as output:
            for chunk in chunks:
                digest.update(chunk)
                size += output.write(chunk)
        expected_checksum = (digest.hexdigest(),)
        if checksum(archive, temp_path) != expected_checksum:
            raise OSError(f"the copy of {path} has a different checksum")
        if not archive.exists(target):
            archive.fs.move(archive.base + temp_path, archive.base + target)
        elif checksum(archive, target) != expected_checksum:
            raise FileExistsError(f"{target} already exists with other contents")
        return size, digest.hexdigest()
    finally:
        with suppress(FileNotFoundError):
            archive.fs.delete_file(archive.base + temp_path)


def _find_next_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the position of the first line starting at or after ``offset``, capped at ``limit``."""
    for position in range(offset - 1, limit - 1, PEEK_BYTES):
        # Read one extra byte so that a CRLF is never split across reads.
        match = LINE_END.search(file.read_at(PEEK_BYTES + 1, position))
        if match and match.start() < PEEK_BYTES:
            return min(position + match.end(), limit)
    return limit


def measure_block(
    store: FileStore,
    path: str,
    size: int,
    micros: int,
    offset: int,
    limit: int,
    encoding: str,
) -> tuple[int, int, int, str | None]:
    """Return (start byte, end byte, line count, problem) for the lines that start in a block."""
    try:
        with store.fs.open_input_file(store.base + path) as file:
            start = _find_next_line_start(file, offset, limit) if offset else 0
            end = _find_next_line_start(file, limit, size) if start < limit else start
            content = file.read_at(end - start, start)
    except OSError:
        if problem := store.departure(path, size, micros):
            return offset, offset, 0, problem
        raise
    if start == 0 and content.startswith(codecs.BOM_UTF8):
        start = len(codecs.BOM_UTF8)
        content = content[start:]
    problem = store.departure(path, size, micros)
    try:
        content.decode(encoding)
    except UnicodeDecodeError:
        problem = problem or UNDECODABLE
    line_count = _normalize_line_endings(content).count(b"\n") + 1 if content else 0
    return start, end, line_count, problem


def read_block(
    store: FileStore,
    path: str,
    size: int,
    micros: int,
    start: int,
    end: int,
    encoding: str,
) -> tuple[bytes | None]:
    """Return a byte range's lines as one UTF-8 value, or None if the file changed or is missing."""
    try:
        with store.fs.open_input_file(store.base + path) as file:
            content = _normalize_line_endings(file.read_at(end - start, start))
    except OSError:
        if store.departure(path, size, micros):
            return (None,)
        raise
    if store.departure(path, size, micros):
        return (None,)
    is_utf8 = codecs.lookup(encoding).name == "utf-8"
    return (content if is_utf8 else content.decode(encoding).encode(),)


def _normalize_line_endings(lines: bytes) -> bytes:
    """Convert CRLF and CR line endings to LF and remove the final line terminator."""
    if b"\r" in lines:
        lines = lines.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
    return lines.removesuffix(b"\n")


def make_folder_walker(
    root: str, prefixes: tuple[str, ...], max_subdirs: int, schema: pa.Schema
) -> Callable:
    """Build a ``mapInArrow`` function that recursively lists the directory in each input row.

    Each task lists at most ``max_subdirs`` subdirectories in addition to its input directories.
    The rest are returned as directory rows to be redistributed in the next pass.
    """

    def matches_prefix(path: str, is_folder: bool, *_) -> bool:
        is_ancestor = is_folder and any(
            prefix.startswith(f"{path}/") for prefix in prefixes
        )
        return is_ancestor or path.startswith(prefixes)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store = FileStore(root)
        remaining_subdirs = max_subdirs
        for batch in batches:
            queue = deque(batch["path"].to_pylist())
            while queue:
                for entry in store.entries(queue.popleft()):
                    if not matches_prefix(*entry):
                        continue
                    if entry[1] and remaining_subdirs:
                        queue.append(entry[0])
                        remaining_subdirs -= 1
                    else:
                        yield entry

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_iter = walk(batches)
        while entries := list(islice(entry_iter, ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*entries)), schema=schema)

    return map_batches


def make_row_mapper(
    step: Callable, input_cols: list[str], result_schema: pa.Schema
) -> Callable:
    """Build a ``mapInArrow`` function that applies ``step`` to each row and appends the results.

    Input columns whose names end in ``root`` are passed to ``step`` as ``FileStore`` instances.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store_cache: dict[str, FileStore] = {}

        def get_input_values(rows: pa.RecordBatch, name: str) -> list:
            values = rows[name].to_pylist()
            if not name.endswith("root"):
                return values
            store_cache.update(
                {root: FileStore(root) for root in set(values) - set(store_cache)}
            )
            return [store_cache[root] for root in values]

        for batch in batches:
            for offset in range(0, batch.num_rows, ROWS_PER_BATCH):
                rows = batch.slice(offset, ROWS_PER_BATCH)
                results = map(
                    step, *(get_input_values(rows, name) for name in input_cols)
                )
                for field, values in zip(result_schema, zip(*results)):
                    rows = rows.append_column(field, pa.array(values, field.type))
                yield rows

    return map_batches

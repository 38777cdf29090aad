"""Write pages to WARC archives and read them back, reassembling segmented records.

Executors stream files record by record through ``pyarrow.fs``. Payloads are only shuffled for
segmented records.
"""

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmill.llm.shuffles import salted_join, deduplicate_by_key, with_group_aggregates
from starmill.llm.warc_records import (
    MalformedRecordError,
    parse_http_message,
    build_http_response,
    read_records,
    serialize_record,
)
from starmill.operators.key_filters import KeySet
from starmill.session import materialize
from starmill.sources.file_tasks import FileStore
from starmill.sources.files import TASK_BYTES, list_files
from starmill.sources.folders import HadoopFolder

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

BATCH_BYTES = 4 << 20
BATCH_ROWS = 1024

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_SEGMENT_SCHEMA = pa.schema(
    {"path": pa.string(), "fields": _FIELDS_TYPE, "block": pa.binary()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "fields": _FIELDS_TYPE,
        "segments": pa.int32(),
        "error": pa.string(),
        "http_status": pa.int32(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcLayout:
    """Size thresholds for file rollover, record segmentation, HTTP body chunking, and payload
    deduplication with revisit records."""

    file_bytes: int = 1 << 30
    segment_bytes: int = 16 << 20
    chunk_bytes: int = 8 << 10
    revisit_bytes: int = 1000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    layout: WarcLayout = WarcLayout(),
) -> DataFrame:
    """Write one record per page to new ``.warc.gz`` files and return their paths and sizes.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the highest ID
    gets a response record and the others get revisit records. Each record is a separate gzip member
    with its page ID in the ``Page-ID`` header. The segments of a large record may span multiple
    files. A retried task overwrites its own files.

    Null HTML becomes an empty payload, and a missing URL defaults to ``about:blank``. For duplicate
    IDs, the row with the greatest HTML value is kept. Rows with a null ID are dropped, and empty
    input produces no files.
    """
    root = HadoopFolder(pages.sparkSession, folder)
    run_id = uuid.uuid4()
    root.create()
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col), F.col(url_col), payload).toDF(
        "page_id", "url", "payload"
    )
    pages = deduplicate_by_key(pages.dropna(subset="page_id"), "page_id", "payload")

    digests = pages.where(F.length("payload") >= layout.revisit_bytes).select(
        "page_id",
        "url",
        F.sha1("payload").alias("sha1"),
        F.sha2("payload", 256).alias("sha256"),
    )
    digests = materialize(digests)
    grouped = with_group_aggregates(
        digests, ["sha256"], "page_id", origin=F.max("page_id")
    )
    revisits = materialize(
        grouped.where(F.col("page_id") != F.col("origin")).drop("sha256")
    )
    responses = KeySet(revisits.select("page_id")).others(pages)

    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _WarcWriter(root.uri, run_id, warc_date, layout)
    records = responses.unionByName(revisits, allowMissingColumns=True)
    return materialize(records.mapInArrow(writer.write, "path string, size long"))


@dataclass(frozen=True)
class _WarcWriter:
    root: str
    run: uuid.UUID
    date: str
    layout: WarcLayout

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition to temporary files and rename them once all are complete."""
        store, staged_files = FileStore(self.root), {}
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), BATCH_ROWS)
            for row in batch.slice(offset, BATCH_ROWS).to_pylist()
        )
        records = (record for row in rows for record in self._records(**row))
        for first_record in records:
            name = f"{self.run.hex}-{TaskContext.get().partitionId():06}-{len(staged_files):04}.warc.gz"
            temp_name = f"_{uuid.uuid4().hex}.partial"
            size = 0
            with store.fs.open_output_stream(
                store.base + temp_name, None, BATCH_BYTES
            ) as file:
                size += file.write(gzip.compress(self._file_info(name), mtime=0))
                for record in chain([first_record], records):
                    size += file.write(gzip.compress(record, compresslevel=4, mtime=0))
                    if size >= self.layout.file_bytes:
                        break
            staged_files[name] = temp_name, size
        for name, (temp_name, size) in staged_files.items():
            store.fs.move(store.base + temp_name, store.base + name)
            yield pa.record_batch({"path": [name], "size": [size]})

    def _fields(self, record_type: str, *id_parts: object) -> dict[str, object]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._id(*id_parts),
            "WARC-Date": self.date,
        }

    def _id(self, *id_parts: object) -> str:
        return f"<{uuid.uuid5(self.run, repr(id_parts)).urn}>"

    def _file_info(self, filename: str) -> bytes:
        fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        block = b"software: starmill\r\nformat: WARC File Format 1.1\r\n"
        return serialize_record(self._fields("warcinfo", filename) | fields, block)

    def _records(self, page_id, url, payload, sha1, origin) -> Iterator[bytes]:
        uri_field = {
            "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation)
        }
        digest = (
            hashlib.sha1(payload).digest() if origin is None else bytes.fromhex(sha1)
        )
        fields = (
            self._fields("response" if origin is None else "revisit", page_id, 1)
            | uri_field
        )
        fields |= {
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
            PAGE_ID_FIELD: quote(str(page_id)),
            "Content-Type": "application/http;msgtype=response",
        }
        if origin is not None:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": self._id(origin, 1),
            }
        block = build_http_response(
            payload, "text/html; charset=utf-8", self.layout.chunk_bytes
        )
        offsets = range(0, len(block), self.layout.segment_bytes)
        for segment_number, offset in enumerate(offsets, 1):
            if segment_number > 1:
                fields = (
                    self._fields("continuation", page_id, segment_number) | uri_field
                )
                fields["WARC-Segment-Origin-ID"] = self._id(page_id, 1)
            if len(offsets) > 1:
                fields["WARC-Segment-Number"] = segment_number
            if segment_number == len(offsets) > 1:
                fields["WARC-Segment-Total-Length"] = len(block)
            yield serialize_record(
                fields, block[offset : offset + self.layout.segment_bytes]
            )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a folder into one row per logical record.

    The columns are ``record_id``, ``record_type``, ``url``, ``refers_to``, ``path`` (the record's
    first file), ``fields`` (all headers, keyed by lowercase name), ``segments`` (segment count),
    ``error``, ``http_status`` and ``payload``. The payload is the de-chunked body for HTTP messages
    and the content block for all other records.

    Errors are never silently skipped. A record with a missing segment, an incorrect total length or
    malformed chunks has an ``error`` and a null payload. A corrupt file yields its readable records
    plus one error row. Duplicate segments are counted once.
    """
    files = list_files(spark, folder).where(F.col("path").rlike(r"\.warc(\.gz)?$"))
    file_count, total_bytes = files.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    num_partitions = min(
        file_count,
        max(spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES),
    )
    files = files.select("root", "path").repartition(max(num_partitions, 1))
    # Scanning twice is cheaper than materializing all payloads to split out segmented records.
    unsegmented = files.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    reassembled = _group_segments(segments).mapInArrow(
        _reassemble_segments, from_arrow_schema(_RECORD_SCHEMA)
    )
    column_to_header = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
        "refers_to": "warc-refers-to",
    }
    header_cols = (
        F.col("fields")[header].alias(name) for name, header in column_to_header.items()
    )
    return unsegmented.unionByName(reassembled).select(*header_cols, "*")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate ``columns`` of each revisit from its referenced record, or null if that is missing.

    Any number of revisits may reference the same record. ``records`` is scanned several times, so
    materialize it first, dropping the payloads if their digests are sufficient.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    origins = records.where(~is_revisit).select(
        F.col("record_id").alias("refers_to"), *columns
    )
    revisits = records.where(is_revisit).drop(*columns)
    origins = origins.dropDuplicates(["refers_to"])
    resolved = salted_join(revisits, origins, "refers_to", "record_id", "left")
    return records.where(~is_revisit).unionByName(resolved)


def _group_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin into ordered ``blocks``, setting ``error`` if validation fails.

    Segments are deduplicated during aggregation, so a group is never larger than its record.
    """
    fields = F.col("fields")
    origin_id = F.coalesce(
        fields["warc-segment-origin-id"], fields["warc-record-id"], "path"
    )
    segment_number = fields["warc-segment-number"].try_cast("int")
    records = segments.groupBy(origin_id).agg(
        F.min_by("path", F.struct(segment_number, "path")).alias("path"),
        F.min_by("fields", F.struct(segment_number, "path")).alias("fields"),
        F.max(fields["warc-segment-total-length"].try_cast("long")).alias("total"),
        F.collect_set(F.struct(segment_number.alias("number"), "block")).alias("parts"),
    )
    records = records.withColumn("parts", F.array_sort(F.array_distinct("parts")))
    in_sequence = F.col("parts.number") == F.sequence(F.lit(1), F.size("parts"))
    length = F.reduce(
        "parts.block", F.lit(0).cast("long"), lambda acc, b: acc + F.length(b)
    )
    error = F.when(
        ~in_sequence | F.isnull("total"), "segments are missing or in conflict"
    )
    error = error.when(
        length != F.col("total"), "segments do not add up to the total length"
    )
    blocks = F.col("parts.block").alias("blocks")
    return records.select("path", "fields", blocks, error.alias("error"))


def _iter_raw_records(files: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(path, fields, block, error)`` for each physical record in the files."""
    for file in chain.from_iterable(batch.to_pylist() for batch in files):
        store = FileStore(file["root"])
        path = file["path"]
        with store.fs.open_input_stream(store.base + path, compression=None) as raw:
            stream = io.BufferedReader(raw, BATCH_BYTES)
            stream = gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
            try:
                for fields, block in read_records(stream):
                    yield path, fields, block, None
            except (
                MalformedRecordError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as exc:
                yield path, {}, b"", f"damaged file: {exc}"


def _read_unsegmented_records(
    files: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        _decode_record(path, fields, [block], error)
        for path, fields, block, error in _iter_raw_records(files)
        if "warc-segment-number" not in fields
    )
    return _to_record_batches(rows, _RECORD_SCHEMA)


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        record[:3]
        for record in _iter_raw_records(files)
        if "warc-segment-number" in record[1]
    )
    return _to_record_batches(rows, _SEGMENT_SCHEMA)


def _reassemble_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (_decode_record(**row) for batch in batches for row in batch.to_pylist()),
        _RECORD_SCHEMA,
    )


def _decode_record(
    path: str, fields: Iterable, blocks: list[bytes], error: str | None
) -> tuple:
    fields = dict(fields)
    status = None
    payload = None if error else b"".join(blocks)
    if not error and fields.get("content-type", "").lower().startswith(
        "application/http"
    ):
        try:
            status, payload = parse_http_message(payload)
        except MalformedRecordError as exc:
            error, payload = str(exc), None
    return path, fields, len(blocks), error, status, payload


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches, sizing each row by its last (binary) field."""
    batch, batch_bytes = [], 0
    for row in chain(rows, [None]):
        if batch and (
            row is None or batch_bytes >= BATCH_BYTES or len(batch) >= BATCH_ROWS
        ):
            yield pa.record_batch(list(map(list, zip(*batch))), schema=schema)
            batch, batch_bytes = [], 0
        if row is not None:
            batch.append(row)
            batch_bytes += len(row[-1] or b"")

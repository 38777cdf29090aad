"""Load files into bronze as raw, numbered lines. Each delivery loads atomically, exactly once."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.errors import RunFailedError
from starmill.functions.paths import ARCHIVE_PREFIX, FEED_SUFFIX
from starmill.functions.times import utc_date
from starmill.operators.dedup import keep_latest
from starmill.operators.fields import union_all
from starmill.plans.archive import list_archive
from starmill.session import checkpoint, run_concurrently
from starmill.sources.file_tasks import UNDECODABLE
from starmill.sources.files import build_line_index, read_lines
from starmill.sources.tables import TableVersion, current, publish
from starmill.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A file redelivered to the same path is a new delivery if its modification time or size differs.
DELIVERY = ["source_file", "delivered_at", "size"]

READ_ATTEMPTS = 5


class Bookmark(NamedTuple):
    """A downstream table's read position in bronze, which is append-only with one folder per batch.

    The first ``batches`` batches are fully processed. For later batches partially processed by a
    replay, ``days`` holds each batch's inclusive ingestion date watermark.
    """

    batches: int = 0
    days: Sequence[str] = ()

    @classmethod
    def of(cls, table: TableVersion) -> "Bookmark":
        """Return the bookmark stored under ``bronze`` in a table's progress metadata."""
        return cls(*table.progress.get("bronze", ()))

    @classmethod
    def at_end(cls, bronze: TableVersion) -> "Bookmark":
        """Return a bookmark that marks all batches as processed."""
        return cls(len(bronze.parts))

    def is_at_end(self, bronze: TableVersion) -> bool:
        """Return whether all batches have been fully processed."""
        return self.batches == len(bronze.parts)

    def through(self, bronze: TableVersion, day: date) -> "Bookmark":
        """Return this bookmark advanced past all lines ingested on or before ``day``."""
        watermarks = [*self.days, *[""] * len(bronze.parts)][
            : len(bronze.parts) - self.batches
        ]
        return Bookmark(
            self.batches, [max(watermark, day.isoformat()) for watermark in watermarks]
        )

    def unread(self, bronze: TableVersion) -> DataFrame:
        """Return the unprocessed lines without scanning fully processed batches."""
        pending = bronze.parts[self.batches :]
        unread_dfs = [replace(bronze, parts=pending[len(self.days) :]).rows]
        for day in set(self.days):
            partial_batches = tuple(
                part for part, watermark in zip(pending, self.days) if watermark == day
            )
            is_unread = F.isnull("ingested_at") | (
                utc_date("ingested_at") > date.fromisoformat(day)
            )
            unread_dfs.append(
                replace(bronze, parts=partial_batches).rows.filter(is_unread)
            )
        return union_all(unread_dfs)


def load_files(warehouse: Warehouse, files: DataFrame) -> int:
    """Append the lines of new deliveries to bronze and return the number of lines loaded.

    ``files`` is a file listing with each delivery's ``source_file`` and ``delivered_at``, and the
    ``ingested_at`` to assign to its lines. Lines and ledger entries are published atomically, and
    detecting new files never scans bronze.

    A file is skipped if it is not UTF-8, is missing, or no longer matches its listed size and
    modification time. The ledger records its ``problem``, and the other files still load. A
    changed file is loaded in full once it is listed again.
    """
    new_files = checkpoint(
        keep_latest(
            filter_unloaded_files(warehouse, files), DELIVERY, ["ingested_at", "path"]
        )
    )
    if not new_files.count():
        return 0
    bronze, ledger = current(warehouse.bronze, warehouse.loaded_files)
    for _ in range(READ_ATTEMPTS):
        line_index = checkpoint(build_line_index(new_files))
        lines = read_lines(line_index, "source_file", "ingested_at", skip_changed=True)
        entries = _build_ledger_entries(line_index, len(bronze.parts))
        (staged_bronze, written_lines), (staged_ledger, _), totals = run_concurrently(
            warehouse.spark,
            partial(bronze.add, lines),
            partial(ledger.add, entries),
            entries.groupBy("problem").agg(F.count("*"), F.sum("line_count")).collect,
        )
        # Lines are missing only if a file changed after indexing. Reindexing excludes that file.
        if (loaded_count := written_lines.count()) == sum(
            line_count for *_, line_count in totals
        ):
            break
    else:
        raise RunFailedError(
            "files kept changing while they were read; nothing was loaded"
        )
    publish(staged_bronze, staged_ledger)
    for problem, file_count, _ in totals:
        if problem:
            logger.warning(
                "%d files gave no lines (%s); see %s",
                file_count,
                problem,
                ledger.table.path,
            )
    return loaded_count


def load_archive(warehouse: Warehouse) -> int:
    """Load the archived feed files, identified by their archive path and modification time."""
    files = with_delivery_metadata(
        filter_feed_files(list_archive(warehouse.spark, warehouse.archive_root))
    )
    return load_files(warehouse, files.withColumn("ingested_at", F.col("modified_at")))


def with_delivery_metadata(files: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``delivered_at`` for files read in place rather than from a copy."""
    return files.withColumns(
        {"source_file": F.col("path"), "delivered_at": F.col("modified_at")}
    )


def filter_unloaded_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the files not yet in bronze under either their delivery key or archive path."""
    completed = get_completed_deliveries(warehouse)
    loaded_copies = completed.filter(F.col("path").startswith(ARCHIVE_PREFIX)).select(
        "path"
    )
    return files.join(loaded_copies, "path", "left_anti").join(
        completed, DELIVERY, "left_anti"
    )


def get_completed_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return the ledger entries of fully read deliveries, including empty and undecodable ones."""
    is_complete = F.isnull("problem") | (F.col("problem") == UNDECODABLE)
    return warehouse.loaded_files.read().filter(is_complete)


def filter_feed_files(files: DataFrame) -> DataFrame:
    """Return the files whose path ends with the feed suffix."""
    return files.filter(F.col("path").endswith(FEED_SUFFIX))


def get_skipped_files(warehouse: Warehouse) -> DataFrame:
    """Return the skipped files and their ``problem``: undecodable, missing or changed."""
    entries = warehouse.loaded_files.read().dropna(subset="problem")
    return entries.select("source_file", "delivered_at", "problem").distinct()


def _build_ledger_entries(line_index: DataFrame, bronze_batch: int) -> DataFrame:
    line_count = F.sum(F.when(F.isnull("problem"), F.col("line_count")).otherwise(0))
    by_file = line_index.groupBy(*DELIVERY, "path", "ingested_at", "problem")
    return by_file.agg(
        line_count.alias("line_count"), F.lit(bronze_batch).alias("bronze_batch")
    )

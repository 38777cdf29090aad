"""Versioned warehouse tables stored as plain Parquet folders and tracked by a commit log.

Spark writes every change to new folders. A small commit file then lists the folders of one table,
or of several tables that must change atomically. Readers see the previous version until that file
exists, so a failed job exposes no partial writes. Spark's overwrite mode, by contrast, deletes the
old table first.

Folders are kept or replaced as a unit. Partitioned tables have folders per month or day, so a
change rewrites only the affected partitions. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from copy import copy
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.errors import ConcurrentWriteError
from starmill.operators.contracts import require_same_columns
from starmill.operators.fields import union_all
from starmill.operators.key_filters import KeySet
from starmill.schemas import DATE, STRING, columns
from starmill.session import create_literal_df, clone_session_with_one_file_per_task
from starmill.sources.folders import HadoopFolder

DATA_DIR = "data"
FOLDERS_PER_PARTITION = 32

# Spark's partition name for null values.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TablePart(NamedTuple):
    """One data folder: a path relative to the table, or the URI of adopted external data."""

    folder: str
    partition: str | None = None
    batch: str | None = None

    @property
    def adopted(self) -> bool:
        """Whether the folder is external to the table."""
        return not self.folder.startswith(f"{DATA_DIR}/")


class UpsertResult(NamedTuple):
    """The folders of the upserted rows, and the partitions that previously contained their keys.

    ``held_in`` is None if the upsert rewrote external data, which is unpartitioned.
    """

    folders: Sequence[str]
    held_in: Sequence[str] | None


class WriteMetrics:
    """The ``row_count`` and other named aggregates observed during a write.

    Metrics are collected in the write stage, where Spark counts a retried task only once.
    """

    def __init__(self, **aggregates: Column):
        self._aggregates = {"row_count": F.count("*"), **aggregates}
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach an observation that collects the metrics when the DataFrame is written."""
        metric_exprs = (expr.alias(name) for name, expr in self._aggregates.items())
        return df.observe(self._observation, *metric_exprs)

    def __getitem__(self, name: str) -> Any:
        return self._observation.get[name]


@dataclass(frozen=True)
class TableVersion:
    """An immutable table snapshot. Changes write data and return a draft (uncommitted version).

    ``number`` counts the table's commits, and ``progress`` holds the progress metadata recorded by
    the jobs that made them.
    """

    table: Table
    schema: StructType
    number: int = 0
    parts: tuple[TablePart, ...] = ()
    progress: dict = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        """The resolved paths of the data folders."""
        return [self.table.folder.resolve(part.folder) for part in self.parts]

    @cached_property
    def prunable_rows(self) -> DataFrame:
        """The rows with the table's partition column, if any, to allow partition pruning."""
        return self.table.scan(self)

    @cached_property
    def rows(self) -> DataFrame:
        """The rows of this version, unaffected by later commits."""
        return self.prunable_rows.select(*self.schema.names)

    @property
    def is_laid_out(self) -> bool:
        """Whether this version has data and all of it is stored in partition folders."""
        return bool(self.parts) and all(part.partition for part in self.parts)

    def rows_by_file(self) -> DataFrame:
        """Read one file per task, which is at most one write task's output for one partition."""
        table = copy(self.table)
        table.spark = clone_session_with_one_file_per_task(table.spark)
        return replace(self, table=table).rows

    @property
    def last_upsert(self) -> UpsertResult | None:
        """The result of the latest upsert, if all its folders are still part of this version."""
        metadata = self.progress.get("upsert")
        folders = {part.folder for part in self.parts}
        result = UpsertResult(*metadata) if metadata else None
        return result if result and folders.issuperset(result.folders) else None

    def only(self, predicate: Callable[[TablePart], bool]) -> TableVersion:
        """Return this version filtered to the folders that match ``predicate``."""
        return replace(self, parts=tuple(filter(predicate, self.parts)))

    def noting(self, **progress) -> TableVersion:
        """Return a draft with added progress metadata, to be committed with its data."""
        return replace(self, progress=self.progress | progress)

    def emptied(self) -> TableVersion:
        """Return an empty draft with the table's declared schema."""
        return replace(self, schema=self.table.schema, parts=())

    def add(
        self,
        df: DataFrame,
        batch: str | None = None,
        tally: WriteMetrics | None = None,
        distributed: bool = False,
    ) -> tuple[TableVersion, DataFrame]:
        """Append rows and return the draft and the written rows. Raise on a column mismatch.

        Set ``distributed`` to skip the shuffle if ``df`` is already distributed by partition.
        """
        require_same_columns(self.schema, df.schema)
        name = f"{DATA_DIR}/write={uuid.uuid4().hex}"
        df = df.select(*self.schema.names)
        df = df if distributed else self.table.distribute(df)
        new_parts = self.table.save(tally.watch(df) if tally else df, name)
        added = replace(
            self, parts=tuple(part._replace(batch=batch) for part in new_parts)
        )
        return (
            replace(self, parts=self.parts + added.parts) if self.parts else added
        ), added.rows

    def swap(self, old: TableVersion, df: DataFrame) -> TableVersion:
        """Return a draft with the folders of ``old`` replaced by the rows of ``df``."""
        return self.only(lambda part: part not in old.parts).add(df)[0]

    def holding(
        self, keys: KeySet, known_partitions: Collection[str] | None = None
    ) -> TableVersion:
        """Return this version pruned to the folders that may contain any of the keys.

        Only key columns are scanned. Passing ``known_partitions`` skips the scan.
        """
        partitioned, partitions = (
            self.only(lambda part: part.partition is not None),
            known_partitions or (),
        )
        if known_partitions is None and partitioned.parts and keys.count:
            partition_col = F.col(self.table.partition_column).cast("string")
            matched_df = keys.matching(
                partitioned.prunable_rows.select(*keys.names, partition_col)
            )
            partitions = {
                row[0] or DEFAULT_PARTITION
                for row in matched_df.drop(*keys.names).distinct().collect()
            }
        return self.only(
            lambda part: keys.count and part.partition in {None, *partitions}
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        tally: WriteMetrics | None = None,
        known_partitions: Collection[str] | None = None,
    ) -> tuple[TableVersion, DataFrame]:
        """Like ``add``, but replace all existing rows that have matching keys.

        ``df`` is evaluated once, and only the partitions that contain its keys are rewritten.
        Callers that know all those partitions can pass ``known_partitions`` to skip the key scan.
        """
        tally, rewritten = tally or WriteMetrics(), set()
        draft, written_df = self.add(df, tally=tally)
        folders = [part.folder for part in draft.parts[len(self.parts) :]]
        if self.parts:
            upsert_keys = KeySet(written_df.select(*keys), count=tally["row_count"])
            if (affected := self.holding(upsert_keys, known_partitions)).parts:
                draft = draft.swap(affected, upsert_keys.others(affected.rows))
                rewritten = {part.partition for part in affected.parts}
        result = UpsertResult(folders, None if None in rewritten else sorted(rewritten))
        return draft.gathered().noting(upsert=result), written_df

    def gathered(self, max_folders: int = FOLDERS_PER_PARTITION) -> TableVersion:
        """Compact each partition that exceeds ``max_folders`` into one folder and return the draft."""
        folder_counts = Counter(
            part.partition for part in self.parts if not part.adopted
        )
        to_compact = self.only(
            lambda part: folder_counts[part.partition] > max_folders
            and not part.adopted
        )
        return (
            self.swap(to_compact, to_compact.rows.hint("rebalance"))
            if to_compact.parts
            else self
        )

    def publish(self, **progress) -> None:
        """Commit this draft with the given progress metadata."""
        publish(self.noting(**progress))


def publish(*drafts: TableVersion) -> None:
    """Atomically commit drafts of tables that share a commit log."""
    (commit_log,) = {draft.table.pointer for draft in drafts}
    commit_log.move(drafts)


class CommitLog:
    """Numbered JSON commit files. The latest lists the current folders of a group of tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _folder(self) -> HadoopFolder:
        return HadoopFolder(self.spark, self.path)

    def read(self) -> tuple[int, dict]:
        """Return the latest commit number and its table metadata.

        Commit numbers are contiguous, so an exponential search finds the latest in a few probes.
        """

        def is_missing(number: int) -> bool:
            return not self._folder.exists(f"{number:010d}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return number, (
            json.loads(self._folder.read_text(f"{number:010d}.json")) if number else {}
        )

    def move(self, drafts: Sequence[TableVersion]) -> None:
        """Commit the drafts, raising if any of their tables has changed since it was read."""
        number, tables = self.read()
        for draft in drafts:
            if tables.get(draft.table.name, {}).get("number", 0) != draft.number:
                raise ConcurrentWriteError(f"another job changed {draft.table.path}")
            tables[draft.table.name] = {
                "schema": draft.schema.jsonValue(),
                "number": draft.number + 1,
                "parts": draft.parts,
                "progress": draft.progress,
            }
        if not self._folder.create_text(f"{number + 1:010d}.json", json.dumps(tables)):
            raise ConcurrentWriteError(f"another job moved {self.path}")


class Table:
    """A persisted table with a declared schema. It reads as empty until its first write."""

    partition_column: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        commit_log: CommitLog | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.name = path.rpartition("/")[2] if commit_log else "table"
        self.pointer = commit_log or CommitLog(spark, f"{path}/pointer")

    @cached_property
    def folder(self) -> HadoopFolder:
        """The table's root folder."""
        return HadoopFolder(self.spark, self.path)

    def scan(self, version: TableVersion) -> DataFrame:
        """Read the folders of a version."""
        if not version.parts:
            return create_literal_df(self.spark, [], version.schema)
        return self.spark.read.schema(version.schema).parquet(*version.folders)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Distribute rows across write tasks. This is a no-op for unpartitioned tables."""
        return df

    def save(self, df: DataFrame, name: str) -> list[TablePart]:
        """Write rows to the new relative path ``name`` and return the created folders."""
        df.write.parquet(self.folder.resolve(name))
        return [TablePart(name)]

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        return current(self)[0]

    def read(self) -> DataFrame:
        """Read the rows of the latest committed version."""
        return self.current().rows

    def adopt(self, path: str) -> None:
        """Initialize a new table from external Parquet data without copying or modifying it."""
        part = TablePart(HadoopFolder(self.spark, path).uri)
        TableVersion(
            self, self.spark.read.parquet(path).schema, parts=(part,)
        ).publish()

    def draft(self, df: DataFrame) -> TableVersion:
        """Stage a full replacement of the table, which can be validated before it is committed."""
        return self.current().emptied().add(df)[0]

    def replace(self, df: DataFrame, **progress) -> DataFrame:
        """Replace the table's contents and return the written rows."""
        draft = self.draft(df)
        draft.publish(**progress)
        return draft.rows

    def draft_update(self, transform: Callable[[DataFrame], DataFrame]) -> TableVersion:
        """Apply ``transform`` to the whole table and return a draft. Intended for small tables."""
        base = self.current()
        return base.swap(base, transform(base.rows))

    def append(self, df: DataFrame, batch: str | None = None, **progress) -> DataFrame:
        """Append ``df`` and return the written rows. Idempotent for a given ``batch`` label."""
        base = self.current()
        if batch and (existing := base.only(lambda part: part.batch == batch)).parts:
            return existing.rows
        draft, written_df = base.add(df, batch)
        draft.publish(**progress)
        return written_df

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df``, replacing all rows with matching keys, and return the written rows."""
        draft, written_df = self.current().upsert(df, keys)
        draft.publish()
        return written_df


def current(*tables: Table) -> list[TableVersion]:
    """Return a consistent snapshot of the latest versions of tables that share a commit log."""
    (commit_log,) = {table.pointer for table in tables}
    _, committed = commit_log.read()

    def parse_version(
        table: Table, schema: dict, number: int, parts: list, progress: dict
    ) -> TableVersion:
        table_parts = tuple(TablePart(*part) for part in parts)
        return TableVersion(
            table, StructType.fromJson(schema), number, table_parts, progress
        )

    return [
        (
            parse_version(table, **committed[table.name])
            if table.name in committed
            else TableVersion(table, table.schema)
        )
        for table in tables
    ]


class PartitionSpec(NamedTuple):
    """A partition column, its date expression, and the sort order within each file."""

    column: str
    date: Callable[[], Column]
    sort_by: Sequence[str] = ()


class PartitionedTable(Table):
    """A table with folders per month or day, which Spark exposes as a partition column.

    Skewed partitions are split across multiple tasks and files. Adopted external data is
    partitioned when it is first rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionSpec,
        commit_log: CommitLog | None = None,
    ):
        super().__init__(spark, path, schema, commit_log)
        self.layout = layout
        self.partition_column = layout.column

    def scan(self, version: TableVersion) -> DataFrame:
        """Read the folders of a version, using a common base path for partition discovery."""
        managed = version.only(lambda p: not p.adopted)
        external = version.only(lambda p: p.adopted)
        scans = []
        if managed.parts:
            schema = columns(
                version.schema, write=STRING, **{self.partition_column: DATE}
            )
            reader = self.spark.read.option("basePath", self.folder.resolve(DATA_DIR))
            scans.append(reader.schema(schema).parquet(*managed.folders).drop("write"))
        if external.parts or not managed.parts:
            scans.append(
                super()
                .scan(external)
                .withColumn(self.layout.column, self.layout.date())
            )
        return union_all(scans)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition column. This needs no sampling, so ``df`` is evaluated once."""
        column = self.partition_column
        return (
            df.withColumn(column, self.layout.date())
            .hint("rebalance", column)
            .drop(column)
        )

    def save(self, df: DataFrame, name: str) -> list[TablePart]:
        """Write one folder per partition."""
        column = self.partition_column
        prefix = f"{self.partition_column}="
        with_partition_df = df.withColumn(column, self.layout.date())
        sorted_df = with_partition_df.sortWithinPartitions(column, *self.layout.sort_by)
        sorted_df.write.partitionBy(column).parquet(self.folder.resolve(name))
        entries = [
            entry for entry in self.folder.names(name) if entry.startswith(prefix)
        ]
        return [
            TablePart(f"{name}/{entry}", entry.removeprefix(prefix))
            for entry in entries
        ]

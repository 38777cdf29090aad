"""Shared helpers for comparing results and building small test inputs."""

import io
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.plans import feed, master_data
from starmill.session import create_literal_df
from starmill.sources.tables import CommitLog, Table, TableVersion

MEMBER_NAMES = dict(
    zip(schemas.DIMENSIONS, ["Aland", "North", "Quay", "Rope", "Bulk", "Shop"])
)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or the given columns as tuples, in row order, with timestamps in UTC."""
    data = data.select(list(columns)) if columns else data
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def list_to_tuple(value):
        return tuple(value) if isinstance(value, list) else value

    return list(
        zip(*(map(list_to_tuple, column.to_pylist()) for column in table.columns))
    )


def collect_multiset(data: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count the occurrences of each row, for order-independent comparisons."""
    return Counter(
        collect_tuples(data, *columns) if isinstance(data, DataFrame) else data
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls first."""
    return [value for (value,) in collect_tuples(df.select(column).orderBy(column))]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the dataset's tables as views."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table)).create_view(table.stem)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    is_float = [pa.types.is_floating(field.type) for field in expected.schema]

    def sort_key(row: tuple) -> list:
        pairs = sorted(zip(is_float, row), key=lambda pair: pair[0])
        return [(value is not None, value) for _, value in pairs]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right and type(left) is type(right)

    actual_rows = sorted(collect_tuples(actual), key=sort_key)
    expected_rows = sorted(collect_tuples(expected), key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(values_match, left, right)), f"got {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def uri_to_path(uri: str) -> Path:
    """Convert a ``file:`` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def write_file(
    root: Path, path: str, content: bytes | Sequence[str], modified="2025-06-25"
) -> None:
    """Write bytes or lines of text to a file and set its modification time."""
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(
        content if isinstance(content, bytes) else "\n".join(content).encode()
    )
    os.utime(file, (at(modified).timestamp(),) * 2)


def write_master_files(root: Path) -> None:
    """Write the six master data files, each with the one member ``make_feed_line`` references."""
    for name, header in master_data.HEADERS.items():
        write_file(root, f"{name}.csv", [",".join(header), f"1,{MEMBER_NAMES[name]}"])


def make_bronze_df(
    spark: SparkSession, *lines: str, day="2025-04-02", file="a/1.csv"
) -> DataFrame:
    """Build a bronze DataFrame from the raw lines of one source file."""
    rows = [
        (file, at(day), line_number, line) for line_number, line in enumerate(lines, 1)
    ]
    return create_literal_df(spark, rows, schemas.BRONZE)


def make_silver_df(spark: SparkSession, *lines: str, file="a/1.csv") -> DataFrame:
    """Build a silver DataFrame from valid feed lines."""
    orders_df = feed.get_latest_valid_orders(make_bronze_df(spark, *lines, file=file))
    return feed.to_silver_rows(orders_df, at("2025-04-02"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if ``df`` was already collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class Interrupted(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def interrupted_at(table: Table) -> Iterator[None]:
    """Inject a failure just before a commit to the table and assert that the block raises."""
    original_move = CommitLog.move

    def failing_move(commit_log: CommitLog, versions: Sequence[TableVersion]) -> None:
        if any(version.table.path == table.path for version in versions):
            raise Interrupted("Interrupted")
        original_move(commit_log, versions)

    with patch.object(CommitLog, "move", failing_move), pytest.raises(
        Exception, match="Interrupted"
    ):
        yield


@contextmanager
def interrupted_writing(table: Table) -> Iterator[None]:
    """Inject a failure when the table's data is written and assert that the block raises."""
    save_patch = patch.object(table, "save", side_effect=Interrupted("Interrupted"))
    with save_patch, pytest.raises(Exception, match="Interrupted"):
        yield


def get_rewritten_partitions(previous: TableVersion) -> set[str]:
    """Return the partitions whose directories have changed since the given table version."""
    return {
        part.partition
        for part in set(previous.parts) ^ set(previous.table.current().parts)
    }


def count_scanned_files(df: DataFrame, table: Table) -> int:
    """Count the table's files that the plan scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.selectedPartitions().totalNumberOfFiles()
        for scan in scans
        if f"/{table.name}/" in scan.relation().location().rootPaths().toString()
    )


@contextmanager
def actions_run(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Record the DataFrames that the block counts, collects or writes."""
    df_class, recorded_dfs = type(spark.range(0)), []

    def spy_on(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            recorded_dfs.append(df)
            return action(df)

        return wrapper

    count, collect, write = map(
        spy_on, (df_class.count, df_class.collect, df_class.write.fget)
    )
    with patch.multiple(df_class, count=count, collect=collect, write=property(write)):
        yield recorded_dfs


def count_partition_reads(
    action_dfs: Iterable[DataFrame], version: TableVersion
) -> Counter:
    """Count how many of the recorded actions read from each partition of a table version."""
    input_files = [unquote(" ".join(df.inputFiles())) for df in action_dfs]
    partitions_read = (
        {part.partition for part in version.parts if part.folder in files}
        for files in input_files
    )
    return Counter(
        partition for partitions in partitions_read for partition in partitions
    )


def make_extract_line(region="1", order_id="100000001", units="3") -> str:
    """Build a synthetic line in the legacy system's extract format."""
    return f"{region},1,1,1,11/20/2018,{order_id},12/1/2018,{units},41.5,20.25"


def make_feed_line(
    order_id="1", order_date="2025-04-01", units="2", **overrides: str
) -> str:
    """Build a synthetic feed line from valid defaults and optional field overrides."""
    fields = {
        "region": "North",
        "country": "Aland",
        "item": "Rope",
        "channel": "Shop",
        "order_date": order_date,
        "order_id": order_id,
        "ship_date": "",
        "units": units,
        "price": "10.00",
        "cost": "6.00",
        "branch": "Quay",
        "category": "Bulk",
    }
    return ",".join((fields | overrides).values())


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        values(df.selectExpr("spark_partition_id() AS n").groupBy("n").count(), "count")
    )

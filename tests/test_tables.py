import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmill.errors import ConcurrentWriteError, SchemaMismatchError
from starmill.schemas import DATE, INT, STRING, columns
from starmill.session import create_literal_df
from starmill.sources.tables import (
    DEFAULT_PARTITION,
    PartitionSpec,
    CommitLog,
    Table,
    publish,
)
from tests.support import (
    collect_multiset,
    count_scanned_files,
    uri_to_path,
    get_rewritten_partitions,
    values,
)

KEY_VALUE_SCHEMA = columns(key=STRING, value=INT)
DATED_SCHEMA = columns(day=DATE, key=STRING)


@pytest.fixture
def table(warehouse):
    return warehouse.table("it's a table", KEY_VALUE_SCHEMA)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, KEY_VALUE_SCHEMA)


def test_table_is_empty_before_first_write(table):
    assert table.read().schema == KEY_VALUE_SCHEMA
    assert table.read().isEmpty()


def test_failed_write_preserves_existing_rows(table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("value", F.raise_error("disk full").cast("int"))
        )
    assert collect_multiset(table.read()) == collect_multiset([("a", 1)])


def test_staged_write_is_not_visible_until_published(table, pairs):
    previous_df = table.replace(pairs(("a", 1)))
    staged_write = table.draft(pairs(("b", 2)))
    assert values(table.read(), "key") == ["a"]
    staged_write.publish()
    assert values(table.read(), "key") == ["b"]
    assert values(previous_df, "key") == ["a"]


def test_conflicting_commit_raises_concurrent_write_error(table, pairs):
    first_write = table.draft(pairs(("a", 1)))
    second_write = table.draft(pairs(("b", 2)))
    first_write.publish()
    with pytest.raises(ConcurrentWriteError):
        second_write.publish()
    assert values(table.read(), "key") == ["a"]


def test_current_returns_latest_version_and_retains_progress_metadata(table):
    table.current().publish(first=True)
    for version in range(2, 20):
        table.current().publish(step=version)
        assert table.current().number == version
    assert table.current().progress == {"first": True, "step": 19}


def test_append_with_batch_id_is_idempotent(table, pairs):
    table.append(pairs(("a", 1)), batch="monday")
    retry_df = table.append(pairs(("b", 2)), batch="monday")
    table.append(pairs(("a", 1)))
    assert collect_multiset(retry_df) == collect_multiset([("a", 1)])
    assert collect_multiset(table.read()) == collect_multiset([("a", 1), ("a", 1)])


def test_upsert_replaces_all_matching_rows_and_keeps_null_keys(table, pairs):
    table.replace(pairs(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)).coalesce(1))
    table.upsert(pairs(("a", 9), ("c", 5), (None, 6)), ["key"])
    expected = [("a", 9), ("b", 3), ("b", 3), ("c", 5), (None, 4), (None, 6)]
    assert collect_multiset(table.read()) == collect_multiset(expected)


def test_tables_sharing_commit_log_commit_atomically(spark, warehouse, pairs):
    commit_log = CommitLog(spark, warehouse.path("shared"))
    table_a, table_b = (
        warehouse.table(name, KEY_VALUE_SCHEMA, commit_log) for name in ("one", "other")
    )
    staged_writes = table_a.draft(pairs(("a", 1))), table_b.draft(pairs(("b", 2)))
    table_b.replace(pairs(("c", 3)))
    with pytest.raises(ConcurrentWriteError):
        publish(*staged_writes)
    assert (values(table_a.read(), "key"), values(table_b.read(), "key")) == ([], ["c"])
    publish(staged_writes[0], table_b.draft(pairs(("d", 4))))
    assert (values(table_a.read(), "key"), values(table_b.read(), "key")) == (
        ["a"],
        ["d"],
    )


def test_relocated_table_preserves_rows(spark, table, pairs, tmp_path):
    table.replace(pairs(("a", 1), ("b", 2)).repartition(2))
    table.upsert(pairs(("a", 9)), ["key"])
    new_path = shutil.copytree(uri_to_path(table.path), tmp_path / "elsewhere")
    assert collect_multiset(
        Table(spark, str(new_path), KEY_VALUE_SCHEMA).read()
    ) == collect_multiset([("a", 9), ("b", 2)])


@pytest.mark.parametrize(
    ("selected", "column"),
    [
        (["key", "value", "1 AS extra"], "extra"),
        (["key"], "value"),
        (["key", "CAST(value AS BIGINT) AS value"], "value"),
    ],
)
def test_schema_mismatch_is_rejected_before_writing(table, pairs, selected, column):
    table.replace(pairs(("a", 1)))
    with pytest.raises(SchemaMismatchError, match=column) as exc_info:
        table.upsert(pairs(("a", 2)).selectExpr(*selected), ["key"])
    assert exc_info.value.columns == [column]
    assert len(table.folder.names("data")) == 1
    assert collect_multiset(table.read()) == collect_multiset([("a", 1)])


def test_upsert_does_not_modify_external_data_files(table, pairs, tmp_path):
    external_dir = tmp_path / "someone's 100% dätä"
    pairs(("a", 1), ("b", 2), ("c", None)).repartition(3).write.parquet(
        str(external_dir)
    )
    before = {file: file.read_bytes() for file in external_dir.iterdir()}
    table.adopt(str(external_dir))
    table.upsert(pairs(("a", 9)), ["key"])
    assert collect_multiset(table.read()) == collect_multiset(
        [("a", 9), ("b", 2), ("c", None)]
    )
    assert {file: file.read_bytes() for file in external_dir.iterdir()} == before


@pytest.fixture
def monthly(spark, warehouse):
    partition_spec = PartitionSpec("month", lambda: F.trunc("day", "month"))
    table = warehouse.table(
        "monthly",
        DATED_SCHEMA,
        CommitLog(spark, warehouse.path("pointer")),
        partition_spec,
    )
    days = [
        date(2025, 1, 31),
        date(2025, 1, 1),
        date(2025, 3, 31),
        date(2025, 4, 1),
        None,
    ]
    table.replace(create_literal_df(spark, zip(days, "abcde"), DATED_SCHEMA))
    return table


def test_filter_on_partition_column_prunes_partitions(monthly):
    filtered_df = monthly.current().prunable_rows.filter("month >= DATE '2025-03-01'")
    assert values(filtered_df, "key") == ["c", "d"]
    assert (
        count_scanned_files(filtered_df, monthly),
        count_scanned_files(monthly.read(), monthly),
    ) == (2, 4)


def test_upsert_rewrites_only_affected_partitions(spark, monthly):
    before = monthly.current()
    new_date = date(2025, 2, 20)
    monthly.upsert(
        create_literal_df(spark, [(new_date, "a"), (new_date, "e")], DATED_SCHEMA),
        ["key"],
    )
    assert get_rewritten_partitions(before) == {
        "2025-01-01",
        "2025-02-01",
        DEFAULT_PARTITION,
    }
    assert values(monthly.read(), "key") == list("abcde")
    assert values(monthly.read().filter(F.col("day") == new_date), "key") == ["a", "e"]


def test_compaction_rewrites_only_partitions_over_folder_limit(spark, monthly):
    monthly.append(create_literal_df(spark, [(date(2025, 4, 2), "f")], DATED_SCHEMA))
    before = monthly.current()
    before.gathered(max_folders=1).publish()
    assert get_rewritten_partitions(before) == {"2025-04-01"}
    assert (len(monthly.current().parts), values(monthly.read(), "key")) == (
        4,
        list("abcdef"),
    )

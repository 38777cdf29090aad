import shutil

import pytest

from starmill import schemas
from starmill.plans import housekeeping
from starmill.session import create_literal_df
from tests.support import (
    at,
    interrupted_at,
    uri_to_path,
    get_rewritten_partitions,
    collect_tuples,
    values,
)

NOW = at("2025-07-01T02:00")


def log(warehouse, **start_times):
    rows = [
        (
            run_id,
            "night",
            "a",
            "run_gold",
            "success",
            start_time and at(start_time),
            None,
            None,
            None,
        )
        for run_id, start_time in start_times.items()
    ]
    warehouse.task_runs.append(
        create_literal_df(warehouse.spark, rows, schemas.TASK_RUNS)
    )


@pytest.fixture
def logged(warehouse):
    log(warehouse, expired="2025-04-01", kept="2025-04-03", undated=None)
    return warehouse


def test_purge_is_atomic_and_idempotent(logged):
    with interrupted_at(logged.task_runs):
        housekeeping.purge_run_log(logged, NOW)
    assert values(logged.task_runs.read(), "run_id") == ["expired", "kept", "undated"]
    for _ in range(2):
        housekeeping.purge_run_log(logged, NOW)
    assert values(logged.task_runs.read(), "run_id") == ["kept", "undated"]
    assert logged.task_runs.current().number == 2


def test_purge_drops_expired_partitions_without_scan_and_rewrites_only_cutoff_partition(
    logged,
):
    log(logged, just_before="2025-04-02T01:59:59", on_the_dot="2025-04-02T02:00")
    previous_version = logged.task_runs.current()
    (expired_folder,) = previous_version.only(
        lambda part: part.partition == "2025-04-01"
    ).folders
    for file in uri_to_path(expired_folder).glob("*.parquet"):
        file.write_bytes(b"deliberately not Parquet any more")
    housekeeping.purge_run_log(logged, NOW)
    assert get_rewritten_partitions(previous_version) == {"2025-04-01", "2025-04-02"}
    assert values(logged.task_runs.read(), "run_id") == [
        "kept",
        "on_the_dot",
        "undated",
    ]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(logged):
    log(logged, later="2025-04-03T12:00")
    housekeeping.compact_logs(logged, max_folders=1)
    unreferenced_folders = housekeeping.find_unreferenced_folders(logged)
    for folder in unreferenced_folders:
        shutil.rmtree(uri_to_path(folder))
    assert (len(unreferenced_folders), len(logged.task_runs.read().inputFiles())) == (
        2,
        3,
    )
    assert values(logged.task_runs.read(), "run_id") == [
        "expired",
        "kept",
        "later",
        "undated",
    ]


def test_create_views_exposes_tables_to_sql(spark, logged):
    logged.create_views()
    assert collect_tuples(
        spark.sql("SELECT count(*) FROM observability_task_runs")
    ) == [(3,)]
    assert spark.table("gold_dim_country").isEmpty()

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmill import schemas
from starmill.errors import MissingInputError, RunFailedError, RunStoppedError
from starmill.plans import alerts, archive, gold, marks
from starmill.plans.nightly import TASKS, run_nightly
from starmill.session import create_literal_df
from starmill.streaming import files
from tests.support import (
    at,
    collect_multiset,
    make_feed_line,
    interrupted_writing,
    write_file,
    make_silver_df,
    collect_tuples,
    values,
)

FIRST_NIGHT = at("2025-06-24T02:00")
SECOND_NIGHT = at("2025-07-01T02:00")


def test_stopped_run_recovers_without_data_loss_or_duplicates(
    warehouse, bucket, members
):
    write_file(
        bucket,
        "source/a/sales.csv",
        [make_feed_line("1", "2025-06-20"), "junk"],
        "2025-06-21",
    )
    run_nightly(warehouse, str(bucket), members, FIRST_NIGHT)

    write_file(
        bucket,
        "source/a/sales.csv",
        [make_feed_line("1", "2025-06-25", "7")],
        "2025-06-26",
    )
    source_b_lines = [
        make_feed_line("2", "2025-06-29"),
        make_feed_line("late", "2025-06-20"),
        make_feed_line(price="-1"),
    ]
    write_file(bucket, "source/b/sales.csv", source_b_lines, "2025-06-30T14:00")
    with pytest.raises(RunStoppedError):
        run_nightly(
            warehouse, str(bucket), members, SECOND_NIGHT, stop_after="run_silver"
        )
    assert warehouse.silver.read().count() == 2
    assert collect_tuples(warehouse.fact.read(), "order_id", "units_sold") == [("1", 2)]
    assert marks.read_watermark(warehouse) == date(2025, 6, 20)

    run_nightly(warehouse, str(bucket), members, SECOND_NIGHT)
    assert collect_multiset(
        warehouse.fact.read(), "order_id", "units_sold"
    ) == collect_multiset([("1", 7), ("2", 2)])
    assert marks.read_watermark(warehouse) == date(2025, 6, 29)
    assert values(warehouse.file_log.read(), "status") == ["success"] * 3
    assert values(warehouse.load_log.read(), "new_records") == [1, 2]

    row_counts_df = warehouse.row_counts.read().filter(
        F.col("snapshot_at") == SECOND_NIGHT
    )
    expected_counts = {
        "raw_sales_records": 6,
        "rejection_log": 2,
        "sales_records": 2,
        "fact_sales": 2,
    }
    assert (
        expected_counts.items()
        <= dict(collect_tuples(row_counts_df, "table_name", "row_count")).items()
    )
    freshness_df = warehouse.freshness.read().filter(
        F.col("measured_at") == SECOND_NIGHT
    )
    assert dict(collect_tuples(freshness_df, "source_name", "is_stale")) == {
        "a": True,
        "b": False,
    }

    task_runs_df = warehouse.task_runs.read().filter(
        F.col("dag_run_id").contains("2025-07-01")
    )
    stopped_run_statuses = zip(TASKS, ["success"] * 3 + ["failed"] + ["skipped"] * 4)
    retry_statuses = ((task, "success") for task in TASKS)
    assert collect_multiset(task_runs_df, "task_id", "status") == collect_multiset(
        [*stopped_run_statuses, *retry_statuses]
    )

    run_nightly(warehouse, str(bucket), members, at("2025-07-02"), full_refresh=True)
    assert values(warehouse.fact.read(), "order_id") == ["1", "2", "late"]


def test_run_without_files_succeeds_with_watermark_warning(warehouse, bucket, members):
    run_nightly(warehouse, str(bucket), members, FIRST_NIGHT)
    warnings_df = warehouse.test_results.read().filter("status <> 'pass'")
    assert collect_tuples(warnings_df, "test_name", "status") == [
        ("watermark_advanced", "warn")
    ]


def test_streamed_file_is_archived_but_not_reingested(warehouse, bucket, members):
    write_file(bucket, "source/a/sales.csv", [make_feed_line()])
    files.write_arrival_notifications(warehouse, str(bucket))
    files.start_file_ingest(warehouse).awaitTermination()
    with pytest.raises(RunStoppedError):
        run_nightly(
            warehouse, str(bucket), members, SECOND_NIGHT, stop_after="ingest_bronze"
        )
    assert values(warehouse.file_log.read(), "status") == ["success"]
    assert warehouse.bronze.read().count() == 1


def test_failed_silver_data_test_skips_downstream_tasks(
    spark, warehouse, bucket, members
):
    warehouse.silver.replace(
        make_silver_df(spark, make_feed_line("unpriced", price=""))
    )
    write_file(bucket, "source/a/sales.csv", [make_feed_line()])
    with pytest.raises(RunFailedError, match="not_null_unit_price"):
        run_nightly(warehouse, str(bucket), members, SECOND_NIGHT)
    assert warehouse.fact.current().number == warehouse.watermarks.current().number == 0
    statuses = dict(collect_tuples(warehouse.task_runs.read(), "task_id", "status"))
    assert [statuses[task] for task in TASKS[3:]] == ["failed"] + ["skipped"] * 4


def test_failed_gold_data_test_leaves_gold_and_watermark_unchanged(
    warehouse, bucket, members, monkeypatch
):
    original_with_totals = gold.with_totals
    negated_cost = {"total_cost": -F.col("total_cost")}
    monkeypatch.setattr(
        gold,
        "with_totals",
        lambda df: original_with_totals(df).withColumns(negated_cost),
    )
    write_file(bucket, "source/a/sales.csv", [make_feed_line()])
    with pytest.raises(RunFailedError, match="cost_matches"):
        run_nightly(warehouse, str(bucket), members, SECOND_NIGHT)
    for table in (warehouse.fact, warehouse.watermarks, *warehouse.dimensions.values()):
        assert table.current().number == 0


def test_file_archived_twice_is_ingested_once(warehouse, bucket, members):
    write_file(bucket, "source/a/sales.csv", [make_feed_line()])
    for run_time in ("2025-06-26", "2025-06-27"):
        archive.archive_new_files(
            warehouse, str(bucket), "source/", FIRST_NIGHT, at(run_time)
        )
    with pytest.raises(RunStoppedError):
        run_nightly(
            warehouse, str(bucket), members, SECOND_NIGHT, stop_after="ingest_bronze"
        )
    assert warehouse.bronze.read().count() == 1


def test_null_member_name_fails_run_unless_quarantined(
    spark, warehouse, bucket, members
):
    write_file(bucket, "source/a/sales.csv", [make_feed_line()])
    null_name_rows = [("country", 9, None), ("country", 1, None), ("region", 9, None)]
    members = members.union(
        create_literal_df(spark, null_name_rows, schemas.MASTER_MEMBERS)
    )
    with pytest.raises(RunFailedError, match="dimension_required"):
        run_nightly(warehouse, str(bucket), members, SECOND_NIGHT)
    assert warehouse.fact.current().number == warehouse.watermarks.current().number == 0
    run_nightly(warehouse, str(bucket), members, SECOND_NIGHT, set_aside_nameless=True)
    assert collect_tuples(warehouse.nameless_members.read()) == null_name_rows[:1]
    assert warehouse.fact.read().count() == 1


def test_alerts_are_still_raised_when_runs_fail(warehouse, bucket, members):
    write_file(bucket, "source/done/1.csv", [make_feed_line()], "2025-06-23T12:00")
    run_nightly(warehouse, str(bucket), members, FIRST_NIGHT)
    write_file(
        bucket,
        "source/stuck/1.csv",
        [make_feed_line("2", "2025-06-24")],
        "2025-06-24T12:00",
    )
    write_file(bucket, "source/stuck/2.csv", b"", "2025-06-26T01:00")
    failed_run_time = at("2025-06-26T02:00")
    with interrupted_writing(warehouse.fact):
        run_nightly(warehouse, str(bucket), members, failed_run_time)
    with pytest.raises(MissingInputError):
        run_nightly(warehouse, str(bucket / "unreachable"), members, SECOND_NIGHT)

    current_alerts_df = alerts.get_current_alerts(warehouse, SECOND_NIGHT)
    assert collect_tuples(current_alerts_df, "kind", "subject", "size") == [
        ("feed_stale", "stuck", 158)
    ]
    alert_history_df = warehouse.alerts.read()
    assert collect_multiset(
        alert_history_df, "raised_at", "alert_kind", "waiting_files", "lag_hours"
    ) == collect_multiset(
        [
            *(
                (run_time, "run_failed", None, None)
                for run_time in (failed_run_time, SECOND_NIGHT)
            ),
            (failed_run_time, "feed_stale", 2, 38),
            (SECOND_NIGHT, "feed_stale", 2, 158),
        ]
    )


def test_unfinished_failed_run_and_errored_data_test_raise_alerts(spark, warehouse):
    failed_run = (
        "1",
        "night",
        "a",
        "run_gold",
        "failed",
        SECOND_NIGHT,
        None,
        None,
        None,
    )
    task_runs_df = create_literal_df(spark, [failed_run], schemas.TASK_RUNS)
    test_results_df = create_literal_df(
        spark, [("ids", "error", None, None, SECOND_NIGHT)], schemas.TEST_RESULTS
    )
    alerts_df = alerts.collect_alerts(
        task_runs_df, test_results_df, warehouse.freshness.read(), SECOND_NIGHT
    )
    assert values(alerts_df, "kind") == ["run_failed", "test_failed"]

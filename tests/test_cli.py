from datetime import UTC, date, datetime

import pytest

from starmill import cli, schemas
from starmill.plans import alerts, marks
from starmill.session import create_literal_df
from tests.support import (
    at,
    make_bronze_df,
    make_feed_line,
    write_file,
    write_master_files,
    collect_tuples,
    values,
)


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    """Provide a function that runs a CLI command on the test warehouse and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


def test_layers_can_be_loaded_with_separate_commands(run, warehouse, bucket):
    write_master_files(bucket)
    write_file(
        bucket,
        "source/a/sales.csv",
        [make_feed_line("1"), make_feed_line("2", units="10001")],
    )
    assert run("load-master", "--lists", bucket) == 0
    assert run("verify-archive", "--source", bucket) == 1
    assert run("archive", "--source", bucket, "--since", "2025-06-24") == 0
    assert run("verify-archive", "--source", bucket) == 0
    assert run("resume-archive", "--source", bucket) == 0
    assert run("load-bronze") == 0
    assert run("load-silver") == 0
    assert run("test-silver") == 1
    assert run("load-silver", "--full-refresh", "--strict") == 0
    for command in (
        "test-silver",
        "build-gold",
        "test-gold",
        "refresh-dashboard",
        "purge-logs",
    ):
        assert run(command) == 0
    assert marks.read_watermark(warehouse) == date(2025, 4, 1)
    alerts.check_freshness(warehouse, datetime.now(UTC))
    assert warehouse.alerts.read().isEmpty()
    assert collect_tuples(
        warehouse.dashboard_rollup.read(), "country", "total_revenue"
    ) == [("Aland", 20)]


def test_late_and_missed_orders_can_be_backfilled(
    run, spark, warehouse, bucket, capsys
):
    write_master_files(bucket)
    assert run("load-master", "--lists", bucket) == 0
    warehouse.bronze.append(
        make_bronze_df(spark, make_feed_line("first", "2025-04-10"))
    )
    assert run("load-silver") == 0
    backfill_lines = [
        make_feed_line("late", "2025-04-09"),
        make_feed_line("missed", "2025-04-11"),
    ]
    warehouse.bronze.append(make_bronze_df(spark, *backfill_lines, day="2025-04-12"))
    assert run("replay") == 0
    assert values(warehouse.silver.read(), "order_id") == ["first", "missed"]
    assert run("rewind", "--mark", "2025-04-01") == 0
    for command in ("check-contract", "publish-valid", "alerts", "list-unused"):
        assert run(command) == 0
    assert "silver/sales_records/data/" in capsys.readouterr().out
    assert (
        run("sql", "--statement", "SELECT count(*) || ' facts' FROM gold_fact_sales")
        == 0
    )
    assert "3 facts" in capsys.readouterr().out


def test_streams_process_available_data_and_terminate(
    run, spark, warehouse, bucket, tmp_path
):
    write_master_files(bucket)
    write_file(bucket, "source/a/sales.csv", [make_feed_line(), "junk"])
    assert run("load-master", "--lists", bucket) == 0
    assert run("announce-files", "--source", bucket) == 0
    assert run("stream-files") == 0
    warehouse.bronze.read().write.parquet(str(tmp_path / "lines"))
    assert run("stream-orders", "--landing", tmp_path / "lines") == 0
    assert run("stream-line-counts", "--landing", tmp_path / "lines") == 0
    assert run("stream-alerts", "--landing", tmp_path / "runs") == 0
    assert values(warehouse.live_revenue.read(), "total_revenue") == [20]
    assert values(warehouse.line_outcomes.read(), "line_count") == [1, 1]


def test_missing_inputs_fail_instead_of_loading_nothing(run, warehouse, bucket, caplog):
    write_master_files(bucket)
    assert run("nightly", "--source", bucket) == 1
    assert run("load-master", "--lists", bucket / "typo") == 1
    assert run("load-master", "--lists", bucket) == 0
    assert run("nightly", "--source", bucket / "typo") == 1
    assert (
        run(
            "copy-extracts",
            "--extracts",
            bucket,
            "--folders",
            "typo",
            "--target",
            "out",
        )
        == 1
    )
    for message in (
        "never loaded",
        "typo/branch.csv",
        "typo does not exist",
        "no files in typo",
    ):
        assert message in caplog.text
    assert warehouse.silver.current().number == 0


def test_query_results_can_be_printed_or_written(
    run, spark, sample_dir, tmp_path, capsys
):
    assert cli.main(["query", "quarter_drill_down", "--data", sample_dir]) == 0
    assert "February" in capsys.readouterr().out
    output_path = str(tmp_path / "years")
    assert (
        cli.main(
            ["query", "sales_by_year", "--data", sample_dir, "--output", output_path]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "calendar_year") == list(
        range(2018, 2027)
    )


def test_alert_and_sql_output_is_not_truncated(run, spark, warehouse, tmp_path, capsys):
    names = [f"{'long name ' * 20}{i}" for i in range(100)]
    failed_results = [(name, "fail", 1, None, at("2025-07-01")) for name in names]
    warehouse.test_results.append(
        create_literal_df(spark, failed_results, schemas.TEST_RESULTS)
    )
    assert run("alerts", "--run-time", "2025-07-01") == 1
    assert {
        line.split("\t")[1] for line in capsys.readouterr().out.splitlines()[1:]
    } == set(names)
    sql_args = ("--statement", "SELECT test_name FROM observability_test_results")
    assert run("sql", *sql_args) == 0
    assert sorted(capsys.readouterr().out.splitlines()[1:]) == sorted(names)
    assert run("sql", *sql_args, "--output", tmp_path / "names") == 0
    assert spark.read.parquet(str(tmp_path / "names")).count() == 100


def test_unprocessed_files_are_reported(run, bucket, capsys):
    write_file(bucket, "source/forgotten/sales.csv", [make_feed_line()])
    assert run("verify-archive", "--source", bucket) == 1
    assert "source/forgotten/sales.csv" in capsys.readouterr().out
    assert run("alerts", "--watch", bucket) == 1
    assert "feed_stale\tforgotten" in capsys.readouterr().out


def test_held_feed_fails_command_after_other_feeds_load_to_gold(run, bucket, capsys):
    write_master_files(bucket)
    write_file(bucket, "source/good/sales.csv", [make_feed_line("1")])
    write_file(bucket, "source/bad/sales.csv", [make_feed_line("2", price="")])
    assert run("load-master", "--lists", bucket) == 0
    assert (
        run("nightly", "--source", bucket, "--per-feed", "--test-first", "--lenient")
        == 1
    )
    assert run("alerts") == 1
    assert "feed_held\tbad" in capsys.readouterr().out
    assert (
        run(
            "charts",
            "--first",
            "2025-04-01",
            "--last",
            "2025-04-30",
            "--channel",
            "Shop",
        )
        == 0
    )
    assert "month\t2025-04\t2\t20.00" in capsys.readouterr().out
    assert run("load-silver", "--per-feed", "--test-first", "--strict") == 0
    assert run("update-gold") == run("row-counts") == 0
    assert "fact_sales" in capsys.readouterr().out

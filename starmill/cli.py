"""Command-line interface with one command per job, for scheduled or manual runs.

If a file, a line or a data test fails, the command finishes all other work and exits with status 1.
"""

import argparse
import csv
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.errors import RunFailedError, StarmillError
from starmill.functions.paths import SOURCE_PREFIX
from starmill.plans import (
    alerts,
    archive,
    bronze,
    dashboard,
    data_tests,
    extracts,
    feed,
    gate,
    gold,
    housekeeping,
    master_data,
    monitoring,
    nightly,
    replay,
    silver,
)
from starmill.queries.catalog import QUERIES
from starmill.session import build_session, materialize
from starmill.sources.database import Database
from starmill.sources.files import list_files
from starmill.streaming import files, monitors, orders
from starmill.streaming.runner import read_landing_stream
from starmill.warehouse import Warehouse

logger = logging.getLogger("starmill")

OPTIONS = {
    "warehouse": {"required": True, "help": "root folder of the warehouse"},
    "archive-root": {
        "help": "root of the file archive, if it is not inside the warehouse"
    },
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time, in UTC; by default now",
    },
    "source": {
        "required": True,
        "help": "folder or bucket to which files are delivered",
    },
    "watch": {
        "help": "delivery folder to look in for files that are not even archived yet"
    },
    "prefix": {
        "default": SOURCE_PREFIX,
        "help": "where the delivered files lie in the source",
    },
    "since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "modification cut-off",
    },
    "delivered-before": {
        "type": datetime.fromisoformat,
        "help": "leave later files for later",
    },
    "full-refresh": {
        "action": "store_true",
        "help": "rebuild silver, ignoring the mark",
    },
    "strict": {
        "action": "store_true",
        "help": "also reject lines that would fail a data test",
    },
    "lenient": {
        "action": "store_true",
        "help": "leave it to the data tests to find bad amounts",
    },
    "per-feed": {"action": "store_true", "help": "keep one mark for each feed"},
    "test-first": {
        "action": "store_true",
        "help": "publish to silver only what passed the tests",
    },
    "set-aside-nameless": {
        "action": "store_true",
        "help": "go on without unnamed members",
    },
    "output": {
        "help": "new folder for the result as Parquet; else all of it is printed"
    },
    "first": {"type": date.fromisoformat, "required": True, "help": "first order date"},
    "last": {"type": date.fromisoformat, "required": True, "help": "last order date"},
    **{
        name: {
            "nargs": "+",
            "default": [],
            "help": f"{name} names to keep; by default all",
        }
        for name in dashboard.CHART_DIMENSIONS
    },
    "by-delivery-time": {
        "action": "store_true",
        "help": "stamp lines with their file's time",
    },
    "keep-orders": {
        "action": "store_true",
        "help": "also keep the live orders current",
    },
    "state-partitions": {"type": int, "help": "state stores of a new stream"},
    "stop-after": {"choices": nightly.TASKS, "help": "stop once this task is done"},
    "mark": {
        "type": date.fromisoformat,
        "required": True,
        "help": "date to set the mark back to",
    },
    "through": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last day to replay",
    },
    "days": {
        "type": int,
        "default": housekeeping.RETENTION_DAYS,
        "help": "days to keep",
    },
    "statement": {"required": True, "help": "the SQL text"},
    "lists": {"required": True, "help": "folder with the six master-data files"},
    "extracts": {
        "required": True,
        "help": "folder with the older system's export folders",
    },
    "folders": {"nargs": "+", "required": True, "help": "export folders to read"},
    "encoding": {"default": "utf-8", "help": "utf-8, or a code page such as cp1252"},
    "target": {"required": True, "help": "name of the output or table to write"},
    "tables": {
        "nargs": "+",
        "default": [],
        "help": "typed extract tables to add to the files",
    },
    "distinct": {"action": "store_true", "help": "write repeated lines once"},
    "jdbc-url": {"required": True, "help": "database to append to"},
    "landing": {"required": True, "help": "folder in which Parquet files arrive"},
    "every": {
        "help": "keep running with this pause, such as '5 minutes'; else run once"
    },
}
LOAD_OPTIONS = ("prefix", "full-refresh", "per-feed", "test-first")
EXTRACT_OPTIONS = ("extracts", "folders", "encoding")

Job = Callable[[Warehouse, Namespace], None]
COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Job], Job]:
    """Register a job as a command with the given options. Its docstring becomes the help text."""

    def register(job: Job) -> Job:
        COMMANDS[name] = (job, ("warehouse", *options, "archive-root", "run-time"))
        return job

    return register


@command("load-master", "lists")
def _load_master(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the six master lists from their files and print the validation results."""
    _print_rows(
        master_data.check_lists(master_data.load_master_lists(warehouse, args.lists))
    )


@command(
    "nightly",
    *(
        "source",
        *LOAD_OPTIONS,
        "lenient",
        "set-aside-nameless",
        "delivered-before",
        "stop-after",
    ),
)
def _nightly(warehouse: Warehouse, args: Namespace) -> None:
    """Run or resume the end-to-end load from delivered files to validated gold tables."""
    nightly.run_nightly(
        warehouse,
        args.source,
        master_data.read_members(warehouse),
        args.run_time,
        full_refresh=args.full_refresh,
        policy=_build_policy(
            args, feed.BASIC_RULES if args.lenient else feed.STRICT_RULES
        ),
        set_aside_nameless=args.set_aside_nameless,
        delivered_before=args.delivered_before,
        stop_after=args.stop_after,
    )
    _raise_if_feeds_held(warehouse)


@command("archive", "source", "prefix", "since")
def _archive(warehouse: Warehouse, args: Namespace) -> None:
    """Copy newly delivered files into the archive."""
    run = archive.archive_new_files(
        warehouse, args.source, args.prefix, args.since, args.run_time
    )
    _print_rows(run.totals())
    run.raise_if_failed()


@command("resume-archive", "source", "prefix")
def _resume_archive(warehouse: Warehouse, args: Namespace) -> None:
    """Copy the delivered files that have no intact archive copy."""
    actions, run = archive.resume_archiving(
        warehouse, args.source, args.prefix, args.run_time
    )
    _print_rows(actions.groupBy("action").count())
    run.raise_if_failed()


@command("verify-archive", "source", "prefix", "output")
def _verify_archive(warehouse: Warehouse, args: Namespace) -> None:
    """List the delivered files that have no identical copy in the archive."""
    spark = warehouse.spark
    root = warehouse.archive_root
    unarchived = materialize(
        archive.find_unarchived_files(spark, args.source, args.prefix, root)
    )
    _write_or_print(unarchived, args)
    if count := unarchived.count():
        raise RunFailedError(f"{count} delivered files have no intact copy")


@command("load-bronze")
def _load_bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Load the archived files that have not yet been ingested into bronze."""
    logger.info("loaded %d lines", bronze.load_archive(warehouse))
    _print_rows(bronze.get_skipped_files(warehouse))


@command("load-silver", *LOAD_OPTIONS, "strict")
def _load_silver(warehouse: Warehouse, args: Namespace) -> None:
    """Load silver from bronze and advance the watermark."""
    silver.load_silver(
        warehouse,
        args.run_time,
        args.full_refresh,
        _build_policy(args, _get_rule_set(args)),
    )
    _raise_if_feeds_held(warehouse)


@command("rewind", "mark", "strict")
def _rewind(warehouse: Warehouse, args: Namespace) -> None:
    """Rewind the watermark and reload to pick up late-arriving orders and corrections."""
    loaded = silver.reload_from(
        warehouse, args.mark, args.run_time, _get_rule_set(args)
    )
    _print_rows(loaded.groupBy("action", "recovered").count())


@command("replay", "through", "strict")
def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill missed nightly runs with one load per ingestion day."""
    daily_loads = replay.replay_loads(
        warehouse, args.run_time, args.through, _get_rule_set(args)
    )
    _print_rows(daily_loads.orderBy(F.desc("load_day")))


@command("test-silver")
def _test_silver(warehouse: Warehouse, args: Namespace) -> None:
    """Run the silver data tests."""
    _report_validation_result(
        data_tests.run_silver_tests(warehouse, warehouse.silver.read(), args.run_time)
    )


@command("check-contract")
def _check_contract(warehouse: Warehouse, args: Namespace) -> None:
    """Validate silver against its published data contract."""
    _report_validation_result(data_tests.check_silver_contract(warehouse.silver.read()))


@command("build-gold")
def _build_gold(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the star schema from silver and the master lists."""
    members = master_data.read_members(warehouse)
    gold.draft_gold_update(warehouse, members, args.run_time, rebuild=True).publish()


@command("update-gold")
def _update_gold(warehouse: Warehouse, args: Namespace) -> None:
    """Load new bronze lines into silver and merge only the affected orders into the star schema."""
    nightly.update_star(warehouse, master_data.read_members(warehouse), args.run_time)


@command("publish-valid")
def _publish_valid(warehouse: Warehouse, args: Namespace) -> None:
    """Publish to gold only the source files whose orders all pass the data tests."""
    members = master_data.read_members(warehouse)
    loads = gate.publish_valid_loads(
        warehouse, warehouse.silver.read(), members, args.run_time
    )
    if held_count := loads.filter(~F.col("published")).count():
        raise RunFailedError(
            f"{held_count} loads were held back; see {warehouse.test_results.path}"
        )


@command("test-gold")
def _test_gold(warehouse: Warehouse, args: Namespace) -> None:
    """Run the data tests on the published star schema."""
    star = gold.get_published_gold(warehouse)
    source = warehouse.silver.read()
    fact = star.fact.rows
    dimensions = star.dimension_rows
    _report_validation_result(
        data_tests.run_gold_tests(warehouse, fact, dimensions, source, args.run_time)
    )


@command("refresh-dashboard")
def _refresh_dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the dashboard's monthly rollup from gold."""
    dashboard.refresh_rollup(warehouse, dashboard.sales_from_gold(warehouse))


@command("charts", "first", "last", *dashboard.CHART_DIMENSIONS, "output")
def _charts(warehouse: Warehouse, args: Namespace) -> None:
    """Compute the four dashboard charts, scanning only the fact table months in the date range."""
    filters = {name: getattr(args, name) for name in dashboard.CHART_DIMENSIONS}
    _write_or_print(
        dashboard.compute_chart_data(warehouse, args.first, args.last, filters), args
    )


@command("row-counts", "output")
def _row_counts(warehouse: Warehouse, args: Namespace) -> None:
    """Report each table's nightly row count growth and flag sudden drops."""
    _write_or_print(
        monitoring.compute_row_count_trend(warehouse.row_counts.read()), args
    )


@command("purge-logs", "days")
def _purge_logs(warehouse: Warehouse, args: Namespace) -> None:
    """Purge expired run log entries and compact the logs."""
    housekeeping.purge_run_log(warehouse, args.run_time, args.days)
    housekeeping.compact_logs(warehouse)


@command("list-unused")
def _list_unused(warehouse: Warehouse, args: Namespace) -> None:
    """Print the folders that are no longer referenced by any table."""
    for path in housekeeping.find_unreferenced_folders(warehouse):
        print(path)


@command("alerts", "watch", "prefix", "output")
def _alerts(warehouse: Warehouse, args: Namespace) -> None:
    """Measure freshness, and list failed or slow runs, failed tests and stale or held feeds."""
    delivered = (
        list_files(warehouse.spark, args.watch, args.prefix) if args.watch else None
    )
    active_alerts = materialize(
        alerts.get_current_alerts(warehouse, args.run_time, args.prefix, delivered)
    )
    _write_or_print(active_alerts, args)
    if count := active_alerts.count():
        raise RunFailedError(f"{count} alerts")


@command("sql", "statement", "output")
def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run Spark SQL against the warehouse tables, exposed as views such as gold_fact_sales."""
    warehouse.create_views()
    feed.publish_staging_view(warehouse.bronze.read())
    _write_or_print(warehouse.spark.sql(args.statement), args)


@command("scan-extracts", *EXTRACT_OPTIONS, "output")
def _scan_extracts(warehouse: Warehouse, args: Namespace) -> None:
    """Read export folders as ten string columns and quarantine malformed lines."""
    run = extracts.scan_files(warehouse, args.extracts, args.folders, args.encoding)
    _write_or_print(run.rows, args)
    run.raise_if_failed()


@command("copy-extracts", *EXTRACT_OPTIONS, "target")
def _copy_extracts(warehouse: Warehouse, args: Namespace) -> None:
    """Copy export folders to a delimited output and print its path."""
    run = extracts.copy_files(*_read_extract_input(warehouse, args), args.target)
    print(*extracts.delimited_output(warehouse, args.target).current().folders)
    run.raise_if_failed()


@command("merge-extracts", *EXTRACT_OPTIONS, "target", "distinct")
def _merge_extracts(warehouse: Warehouse, args: Namespace) -> None:
    """Merge export folders into one sorted delimited output and print its path."""
    run = extracts.merge_sorted(
        *_read_extract_input(warehouse, args), args.target, args.distinct
    )
    print(*extracts.delimited_output(warehouse, args.target).current().folders)
    run.raise_if_failed()


@command("load-extracts", *EXTRACT_OPTIONS, "target", "tables")
def _load_extracts(warehouse: Warehouse, args: Namespace) -> None:
    """Append export folders, and optionally existing typed tables, to a typed table."""
    tables = [
        (extracts.typed_table(warehouse, name).read(), {}) for name in args.tables
    ]
    extracts.combine(
        *_read_extract_input(warehouse, args), tables, args.target
    ).raise_if_failed()


@command("transfer-extracts", *EXTRACT_OPTIONS, "target", "jdbc-url")
def _transfer_extracts(warehouse: Warehouse, args: Namespace) -> None:
    """Append export folders to a relational database table over JDBC."""
    database = Database(args.jdbc_url)
    run = extracts.load_database(
        *_read_extract_input(warehouse, args), database, args.target
    )
    run.raise_if_failed()


@command("load-extract-star", *EXTRACT_OPTIONS, "lists")
def _load_extract_star(warehouse: Warehouse, args: Namespace) -> None:
    """Load an export and the six code lists into the legacy star schema."""
    run = extracts.load_star(*_read_extract_input(warehouse, args), args.lists)
    _print_rows(run.rows)
    run.raise_if_failed()


@command("migrate-history", *EXTRACT_OPTIONS)
def _migrate_history(warehouse: Warehouse, args: Namespace) -> None:
    """Merge an export's orders into the gold history table."""
    members = master_data.read_members(warehouse)
    extracts.migrate_history(
        *_read_extract_input(warehouse, args), members
    ).raise_if_failed()


@command("announce-files", "source", "prefix")
def _announce_files(warehouse: Warehouse, args: Namespace) -> None:
    """Notify the file stream of delivered files that have not been loaded yet."""
    files.write_arrival_notifications(warehouse, args.source, args.prefix)


@command("stream-files", "every", "by-delivery-time", "keep-orders")
def _stream_files(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest the files listed in arrival notifications into bronze."""
    query = files.start_file_ingest(
        warehouse, args.every, args.by_delivery_time, args.keep_orders
    )
    query.awaitTermination()


@command("stream-orders", "landing", "every")
def _stream_orders(warehouse: Warehouse, args: Namespace) -> None:
    """Update live orders and monthly revenue from a stream of raw lines."""
    lines = read_landing_stream(warehouse.spark, args.landing, schemas.BRONZE)
    members = master_data.read_members(warehouse)
    orders.start_order_stream(warehouse, lines, members, args.every).awaitTermination()


@command("stream-line-counts", "landing", "every", "state-partitions")
def _stream_line_counts(warehouse: Warehouse, args: Namespace) -> None:
    """Count incoming raw lines by feed, day and outcome."""
    lines = read_landing_stream(warehouse.spark, args.landing, schemas.BRONZE)
    query = monitors.start_line_monitor(
        warehouse, lines, args.every, args.state_partitions
    )
    query.awaitTermination()


@command("stream-alerts", "landing", "every")
def _stream_alerts(warehouse: Warehouse, args: Namespace) -> None:
    """Raise an alert for each task in the run log stream that has exhausted its retries."""
    runs = read_landing_stream(warehouse.spark, args.landing, schemas.TASK_RUNS)
    monitors.start_failure_alerts(warehouse, runs, every=args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="starmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a dataset."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with the dataset's Parquet tables"
    )
    query_parser.add_argument("--output", **OPTIONS["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    try:
        if args.command == "query":
            _write_or_print(QUERIES[args.name](spark, args.data), args)
        else:
            args.run_time = args.run_time or datetime.now(UTC)
            job, _ = COMMANDS[args.command]
            job(Warehouse(spark, args.warehouse, args.archive_root), args)
    except (StarmillError, AnalysisException) as error:
        logger.error("%s", error)
        return 1
    return 0


def _get_rule_set(args: Namespace) -> feed.RuleSet:
    return feed.STRICT_RULES if args.strict else feed.BASIC_RULES


def _build_policy(args: Namespace, rules: feed.RuleSet) -> silver.LoadPolicy:
    return silver.LoadPolicy(rules, args.per_feed, args.test_first, args.prefix)


def _raise_if_feeds_held(warehouse: Warehouse) -> None:
    if warehouse.held_lines.current().parts:
        _print_rows(warehouse.feed_loads.read().filter(F.col("status") == "held"))
        raise RunFailedError(f"feeds were held back; see {warehouse.alerts.path}")


def _read_extract_input(
    warehouse: Warehouse, args: Namespace
) -> tuple[Warehouse, DataFrame, list[str]]:
    lines = extracts.read_extracts(
        warehouse.spark, args.extracts, args.folders, args.encoding
    )
    return warehouse, lines, args.folders


def _report_validation_result(result: data_tests.SuiteResult) -> None:
    _print_rows(result.outcomes)
    result.raise_if_failed()


def _write_or_print(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _print_rows(df)


def _print_rows(df: DataFrame) -> None:
    """Print all rows as untruncated TSV. The driver holds only one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    aliases = [f"column_{index}" for index in range(len(df.columns))]
    string_df = df.toDF(*aliases).select(
        *(F.col(alias).cast("string") for alias in aliases)
    )
    writer.writerows(string_df.toLocalIterator())

"""Operations dashboard queries: runs, durations, test trends, table sizes and freshness."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.functions.paths import SOURCE_PREFIX
from starmill.plans import alerts, gold, housekeeping, monitoring, silver
from starmill.queries.dataset import RUN_TIME, read_table, create_temp_warehouse

TRAINING_ENDS = datetime(2025, 6, 1, 2, tzinfo=UTC)
ALERT_DAYS = 7


def _compute_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "bucket_objects").withColumnsRenamed(
        {"object_path": "path", "last_modified": "modified_at"}
    )
    deliveries = monitoring.get_latest_deliveries(files, SOURCE_PREFIX, RUN_TIME)
    gold_updates = monitoring.get_latest_gold_updates(
        read_table(spark, data_dir, "task_runs"), RUN_TIME
    )
    return monitoring.freshness(deliveries, gold_updates, RUN_TIME)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task attempts from the last 30 days, with status, duration and record count."""
    return monitoring.run_history(read_table(spark, data_dir, "task_runs"), RUN_TIME)


def daily_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, retries and elapsed time of each nightly run."""
    return monitoring.compute_run_outcomes(read_table(spark, data_dir, "task_runs"))


def slow_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task runs that took over twice the mean duration of that task's earlier runs."""
    return monitoring.find_slow_tasks(read_table(spark, data_dir, "task_runs"))


def slow_nightly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nightly runs that took over twice the mean duration of their feed's earlier runs."""
    return monitoring.find_slow_nightly_runs(read_table(spark, data_dir, "task_runs"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each task's median and tail durations, for setting slow-run alert thresholds."""
    return monitoring.compute_duration_percentiles(
        read_table(spark, data_dir, "task_runs")
    )


def task_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-task model of duration by record count and evaluate it on the last month."""
    return monitoring.fit_duration_model(
        read_table(spark, data_dir, "task_runs"), TRAINING_ENDS
    )


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pass and fail rates for each data test over the last 30 days."""
    return monitoring.quality_trend(
        read_table(spark, data_dir, "check_results"), RUN_TIME
    )


def run_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge run log entries older than 90 days and return the remaining entries."""
    warehouse = create_temp_warehouse(spark, data_dir, task_runs="task_runs")
    housekeeping.purge_run_log(warehouse, RUN_TIME)
    return warehouse.task_runs.read()


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure and log each feed's lag from its latest file to gold, flagging lags over one day."""
    return create_temp_warehouse(spark).freshness.append(
        _compute_freshness(spark, data_dir)
    )


def operational_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's alerts: failed runs, slow runs, failed data tests and stale feeds."""
    task_runs = read_table(spark, data_dir, "task_runs")
    test_results = read_table(spark, data_dir, "check_results")
    return alerts.collect_alerts(
        task_runs,
        test_results,
        _compute_freshness(spark, data_dir),
        RUN_TIME,
        ALERT_DAYS,
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the raw lines, then log each table's row count."""
    warehouse = create_temp_warehouse(spark, data_dir, bronze="bronze_lines")
    silver.write_silver(warehouse, None, RUN_TIME, full_refresh=True)
    orders = warehouse.silver.current()
    gold.rebuild_gold(
        warehouse, orders, read_table(spark, data_dir, "master_members"), RUN_TIME
    )
    return monitoring.record_row_counts(warehouse, RUN_TIME)


def row_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count change between nightly runs, flagging drops of over 10%."""
    return monitoring.compute_row_count_trend(
        read_table(spark, data_dir, "row_count_snapshots")
    )

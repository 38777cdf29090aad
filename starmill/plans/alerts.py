"""Generate on-call alerts. The scheduler is responsible for sending notifications."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions import times
from starmill.functions.paths import FEED_SUFFIX, SOURCE_PREFIX, feed_name_after_prefix
from starmill.operators.fields import union_all
from starmill.operators.joins import join_null_safe
from starmill.plans import bronze, monitoring
from starmill.session import create_literal_df, materialize, run_concurrently
from starmill.warehouse import Warehouse

ALERT_KEY = ["raised_at", "alert_kind", "source_name"]


def collect_alerts(
    runs: DataFrame,
    test_results: DataFrame,
    freshness: DataFrame,
    as_of: datetime,
    days: int = 1,
) -> DataFrame:
    """Return one alert (``kind``, ``subject``, time, ``size``) per issue in the last ``days`` days.

    * ``run_failed``: a nightly run with a task that never succeeded; size is the number of failed
      attempts. Unfinished runs use their start time.
    * ``run_slow``: a nightly run over twice its feed's usual duration; size is the duration in
      seconds.
    * ``test_failed``: a data test that failed or could not run; size is the failing row count.
    * ``feed_stale``: a feed whose files took over a day to reach gold; size is the lag in hours.
    """
    failed_runs = monitoring.compute_run_outcomes(runs).filter(
        F.col("outcome") == "failed"
    )
    failed_runs = failed_runs.withColumn(
        "last_seen", F.coalesce("finished_at", "started_at")
    )
    slow_runs = monitoring.find_slow_nightly_runs(runs)
    failed_tests = (
        test_results.filter(
            monitoring.has_status("fail") | monitoring.has_status("error")
        )
        .filter(times.within_last_days("snapshot_at", as_of, days))
        .groupBy("test_name")
        .agg(
            F.max("snapshot_at").alias("last_failure"),
            F.sum("failure_count").alias("rows"),
        )
    )
    stale_feeds = freshness.filter("is_stale")
    alerts = [
        failed_runs.select(
            _alert_columns("run_failed", "dag_run_id", "last_seen", "failed_attempts")
        ),
        slow_runs.select(
            _alert_columns("run_slow", "dag_run_id", "started_at", "duration_secs")
        ),
        failed_tests.select(
            _alert_columns("test_failed", "test_name", "last_failure", "rows")
        ),
        stale_feeds.select(
            _alert_columns(
                "feed_stale", "source_name", "measured_at", "freshness_lag_hours"
            )
        ),
    ]
    return union_all(alerts).filter(times.within_last_days("raised_at", as_of, days))


def get_current_alerts(
    warehouse: Warehouse,
    as_of: datetime,
    prefix: str = SOURCE_PREFIX,
    source_files: DataFrame | None = None,
) -> DataFrame:
    """Return the last day's alerts, plus a ``feed_held`` alert for each feed with held lines.

    Freshness is measured on each call, so a load that has not run for days is also detected.
    """
    freshness = check_freshness(warehouse, as_of, prefix, source_files)
    logs = warehouse.task_runs.read(), warehouse.test_results.read()
    held_feeds = warehouse.held_lines.read().groupBy(
        feed_name_after_prefix("source_file", prefix).alias("feed")
    )
    held_feeds = held_feeds.agg(
        times.timestamp_literal(as_of).alias("now"), F.count("*").alias("orders")
    )
    held_alerts = held_feeds.select(
        _alert_columns("feed_held", "feed", "now", "orders")
    )
    return collect_alerts(*logs, freshness, as_of).unionByName(held_alerts)


def check_freshness(
    warehouse: Warehouse,
    as_of: datetime,
    prefix: str = SOURCE_PREFIX,
    source_files: DataFrame | None = None,
    stale_after_hours: float = monitoring.STALE_AFTER_HOURS,
) -> DataFrame:
    """Measure and log each feed's freshness, and store alerts for stale feeds with pending files.

    Runs independently of any load, and covers archived files plus any in ``source_files``. Lag is
    measured from a feed's oldest file not yet in gold, so newer files cannot mask a backlog. If
    no files are pending, it is the load latency of the feed's latest file.
    """
    feeds = materialize(_get_feed_states(warehouse, as_of, prefix, source_files))
    backlog_age = times.micros_between("waiting_since", times.timestamp_literal(as_of))
    load_latency = times.micros_between("last_source_file_ts", "gold_layer_updated_at")
    lag = (
        F.coalesce(backlog_age, F.greatest(load_latency, F.lit(0)))
        / times.MICROS_PER_HOUR
    )
    is_stale = lag > stale_after_hours
    metric_cols = {
        "measured_at": times.timestamp_literal(as_of),
        "freshness_lag_hours": lag,
        "is_stale": is_stale,
    }
    message = F.format_string(
        "%d files have waited up to %.1f hours", "waiting_files", lag
    )
    overdue = feeds.filter(is_stale & (F.col("waiting_files") > 0))
    overdue = overdue.withColumns({"lag_hours": lag, "message": message})
    measurements = feeds.withColumns(metric_cols).select(*schemas.FRESHNESS.names)
    stored_measurements, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.freshness.append(measurements),
        lambda: store_alerts(warehouse, "feed_stale", overdue, as_of),
    )
    return stored_measurements


def store_run_failure(
    warehouse: Warehouse, error: Exception, run_time: datetime
) -> None:
    """Store a ``run_failed`` alert for the run at ``run_time``."""
    message_rows = [(f"{type(error).__name__}: {error}",)]
    details = create_literal_df(
        warehouse.spark, message_rows, schemas.columns(message=schemas.STRING)
    )
    store_alerts(warehouse, "run_failed", details, run_time)


def store_alerts(
    warehouse: Warehouse, kind: str, details: DataFrame, raised_at: datetime
) -> None:
    """Append an alert per row of ``details``, skipping existing (time, kind, feed) keys."""
    if not details.isEmpty():
        metadata_cols = {
            "raised_at": times.timestamp_literal(raised_at),
            "alert_kind": F.lit(kind),
        }
        alerts = details.withColumns(metadata_cols).to(schemas.ALERTS)
        warehouse.alerts.append(
            join_null_safe(alerts, warehouse.alerts.read(), ALERT_KEY, "anti")
        )


def _get_feed_states(
    warehouse: Warehouse, as_of: datetime, prefix: str, source_files: DataFrame | None
) -> DataFrame:
    """Return each feed's latest delivery time, latest ingestion time in gold, and file backlog."""
    archived = warehouse.file_log.read().filter(F.col("status") == "success")
    log_cols = [
        "source_filename",
        "source_modified_at",
        "file_size_bytes",
        "bronze_path",
    ]
    copies = archived.select(*log_cols).toDF(*bronze.DELIVERY, "path")
    files = copies.drop("path")
    if source_files is not None:
        files = files.union(
            bronze.with_delivery_metadata(source_files).select(*bronze.DELIVERY)
        )
    is_feed = F.col("source_file").endswith(FEED_SUFFIX)
    files = files.filter(
        is_feed & (F.col("delivered_at") <= times.timestamp_literal(as_of))
    ).distinct()

    batches_in_gold = bronze.Bookmark.of(warehouse.fact.current()).batches
    in_gold = bronze.get_completed_deliveries(warehouse).filter(
        F.col("bronze_batch") < batches_in_gold
    )
    held_files = (
        warehouse.held_lines.read().select("source_file", "ingested_at").distinct()
    )
    in_gold = in_gold.join(held_files, held_files.columns, "left_anti")
    # A copy loaded under its archive path also counts as a load of the original delivery.
    in_gold = in_gold.unionByName(in_gold.drop(*bronze.DELIVERY).join(copies, "path"))
    pending_since = F.when(F.isnull("bronze_batch"), F.col("delivered_at"))
    feeds = files.join(in_gold, bronze.DELIVERY, "left")
    return feeds.groupBy(
        feed_name_after_prefix("source_file", prefix).alias("source_name")
    ).agg(
        F.max("delivered_at").alias("last_source_file_ts"),
        F.max("ingested_at").alias("gold_layer_updated_at"),
        F.count(pending_since).alias("waiting_files"),
        F.min(pending_since).alias("waiting_since"),
    )


def _alert_columns(
    kind: str, subject_col: str, time_col: str, size_col: str
) -> list[Column]:
    return [
        F.lit(kind).alias("kind"),
        F.col(subject_col).alias("subject"),
        F.col(time_col).alias("raised_at"),
        F.col(size_col).cast("double").alias("size"),
    ]

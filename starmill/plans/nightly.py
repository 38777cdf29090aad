"""The nightly pipeline, from delivered files to the tested gold star schema."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.paths import FEED_SUFFIX
from starmill.functions.times import timestamp_literal
from starmill.plans import (
    alerts,
    archive,
    bronze,
    data_tests,
    feed,
    gold,
    marks,
    master_data,
    monitoring,
    silver,
)
from starmill.plans.task_log import TaskLog
from starmill.session import run_concurrently
from starmill.sources.files import list_files
from starmill.warehouse import Warehouse

logger = logging.getLogger(__name__)

TASKS = (
    "ingest_bronze",
    "read_watermark",
    "run_silver",
    "test_silver",
    "run_gold",
    "test_gold",
    "update_watermark",
    "refresh_metrics",
)

# Reject individual lines that would fail a data test, so a few bad lines do not fail the whole run.
STRICT_POLICY = silver.LoadPolicy(feed.STRICT_RULES)


def run_nightly(
    warehouse: Warehouse,
    source_root: str,
    members: DataFrame,
    run_time: datetime,
    full_refresh: bool = False,
    policy: silver.LoadPolicy = STRICT_POLICY,
    set_aside_nameless: bool = False,
    delivered_before: datetime | None = None,
    stop_after: str | None = None,
) -> None:
    """Load unprocessed feed files and publish the star schema if its data tests pass.

    A failing task raises, and downstream tasks are skipped. Gold and the watermarks are published
    together after the gold tests. A member missing a required name fails those tests, unless
    ``set_aside_nameless`` quarantines such members. Freshness is measured on both success and
    failure, and alerts are stored for a failed run and for stale feeds.

    Every task resumes from persisted state, so rerunning a stopped or failed run completes it
    without data loss or duplicates. ``stop_after`` names the last task to run.
    """
    spark, prefix, delivered_files = warehouse.spark, policy.prefix, None
    log = TaskLog(warehouse, marks.SALES_SOURCE, run_time, TASKS, stop_after)
    try:
        with log.task("ingest_bronze") as task:
            delivered_files = bronze.filter_feed_files(
                list_files(spark, source_root, prefix)
            )
            if delivered_before:
                delivered_files = delivered_files.filter(
                    F.col("modified_at") < timestamp_literal(delivered_before)
                )
            archive.archive_with_folders(
                warehouse, delivered_files, prefix, run_time
            ).raise_if_failed()
            task.records_processed = bronze.load_files(
                warehouse, _get_archived_feed_files(warehouse)
            )

        with log.task("read_watermark"):
            watermark = marks.read_watermark_or_none(warehouse)

        with log.task("run_silver") as task:
            batch = silver.write_silver(
                warehouse, watermark, run_time, full_refresh, policy
            )
            task.records_processed = batch.records

        with log.task("test_silver"):
            orders = warehouse.silver.read()
            data_tests.run_silver_tests(warehouse, orders, run_time).raise_if_failed()

        with log.task("run_gold"):
            if set_aside_nameless:
                members = master_data.set_aside_nameless(warehouse, members)
            star = gold.draft_gold_update(warehouse, members, run_time)

        with log.task("test_gold"):
            tables = star.fact.rows, star.dimension_rows, orders
            data_tests.run_gold_tests(warehouse, *tables, run_time).raise_if_failed()

        with log.task("update_watermark"):
            silver.finish_load(warehouse, watermark, run_time, *star.versions)

        with log.task("refresh_metrics"):
            run_concurrently(
                spark,
                lambda: monitoring.record_row_counts(warehouse, run_time),
                lambda: alerts.check_freshness(
                    warehouse, run_time, prefix, delivered_files
                ),
                lambda: data_tests.check_watermark_advanced(warehouse, run_time),
            )
    except Exception as error:
        try:
            alerts.store_run_failure(warehouse, error, run_time)
            alerts.check_freshness(warehouse, run_time, prefix, delivered_files)
        except Exception:
            logger.exception("the alerts for the failed run could not be stored")
        raise
    finally:
        log.close()


def update_star(warehouse: Warehouse, members: DataFrame, run_time: datetime) -> None:
    """Load new bronze lines into silver, then update gold and the watermark in one commit."""
    watermark = marks.read_watermark_or_none(warehouse)
    silver.write_silver(warehouse, watermark, run_time)
    star = gold.draft_gold_update(warehouse, members, run_time)
    silver.finish_load(warehouse, watermark, run_time, *star.versions)


def _get_archived_feed_files(warehouse: Warehouse) -> DataFrame:
    """Return the archived feed files in the file log, to be loaded under their original paths."""
    is_archived_feed = (F.col("status") == "success") & F.col(
        "source_filename"
    ).endswith(FEED_SUFFIX)
    archived_files = warehouse.file_log.read().filter(is_archived_feed)
    return archived_files.select(
        F.lit(warehouse.archive_root).alias("root"),
        F.col("bronze_path").alias("path"),
        F.col("file_size_bytes").alias("size"),
        F.col("source_filename").alias("source_file"),
        F.col("source_modified_at").alias("delivered_at"),
        F.lit(None).cast("timestamp").alias("modified_at"),
        "ingested_at",
    )

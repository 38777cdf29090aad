"""Bronze-to-silver queries: staging, loads, watermarks, rejects and load audits."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.times import timestamp_literal
from starmill.operators.incremental import still_at_epoch
from starmill.plans import feed, load_audits, marks, rejects, replay, silver
from starmill.queries.dataset import (
    RUN_TIME,
    STORED_WATERMARK,
    read_table,
    create_temp_warehouse,
)
from starmill.warehouse import Warehouse

REWOUND_MARK = date(2025, 2, 28)
EARLIER_CUT_OFF = datetime(2025, 5, 1, tzinfo=UTC)
EARLIER_RUN_TIME = datetime(2025, 5, 1, 2, tzinfo=UTC)


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with new bronze lines and silver loaded up to the stored watermark."""
    warehouse = create_temp_warehouse(
        spark, data_dir, bronze="bronze_lines", silver="silver_orders"
    )
    marks.set_watermark(warehouse, STORED_WATERMARK, RUN_TIME)
    return warehouse


def stage_bronze_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staging view that splits each raw line into twelve string fields."""
    return feed.publish_staging_view(read_table(spark, data_dir, "bronze_lines"))


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all raw lines, keeping each order's latest valid line as a typed row."""
    warehouse = create_temp_warehouse(spark, data_dir, bronze="bronze_lines")
    return silver.load_silver(warehouse, RUN_TIME, full_refresh=True).rows


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders dated after the stored watermark into silver and return the whole table."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    silver.load_silver(warehouse, RUN_TIME)
    return warehouse.silver.read()


def rewind_watermark_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewind the watermark a month, reload, and list each loaded order as inserted or updated."""
    return silver.reload_from(
        _create_loaded_warehouse(spark, data_dir), REWOUND_MARK, RUN_TIME
    )


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with one load per ingestion day and return each day's watermarks and counts."""
    return replay.replay_loads(_create_loaded_warehouse(spark, data_dir), RUN_TIME)


def source_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with per-feed watermarks and return each feed's old and new watermark."""
    warehouse = create_temp_warehouse(
        spark, data_dir, bronze="bronze_lines", silver="silver_orders"
    )
    silver.load_silver(
        warehouse, RUN_TIME, policy=silver.LoadPolicy(per_feed=True, prefix="")
    )
    return warehouse.feed_loads.read().select(
        "source_name",
        "old_mark",
        "new_mark",
        F.col("batch_rows").alias("new_records"),
        F.col("late_rows").alias("late_records"),
        still_at_epoch(F.col("new_mark")).alias("still_at_epoch"),
    )


def silver_rejection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the log of invalid raw lines, each with its position and first failing rule."""
    warehouse = create_temp_warehouse(spark, data_dir, bronze="bronze_lines")
    return rejects.rebuild_log(warehouse, RUN_TIME)


def silver_strict_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw line that is invalid or would fail one of silver's data tests."""
    warehouse = create_temp_warehouse(spark, data_dir, bronze="bronze_lines")
    return rejects.rebuild_quarantine(warehouse, RUN_TIME).drop("rejected_at")


def append_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rejects from an earlier run and the latest run to the reject history and return it."""
    warehouse = create_temp_warehouse(spark)
    lines = read_table(spark, data_dir, "bronze_lines")
    is_before_cutoff = (
        F.col("ingested_at") < timestamp_literal(EARLIER_CUT_OFF)
    ).eqNullSafe(True)
    rejects.append_history(warehouse, lines.filter(is_before_cutoff), EARLIER_RUN_TIME)
    rejects.append_history(warehouse, lines.filter(~is_before_cutoff), RUN_TIME)
    return warehouse.reject_history.read()


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders dated on or before the watermark, which the incremental load drops."""
    lines = read_table(spark, data_dir, "bronze_lines")
    return load_audits.find_late_orders(
        lines, read_table(spark, data_dir, "silver_orders"), STORED_WATERMARK
    )


def superseded_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid raw line dropped by deduplication, with the line that superseded it."""
    return load_audits.find_superseded_lines(
        read_table(spark, data_dir, "bronze_lines")
    )


def bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, superseded, late and loaded raw lines in each file."""
    return load_audits.reconcile_files(
        read_table(spark, data_dir, "bronze_lines"), STORED_WATERMARK
    )


def cast_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed, empty and unparseable dates, units and amounts in each feed."""
    return load_audits.profile_casts(read_table(spark, data_dir, "bronze_lines"))

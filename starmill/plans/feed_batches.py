"""Plan per-feed batches. Each feed has its own watermark and can be tested and quarantined separately."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions import amounts
from starmill.functions.paths import feed_name_after_prefix
from starmill.functions.times import to_utc
from starmill.operators.incremental import (
    is_after_watermark,
    still_at_epoch,
    with_watermarks,
)
from starmill.operators.joins import join_skewed
from starmill.operators.rules import (
    any_violation,
    collect_examples,
    find_violating_rows,
)
from starmill.plans import alerts, data_tests, marks
from starmill.session import materialize, run_concurrently
from starmill.sources.tables import TableVersion, current
from starmill.warehouse import Warehouse


class BatchPlan(NamedTuple):
    """The orders to load, the drafts to publish with them, and the highest watermark applied."""

    orders: DataFrame
    drafts: list[TableVersion]
    highest_mark: str | None


def plan_batches(
    warehouse: Warehouse,
    lines: DataFrame,
    latest_orders: DataFrame,
    run_time: datetime,
    prefix: str,
    ignore_watermarks: bool,
    run_tests: bool,
) -> BatchPlan:
    """Plan each feed's batch from the deduplicated orders dated after its watermark.

    With ``run_tests``, one failing order quarantines the whole batch (status ``held``). Its lines
    are retained for the next load, and an alert lists the failed tests. Each feed's result is
    recorded in ``feed_loads``.
    """
    source_name = feed_name_after_prefix("source_file", prefix).alias("source_name")
    latest_orders, watermarks = run_concurrently(
        warehouse.spark,
        lambda: materialize(latest_orders.select("*", source_name)),
        lambda: marks.initialize_feed_watermarks(
            warehouse, _get_initial_watermarks(warehouse, lines, source_name), run_time
        ),
    )
    is_new = (
        F.lit(True)
        if ignore_watermarks
        else is_after_watermark("order_date", F.col("watermark"))
    )
    is_failing = (
        any_violation(data_tests.get_silver_row_tests()) if run_tests else F.lit(False)
    )
    orders_with_watermarks = with_watermarks(latest_orders, watermarks)
    batch_stats = orders_with_watermarks.groupBy("source_name").agg(
        F.max(F.when(is_new, F.col("order_date"))).alias("latest"),
        F.count_if(is_new).alias("batch_rows"),
        F.count_if(~is_new).alias("late_rows"),
        F.count_if(is_new & is_failing).alias("failing_rows"),
    )
    batch_stats = materialize(batch_stats)
    previous_report, quarantine = current(warehouse.feed_loads, warehouse.held_lines)
    report = previous_report.swap(
        previous_report,
        _build_load_report(
            watermarks, batch_stats, previous_report.rows, ignore_watermarks
        ),
    )

    orders = orders_with_watermarks.filter(is_new)
    quarantine = quarantine.emptied()
    failed_batches = batch_stats.filter(F.col("failing_rows") > 0)
    if run_tests and not failed_batches.isEmpty():
        # Orders with no source file also form a batch, so they need a non-null join key.
        join_key = F.concat_ws(":", F.lit("feed"), "source_name").alias("feed")
        batch_sizes = batch_stats.select(
            join_key, F.col("batch_rows").alias("row_count")
        )
        keyed_orders, failed_batches = orders.select(
            "*", join_key
        ), failed_batches.select(join_key)
        orders, quarantined_orders = (
            join_skewed(
                keyed_orders, failed_batches, "feed", batch_sizes, ["order_id"], how
            )
            for how in ("anti", "semi")
        )
        alerts.store_alerts(
            warehouse,
            "feed_held",
            _summarize_test_failures(quarantined_orders),
            run_time,
        )
        quarantine, _ = quarantine.add(quarantined_orders.select(*schemas.BRONZE.names))
    (max_watermark,) = watermarks.agg(F.max("watermark").cast("string")).first()
    drafts = [report, quarantine.noting(judged_at=to_utc(run_time).isoformat())]
    return BatchPlan(orders, drafts, None if ignore_watermarks else max_watermark)


def draft_marks(
    warehouse: Warehouse, feed_loads: DataFrame, run_time: datetime
) -> TableVersion:
    """Create a draft of the feed watermarks with the updates from the latest load."""
    updates = feed_loads.filter(F.col("new_mark") != F.col("old_mark"))
    updates = updates.withColumnRenamed("new_mark", "watermark")
    return marks.draft_feed_watermarks(warehouse, updates, run_time)


def reconcile_loads_with_gold(warehouse: Warehouse, prefix: str) -> DataFrame:
    """Join each feed's latest load to the feed's current row count and revenue in gold."""
    facts_by_feed = warehouse.fact.read().groupBy(
        feed_name_after_prefix("source_file", prefix).alias("source_name")
    )
    gold_totals = facts_by_feed.agg(
        F.count("*").alias("gold_rows"),
        amounts.total("total_revenue").alias("gold_revenue"),
    )
    return (
        warehouse.feed_loads.read().join(gold_totals, "source_name", "left").fillna(0)
    )


def _get_initial_watermarks(
    warehouse: Warehouse, lines: DataFrame, source_name: Column
) -> DataFrame:
    """List every feed with files or lines, seeding watermarks from silver if none are stored yet."""
    feeds = lines.select(source_name).union(
        warehouse.loaded_files.read().select(source_name)
    )
    silver = warehouse.silver.current()
    if warehouse.feed_watermarks.current().number:
        silver = silver.emptied()
    silver_dates = silver.rows.select(
        source_name, F.col("order_date").alias("watermark")
    )
    candidates = silver_dates.unionByName(feeds, allowMissingColumns=True).dropna(
        subset="source_name"
    )
    return candidates.groupBy("source_name").agg(F.max("watermark").alias("watermark"))


def _build_load_report(
    watermarks: DataFrame,
    batch_stats: DataFrame,
    previous_report: DataFrame,
    ignore_watermarks: bool,
) -> DataFrame:
    """Build one row per feed, carrying forward any watermark an interrupted run did not commit."""
    status = F.when(F.col("failing_rows") > 0, "held").when(
        F.col("batch_rows") > 0, "published"
    )
    latest_published_date = F.when(status == "published", F.col("latest"))
    new_watermark = F.greatest("old_mark", "owed", latest_published_date)
    if ignore_watermarks:
        # The epoch is only a sentinel for "never loaded", so an initial load may set an earlier watermark.
        new_watermark = F.coalesce(
            F.when(still_at_epoch(new_watermark), latest_published_date), new_watermark
        )
    feeds = (
        watermarks.withColumnRenamed("watermark", "old_mark")
        .join(
            previous_report.select("source_name", F.col("new_mark").alias("owed")),
            "source_name",
            "left",
        )
        .join(batch_stats, "source_name", "left")
        .fillna(0)
    )
    result_columns = {"new_mark": new_watermark, "status": status.otherwise("empty")}
    return feeds.withColumns(result_columns).select(*schemas.FEED_LOADS.names)


def _summarize_test_failures(orders: DataFrame) -> DataFrame:
    """Build a message per feed listing its failed tests, failure counts and sample rows."""
    failing_rows = find_violating_rows(orders, data_tests.get_silver_row_tests())
    sample = collect_examples(
        F.struct("source_file", "line_number", *data_tests.SAMPLE_COLUMNS)
    )
    test_message = F.format_string(
        "%s failed on %d rows: %s", "test", F.count("*"), sample
    )
    failures_by_test = failing_rows.withColumn(
        "test", F.explode("failed_rules")
    ).groupBy("source_name", "test")
    feed_message = F.array_join(F.sort_array(F.collect_list("finding")), "; ")
    return (
        failures_by_test.agg(test_message.alias("finding"))
        .groupBy("source_name")
        .agg(feed_message.alias("message"))
    )

"""Incremental updates to orders and monthly revenue from a stream of raw lines.

No watermark applies, so all late orders and corrections are accepted. The stored orders are the
only state. Each retains its latest line, so the result is independent of arrival order. A batch
rewrites only the month partitions that contain its orders and commits all live tables atomically.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill import schemas
from starmill.functions import amounts
from starmill.operators.dedup import keep_latest
from starmill.operators.fields import union_all
from starmill.operators.key_filters import KeySet
from starmill.operators.star import sum_measures
from starmill.plans import dashboard, feed
from starmill.plans.bronze import Bookmark
from starmill.session import checkpoint, run_concurrently
from starmill.sources.tables import TableVersion, current, publish
from starmill.streaming.runner import start_stream
from starmill.warehouse import Warehouse

MERGE_KEY = ["order_id"]


def start_order_stream(
    warehouse: Warehouse,
    lines: DataFrame,
    members: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert streamed lines into the live silver table and log invalid lines exactly once.

    If ``members`` provides the master lists, each batch also updates monthly revenue per channel.
    """
    write_batch = partial(apply_lines, warehouse, members=members)
    return start_stream(warehouse, "orders", lines, write_batch, every)


def apply_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    batch_id: int,
    members: DataFrame | None = None,
) -> None:
    """Apply one micro-batch of raw lines. Replaying the last committed batch is a no-op."""
    if warehouse.live_orders.current().progress.get("batch_id") != batch_id:
        _upsert_batch(warehouse, lines, members, batch_id=batch_id)


def apply_pending_bronze_batches(
    warehouse: Warehouse, members: DataFrame | None = None
) -> None:
    """Apply unprocessed bronze batches to the live tables."""
    bronze = warehouse.bronze.current()
    bookmark = Bookmark.of(warehouse.live_orders.current())
    if not bookmark.is_at_end(bronze):
        _upsert_batch(
            warehouse, bookmark.unread(bronze), members, bronze=Bookmark.at_end(bronze)
        )


def _upsert_batch(
    warehouse: Warehouse, lines: DataFrame, members: DataFrame | None, **progress
) -> None:
    """Merge a batch into the live tables, keeping the latest record for each order."""
    orders, rejects, totals, revenue = current(
        warehouse.live_orders,
        warehouse.live_rejects,
        warehouse.live_totals,
        warehouse.live_revenue,
    )
    latest_df = checkpoint(
        feed.get_latest_valid_orders(lines).select(*schemas.LIVE_ORDERS.names)
    )
    keys = KeySet(latest_df.select(*MERGE_KEY))
    affected = orders.holding(keys)
    unmatched_df = matched_df = affected.rows
    if affected.parts:
        unmatched_df, matched_df = keys.others(affected.rows), checkpoint(
            keys.matching(affected.rows)
        )
        latest_df = checkpoint(
            keep_latest(
                latest_df.unionByName(matched_df), MERGE_KEY, feed.RECENCY_COLUMNS
            )
        )

    def stage_revenue() -> list[TableVersion]:
        totals_draft = totals.swap(
            totals, _update_running_totals(totals.rows, latest_df, matched_df)
        )
        if members is None:
            return [totals_draft]
        return [
            totals_draft,
            revenue.swap(
                revenue, _aggregate_monthly_revenue(totals_draft.rows, members)
            ),
        ]

    orders_draft, rejects_draft, summary_drafts = run_concurrently(
        warehouse.spark,
        lambda: orders.swap(affected, latest_df.unionByName(unmatched_df)).gathered(),
        lambda: rejects.add(feed.get_rejected_lines(lines, datetime.now(UTC)))[
            0
        ].gathered(),
        stage_revenue,
    )
    publish(orders_draft.noting(**progress), rejects_draft, *summary_drafts)


def _update_running_totals(
    totals_df: DataFrame, added_df: DataFrame, retracted_df: DataFrame
) -> DataFrame:
    """Add orders to the running totals and retract the records they replace.

    Totals are keyed by the raw channel name from the feed, so a retraction applies to the original
    group even if the master list has since changed.
    """

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            dashboard.order_month(),
            "sales_channel",
            F.lit(sign).alias("order_count"),
            F.when(F.isnotnull("unit_price"), sign).otherwise(0).alias("priced_orders"),
            (F.col("units_sold") * sign).alias("units_sold"),
            (amounts.revenue() * sign).alias("total_revenue"),
        )

    combined_df = union_all(
        [totals_df, to_deltas(added_df, 1), to_deltas(retracted_df, -1)]
    )
    group_cols = ["order_month", "sales_channel"]
    updated_df = combined_df.groupBy(*group_cols).agg(
        *sum_measures(combined_df, combined_df.drop(*group_cols).columns)
    )
    return updated_df.filter(F.col("order_count") > 0)


def _aggregate_monthly_revenue(totals_df: DataFrame, members: DataFrame) -> DataFrame:
    sales_df = dashboard.sales_from_silver(totals_df, members, ["channel"])
    revenue = F.when(F.sum("priced_orders") > 0, amounts.total("total_revenue"))
    return sales_df.groupBy("order_month", dashboard.member("channel")).agg(
        *sum_measures(sales_df, ["order_count", "units_sold"]),
        revenue.alias("total_revenue")
    )

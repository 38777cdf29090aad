"""Load the typed silver orders table from bronze.

Each load commits silver and the rejection log atomically, together with the following progress
metadata, which makes the load idempotent:

* ``bronze``: the bookmark recording how much of bronze has been read;
* ``dropped_through``: the watermark that was applied;
* ``merges``: the run times of recent incremental loads, keyed by the version each one created;
* ``latest_order_date`` and ``records_loaded``: running aggregates for the watermark and load log.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions.paths import SOURCE_PREFIX
from starmill.functions.times import to_utc
from starmill.operators.contracts import require_same_columns
from starmill.operators.incremental import EPOCH, is_after_watermark
from starmill.operators.keys import count_by
from starmill.plans import data_tests, feed, feed_batches, marks, rejects
from starmill.plans.bronze import Bookmark
from starmill.session import create_literal_df, run_concurrently
from starmill.sources.tables import WriteMetrics, TableVersion, current, publish
from starmill.warehouse import Warehouse

logger = logging.getLogger(__name__)

MAX_MERGE_HISTORY = 100


class LoadPolicy(NamedTuple):
    """Options that control which rows are loaded into silver.

    With ``per_feed``, each feed has its own watermark, so a future-dated order in one feed cannot
    make another feed's orders late. A feed is a directory under ``prefix``. With ``test_first``,
    rows must pass the data tests before they are published: a failure blocks the whole load, or
    only the failing feed with ``per_feed``. Blocked rows are retried by the next load.
    """

    rules: feed.RuleSet = feed.BASIC_RULES
    per_feed: bool = False
    test_first: bool = False
    prefix: str = SOURCE_PREFIX


@dataclass(frozen=True)
class SilverBatch:
    """The rows written to silver by one load, and their count."""

    rows: DataFrame
    records: int


def load_silver(
    warehouse: Warehouse,
    run_time: datetime,
    full_refresh: bool = False,
    policy: LoadPolicy = LoadPolicy(),
) -> SilverBatch:
    """Update silver and the rejection log from bronze, then advance the watermarks."""
    watermark = marks.read_watermark_or_none(warehouse)
    batch = write_silver(warehouse, watermark, run_time, full_refresh, policy)
    finish_load(warehouse, watermark, run_time)
    return batch


def write_silver(
    warehouse: Warehouse,
    watermark: date | None,
    run_time: datetime,
    full_refresh: bool = False,
    policy: LoadPolicy = LoadPolicy(),
) -> SilverBatch:
    """Publish silver and the rejection log atomically, without updating the watermarks.

    A full refresh or initial load rebuilds both from all of bronze and ignores the watermarks.
    An incremental load reads only new or held lines, and upserts the latest valid record of each
    order if it is dated after the watermark. Rerunning it is therefore a no-op.
    """
    spark = warehouse.spark
    bronze = warehouse.bronze.current()
    watermark = watermark or EPOCH
    silver, rejection_log, held_lines = current(
        warehouse.silver, warehouse.rejection_log, warehouse.held_lines
    )
    rebuild = full_refresh or not silver.number
    applied_watermark = None if rebuild or policy.per_feed else watermark.isoformat()
    # A watermark earlier than the last one applied was rewound for a backfill, so reread bronze.
    is_rewound = applied_watermark and applied_watermark < (
        silver.progress.get("dropped_through") or ""
    )
    if rebuild or is_rewound:
        lines = bronze.rows
    elif _is_up_to_date(silver, held_lines, bronze, run_time):
        return SilverBatch(create_literal_df(spark, [], schemas.SILVER), 0)
    else:
        lines = Bookmark.of(silver).unread(bronze).unionByName(held_lines.rows)
    if not rebuild:
        require_same_columns(silver.schema, schemas.SILVER)

    orders = feed.get_latest_valid_orders(lines, policy.rules)
    related_drafts = [held_lines.emptied()]
    if policy.per_feed:
        orders, related_drafts, applied_watermark = feed_batches.plan_batches(
            warehouse,
            lines,
            orders,
            run_time,
            policy.prefix,
            rebuild,
            policy.test_first,
        )
    elif not rebuild:
        orders = orders.filter(is_after_watermark("order_date", watermark))
    (draft, batch), rejection_log = run_concurrently(
        spark,
        partial(draft_orders, silver, orders, run_time, rebuild),
        partial(
            rejects.draft_log,
            rejection_log,
            bronze,
            run_time,
            policy.rules,
            rebuild,
            held_lines,
        ),
    )
    if policy.test_first and not policy.per_feed:
        data_tests.run_silver_tests(warehouse, batch.rows, run_time).raise_if_failed()
    publish(
        draft.noting(bronze=Bookmark.at_end(bronze), dropped_through=applied_watermark),
        rejection_log,
        *related_drafts
    )
    return batch


def draft_orders(
    silver: TableVersion, orders: DataFrame, run_time: datetime, rebuild: bool = False
) -> tuple[TableVersion, SilverBatch]:
    """Stage an upsert or rebuild of silver from deduplicated orders, with progress metadata."""
    rows = feed.to_silver_rows(orders, run_time)
    progress = {} if rebuild else silver.progress
    metrics = WriteMetrics(latest=F.max("order_date").cast("string"))
    if rebuild:
        draft, batch_df = silver.emptied().add(rows, tally=metrics)
    else:
        draft, batch_df = silver.upsert(rows, ["order_id"], metrics)
    row_count = metrics["row_count"]
    latest_date = metrics["latest"]
    new_merges = [] if rebuild else [(silver.number + 1, to_utc(run_time).isoformat())]
    updated_draft = draft.noting(
        merges=[*progress.get("merges", []), *new_merges][-MAX_MERGE_HISTORY:],
        latest_order_date=max(
            filter(None, [latest_date, progress.get("latest_order_date")]), default=None
        ),
        records_loaded=silver.progress.get("records_loaded", 0) + row_count,
    )
    return updated_draft, SilverBatch(batch_df, row_count)


def finish_load(
    warehouse: Warehouse,
    watermark: date | None,
    run_time: datetime,
    *gold_drafts: TableVersion
) -> date:
    """Advance the watermarks to the latest loaded order dates, never backwards, and log the load.

    Any ``gold_drafts`` are published in the same commit, keeping gold and the watermarks in sync.
    """
    spark = warehouse.spark
    load_log = warehouse.load_log.current()
    silver, feed_loads = current(warehouse.silver, warehouse.feed_loads)
    new_watermark = max(
        filter(None, [watermark, latest_order_date(silver)]), default=EPOCH
    )
    total_loaded = silver.progress.get("records_loaded", 0)
    new_row_count = total_loaded - load_log.progress.get("records_loaded", 0)
    entry = (
        to_utc(run_time),
        marks.SALES_SOURCE,
        new_row_count,
        watermark or EPOCH,
        new_watermark,
    )
    writes = [
        partial(marks.draft_mark, warehouse, new_watermark, run_time),
        lambda: load_log.add(create_literal_df(spark, [entry], load_log.schema))[
            0
        ].noting(records_loaded=total_loaded),
    ]
    if feed_loads.parts:
        writes.append(
            partial(feed_batches.draft_marks, warehouse, feed_loads.rows, run_time)
        )
    publish(*run_concurrently(spark, *writes), *gold_drafts)
    logger.info(
        "loaded %d new records; the mark is now %s", new_row_count, new_watermark
    )
    return new_watermark


def latest_order_date(silver: TableVersion) -> date | None:
    """Return the latest order date loaded as of this version of silver."""
    latest_date = silver.progress.get("latest_order_date")
    return date.fromisoformat(latest_date) if latest_date else None


def get_merge_times_since(
    silver: TableVersion, base_version: int
) -> list[datetime] | None:
    """Return the run times of the incremental loads into silver after ``base_version``.

    Return None if another operation, such as a full refresh, also modified the table.
    """
    merges = dict(silver.progress.get("merges", []))
    later_versions = range(base_version + 1, silver.number + 1)
    if not all(version in merges for version in later_versions):
        return None
    return [datetime.fromisoformat(merges[version]) for version in later_versions]


def reload_from(
    warehouse: Warehouse,
    watermark: date,
    run_time: datetime,
    rules: feed.RuleSet = feed.BASIC_RULES,
) -> DataFrame:
    """Rewind the watermark, reload, and report each order in the batch as inserted or updated.

    ``recovered`` flags the orders that the original watermark would have dropped as late.
    """
    original_watermark = marks.read_watermark(warehouse)
    existing_orders = warehouse.silver.read()
    marks.set_watermark(warehouse, watermark, run_time)
    batch = load_silver(warehouse, run_time, policy=LoadPolicy(rules))
    replaced_counts = count_by(existing_orders, ["order_id"], "replaced_rows")
    return batch.rows.join(replaced_counts, "order_id", "left").select(
        "order_id",
        "order_date",
        "units_sold",
        F.when(F.isnull("replaced_rows"), "inserted")
        .otherwise("updated")
        .alias("action"),
        F.coalesce("replaced_rows", F.lit(0)).alias("replaced_rows"),
        (~is_after_watermark("order_date", original_watermark)).alias("recovered"),
        F.lit(marks.read_watermark(warehouse)).alias("new_mark"),
    )


def _is_up_to_date(
    silver: TableVersion,
    held_lines: TableVersion,
    bronze: TableVersion,
    run_time: datetime,
) -> bool:
    """Return whether bronze is fully read and any held lines were already validated in this run."""
    is_validated = (
        not held_lines.parts
        or held_lines.progress["judged_at"] == to_utc(run_time).isoformat()
    )
    return is_validated and Bookmark.of(silver).is_at_end(bronze)

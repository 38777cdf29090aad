"""Backfill missed nightly runs, with the same result as one incremental load per ingestion day.

Each day's load depends on the previous day's watermark. That watermark is the running maximum of
each day's latest order date, so many days can be processed in a single pass over their lines
instead of as sequential jobs.
"""

from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions.times import timestamp_literal, utc_date
from starmill.operators.dedup import keep_latest
from starmill.operators.incremental import is_after_watermark
from starmill.operators.keys import count_by
from starmill.operators.star import sum_measures
from starmill.plans import feed, marks, silver
from starmill.plans.bronze import Bookmark
from starmill.schemas import BIGINT, DATE, columns
from starmill.session import create_literal_df, materialize, run_concurrently
from starmill.sources.tables import TableVersion, current, publish
from starmill.warehouse import Warehouse

DAYS_PER_COMMIT = 35

_DAY_SCHEMA = columns(load_day=DATE, mark_before=DATE, mark_after=DATE, lines=BIGINT)


def replay_loads(
    warehouse: Warehouse,
    run_time: datetime,
    through: date = date.max,
    rules: feed.RuleSet = feed.BASIC_RULES,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Load unprocessed bronze lines by ingestion day and return the daily replay log.

    Silver, its rejects and the log are published together every ``days_per_commit`` days, and an
    interrupted replay resumes from the last commit. Late-arriving lines for an already replayed day
    are loaded separately, and their counts are added to that day's totals.
    """
    bronze = warehouse.bronze.current()
    orders = warehouse.silver.current()
    bookmark = Bookmark.of(orders)
    watermark = marks.read_watermark(warehouse)
    if (
        bookmark.days
        and (max_order_date := silver.latest_order_date(orders) or watermark)
        > watermark
    ):
        watermark = max_order_date
        marks.set_watermark(warehouse, watermark, run_time)

    load_days = bookmark.unread(bronze).select(
        utc_date("ingested_at").alias("load_day")
    )
    line_counts = sorted(
        count_by(load_days.filter(F.col("load_day") <= through), ["load_day"]).collect()
    )
    for offset in range(0, len(line_counts), days_per_commit):
        batch = dict(line_counts[offset : offset + days_per_commit])
        watermark = _load_days(warehouse, bronze, batch, watermark, run_time, rules)
    return warehouse.replay_log.read()


def _load_days(
    warehouse: Warehouse,
    bronze: TableVersion,
    line_counts: dict[date, int],
    watermark: date,
    run_time: datetime,
    rules: feed.RuleSet,
) -> date:
    """Load the ingestion days in ``line_counts`` and return the resulting watermark."""
    days = list(line_counts)
    orders, rejects, log = current(
        warehouse.silver, warehouse.rejection_log, warehouse.replay_log
    )
    start = timestamp_literal(_midnight(days[0]))
    end = timestamp_literal(_midnight(days[-1], days_later=1))
    in_date_range = (F.col("ingested_at") >= start) & (F.col("ingested_at") < end)

    def get_unprocessed_lines(table: TableVersion) -> DataFrame:
        return Bookmark.of(table).unread(bronze).filter(in_date_range)

    def advance_bookmark(draft: TableVersion) -> TableVersion:
        return draft.noting(bronze=Bookmark.of(draft).through(bronze, days[-1]))

    lines = get_unprocessed_lines(orders).withColumn(
        "load_day", utc_date("ingested_at")
    )
    deduplicated = feed.get_latest_valid_orders(
        lines, rules, per=["load_day"], count_as="valid_lines"
    )
    candidates = materialize(deduplicated.drop("raw_line"))

    max_order_dates = dict(
        candidates.groupBy("load_day").agg(F.max("order_date")).collect()
    )
    watermarks = list(
        accumulate(
            (max_order_dates.get(day, date.min) for day in days), max, initial=watermark
        )
    )
    day_rows = zip(days, watermarks, watermarks[1:], line_counts.values())
    daily_watermarks = create_literal_df(warehouse.spark, day_rows, _DAY_SCHEMA)
    flagged_orders = candidates.join(F.broadcast(daily_watermarks), "load_day")
    flagged_orders = flagged_orders.withColumn(
        "loaded", is_after_watermark("order_date", F.col("mark_before"))
    )
    loaded_orders = flagged_orders.filter("loaded").select(
        "load_day", *schemas.ORDER.names, "source_file"
    )
    latest_orders = keep_latest(loaded_orders, ["order_id"], ["load_day"])

    entries = _aggregate_by_day(
        log.rows.unionByName(
            _build_log_entries(daily_watermarks, flagged_orders, orders.rows)
        )
    )
    (orders, _), (rejects, _), log = run_concurrently(
        warehouse.spark,
        partial(silver.draft_orders, orders, latest_orders, run_time),
        partial(
            rejects.add,
            feed.get_rejected_lines(get_unprocessed_lines(rejects), run_time, rules),
        ),
        partial(log.swap, log, entries),
    )
    dropped_through = max(
        watermarks[-2].isoformat(), orders.progress.get("dropped_through") or ""
    )
    publish(
        advance_bookmark(orders).noting(dropped_through=dropped_through),
        advance_bookmark(rejects),
        log,
    )
    marks.set_watermark(warehouse, watermarks[-1], run_time)
    return watermarks[-1]


def _build_log_entries(
    daily_watermarks: DataFrame, flagged_orders: DataFrame, existing_orders: DataFrame
) -> DataFrame:
    """Build daily log rows, counting a new order's first load as an insert and others as updates."""
    first_day = F.min("load_day").alias("load_day")
    first_loads = flagged_orders.filter("loaded").groupBy("order_id").agg(first_day)
    inserts = first_loads.join(
        existing_orders.select("order_id").distinct(), "order_id", "left_anti"
    )
    counts = flagged_orders.groupBy("load_day").agg(
        F.sum("valid_lines").alias("valid_lines"),
        F.count_if(~F.col("loaded")).alias("late"),
        F.count_if("loaded").alias("loads"),
    )
    return (
        daily_watermarks.join(counts, "load_day", "left")
        .join(count_by(inserts, ["load_day"], "inserted"), "load_day", "left")
        .fillna(0)
        .withColumn("rejected", F.col("lines") - F.col("valid_lines"))
        .withColumn("updated", F.col("loads") - F.col("inserted"))
        .select(*schemas.REPLAY_LOG.names)
    )


def _aggregate_by_day(entries: DataFrame) -> DataFrame:
    watermark_bounds = F.min("mark_before").alias("mark_before"), F.max(
        "mark_after"
    ).alias("mark_after")
    counts = sum_measures(entries, ["rejected", "late", "inserted", "updated"])
    return entries.groupBy("load_day").agg(*watermark_bounds, *counts)


def _midnight(day: date, days_later: int = 0) -> datetime:
    return datetime.combine(day + timedelta(days=days_later), time(), UTC)

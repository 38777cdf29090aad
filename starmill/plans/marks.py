"""Watermark control tables, which track the latest order date loaded from each source."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions.times import to_utc, timestamp_literal
from starmill.operators.incremental import EPOCH, insert_missing, upsert
from starmill.session import create_literal_df
from starmill.sources.tables import TableVersion
from starmill.warehouse import Warehouse

# Source name of the global watermark, which covers all feeds.
SALES_SOURCE = "sales"
SOURCE_KEY = ["source_name"]


def read_watermark_or_none(
    warehouse: Warehouse, source: str = SALES_SOURCE
) -> date | None:
    """Return a source's watermark, or None if it was never set."""
    row = warehouse.watermarks.read().filter(F.col("source_name") == source).first()
    return row.watermark if row else None


def read_watermark(warehouse: Warehouse, source: str = SALES_SOURCE) -> date:
    """Return a source's watermark, or the epoch if it was never set."""
    return read_watermark_or_none(warehouse, source) or EPOCH


def draft_mark(
    warehouse: Warehouse, mark: date, run_time: datetime, source: str = SALES_SOURCE
) -> TableVersion:
    """Draft an upsert of one source's watermark, to be published with the data it tracks."""
    update_df = create_literal_df(
        warehouse.spark, [(source, mark, to_utc(run_time))], schemas.WATERMARKS
    )
    return warehouse.watermarks.draft_update(
        lambda existing: existing.filter(F.col("source_name") != source)
        .unionByName(update_df)
        .coalesce(1)
    )


def set_watermark(
    warehouse: Warehouse, mark: date, run_time: datetime, source: str = SALES_SOURCE
) -> None:
    """Overwrite a watermark. Rewinding it makes the next load pick up orders dropped as late."""
    draft_mark(warehouse, mark, run_time, source).publish()


def draft_feed_watermarks(
    warehouse: Warehouse, watermarks: DataFrame, run_time: datetime
) -> TableVersion:
    """Draft an upsert of the given per-feed watermarks."""
    updates = _to_watermark_rows(watermarks, run_time)
    return warehouse.feed_watermarks.draft_update(
        lambda existing: upsert(existing, updates, SOURCE_KEY)
    )


def initialize_feed_watermarks(
    warehouse: Warehouse, watermarks: DataFrame, run_time: datetime
) -> DataFrame:
    """Insert missing feed watermarks, defaulting nulls to the epoch, and return the full table."""
    initial_rows = _to_watermark_rows(
        watermarks.withColumn("watermark", F.coalesce("watermark", F.lit(EPOCH))),
        run_time,
    )
    draft = warehouse.feed_watermarks.draft_update(
        lambda existing: insert_missing(existing, initial_rows, SOURCE_KEY)
    )
    draft.publish()
    return draft.rows


def _to_watermark_rows(watermarks: DataFrame, run_time: datetime) -> DataFrame:
    return watermarks.select(
        "source_name", "watermark", timestamp_literal(run_time).alias("updated_at")
    )

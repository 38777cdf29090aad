"""Streaming file ingestion driven by arrival notifications.

The stream carries one notification per file, and each micro-batch reads those files on the
executors. Streaming the source folder directly would list it in a single process and skip files
whose names start with ``_`` or ``.``. Notifications come from ``write_arrival_notifications`` or
any other producer that writes file metadata to the arrivals folder, such as a bucket's event feed.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill import schemas
from starmill.functions.paths import SOURCE_PREFIX
from starmill.functions.times import timestamp_literal
from starmill.plans import bronze
from starmill.sources.files import list_files
from starmill.streaming import orders
from starmill.streaming.runner import read_landing_stream, start_stream
from starmill.warehouse import Warehouse

ARRIVALS_PATH = "audit/arrivals"


def write_arrival_notifications(
    warehouse: Warehouse, source_root: str, prefix: str = SOURCE_PREFIX
) -> None:
    """Write a notification for each feed file that has not been loaded, regardless of its age."""
    feed_files_df = bronze.filter_feed_files(
        list_files(warehouse.spark, source_root, prefix)
    )
    pending_df = bronze.filter_unloaded_files(
        warehouse, bronze.with_delivery_metadata(feed_files_df)
    )
    pending_df.select(*schemas.FILES.names).write.mode("append").parquet(
        warehouse.path(ARRIVALS_PATH)
    )


def start_file_ingest(
    warehouse: Warehouse,
    every: str | None = None,
    by_delivery_time: bool = False,
    keep_orders: bool = False,
) -> StreamingQuery:
    """Append each notified file's numbered lines to bronze, atomically and exactly once.

    A file redelivered to the same path counts as a new delivery, and duplicate notifications are
    ignored. A file that no longer matches its notification is reported and skipped until the next.

    ``ingested_at`` is the batch time, or the file's modification time if ``by_delivery_time`` is
    set. With ``keep_orders``, each batch also updates the live orders and their rejection log.
    """

    def load_batch(notifications_df: DataFrame, batch_id: int) -> None:
        ingested_at = (
            F.col("modified_at")
            if by_delivery_time
            else timestamp_literal(datetime.now(UTC))
        )
        bronze.load_files(
            warehouse,
            bronze.with_delivery_metadata(notifications_df).withColumn(
                "ingested_at", ingested_at
            ),
        )
        if keep_orders:
            orders.apply_pending_bronze_batches(warehouse)

    notifications_df = read_landing_stream(
        warehouse.spark, warehouse.path(ARRIVALS_PATH), schemas.FILES
    )
    return start_stream(
        warehouse,
        "file_ingest",
        bronze.filter_feed_files(notifications_df),
        load_batch,
        every,
    )

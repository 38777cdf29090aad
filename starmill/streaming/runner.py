"""Helpers for starting streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmill.sources.folders import HadoopFolder
from starmill.warehouse import Warehouse

MAX_FILES_PER_BATCH = 1000


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing folder, at most ``files_per_batch`` per micro-batch."""
    HadoopFolder(spark, path).create()
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the warehouse checkpoint for ``name``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running. Otherwise it
    processes the available data and stops. Batches are replayed after a failure, so
    ``write_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"streams/{name}"))
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )

"""SparkSession configuration and session utilities shared by all jobs."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.errors import StarmillError
from starmill.sources.folders import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamps have no statistics, which prevents row group pruning by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing ten years of monthly partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streaming jobs checkpoint every micro-batch and would otherwise fill the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A nightly run generates several hundred classes, and its tasks reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for the warehouse. The tuning does not affect job results."""
    builder = SparkSession.builder.appName("starmill")
    return builder.config(map=SPARK_CONF | (extra_conf or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data that is accessible to all executors.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise StarmillError(
                f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="starmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty subdirectory of the shared directory that is deleted on application exit."""
    return HadoopFolder(spark, get_shared_dir(spark)).make_temporary(
        f"starmill-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back for downstream reuse.

    Unlike caching, this survives executor loss, allows column pruning for each reader, and gives
    Spark accurate size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    path = f"{create_temp_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, preserving its partitions and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost Spark cannot infer from data size."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def clone_session_with_one_file_per_task(spark: SparkSession) -> SparkSession:
    """Clone the session and its configuration, limiting scans to one file per task."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    cloned_session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    return cloned_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order.

    All actions run to completion even if one fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

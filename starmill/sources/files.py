"""DataFrame operations that list, checksum, copy and read source and archived files on executors.

Each file is a metadata row with ``root``, ``path`` (relative to the root), ``size`` and
``modified_at``. Other columns are passed through. Only metadata is shuffled, never file contents.
"""

import posixpath
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.errors import MissingInputError
from starmill.operators.fields import union_all
from starmill.schemas import BIGINT, BINARY, BOOLEAN, STRING, columns
from starmill.session import checkpoint, create_literal_df
from starmill.sources import file_tasks
from starmill.sources.folders import HadoopFolder

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)

BLOCK_BYTES = 4 << 20
FOLDERS_PER_TASK = 256

# Target number of bytes per task, and the estimated cost of opening a file, in bytes read.
TASK_BYTES = 512 << 20
OPEN_COST_BYTES = 256 << 10

_LISTING_SCHEMA = columns(
    path=STRING, is_folder=BOOLEAN, size=BIGINT, modified_micros=BIGINT
)
_FILE_METADATA_COLUMNS = ["root", "path", "size", "micros"]


def list_files(
    spark: SparkSession,
    root: str,
    *prefixes: str,
    missing_ok: bool = False,
    folders_per_task: int = FOLDERS_PER_TASK,
) -> DataFrame:
    """Return a snapshot of the files under ``root``, optionally filtered by path prefix.

    Each task lists up to ``folders_per_task`` subdirectories and returns the rest to be
    redistributed across executors, so one large tree is listed as fast as many small ones.
    Raises ``MissingInputError`` if the root does not exist, unless ``missing_ok`` is set.
    """
    folder = HadoopFolder(spark, root)
    root, prefixes = folder.uri, prefixes or ("",)
    if not (missing_ok or folder.exists(".")):
        raise MissingInputError(f"{root} does not exist")
    walk = file_tasks.make_folder_walker(
        root, prefixes, folders_per_task, to_arrow_schema(_LISTING_SCHEMA)
    )
    seed_row = (posixpath.dirname(posixpath.commonprefix(prefixes)), True, None, None)
    listings = [
        checkpoint(
            create_literal_df(spark, [seed_row], _LISTING_SCHEMA).mapInArrow(
                walk, _LISTING_SCHEMA
            )
        )
    ]
    while not (pending_dirs_df := listings[-1].where("is_folder")).isEmpty():
        repartitioned_df = pending_dirs_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        listings.append(checkpoint(repartitioned_df.mapInArrow(walk, _LISTING_SCHEMA)))
    files_df = union_all(listings).where(~F.col("is_folder"))
    modified_at = F.timestamp_micros("modified_micros").alias("modified_at")
    return files_df.select(F.lit(root).alias("root"), "path", "size", modified_at)


def with_checksums(files_df: DataFrame) -> DataFrame:
    """Add a ``sha256`` column, which is null for files that no longer exist."""
    result_schema = columns(sha256=STRING)
    return _run_file_tasks(
        files_df, F.col("size"), file_tasks.checksum, ["root", "path"], result_schema
    )


def copy_files(files_df: DataFrame) -> DataFrame:
    """Copy each file to ``target`` under ``target_root`` when the returned DataFrame is evaluated.

    Adds ``copied_bytes`` and ``sha256`` on success, or ``error`` on failure; one failure does not
    stop the other copies. Copies are verified, never overwrite, and are idempotent on task retry.
    A file modified after listing fails, because its copy could be inconsistent.
    """
    result_schema = columns(copied_bytes=BIGINT, sha256=STRING, error=STRING)
    input_cols = [*_FILE_METADATA_COLUMNS, "target_root", "target"]
    files_df = files_df.withColumn("micros", F.unix_micros("modified_at"))
    return _run_file_tasks(
        files_df, F.col("size"), file_tasks.copy, input_cols, result_schema
    )


def build_line_index(
    files_df: DataFrame, encoding: str = "utf-8", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split files into line-aligned blocks and compute the first line number of each block.

    The index lets tasks read a large file in parallel and number its lines without shuffling them.
    Every block carries its file's ``problem``, if any: ``changed`` or ``missing`` since listing,
    or ``undecodable``. The encoding may be UTF-8 or any single-byte code page.
    """
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(block_bytes)
    )
    blocks = files_df.withColumn("offset", F.explode(offsets)).withColumns(
        {
            "limit": F.least(F.col("offset") + block_bytes, "size"),
            "micros": F.unix_micros("modified_at"),
            "encoding": F.lit(encoding),
        }
    )
    block_stats_df = _run_file_tasks(
        blocks,
        F.col("limit") - F.col("offset"),
        file_tasks.measure_block,
        [*_FILE_METADATA_COLUMNS, "offset", "limit", "encoding"],
        columns(start_byte=BIGINT, end_byte=BIGINT, line_count=BIGINT, problem=STRING),
    )
    running_window = Window.partitionBy(*_FILE_METADATA_COLUMNS).orderBy("offset")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return block_stats_df.withColumns(
        {
            "first_line": F.sum("line_count").over(running_window)
            - F.col("line_count")
            + 1,
            "problem": F.min("problem").over(file_window),
        }
    ).drop("offset", "limit")


def read_lines(blocks: DataFrame, *kept: str, skip_changed: bool = False) -> DataFrame:
    """Return the ``kept`` columns, ``line_number`` and ``raw_line`` for each indexed line.

    Lines end with CRLF, LF or CR, and one leading byte-order mark is stripped. Python returns each
    block as a single value, which is split in the JVM. Files with a ``problem`` are skipped. A
    file modified after indexing fails the job; with ``skip_changed``, its remaining blocks are
    skipped instead, and the caller must reconcile the line counts.
    """
    input_cols = [*_FILE_METADATA_COLUMNS, "start_byte", "end_byte", "encoding"]
    readable_df = blocks.where(F.isnull("problem") & (F.col("line_count") > 0))
    content_df = _run_file_tasks(
        readable_df.select(*dict.fromkeys([*input_cols, "first_line", *kept])),
        F.col("end_byte") - F.col("start_byte"),
        file_tasks.read_block,
        input_cols,
        columns(lines=BINARY),
    )
    text = F.col("lines").cast("string")
    if not skip_changed:
        text = F.coalesce(
            text, F.raise_error(F.concat("path", F.lit(" changed while being read")))
        )
    exploded = F.posexplode(F.split(text, "\n")).alias("index", "raw_line")
    line_number = (F.col("first_line") + F.col("index")).alias("line_number")
    return content_df.select(*kept, "first_line", exploded).select(
        *kept, line_number, "raw_line"
    )


def _run_file_tasks(
    df: DataFrame,
    size: Column,
    func: Callable,
    input_cols: list[str],
    result_schema: StructType,
) -> DataFrame:
    """Apply a file operation to each row, choosing the task count from the bytes to be read.

    Spark would otherwise size the tasks by the metadata rows, which are tiny. The input is
    evaluated twice, so it should be materialized first.
    """
    row_count, cost_bytes = df.agg(F.count("*"), F.sum(size + OPEN_COST_BYTES)).first()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        min(row_count, max(parallelism, cost_bytes // TASK_BYTES)) if row_count else 1
    )
    repartitioned_df = df.repartition(num_partitions, *input_cols)
    schema = StructType([*df.schema, *result_schema])
    return repartitioned_df.mapInArrow(
        file_tasks.make_row_mapper(func, input_cols, to_arrow_schema(result_schema)),
        schema,
    )

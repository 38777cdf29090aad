"""Archive an unmodified, verified copy of every source file, and audit the archive."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.errors import RunFailedError
from starmill.functions import paths
from starmill.functions.times import timestamp_literal
from starmill.operators.fields import union_all
from starmill.operators.joins import join_skewed
from starmill.operators.keys import count_by
from starmill.session import checkpoint, materialize, run_concurrently
from starmill.sources.files import copy_files, list_files, with_checksums
from starmill.warehouse import Warehouse

FILES_PER_BLOCK = 1000
MAX_REPORTED_FAILURES = 10


@dataclass(frozen=True)
class ArchiveRun:
    """The audit rows that one run appended to the file log."""

    log: DataFrame

    def totals(self) -> DataFrame:
        """Return the file count and total bytes per ``status``."""
        aggregates = F.count("*").alias("files"), F.zeroifnull(
            F.sum("file_size_bytes")
        ).alias("bytes")
        return self.log.groupBy("status").agg(*aggregates)

    def summary(self) -> DataFrame:
        """Return one row with the files and bytes copied, the failed paths, and the run status.

        The row grows with the number of failures. Use ``totals`` and ``log`` if there may be many.
        """
        is_success = F.col("status") == "success"
        totals = self.log.agg(
            F.count_if(is_success).alias("files_processed"),
            F.coalesce(F.sum("file_size_bytes"), F.lit(0)).alias("total_bytes"),
            F.sort_array(
                F.collect_list(F.when(~is_success, F.col("source_filename")))
            ).alias("failed_files"),
        )
        status = F.when(F.size("failed_files") > 0, "failed").otherwise("success")
        return totals.withColumn("run_status", status)

    def raise_if_failed(self) -> None:
        """Raise ``RunFailedError`` if any file could not be archived."""
        failed = self.log.filter(F.col("status") == "failed")
        if examples := failed.orderBy("source_filename").take(MAX_REPORTED_FAILURES):
            details = "; ".join(
                f"{row.source_filename}: {row.error_message}" for row in examples
            )
            raise RunFailedError(
                f"{failed.count()} files were not archived, among them {details}"
            )


def discover_files(
    spark: SparkSession, root: str, prefix: str, since: datetime
) -> DataFrame:
    """Recursively list the files under ``prefix`` that were modified at or after ``since``."""
    return list_files(spark, root, prefix).filter(
        F.col("modified_at") >= timestamp_literal(since)
    )


def list_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """List all files in the archive."""
    return list_files(spark, archive_root, paths.ARCHIVE_PREFIX, missing_ok=True)


def archive_new_files(
    warehouse: Warehouse,
    source_root: str,
    prefix: str,
    since: datetime,
    run_time: datetime,
) -> ArchiveRun:
    """Copy the files modified since the cutoff into the run's archive folder, and log each one.

    Target names use only the file stem. On a name collision, the source path that sorts first is
    copied and the others fail. Existing archive files are never overwritten.
    """
    spark = warehouse.spark
    folder = paths.archive_folder(run_time)
    source_files, archived_files = run_concurrently(
        spark,
        lambda: discover_files(spark, source_root, prefix, since),
        lambda: list_files(spark, warehouse.archive_root, folder, missing_ok=True),
    )
    return _archive_by_stem(warehouse, source_files, archived_files, run_time)


def archive_with_folders(
    warehouse: Warehouse, feed_files: DataFrame, prefix: str, run_time: datetime
) -> ArchiveRun:
    """Archive feed files with no successful file log entry, preserving their folder structure.

    Identical names in different folders therefore do not collide. A file redelivered to the same
    path has a new modification time or size, and is archived again.
    """
    archived = warehouse.file_log.read().filter(F.col("status") == "success")
    same_delivery = [
        F.col("path") == F.col("source_filename"),
        F.col("modified_at") == F.col("source_modified_at"),
        F.col("size") == F.col("file_size_bytes"),
    ]
    relative_path = paths.strip_prefix_dirs("path", prefix)
    target_name = F.left(
        relative_path, F.length(relative_path) - len(paths.FEED_SUFFIX)
    )
    pending = feed_files.join(archived, same_delivery, "left_anti")
    copy_plan = checkpoint(
        pending.withColumn("target", paths.archive_path(target_name, run_time))
    )
    return _log_archive_results(
        warehouse, _copy_to_archive(warehouse, copy_plan), run_time
    )


def resume_archiving(
    warehouse: Warehouse, source_root: str, prefix: str, run_time: datetime
) -> tuple[DataFrame, ArchiveRun]:
    """Archive every source file that has no intact copy yet, regardless of age.

    Compares checksums instead of relying on the log, so it can recover from any interruption.
    Corrupt copies are left in place. Returns each file's ``action`` (skipped, copied or failed)
    and the run, whose log excludes skipped files.
    """
    source_files, archived_files = _checksum_source_and_archive(
        warehouse.spark, source_root, prefix, warehouse.archive_root
    )
    content_key = F.concat("sha256", "stem").alias("content")
    copies = archived_files.groupBy(content_key).agg(F.max("path").alias("intact_copy"))
    files = _join_on_skewed_key(
        source_files.select("*", content_key), copies, "content", "left"
    )
    unarchived = files.filter(F.isnull("intact_copy")).drop("sha256")
    run = _archive_by_stem(warehouse, unarchived, archived_files, run_time)

    new_copies = run.log.select(F.col("source_filename").alias("path"), "bronze_path")
    action = (
        F.when(F.isnotnull("intact_copy"), "skipped")
        .when(F.isnotnull("bronze_path"), "copied")
        .otherwise("failed")
    )
    actions = files.join(new_copies, "path", "left").select(
        F.col("path").alias("source_filename"),
        action.alias("action"),
        F.coalesce("intact_copy", "bronze_path").alias("bronze_path"),
        F.col("sha256").alias("checksum_sha256"),
    )
    return actions, run


def find_unarchived_files(
    spark: SparkSession, source_root: str, prefix: str, archive_root: str
) -> DataFrame:
    """Return source files with no copy of the same stem and checksum, avoiding a pairwise join."""
    source_files, archived_files = _checksum_source_and_archive(
        spark, source_root, prefix, archive_root
    )
    content_key = F.concat("sha256", "stem").alias("content")
    archived_keys = archived_files.select(content_key).distinct()
    unarchived = _join_on_skewed_key(
        source_files.select("*", content_key), archived_keys, "content", "anti"
    )
    return unarchived.select("path", "size", "modified_at", "sha256")


def verify_archive(
    spark: SparkSession,
    source_root: str,
    prefix: str,
    archive_root: str,
    files_per_block: int = FILES_PER_BLOCK,
) -> DataFrame:
    """Compare checksums between each archive copy and the source files with the same stem.

    ``verdict`` is ``match``, ``mismatch``, ``not_archived`` or ``no_source``. Each stem's files are
    hashed into blocks on both sides, and each pair of blocks gets its own join key. This spreads
    the comparisons for a hot stem, such as one used by every feed, across all tasks.
    """
    source_files, archived_files = _checksum_source_and_archive(
        spark, source_root, prefix, archive_root
    )
    sides = {"source": source_files, "bronze": archived_files}
    stems = union_all(
        sides[side].select("stem", F.lit(side).alias("side")) for side in sides
    )
    block_counts = materialize(
        stems.groupBy("stem").agg(
            *(
                F.ceil(F.count_if(F.col("side") == side) / files_per_block).alias(
                    f"{side}_blocks"
                )
                for side in sides
            )
        )
    )

    def assign_blocks(side: str, other: str) -> tuple[DataFrame, DataFrame]:
        """Return one side's files replicated per block of the other, and its unmatched files."""
        files = _join_on_skewed_key(sides[side], block_counts, "stem", "inner")
        file_cols = F.col("path").alias(f"{side}_path"), F.col("sha256").alias(
            f"{side}_sha256"
        )
        block = F.pmod(F.hash("path"), F.col(f"{side}_blocks")).alias(f"{side}_block")
        other_block = F.explode(
            F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)
        ).alias(f"{other}_block")
        has_match = F.col(f"{other}_blocks") > 0
        replicated = files.filter(has_match).select(
            "stem", block, other_block, *file_cols
        )
        return replicated, files.filter(~has_match).select(*file_cols)

    (sources, unarchived), (copies, orphaned) = assign_blocks(
        "source", "bronze"
    ), assign_blocks("bronze", "source")
    unmatched = unarchived.unionByName(orphaned, allowMissingColumns=True)
    pairs = sources.join(copies.hint("merge"), ["stem", "source_block", "bronze_block"])
    verdict = (
        F.when(F.isnull("bronze_path"), "not_archived")
        .when(F.isnull("source_path"), "no_source")
        .when(F.col("source_sha256") == F.col("bronze_sha256"), "match")
        .otherwise("mismatch")
    )
    return pairs.unionByName(unmatched, allowMissingColumns=True).select(
        "source_path",
        "bronze_path",
        "source_sha256",
        "bronze_sha256",
        verdict.alias("verdict"),
    )


def _join_on_skewed_key(
    files: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on a potentially skewed key, such as when every feed sends ``sales.csv``."""
    return join_skewed(files, lookup, key, count_by(files, [key]), files.columns, how)


def _checksum_source_and_archive(
    spark: SparkSession, source_root: str, prefix: str, archive_root: str
) -> list[DataFrame]:
    """Return source and archived files with ``stem`` and ``sha256``, reading each file once."""

    def with_checksum_and_stem(files: DataFrame, stem: Column) -> DataFrame:
        return checkpoint(with_checksums(files).withColumn("stem", stem))

    def list_copies() -> DataFrame:
        return list_archive(spark, archive_root).filter(paths.is_archive_copy("path"))

    return run_concurrently(
        spark,
        lambda: with_checksum_and_stem(
            list_files(spark, source_root, prefix), paths.stem("path")
        ),
        lambda: with_checksum_and_stem(list_copies(), paths.archived_stem("path")),
    )


def _archive_by_stem(
    warehouse: Warehouse,
    files: DataFrame,
    archived_files: DataFrame,
    run_time: datetime,
) -> ArchiveRun:
    files = files.withColumn("target", paths.archive_path(paths.stem("path"), run_time))
    eligible = (
        files.groupBy("target")
        .agg(F.min("path").alias("path"))
        .join(
            archived_files.select(F.col("path").alias("target")), "target", "left_anti"
        )
    )
    eligible = eligible.select("path", F.lit(True).alias("granted"))
    copy_plan = checkpoint(files.join(eligible, "path", "left"))
    copied = _copy_to_archive(warehouse, copy_plan.filter("granted"))
    collisions = copy_plan.filter(F.isnull("granted")).withColumn(
        "error", F.concat("target", F.lit(" is taken by another file"))
    )
    return _log_archive_results(
        warehouse, copied.unionByName(collisions, allowMissingColumns=True), run_time
    )


def _copy_to_archive(warehouse: Warehouse, copy_plan: DataFrame) -> DataFrame:
    return copy_files(
        copy_plan.withColumn("target_root", F.lit(warehouse.archive_root))
    )


def _log_archive_results(
    warehouse: Warehouse, results: DataFrame, run_time: datetime
) -> ArchiveRun:
    is_success = F.isnull("error")
    entries = results.select(
        F.col("path").alias("source_filename"),
        F.when(is_success, F.col("target")).alias("bronze_path"),
        F.col("copied_bytes").alias("file_size_bytes"),
        F.col("sha256").alias("checksum_sha256"),
        F.when(is_success, "success").otherwise("failed").alias("status"),
        F.col("error").alias("error_message"),
        timestamp_literal(run_time).alias("ingested_at"),
        F.col("modified_at").alias("source_modified_at"),
    )
    return ArchiveRun(warehouse.file_log.append(entries))

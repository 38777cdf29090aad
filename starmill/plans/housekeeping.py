"""Warehouse storage maintenance: log retention and compaction of small folders."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from starmill.functions.times import to_utc, timestamp_literal
from starmill.sources.tables import FOLDERS_PER_PARTITION, DATA_DIR, DEFAULT_PARTITION
from starmill.warehouse import Warehouse

RETENTION_DAYS = 90


def purge_run_log(
    warehouse: Warehouse, as_of: datetime, days: int = RETENTION_DAYS
) -> None:
    """Delete run log entries older than the retention period, keeping those with no timestamp.

    Older partitions are dropped without being read. Only the cutoff day's partition is rewritten,
    plus a one-time rewrite of a legacy log that is not yet partitioned by day.
    """
    cutoff = to_utc(as_of) - timedelta(days=days)
    log = warehouse.task_runs.current()
    cutoff_day = cutoff.date().isoformat()
    retained = log.only(
        lambda part: part.partition in (None, DEFAULT_PARTITION)
        or part.partition >= cutoff_day
    )
    to_scan = retained.only(lambda part: part.partition in (None, cutoff_day))
    is_expired = (
        F.coalesce("started_at", "finished_at") < timestamp_literal(cutoff)
    ).eqNullSafe(True)
    if not to_scan.rows.filter(is_expired).isEmpty():
        retained = retained.swap(to_scan, to_scan.rows.filter(~is_expired))
    if retained.parts != log.parts:
        retained.publish()


def compact_logs(
    warehouse: Warehouse, max_folders: int = FOLDERS_PER_PARTITION
) -> None:
    """Compact each log, or daily log partition, with more than ``max_folders`` folders into one."""
    logs = (
        warehouse.file_log,
        warehouse.loaded_files,
        warehouse.load_log,
        warehouse.task_runs,
        warehouse.test_results,
        warehouse.row_counts,
        warehouse.freshness,
        warehouse.alerts,
    )
    for log in (table.current() for table in logs):
        if (draft := log.gathered(max_folders)) is not log:
            draft.publish()


def find_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """Return the data folders that no current table version references.

    No job deletes them, because a reader may still be using them. An operator can safely delete
    them while no job is running.
    """
    unreferenced = []
    for table in warehouse.tables.values():
        referenced = {part.folder for part in table.current().parts}
        for write_dir in (
            f"{DATA_DIR}/{name}" for name in table.folder.names(DATA_DIR)
        ):
            has_referenced_subdir = any(
                folder.startswith(f"{write_dir}/") for folder in referenced
            )
            children = table.folder.names(write_dir) if has_referenced_subdir else []
            folders = [f"{write_dir}/{name}" for name in children if "=" in name] or [
                write_dir
            ]
            unreferenced += [
                table.folder.resolve(name) for name in folders if name not in referenced
            ]
    return unreferenced

"""Rejected-line tables: the current rejection log, strict-rule quarantine and reject history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.ordering import with_row_numbers
from starmill.plans import feed
from starmill.plans.bronze import Bookmark
from starmill.sources.tables import TableVersion
from starmill.warehouse import Warehouse


def rebuild_log(
    warehouse: Warehouse, run_time: datetime, rules: feed.RuleSet = feed.BASIC_RULES
) -> DataFrame:
    """Overwrite the rejection log with all invalid lines in bronze."""
    log = warehouse.rejection_log.current()
    draft = draft_log(log, warehouse.bronze.current(), run_time, rules, rebuild=True)
    draft.publish()
    return draft.rows


def draft_log(
    log: TableVersion,
    bronze: TableVersion,
    run_time: datetime,
    rules: feed.RuleSet,
    rebuild: bool = False,
    held: TableVersion | None = None,
) -> TableVersion:
    """Draft a rejection log version that appends the rejects among unprocessed bronze lines.

    Deferred lines in ``held`` are revalidated, since the rules may have become stricter.
    """
    if rebuild:
        log, lines = log.emptied(), bronze.rows
    else:
        lines = Bookmark.of(log).unread(bronze)
        lines = lines.unionByName(held.rows) if held and held.parts else lines
    draft, _ = log.add(feed.get_rejected_lines(lines, run_time, rules))
    return draft.noting(bronze=Bookmark.at_end(bronze))


def rebuild_quarantine(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Overwrite the quarantine table with the bronze lines that violate a strict rule."""
    rejected = feed.get_rejected_lines(
        warehouse.bronze.read(), run_time, feed.STRICT_RULES
    )
    return warehouse.quarantine.replace(rejected)


def append_history(
    warehouse: Warehouse, lines: DataFrame, run_time: datetime, batch: str | None = None
) -> DataFrame:
    """Append invalid lines to the reject history, with sequential IDs following its current maximum.

    Every call appends unless its ``batch`` is already in the history. Pass a batch ID to make the
    job idempotent.
    """
    history = warehouse.reject_history
    max_id = history.read().agg(F.max("reject_id")).first()[0] or 0
    entries = with_row_numbers(
        feed.get_rejected_lines(lines, run_time), "reject_id", start=max_id + 1
    )
    return history.append(entries, batch)

"""Streaming monitors for raw lines and task attempts.

Neither uses a watermark, because late rows must not be dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.functions.paths import feed_name
from starmill.functions.times import utc_date
from starmill.operators.incremental import upsert
from starmill.operators.key_filters import KeySet
from starmill.operators.keys import count_by
from starmill.plans import feed
from starmill.session import SHUFFLE_PARTITIONS_KEY, checkpoint, run_concurrently
from starmill.sources.tables import current, publish
from starmill.streaming.runner import start_stream
from starmill.warehouse import Warehouse

MAX_RETRIES = 3
TASK_KEY = ["dag_run_id", "task_id"]
ATTEMPT_KEY = [*TASK_KEY, "started_at"]


def start_line_monitor(
    warehouse: Warehouse,
    lines: DataFrame,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain line counts by feed, UTC ingest date and outcome (accepted or rejection reason).

    Spark keeps running totals in its state store and emits the changed ones in each micro-batch.
    Writing totals rather than increments makes batch retries idempotent.

    The number of state stores is fixed by the shuffle partition count at first start, and every
    batch commits each store. ``state_partitions`` overrides that setting while the stream starts.
    """
    outcomes_df = feed.validate_lines(lines).select(
        feed_name("source_file").alias("source_name"),
        utc_date("ingested_at").alias("ingest_day"),
        F.coalesce("rejection_reason", F.lit("accepted")).alias("outcome"),
    )
    counts_df = count_by(outcomes_df, outcomes_df.columns, "line_count")

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert_counts = partial(
            upsert, batch=checkpoint(updates_df), keys=outcomes_df.columns
        )
        warehouse.line_outcomes.draft_update(upsert_counts).publish()

    conf = lines.sparkSession.conf
    original_partitions = conf.get(SHUFFLE_PARTITIONS_KEY)
    conf.set(SHUFFLE_PARTITIONS_KEY, state_partitions or original_partitions)
    try:
        return start_stream(warehouse, "line_monitor", counts_df, write_batch, every)
    finally:
        conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def start_failure_alerts(
    warehouse: Warehouse,
    runs_df: DataFrame,
    max_retries: int = MAX_RETRIES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one alert for each task in a DAG run that failed its first attempt and all retries.

    Attempts are keyed by task and start time, so duplicate log entries and replayed batches count
    once. The only state is a table of distinct failed attempts. Each batch drops duplicates before
    any shuffle, so a heavily duplicated attempt does not cause skew.
    """

    def write_batch(failures_df: DataFrame, batch_id: int) -> None:
        attempts, alerts = current(warehouse.failed_attempts, warehouse.failure_alerts)
        failures_df = checkpoint(failures_df.distinct())
        existing_df = KeySet(failures_df.select(*TASK_KEY).distinct()).matching(
            attempts.rows.select(*ATTEMPT_KEY)
        )
        new_df = failures_df.join(existing_df, ATTEMPT_KEY, "left_anti")
        task_stats = existing_df.union(new_df).groupBy(*TASK_KEY)
        task_stats = task_stats.agg(
            F.count("*").alias("failed_attempts"),
            F.min("started_at").alias("first_attempt_at"),
            F.max("started_at").alias("last_attempt_at"),
        )
        updated_alerts_df = upsert(
            alerts.rows,
            task_stats.filter(F.col("failed_attempts") > max_retries),
            TASK_KEY,
        )
        (attempts, _), alerts = run_concurrently(
            warehouse.spark,
            partial(attempts.add, new_df.withColumn("seen_at", F.current_timestamp())),
            partial(alerts.swap, alerts, updated_alerts_df),
        )
        publish(attempts.gathered(), alerts)

    failed_runs_df = (
        runs_df.filter(F.col("status") == "failed").select(*ATTEMPT_KEY).dropna()
    )
    return start_stream(warehouse, "failure_alerts", failed_runs_df, write_batch, every)

"""Pipeline monitoring: runs, durations, data test trends, row counts and freshness."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions import paths, times
from starmill.operators.fields import union_all
from starmill.operators.joins import as_lookup, look_up
from starmill.operators.ordering import with_exclusive_prefix_sums
from starmill.session import materialize
from starmill.warehouse import Warehouse

HISTORY_DAYS = 30
STALE_AFTER_HOURS = 24
SLOW_FACTOR = 2
DROP_PERCENT = 10


def run_history(
    runs: DataFrame, as_of: datetime, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return the task attempts started in the last ``days`` days, with their durations."""
    return runs.filter(times.within_last_days("started_at", as_of, days)).select(
        "run_id",
        "dag_run_id",
        "source_name",
        "task_id",
        "status",
        "started_at",
        "finished_at",
        times.micros_to_seconds(_duration_micros()).alias("duration_secs"),
        "records_processed",
        "error_message",
    )


def compute_run_outcomes(runs: DataFrame) -> DataFrame:
    """Classify each nightly run as ``failed``, ``success`` or ``incomplete``.

    A task succeeded if any of its attempts did. Entries that differ only in ``run_id`` are the same
    attempt logged twice, so they are deduplicated.
    """
    attempts = runs.dropna(subset=["dag_run_id", "task_id"]).drop("run_id").distinct()
    time_bounds = F.min("started_at").alias("started_at"), F.max("finished_at").alias(
        "finished_at"
    )
    tasks = attempts.groupBy("dag_run_id", "task_id").agg(
        (F.count_if(F.col("status") == "success") > 0).alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        *time_bounds,
    )
    succeeded = F.col("succeeded")
    has_failures = F.col("failures") > 0
    outcome = (
        F.when(F.bool_or(has_failures & ~succeeded), "failed")
        .when(F.bool_and(succeeded), "success")
        .otherwise("incomplete")
    )
    outcomes = tasks.groupBy("dag_run_id").agg(
        outcome.alias("outcome"),
        F.count("*").alias("task_count"),
        F.sum("failures").alias("failed_attempts"),
        F.count_if(has_failures & succeeded).alias("recovered_tasks"),
        *time_bounds,
    )
    return outcomes.withColumn(
        "duration_secs", times.micros_to_seconds(_duration_micros())
    )


def get_timed_runs(runs: DataFrame) -> DataFrame:
    """Return successful attempts with valid timestamps, adding their duration as ``micros``."""
    has_valid_times = F.col("finished_at") >= F.col("started_at")
    is_valid = (F.col("status") == "success") & F.isnotnull("task_id") & has_valid_times
    return runs.filter(is_valid).withColumn("micros", _duration_micros())


def find_slow_tasks(runs: DataFrame, factor: int = SLOW_FACTOR) -> DataFrame:
    """Return timed runs that took over ``factor`` times the mean of their task's earlier runs."""
    timed_runs = get_timed_runs(runs).select(
        "run_id", "task_id", "source_name", "started_at", "micros"
    )
    return _find_duration_outliers(timed_runs, "task_id", factor)


def find_slow_nightly_runs(runs: DataFrame, factor: int = SLOW_FACTOR) -> DataFrame:
    """Return nightly runs that took over ``factor`` times the mean of their feed's earlier runs.

    Duration is measured from the first task start to the last finish, including retries and waits.
    """
    nightly_runs = (
        runs.dropna(subset=["dag_run_id", "source_name"])
        .groupBy("dag_run_id", "source_name")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("finished_at").alias("finished_at"),
        )
        .select(
            "dag_run_id",
            "source_name",
            "started_at",
            _duration_micros().alias("micros"),
        )
    )
    timed_runs = materialize(nightly_runs.filter(F.col("micros") >= 0))
    return _find_duration_outliers(timed_runs, "source_name", factor)


def compute_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Compute each task's approximate p50, p90 and p99 duration, with at most 0.01% rank error."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "micros", [percent / 100 for percent in percents], 10_000
    )
    return (
        get_timed_runs(runs)
        .groupBy("task_id")
        .agg(
            F.count("*").alias("run_count"),
            *(
                (quantiles[index] / times.MICROS_PER_SECOND).alias(f"p{percent}_secs")
                for index, percent in enumerate(percents)
            ),
        )
    )


def fit_duration_model(runs: DataFrame, train_before: datetime) -> DataFrame:
    """Fit a per-task linear regression of duration on record count and score it on later runs."""
    samples = (
        get_timed_runs(runs)
        .filter(F.isnotnull("records_processed"))
        .withColumn("seconds", F.col("micros") / times.MICROS_PER_SECOND)
    )
    is_train = F.col("started_at") < times.timestamp_literal(train_before)
    coefficients = as_lookup(
        samples.filter(is_train)
        .groupBy("task_id")
        .agg(
            F.regr_intercept("seconds", "records_processed").alias("base_secs"),
            F.regr_slope("seconds", "records_processed").alias("secs_per_record"),
            (F.min("records_processed") < F.max("records_processed")).alias("varied"),
        )
        .filter("varied")
    )
    # An inner join with all samples keeps tasks without test runs and still lets the small side be
    # broadcast. A left join from the coefficients would shuffle every sample by task.
    predicted = F.col("base_secs") + F.col("secs_per_record") * F.col(
        "records_processed"
    )
    abs_error = F.when(~is_train, F.abs(F.col("seconds") - predicted))
    return (
        look_up(samples, coefficients, [("task_id", coefficients)], "inner")
        .groupBy("task_id")
        .agg(
            F.count_if(is_train).alias("train_rows"),
            F.count_if(~is_train).alias("test_rows"),
            F.any_value("base_secs").alias("base_secs"),
            F.any_value("secs_per_record").alias("secs_per_record"),
            F.avg(abs_error).alias("test_mae_secs"),
        )
    )


def has_status(status: str) -> Column:
    """Match a test result's status case-insensitively, since older tools logged it in uppercase."""
    return F.col("status").rlike(rf"(?i)\A{status}\z")


def quality_trend(
    results: DataFrame, as_of: datetime, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute each data test's pass and fail rates per UTC day over the last ``days`` days."""
    recent = results.filter(times.within_last_days("snapshot_at", as_of, days))
    by_day = recent.groupBy(
        "test_name", times.utc_date("snapshot_at").alias("check_day")
    )
    run_count = F.count("*")
    pass_count = F.count_if(has_status("pass"))
    fail_count = F.count_if(has_status("fail"))
    return by_day.agg(
        run_count.alias("run_count"),
        pass_count.alias("pass_count"),
        fail_count.alias("fail_count"),
        (pass_count / run_count).alias("pass_rate"),
        (fail_count / run_count).alias("fail_rate"),
        F.coalesce(F.sum("failure_count"), F.lit(0)).alias("failing_rows"),
    )


def record_row_counts(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Count the stored rows of every bronze, silver and gold table, and log the counts."""
    tables = [
        warehouse.bronze,
        warehouse.silver,
        warehouse.rejection_log,
        warehouse.fact,
    ]
    counts = []
    for table in (*tables, *warehouse.dimensions.values()):
        layer, name = table.path.split("/")[-2:]
        counts.append(
            table.read().agg(
                times.timestamp_literal(run_time).alias("snapshot_at"),
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
            )
        )
    return warehouse.row_counts.append(union_all(counts).hint("rebalance"))


def compute_row_count_trend(
    snapshots: DataFrame, drop_percent: int = DROP_PERCENT
) -> DataFrame:
    """Return each table's last row count per UTC day, its daily change and a sudden-drop flag.

    All columns except ``snapshot_at`` and ``row_count`` identify the table. Snapshots with a null
    timestamp or a null or negative count are ignored. The rest are aggregated by day first, so each
    window partition holds one row per day.
    """
    key_cols = snapshots.drop("snapshot_at", "row_count").columns
    valid_snapshots = snapshots.filter(
        F.isnotnull("snapshot_at") & (F.col("row_count") >= 0)
    )
    last_count = F.max(F.struct("snapshot_at", "row_count"))["row_count"].alias(
        "row_count"
    )
    by_day = valid_snapshots.groupBy(
        *key_cols, times.utc_date("snapshot_at").alias("snapshot_day")
    )
    window = Window.partitionBy(*key_cols).orderBy("snapshot_day")
    previous_count = F.lag("row_count").over(window)
    change = F.col("row_count") - previous_count
    is_drop = (
        change.cast("decimal(20,0)") * -100
        > previous_count.cast("decimal(20,0)") * drop_percent
    )
    return by_day.agg(last_count).select(
        "*",
        F.lag("snapshot_day").over(window).alias("previous_day"),
        previous_count.alias("previous_count"),
        change.alias("row_change"),
        F.try_divide(change, previous_count).alias("change_rate"),
        is_drop.eqNullSafe(True).alias("is_drop"),
    )


def get_latest_deliveries(files: DataFrame, prefix: str, as_of: datetime) -> DataFrame:
    """Return the latest file delivery time for each feed (a folder directly under the prefix)."""
    relative_path = paths.strip_prefix_dirs("path", prefix)
    in_feed_folder = F.col("path").startswith(prefix) & (
        F.instr(relative_path, "/") > 1
    )
    return (
        files.filter(
            in_feed_folder & (F.col("modified_at") <= times.timestamp_literal(as_of))
        )
        .groupBy(paths.feed_name(relative_path).alias("source_name"))
        .agg(F.max("modified_at").alias("delivered_at"))
    )


def get_latest_gold_updates(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return the time of each feed's latest successful gold build, according to the run log."""
    is_gold_success = (F.col("task_id") == "run_gold") & (F.col("status") == "success")
    return (
        runs.filter(
            is_gold_success & (F.col("finished_at") <= times.timestamp_literal(as_of))
        )
        .groupBy("source_name")
        .agg(F.max("finished_at").alias("updated_at"))
    )


def freshness(
    deliveries: DataFrame,
    updates: DataFrame,
    as_of: datetime,
    stale_after_hours: float = STALE_AFTER_HOURS,
) -> DataFrame:
    """Compute each feed's lag from its latest delivery to gold, or to ``as_of`` if still pending."""
    is_loaded = F.col("updated_at") >= F.col("delivered_at")
    lag_end = F.when(is_loaded, F.col("updated_at")).otherwise(
        times.timestamp_literal(as_of)
    )
    lag_hours = times.micros_between("delivered_at", lag_end) / times.MICROS_PER_HOUR
    return deliveries.join(updates, "source_name", "left").select(
        times.timestamp_literal(as_of).alias("measured_at"),
        "source_name",
        F.col("delivered_at").alias("last_source_file_ts"),
        F.col("updated_at").alias("gold_layer_updated_at"),
        lag_hours.alias("freshness_lag_hours"),
        (lag_hours > stale_after_hours).alias("is_stale"),
    )


def _find_duration_outliers(timed_runs: DataFrame, key: str, factor: int) -> DataFrame:
    """Return runs that took over ``factor`` times the mean of the key's strictly earlier runs.

    The comparison uses exact integer arithmetic.
    """

    def exceeds_threshold(duration_col: str) -> Column:
        duration = F.col(duration_col).cast("decimal(19,0)")
        return duration * F.col("runs_before") > F.col("total_before") * factor

    group_keys = [key, "started_at"]
    stats_by_start = timed_runs.groupBy(*group_keys).agg(
        F.count("*").alias("runs"),
        F.sum(F.col("micros").cast("decimal(18,0)")).alias("total"),
        F.max("micros").alias("longest"),
    )
    history = with_exclusive_prefix_sums(
        stats_by_start, *group_keys, ["runs", "total"]
    ).filter(exceeds_threshold("longest"))
    mean_micros = F.col("total_before").cast("double") / F.col("runs_before")
    return (
        timed_runs.join(history, group_keys)
        .filter(exceeds_threshold("micros"))
        .select(
            *timed_runs.drop("micros").columns,
            times.micros_to_seconds(F.col("micros")).alias("duration_secs"),
            F.col("runs_before").alias("history_runs"),
            (mean_micros / times.MICROS_PER_SECOND).alias("history_avg_secs"),
        )
    )


def _duration_micros() -> Column:
    return times.micros_between("started_at", "finished_at")

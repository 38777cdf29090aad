"""DuckDB reference SQL defining the expected results of the operations dashboard queries."""

from starmill.queries.common_sql import LISTS, MEMBERS_CTE, RUN_TIME, LATEST_ORDERS_CTES

_MONTH_AGO = "TIMESTAMPTZ '2025-06-01 02:00:00+00'"
_WEEK_AGO = "TIMESTAMPTZ '2025-06-24 02:00:00+00'"
_MICROS = "(epoch_us(finished_at) - epoch_us(started_at))"
_SECONDS = f"({_MICROS} * 0.000001)::DECIMAL(18, 6)"

_TIMED_RUNS_CTE = f"""
    timed AS (
        SELECT *, {_MICROS} AS micros FROM task_runs
        WHERE status = 'success' AND task_id IS NOT NULL AND finished_at >= started_at)"""

RUN_HISTORY = f"""
    SELECT run_id, dag_run_id, source_name, task_id, status, started_at, finished_at,
        {_SECONDS} AS duration_secs, records_processed, error_message
    FROM task_runs WHERE started_at BETWEEN {_MONTH_AGO} AND {RUN_TIME}"""

DAILY_RUN_OUTCOMES = f"""
    WITH attempts AS (
        SELECT *, count(*) FILTER (status = 'success') OVER (PARTITION BY dag_run_id, task_id) > 0
            AS done
        FROM (SELECT DISTINCT * EXCLUDE (run_id) FROM task_runs
              WHERE dag_run_id IS NOT NULL AND task_id IS NOT NULL))
    SELECT *, {_SECONDS} AS duration_secs
    FROM (SELECT dag_run_id,
              CASE WHEN bool_or(status = 'failed' AND NOT done) THEN 'failed'
                  WHEN bool_and(done) THEN 'success' ELSE 'incomplete' END AS outcome,
              count(DISTINCT task_id) AS task_count,
              count(*) FILTER (status = 'failed') AS failed_attempts,
              count(DISTINCT task_id) FILTER (status = 'failed' AND done) AS recovered_tasks,
              min(started_at) AS started_at, max(finished_at) AS finished_at
          FROM attempts GROUP BY dag_run_id)"""

SLOW_TASK_RUNS = f"""
    WITH {_TIMED_RUNS_CTE}
    SELECT run_id, task_id, source_name, started_at, {_SECONDS} AS duration_secs,
        count(*) OVER history AS history_runs, avg(micros) OVER history / 1e6 AS history_avg_secs
    FROM timed
    WINDOW history AS (PARTITION BY task_id ORDER BY epoch_us(started_at)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY micros::HUGEINT * history_runs > 2 * sum(micros) OVER history"""

SLOW_NIGHTLY_RUNS = f"""
    WITH nights AS (
        SELECT dag_run_id, source_name, min(started_at) AS started_at,
            max(finished_at) AS finished_at
        FROM task_runs WHERE dag_run_id IS NOT NULL AND source_name IS NOT NULL GROUP BY 1, 2)
    SELECT dag_run_id, source_name, started_at, {_SECONDS} AS duration_secs,
        count(*) OVER history AS history_runs,
        avg({_MICROS}) OVER history / 1e6 AS history_avg_secs
    FROM nights WHERE finished_at >= started_at
    WINDOW history AS (PARTITION BY source_name ORDER BY epoch_us(started_at)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY {_MICROS}::HUGEINT * history_runs > 2 * sum({_MICROS}) OVER history"""

SORTED_DURATIONS = f"""
    WITH {_TIMED_RUNS_CTE}
    SELECT task_id, list(micros / 1e6 ORDER BY micros) AS durations FROM timed GROUP BY task_id"""

TASK_DURATION_MODEL = f"""
    WITH {_TIMED_RUNS_CTE},
    samples AS (
        SELECT task_id, records_processed AS x, micros / 1e6 AS y,
            started_at < {_MONTH_AGO} AS trains
        FROM timed WHERE records_processed IS NOT NULL),
    fitted AS (
        SELECT task_id, count(*) AS train_rows, regr_intercept(y, x) AS base_secs,
            regr_slope(y, x) AS secs_per_record
        FROM samples WHERE trains GROUP BY task_id HAVING count(DISTINCT x) > 1)
    SELECT task_id, train_rows, count(y) AS test_rows, base_secs, secs_per_record,
        avg(abs(y - base_secs - secs_per_record * x)) AS test_mae_secs
    FROM fitted LEFT JOIN (FROM samples WHERE NOT trains) USING (task_id) GROUP BY ALL"""

QUALITY_TREND = f"""
    SELECT test_name, (snapshot_at AT TIME ZONE 'UTC')::DATE AS check_day, count(*) AS run_count,
        count(*) FILTER (lower(status) = 'pass') AS pass_count,
        count(*) FILTER (lower(status) = 'fail') AS fail_count,
        pass_count / run_count AS pass_rate, fail_count / run_count AS fail_rate,
        sum(coalesce(failure_count, 0))::BIGINT AS failing_rows
    FROM check_results WHERE snapshot_at BETWEEN {_MONTH_AGO} AND {RUN_TIME} GROUP BY 1, 2"""

RUN_LOG_RETENTION = """
    SELECT * FROM task_runs
    WHERE coalesce(started_at, finished_at, 'infinity') >= TIMESTAMPTZ '2025-04-02 02:00:00+00'"""

SOURCE_FRESHNESS = f"""
    WITH feeds AS (
        SELECT split_part(object_path, '/', 2) AS feed, max(last_modified) AS delivered
        FROM bucket_objects
        WHERE regexp_matches(object_path, '^source/[^/]+/') AND last_modified <= {RUN_TIME}
        GROUP BY 1),
    both_times AS (
        SELECT *, (SELECT max(finished_at) FROM task_runs WHERE source_name = feed
            AND task_id = 'run_gold' AND status = 'success' AND finished_at <= {RUN_TIME}) AS built
        FROM feeds)
    SELECT {RUN_TIME} AS measured_at, feed AS source_name, delivered AS last_source_file_ts,
        built AS gold_layer_updated_at,
        (epoch_us(CASE WHEN built >= delivered THEN built ELSE {RUN_TIME} END)
            - epoch_us(delivered)) / 3.6e9 AS freshness_lag_hours,
        freshness_lag_hours > 24 AS is_stale
    FROM both_times"""

OPERATIONAL_ALERTS = f"""
    WITH alerts (kind, subject, raised_at, size) AS (
        SELECT 'run_failed', dag_run_id, coalesce(finished_at, started_at), failed_attempts::DOUBLE
            FROM ({DAILY_RUN_OUTCOMES}) WHERE outcome = 'failed'
        UNION ALL SELECT 'run_slow', dag_run_id, started_at, duration_secs::DOUBLE
            FROM ({SLOW_NIGHTLY_RUNS})
        UNION ALL SELECT 'test_failed', test_name, max(snapshot_at), sum(failure_count)::DOUBLE
            FROM check_results
            WHERE lower(status) IN ('fail', 'error')
                AND snapshot_at BETWEEN {_WEEK_AGO} AND {RUN_TIME}
            GROUP BY test_name
        UNION ALL SELECT 'feed_stale', source_name, measured_at, freshness_lag_hours
            FROM ({SOURCE_FRESHNESS}) WHERE is_stale)
    SELECT * FROM alerts WHERE raised_at BETWEEN {_WEEK_AGO} AND {RUN_TIME}"""

LAYER_ROW_COUNTS = f"""
    WITH {LATEST_ORDERS_CTES}, {MEMBERS_CTE},
    counts (layer, table_name, row_count) AS (
        SELECT 'bronze', 'raw_sales_records', count(*) FROM bronze_lines
        UNION ALL SELECT 'silver', 'sales_records', count(*) FROM winners
        UNION ALL SELECT 'silver', 'rejection_log', count(reason) FROM judged
        UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM winners
        UNION ALL SELECT 'gold', 'dim_' || list_name, count(member_code) + 1
            FROM (SELECT unnest(list_value{LISTS}) AS list_name)
            LEFT JOIN members USING (list_name) GROUP BY list_name)
    SELECT {RUN_TIME} AS snapshot_at, * FROM counts"""

ROW_COUNT_TREND = """
    WITH days AS (
        SELECT source_name, layer, table_name,
            (snapshot_at AT TIME ZONE 'UTC')::DATE AS snapshot_day, row_count
        FROM row_count_snapshots WHERE snapshot_at IS NOT NULL AND row_count >= 0
        QUALIFY row_number() OVER (PARTITION BY source_name, layer, table_name, snapshot_day
                                   ORDER BY snapshot_at DESC, row_count DESC) = 1)
    SELECT *, row_count - previous_count AS row_change,
        row_change / nullif(previous_count, 0) AS change_rate,
        coalesce(-row_change::HUGEINT * 10 > previous_count, false) AS is_drop
    FROM (SELECT *, lag(snapshot_day) OVER series AS previous_day,
              lag(row_count) OVER series AS previous_count
          FROM days
          WINDOW series AS (PARTITION BY source_name, layer, table_name ORDER BY snapshot_day))"""

"""Reference DuckDB SQL defining the expected results of the loading queries."""

from starmill.queries.common_sql import (
    LATEST_FIRST,
    WATERMARK,
    ORDER_COLUMNS,
    RUN_TIME,
    LATEST_ORDERS_CTES,
    validation_ctes,
)

STAGE_BRONZE_FIELDS = """
    SELECT * EXCLUDE (f), f[1] AS region_raw, f[2] AS country_raw, f[3] AS item_type_raw,
        f[4] AS sales_channel_raw, f[5] AS order_date_raw, f[6] AS order_id_raw,
        f[7] AS ship_date_raw, f[8] AS units_sold_raw, f[9] AS unit_price_raw,
        f[10] AS unit_cost_raw, f[11] AS branch_raw, f[12] AS category_raw
    FROM (SELECT *, string_split(raw_line || ',,,,,,,,,,,', ',') AS f FROM bronze_lines)"""

SILVER_FULL_REFRESH = f"WITH {LATEST_ORDERS_CTES} SELECT {ORDER_COLUMNS}, source_file, loaded_at FROM winners"

SILVER_INCREMENTAL_LOAD = f"""
    WITH {LATEST_ORDERS_CTES},
    batch AS (
        SELECT {ORDER_COLUMNS}, source_file, loaded_at FROM winners WHERE order_date > {WATERMARK})
    SELECT * FROM batch
    UNION ALL SELECT * FROM silver_orders ANTI JOIN batch USING (order_id)"""

REWIND_WATERMARK_RELOAD = f"""
    WITH {LATEST_ORDERS_CTES},
    batch AS (
        SELECT *, (SELECT count(*) FROM silver_orders s WHERE s.order_id = w.order_id) AS stored
        FROM winners w WHERE order_date > DATE '2025-02-28')
    SELECT order_id, order_date, units_sold,
        CASE WHEN stored > 0 THEN 'updated' ELSE 'inserted' END AS action,
        stored AS replaced_rows, order_date <= {WATERMARK} AS recovered,
        max(order_date) OVER () AS new_mark
    FROM batch"""

REPLAY_DAILY_LOADS = f"""
    WITH {validation_ctes()},
    dated AS (
        SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS load_day
        FROM judged WHERE ingested_at IS NOT NULL),
    candidates AS (
        SELECT load_day, order_id, order_date FROM dated WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY load_day, order_id ORDER BY {LATEST_FIRST}) = 1),
    days AS (
        SELECT load_day,
            greatest({WATERMARK}, (SELECT max(order_date) FROM candidates c
                              WHERE c.load_day < d.load_day)) AS mark_before,
            greatest({WATERMARK}, (SELECT max(order_date) FROM candidates c
                              WHERE c.load_day <= d.load_day)) AS mark_after,
            rejected
        FROM (SELECT load_day, count(reason) AS rejected FROM dated GROUP BY 1) d),
    marked AS (
        SELECT *, order_date > mark_before AS loads FROM candidates JOIN days USING (load_day)),
    fates AS (
        SELECT load_day, CASE WHEN NOT loads THEN 'late'
            WHEN EXISTS (FROM silver_orders s WHERE s.order_id = m.order_id) THEN 'updated'
            WHEN EXISTS (FROM marked e WHERE e.order_id = m.order_id AND e.loads
                         AND e.load_day < m.load_day) THEN 'updated'
            ELSE 'inserted' END AS fate
        FROM marked m)
    SELECT load_day, mark_before, mark_after, rejected, count(*) FILTER (fate = 'late') AS late,
        count(*) FILTER (fate = 'inserted') AS inserted,
        count(*) FILTER (fate = 'updated') AS updated
    FROM days LEFT JOIN fates USING (load_day) GROUP BY ALL"""

SOURCE_WATERMARKS = f"""
    WITH {LATEST_ORDERS_CTES},
    marks AS (
        SELECT split_part(source_file, '/', 1) AS source_name,
            coalesce(max(order_date), DATE '1970-01-01') AS old_mark
        FROM (SELECT source_file, order_date FROM silver_orders
              UNION ALL SELECT source_file, NULL FROM bronze_lines)
        WHERE source_file IS NOT NULL GROUP BY 1)
    SELECT source_name, old_mark, greatest(old_mark, max(order_date)) AS new_mark,
        count(*) FILTER (order_date > old_mark) AS new_records,
        count(*) FILTER (order_date <= old_mark) AS late_records,
        new_mark <= DATE '1970-01-01' AS still_at_epoch
    FROM marks LEFT JOIN (FROM winners WHERE source_file IS NOT NULL)
        ON split_part(source_file, '/', 1) = source_name
    GROUP BY source_name, old_mark"""

SILVER_REJECTION_LOG = f"""
    WITH {validation_ctes()}
    SELECT source_file, line_number, raw_line AS raw_data, reason AS rejection_reason,
        {RUN_TIME} AS rejected_at
    FROM judged WHERE reason IS NOT NULL"""

SILVER_STRICT_REJECTS = f"""
    WITH {validation_ctes()}
    SELECT source_file, line_number, raw_line AS raw_data, strict_reason AS rejection_reason
    FROM judged WHERE strict_reason IS NOT NULL"""

REJECT_LOG_WITHOUT_IDS = f"""
    WITH {validation_ctes()}
    SELECT source_file, line_number, raw_line AS raw_data, reason AS rejection_reason,
        CASE WHEN ingested_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'
            THEN TIMESTAMPTZ '2025-05-01 02:00:00+00' ELSE {RUN_TIME} END AS rejected_at
    FROM judged WHERE reason IS NOT NULL"""

LATE_ORDERS = f"""
    WITH {LATEST_ORDERS_CTES}
    SELECT order_id, order_date, units_sold, source_file, line_number, ingested_at,
        ({WATERMARK} - order_date)::INTEGER AS days_late,
        EXISTS (FROM silver_orders s WHERE s.order_id = w.order_id) AS is_correction
    FROM winners w WHERE order_date <= {WATERMARK}"""

SUPERSEDED_ORDER_LINES = f"""
    WITH {LATEST_ORDERS_CTES}
    SELECT order_id, r.source_file, r.line_number, r.ingested_at, w.source_file AS winner_file,
        w.line_number AS winner_line, w.ingested_at AS winner_ingested_at,
        r.raw_line = w.raw_line AS same_text
    FROM ranked r JOIN winners w USING (order_id) WHERE r.place > 1"""

BRONZE_RECONCILIATION = f"""
    WITH {LATEST_ORDERS_CTES},
    fates AS (
        SELECT source_file, 'rejected' AS fate FROM judged WHERE reason IS NOT NULL
        UNION ALL
        SELECT source_file, CASE WHEN place > 1 THEN 'superseded'
            WHEN order_date > {WATERMARK} THEN 'loaded' ELSE 'late' END FROM ranked)
    SELECT source_file, count(*) AS line_count, count(*) FILTER (fate = 'rejected') AS rejected,
        count(*) FILTER (fate = 'superseded') AS superseded,
        count(*) FILTER (fate = 'late') AS late, count(*) FILTER (fate = 'loaded') AS loaded
    FROM fates GROUP BY 1"""

CAST_FAILURE_COUNTS = f"""
    WITH {validation_ctes()},
    fields AS (
        SELECT source_file, 'order_date' AS field_name, f[5] AS text, order_date IS NULL AS bad
        FROM typed
        UNION ALL SELECT source_file, 'ship_date', f[7], ship_date IS NULL FROM typed
        UNION ALL SELECT source_file, 'units_sold', f[8], units_sold IS NULL FROM typed
        UNION ALL SELECT source_file, 'unit_price', f[9], unit_price IS NULL FROM typed
        UNION ALL SELECT source_file, 'unit_cost', f[10], unit_cost IS NULL FROM typed)
    SELECT string_split(source_file, '/')[1] AS source_name, field_name,
        count(*) FILTER (NOT bad) AS parsed_count, count(*) FILTER (text = '') AS empty_count,
        count(*) FILTER (bad AND text <> '') AS failed_count
    FROM fields GROUP BY ALL"""

"""DuckDB reference SQL defining the expected results of the data quality checks."""

from starmill.queries.common_sql import (
    LISTS,
    MEMBERS_CTE,
    RUN_TIME,
    fact,
    validation_ctes,
    multiply,
)

_STATUS = "CASE WHEN failure_count = 0 THEN 'pass' ELSE 'fail' END AS status"

_LOOKUP_CTES = f"""{MEMBERS_CTE},
    looked_up AS (
        SELECT dimension, value, NOT EXISTS (
            FROM members WHERE list_name = dimension AND member_name = value) AS missed
        FROM (SELECT country_raw AS country, region_raw AS region, branch_raw AS branch,
                  item_type_raw AS product, category_raw AS category, sales_channel AS channel
              FROM silver_orders)
        UNPIVOT INCLUDE NULLS (
            value FOR dimension IN (country, region, branch, product, category, channel)))"""

SILVER_TESTS_WITHOUT_DETAILS = f"""
    WITH counts AS (
        SELECT count(*) - count(order_id) AS not_null_order_id,
            count(*) - count(order_date) AS not_null_order_date,
            count(*) - count(units_sold) AS not_null_units_sold,
            count(*) - count(unit_price) AS not_null_unit_price,
            count(*) - count(unit_cost) AS not_null_unit_cost,
            (SELECT count(*) FROM (SELECT 1 FROM silver_orders GROUP BY order_id
                                   HAVING count(order_id) > 1)) AS unique_order_id,
            count(*) FILTER (units_sold < 1 OR units_sold > 10000) AS units_sold_range,
            count(*) FILTER (units_sold <= 0) AS units_sold_positive,
            count(*) FILTER (unit_price < 0) AS unit_price_non_negative,
            count(*) FILTER (unit_cost < 0) AS unit_cost_non_negative,
            count(*) FILTER (ship_date < order_date) AS order_date_lte_ship_date
        FROM silver_orders)
    SELECT test_name, {_STATUS}, failure_count, {RUN_TIME} AS snapshot_at
    FROM counts UNPIVOT (failure_count FOR test_name IN (COLUMNS(*)))"""

GOLD_TEST_SUITE = f"""
    WITH {fact()},
    keys AS (
        SELECT list_name, md5(member_code::VARCHAR) AS key FROM members
        UNION ALL SELECT unnest(list_value{LISTS}), '-1'),
    known AS (SELECT list(list_name || key) AS known FROM keys),
    counts AS (
        SELECT count(*) FILTER (order_id IS NULL OR order_date IS NULL OR units_sold IS NULL
                OR unit_price IS NULL OR unit_cost IS NULL) AS fact_required,
            (SELECT count(*) FROM members WHERE member_name IS NULL
                AND list_name NOT IN ('region', 'branch')) AS dimension_required,
            (SELECT count(*) FROM (SELECT 1 FROM keys GROUP BY list_name, key
                                   HAVING count(*) > 1)) AS dimension_unique,
            count(*) FILTER ('country' || country_key NOT IN known) AS references_country,
            count(*) FILTER ('region' || region_key NOT IN known) AS references_region,
            count(*) FILTER ('branch' || branch_key NOT IN known) AS references_branch,
            count(*) FILTER ('product' || product_key NOT IN known) AS references_product,
            count(*) FILTER ('category' || category_key NOT IN known) AS references_category,
            count(*) FILTER ('channel' || channel_key NOT IN known) AS references_channel,
            count(*) FILTER ({multiply("units_sold", "unit_price")} IS DISTINCT FROM total_revenue)
                AS revenue_matches,
            count(*) FILTER ({multiply("units_sold", "unit_cost")} IS DISTINCT FROM total_cost)
                AS cost_matches,
            count(*) FILTER (units_sold <= 0) AS units_positive,
            count(*) FILTER (unit_price < 0) AS price_non_negative,
            count(*) FILTER (ship_date < order_date) AS order_date_lte_ship_date,
            abs(count(*) - (SELECT count(*) FROM silver_orders)) AS row_count_matches
        FROM (SELECT *, (FROM known) AS known FROM fact))
    SELECT test_name, {_STATUS}, failure_count
    FROM counts UNPIVOT (failure_count FOR test_name IN (COLUMNS(*)))"""

SILVER_QUALITY_REPORT = f"""
    WITH {validation_ctes()},
    counts AS (
        SELECT count(*) AS "silver_sales_records has records",
            count(*) - count(order_id) AS "all order_ids are NOT NULL",
            count(*) - count(order_date) AS "all order_dates are NOT NULL",
            count(*) FILTER (units_sold <= 0) AS "all units_sold are > 0",
            count(*) FILTER (country_raw LIKE ' %' OR country_raw LIKE '% ')
                AS "no leading/trailing whitespace in country_raw",
            count(*) FILTER (NOT regexp_full_match(units_sold::VARCHAR, '[0-9]+'))
                AS "units_sold is of INTEGER type",
            (SELECT count(reason) FROM judged) AS "rejection_log contains rejected records"
        FROM silver_orders)
    SELECT 'Test: ' || name AS test_name,
        CASE WHEN (record_count > 0) = (name LIKE '% records')
            THEN 'PASS' ELSE 'FAIL' END AS result,
        record_count
    FROM counts UNPIVOT (record_count FOR name IN (COLUMNS(*)))"""

CHECK_MODEL_CONTRACT = """
    WITH declared (column_name, declared_type, needed) AS (VALUES
        ('order_id', 'string', true), ('order_date', 'date', true), ('units_sold', 'int', true),
        ('unit_price', 'decimal(10,2)', true), ('unit_cost', 'decimal(10,2)', true),
        ('ship_date', 'date', false), ('country_raw', 'string', false),
        ('region_raw', 'string', false), ('item_type_raw', 'string', false),
        ('sales_channel', 'string', false), ('source_file', 'string', false),
        ('loaded_at', 'timestamp', false)),
    counted AS (
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM silver_orders)
        UNPIVOT (null_count FOR column_name IN (COLUMNS(*))))
    SELECT column_name, declared_type, coalesce(needed, false) AS required, null_count,
        CASE WHEN null_count IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'undeclared'
            WHEN needed AND null_count > 0 THEN 'has_nulls' ELSE 'ok' END AS verdict
    FROM declared FULL JOIN counted USING (column_name)"""

CHECK_SILVER_ROWS = """
    SELECT order_id, order_date, ship_date, units_sold, unit_price, unit_cost, source_file,
        list_filter([
            CASE WHEN order_id IS NULL THEN 'order_id_null' END,
            CASE WHEN order_date IS NULL THEN 'order_date_null' END,
            CASE WHEN units_sold IS NULL THEN 'units_sold_null' END,
            CASE WHEN unit_price IS NULL THEN 'unit_price_null' END,
            CASE WHEN unit_cost IS NULL THEN 'unit_cost_null' END,
            CASE WHEN units_sold < 1 OR units_sold > 10000 THEN 'units_out_of_range' END,
            CASE WHEN unit_price < 0 THEN 'price_negative' END,
            CASE WHEN unit_cost < 0 THEN 'cost_negative' END,
            CASE WHEN ship_date < order_date THEN 'ships_before_order' END
        ], lambda name: name IS NOT NULL) AS failed_rules
    FROM silver_orders WHERE len(failed_rules) > 0"""

CHECK_UNIQUE_KEYS = """
    SELECT 'silver_orders' AS table_name, order_id AS key_text, NULL::BIGINT AS key_number,
        count(*) AS row_count, count(DISTINCT s) AS distinct_rows
    FROM silver_orders s WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
    UNION ALL
    SELECT 'bronze_lines', source_file, line_number, count(*), count(DISTINCT b)
    FROM bronze_lines b WHERE source_file IS NOT NULL AND line_number IS NOT NULL
    GROUP BY source_file, line_number HAVING count(*) > 1"""

CHECK_MASTER_LISTS = f"""
    WITH listed AS (
        SELECT *, count(member_code) OVER (PARTITION BY list_name, member_code) AS uses,
            count(DISTINCT member_code) OVER (PARTITION BY list_name, trim(member_name, ' '))
                AS codes
        FROM master_members)
    SELECT list_name, count(uses) AS row_count,
        count(uses) FILTER (member_name IS DISTINCT FROM 'Unknown') AS member_count,
        count(*) FILTER (member_code = -1 OR member_name = 'Unknown') > 0 AS has_unknown,
        count(uses) - count(member_code) AS null_codes,
        count(DISTINCT member_code) FILTER (uses > 1) AS repeated_codes,
        count(DISTINCT trim(member_name, ' ')) FILTER (codes > 1) AS repeated_names,
        has_unknown AND null_codes = 0 AND repeated_codes = 0 AS passed
    FROM (SELECT unnest(list_value{LISTS}) AS list_name) LEFT JOIN listed USING (list_name)
    GROUP BY list_name"""

DIMENSION_MISSES = f"""
    WITH {_LOOKUP_CTES}
    SELECT dimension, count(missed) AS fact_rows, count(*) FILTER (missed) AS missed_rows,
        count(DISTINCT value) FILTER (missed) AS missed_values
    FROM (SELECT unnest(list_value{LISTS}) AS dimension) LEFT JOIN looked_up USING (dimension)
    GROUP BY dimension"""

UNMATCHED_DIMENSION_VALUES = f"""
    WITH {_LOOKUP_CTES}
    SELECT dimension, value, count(*) AS row_count FROM looked_up WHERE missed GROUP BY ALL"""

"""DuckDB reference SQL defining the expected results of the star schema and dashboard queries."""

from starmill.queries.common_sql import (
    COST,
    LISTS,
    MEMBERS_CTE,
    REVENUE,
    LATEST_ORDERS_CTES,
    fact,
    member_name,
    multiply,
)

_ENRICHED_ORDERS_CTES = f"""{MEMBERS_CTE},
    named AS (
        SELECT *, {member_name("country", "country_raw")} AS country,
            {member_name("product", "item_type_raw")} AS product,
            {member_name("channel", "sales_channel")} AS channel
        FROM silver_orders)"""

MARGIN_FROM_RAW_LINES = f"""
    WITH {LATEST_ORDERS_CTES}, {MEMBERS_CTE}
    SELECT *, (revenue - cost)::DOUBLE / nullif(revenue, 0)::DOUBLE * 100 AS margin_pct
    FROM (SELECT year(order_date)::INTEGER AS order_year,
              {member_name("region", "region_raw")} AS region, count(*) AS order_count,
              {REVENUE} AS revenue, {COST} AS cost
          FROM winners GROUP BY 1, 2)"""

BUILD_GOLD_DIMENSIONS = f"""
    WITH {MEMBERS_CTE}
    SELECT list_name AS dimension, md5(member_code::VARCHAR) AS member_key, member_code, member_name
    FROM members
    UNION ALL SELECT unnest(list_value{LISTS}), '-1', -1, 'Unknown'"""

BUILD_GOLD_FACT = f"WITH {fact()} SELECT * EXCLUDE (source_file) FROM fact"

CLUSTERED_FACT_READ = f"""
    WITH {fact()}
    SELECT * EXCLUDE (loaded_at, source_file) FROM fact
    WHERE order_date BETWEEN DATE '2024-10-15' AND DATE '2025-01-15'
        AND country_key IN (md5('1'), md5('4'))"""

PUBLISH_GOLD_IF_VALID = f"""
    WITH {fact()},
    tested AS (
        SELECT *, order_id IS NULL OR order_date IS NULL OR units_sold IS NULL
            OR unit_price IS NULL OR unit_cost IS NULL OR units_sold NOT BETWEEN 1 AND 10000
            OR unit_price < 0 OR unit_cost < 0 OR ship_date < order_date
            OR count(*) OVER (PARTITION BY order_id) > 1 AS fails
        FROM fact)
    SELECT source_file, count(*) AS row_count, count(*) FILTER (fails) AS failing_rows,
        failing_rows = 0 AS published, CASE WHEN published THEN row_count ELSE 0 END AS gold_rows,
        CASE WHEN published THEN sum(total_revenue) ELSE 0 END AS gold_revenue
    FROM tested GROUP BY source_file"""

COMPOSITE_SURROGATE_KEYS = """
    SELECT order_id, coalesce(md5(nullif(order_id, 'Unknown')), '-1') AS order_key,
        coalesce(md5(nullif(country_raw, 'Unknown')), '-1') AS country_key,
        md5(coalesce(order_date::VARCHAR, 'Unknown') || '-' || coalesce(branch_raw, 'Unknown')
            || '-' || coalesce(item_type_raw, 'Unknown')) AS sale_key
    FROM silver_orders"""

ASSIGN_FACT_KEYS = """
    SELECT row_number() OVER (
            ORDER BY loaded_at NULLS FIRST, order_id NULLS FIRST, order_date NULLS FIRST,
                units_sold NULLS FIRST, unit_price NULLS FIRST, unit_cost NULLS FIRST) AS fact_key,
        loaded_at, order_id, order_date, units_sold, unit_price, unit_cost
    FROM silver_orders"""

REVENUE_BY_DIMENSION = f"""
    WITH {_ENRICHED_ORDERS_CTES}
    SELECT dimension, member_name, count(*) AS order_count, {REVENUE} AS total_revenue
    FROM named UNPIVOT (member_name FOR dimension IN (country, product, channel)) GROUP BY ALL"""

MONTHLY_SALES_TREND = f"""
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
        sum(units_sold)::BIGINT AS units_sold, {REVENUE} AS total_revenue
    FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1"""

SLICED_SALES = f"""
    WITH {_ENRICHED_ORDERS_CTES}
    SELECT country, product, channel, sum(units_sold)::BIGINT AS units_sold,
        {REVENUE} AS total_revenue
    FROM named
    WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
        AND country IN ('Velmoria', 'Ilmmoria', 'São Brelim', 'Unknown')
        AND product IN ('Lamp Oil', 'Garden Twine', 'Tea Bricks')
        AND channel IN ('Counter', 'Webshop')
    GROUP BY 1, 2, 3"""

DASHBOARD_FROM_GOLD = f"""
    WITH {_ENRICHED_ORDERS_CTES},
    chosen AS (
        SELECT country, product, channel, strftime(order_date, '%Y-%m') AS month, units_sold,
            TRY_CAST({multiply("units_sold", "unit_price")} AS DECIMAL(14, 2)) AS total_revenue
        FROM named
        WHERE order_date BETWEEN DATE '2024-02-15' AND DATE '2025-02-14'
            AND country IN ('Velmoria', 'Kormoria', 'São Brelim', 'Unknown')
            AND channel IN ('Counter', 'Webshop'))
    SELECT chart, label, sum(units_sold)::BIGINT AS units_sold, sum(total_revenue) AS total_revenue
    FROM chosen UNPIVOT (label FOR chart IN (country, product, channel, month)) GROUP BY ALL"""

DASHBOARD_ROLLUP = f"""
    WITH {_ENRICHED_ORDERS_CTES}
    SELECT date_trunc('month', order_date)::DATE AS order_month, country, product, channel,
        count(*) AS order_count, sum(units_sold)::BIGINT AS units_sold,
        {REVENUE} AS total_revenue, {COST} AS total_cost
    FROM named GROUP BY 1, 2, 3, 4"""

FORECAST_ACTUALS_AND_BASELINE = """
    WITH monthly AS (
        SELECT item_type_raw AS item_type, date_trunc('month', order_date)::DATE AS month,
            sum(units_sold)::BIGINT AS units
        FROM silver_orders WHERE item_type_raw IS NOT NULL AND units_sold > 0 GROUP BY ALL),
    items AS (
        SELECT item_type,
            sum(units) / date_diff('month', min(month), DATE '2024-10-01') AS baseline_units
        FROM monthly WHERE month < DATE '2024-10-01' GROUP BY 1 HAVING count(*) >= 24),
    held_out AS (
        SELECT *, unnest(range(DATE '2024-10-01', DATE '2025-04-01', INTERVAL 1 MONTH))::DATE
            AS month
        FROM items)
    SELECT item_type, month AS forecast_month, coalesce(units, 0) AS actual_units, baseline_units
    FROM held_out LEFT JOIN monthly USING (item_type, month)"""

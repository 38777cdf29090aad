"""DuckDB expressions and CTEs shared by the reference queries."""

RUN_TIME = "TIMESTAMPTZ '2025-07-01 02:00:00+00'"
WATERMARK = "DATE '2025-03-31'"
LISTS = "('branch', 'category', 'channel', 'country', 'product', 'region')"

ORDER_COLUMNS = """order_id, order_date, ship_date, country_raw, region_raw, item_type_raw,
    sales_channel, branch_raw, category_raw, units_sold, unit_price, unit_cost"""

LATEST_FIRST = """ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
    line_number DESC NULLS LAST, raw_line DESC"""


def as_date(expr: str) -> str:
    """Return SQL that parses a string as a date in either feed format, or null if invalid."""
    return f"""CASE
        WHEN contains({expr}, '0000') THEN NULL
        WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime({expr}, '%Y-%m-%d')::DATE
        WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"""


def as_integer(expr: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses a string as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END"


def as_amount(expr: str) -> str:
    """Return SQL that parses a string as a decimal unit amount, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\.[0-9]+)?')
        THEN TRY_CAST({expr} AS DECIMAL(10, 2)) END"""


def multiply(units: str, amount: str) -> str:
    """Return SQL for an exact decimal product, with enough precision for any 32-bit unit count."""
    return f"({units}::DECIMAL(20, 0) * {amount})"


def validation_ctes(lines_table: str = "bronze_lines") -> str:
    """Return CTEs that parse and validate raw lines, adding ``reason`` and ``strict_reason``."""
    return f"""
    cut AS (
        SELECT *, list_transform(string_split(coalesce(raw_line, '') || ',,,,,,,,,,,', ','),
                                 lambda field: trim(field, ' ')) AS f
        FROM {lines_table}),
    typed AS (
        SELECT *, f[1] AS region_raw, f[2] AS country_raw, f[3] AS item_type_raw,
            f[4] AS sales_channel, {as_date("f[5]")} AS order_date, f[6] AS order_id,
            {as_date("f[7]")} AS ship_date, {as_integer("f[8]")} AS units_sold,
            {as_amount("f[9]")} AS unit_price, {as_amount("f[10]")} AS unit_cost,
            f[11] AS branch_raw, f[12] AS category_raw
        FROM cut),
    judged AS (
        SELECT *,
            CASE WHEN order_id = '' THEN 'NULL or empty order_id'
                WHEN order_date IS NULL THEN 'Invalid order_date format (expected DATE)'
                WHEN units_sold IS NULL THEN 'Invalid units_sold format (not parseable to INTEGER)'
                WHEN units_sold <= 0 THEN 'units_sold must be greater than 0' END AS reason,
            CASE WHEN reason IS NOT NULL THEN reason
                WHEN units_sold > 10000 THEN 'units_sold above 10000'
                WHEN unit_price IS NULL THEN 'Invalid unit_price'
                WHEN unit_price < 0 THEN 'Negative unit_price'
                WHEN unit_cost IS NULL THEN 'Invalid unit_cost'
                WHEN unit_cost < 0 THEN 'Negative unit_cost'
                WHEN ship_date < order_date THEN 'ship_date before order_date' END AS strict_reason
        FROM typed)"""


LATEST_ORDERS_CTES = f"""{validation_ctes()},
    ranked AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_FIRST}) AS place
        FROM judged WHERE reason IS NULL),
    winners AS (SELECT *, {RUN_TIME} AS loaded_at FROM ranked WHERE place = 1)"""

MEMBERS_CTE = f"""
    members AS (
        SELECT list_name, member_code, min(trim(member_name, ' ')) AS member_name
        FROM master_members WHERE member_code <> -1 AND list_name IN {LISTS} GROUP BY ALL)"""


def member_name(dimension: str, value: str) -> str:
    """Return SQL that keeps a name found in ``MEMBERS_CTE`` and maps any other to Unknown."""
    names_query = f"SELECT member_name FROM members WHERE list_name = '{dimension}'"
    return f"CASE WHEN {value} IN ({names_query}) THEN {value} ELSE 'Unknown' END"


def member_key(dimension: str, value: str) -> str:
    """Return SQL that looks up a surrogate key by member name in ``MEMBERS_CTE``.

    Duplicate names resolve to the lowest code, and unmatched names to the Unknown member's key.
    """
    return f"""coalesce((SELECT md5(min(member_code)::VARCHAR) FROM members
        WHERE list_name = '{dimension}' AND member_name = {value}), '-1')"""


def fact(orders_table: str = "silver_orders") -> str:
    """Return the ``members`` CTE and a ``fact`` CTE built from the given orders table."""
    return f"""{MEMBERS_CTE},
    fact AS (
        SELECT order_id, order_date, ship_date,
            {member_key("country", "country_raw")} AS country_key,
            {member_key("region", "region_raw")} AS region_key,
            {member_key("branch", "branch_raw")} AS branch_key,
            {member_key("product", "item_type_raw")} AS product_key,
            {member_key("category", "category_raw")} AS category_key,
            {member_key("channel", "sales_channel")} AS channel_key,
            units_sold, unit_price, unit_cost,
            TRY_CAST({multiply("units_sold", "unit_price")} AS DECIMAL(14, 2)) AS total_revenue,
            TRY_CAST({multiply("units_sold", "unit_cost")} AS DECIMAL(14, 2)) AS total_cost,
            loaded_at, source_file
        FROM {orders_table})"""


REVENUE = f"sum({multiply('units_sold', 'unit_price')})"
COST = f"sum({multiply('units_sold', 'unit_cost')})"

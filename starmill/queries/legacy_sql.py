"""Reference DuckDB SQL defining the expected results of the legacy extract queries."""

from starmill.queries.common_sql import (
    MEMBERS_CTE,
    as_amount,
    as_date,
    as_integer,
    multiply,
)

FIELDS = """region, country, item_type, sales_channel, order_date, order_id, ship_date,
    units_sold, unit_price, unit_cost"""

_TEXT_FIELDS = """f[1] AS region, f[2] AS country, f[3] AS item_type, f[4] AS sales_channel,
    f[5] AS order_date, f[6] AS order_id, f[7] AS ship_date, f[8] AS units_sold,
    f[9] AS unit_price, f[10] AS unit_cost"""

VALIDATION_CTES = f"""
    cut AS (
        SELECT *, regexp_extract(file_path, '^([^/]*)/', 1) AS folder,
            string_split(raw_line, ',') AS f, list_transform(f, lambda x: trim(x, ' ')) AS t,
            len(f) <> 10 OR regexp_matches(raw_line, '[\\r\\n]') AS misshapen,
            list_position(list_transform(f, lambda x: length(x) > 50), true) AS too_wide
        FROM extract_lines WHERE line_number <> 1),
    typed AS (
        SELECT *, {as_integer("t[1]")} AS region, {as_integer("t[2]")} AS country,
            {as_integer("t[3]")} AS item_type, {as_integer("t[4]")} AS sales_channel,
            {as_date("t[5]")} AS order_date, {as_integer("t[6]", "BIGINT")} AS order_id,
            {as_date("t[7]")} AS ship_date, {as_integer("t[8]")} AS units_sold,
            {as_amount("t[9]")} AS unit_price, {as_amount("t[10]")} AS unit_cost
        FROM cut),
    checked AS (
        SELECT *, list_position([region IS NULL, country IS NULL, item_type IS NULL,
            sales_channel IS NULL, order_date IS NULL, order_id IS NULL, ship_date IS NULL,
            units_sold IS NULL, unit_price IS NULL, unit_cost IS NULL], true) AS unconverted
        FROM typed),
    well_formed AS (FROM checked WHERE NOT misshapen AND too_wide IS NULL),
    loading AS (FROM well_formed WHERE unconverted IS NULL)"""


def _key(dimension: str, code: str) -> str:
    codes_query = f"SELECT member_code FROM members WHERE list_name = '{dimension}'"
    return (
        f"CASE WHEN {code} IN ({codes_query}) THEN md5({code}::VARCHAR) ELSE '-1' END"
    )


LEGACY_FILE_COPY = f"WITH {VALIDATION_CTES} SELECT {_TEXT_FIELDS} FROM well_formed WHERE folder = 'all'"

LEGACY_MERGE_SORTED = f"""
    WITH {VALIDATION_CTES}
    SELECT row_number() OVER (ORDER BY f) AS sort_position, {_TEXT_FIELDS}
    FROM well_formed WHERE folder IN ('r1', 'r2')"""

LEGACY_FILES_TO_TABLE = f"""
    WITH {VALIDATION_CTES} SELECT {FIELDS} FROM loading WHERE folder IN ('r3', 'r4')"""

LEGACY_COMBINE_FILES_AND_TABLE = f"""
    WITH {VALIDATION_CTES} SELECT {FIELDS} FROM loading WHERE folder IN ('r1', 'r2', 'r3', 'r4')"""

LEGACY_HISTORY_TO_GOLD = f"""
    WITH {VALIDATION_CTES}, {MEMBERS_CTE}
    SELECT order_id::VARCHAR AS order_id, order_date, ship_date,
        {_key("country", "country")} AS country_key, {_key("region", "region")} AS region_key,
        '-1' AS branch_key, {_key("product", "item_type")} AS product_key, '-1' AS category_key,
        {_key("channel", "sales_channel")} AS channel_key, units_sold, unit_price, unit_cost,
        TRY_CAST({multiply("units_sold", "unit_price")} AS DECIMAL(14, 2)) AS total_revenue,
        TRY_CAST({multiply("units_sold", "unit_cost")} AS DECIMAL(14, 2)) AS total_cost
    FROM (FROM loading WHERE folder = 'all' AND units_sold > 0
          QUALIFY row_number() OVER (
              PARTITION BY order_id ORDER BY file_path DESC, line_number DESC) = 1)"""

LEGACY_LOAD_ERRORS = f"""
    WITH {VALIDATION_CTES}
    SELECT file_path, line_number,
        CASE WHEN misshapen THEN 'layout' WHEN too_wide IS NOT NULL THEN 'truncation'
            WHEN unconverted IS NOT NULL THEN 'conversion' END AS error_kind,
        CASE WHEN NOT misshapen THEN coalesce(too_wide, unconverted) END AS field_number, raw_line
    FROM checked WHERE error_kind IS NOT NULL"""

LEGACY_EXTRACT_RECONCILIATION = """
    SELECT raw_line, trim(split_part(raw_line, ',', 6), ' ') AS order_id,
        count(*) FILTER (starts_with(file_path, 'all/')) AS full_count,
        count(*) FILTER (regexp_matches(file_path, '^r[1-6]/')) AS regional_count
    FROM extract_lines WHERE line_number <> 1
    GROUP BY raw_line HAVING full_count <> regional_count"""

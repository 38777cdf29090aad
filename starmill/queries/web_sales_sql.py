"""Reference DuckDB SQL that defines the expected results of the web sales cube queries."""

_YEAR = "year(order_date)::INTEGER"
_SALES = "sum(sales_amount) AS sales_amount"
_MARGIN = """(sum(sales_amount) - sum(total_product_cost))::DOUBLE
    / nullif(sum(sales_amount), 0)::DOUBLE * 100 AS profit_margin_pct"""
_JOIN_PRODUCTS = "JOIN web_products USING (product_key)"
_JOIN_CUSTOMERS = "JOIN web_customers USING (customer_key)"
_JOIN_TERRITORIES = "JOIN web_territories USING (territory_key)"


def _fiscal_year(date_col: str) -> str:
    return f"(year({date_col}) + (month({date_col}) >= 7)::INTEGER)::INTEGER"


def _fiscal_quarter(date_col: str) -> str:
    return f"([3, 4, 1, 2])[quarter({date_col})]"


SALES_BY_YEAR_NON_EMPTY = f"""
    SELECT {_YEAR} AS calendar_year, {_SALES} FROM web_order_lines GROUP BY 1"""

SALES_BY_YEAR = f"""
    SELECT calendar_year, sales_amount
    FROM (SELECT range::INTEGER AS calendar_year FROM range(2018, 2027))
    FULL JOIN ({SALES_BY_YEAR_NON_EMPTY}) USING (calendar_year)"""

TOP_PRODUCTS_BY_SALES = f"""
    SELECT row_number() OVER (ORDER BY sales_amount DESC NULLS LAST, spanish_name)::INTEGER
        AS sales_rank, *
    FROM (SELECT spanish_name, {_SALES}
          FROM web_products LEFT JOIN web_order_lines USING (product_key) GROUP BY 1)
    QUALIFY sales_rank <= 7"""

TOP_PRODUCTS_WITH_TOTAL = f"""
    SELECT row_number() OVER (
        ORDER BY sales_amount DESC NULLS LAST, is_all DESC, spanish_name)::INTEGER AS sales_rank, *
    FROM (SELECT grouping(spanish_name) = 1 AS is_all, spanish_name, {_SALES}
          FROM web_products LEFT JOIN web_order_lines USING (product_key)
          GROUP BY ROLLUP (spanish_name) HAVING count(*) > 0)
    QUALIFY sales_rank <= 7"""

PRODUCTS_ORDERED_BY_SALES = f"""
    WITH sold AS (
        SELECT french_name, {_SALES}
        FROM web_products LEFT JOIN web_order_lines USING (product_key) GROUP BY 1)
    SELECT 1 + row_number() OVER (ORDER BY sales_amount DESC NULLS LAST, french_name)
        AS sort_position, false AS is_all, *
    FROM sold
    UNION ALL SELECT 1, true, NULL, sum(sales_amount) FROM sold"""

FIRST_NAMES_OVER_THRESHOLD = f"""
    FROM (SELECT first_name, {_SALES} FROM web_order_lines {_JOIN_CUSTOMERS} GROUP BY 1)
    WHERE sales_amount > 130000"""

SALES_BY_YEAR_AND_PRODUCT = f"""
    SELECT {_YEAR} AS calendar_year, false AS is_all, english_name, {_SALES}
    FROM web_order_lines {_JOIN_PRODUCTS} GROUP BY 1, 3
    UNION ALL SELECT {_YEAR}, true, NULL, {_SALES} FROM web_order_lines {_JOIN_PRODUCTS} GROUP BY 1"""

PROFIT_MARGIN_BY_YEAR = f"""
    SELECT {_YEAR} AS calendar_year, {_SALES}, {_MARGIN} FROM web_order_lines GROUP BY 1"""

CUSTOMERS_OF_COUNTRY = f"""
    SELECT email_address, {_SALES} FROM web_order_lines {_JOIN_CUSTOMERS} LEFT {_JOIN_TERRITORIES}
    GROUP BY 1 HAVING bool_or(territory_country = 'Velmoria')"""

QUARTER_DRILL_DOWN = f"""
    SELECT month_number, month_name, {_SALES}
    FROM (VALUES (1, 'January'), (2, 'February'), (3, 'March')) months (month_number, month_name)
    LEFT JOIN web_order_lines ON month(order_date) = month_number GROUP BY 1, 2"""

CUBE_PROCESS = f"""
    SELECT
        grouping(order_year, territory_country, product_line, promotion_key)::INTEGER AS all_mask,
        order_year, territory_country, product_line, promotion_key, count(*) AS line_count,
        sum(revision_number)::BIGINT AS revision_number,
        sum(order_quantity)::BIGINT AS order_quantity, sum(unit_price) AS unit_price,
        sum(extended_amount) AS extended_amount, sum(discount_pct) AS discount_pct,
        sum(discount_amount) AS discount_amount, sum(lines.standard_cost) AS standard_cost,
        sum(total_product_cost) AS total_product_cost, {_SALES}, sum(tax_amount) AS tax_amount,
        sum(freight) AS freight
    FROM (SELECT *, {_YEAR} AS order_year FROM web_order_lines) lines {_JOIN_PRODUCTS} {_JOIN_TERRITORIES}
    GROUP BY CUBE (order_year, territory_country, product_line, promotion_key)
    HAVING count(*) > 0"""

CUBE_ANALYTICS_REPORT = f"""
    WITH cells AS (
        SELECT fiscal_year, section, member, count(*) AS line_count,
            sum(order_quantity)::BIGINT AS order_quantity, {_SALES},
            sum(total_product_cost) AS total_product_cost, {_MARGIN}
        FROM (SELECT {_fiscal_year("order_date")} AS fiscal_year, 'All' AS total, territory_group,
                  territory_country, product_line, education, occupation, order_quantity,
                  sales_amount, total_product_cost
              FROM web_order_lines {_JOIN_PRODUCTS} {_JOIN_CUSTOMERS} {_JOIN_TERRITORIES})
        UNPIVOT INCLUDE NULLS (member FOR section IN (
            total, territory_group, territory_country, product_line, education, occupation))
        GROUP BY 1, 2, 3)
    SELECT cells.*,
        cells.sales_amount::DOUBLE / nullif(whole.sales_amount, 0)::DOUBLE * 100 AS sales_share_pct,
        (cells.sales_amount - earlier.sales_amount)::DOUBLE
            / nullif(earlier.sales_amount, 0)::DOUBLE * 100 AS sales_growth_pct
    FROM cells
    JOIN cells whole ON whole.section = 'total' AND whole.fiscal_year = cells.fiscal_year
    LEFT JOIN cells earlier ON earlier.fiscal_year = cells.fiscal_year - 1
        AND earlier.section = cells.section AND earlier.member IS NOT DISTINCT FROM cells.member"""

DATE_DIMENSION = f"""
    WITH span AS (
        SELECT least(2018, year(min(least(order_date, due_date, ship_date)))) AS first_year,
            greatest(2026, year(max(greatest(order_date, due_date, ship_date)))) AS last_year
        FROM web_order_lines),
    days AS (
        SELECT unnest(generate_series(make_date(first_year, 1, 1), make_date(last_year, 12, 31),
                                      INTERVAL 1 DAY))::DATE AS d
        FROM span)
    SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date,
        dayofweek(d)::INTEGER + 1 AS day_of_week, day(d)::INTEGER AS day_of_month,
        dayofyear(d)::INTEGER AS day_of_year, week(d)::INTEGER AS week_of_year,
        month(d)::INTEGER AS month_number, dayname(d) AS english_day_name,
        (['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'])[isodow(d)]
            AS spanish_day_name,
        (['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'])[isodow(d)]
            AS french_day_name,
        monthname(d) AS english_month_name,
        (['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
            'Octubre', 'Noviembre', 'Diciembre'])[month(d)] AS spanish_month_name,
        (['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre',
            'Octobre', 'Novembre', 'Décembre'])[month(d)] AS french_month_name,
        quarter(d)::INTEGER AS calendar_quarter,
        CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS calendar_semester,
        year(d)::INTEGER AS calendar_year, {_fiscal_quarter("d")} AS fiscal_quarter,
        3 - calendar_semester AS fiscal_semester, {_fiscal_year("d")} AS fiscal_year
    FROM days"""

CUBE_STAR_JOIN = f"""
    SELECT order_number, line_number, order_date, promotion_key, currency_key, english_name, color,
        product_line, first_name, last_name, education, yearly_income, territory_region,
        territory_country, territory_group, order_quantity, sales_amount, total_product_cost
    FROM web_order_lines {_JOIN_PRODUCTS} {_JOIN_CUSTOMERS} {_JOIN_TERRITORIES}"""

SALES_BY_DATE_ROLES = f"""
    SELECT {_fiscal_year("order_date")} AS order_fiscal_year,
        {_fiscal_quarter("order_date")} AS order_fiscal_quarter,
        {_fiscal_year("due_date")} AS due_fiscal_year,
        {_fiscal_quarter("due_date")} AS due_fiscal_quarter,
        {_fiscal_year("ship_date")} AS ship_fiscal_year,
        {_fiscal_quarter("ship_date")} AS ship_fiscal_quarter,
        count(*) AS line_count, sum(order_quantity)::BIGINT AS order_quantity, {_SALES}
    FROM web_order_lines GROUP BY 1, 2, 3, 4, 5, 6"""

SALES_BY_ORDER_NUMBER = f"""
    SELECT order_number, customer_po_number, count(*) AS line_count,
        sum(order_quantity)::BIGINT AS order_quantity, {_SALES}, sum(tax_amount) AS tax_amount,
        sum(freight) AS freight
    FROM web_order_lines GROUP BY 1, 2"""

REASONS_BY_DIMENSION = f"""
    SELECT reason_key, {_YEAR} AS order_year, territory_country, product_line,
        count(*) AS reason_count
    FROM web_order_reasons JOIN web_order_lines USING (order_number, line_number)
    {_JOIN_PRODUCTS} {_JOIN_TERRITORIES} GROUP BY ALL"""

LINE_AND_REASON_COUNTS = f"""
    SELECT {_YEAR} AS order_year, currency_key, occupation, count(*) AS line_count,
        sum((SELECT count(*) FROM web_order_reasons r WHERE r.order_number = l.order_number
             AND r.line_number = l.line_number))::BIGINT AS reason_count, {_SALES}
    FROM web_order_lines l {_JOIN_CUSTOMERS} GROUP BY 1, 2, 3"""

CUSTOMER_ATTRIBUTE_MEMBERS = """
    SELECT attribute_name, member_value, count(*) AS customer_count
    FROM (SELECT COLUMNS(* EXCLUDE (customer_key))::VARCHAR FROM web_customers)
    UNPIVOT INCLUDE NULLS (member_value FOR attribute_name IN (COLUMNS(*))) GROUP BY ALL"""

TOP_SEGMENTS_BY_FISCAL_YEAR = f"""
    SELECT fiscal_year, territory_group,
        row_number() OVER (
            PARTITION BY fiscal_year, territory_group
            ORDER BY sales_amount DESC, education NULLS LAST, occupation NULLS LAST
        )::INTEGER AS sales_rank,
        education, occupation, sales_amount, profit_margin_pct
    FROM (SELECT {_fiscal_year("order_date")} AS fiscal_year, territory_group, education,
              occupation, {_SALES}, {_MARGIN}
          FROM web_order_lines {_JOIN_CUSTOMERS} {_JOIN_TERRITORIES} GROUP BY 1, 2, 3, 4)
    WHERE sales_amount > 0 QUALIFY sales_rank <= 3"""

EXACT_DISTINCT_BUYERS = f"""
    SELECT order_year, territory_key, count(*) AS line_count,
        count(DISTINCT customer_key) AS buyers
    FROM (SELECT *, {_YEAR} AS order_year FROM web_order_lines)
    GROUP BY CUBE (order_year, territory_key) HAVING count(*) > 0"""

CHECK_CUBE_REFERENCES = f"""
    SELECT 'product' AS reference_name, NULL::VARCHAR AS order_number, product_key AS missing_key,
        count(*) AS row_count
    FROM web_order_lines ANTI {_JOIN_PRODUCTS} GROUP BY product_key
    UNION ALL SELECT 'customer', NULL, customer_key, count(*)
    FROM web_order_lines ANTI {_JOIN_CUSTOMERS} GROUP BY customer_key
    UNION ALL SELECT 'territory', NULL, territory_key, count(*)
    FROM web_order_lines ANTI {_JOIN_TERRITORIES} GROUP BY territory_key
    UNION ALL SELECT 'order_line', order_number, line_number, count(*)
    FROM web_order_reasons ANTI JOIN web_order_lines USING (order_number, line_number)
    GROUP BY order_number, line_number"""

CHECK_LINE_AMOUNTS = """
    SELECT order_number, line_number, check_name, stored::DECIMAL(38, 4) AS stored_amount,
        expected::DECIMAL(38, 4) AS expected_amount, stored_amount - expected_amount AS difference
    FROM (SELECT *, 'revenue' AS check_name, extended_amount AS stored,
              order_quantity * unit_price AS expected FROM web_order_lines
          UNION ALL
          SELECT *, 'cost', total_product_cost, order_quantity * standard_cost FROM web_order_lines)
    WHERE abs(stored - expected) >= 0.01"""

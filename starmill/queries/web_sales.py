"""Analytical queries on the web sales OLAP cube."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators import cells
from starmill.plans import cube
from starmill.plans.cube import SALES, SALES_AND_COST
from starmill.queries.dataset import read_table, create_temp_warehouse, read_web_shop

TOP_PRODUCTS = 7
TOP_SEGMENTS = 3
FIRST_NAME_THRESHOLD = 130_000
HOME_COUNTRY = "Velmoria"
SECTIONS = (
    "territory_group",
    "territory_country",
    "product_line",
    "education",
    "occupation",
)

YEAR = "order_calendar_year"


def _aggregate_sales_by_product(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    shop = read_web_shop(spark, data_dir)
    product_sales = shop.sales.cells([name], SALES)
    return cells.with_empty_members(product_sales, shop.products.select(name), SALES)


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every calendar year, with null for years without order lines."""
    shop = read_web_shop(spark, data_dir)
    yearly_sales = shop.sales.cells([YEAR], SALES).withColumnRenamed(
        YEAR, "calendar_year"
    )
    return cells.with_empty_members(
        yearly_sales, shop.years().toDF("calendar_year"), SALES
    )


def sales_by_year_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for years with order lines, including years whose sales sum to zero."""
    return cells.drop_empty_cells(sales_by_year(spark, data_dir), SALES)


def top_products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven Spanish product names by sales."""
    product_sales = _aggregate_sales_by_product(spark, data_dir, "spanish_name")
    sort_order = cells.ranking_order("sales_amount", ["spanish_name"])
    return cells.top(product_sales, TOP_PRODUCTS, sort_order, "sales_rank")


def top_products_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven product members by sales, counting the All total as cube clients do."""
    product_sales = _aggregate_sales_by_product(spark, data_dir, "spanish_name")
    sales_with_total = cells.with_all_member(product_sales, "spanish_name", SALES)
    sort_order = [
        F.desc_nulls_last("sales_amount"),
        F.desc("is_all"),
        F.asc("spanish_name"),
    ]
    return cells.top(sales_with_total, TOP_PRODUCTS, sort_order, "sales_rank")


def products_ordered_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all French product names by descending sales, with the grand total first."""
    product_sales = _aggregate_sales_by_product(spark, data_dir, "french_name")
    return cells.rank_with_total(product_sales, "french_name", "sales_amount")


def first_names_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer first name and keep totals above 130,000."""
    sales_by_name = read_web_shop(spark, data_dir).sales.cells(["first_name"], SALES)
    return sales_by_name.filter(F.col("sales_amount") > FIRST_NAME_THRESHOLD)


def sales_by_year_and_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty sales cells by year and English product name, with yearly subtotals."""
    sales = read_web_shop(spark, data_dir).sales.cells([YEAR, "english_name"], SALES)
    sales = sales.withColumnRenamed(YEAR, "calendar_year")
    return cells.with_all_member(sales, "english_name", SALES, within=["calendar_year"])


def profit_margin_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit margin for each year with order lines."""
    yearly_margins = cube.with_margin(
        read_web_shop(spark, data_dir).sales.cells([YEAR], SALES_AND_COST)
    )
    return yearly_margins.withColumnRenamed(YEAR, "calendar_year").drop(
        "total_product_cost"
    )


def customers_of_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales across all countries for each customer email with a home-country purchase."""
    return cube.get_members_with_sales_in_country(
        read_web_shop(spark, data_dir), "email_address", HOME_COUNTRY
    )


def quarter_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for each month of the first calendar quarter, summed across all years."""
    shop = read_web_shop(spark, data_dir)
    month_cols = ["month_number", "english_month_name"]
    monthly_sales = cube.drill_down(
        shop, "order", "calendar_quarter", 1, month_cols, SALES
    )
    return monthly_sales.withColumnRenamed("english_month_name", "month_name")


def cube_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all measures by year, country, product line and promotion, with all totals."""
    stored_cube, _ = cube.process_cube(
        create_temp_warehouse(spark), read_web_shop(spark, data_dir)
    )
    return stored_cube


def cube_analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fiscal-year volumes, margin, share and growth by territory, product and customer."""
    return cube.build_analytics_report(read_web_shop(spark, data_dir), SECTIONS)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension table with fiscal attributes and names in three languages."""
    order_lines = read_table(spark, data_dir, "web_order_lines")
    return cube.rebuild_date_dimension(create_temp_warehouse(spark), order_lines)


def cube_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize order lines by joining their product, customer and territory attributes."""
    line_cols = [
        "order_number",
        "line_number",
        "order_date",
        "promotion_key",
        "currency_key",
    ]
    product_cols = ["english_name", "color", "product_line"]
    customer_cols = ["first_name", "last_name", "education", "yearly_income"]
    territory_cols = ["territory_region", "territory_country", "territory_group"]
    measures = ["order_quantity", *SALES_AND_COST]
    return read_web_shop(spark, data_dir).sales.rows(
        line_cols + product_cols + customer_cols + territory_cols + measures
    )


def sales_by_date_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the fiscal year and quarter of the order, due and ship dates."""
    group_cols = [
        f"{role}_fiscal_{level}"
        for role in cube.DATE_ROLES
        for level in ("year", "quarter")
    ]
    return read_web_shop(spark, data_dir).sales.cells(
        group_cols, ["line_count", "order_quantity", *SALES]
    )


def sales_by_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures by order number and purchase order number (degenerate dimensions)."""
    measures = ["line_count", "order_quantity", *SALES, "tax_amount", "freight"]
    return read_web_shop(spark, data_dir).sales.cells(
        ["order_number", "customer_po_number"], measures
    )


def reasons_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each purchase reason by year, country and product line."""
    group_cols = ["reason_key", YEAR, "territory_country", "product_line"]
    counts = read_web_shop(spark, data_dir).purchase_reasons.cells(
        group_cols, ["reason_count"]
    )
    return counts.withColumnRenamed(YEAR, "order_year")


def line_and_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts, purchase reason counts and sales by year, currency and occupation."""
    group_cols = [YEAR, "currency_key", "occupation"]
    measures = ["line_count", "reason_count", *SALES]
    counts = read_web_shop(spark, data_dir).sales_with_reasons.cells(
        group_cols, measures
    )
    return counts.withColumnRenamed(YEAR, "order_year")


def customer_attribute_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers for each distinct member of every customer attribute."""
    customers = read_table(spark, data_dir, "web_customers").drop("customer_key")
    return cells.count_attribute_members(customers, customers.columns, "customer_count")


def top_segments_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customer segments by sales per fiscal year and territory group."""
    partition_cols = ["order_fiscal_year", "territory_group"]
    segment_cols = ["education", "occupation"]
    segment_sales = read_web_shop(spark, data_dir).sales.cells(
        partition_cols + segment_cols, SALES_AND_COST
    )
    positive_sales = cube.with_margin(segment_sales).filter(F.col("sales_amount") > 0)
    sort_order = cells.ranking_order("sales_amount", segment_cols)
    top_segments = cells.top(
        positive_sales, TOP_SEGMENTS, sort_order, "sales_rank", within=partition_cols
    )
    return top_segments.withColumnRenamed("order_fiscal_year", "fiscal_year").drop(
        "total_product_cost"
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by year and territory; null grouping keys indicate totals."""
    return cube.estimate_distinct_customers(
        read_table(spark, data_dir, "web_order_lines")
    )


def check_cube_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in order lines and purchase reasons."""
    return cube.find_orphaned_keys(read_web_shop(spark, data_dir))


def check_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose stored revenue or cost is off by at least one cent."""
    return cube.find_amount_mismatches(read_table(spark, data_dir, "web_order_lines"))

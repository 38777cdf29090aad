"""Queries for the gold star schema and the sales dashboard."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.functions.keys import surrogate_key
from starmill.plans import dashboard, feed, forecast, gate, gold
from starmill.queries.dataset import (
    RUN_TIME,
    read_orders_and_members,
    read_table,
    create_temp_warehouse,
)

LOOKUP_DATES = (date(2024, 10, 15), date(2025, 1, 15))
LOOKUP_COUNTRY_CODES = (1, 4)

SLICE_DATES = (date(2023, 1, 1), date(2024, 12, 31))
SLICE_MEMBERS = {
    "country": ["Velmoria", "Ilmmoria", "São Brelim", "Unknown"],
    "product": ["Lamp Oil", "Garden Twine", "Tea Bricks"],
    "channel": ["Counter", "Webshop"],
}

DASHBOARD_DATES = (date(2024, 2, 15), date(2025, 2, 14))
DASHBOARD_MEMBERS = {
    "country": ["Velmoria", "Kormoria", "São Brelim", "Unknown"],
    "product": [],
    "channel": ["Counter", "Webshop"],
}

FIRST_FORECAST_MONTH = date(2024, 10, 1)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sales_from_silver(*read_orders_and_members(spark, data_dir))


def margin_from_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost and margin by order year and region from raw lines in one plan."""
    required_cols = [
        "order_date",
        "region_raw",
        "units_sold",
        "unit_price",
        "unit_cost",
    ]
    orders = feed.get_latest_valid_orders(
        read_table(spark, data_dir, "bronze_lines"), names=required_cols
    )
    members = read_table(spark, data_dir, "master_members")
    sales = dashboard.sales_from_silver(orders, members, ["region"])
    return dashboard.compute_margin_by_year(sales, "region")


def build_gold_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six dimensions, each with hashed surrogate keys and one Unknown member."""
    members = read_table(spark, data_dir, "master_members")
    return gold.rebuild_dimensions(create_temp_warehouse(spark), members)


def build_gold_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold and return the fact table: six dimension keys and two totals per silver row."""
    orders, members = read_orders_and_members(spark, data_dir)
    star = gold.rebuild_gold(create_temp_warehouse(spark), orders, members, RUN_TIME)
    return star.fact.rows.drop("source_file")


def clustered_fact_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table clustered by month and keys, then query it by date range and country."""
    country_keys = [
        hashlib.md5(str(code).encode()).hexdigest() for code in LOOKUP_COUNTRY_CODES
    ]
    warehouse = create_temp_warehouse(spark)
    gold.rebuild_gold(warehouse, *read_orders_and_members(spark, data_dir), RUN_TIME)
    return gold.read_fact(warehouse, *LOOKUP_DATES, country_key=country_keys).select(
        *schemas.SALE.names
    )


def publish_gold_if_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each source file's orders only if all are valid, and return a per-file report."""
    orders, members = read_orders_and_members(spark, data_dir)
    return gate.publish_valid_loads(
        create_temp_warehouse(spark), orders, members, RUN_TIME
    )


def composite_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate hashed surrogate keys from each order's ID, country and (date, branch, item)."""
    return read_table(spark, data_dir, "silver_orders").select(
        "order_id",
        surrogate_key("order_id").alias("order_key"),
        surrogate_key("country_raw").alias("country_key"),
        surrogate_key("order_date", "branch_raw", "item_type_raw").alias("sale_key"),
    )


def assign_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive fact keys to all orders, starting at 1 and ordered by load time."""
    orders = read_table(spark, data_dir, "silver_orders")
    return gold.with_fact_keys(orders.select(*gold.FACT_KEY_ORDER))


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue separately by country, product and channel for the revenue charts."""
    return dashboard.aggregate_revenue_by(_read_sales(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, units sold and revenue per order month."""
    return dashboard.compute_monthly_trend(read_table(spark, data_dir, "silver_orders"))


def sliced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue over two years for selected countries, products and channels."""
    return dashboard.slice_sales(
        _read_sales(spark, data_dir), *SLICE_DATES, SLICE_MEMBERS
    )


def dashboard_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold tables and SQL views, then return one filtered year of data for four charts."""
    warehouse = create_temp_warehouse(spark)
    gold.rebuild_gold(warehouse, *read_orders_and_members(spark, data_dir), RUN_TIME)
    warehouse.create_views("gold")
    return dashboard.compute_chart_data(warehouse, *DASHBOARD_DATES, DASHBOARD_MEMBERS)


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the materialized monthly rollup by country, product and channel."""
    return dashboard.refresh_rollup(
        create_temp_warehouse(spark), _read_sales(spark, data_dir)
    )


def forecast_monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units sold per item for a six-month holdout period."""
    orders = read_table(spark, data_dir, "silver_orders")
    return forecast.forecast_units(orders, FIRST_FORECAST_MONTH)

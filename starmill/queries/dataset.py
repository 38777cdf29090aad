"""Dataset tables and the fixed run time used by the predefined queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.plans.cube import WebShop
from starmill.session import create_temp_dir
from starmill.warehouse import Warehouse

RUN_TIME = datetime(2025, 7, 1, 2, tzinfo=UTC)
STORED_WATERMARK = date(2025, 3, 31)

TABLES = {
    "bucket_objects": schemas.OBJECT_INVENTORY,
    "bronze_lines": schemas.BRONZE,
    "silver_orders": schemas.SILVER,
    "master_members": schemas.MASTER_MEMBERS,
    "extract_lines": schemas.EXTRACT_LINES,
    "web_order_lines": schemas.ORDER_LINES,
    "web_order_reasons": schemas.ORDER_REASONS,
    "web_products": schemas.PRODUCTS,
    "web_customers": schemas.CUSTOMERS,
    "web_territories": schemas.TERRITORIES,
    "task_runs": schemas.TASK_RUNS,
    "check_results": schemas.TEST_RESULTS,
    "file_deliveries": schemas.OBJECT_INVENTORY,
    "row_count_snapshots": schemas.FEED_ROW_COUNTS,
    "master_revisions": schemas.MASTER_MEMBERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a dataset table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_orders_and_members(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the star schema's two inputs: silver orders and master data."""
    return (
        read_table(spark, data_dir, "silver_orders"),
        read_table(spark, data_dir, "master_members"),
    )


def read_web_shop(spark: SparkSession, data_dir: str) -> WebShop:
    """Build the web shop cube from the dataset's tables."""
    return WebShop(
        lines=read_table(spark, data_dir, "web_order_lines"),
        reasons=read_table(spark, data_dir, "web_order_reasons"),
        products=read_table(spark, data_dir, "web_products"),
        customers=read_table(spark, data_dir, "web_customers"),
        territories=read_table(spark, data_dir, "web_territories"),
    )


def create_temp_warehouse(
    spark: SparkSession, data_dir: str = "", **seed_tables: str
) -> Warehouse:
    """Create a temporary warehouse that lasts for the lifetime of the application.

    Each keyword argument maps a warehouse table to the dataset table that seeds it.
    """
    warehouse = Warehouse(spark, create_temp_dir(spark))
    for target_table, source_table in seed_tables.items():
        getattr(warehouse, target_table).adopt(table_path(data_dir, source_table))
    return warehouse

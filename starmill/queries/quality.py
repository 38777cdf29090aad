"""Data quality checks for the master lists and the silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill import schemas
from starmill.operators.keys import find_duplicate_keys_with_variants
from starmill.operators.rules import find_violating_rows
from starmill.plans import data_tests, feed, gold, master_data
from starmill.queries.dataset import (
    RUN_TIME,
    read_orders_and_members,
    read_table,
    create_temp_warehouse,
    table_path,
)

# The schema contract published to silver consumers predates the branch and category columns.
PUBLISHED_CONTRACT = StructType(
    [
        field
        for field in schemas.SILVER
        if field.name not in ("branch_raw", "category_raw")
    ]
)


def silver_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven silver data tests and return the logged results with sample failures."""
    orders = read_table(spark, data_dir, "silver_orders")
    return data_tests.run_silver_tests(
        create_temp_warehouse(spark), orders, RUN_TIME
    ).outcomes


def gold_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the results of fifteen data tests on its stored tables."""
    warehouse = create_temp_warehouse(spark)
    orders, members = read_orders_and_members(spark, data_dir)
    star = gold.rebuild_gold(warehouse, orders, members, RUN_TIME)
    fact = star.fact.rows
    dimensions = star.dimension_rows
    suite_result = data_tests.run_gold_tests(
        warehouse, fact, dimensions, orders, RUN_TIME
    )
    return suite_result.outcomes.select("test_name", "status", "failure_count")


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a PASS/FAIL report of seven checks on silver orders and rejected raw lines."""
    rejected_lines = feed.get_rejected_lines(
        read_table(spark, data_dir, "bronze_lines"), RUN_TIME
    )
    return data_tests.build_silver_report(
        read_table(spark, data_dir, "silver_orders"), rejected_lines
    )


def check_model_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored silver schema and null counts against the published contract."""
    stored_orders = spark.read.parquet(table_path(data_dir, "silver_orders"))
    return data_tests.check_silver_contract(stored_orders, PUBLISHED_CONTRACT).outcomes


def check_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rows that fail row-level validation, each with all of its failed rules."""
    orders = read_table(spark, data_dir, "silver_orders")
    return find_violating_rows(
        orders.select(*data_tests.SAMPLE_COLUMNS, "source_file"),
        data_tests.get_row_rules(),
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs in silver and duplicate (file, line number) keys in bronze."""

    def find_duplicates(
        table: str, text_col: str, number_col: str | None = None
    ) -> DataFrame:
        keys = [text_col, number_col] if number_col else [text_col]
        return find_duplicate_keys_with_variants(
            read_table(spark, data_dir, table), keys
        ).select(
            F.lit(table).alias("table_name"),
            F.col(text_col).alias("key_text"),
            (F.col(number_col) if number_col else F.lit(None))
            .cast("bigint")
            .alias("key_number"),
            "row_count",
            "distinct_rows",
        )

    bronze_duplicates = find_duplicates("bronze_lines", "source_file", "line_number")
    return find_duplicates("silver_orders", "order_id").unionByName(bronze_duplicates)


def check_master_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each master list has an Unknown member and unique, non-null codes."""
    return master_data.check_lists(read_table(spark, data_dir, "master_members"))


def dimension_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and log, per dimension, the orders that fall back to the Unknown member."""
    orders, members = read_orders_and_members(spark, data_dir)
    return gold.record_lookup_misses(
        create_temp_warehouse(spark), orders, members, RUN_TIME
    )


def unmatched_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values with no matching master list member, for review by data stewards."""
    value_counts = gold.count_lookup_values(*read_orders_and_members(spark, data_dir))
    return value_counts.filter("missed").drop("missed")

"""Per-load data quality gate for gold. A single failing row blocks its entire load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions import amounts
from starmill.operators.joins import join_null_safe, join_skewed
from starmill.operators.keys import count_by, find_duplicate_keys
from starmill.operators.rules import collect_examples, find_violating_rows
from starmill.plans import data_tests, gold
from starmill.session import materialize, run_concurrently
from starmill.warehouse import Warehouse

LOAD_KEY = ["source_file"]


def publish_valid_loads(
    warehouse: Warehouse, orders: DataFrame, members: DataFrame, run_time: datetime
) -> DataFrame:
    """Validate the orders and upsert those from source files with no failures into the fact table.

    If no load passes, gold is unchanged. Otherwise the dimensions are refreshed from the master
    lists, and existing fact rows are remapped to the new dimension keys in the same commit.

    The failed tests of each blocked load are logged with counts and sample rows. Returns one row
    per load with its row count, failing row count, publish status, and totals in gold.
    """
    spark = warehouse.spark
    gold_tables = gold.get_published_gold(warehouse)
    failing_rows, dimensions = run_concurrently(
        spark,
        lambda: materialize(_find_failing_rows(orders)),
        lambda: gold.dimensions_of(members),
    )
    loads, _ = run_concurrently(
        spark,
        lambda: materialize(_summarize_loads(orders, failing_rows)),
        lambda: data_tests.log_test_results(
            warehouse, _summarize_test_failures(failing_rows), run_time
        ),
    )

    fact = gold_tables.fact
    if not loads.filter("published").isEmpty():
        gold_tables = gold.draft_with_dimensions(gold_tables, dimensions)
        valid_facts = gold.fact_rows(
            _filter_publishable_orders(orders, loads), dimensions
        )
        fact, _ = gold_tables.fact.upsert(valid_facts, ["order_id"])
        gold.GoldTables(gold_tables.dimensions, fact).publish()

    gold_totals = fact.rows.groupBy(*LOAD_KEY).agg(
        F.count("*").alias("gold_rows"),
        amounts.total("total_revenue").alias("gold_revenue"),
    )
    return join_null_safe(loads, gold_totals, LOAD_KEY, "left").fillna(0)


def _find_failing_rows(orders: DataFrame) -> DataFrame:
    """Return orders that violate a rule or have a duplicate ``order_id`` within or across loads."""
    duplicate_keys = materialize(find_duplicate_keys(orders, ["order_id"]))
    orders_with_counts = join_skewed(
        orders,
        duplicate_keys,
        "order_id",
        duplicate_keys,
        data_tests.SAMPLE_COLUMNS,
        "left",
    )
    rules = {
        **data_tests.get_row_rules(),
        "order_id_repeated": F.isnotnull("row_count"),
    }
    return find_violating_rows(orders_with_counts, rules).select(
        *LOAD_KEY, *data_tests.SAMPLE_COLUMNS, "failed_rules"
    )


def _summarize_loads(orders: DataFrame, failing_rows: DataFrame) -> DataFrame:
    load_sizes = count_by(orders, LOAD_KEY)
    failure_counts = count_by(failing_rows, LOAD_KEY, "failing_rows")
    loads = join_null_safe(load_sizes, failure_counts, LOAD_KEY, "left").fillna(0)
    return loads.withColumn("published", F.col("failing_rows") == 0)


def _summarize_test_failures(failing_rows: DataFrame) -> DataFrame:
    return (
        failing_rows.withColumn("test_name", F.explode("failed_rules"))
        .groupBy(*LOAD_KEY, "test_name")
        .agg(
            F.count("*").alias("failure_count"),
            collect_examples(F.struct(*LOAD_KEY, *data_tests.SAMPLE_COLUMNS)).alias(
                "details"
            ),
        )
        .drop(*LOAD_KEY)
    )


def _filter_publishable_orders(orders: DataFrame, loads: DataFrame) -> DataFrame:
    # Orders with no source file also form a load, so they need a non-null join key.
    join_key = F.concat_ws(":", F.lit("file"), *LOAD_KEY).alias("load")
    valid_loads = loads.filter("published").select(join_key)
    load_sizes = loads.select(join_key, "row_count")
    return join_skewed(
        orders.select("*", join_key),
        valid_loads,
        "load",
        load_sizes,
        data_tests.SAMPLE_COLUMNS,
        "semi",
    )

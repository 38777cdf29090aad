"""Test the code paths for inputs that are too large to broadcast and have many hot keys."""

from importlib import import_module

import pytest
from pyspark.sql import functions as F

from starmill.functions.keys import UNKNOWN_KEY
from starmill.operators import joins
from starmill.operators.dimensions import (
    build_dimensions,
    resolve_by_code,
    resolve_by_name,
)
from starmill.operators.incremental import EPOCH, with_watermarks
from starmill.operators.key_filters import KeySet
from starmill.queries.catalog import QUERIES
from tests.datasets import EDGE_CASE_DATASET, write_dataset
from tests.support import assert_same_rows, get_max_partition_rows, run_sql


@pytest.fixture(autouse=True)
def everything_is_large(monkeypatch, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    join_fns = joins.as_lookup, joins.look_up, joins.sized_for_join, joins.join_skewed
    for fn in (*join_fns, KeySet.__init__):
        monkeypatch.setattr(fn, "__defaults__", (*fn.__defaults__[:-1], 0))


@pytest.mark.parametrize(
    "name",
    [
        "superseded_order_lines",
        "silver_incremental_load",
        "source_watermarks",
        "publish_gold_if_valid",
        "gold_test_suite",
        "customers_of_country",
        "task_duration_model",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, tmp_path, name):
    data_dir = write_dataset(tmp_path, EDGE_CASE_DATASET)
    reference_sql = getattr(
        import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql(data_dir, reference_sql))


@pytest.fixture
def sales(spark, setting):
    """Return 6,000 skewed rows: half for shop 0, the rest each for a distinct odd-numbered shop."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    codes_df = spark.range(6000, numPartitions=4).selectExpr(
        "id", "int(id * (id % 2)) AS code"
    )
    return codes_df.withColumn("source_name", F.expr("'shop ' || code"))


@pytest.mark.parametrize(
    ("resolve", "column"), [(resolve_by_name, "source_name"), (resolve_by_code, "code")]
)
def test_dimension_lookup_distributes_hot_key_across_partitions(
    spark, sales, resolve, column
):
    shops_df = spark.range(5000).selectExpr(
        "'shop' AS list_name", "int(id) AS member_code", "'shop ' || id AS member_name"
    )
    fact_df = resolve(sales, build_dimensions(shops_df, ["shop"]), {"shop": column})
    assert get_max_partition_rows(fact_df) < 1500
    assert (
        fact_df.count(),
        fact_df.filter(F.col("shop_key") == UNKNOWN_KEY).count(),
    ) == (6000, 500)


def test_watermark_join_distributes_hot_key_across_partitions(spark, sales):
    sources_df = spark.range(5000).selectExpr("'shop ' || id AS source_name")
    joined_df = with_watermarks(
        sales, sources_df.withColumn("watermark", F.expr("date'2025-03-31'"))
    )
    assert get_max_partition_rows(joined_df) < 1500
    assert (
        joined_df.count(),
        joined_df.filter(F.col("watermark") == EPOCH).count(),
    ) == (6000, 500)

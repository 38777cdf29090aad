"""Tests for the physical plan properties that keep queries fast at scale."""

import re
from dataclasses import replace

import pytest

from starmill.plans import feed
from starmill.queries.catalog import QUERIES
from starmill.queries.dataset import RUN_TIME, read_table, read_web_shop
from tests.support import collect_multiset, get_physical_plan


def parse_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a physical plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "margin_from_raw_lines",
        "bronze_reconciliation",
        "legacy_load_errors",
        "cube_analytics_report",
        "slow_task_runs",
        "sales_by_year_and_product",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_lines_are_split_and_cast_once_across_validation_rules(spark, sample_dir):
    lines_df = read_table(spark, sample_dir, "bronze_lines")
    plan = get_physical_plan(
        feed.get_rejected_lines(lines_df, RUN_TIME, feed.STRICT_RULES)
    )
    assert plan.count("split(") == 1
    assert plan.count("as decimal(10,2)") == 2
    assert "Exchange" not in plan


def test_order_deduplication_uses_one_shuffle_with_partial_aggregation(
    spark, sample_dir
):
    plan = get_physical_plan(
        feed.get_latest_valid_orders(read_table(spark, sample_dir, "bronze_lines"))
    )
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert "partial_max" in plan


def test_cube_prunes_unused_columns_and_dimensions(spark, sample_dir):
    plan = get_physical_plan(QUERIES["profit_margin_by_year"](spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "order_date",
        "total_product_cost",
        "sales_amount",
    ]


def test_facts_are_aggregated_before_joining_large_dimension(spark, sample_dir):
    star = replace(read_web_shop(spark, sample_dir).sales, max_broadcast=0)
    operators = parse_plan_operators(
        get_physical_plan(star.cells(["first_name"], ["sales_amount"]))
    )
    join_index = next(
        i for i, operator in enumerate(operators) if operator.endswith("Join")
    )
    assert "HashAggregate" in operators[:join_index]


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_results_do_not_depend_on_broadcast_threshold(spark, sample_dir, max_broadcast):
    default_star = read_web_shop(spark, sample_dir).sales
    low_threshold_star = replace(default_star, max_broadcast=max_broadcast)
    attributes = [
        "due_fiscal_year",
        "occupation",
        "territory_group",
        "product_key",
        "product_line",
    ]
    measures = ["line_count", "sales_amount"]
    assert collect_multiset(
        low_threshold_star.cells(attributes, measures)
    ) == collect_multiset(default_star.cells(attributes, measures))
    assert collect_multiset(low_threshold_star.rows(attributes)) == collect_multiset(
        default_star.rows(attributes)
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("sliced_sales", "order_date"),
        ("run_history", "started_at"),
        ("quality_trend", "snapshot_at"),
    ],
)
def test_time_range_filters_are_pushed_down_to_parquet(spark, sample_dir, name, column):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert re.search(rf"PushedFilters: .*GreaterThanOrEqual\({column},", plan)

"""Aggregations for the sales dashboard.

Each function takes sales rows with an order date, units, unit amounts, and the dimension member
names ``country_name``, ``product_name`` and ``channel_name``. The rows come from the gold star
schema or directly from silver.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions import amounts
from starmill.operators.star import sum_measures
from starmill.plans import gold
from starmill.warehouse import Warehouse

CHART_DIMENSIONS = ("country", "product", "channel")
Selections = Mapping[str, Sequence[str]]

MEASURES = {
    "order_count": lambda: F.count("*"),
    "units_sold": lambda: F.sum("units_sold"),
    "total_revenue": lambda: amounts.total(amounts.revenue()),
    "total_cost": lambda: amounts.total(amounts.cost()),
}


def sales_from_gold(
    warehouse: Warehouse, dimensions: Sequence[str] = CHART_DIMENSIONS
) -> DataFrame:
    """Join the published fact table to its dimensions, keeping the ``order_month`` partition column."""
    gold_tables = gold.get_published_gold(warehouse)
    sales = gold_tables.fact.prunable_rows
    for name in dimensions:
        sales = sales.join(gold_tables.dimensions[name].rows, f"{name}_key")
    return sales


def sales_from_silver(
    orders: DataFrame, members: DataFrame, dimensions: Sequence[str] = CHART_DIMENSIONS
) -> DataFrame:
    """Enrich silver orders with member names, using the same dimension lookups as gold."""
    return gold.join_dimensions(orders, gold.dimensions_of(members), dimensions)


def order_month() -> Column:
    """Truncate the order date to the first day of its month."""
    return F.trunc("order_date", "month").alias("order_month")


def member(dimension: str) -> Column:
    """Return the member name column, aliased to the dimension name."""
    return F.col(f"{dimension}_name").alias(dimension)


def summarize(
    sales: DataFrame, group_by: Sequence[Column], measures: Sequence[str]
) -> DataFrame:
    """Group sales by the given columns and aggregate the named measures."""
    return sales.groupBy(*group_by).agg(
        *(MEASURES[name]().alias(name) for name in measures)
    )


def aggregate_revenue_by(
    sales: DataFrame, dimensions: Sequence[str] = CHART_DIMENSIONS
) -> DataFrame:
    """Aggregate order count and revenue per member of each dimension in a single scan."""
    measures = ["order_count", "total_revenue"]
    base_agg = summarize(sales, [member(name) for name in dimensions], measures)
    unpivoted = base_agg.unpivot(measures, list(dimensions), "dimension", "member_name")
    return unpivoted.groupBy("dimension", "member_name").agg(
        *sum_measures(unpivoted, measures)
    )


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Aggregate order count, units and revenue by month, excluding null order dates."""
    dated_sales = sales.filter(F.isnotnull("order_date"))
    return summarize(
        dated_sales, [order_month()], ["order_count", "units_sold", "total_revenue"]
    )


def filter_sales(
    sales: DataFrame, start_date: date, end_date: date, selections: Selections
) -> DataFrame:
    """Filter sales by an inclusive date range and the selected dimension members.

    ``selections`` maps a dimension to the member names to keep. An empty or missing list keeps all.
    """
    sales = gold.filter_by_date_range(sales, start_date, end_date)
    for name, selected in selections.items():
        sales = (
            sales.filter(F.col(f"{name}_name").isin(list(selected)))
            if selected
            else sales
        )
    return sales


def slice_sales(
    sales: DataFrame, start_date: date, end_date: date, selections: Selections
) -> DataFrame:
    """Apply the dashboard filters and aggregate units and revenue by country, product and channel."""
    group_by = [member(name) for name in CHART_DIMENSIONS]
    measures = ["units_sold", "total_revenue"]
    return summarize(
        filter_sales(sales, start_date, end_date, selections), group_by, measures
    )


def compute_chart_data(
    warehouse: Warehouse, start_date: date, end_date: date, selections: Selections
) -> DataFrame:
    """Aggregate gold units and revenue separately by country, product, channel and month.

    The partitions in the date range are scanned once, and all four charts roll up one base aggregate.
    """
    sales = filter_sales(sales_from_gold(warehouse), start_date, end_date, selections)
    revenue = amounts.total("total_revenue").alias("total_revenue")
    agg_exprs = F.sum("units_sold").alias("units_sold"), revenue
    base_agg = sales.groupBy(*map(member, CHART_DIMENSIONS), "order_month").agg(
        *agg_exprs
    )
    base_agg = base_agg.withColumn(
        "month", F.col("order_month").cast("string").substr(1, 7)
    )
    unpivoted = base_agg.unpivot(
        ["units_sold", "total_revenue"], [*CHART_DIMENSIONS, "month"], "chart", "label"
    )
    return unpivoted.groupBy("chart", "label").agg(*agg_exprs)


def refresh_rollup(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Overwrite the monthly rollup, which can serve every chart without reading the fact table."""
    group_by = [order_month(), *map(member, CHART_DIMENSIONS)]
    return warehouse.dashboard_rollup.replace(
        summarize(sales, group_by, list(MEASURES))
    )


def compute_margin_by_year(sales: DataFrame, dimension: str) -> DataFrame:
    """Compute order count, revenue, cost and margin by order year and dimension member."""
    group_by = [F.year("order_date").alias("order_year"), member(dimension)]
    return (
        summarize(sales, group_by, ["order_count", "total_revenue", "total_cost"])
        .withColumnsRenamed({"total_revenue": "revenue", "total_cost": "cost"})
        .withColumn("margin_pct", amounts.margin_pct("revenue", "cost"))
    )

"""Data model, stored tables, data quality checks and larger reports for the web shop sales cube."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions.amounts import margin_pct, percentage
from starmill.operators.cells import with_cube_totals, with_empty_members
from starmill.operators.dimensions import build_calendar
from starmill.operators.fields import union_all
from starmill.operators.joins import join_skewed
from starmill.operators.keys import count_by, find_orphan_keys
from starmill.operators.rules import differs_from
from starmill.operators.star import StarSchema, sum_measures
from starmill.session import run_concurrently
from starmill.warehouse import Warehouse

logger = logging.getLogger(__name__)

ORDER_LINE_KEY = ["order_number", "line_number"]
DATE_ROLES = {"order": "order_date", "due": "due_date", "ship": "ship_date"}

# Minimum year range of the calendar, including years without sales.
FIRST_YEAR = 2018
LAST_YEAR = 2026

MEASURES = (
    "line_count",
    "revision_number",
    "order_quantity",
    "unit_price",
    "extended_amount",
    "discount_pct",
    "discount_amount",
    "standard_cost",
    "total_product_cost",
    "sales_amount",
    "tax_amount",
    "freight",
)
SALES = ["sales_amount"]
SALES_AND_COST = ["sales_amount", "total_product_cost"]

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


@dataclass(frozen=True)
class WebShop:
    """The cube's five source tables. Promotion and currency are degenerate dimensions."""

    lines: DataFrame
    reasons: DataFrame
    products: DataFrame
    customers: DataFrame
    territories: DataFrame

    @property
    def sales(self) -> StarSchema:
        """The star schema of order lines and all their dimensions."""
        dimensions = {
            "product_key": self.products,
            "territory_key": self.territories,
            "customer_key": self.customers,
        }
        return StarSchema(
            self.lines, ORDER_LINE_KEY, dimensions, DATE_ROLES, count="line_count"
        )

    @property
    def purchase_reasons(self) -> StarSchema:
        """The star schema of purchase reasons, joined to the dimensions through order lines.

        Order line measures are dropped to avoid double counting lines with multiple reasons.
        """
        fact = self.reasons.join(self.lines.drop(*MEASURES), ORDER_LINE_KEY)
        return replace(
            self.sales,
            fact=fact,
            grain=[*ORDER_LINE_KEY, "reason_key"],
            count="reason_count",
        )

    @property
    def sales_with_reasons(self) -> StarSchema:
        """The sales star schema at order line grain, with ``reason_count`` as an extra measure."""
        fact = self.lines.join(
            count_by(self.reasons, ORDER_LINE_KEY, "reason_count"),
            ORDER_LINE_KEY,
            "left",
        )
        return replace(self.sales, fact=fact.fillna({"reason_count": 0}))

    def years(self) -> DataFrame:
        """Return one row per ``year`` in the calendar's minimum range."""
        years = self.lines.sparkSession.range(
            FIRST_YEAR, LAST_YEAR + 1, numPartitions=1
        )
        return years.select(F.col("id").cast("int").alias("year"))


def with_margin(cells: DataFrame) -> DataFrame:
    """Add the calculated measure ``profit_margin_pct`` from each cell's sales and cost."""
    return cells.withColumn("profit_margin_pct", margin_pct(*SALES_AND_COST))


def rebuild_date_dimension(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the date dimension, extending the minimum year range to all order line dates."""
    date_cols = DATE_ROLES.values()
    first_year = F.least(F.year(F.min(F.least(*date_cols))), F.lit(FIRST_YEAR))
    last_year = F.greatest(F.year(F.max(F.greatest(*date_cols))), F.lit(LAST_YEAR))
    years = lines.agg(F.sequence(first_year, last_year).alias("years"))
    calendar = build_calendar(years.select(F.explode("years").alias("year")))
    return warehouse.table("cube/dim_date", calendar.schema).replace(calendar)


def process_cube(warehouse: Warehouse, shop: WebShop) -> tuple[DataFrame, int]:
    """Store every measure by year, country, product line and promotion, with all cube totals.

    Returns the stored cells and the number of lines excluded for an unmatched product or territory.
    """
    attributes = ["territory_country", "product_line", "promotion_key"]
    leaf_cells = shop.sales.cells(["order_calendar_year", *attributes], MEASURES)
    leaf_cells = leaf_cells.withColumnRenamed("order_calendar_year", "order_year")
    cube = with_cube_totals(leaf_cells, ["order_year", *attributes], MEASURES)
    table = warehouse.table("cube/sales_cells", cube.schema)
    draft, total_count = run_concurrently(
        warehouse.spark, lambda: table.draft(cube), shop.lines.count
    )

    cells = draft.rows
    matched_count = (
        cells.filter(F.col("all_mask") == 0).agg(F.sum("line_count")).first()[0]
    )
    unmatched_count = total_count - (matched_count or 0)
    draft.publish(unmatched_lines=unmatched_count)
    if unmatched_count:
        logger.warning(
            "%d order lines have no product or territory and were left out",
            unmatched_count,
        )
    return cells, unmatched_count


def drill_down(
    shop: WebShop,
    role: str,
    level: str,
    member,
    children: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return the children of a calendar member for one date role, including those without sales.

    ``level`` and ``children`` are calendar attributes, such as a quarter and its months.
    """
    calendar = build_calendar(shop.years())
    members = calendar.filter(F.col(level) == member).select(*children)
    cells = shop.sales.cells(
        [f"{role}_{name}" for name in (level, *children)], measures
    )
    cells = (
        cells.toDF(level, *children, *measures)
        .filter(F.col(level) == member)
        .drop(level)
    )
    return with_empty_members(cells, members, measures)


def get_members_with_sales_in_country(
    shop: WebShop, attribute: str, country: str
) -> DataFrame:
    """Return the attribute members with an order line in ``country``, and their worldwide sales."""
    country_territories = shop.territories.filter(F.col("territory_country") == country)
    flags = country_territories.select("territory_key", F.lit(1).alias("lines_there"))
    key_counts = count_by(shop.lines, ["territory_key"])
    flagged_lines = join_skewed(
        shop.lines, flags, "territory_key", key_counts, ORDER_LINE_KEY, "left"
    )
    cells = replace(shop.sales, fact=flagged_lines).cells(
        [attribute], [*SALES, "lines_there"]
    )
    return cells.filter(F.col("lines_there") > 0).drop("lines_there")


def build_analytics_report(shop: WebShop, sections: Sequence[str]) -> DataFrame:
    """Build a total and one section per attribute for each fiscal year, using a single scan.

    Each member's row includes its volumes, margin, share of annual sales and year-over-year
    growth.
    """
    measures = ["line_count", "order_quantity", *SALES_AND_COST]
    leaf_cells = shop.sales.cells(["order_fiscal_year", *sections], measures).select(
        F.col("order_fiscal_year").alias("fiscal_year"),
        F.lit("All").alias("total"),
        *(F.col(name).cast("string") for name in sections),
        *measures,
    )
    unpivoted = leaf_cells.unpivot(
        ["fiscal_year", *measures], ["total", *sections], "section", "member"
    )
    cells = unpivoted.groupBy("fiscal_year", "section", "member").agg(
        *sum_measures(unpivoted, measures)
    )

    sales = F.col("sales_amount")
    annual_sales = F.sum(sales).over(Window.partitionBy("section", "fiscal_year"))
    member_window = Window.partitionBy("section", "member").orderBy("fiscal_year")
    prior_year_sales = F.sum(sales).over(member_window.rangeBetween(-1, -1))
    return with_margin(cells).withColumns(
        {
            "sales_share_pct": percentage(sales, annual_sales),
            "sales_growth_pct": percentage(sales - prior_year_sales, prior_year_sales),
        }
    )


def estimate_distinct_customers(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct customers by order year and territory, with cube totals.

    Distinct counts are not additive, so totals are computed by merging per-cell HLL sketches.
    """
    cells = lines.groupBy(
        F.year("order_date").alias("order_year"), "territory_key"
    ).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("buyers"),
    )
    return cells.cube("order_year", "territory_key").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
    )


def find_orphaned_keys(shop: WebShop) -> DataFrame:
    """Return the orphaned foreign keys in order lines and reasons, with a row count for each."""
    references = {
        "product": (shop.lines, shop.products, ["product_key"]),
        "customer": (shop.lines, shop.customers, ["customer_key"]),
        "territory": (shop.lines, shop.territories, ["territory_key"]),
        "order_line": (shop.reasons, shop.lines, ORDER_LINE_KEY),
    }
    return union_all(
        find_orphan_keys(child_df, parent_df, keys).select(
            F.lit(name).alias("reference_name"),
            (
                "order_number"
                if keys == ORDER_LINE_KEY
                else F.lit(None).cast("string").alias("order_number")
            ),
            F.col(keys[-1]).alias("missing_key"),
            "row_count",
        )
        for name, (child_df, parent_df, keys) in references.items()
    )


def find_amount_mismatches(lines: DataFrame) -> DataFrame:
    """Return stored line totals that differ from quantity times unit amount by a cent or more."""
    amount_cols = {
        "revenue": ("extended_amount", "unit_price"),
        "cost": ("total_product_cost", "standard_cost"),
    }
    quantity = F.col("order_quantity")
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(total_col).cast(schemas.TOTAL_MONEY).alias("stored_amount"),
            (quantity * F.col(unit_col))
            .cast(schemas.TOTAL_MONEY)
            .alias("expected_amount"),
        )
        for name, (total_col, unit_col) in amount_cols.items()
    ]
    stored = F.col("stored_amount")
    expected = F.col("expected_amount")
    return (
        lines.select(*ORDER_LINE_KEY, F.inline(F.array(*checks)))
        .filter(differs_from(stored, expected))
        .withColumn("difference", stored - expected)
    )

"""Parse, validate and deduplicate raw sales feed lines into orders."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions.convert import parse
from starmill.functions.times import timestamp_literal
from starmill.operators.dedup import keep_latest
from starmill.operators.fields import split_fields, with_columns_evaluated_once
from starmill.operators.rules import first_violation

STAGING_VIEW = "staged_sales"
MAX_UNITS = 10_000

# Maps each staging column to its order column, listed in the feed's field order.
FIELDS = {
    "region_raw": "region_raw",
    "country_raw": "country_raw",
    "item_type_raw": "item_type_raw",
    "sales_channel_raw": "sales_channel",
    "order_date_raw": "order_date",
    "order_id_raw": "order_id",
    "ship_date_raw": "ship_date",
    "units_sold_raw": "units_sold",
    "unit_price_raw": "unit_price",
    "unit_cost_raw": "unit_cost",
    "branch_raw": "branch_raw",
    "category_raw": "category_raw",
}

# Deduplication keeps the valid line that sorts highest on these columns for each order.
RECENCY_COLUMNS = ("ingested_at", "source_file", "line_number", "raw_line")

ALL_COLUMNS = tuple(FIELDS.values())


class RuleSet(NamedTuple):
    """Rejection reasons in priority order, with their SQL conditions and the columns they read."""

    columns: tuple[str, ...]
    reasons: dict[str, str]


# Minimum requirements for a line to be a valid order.
BASIC_RULES = RuleSet(
    ("order_id", "order_date", "units_sold"),
    {
        "NULL or empty order_id": "order_id IS NULL OR order_id = ''",
        "Invalid order_date format (expected DATE)": "order_date IS NULL",
        "Invalid units_sold format (not parseable to INTEGER)": "units_sold IS NULL",
        "units_sold must be greater than 0": "units_sold <= 0",
    },
)

# The basic rules, followed by anything that would fail the silver data tests and abort a run.
STRICT_RULES = RuleSet(
    (*BASIC_RULES.columns, "unit_price", "unit_cost", "ship_date"),
    {
        **BASIC_RULES.reasons,
        f"units_sold above {MAX_UNITS}": f"units_sold > {MAX_UNITS}",
        "Invalid unit_price": "unit_price IS NULL",
        "Negative unit_price": "unit_price < 0",
        "Invalid unit_cost": "unit_cost IS NULL",
        "Negative unit_cost": "unit_cost < 0",
        "ship_date before order_date": "ship_date < order_date",
    },
)


def stage_lines(lines: DataFrame) -> DataFrame:
    """Split each line and add its twelve fields as raw string columns."""
    return split_fields(lines, "raw_line", list(FIELDS))


def publish_staging_view(lines: DataFrame, view_name: str = STAGING_VIEW) -> DataFrame:
    """Register the staged lines as a temporary view over bronze, and return the view."""
    stage_lines(lines).createOrReplaceTempView(view_name)
    return lines.sparkSession.table(view_name)


@cache
def typed_field(staged: str) -> Column:
    """Trim a staging column and parse it to its target type. Invalid values become null."""
    return parse(F.trim(staged), schemas.ORDER[FIELDS[staged]].dataType)


def parse_lines(lines: DataFrame, names: Sequence[str] = ALL_COLUMNS) -> DataFrame:
    """Add the typed order columns listed in ``names``. Other fields are not parsed."""
    typed_columns = {
        name: typed_field(staged) for staged, name in FIELDS.items() if name in names
    }
    return with_columns_evaluated_once(
        stage_lines(lines), typed_columns, kept=lines.columns
    )


def validate_lines(lines: DataFrame, rules: RuleSet = BASIC_RULES) -> DataFrame:
    """Add the columns the rules read and a ``rejection_reason``, which is null for valid lines."""
    reason = first_violation(
        {name: F.expr(condition) for name, condition in rules.reasons.items()}
    )
    return parse_lines(lines, rules.columns).withColumn("rejection_reason", reason)


def valid_lines(lines: DataFrame, rules: RuleSet = BASIC_RULES) -> DataFrame:
    """Return the lines that pass validation, with the columns the rules read."""
    return (
        validate_lines(lines, rules)
        .filter(F.isnull("rejection_reason"))
        .drop("rejection_reason")
    )


def get_rejected_lines(
    lines: DataFrame, run_time: datetime, rules: RuleSet = BASIC_RULES
) -> DataFrame:
    """Return a rejection log entry for each invalid line, including duplicates."""
    rejected = validate_lines(lines, rules).filter(F.isnotnull("rejection_reason"))
    return rejected.select(
        "source_file",
        "line_number",
        F.col("raw_line").alias("raw_data"),
        "rejection_reason",
        timestamp_literal(run_time).alias("rejected_at"),
    )


def get_latest_valid_orders(
    lines: DataFrame,
    rules: RuleSet = BASIC_RULES,
    names: Sequence[str] = ALL_COLUMNS,
    per: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest valid line for each order, with the order columns listed in ``names``.

    Validation runs first, so a newer invalid line never replaces a valid one. To keep the shuffle
    small, lines are shuffled in raw form and their fields are parsed after deduplication.
    ``per`` adds columns to the deduplication key. ``count_as`` names an extra column holding the
    number of valid lines per key before deduplication.
    """
    candidates = valid_lines(lines, rules).select(*per, "order_id", *RECENCY_COLUMNS)
    latest_lines = keep_latest(
        candidates, ["order_id", *per], RECENCY_COLUMNS, count_as
    )
    return parse_lines(latest_lines, [name for name in names if name != "order_id"])


def to_silver_rows(orders: DataFrame, run_time: datetime) -> DataFrame:
    """Project deduplicated orders to the silver schema, with ``loaded_at`` set to the run time."""
    return orders.withColumn("loaded_at", timestamp_literal(run_time)).select(
        *schemas.SILVER.names
    )

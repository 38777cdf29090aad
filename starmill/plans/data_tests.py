"""Data quality tests for silver and gold. Every test in a suite runs, even if others fail."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill import schemas
from starmill.errors import RunFailedError
from starmill.functions import amounts
from starmill.functions.times import timestamp_literal
from starmill.operators.contracts import build_contract_report
from starmill.operators.fields import union_all
from starmill.operators.incremental import still_at_epoch
from starmill.operators.joins import as_lookup, look_up
from starmill.operators.keys import count_by, find_duplicate_keys
from starmill.operators.rules import (
    Rules,
    any_violation,
    count_violations,
    earlier_than,
    differs_from,
    out_of_range,
)
from starmill.plans.feed import MAX_UNITS
from starmill.session import create_literal_df
from starmill.warehouse import Warehouse

logger = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("order_id", "order_date", "units_sold", "unit_price", "unit_cost")
SAMPLE_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "units_sold",
    "unit_price",
    "unit_cost",
)
DIMENSIONS_REQUIRING_NAME = ("country", "product", "category", "channel")


@dataclass(frozen=True)
class SuiteResult:
    """Results of a test suite: one row per test, plus the names of the failed tests."""

    outcomes: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not self.failed

    def raise_if_failed(self) -> None:
        """Raise ``RunFailedError`` if any test failed."""
        if self.failed:
            raise RunFailedError(f"data tests failed: {', '.join(self.failed)}")


def get_row_rules() -> Rules:
    """Return the row-level validation rules for orders, as violation conditions."""
    return {
        **{f"{name}_null": F.isnull(name) for name in REQUIRED_COLUMNS},
        "units_out_of_range": out_of_range("units_sold", 1, MAX_UNITS),
        "price_negative": F.col("unit_price") < 0,
        "cost_negative": F.col("unit_cost") < 0,
        "ships_before_order": earlier_than("ship_date", "order_date"),
    }


def get_silver_row_tests() -> Rules:
    """Return the row-level tests in the silver suite."""
    rules = get_row_rules()
    return {
        **{f"not_null_{name}": rules[f"{name}_null"] for name in REQUIRED_COLUMNS},
        "units_sold_range": rules["units_out_of_range"],
        "units_sold_positive": F.col("units_sold") <= 0,
        "unit_price_non_negative": rules["price_negative"],
        "unit_cost_non_negative": rules["cost_negative"],
        "order_date_lte_ship_date": rules["ships_before_order"],
    }


def run_silver_tests(
    warehouse: Warehouse, orders: DataFrame, run_time: datetime
) -> SuiteResult:
    """Run not-null, range, date order and uniqueness tests on silver, and log the results."""
    tests = get_silver_row_tests()
    failing_rows = orders.filter(any_violation(tests))
    duplicate_keys = find_duplicate_keys(orders, ["order_id"])
    failure_counts = count_violations(failing_rows, tests, SAMPLE_COLUMNS).unionByName(
        count_violations(
            duplicate_keys, {"unique_order_id": F.lit(True)}, duplicate_keys.columns
        )
    )
    return record_suite_result(warehouse, failure_counts, run_time)


def run_gold_tests(
    warehouse: Warehouse,
    fact: DataFrame,
    dimensions: DataFrame,
    silver: DataFrame,
    run_time: datetime,
    warn_only: Collection[str] = (),
) -> SuiteResult:
    """Test gold for required values, unique keys, referential integrity and totals; log the results."""
    members = as_lookup(dimensions)
    key_counts = as_lookup(count_by(members, ["dimension", "member_key"]))
    lookups = []
    for name in schemas.DIMENSIONS:
        dimension_keys = key_counts.filter(F.col("dimension") == name)
        key_lookup = dimension_keys.selectExpr(
            f"member_key AS {name}_key", f"true AS {name}_found"
        )
        lookups.append((f"{name}_key", key_lookup))
    joined_fact = look_up(fact, key_counts, lookups)

    required_columns = (
        *REQUIRED_COLUMNS,
        *(f"{name}_key" for name in schemas.DIMENSIONS),
    )
    fact_tests = {
        "fact_required": any_violation(
            {name: F.isnull(name) for name in required_columns}
        ),
        **{
            f"references_{name}": F.isnull(f"{name}_found")
            for name in schemas.DIMENSIONS
        },
        "revenue_matches": _is_total_mismatch("total_revenue", amounts.revenue()),
        "cost_matches": _is_total_mismatch("total_cost", amounts.cost()),
        "units_positive": F.col("units_sold") <= 0,
        "price_non_negative": F.col("unit_price") < 0,
        "order_date_lte_ship_date": earlier_than("ship_date", "order_date"),
    }
    is_name_missing = F.col("dimension").isin(*DIMENSIONS_REQUIRING_NAME) & F.isnull(
        "member_name"
    )
    row_count_deltas = fact.select(F.lit(1).alias("side")).union(
        silver.select(F.lit(-1))
    )
    failure_counts = [
        count_violations(joined_fact, fact_tests),
        count_violations(members, {"dimension_required": is_name_missing}),
        count_violations(key_counts, {"dimension_unique": F.col("row_count") > 1}),
        row_count_deltas.agg(
            F.lit("row_count_matches").alias("test_name"),
            F.abs(F.coalesce(F.sum("side"), F.lit(0))).alias("failure_count"),
            F.lit(None).cast("string").alias("details"),
        ),
    ]
    return record_suite_result(
        warehouse, union_all(failure_counts), run_time, warn_only
    )


def check_silver_contract(
    orders: DataFrame, expected_schema: StructType = schemas.SILVER
) -> SuiteResult:
    """Validate silver against its schema contract; ``failed`` lists the violating columns."""
    report = build_contract_report(orders, expected_schema, REQUIRED_COLUMNS)
    report_rows = report.collect()
    failed_columns = [row.column_name for row in report_rows if row.verdict != "ok"]
    if failed_columns:
        logger.warning("silver's contract is broken by %s", ", ".join(failed_columns))
    return SuiteResult(
        create_literal_df(orders.sparkSession, report_rows, report.schema),
        failed_columns,
    )


def check_watermark_advanced(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Log a warning if a watermark is still at the epoch after a load, and return the result."""
    test = {"watermark_advanced": still_at_epoch(F.col("watermark"))}
    failure_counts = count_violations(
        warehouse.watermarks.read(), test, ["source_name"]
    )
    return log_test_results(warehouse, failure_counts, run_time, warn_only=test)


def build_silver_report(orders: DataFrame, rejects: DataFrame) -> DataFrame:
    """Build the seven-row PASS/FAIL report for silver and its rejection log.

    The report is informational and never blocks a run. An empty rejection log, for example, is a FAIL.
    """
    has_records_test = "Test: silver_sales_records has records"
    has_rejects_test = "Test: rejection_log contains rejected records"
    is_untrimmed = F.col("country_raw") != F.trim("country_raw")
    conditions = {
        has_records_test: F.lit(True),
        "Test: all order_ids are NOT NULL": F.isnull("order_id"),
        "Test: all order_dates are NOT NULL": F.isnull("order_date"),
        "Test: all units_sold are > 0": F.col("units_sold") <= 0,
        "Test: no leading/trailing whitespace in country_raw": is_untrimmed,
        "Test: units_sold is of INTEGER type": F.col("units_sold") < 0,
    }
    counts = count_violations(orders, conditions).unionByName(
        count_violations(rejects, {has_rejects_test: F.lit(True)})
    )
    is_passing = (F.col("failure_count") > 0) == F.col("test_name").isin(
        has_records_test, has_rejects_test
    )
    return counts.select(
        "test_name",
        F.when(is_passing, "PASS").otherwise("FAIL").alias("result"),
        F.col("failure_count").alias("record_count"),
    )


def record_suite_result(
    warehouse: Warehouse,
    failure_counts: DataFrame,
    run_time: datetime,
    warn_only: Collection[str] = (),
) -> SuiteResult:
    """Log one result per test from its failure count, and return the results and failed test names."""
    results = log_test_results(warehouse, failure_counts, run_time, warn_only)
    failed_tests = (
        results.filter(F.col("status") == "fail").select("test_name").collect()
    )
    return SuiteResult(results, sorted(row.test_name for row in failed_tests))


def log_test_results(
    warehouse: Warehouse,
    failure_counts: DataFrame,
    run_time: datetime,
    warn_only: Collection[str] = (),
) -> DataFrame:
    """Append failure counts to the test results table. Tests in ``warn_only`` never fail."""
    status = (
        F.when(F.col("failure_count") == 0, "pass")
        .when(F.col("test_name").isin(list(warn_only)), "warn")
        .otherwise("fail")
    )
    results = failure_counts.withColumns(
        {"status": status, "snapshot_at": timestamp_literal(run_time)}
    )
    return warehouse.test_results.append(results)


def _is_total_mismatch(total_column: str, expected: Column) -> Column:
    return expected.isNotNull() & (
        F.isnull(total_column) | differs_from(F.col(total_column), expected)
    )

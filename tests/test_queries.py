"""Compare each catalog query with its reference SQL on sample, edge-case and empty tables."""

import json
import math
from importlib import import_module

import pytest

from starmill.queries import (
    loading_sql,
    operations_sql,
    quality_sql,
    star_sql,
    web_sales_sql,
)
from starmill.queries.catalog import QUERIES
from tests.support import assert_same_rows, run_sql, collect_tuples

# These queries return approximate or implementation-defined values and are tested separately below.
UNDERSPECIFIED_QUERIES = {
    "append_reject_log",
    "silver_test_suite",
    "approx_distinct_buyers",
    "approx_duration_percentiles",
    "forecast_monthly_units",
}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in UNDERSPECIFIED_QUERIES]
)
def test_query_matches_reference_sql(results, data_dir, name):
    statement = getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper())
    assert_same_rows(results[name].result(), run_sql(data_dir, statement))


def test_reject_log_ids_are_unique_and_increase_across_appends(spark, data_dir):
    log_df = QUERIES["append_reject_log"](spark, data_dir)
    assert_same_rows(
        log_df.drop("reject_id"), run_sql(data_dir, loading_sql.REJECT_LOG_WITHOUT_IDS)
    )
    ids = [
        reject_id
        for _, reject_id in sorted(collect_tuples(log_df, "rejected_at", "reject_id"))
    ]
    assert ids == list(range(1, len(ids) + 1))


def test_silver_test_suite_reports_failure_counts_and_sample_rows(spark, data_dir):
    results_df = QUERIES["silver_test_suite"](spark, data_dir)
    expected = run_sql(data_dir, quality_sql.SILVER_TESTS_WITHOUT_DETAILS)
    assert_same_rows(results_df.drop("details"), expected)
    for failure_count, details in collect_tuples(
        results_df, "failure_count", "details"
    ):
        sample_rows = json.loads(details)["failing_rows"] if details else []
        assert min(failure_count, 1) <= len(sample_rows) <= min(failure_count, 2)


def test_approx_distinct_buyers_are_within_tolerance(spark, data_dir):
    approx_df = QUERIES["approx_distinct_buyers"](spark, data_dir)
    exact = run_sql(data_dir, web_sales_sql.EXACT_DISTINCT_BUYERS)
    assert_same_rows(approx_df.drop("buyers"), exact.drop_columns("buyers"))
    exact_counts = {row[:2]: row[-1] for row in collect_tuples(exact)}
    for year, territory, _, estimate in collect_tuples(approx_df):
        assert estimate == pytest.approx(exact_counts[year, territory], rel=0.03)


def test_approx_duration_percentiles_are_within_rank_tolerance(spark, data_dir):
    durations = dict(collect_tuples(run_sql(data_dir, operations_sql.SORTED_DURATIONS)))
    approx_rows = collect_tuples(
        QUERIES["approx_duration_percentiles"](spark, data_dir)
    )
    assert sorted(row[0] for row in approx_rows) == sorted(durations)
    for task, count, *estimates in approx_rows:
        assert count == len(durations[task])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank = math.ceil(quantile * count)
            assert estimate in durations[task][max(rank - 2, 0) : rank + 1]


def test_forecast_covers_expected_items_and_outperforms_mean_baseline(spark, data_dir):
    forecast_df = QUERIES["forecast_monthly_units"](spark, data_dir)
    expected = run_sql(data_dir, star_sql.FORECAST_ACTUALS_AND_BASELINE)
    assert_same_rows(
        forecast_df.drop("predicted_units"), expected.drop_columns("baseline_units")
    )

    def sum_absolute_errors(rows):
        return sum(
            abs(actual - predicted) for *_, actual, predicted in collect_tuples(rows)
        )

    assert sum_absolute_errors(forecast_df) <= 0.75 * sum_absolute_errors(expected)

from datetime import date

import pytest

from starmill.plans.forecast import forecast_units
from starmill.schemas import DATE, INT, STRING, columns
from starmill.session import create_literal_df
from tests.support import collect_tuples

SALES_SCHEMA = columns(item_type_raw=STRING, order_date=DATE, units_sold=INT)
FIRST_MONTH = date(2024, 10, 1)
MONTHS = [date(2021 + n // 12, n % 12 + 1, 15) for n in range(51)]


def run_forecast(spark, **units_by_item):
    rows = [
        (item, month, units_fn(number, month))
        for item, units_fn in units_by_item.items()
        for number, month in enumerate(MONTHS)
    ]
    orders_df = create_literal_df(spark, rows, SALES_SCHEMA)
    return collect_tuples(
        forecast_units(orders_df, FIRST_MONTH).orderBy("item_type", "forecast_month")
    )


def seasonal(number: int, month: date) -> int:
    return (1000 + 20 * number) * (2 if month.month == 12 else 1)


def test_forecast_captures_trend_and_seasonality(spark):
    rows = run_forecast(spark, rope=seasonal)
    assert len(rows) == 6
    for *_, actual, predicted in rows:
        assert predicted == pytest.approx(actual, rel=0.03)


def test_holdout_months_do_not_affect_predictions(spark):
    def inject_holdout_spike(number, month):
        return 10**6 if month >= FIRST_MONTH else seasonal(number, month)

    baseline_rows = run_forecast(spark, rope=seasonal)
    spike_rows = run_forecast(spark, rope=inject_holdout_spike)
    assert [row[-1] for row in baseline_rows] == [row[-1] for row in spike_rows]


def test_forecast_excludes_short_histories_and_floors_declining_item_at_zero(spark):
    rows = run_forecast(
        spark,
        brief=lambda number, _: 5 if number < 23 else 0,
        dying=lambda number, _: 2400 - 100 * number,
    )
    assert {(item, actual, predicted) for item, _, actual, predicted in rows} == {
        ("dying", 0, 0)
    }


def test_forecast_is_robust_to_single_outlier_month(spark):
    def inject_outlier(number, month):
        return 10**7 if number == 35 else seasonal(number, month)

    for *_, actual, predicted in run_forecast(
        spark, rope=inject_outlier, twine=seasonal
    ):
        assert predicted == pytest.approx(actual, rel=0.15)

"""Forecast monthly units as a per-item linear trend multiplied by a shared seasonal index.

A single item has too few observations per calendar month, so the seasonal index is pooled across
items. Each item's trend is then fitted to its deseasonalized history. Outlier months, such as those
caused by loading a file many times, are clipped first so they distort neither trend nor seasonality.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.session import materialize

HORIZON_MONTHS = 6
MIN_ACTIVE_MONTHS = 24

# Clip each item's monthly units at twice its 90th percentile.
CLIP_PERCENTILE = 0.9
CLIP_FACTOR = 2


def forecast_units(
    orders: DataFrame,
    first_month: date,
    horizon: int = HORIZON_MONTHS,
    min_active_months: int = MIN_ACTIVE_MONTHS,
) -> DataFrame:
    """Forecast each item's units starting at ``first_month``, training only on earlier months.

    Items with sales in fewer than ``min_active_months`` training months are excluded. Any sales
    recorded in the forecast months are returned alongside the prediction as ``actual_units``.
    """
    origin = F.lit(first_month.replace(day=1))
    is_training = F.col("step") < 0
    training_units = F.when(is_training & (F.col("units") > 0), F.col("units"))
    percentile_units = F.percentile(training_units, CLIP_PERCENTILE).over(
        Window.partitionBy("item_type")
    )
    series = materialize(
        _build_monthly_series(orders, origin, horizon, min_active_months)
        .withColumn(
            "history",
            F.when(is_training, F.least("units", percentile_units * CLIP_FACTOR)),
        )
        .withColumn("season", F.pmod("step", F.lit(12)))
    )

    seasonal_indices = (
        series.withColumn("trend", _fit_linear_trend(F.col("history")))
        .filter(is_training)
        .groupBy("season")
        .agg(F.try_divide(F.sum("history"), F.sum("trend")).alias("index"))
    )
    series_with_index = series.join(seasonal_indices, "season", "left").fillna(
        {"index": 1.0}
    )
    predicted = _fit_linear_trend(F.try_divide("history", "index")) * F.col("index")
    return (
        series_with_index.withColumn("predicted_units", F.round(predicted, 2))
        .filter(~is_training)
        .select(
            "item_type",
            F.add_months(origin, "step").alias("forecast_month"),
            F.col("units").alias("actual_units"),
            "predicted_units",
        )
    )


def _build_monthly_series(
    orders: DataFrame, origin: Column, horizon: int, min_months: int
) -> DataFrame:
    """Sum units by item and ``step`` (months since the origin), filling missing months with zero."""
    step = F.months_between(F.trunc("order_date", "month"), origin).cast("int")
    monthly_totals = (
        orders.filter((F.col("units_sold") > 0) & F.isnotnull("item_type_raw"))
        .filter(F.col("order_date") < F.add_months(origin, horizon))
        .groupBy(F.col("item_type_raw").alias("item_type"), step.alias("step"))
        .agg(F.sum("units_sold").alias("units"))
    )
    item_window = Window.partitionBy("item_type")
    next_sale = F.lead("step", default=horizon).over(item_window.orderBy("step"))
    active_months = F.count_if(F.col("step") < 0).over(item_window)
    return (
        monthly_totals.withColumns(
            {"next_sale": next_sale, "active_months": active_months}
        )
        .filter(F.col("active_months") >= min_months)
        .withColumn("month", F.explode(F.sequence("step", F.col("next_sale") - 1)))
        .select(
            "item_type",
            F.col("month").alias("step"),
            F.when(F.col("month") == F.col("step"), F.col("units"))
            .otherwise(0)
            .alias("units"),
        )
    )


def _fit_linear_trend(observed: Column) -> Column:
    """Fit a least-squares trend to each item's non-null observations, floored at zero."""
    item_window = Window.partitionBy("item_type")
    slope = F.regr_slope(observed, "step").over(item_window)
    trend = F.regr_intercept(observed, "step").over(item_window) + slope * F.col("step")
    return F.greatest(F.coalesce(trend, F.avg(observed).over(item_window)), F.lit(0.0))

"""Monetary calculations. Amounts stay decimal, so totals do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def revenue() -> Column:
    """Return exact revenue as units sold times unit price."""
    return F.col("units_sold") * F.col("unit_price")


def cost() -> Column:
    """Return exact cost as units sold times unit cost."""
    return F.col("units_sold") * F.col("unit_cost")


def total(amount: Column | str) -> Column:
    """Sum an amount exactly to two decimal places; null if there are no non-null values."""
    return F.sum(amount).cast("decimal(38,2)")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * 100


def margin_pct(sales_col: str, cost_col: str) -> Column:
    """Return profit as a percentage of sales. Apply to totals instead of averaging line margins."""
    return percentage(F.col(sales_col) - F.col(cost_col), F.col(sales_col))

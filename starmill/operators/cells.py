"""OLAP operations on aggregated cells: totals, empty members, ranking and drill-down."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.ordering import with_row_numbers
from starmill.operators.star import sum_measures


def with_empty_members(
    cells: DataFrame, members: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add a row of null measures for each row of ``members`` that has no cell."""
    padded = cells.unionByName(members, allowMissingColumns=True)
    return padded.groupBy(*members.columns).agg(*sum_measures(cells, measures))


def drop_empty_cells(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop rows whose measures are all null. Zero does not count as empty."""
    return cells.dropna(how="all", subset=list(measures))


def with_all_member(
    cells: DataFrame,
    attribute: str,
    measures: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a subtotal over ``attribute`` for each ``within`` group, flagged by ``is_all``."""
    grouped = cells.groupingSets(
        [[*within, attribute], list(within)], *within, attribute
    )
    is_all = (F.grouping(attribute) == 1).alias("is_all")
    totals = grouped.agg(is_all, *sum_measures(cells, measures))
    return totals.select(*within, "is_all", attribute, *measures)


def with_cube_totals(
    cells: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add cube totals for every combination of attributes rolled up to the All level.

    ``all_mask`` has one bit per attribute, most significant first, to distinguish All from a null
    member. Spark replicates each input row per grouping set, so pass cells rather than facts.
    """
    mask = F.grouping_id().cast("int").alias("all_mask")
    return (
        cells.cube(*by)
        .agg(mask, *sum_measures(cells, measures))
        .select("all_mask", *by, *measures)
    )


def ranking_order(measure: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return the ranking sort order: measure descending, tiebreakers ascending, nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tiebreakers)]


def top(
    cells: DataFrame,
    n: int,
    order_by: Sequence[Column],
    rank_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` cells per ``within`` group, with their rank in ``rank_col``.

    Each task applies the limit locally before the shuffle.
    """
    if not within:
        cells = cells.orderBy(*order_by).limit(n)
    rank = (
        F.row_number()
        .over(Window.partitionBy(*within).orderBy(*order_by))
        .alias(rank_col)
    )
    other_cols = [name for name in cells.columns if name not in within]
    return cells.select(*within, rank, *other_cols).filter(F.col(rank_col) <= n)


def rank_with_total(cells: DataFrame, attribute: str, measure: str) -> DataFrame:
    """Add a total row and a ``sort_position``: total first, then members by descending measure."""
    total = cells.agg(F.lit(True).alias("is_all"), *sum_measures(cells, [measure]))
    members = cells.select(F.lit(False).alias("is_all"), attribute, measure)
    combined = members.unionByName(total, allowMissingColumns=True)
    order_by = [F.desc("is_all"), *ranking_order(measure, [attribute])]
    return with_row_numbers(combined, "sort_position", order_by)


def count_attribute_members(
    df: DataFrame, attributes: Sequence[str], count_as: str
) -> DataFrame:
    """Count rows per distinct value of each attribute in one scan, casting values to strings."""
    string_df = df.select(*(F.col(name).cast("string") for name in attributes))
    unpivoted = string_df.unpivot(
        [], list(attributes), "attribute_name", "member_value"
    )
    return unpivoted.groupBy("attribute_name", "member_value").agg(
        F.count("*").alias(count_as)
    )

"""Build dimensions from code lists and look up dimension members for facts.

All dimensions share one DataFrame of ``dimension``, ``member_key``, ``member_code`` and
``member_name``, so they can be built and validated together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.calendar import FISCAL_START_MONTH, calendar_attributes
from starmill.functions.keys import (
    UNKNOWN_CODE,
    UNKNOWN_KEY,
    UNKNOWN_NAME,
    surrogate_key,
)
from starmill.operators.joins import as_lookup, look_up
from starmill.schemas import MASTER_MEMBERS
from starmill.session import create_literal_df


def build_dimensions(members: DataFrame, list_names: Sequence[str]) -> DataFrame:
    """Build a dimension for each named list, with one row per code and exactly one Unknown member.

    The surrogate key hashes only the code, so renaming a member does not orphan its facts. A code
    with multiple names takes the one that sorts first. When codes share a name, only the lowest
    has ``owns_name`` set, so a lookup by name never duplicates fact rows.
    """
    code = F.col("member_code")
    known_members = members.filter(
        F.col("list_name").isin(*list_names) & (code != UNKNOWN_CODE)
    )
    unknown_rows = [(name, UNKNOWN_CODE, UNKNOWN_NAME) for name in list_names]
    known_code = F.nullif(code, F.lit(UNKNOWN_CODE))
    min_code_per_name = F.min(known_code).over(
        Window.partitionBy("dimension", "member_name")
    )
    key = F.when(code == UNKNOWN_CODE, UNKNOWN_KEY).otherwise(
        surrogate_key("member_code")
    )
    return as_lookup(
        known_members.select(*MASTER_MEMBERS.names)
        .union(create_literal_df(members.sparkSession, unknown_rows, MASTER_MEMBERS))
        .groupBy(F.col("list_name").alias("dimension"), "member_code")
        .agg(F.min(F.trim("member_name")).alias("member_name"))
        .select(
            "dimension",
            key.alias("member_key"),
            "member_code",
            "member_name",
            code.eqNullSafe(min_code_per_name).alias("owns_name"),
        )
    )


def select_dimension(dimensions: DataFrame, name: str) -> DataFrame:
    """Select a single dimension as ``<name>_key``, ``<name>_code`` and ``<name>_name``."""
    rename_exprs = (
        f"member_{suffix} AS {name}_{suffix}" for suffix in ("key", "code", "name")
    )
    return dimensions.filter(F.col("dimension") == name).selectExpr(*rename_exprs)


def dimension_rows(dimension_df: DataFrame, name: str) -> DataFrame:
    """Convert a single dimension back to the shared schema; the inverse of ``select_dimension``."""
    rename_exprs = (
        f"{name}_{suffix} AS member_{suffix}" for suffix in ("key", "code", "name")
    )
    return dimension_df.selectExpr(f"'{name}' AS dimension", *rename_exprs)


def resolve_by_name(
    facts: DataFrame,
    dimensions: DataFrame,
    values: dict[str, str],
    inline: bool = False,
) -> DataFrame:
    """Add dimension keys and names to facts by exact name match, defaulting to the Unknown member.

    ``values`` maps each dimension to the fact column that holds the member name. ``inline`` is
    passed to ``look_up``.
    """
    canonical_members = dimensions.filter("owns_name")
    lookups = []
    defaults = {}
    for name, fact_col in values.items():
        members = select_dimension(canonical_members, name).drop(f"{name}_code")
        lookups.append((fact_col, members.withColumn(fact_col, F.col(f"{name}_name"))))
        defaults |= {f"{name}_key": UNKNOWN_KEY, f"{name}_name": UNKNOWN_NAME}
    return look_up(facts, dimensions, lookups, inline=inline).fillna(defaults)


def resolve_by_code(
    facts: DataFrame, dimensions: DataFrame, values: dict[str, str]
) -> DataFrame:
    """Look up dimension members like ``resolve_by_name``, but join on the member code."""
    lookups = [
        (
            fact_col,
            select_dimension(dimensions, name).withColumn(
                fact_col, F.col(f"{name}_code")
            ),
        )
        for name, fact_col in values.items()
    ]
    return look_up(facts, dimensions, lookups).fillna(
        {f"{name}_key": UNKNOWN_KEY for name in values}
    )


def build_calendar(
    years: DataFrame, fiscal_start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Build a date dimension with all calendar attributes for every day of each ``year``."""

    def date_in_year(month: int, day: int) -> Column:
        return F.make_date("year", F.lit(month), F.lit(day))

    days = years.select(
        F.explode(F.sequence(date_in_year(1, 1), date_in_year(12, 31))).alias("day")
    )
    attributes = calendar_attributes(fiscal_start_month)
    return days.select(
        *(derive(F.col("day")).alias(name) for name, derive in attributes.items())
    )

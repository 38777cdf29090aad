"""Query attributes and measures from a fact table and its dimensions."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmill.functions.calendar import calendar_attributes
from starmill.operators.joins import BROADCAST_ROWS, join_skewed
from starmill.operators.keys import count_by


@dataclass(frozen=True)
class StarSchema:
    """A fact table, its grain columns, and its dimension tables indexed by unique join key.

    An attribute is any fact or dimension column, or a calendar attribute of a fact date prefixed
    with its date role, such as ``ship_fiscal_year``. A measure is either a numeric fact column,
    which is summed, or the fact row count, whose name is set by ``count``.

    Only dimensions with requested attributes are joined. These are inner joins, so unmatched fact
    rows are dropped. A dimension is broadcast if it has at most ``max_broadcast`` rows.
    """

    fact: DataFrame
    grain: Sequence[str]
    dimensions: Mapping[str, DataFrame]
    date_roles: Mapping[str, str]
    count: str
    max_broadcast: int = BROADCAST_ROWS

    def rows(self, col_names: Sequence[str]) -> DataFrame:
        """Return the requested attributes and measures at the grain of the fact table."""
        df = self._with_calendar(col_names)
        for key, dim in self._dimensions_with(col_names):
            key_counts = count_by(self.fact, [key])
            df = join_skewed(
                df, dim, key, key_counts, self.grain, "inner", self.max_broadcast
            )
        return df.select(*col_names)

    def cells(self, group_by: Sequence[str], measures: Sequence[str]) -> DataFrame:
        """Aggregate the measures for each attribute combination that has fact rows.

        Facts are pre-aggregated by join key before joining a large dimension. The join then
        shuffles a few rows per member instead of the whole fact table, and hot keys cause no skew.
        """
        df, large_dims = (
            self._with_calendar(group_by).withColumn(self.count, F.lit(1)),
            {},
        )
        for key, dim in self._dimensions_with(group_by):
            if dim.count() <= self.max_broadcast:
                df = df.join(F.broadcast(dim), key)
            else:
                large_dims[key] = dim
        if large_dims:
            available_cols = [
                name
                for name in group_by
                if name in df.columns and name not in large_dims
            ]
            df = df.groupBy(*large_dims, *available_cols).agg(
                *sum_measures(df, measures)
            )
        for key, dim in large_dims.items():
            df = df.join(dim, key)
        return df.groupBy(*group_by).agg(*sum_measures(df, measures))

    def _dimensions_with(
        self, col_names: Sequence[str]
    ) -> Iterator[tuple[str, DataFrame]]:
        non_fact_cols = set(col_names) - set(self.fact.columns)
        for key, dim in self.dimensions.items():
            if attributes := [name for name in dim.columns if name in non_fact_cols]:
                yield key, dim.select(key, *attributes)

    def _with_calendar(self, col_names: Sequence[str]) -> DataFrame:
        return self.fact.withColumns(
            {
                f"{role}_{name}": attribute_fn(F.col(date_col))
                for role, date_col in self.date_roles.items()
                for name, attribute_fn in calendar_attributes().items()
                if f"{role}_{name}" in col_names
            }
        )


def sum_measures(df: DataFrame, measures: Iterable[str]) -> list[Column]:
    """Return a sum expression per measure, aliased to its name. Decimals use maximum precision."""

    def sum_measure(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, DecimalType):
            return F.sum(name).cast(f"decimal(38,{data_type.scale})")
        return F.sum(name)

    return [sum_measure(name).alias(name) for name in measures]

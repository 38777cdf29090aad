"""Shared calendar attributes of the warehouse, defined as expressions on a date column.

The stored date dimension and every role-playing date dimension in the cube use these definitions,
so they stay consistent and a fact table can derive calendar attributes without a join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fiscal year starts on 1 July and is named for the year in which it ends.
FISCAL_START_MONTH = 7

# Hardcoded to be locale-independent. Days start at Sunday and months at January.
DAY_NAMES = {
    "english": "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split(),
    "spanish": "Domingo Lunes Martes Miércoles Jueves Viernes Sábado".split(),
    "french": "Dimanche Lundi Mardi Mercredi Jeudi Vendredi Samedi".split(),
}
MONTH_NAMES = {
    "english": (
        "January February March April May June July August September October November December"
    ).split(),
    "spanish": (
        "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre"
    ).split(),
    "french": (
        "Janvier Février Mars Avril Mai Juin Juillet Août Septembre Octobre Novembre Décembre"
    ).split(),
}

Attribute = Callable[[Column], Column]


def _make_name_lookup(names: Sequence[str], index_fn: Attribute) -> Attribute:
    return lambda day: F.element_at(F.array(*map(F.lit, names)), index_fn(day))


def _semester(day: Column) -> Column:
    return ((F.quarter(day) + 1) / 2).cast("int")


def calendar_attributes(
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> dict[str, Attribute]:
    """Map attribute names to functions of a date column. Sunday is day 1; weeks are ISO weeks."""
    month_offset = (13 - fiscal_start_month) % 12

    def to_fiscal(attribute: Attribute) -> Attribute:
        return lambda day: attribute(F.add_months(day, month_offset))

    return {
        "date_key": lambda day: F.year(day) * 10_000
        + F.month(day) * 100
        + F.dayofmonth(day),
        "full_date": lambda day: day,
        "day_of_week": F.dayofweek,
        "day_of_month": F.dayofmonth,
        "day_of_year": F.dayofyear,
        "week_of_year": F.weekofyear,
        "month_number": F.month,
        **{
            f"{lang}_day_name": _make_name_lookup(names, F.dayofweek)
            for lang, names in DAY_NAMES.items()
        },
        **{
            f"{lang}_month_name": _make_name_lookup(names, F.month)
            for lang, names in MONTH_NAMES.items()
        },
        "calendar_quarter": F.quarter,
        "calendar_semester": _semester,
        "calendar_year": F.year,
        "fiscal_quarter": to_fiscal(F.quarter),
        "fiscal_semester": to_fiscal(_semester),
        "fiscal_year": to_fiscal(F.year),
    }

"""Parsing of string fields into typed values, restricted to the formats allowed in feeds.

Spark's casts are too permissive (``2024`` as a date, ``1e3`` as an amount, tab padding), so every
conversion validates the format first. Values that cannot be parsed become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# Anchored with \z, because $ would also match before a trailing carriage return.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``M/d/yyyy`` date, returning null if it is invalid."""
    year_first = F.regexp_replace(text, MONTH_FIRST_DATE_PATTERN, "$3-$1-$2")
    normalized = F.when(text.rlike(ISO_DATE_PATTERN), text).when(
        text.rlike(MONTH_FIRST_DATE_PATTERN), year_first
    )
    return normalized.try_cast("date")


def parse(text: Column, data_type: DataType) -> Column:
    """Parse text as the given type. Decimals round half away from zero; overflow returns null."""
    match data_type:
        case StringType():
            return text
        case DateType():
            return parse_date(text)
        case IntegralType():
            return F.when(text.rlike(INTEGER_PATTERN), text).try_cast(
                data_type.simpleString()
            )
        case DecimalType():
            return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast(
                data_type.simpleString()
            )
    raise TypeError(f"no text format is defined for {data_type.simpleString()}")


def parse_or_fail(
    text: Column, data_type: DataType, name: str, max_length: int | None = None
) -> Column:
    """Like ``parse``, but fail the job if the text is invalid or longer than ``max_length``."""

    def build_error(reason: str) -> Column:
        return F.raise_error(F.concat(F.lit(f"{name} {reason}: "), text))

    parse_error = F.when(
        text.isNotNull(), build_error(f"is not a valid {data_type.simpleString()}")
    )
    value = F.coalesce(parse(text, data_type), parse_error)
    if max_length is None:
        return value
    length_error = build_error(f"is longer than {max_length} characters")
    return F.when(F.length(text) > max_length, length_error).otherwise(value)

"""Parse delimited lines into fields and map columns to a target schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starmill.functions.convert import parse, parse_or_fail
from starmill.operators.rules import first_violation


def with_columns_evaluated_once(
    df: DataFrame, new_cols: Mapping[str, Column], kept: Sequence[str] = ("*",)
) -> DataFrame:
    """Select the ``kept`` columns and add expensive ones, evaluating each only once per row.

    Predicate pushdown through a projection duplicates the projected expression wherever the filter
    references it. Spark cannot push such a filter below a generator, so the new columns are
    produced by a single-row generator.
    """
    new_cols_struct = F.struct(*(expr.alias(name) for name, expr in new_cols.items()))
    return df.select(*kept, F.inline(F.array(new_cols_struct)))


def split_fields(
    lines: DataFrame, line_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Split comma-separated lines into columns by position. Quotes are treated as literal text.

    Missing fields become empty strings, extra fields are ignored, and a null line yields nulls.
    """
    padded = F.concat(F.col(line_col), F.lit("," * len(field_names)))
    split_df = with_columns_evaluated_once(
        lines, {"_fields": F.split(padded, ",", len(field_names) + 1)}
    )
    field_exprs = (
        f"_fields[{index}] AS {name}" for index, name in enumerate(field_names)
    )
    return split_df.selectExpr("*", *field_exprs).drop("_fields")


def validate_records(
    lines: DataFrame, line_col: str, schema: StructType, width: int
) -> DataFrame:
    """Parse each line strictly against the schema and report its first validation error.

    Adds the schema's columns, ``error_kind`` (null for a valid line) and ``field_number``:

    * ``layout``: the line has the wrong number of fields or an embedded line break;
    * ``truncation``: a field is longer than ``width``;
    * ``conversion``: a trimmed field cannot be parsed as its declared type.

    String columns are kept as is, without trimming.
    """
    split_df = with_columns_evaluated_once(
        lines, {"_fields": F.split(line_col, ",", len(schema) + 1)}
    )
    raw_values = [F.get("_fields", index) for index in range(len(schema))]
    parsed_cols = {
        field.name: (
            raw
            if field.dataType == StringType()
            else parse(F.trim(raw), field.dataType)
        )
        for field, raw in zip(schema, raw_values)
    }
    first_too_wide = first_violation(
        {n: F.length(raw) > width for n, raw in enumerate(raw_values, 1)}
    )
    first_unparsed = first_violation(
        {n: F.isnull(name) for n, name in enumerate(schema.names, 1)}
    )
    has_line_break = F.col(line_col).contains("\r") | F.col(line_col).contains("\n")
    is_malformed = ~F.size("_fields").eqNullSafe(len(schema)) | has_line_break
    error_conditions = {
        "layout": F.col("_misshapen"),
        "truncation": F.isnotnull("_too_wide"),
        "conversion": first_unparsed.isNotNull(),
    }
    parsed_df = with_columns_evaluated_once(
        split_df,
        {**parsed_cols, "_misshapen": is_malformed, "_too_wide": first_too_wide},
    )
    return parsed_df.select(
        *lines.columns,
        *schema.names,
        first_violation(error_conditions).alias("error_kind"),
        F.when(~F.col("_misshapen"), F.coalesce("_too_wide", first_unparsed)).alias(
            "field_number"
        ),
    )


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source_cols: Mapping[str, str] | None = None,
    width: int | None = None,
) -> DataFrame:
    """Rename and cast columns to a target schema, failing the job on an invalid or lossy cast.

    ``source_cols`` maps target column names to input column names where they differ.
    ``width`` is the maximum length of any input or output string.
    """

    def convert_column(name: str) -> Column:
        source_col = (source_cols or {}).get(name, name)
        target_type = schema[name].dataType
        if target_type == StringType():
            return parse_or_fail(
                F.col(source_col).cast("string"), target_type, name, width
            )
        if df.schema[source_col].dataType == StringType():
            return parse_or_fail(F.trim(source_col), target_type, name, width)
        value = F.col(source_col).try_cast(target_type)
        cast_error = F.raise_error(f"{name} does not fit {target_type.simpleString()}")
        # A cast can silently drop decimals or the time of day, so check that the value round-trips.
        is_lossless = value.try_cast(df.schema[source_col].dataType).eqNullSafe(
            F.col(source_col)
        )
        return F.when(is_lossless, value).otherwise(cast_error)

    return df.select(*(convert_column(name).alias(name) for name in schema.names))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)

"""Validate tables against schema contracts: column names, types and not-null constraints."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.errors import SchemaMismatchError


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def diff_schemas(declared: StructType, actual: StructType) -> dict[str, str]:
    """Map each mismatched column to ``missing``, ``undeclared`` or ``wrong_type``.

    Column order and nullability are ignored.
    """
    declared_types = _column_types(declared)
    actual_types = _column_types(actual)
    differences = {}
    for name in declared_types | actual_types:
        if name not in actual_types:
            differences[name] = "missing"
        elif name not in declared_types:
            differences[name] = "undeclared"
        elif declared_types[name] != actual_types[name]:
            differences[name] = "wrong_type"
    return differences


def require_same_columns(declared: StructType, actual: StructType) -> None:
    """Raise ``SchemaMismatchError`` unless both schemas have the same column names and types."""
    if differences := diff_schemas(declared, actual):
        raise SchemaMismatchError(differences)


def build_contract_report(
    df: DataFrame, declared: StructType, required: Collection[str]
) -> DataFrame:
    """Report a ``verdict`` and null count for each declared or actual column in a single scan.

    The verdict is a ``diff_schemas`` result, ``has_nulls`` for a required column, or ``ok``.
    """
    declared_types = _column_types(declared)
    actual_types = _column_types(df.schema)
    differences = diff_schemas(declared, df.schema)

    def check_column(name: str) -> Column:
        null_count = (
            F.count("*") - F.count(name)
            if name in actual_types
            else F.lit(None).cast("bigint")
        )
        verdict = F.lit(differences.get(name, "ok"))
        if name in required and name not in differences:
            verdict = F.when(null_count > 0, "has_nulls").otherwise(verdict)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(declared_types.get(name)).cast("string").alias("declared_type"),
            F.lit(name in required).alias("required"),
            null_count.alias("null_count"),
            verdict.alias("verdict"),
        )

    findings = F.array(*map(check_column, declared_types | actual_types))
    return df.agg(findings.alias("findings")).select(F.inline("findings"))

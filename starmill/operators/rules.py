"""Row-level validation rules. Each rule maps a name to a condition that is true on violation.

A null condition is not a violation, so null values only fail rules that explicitly check for them.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]

ONE_CENT = Decimal("0.01")


def out_of_range(col_name: str, low, high) -> Column:
    """Flag values outside the inclusive bounds."""
    return ~F.col(col_name).between(low, high)


def earlier_than(col_name: str, reference_col: str) -> Column:
    """Flag dates that are earlier than ``reference_col``."""
    return F.col(col_name) < F.col(reference_col)


def differs_from(
    actual: Column, expected: Column, tolerance: Decimal = ONE_CENT
) -> Column:
    """Flag amounts that differ from the expected value by at least ``tolerance``."""
    return F.abs(actual - expected) >= F.lit(tolerance)


def any_violation(rules: Rules) -> Column:
    """Return whether a row violates any rule. The result is never null."""
    return F.coalesce(reduce(or_, rules.values()), F.lit(False))


def first_violation(rules: Mapping[str | int, Column]) -> Column:
    """Return the name of the first violated rule, or null. Later rules are not evaluated."""
    (name, condition), *remaining_rules = rules.items()
    result = F.when(condition, name)
    for name, condition in remaining_rules:
        result = result.when(condition, name)
    return result


def find_violating_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the invalid rows, with the names of all violated rules in ``failed_rules``."""
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    invalid_rows = df.filter(reduce(or_, rules.values()))
    return invalid_rows.withColumn("failed_rules", F.array_compact(failed_rules))


def count_violations(
    df: DataFrame, rules: Rules, example_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``test_name``, ``failure_count`` and ``details`` for each rule, using a single scan.

    ``details`` is JSON containing the ``example_cols`` of up to two failing rows.
    """

    def build_result(name: str, condition: Column) -> Column:
        details = (
            collect_examples(F.when(condition, F.struct(*example_cols)))
            if example_cols
            else F.lit(None)
        )
        return F.struct(
            F.lit(name).alias("test_name"),
            F.count_if(condition).alias("failure_count"),
            details.cast("string").alias("details"),
        )

    results = F.array(
        *(build_result(name, condition) for name, condition in rules.items())
    )
    return df.agg(results.alias("outcomes")).select(F.inline("outcomes"))


def collect_examples(record: Column) -> Column:
    """Aggregate non-null structs into a JSON string containing at most two examples."""
    record_json = F.to_json(record, {"ignoreNullFields": "false", "timeZone": "UTC"})
    examples = F.concat_ws(
        ",", F.min(record_json), F.nullif(F.max(record_json), F.min(record_json))
    )
    return F.when(
        examples != "", F.concat(F.lit('{"failing_rows":['), examples, F.lit("]}"))
    )

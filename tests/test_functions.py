import hashlib
import posixpath
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmill.functions import paths, times
from starmill.functions.calendar import calendar_attributes
from starmill.functions.convert import parse
from starmill.functions.keys import surrogate_key
from starmill.schemas import DATE, INT, STRING, UNIT_AMOUNT, columns
from starmill.session import create_literal_df
from tests.datasets import EDGE_CASE_AMOUNTS, EDGE_CASE_DATES, EDGE_CASE_INTEGERS
from tests.support import at, collect_tuples


def evaluate_expression(spark, expression, inputs, data_type=STRING) -> list:
    df = create_literal_df(spark, zip(inputs), columns(value=data_type))
    return [
        result for (result,) in collect_tuples(df.select(expression.alias("result")))
    ]


def plain_date(text: str) -> date | None:
    iso_match = re.fullmatch(r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)", text, re.ASCII)
    date_match = iso_match or re.fullmatch(
        r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})", text, re.ASCII
    )
    try:
        return date_match and date(*map(int, date_match.group("y", "m", "d")))
    except ValueError:
        return None


def plain_integer(text: str) -> int | None:
    is_int32 = (
        re.fullmatch(r"[+-]?\d+", text, re.ASCII) and -(2**31) <= int(text) < 2**31
    )
    return int(text) if is_int32 else None


def plain_amount(text: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII):
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**8 else None


DATE_LIKE_STRINGS = st.one_of(
    st.from_regex(r"[012][0-9]{3}-[01][0-9]-[0-3][0-9]", fullmatch=True),
    st.from_regex(r"[01]?[0-9]/[0-3]?[0-9]/[012][0-9]{3}", fullmatch=True),
    st.from_regex(r"[+-]?[0-9]{1,11}(\.[0-9]{0,4})?", fullmatch=True),
    st.text("0123456789+-./e \r", max_size=10),
)


@settings(max_examples=15, deadline=None, database=None)
@given(generated=st.lists(DATE_LIKE_STRINGS, min_size=40, max_size=60))
def test_parse_matches_python_reference(spark, generated):
    inputs = [*generated, *EDGE_CASE_DATES, *EDGE_CASE_INTEGERS, *EDGE_CASE_AMOUNTS]
    for data_type, reference_parser in [
        (DATE, plain_date),
        (INT, plain_integer),
        (UNIT_AMOUNT, plain_amount),
    ]:
        assert evaluate_expression(
            spark, parse(F.col("value"), data_type), inputs
        ) == list(map(reference_parser, inputs))


def test_surrogate_keys_hash_text_and_reserve_minus_one_for_unknown(spark):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    single_column_keys = evaluate_expression(
        spark, surrogate_key("value"), [None, "Unknown", "unknown", "-1", "", "é"]
    )
    assert single_column_keys == [
        "-1",
        "-1",
        md5("unknown"),
        md5("-1"),
        md5(""),
        md5("é"),
    ]
    composite_keys = evaluate_expression(
        spark, surrogate_key("value", "value"), [None, "a"]
    )
    assert composite_keys == [md5("Unknown-Unknown"), md5("a-a")]


def test_path_stem_matches_posixpath(spark):
    file_paths = [
        "a/b.csv",
        "a.x/b",
        "b.v2.bin",
        ".csv",
        "..a.b",
        "...",
        "a.",
        "a..",
        "é\n.csv",
        "a .c",
    ]
    expected = [posixpath.splitext(posixpath.basename(path))[0] for path in file_paths]
    assert evaluate_expression(spark, paths.stem("value"), file_paths) == expected


def test_archive_path_uses_utc_timestamp(spark):
    run_time = datetime.fromisoformat("2024-01-15T20:30:45-05:00")
    archive_paths = evaluate_expression(
        spark, paths.archive_path(paths.stem("value"), run_time), ["in/sales.txt"]
    )
    assert archive_paths == ["bronze/sales/2024/01/16/sales_20240116_013045.csv"]


def test_naive_datetime_is_treated_as_utc():
    assert times.to_utc(datetime(2025, 7, 1, 2)) == at("2025-07-01T02:00")


@pytest.mark.parametrize(
    ("start_month", "day", "expected"),
    [
        (7, date(2024, 6, 30), (2024, 4, 2)),
        (7, date(2024, 7, 1), (2025, 1, 1)),
        (1, date(2024, 12, 31), (2024, 4, 2)),
        (4, date(2024, 10, 31), (2025, 3, 2)),
    ],
)
def test_fiscal_year_is_labeled_by_end_year(spark, start_month, day, expected):
    attributes = calendar_attributes(start_month)
    fiscal_period_fns = (
        attributes[f"fiscal_{period}"] for period in ("year", "quarter", "semester")
    )
    actual = evaluate_expression(
        spark, F.array(*(fn(F.col("value")) for fn in fiscal_period_fns)), [day], DATE
    )
    assert actual == [expected]

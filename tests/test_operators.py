import random
import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmill.operators import cells
from starmill.operators.contracts import build_contract_report
from starmill.operators.dedup import keep_latest
from starmill.operators.fields import conform_to_schema
from starmill.operators.joins import (
    INLINE_ROWS,
    as_lookup,
    join_skewed,
    look_up,
    sized_for_join,
)
from starmill.operators.keys import count_by
from starmill.operators.key_filters import KeyBloomFilter, KeySet
from starmill.operators.ordering import (
    with_row_numbers,
    sort_with_salt,
    with_exclusive_prefix_sums,
)
from starmill.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    UNIT_AMOUNT,
    columns,
)
from starmill.session import create_literal_df
from tests.support import (
    actions_run,
    at,
    collect_multiset,
    get_max_partition_rows,
    get_physical_plan,
    collect_tuples,
    values,
)


@pytest.fixture
def skewed(spark, setting):
    """Return 6,000 rows, half with key 0, and disable auto-broadcast and partition coalescing."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(6000, numPartitions=20).selectExpr("id", "id * (id % 2) AS key")


def test_keep_latest_ranks_nulls_lowest_and_breaks_ties(spark):
    rows = [
        ("a", None, "z"),
        ("a", 1, "x"),
        ("a", 1, "y"),
        (None, None, None),
        (None, None, "n"),
    ]
    df = create_literal_df(spark, rows, columns(key=STRING, time=INT, note=STRING))
    latest_df = keep_latest(df, ["key"], ["time"], count_as="seen")
    assert collect_multiset(latest_df) == collect_multiset(
        [("a", 1, "y", 3), (None, None, "n", 2)]
    )


def test_rows_are_numbered_in_order_across_partitions(skewed):
    numbered_df = with_row_numbers(
        skewed.select("key"), "number", [F.desc("key")], start=10
    )
    assert collect_tuples(numbered_df) == list(
        enumerate(reversed(values(skewed, "key")), 10)
    )


def test_salted_sort_distributes_duplicate_keys_across_partitions(skewed):
    assert get_max_partition_rows(sort_with_salt(skewed.select("key"), ["key"])) < 1500


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot_key", [0, None])
def test_skewed_join_distributes_hot_key_and_matches_standard_join(
    spark, skewed, how, hot_key
):
    df = skewed.replace(0, hot_key, "key")
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS label")
    joined_df = join_skewed(
        df, lookup_df, "key", count_by(df, ["key"]), ["id"], how, 4999
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        df.join(lookup_df, "key", how)
    )
    assert get_max_partition_rows(joined_df) < 1500


def test_sized_for_join_broadcasts_only_within_row_limit(spark):
    df = spark.range(100)
    assert "Broadcast" in get_physical_plan(
        df.join(sized_for_join(df, 100, max_rows=100), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        df.join(sized_for_join(df, 100, max_rows=99), "id")
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(100, True), (99, False)])
def test_lookup_retains_all_rows_at_and_above_broadcast_limit(
    spark, skewed, limit, broadcast
):
    lookup_df = as_lookup(spark.range(100), max_rows=limit)
    joined_df = look_up(skewed, lookup_df, [("id", lookup_df)], max_broadcast=limit)
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast
    assert values(lookup_df, "id") == list(range(100))


@pytest.mark.parametrize("bucket_seconds", [1, 60, 10**9])
def test_exclusive_prefix_sums_match_python_reference(spark, bucket_seconds):
    rng = random.Random(1)
    rows = [
        (key, at("2025-01-01") + timedelta(milliseconds=offset), rng.randrange(100))
        for key in "ab"
        for offset in rng.sample(range(600_000), 80)
    ]
    events_df = create_literal_df(
        spark, rows, columns(key=STRING, time=TIMESTAMP, value=BIGINT)
    )
    assert collect_multiset(
        with_exclusive_prefix_sums(events_df, "key", "time", ["value"], bucket_seconds)
    ) == collect_multiset(
        (key, time, value, sum(v for k, t, v in rows if k == key and t < time))
        for key, time, value in rows
    )


def test_conform_to_schema_renames_columns_and_casts_to_and_from_strings(spark):
    source_schema = columns(Day=STRING, units=BIGINT, price=UNIT_AMOUNT, unused=INT)
    df = create_literal_df(
        spark, [(" 3/1/2015", 7, Decimal("1.50"), 0), (None,) * 4], source_schema
    )
    target_schema = columns(day=DATE, units=INT, price=STRING)
    conformed_df = conform_to_schema(df, target_schema, {"day": "Day"}, width=50)
    assert collect_tuples(conformed_df) == [
        (date(2015, 3, 1), 7, "1.50"),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    ("value", "source", "target", "problem"),
    [
        ("x" * 51, STRING, STRING, "is longer than 50"),
        ("1.5", STRING, INT, "is not a valid int"),
        (2**31, BIGINT, INT, "does not fit int"),
        (Decimal("3.70"), UNIT_AMOUNT, INT, "does not fit int"),
        (0.9, DOUBLE, INT, "does not fit int"),
        (1.005, DOUBLE, UNIT_AMOUNT, "does not fit decimal"),
    ],
)
def test_conform_to_schema_rejects_lossy_casts(spark, value, source, target, problem):
    df = create_literal_df(spark, [(value,)], columns(field=source))
    with pytest.raises(Exception, match=f"field {problem}"):
        conform_to_schema(df, columns(field=target), width=50).collect()


def test_contract_report_returns_first_matching_status_per_column(spark):
    actual_schema = columns(id=INT, note=STRING, units=STRING, extra=INT)
    declared_schema = columns(id=INT, note=STRING, units=INT, gone=DATE)
    report_df = build_contract_report(
        create_literal_df(spark, [(None,) * 4], actual_schema),
        declared_schema,
        ["id", "units"],
    )
    assert collect_tuples(report_df) == [
        ("id", "int", True, 1, "has_nulls"),
        ("note", "string", False, 1, "ok"),
        ("units", "int", True, 1, "wrong_type"),
        ("gone", "date", False, None, "missing"),
        ("extra", None, False, 1, "undeclared"),
    ]


def test_grand_total_is_distinct_from_null_member_and_can_be_ranked(spark):
    sales_df = create_literal_df(
        spark, [("a", 1), (None, 2), ("c", 4)], columns(name=STRING, sales=BIGINT)
    )
    rollup_df = cells.with_all_member(sales_df, "name", ["sales"])
    top_df = cells.top(rollup_df, 3, cells.ranking_order("sales", ["name"]), "rank")
    assert collect_tuples(top_df) == [
        (1, True, None, 7),
        (2, False, "c", 4),
        (3, False, None, 2),
    ]


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_key_set_splits_matched_and_unmatched_rows_with_or_without_broadcast(
    spark, max_broadcast
):
    df = spark.range(3000).selectExpr("'x' AS hash", "nullif(id, 3) AS id", "id AS row")
    key_set = KeySet(df.filter("row % 3 = 0").select("id"), max_broadcast)
    assert values(key_set.matching(df), "row") == [0, *range(6, 3000, 3)]
    assert values(key_set.others(df), "row") == [
        n for n in range(3000) if n % 3 or n == 3
    ]
    assert key_set.others(df).columns == df.columns


@pytest.mark.parametrize(("max_bytes", "strangers"), [(1 << 20, 0.01), (4096, 0.6)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, max_bytes, strangers
):
    candidates_df = KeyBloomFilter(spark.range(20_000), max_bytes).candidates(
        spark.range(40_000)
    )
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert candidates_df.filter("id >= 20000").count() < 20_000 * strangers


def test_key_set_shuffles_one_hash_per_key_to_build_bloom_filter(spark):
    key_set = KeySet(spark.range(300_000), max_broadcast=0)
    with actions_run(spark) as actions:
        plan = get_physical_plan(key_set.matching(spark.range(10)))
    assert not actions
    shuffled_columns = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", re.sub(r"#\w+", "", plan)
    )
    assert sorted(shuffled_columns) == ["_wanted_id", "hash", "id"]
    assert re.search(r"hashpartitioning\(pmod\(hash.*, 3\), REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("wanted", [[], [None], ["a", "", None, *["b"] * 5000]])
def test_bloom_filtered_key_set_handles_nulls_duplicates_and_empty_input(spark, wanted):
    schema = columns(key=STRING)
    input_keys = [None, None, "", "a", "a", "b", "c", "c"]
    key_set = KeySet(create_literal_df(spark, zip(wanted), schema), max_broadcast=0)
    df = create_literal_df(spark, zip(input_keys), schema)
    matched_keys = set(wanted) - {None}
    assert values(key_set.matching(df), "key") == [
        key for key in input_keys if key in matched_keys
    ]
    assert values(key_set.others(df), "key") == [
        key for key in input_keys if key not in matched_keys
    ]


@pytest.mark.parametrize(
    ("entries", "inlined"),
    [
        ([], True),
        ([("a", None)], True),
        ([("a", "1"), ("", "2"), (None, "3"), ("b", None)], True),
        ([("a", "1"), ("a", "2")], False),
        ([(str(n), "1") for n in range(INLINE_ROWS + 1)], False),
    ],
)
def test_inlined_lookup_matches_join(spark, entries, inlined):
    df = create_literal_df(
        spark, zip(["a", "a", "A", "a ", "", None, "b", "7"]), columns(key=STRING)
    )
    lookup_df = as_lookup(
        create_literal_df(spark, entries, columns(key=STRING, value=STRING))
    )
    result_df = look_up(df, lookup_df, [("key", lookup_df)], inline=True)
    assert ("Join" not in get_physical_plan(result_df)) == inlined
    assert collect_multiset(result_df) == collect_multiset(
        look_up(df, lookup_df, [("key", lookup_df)])
    )

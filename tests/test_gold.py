import hashlib
import json
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmill.errors import RunFailedError, UnexpectedHeaderError
from starmill.operators.fields import union_all
from starmill.plans import (
    dashboard,
    data_tests,
    gate,
    gold,
    marks,
    master_data,
    nightly,
    silver,
)
from starmill.sources.tables import TableVersion
from tests.support import (
    actions_run,
    at,
    collect_multiset,
    make_bronze_df,
    make_feed_line,
    count_scanned_files,
    interrupted_at,
    interrupted_writing,
    uri_to_path,
    get_physical_plan,
    write_file,
    write_master_files,
    make_silver_df,
    count_partition_reads,
    collect_tuples,
    values,
)

RUN_TIME = at("2025-07-01T02:00")
MD5_OF_ONE = hashlib.md5(b"1").hexdigest()


@pytest.mark.parametrize(
    ("lines", "error", "message"),
    [
        (["Region,R_ID", "North,1"], UnexpectedHeaderError, "Region,R_ID"),
        ([], UnexpectedHeaderError, "R_ID,Region"),
        (["R_ID,Region", "one,North"], RunFailedError, "one,North"),
        (["R_ID,Region", "1,North,East"], RunFailedError, "1,North,East"),
    ],
)
def test_invalid_master_file_leaves_all_lists_unchanged(
    warehouse, bucket, lines, error, message
):
    write_master_files(bucket)
    write_file(bucket, "region.csv", lines)
    with pytest.raises(error, match=message):
        master_data.load_master_lists(warehouse, str(bucket))
    assert not any(table.current().number for table in warehouse.master_lists.values())


def test_load_master_lists_overwrites_existing_lists(warehouse, bucket):
    write_master_files(bucket)
    master_data.load_master_lists(warehouse, str(bucket))
    write_file(
        bucket, "region.csv", '﻿R_ID,Region\r\n2,"Far, ""Cold"" North "\r\n'.encode()
    )
    master_data.load_master_lists(warehouse, str(bucket))
    assert collect_tuples(warehouse.master_lists["region"].read()) == [
        (2, 'Far, "Cold" North ')
    ]


def test_lookup_misses_get_unknown_key_and_are_logged(spark, warehouse, members):
    orders_df = make_silver_df(
        spark, make_feed_line("1"), make_feed_line("2", country="Nowhere")
    )
    gold.rebuild_gold(warehouse, orders_df, members, RUN_TIME)
    assert values(warehouse.fact.read(), "country_key") == ["-1", MD5_OF_ONE]
    warnings_df = warehouse.test_results.read().filter("status <> 'pass'")
    assert collect_tuples(warnings_df, "test_name", "status") == [
        ("lookup_misses_country", "warn")
    ]
    assert collect_multiset(
        dashboard.aggregate_revenue_by(dashboard.sales_from_gold(warehouse))
    ) == collect_multiset(
        dashboard.aggregate_revenue_by(dashboard.sales_from_silver(orders_df, members))
    )


def increment_member_codes(members):
    return members.withColumn("member_code", F.col("member_code") + 1)


def collect_order_countries(warehouse):
    return collect_multiset(
        dashboard.sales_from_gold(warehouse), "order_id", "country_name", "country_code"
    )


def test_rebuild_interrupted_at_any_write_leaves_published_gold_unchanged(
    spark, warehouse, members
):
    gold.rebuild_gold(
        warehouse, make_silver_df(spark, make_feed_line("1")), members, RUN_TIME
    )
    orders_df = make_silver_df(spark, make_feed_line("2"))
    previous_gold = gold.get_published_gold(warehouse)
    interruptions = [
        interrupted_at(table) for table in (warehouse.fact, warehouse.test_results)
    ]
    interruptions += map(
        interrupted_writing, (warehouse.fact, warehouse.dimensions["channel"])
    )
    for interruption in interruptions:
        with interruption:
            gold.rebuild_gold(
                warehouse, orders_df, increment_member_codes(members), RUN_TIME
            )
        assert gold.get_published_gold(warehouse) == previous_gold
    assert collect_order_countries(warehouse) == collect_multiset([("1", "Aland", 1)])


def test_incremental_update_merges_only_changed_orders_and_matches_rebuild(
    spark, warehouse, members
):
    def load_and_publish(day, lines, members_df=members, full_refresh=False):
        run_time = at(f"2025-07-0{day}")
        previous_version = warehouse.fact.current()
        warehouse.bronze.append(make_bronze_df(spark, *lines, day=f"2025-07-0{day}"))
        silver.load_silver(warehouse, run_time, full_refresh)
        gold.draft_gold_update(warehouse, members_df, run_time).publish()
        fact_version = warehouse.fact.current()
        rebuilt_df = gold.fact_rows(
            warehouse.silver.read(), gold.dimensions_of(members_df)
        )
        assert collect_multiset(fact_version.rows) == collect_multiset(rebuilt_df)
        return values(
            fact_version.only(lambda part: part not in previous_version.parts).rows,
            "order_id",
        )

    load_and_publish(
        1, [make_feed_line("kept", "2025-01-05"), make_feed_line("moved", "2025-02-05")]
    )
    assert load_and_publish(
        2, [make_feed_line("moved", "2025-03-05"), make_feed_line("new")]
    ) == ["moved", "new"]
    non_country_members_df = members.filter("list_name <> 'country'")
    assert load_and_publish(3, [], non_country_members_df) == ["kept", "moved", "new"]
    assert load_and_publish(4, [], non_country_members_df, full_refresh=True) == [
        "kept",
        "moved",
        "new",
    ]


def test_incremental_update_avoids_redundant_partition_reads(spark, warehouse, members):
    initial_lines = [
        make_feed_line("kept", "2025-01-05"),
        make_feed_line("moved", "2025-02-05"),
    ]
    warehouse.bronze.append(make_bronze_df(spark, *initial_lines))
    with actions_run(spark) as actions:
        nightly.update_star(warehouse, members, at("2025-06-30"))
    silver_version = warehouse.silver.current()
    fact_version = warehouse.fact.current()
    assert count_partition_reads(actions, silver_version) == {
        "2025-01-01": 1,
        "2025-02-01": 1,
    }
    assert not count_partition_reads(actions, fact_version)

    warehouse.bronze.append(
        make_bronze_df(spark, make_feed_line("moved", "2025-03-05", country="Nowhere"))
    )
    with actions_run(spark) as actions:
        nightly.update_star(warehouse, members, RUN_TIME)
    assert count_partition_reads(actions, silver_version) == {
        "2025-01-01": 1,
        "2025-02-01": 2,
    }
    assert count_partition_reads(actions, fact_version) == {"2025-02-01": 1}
    warnings_df = warehouse.test_results.read().filter("status <> 'pass'")
    assert collect_tuples(warnings_df, "test_name", "failure_count") == [
        ("lookup_misses_country", 1)
    ]


@pytest.mark.parametrize("max_folders", [1, 32])
def test_incremental_update_matches_rebuild_with_duplicates_and_nulls(
    spark, warehouse, members, tmp_path, monkeypatch, max_folders
):
    def load_batch(day, *lines):
        warehouse.bronze.append(make_bronze_df(spark, *lines))
        return silver.load_silver(warehouse, at(f"2025-07-0{day}")).records

    def publish_and_get_order_ids():
        gold.draft_gold_update(warehouse, members, RUN_TIME).publish()
        rebuilt_df = gold.fact_rows(
            warehouse.silver.read(), gold.dimensions_of(members)
        )
        assert collect_multiset(warehouse.fact.read()) == collect_multiset(rebuilt_df)
        return values(warehouse.fact.read(), "order_id")

    monkeypatch.setattr(TableVersion.gathered, "__defaults__", (max_folders,))
    orders_df = make_silver_df(
        spark, make_feed_line("a", "2025-01-05"), make_feed_line("b", "2025-02-05")
    )
    null_id_df = orders_df.withColumn("order_id", F.lit(None))
    null_date_df = make_silver_df(spark, make_feed_line("c")).withColumn(
        "order_date", F.lit(None)
    )
    union_all([orders_df, orders_df, null_id_df, null_date_df]).write.parquet(
        str(tmp_path / "theirs")
    )
    warehouse.silver.adopt(str(tmp_path / "theirs"))
    assert publish_and_get_order_ids() == [None, None, *"aabbc"]
    assert load_batch(1, make_feed_line("a", "2025-04-02")) == 1
    assert publish_and_get_order_ids() == [None, None, *"abbc"]
    assert (
        load_batch(
            2, make_feed_line("c", "2025-04-03"), make_feed_line("d", "2025-05-01")
        )
        == 2
    )
    assert publish_and_get_order_ids() == [None, None, *"abbcd"]
    assert load_batch(3, "junk") == 0
    assert publish_and_get_order_ids() == [None, None, *"abbcd"]
    assert (
        load_batch(4, make_feed_line("b", "2025-05-02"))
        == load_batch(5, make_feed_line("d", "2025-06-01"))
        == 1
    )
    assert publish_and_get_order_ids() == [None, None, *"abcd"]


def test_rebuild_uses_one_partition_per_silver_file_without_shuffle(
    spark, warehouse, members
):
    countries = ["Aland", "Nowhere", "Aland", "", "Aland"]
    lines = [
        make_feed_line(str(n), f"{n % 12 + 1}/15/2024", country=countries[n % 5])
        for n in range(60)
    ]
    orders_df = make_silver_df(spark, *lines)
    null_columns = dict.fromkeys(["order_id", "order_date", "country_raw"], F.lit(None))
    silver_df = warehouse.silver.replace(
        union_all([orders_df, orders_df, orders_df.withColumns(null_columns)])
    )
    silver_version = warehouse.silver.current()
    original_conf = spark.conf.getAll
    with actions_run(spark) as actions:
        fact_version = gold.rebuild_gold(
            warehouse, silver_version, members, RUN_TIME
        ).fact

    (written_df,) = (
        df for df in actions if count_partition_reads([df], silver_version)
    )
    assert "Exchange" not in get_physical_plan(written_df)
    assert written_df.rdd.getNumPartitions() == len(silver_df.inputFiles()) == 13
    assert spark.conf.getAll == original_conf
    expected_df = gold.with_totals(
        gold.join_dimensions(silver_df, gold.dimensions_of(members))
    )
    assert collect_multiset(fact_version.rows) == collect_multiset(
        expected_df, *fact_version.schema.names
    )
    for folder in fact_version.folders:
        (file,) = uri_to_path(folder).glob("*.parquet")
        keys = pq.ParquetFile(file).read()["country_key"].to_pylist()
        assert keys == sorted(keys)


def test_failed_update_leaves_gold_and_watermark_unchanged(spark, warehouse, members):
    warehouse.bronze.append(make_bronze_df(spark, make_feed_line("1")))
    nightly.update_star(warehouse, members, at("2025-06-30"))
    warehouse.bronze.append(make_bronze_df(spark, make_feed_line("2", "2025-05-01")))
    with interrupted_writing(warehouse.watermarks):
        nightly.update_star(warehouse, increment_member_codes(members), RUN_TIME)
    assert collect_order_countries(warehouse) == collect_multiset([("1", "Aland", 1)])
    assert marks.read_watermark(warehouse) == date(2025, 4, 1)
    for _ in range(2):
        nightly.update_star(warehouse, increment_member_codes(members), RUN_TIME)
    assert collect_order_countries(warehouse) == collect_multiset(
        [("1", "Aland", 2), ("2", "Aland", 2)]
    )


def test_fact_queries_prune_month_partitions(spark, warehouse, members):
    lines = [make_feed_line(str(month), f"2025-0{month}-15") for month in range(1, 5)]
    gold.rebuild_gold(warehouse, make_silver_df(spark, *lines), members, RUN_TIME)
    start_date = date(2025, 2, 16)
    end_date = date(2025, 3, 15)
    filtered_df = gold.read_fact(
        warehouse, start_date, end_date, country_key=[MD5_OF_ONE]
    )
    assert values(filtered_df, "order_id") == ["3"]
    assert f"EqualTo(country_key,{MD5_OF_ONE})" in get_physical_plan(filtered_df)

    warehouse.create_views("gold")
    query_dfs = [
        filtered_df,
        dashboard.slice_sales(
            dashboard.sales_from_gold(warehouse), start_date, end_date, {}
        ),
        dashboard.compute_chart_data(
            warehouse, start_date, end_date, {"country": ["Aland"]}
        ),
        spark.sql(
            "SELECT * FROM gold_fact_sales WHERE order_month < DATE '2025-03-01'"
        ),
    ]
    for df in query_dfs:
        assert count_scanned_files(df, warehouse.fact) == 2
        assert re.search(r"PartitionFilters: \[.*order_month", get_physical_plan(df))


def test_each_gold_data_test_detects_injected_violation(spark, warehouse, members):
    orders_df = make_silver_df(spark, make_feed_line())
    dimensions_df = gold.dimensions_of(members)
    fact_df = gold.fact_rows(orders_df, dimensions_df)
    assert data_tests.run_gold_tests(
        warehouse, fact_df, dimensions_df, orders_df, RUN_TIME
    ).passed

    invalid_values = {
        **{f"{name}_key": F.lit("orphan") for name in gold.LOOKUPS},
        "order_id": F.lit(None),
        "units_sold": F.lit(0),
        "unit_price": F.lit(-1),
        "ship_date": F.lit(date(2000, 1, 1)),
    }
    invalid_fact_df = fact_df.union(fact_df.withColumns(invalid_values))
    invalid_dimensions_df = dimensions_df.union(
        dimensions_df.withColumn("member_name", F.lit(None))
    )
    result = data_tests.run_gold_tests(
        warehouse, invalid_fact_df, invalid_dimensions_df, orders_df, RUN_TIME
    )
    assert len(result.failed) == 15
    assert warehouse.test_results.read().count() == 30


def test_silver_contract_check_reports_violating_columns(spark):
    orders_df = make_silver_df(spark, make_feed_line())
    assert data_tests.check_silver_contract(orders_df).passed
    with pytest.raises(RunFailedError, match="unit_cost"):
        data_tests.check_silver_contract(orders_df.drop("unit_cost")).raise_if_failed()


def test_quality_gate_rejects_invalid_load_without_blocking_valid_loads(
    spark, warehouse, members
):
    gold.rebuild_gold(
        warehouse,
        make_silver_df(spark, make_feed_line("1", units="1")),
        members,
        RUN_TIME,
    )
    load_dfs = [
        make_silver_df(
            spark,
            make_feed_line("1", units="5"),
            make_feed_line("2", price="-1"),
            file="bad.csv",
        ),
        make_silver_df(spark, make_feed_line("3", units="3"), file="good.csv"),
    ]
    for _ in range(2):
        report_df = gate.publish_valid_loads(
            warehouse, union_all(load_dfs), members, RUN_TIME
        )

    assert dict(collect_tuples(report_df, "source_file", "published")) == {
        "bad.csv": False,
        "good.csv": True,
    }
    assert collect_multiset(
        warehouse.fact.read(), "order_id", "units_sold"
    ) == collect_multiset([("1", 1), ("3", 3)])
    failure = warehouse.test_results.read().filter("status = 'fail'").first()
    (sample,) = json.loads(failure.details)["failing_rows"]
    assert (failure.test_name, failure.failure_count) == ("price_negative", 1)
    assert (sample["source_file"], sample["order_id"]) == ("bad.csv", "2")


def test_quality_gate_preserves_referential_integrity_when_member_codes_change(
    spark, warehouse, members
):
    existing_df = make_silver_df(
        spark, make_feed_line("1"), make_feed_line("lost", country="Nowhere")
    )
    gold.rebuild_gold(warehouse, existing_df, members, RUN_TIME)
    previous_gold = gold.get_published_gold(warehouse)
    invalid_df, valid_df = (
        make_silver_df(spark, make_feed_line("2", price=price)) for price in ("-1", "1")
    )
    gate.publish_valid_loads(
        warehouse, invalid_df, increment_member_codes(members), RUN_TIME
    )
    assert gold.get_published_gold(warehouse) == previous_gold
    gate.publish_valid_loads(
        warehouse, valid_df, increment_member_codes(members), RUN_TIME
    )
    expected = [("1", "Aland", 2), ("lost", "Unknown", -1), ("2", "Aland", 2)]
    assert collect_order_countries(warehouse) == collect_multiset(expected)

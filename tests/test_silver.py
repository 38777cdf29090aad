import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starmill.errors import RunFailedError, SchemaMismatchError
from starmill.operators.fields import union_all
from starmill.operators.incremental import EPOCH
from starmill.plans import feed, load_audits, marks, rejects, replay, silver
from starmill.queries.dataset import read_table
from tests.support import (
    at,
    collect_multiset,
    make_bronze_df,
    make_feed_line,
    interrupted_at,
    interrupted_writing,
    get_rewritten_partitions,
    make_silver_df,
    collect_tuples,
    values,
)

FIRST_RUN = at("2025-04-11T02:00")
SECOND_RUN = at("2025-04-21T02:00")


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse loaded through 10 April, with a second batch pending in bronze."""
    first_batch = [
        make_feed_line("old", "2025-04-01"),
        make_feed_line("changed", "2025-04-10"),
        "first junk",
    ]
    warehouse.bronze.append(make_bronze_df(spark, *first_batch))
    silver.load_silver(warehouse, FIRST_RUN)
    second_batch = [
        make_feed_line("changed", "2025-04-11", units="9"),
        make_feed_line("on the mark", "2025-04-10"),
        make_feed_line("new", "2025-04-20"),
        "second junk",
    ]
    warehouse.bronze.append(
        make_bronze_df(spark, *second_batch, day="2025-04-21", file="a/2.csv")
    )
    return warehouse


def assert_second_night_loaded(warehouse):
    expected_orders = [
        ("old", 2, FIRST_RUN),
        ("changed", 9, SECOND_RUN),
        ("new", 2, SECOND_RUN),
    ]
    assert collect_multiset(
        warehouse.silver.read(), "order_id", "units_sold", "loaded_at"
    ) == collect_multiset(expected_orders)
    assert values(warehouse.rejection_log.read(), "raw_data") == [
        "first junk",
        "second junk",
    ]
    assert marks.read_watermark(warehouse) == date(2025, 4, 20)


def test_rejection_reason_comes_from_first_failing_rule(spark):
    expected_reasons = {
        make_feed_line(" ", "never", "x"): "NULL or empty order_id",
        make_feed_line(
            "1", "2/30/2015", "x"
        ): "Invalid order_date format (expected DATE)",
        make_feed_line(
            units="1.5"
        ): "Invalid units_sold format (not parseable to INTEGER)",
        make_feed_line(units="0", price="x"): "units_sold must be greater than 0",
        make_feed_line(units="10001", price="x", cost="-1", ship_date="soon"): None,
    }
    validated_df = feed.validate_lines(make_bronze_df(spark, *expected_reasons))
    assert (
        dict(collect_tuples(validated_df, "raw_line", "rejection_reason"))
        == expected_reasons
    )


def test_staging_view_can_be_queried_by_name(spark):
    feed.publish_staging_view(make_bronze_df(spark, " North ,Aland"))
    fields_df = spark.sql(f"SELECT region_raw, category_raw FROM {feed.STAGING_VIEW}")
    assert collect_tuples(fields_df) == [(" North ", "")]


def test_watermark_defaults_to_epoch_and_is_tracked_per_source(warehouse):
    marks.set_watermark(warehouse, date(2025, 1, 2), FIRST_RUN, source="returns")
    assert marks.read_watermark(warehouse) == EPOCH
    marks.set_watermark(warehouse, date(2025, 3, 4), FIRST_RUN)
    assert marks.read_watermark(warehouse, "returns") == date(2025, 1, 2)


def test_load_selects_orders_after_watermark_and_is_idempotent(loaded):
    assert silver.load_silver(loaded, SECOND_RUN).records == 2
    assert silver.load_silver(loaded, at("2025-04-22")).records == 0
    assert_second_night_loaded(loaded)
    assert collect_tuples(
        loaded.load_log.read().orderBy("loaded_at"), "new_records", "new_mark"
    ) == [
        (2, date(2025, 4, 10)),
        (2, date(2025, 4, 20)),
        (0, date(2025, 4, 20)),
    ]


@pytest.mark.parametrize("full_refresh", [False, True])
def test_load_interrupted_at_any_write_preserves_previous_state(loaded, full_refresh):
    before = collect_multiset(loaded.silver.read()), collect_multiset(
        loaded.rejection_log.read()
    )
    for inject_failure in (interrupted_writing, interrupted_at):
        for table in (loaded.silver, loaded.rejection_log):
            with inject_failure(table):
                silver.load_silver(loaded, SECOND_RUN, full_refresh)
            assert (
                collect_multiset(loaded.silver.read()),
                collect_multiset(loaded.rejection_log.read()),
            ) == before
            assert marks.read_watermark(loaded) == date(2025, 4, 10)
    silver.load_silver(loaded, SECOND_RUN)
    assert_second_night_loaded(loaded)


def test_rerun_completes_load_interrupted_before_watermark_update(loaded):
    with interrupted_at(loaded.watermarks):
        silver.load_silver(loaded, SECOND_RUN)
    assert marks.read_watermark(loaded) == date(2025, 4, 10)
    silver.load_silver(loaded, SECOND_RUN)
    assert_second_night_loaded(loaded)


def test_upserting_latest_orders_rewrites_only_affected_partitions(
    spark, warehouse, sample_dir
):
    orders_df = (
        read_table(spark, sample_dir, "silver_orders")
        .dropna()
        .dropDuplicates(["order_id"])
    )
    stored_df = warehouse.silver.replace(orders_df)
    before = warehouse.silver.current()
    latest_df = stored_df.orderBy(F.desc("order_date"), "order_id")
    upserted_df = warehouse.silver.upsert(latest_df.limit(200), ["order_id"])
    affected_months = {
        str(day.replace(day=1)) for day in values(upserted_df, "order_date")
    }
    assert get_rewritten_partitions(before) == affected_months
    assert len(affected_months) < len(before.parts) / 5
    assert collect_multiset(warehouse.silver.read()) == collect_multiset(stored_df)


def test_write_audit_publish_blocks_load_until_quality_checks_pass(spark, loaded):
    unpriced_line = make_feed_line("unpriced", "2025-04-15", price="")
    loaded.bronze.append(make_bronze_df(spark, unpriced_line, day="2025-04-21"))
    with pytest.raises(RunFailedError, match="not_null_unit_price"):
        silver.load_silver(
            loaded, SECOND_RUN, policy=silver.LoadPolicy(test_first=True)
        )
    assert values(loaded.silver.read(), "order_id") == ["changed", "old"]
    silver.load_silver(
        loaded, SECOND_RUN, policy=silver.LoadPolicy(feed.STRICT_RULES, test_first=True)
    )
    assert values(loaded.silver.read(), "order_id") == ["changed", "new", "old"]


def test_full_refresh_ignores_watermark_and_never_lowers_it(loaded):
    marks.set_watermark(loaded, date(2030, 1, 1), FIRST_RUN)
    silver.load_silver(loaded, SECOND_RUN, full_refresh=True)
    assert values(loaded.silver.read(), "order_id") == [
        "changed",
        "new",
        "old",
        "on the mark",
    ]
    assert loaded.rejection_log.read().count() == 2
    assert marks.read_watermark(loaded) == date(2030, 1, 1)


def test_reload_from_earlier_watermark_backfills_skipped_orders(loaded):
    silver.load_silver(loaded, SECOND_RUN)
    report_df = silver.reload_from(loaded, date(2025, 4, 9), at("2025-04-22"))
    assert collect_multiset(report_df, "order_id", "action") == collect_multiset(
        [("changed", "updated"), ("new", "updated"), ("on the mark", "inserted")]
    )
    assert loaded.silver.read().count() == 4
    assert loaded.rejection_log.read().count() == 2
    assert marks.read_watermark(loaded) == date(2025, 4, 20)


def test_load_writes_nothing_on_schema_mismatch(spark, warehouse, tmp_path):
    external_path = str(tmp_path / "theirs")
    make_silver_df(spark, make_feed_line()).withColumn(
        "promo_code", F.lit("x")
    ).write.parquet(external_path)
    warehouse.silver.adopt(external_path)
    warehouse.bronze.append(make_bronze_df(spark, make_feed_line("2"), "junk"))
    with pytest.raises(SchemaMismatchError, match="promo_code"):
        silver.load_silver(warehouse, FIRST_RUN)
    assert warehouse.silver.current().number == 1
    assert (
        warehouse.rejection_log.current().number
        == warehouse.watermarks.current().number
        == 0
    )


def load_feeds(warehouse, run_time, **lines):
    """Load lines with per-feed watermarks and pre-publish checks, and return the load report."""
    day = run_time.date().isoformat()
    feed_dfs = (
        make_bronze_df(warehouse.spark, *lines[f], day=day, file=f"source/{f}/x")
        for f in lines
    )
    warehouse.bronze.append(union_all(feed_dfs))
    silver.load_silver(
        warehouse, run_time, policy=silver.LoadPolicy(per_feed=True, test_first=True)
    )
    return warehouse.feed_loads.read()


def test_each_feed_advances_its_own_watermark(warehouse):
    first_batch = {
        "fast": [make_feed_line("1", "2025-04-10")],
        "slow": [make_feed_line("2", "2025-04-01")],
    }
    load_feeds(warehouse, FIRST_RUN, **first_batch)
    second_batch = {
        "fast": [make_feed_line("3", "2025-04-05")],
        "slow": [make_feed_line("4", "2025-04-05")],
    }
    report_df = load_feeds(warehouse, SECOND_RUN, **second_batch)
    assert collect_multiset(
        report_df, "source_name", "batch_rows", "late_rows"
    ) == collect_multiset([("fast", 0, 1), ("slow", 1, 0)])
    assert collect_multiset(warehouse.feed_watermarks.read()) == collect_multiset(
        [("fast", date(2025, 4, 10), FIRST_RUN), ("slow", date(2025, 4, 5), SECOND_RUN)]
    )
    assert warehouse.silver.read().count() == 3


def test_only_failing_feed_is_quarantined_and_loads_once_corrected(warehouse):
    bad_feed_lines = [make_feed_line("fine"), make_feed_line("wrong", price="-1")]
    report_df = load_feeds(
        warehouse, FIRST_RUN, good=[make_feed_line("other")], bad=bad_feed_lines
    )
    assert collect_multiset(
        report_df, "source_name", "status", "new_mark"
    ) == collect_multiset(
        [("good", "published", date(2025, 4, 1)), ("bad", "held", EPOCH)]
    )
    assert values(warehouse.silver.read(), "order_id") == ["other"]
    ((alert_kind, source_name, message),) = collect_tuples(
        warehouse.alerts.read(), "alert_kind", "source_name", "message"
    )
    assert (alert_kind, source_name) == ("feed_held", "bad")
    assert (
        "unit_price_non_negative failed on 1 rows" in message
        and '"order_id":"wrong"' in message
    )

    report_df = load_feeds(warehouse, SECOND_RUN, bad=[make_feed_line("wrong")])
    assert collect_multiset(report_df, "source_name", "status") == collect_multiset(
        [("good", "empty"), ("bad", "published")]
    )
    assert values(warehouse.silver.read(), "order_id") == ["fine", "other", "wrong"]
    assert warehouse.held_lines.read().isEmpty()


def test_reject_history_deduplicates_only_appends_with_same_batch_id(spark, warehouse):
    for line, batch_id in [("a", None), ("b", None), ("c", "named"), ("c", "named")]:
        rejects.append_history(
            warehouse, make_bronze_df(spark, line), FIRST_RUN, batch_id
        )
    history = collect_multiset(warehouse.reject_history.read(), "reject_id", "raw_data")
    assert history == collect_multiset(enumerate("abc", 1))


def test_finds_all_superseded_lines_for_skewed_order_id(spark):
    lines_df = spark.range(50_000).select(
        F.lit("a/1.csv").alias("source_file"),
        F.lit(FIRST_RUN).alias("ingested_at"),
        F.least("id", F.lit(20_000)).alias("line_number"),
        F.lit(make_feed_line()).alias("raw_line"),
    )
    superseded_df = load_audits.find_superseded_lines(lines_df)
    assert values(superseded_df, "line_number") == [*range(20_000), *[20_000] * 29_999]


class TestReplay:
    START = date(2025, 4, 1)

    @pytest.fixture
    def expected(self, spark, warehouse):
        """Seed bronze with six random batches and simulate loading them sequentially in Python."""
        rng = random.Random(3)
        warehouse.silver.replace(
            make_silver_df(spark, make_feed_line("0", "2025-03-01"))
        )
        marks.set_watermark(warehouse, self.START, FIRST_RUN)
        stored_orders, watermark, log_rows, batch_dfs = (
            {"0": date(2025, 3, 1)},
            self.START,
            [],
            [],
        )
        for load_date in (self.START + timedelta(days=2 * n) for n in range(6)):
            records = [
                (str(rng.randrange(9)), load_date + timedelta(days=rng.randint(-3, 1)))
                for _ in range(7)
            ]
            lines = [make_feed_line(order_id, str(day)) for order_id, day in records]
            batch_dfs.append(make_bronze_df(spark, *lines, "junk", day=str(load_date)))
            latest_orders = dict(records)
            upserts = {
                order_id: day
                for order_id, day in latest_orders.items()
                if day > watermark
            }
            updated = len(upserts.keys() & stored_orders)
            new_watermark = max([watermark, *upserts.values()])
            late = len(latest_orders) - len(upserts)
            inserted = len(upserts) - updated
            log_rows.append(
                (load_date, watermark, new_watermark, 1, late, inserted, updated)
            )
            stored_orders, watermark = stored_orders | upserts, new_watermark
        warehouse.bronze.append(union_all(batch_dfs))
        return (
            collect_multiset(log_rows),
            collect_multiset(stored_orders.items()),
            watermark,
        )

    @staticmethod
    def outcome(warehouse):
        orders = collect_multiset(warehouse.silver.read(), "order_id", "order_date")
        return (
            collect_multiset(warehouse.replay_log.read()),
            orders,
            marks.read_watermark(warehouse),
        )

    def test_matches_sequential_daily_loads(self, warehouse, expected):
        replay.replay_loads(
            warehouse, SECOND_RUN, through=self.START + timedelta(days=3)
        )
        assert warehouse.replay_log.read().count() == 2
        replay.replay_loads(warehouse, SECOND_RUN)
        assert self.outcome(warehouse) == expected

    @pytest.mark.parametrize("table", ["silver", "watermarks"])
    def test_resumes_after_interruption(self, warehouse, expected, table):
        with interrupted_at(getattr(warehouse, table)):
            replay.replay_loads(warehouse, SECOND_RUN, days_per_commit=4)
        replay.replay_loads(warehouse, SECOND_RUN)
        assert self.outcome(warehouse) == expected
        assert values(warehouse.rejection_log.read(), "raw_data") == ["junk"] * 6

    def test_loads_lines_ingested_later_on_already_replayed_day(self, spark, warehouse):
        def append_bronze(ingested_at, *lines):
            warehouse.bronze.append(
                make_bronze_df(spark, *lines, f"junk {ingested_at}", day=ingested_at)
            )

        append_bronze("2025-04-05T08:00", make_feed_line("morning", "2025-04-04"))
        replay.replay_loads(warehouse, FIRST_RUN)
        append_bronze(
            "2025-04-05T20:00",
            make_feed_line("evening", "2025-04-05"),
            make_feed_line("late"),
        )
        append_bronze("2025-04-06T08:00", make_feed_line("next day", "2025-04-06"))
        log_df = replay.replay_loads(warehouse, FIRST_RUN).orderBy("load_day")
        assert collect_tuples(log_df, "rejected", "late", "inserted") == [
            (2, 1, 2),
            (1, 0, 1),
        ]

        assert silver.load_silver(warehouse, SECOND_RUN).records == 0
        assert values(warehouse.silver.read(), "order_id") == [
            "evening",
            "morning",
            "next day",
        ]
        assert warehouse.rejection_log.read().count() == 3

from datetime import date
from decimal import Decimal

import pytest

from starmill import schemas
from starmill.plans import bronze
from starmill.session import create_literal_df
from starmill.streaming import files, monitors, orders
from starmill.streaming.runner import read_landing_stream
from tests.support import (
    at,
    collect_multiset,
    make_bronze_df,
    make_feed_line,
    interrupted_at,
    interrupted_writing,
    write_file,
    get_rewritten_partitions,
    collect_tuples,
    values,
)

APRIL, MAY = date(2025, 4, 1), date(2025, 5, 1)


@pytest.fixture
def deliver(spark, bucket):
    """Provide a function that appends one landing file and returns a stream over all files."""

    def append_landing_file(df):
        df.coalesce(1).write.mode("append").parquet(str(bucket))
        return read_landing_stream(spark, str(bucket), df.schema, files_per_batch=1)

    return append_landing_file


def test_files_load_exactly_once_across_restarts_and_duplicate_notifications(
    warehouse, bucket
):
    write_file(bucket, "source/a/_sales.csv", ["a", "b"])
    for _ in range(2):
        files.write_arrival_notifications(warehouse, str(bucket))
    with interrupted_at(warehouse.bronze):
        files.start_file_ingest(warehouse).awaitTermination()

    write_file(bucket, "source/b/_sales.csv", ["c"], modified="2001-01-01")
    files.write_arrival_notifications(warehouse, str(bucket))
    files.start_file_ingest(warehouse).awaitTermination()
    lines = collect_multiset(warehouse.bronze.read(), "line_number", "raw_line")
    assert lines == collect_multiset([(1, "a"), (2, "b"), (1, "c")])


def run_file_ingest(warehouse, bucket=None, **options):
    """Write notifications for the bucket if given, run ingestion and return raw bronze lines."""
    if bucket:
        files.write_arrival_notifications(warehouse, str(bucket))
    files.start_file_ingest(warehouse, **options).awaitTermination()
    return values(warehouse.bronze.read(), "raw_line")


def test_files_modified_or_deleted_after_notification_do_not_block_ingestion(
    warehouse, bucket
):
    for name, content in {"growing": b"one\ntw", "gone": b"x", "good": b"good"}.items():
        write_file(bucket, f"source/a/{name}.csv", content)
    files.write_arrival_notifications(warehouse, str(bucket))
    write_file(bucket, "source/a/growing.csv", b"one\ntwo\nthree\n")
    (bucket / "source/a/gone.csv").unlink()
    assert run_file_ingest(warehouse) == ["good"]
    assert values(bronze.get_skipped_files(warehouse), "problem") == [
        "changed",
        "missing",
    ]
    assert run_file_ingest(warehouse, bucket) == ["good", "one", "three", "two"]


def test_redelivered_file_is_reingested_and_updates_orders(warehouse, bucket):
    options = {"by_delivery_time": True, "keep_orders": True}
    write_file(bucket, "source/a/sales.csv", [make_feed_line("1"), make_feed_line("2")])
    run_file_ingest(warehouse, bucket, **options)
    write_file(
        bucket,
        "source/a/sales.csv",
        [make_feed_line("1", units="7"), "junk"],
        "2025-06-26",
    )
    with interrupted_at(warehouse.live_orders):
        run_file_ingest(warehouse, bucket, **options)
    assert len(run_file_ingest(warehouse, bucket, **options)) == 4
    assert collect_multiset(
        warehouse.live_orders.read(), "order_id", "units_sold"
    ) == collect_multiset([("1", 7), ("2", 2)])
    assert values(warehouse.live_rejects.read(), "raw_data") == ["junk"]


def test_file_stream_starts_without_notifications(warehouse):
    files.start_file_ingest(warehouse).awaitTermination()
    assert warehouse.bronze.read().isEmpty()


def test_out_of_order_or_invalid_lines_do_not_overwrite_orders(
    spark, warehouse, deliver
):
    deliver(make_bronze_df(spark, make_feed_line(units="5"), day="2025-05-02"))
    deliver(make_bronze_df(spark, make_feed_line(units="1"), day="2025-04-02"))
    stream_df = deliver(
        make_bronze_df(spark, make_feed_line(units="0"), day="2025-06-02")
    )
    orders.start_order_stream(warehouse, stream_df).awaitTermination()
    assert values(warehouse.live_orders.read(), "units_sold") == [5]


@pytest.mark.parametrize("table", ["live_orders", "live_totals", "live_revenue"])
def test_correction_updates_revenue_exactly_once_after_restart(
    spark, warehouse, members, deliver, table
):
    def run_stream(stream_df):
        orders.start_order_stream(warehouse, stream_df, members).awaitTermination()

    run_stream(
        deliver(
            make_bronze_df(
                spark, make_feed_line("moved"), make_feed_line("unpriced", price="")
            )
        )
    )
    assert collect_tuples(warehouse.live_revenue.read()) == [
        (APRIL, "Shop", 2, 4, Decimal(20))
    ]

    correction = make_feed_line("moved", "2025-05-01", "3", channel="Post")
    stream_df = deliver(make_bronze_df(spark, correction, "junk", day="2025-05-02"))
    with interrupted_writing(getattr(warehouse, table)):
        run_stream(stream_df)
    assert values(warehouse.live_orders.read(), "order_date") == [APRIL, APRIL]
    run_stream(stream_df)
    assert collect_multiset(warehouse.live_revenue.read()) == collect_multiset(
        [(APRIL, "Shop", 1, 2, None), (MAY, "Unknown", 1, 3, Decimal(30))]
    )
    assert values(warehouse.live_rejects.read(), "raw_data") == ["junk"]


def test_micro_batch_rewrites_only_affected_partitions_and_is_idempotent(
    spark, warehouse, members
):
    first_batch_df = make_bronze_df(
        spark, make_feed_line("april"), make_feed_line("may", "2025-05-01"), "junk"
    )
    orders.apply_lines(warehouse, first_batch_df, 0, members)
    before = warehouse.live_orders.current()
    second_batch_df = make_bronze_df(
        spark, make_feed_line("may", "2025-05-01", "3"), "junk", day="2025-05-02"
    )
    for _ in range(2):
        orders.apply_lines(warehouse, second_batch_df, 1, members)
    assert get_rewritten_partitions(before) == {str(MAY)}
    assert collect_multiset(warehouse.live_revenue.read()) == collect_multiset(
        [(APRIL, "Shop", 1, 2, Decimal(20)), (MAY, "Shop", 1, 3, Decimal(30))]
    )
    assert warehouse.live_rejects.read().count() == 2


def test_line_monitor_recovers_after_restart_without_double_counting(
    spark, warehouse, deliver
):
    stream_df = deliver(make_bronze_df(spark, make_feed_line(), file=None))
    monitors.start_line_monitor(warehouse, stream_df).awaitTermination()
    deliver(make_bronze_df(spark, make_feed_line(), make_feed_line(), file=None))
    with interrupted_at(warehouse.line_outcomes):
        monitors.start_line_monitor(warehouse, stream_df).awaitTermination()
    monitors.start_line_monitor(warehouse, stream_df).awaitTermination()
    assert collect_tuples(warehouse.line_outcomes.read()) == [
        (None, date(2025, 4, 2), "accepted", 3)
    ]


def test_alert_is_raised_on_fourth_distinct_failure(spark, warehouse, deliver):
    def process_failures(*minutes):
        start_times = [at(f"2025-06-01T02:0{minute}") for minute in minutes]
        rows = [
            ("id", "run", "a", "run_gold", "failed", start, None, None, 0)
            for start in start_times
        ]
        stream_df = deliver(create_literal_df(spark, rows, schemas.TASK_RUNS))
        monitors.start_failure_alerts(warehouse, stream_df).awaitTermination()
        return values(warehouse.failure_alerts.read(), "failed_attempts")

    assert process_failures(3, 2, 2, 4) == []
    assert process_failures(2, 1) == [4]
    assert process_failures(5) == [5]

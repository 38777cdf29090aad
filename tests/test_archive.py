import hashlib
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmill import Warehouse
from starmill.errors import RunFailedError
from starmill.plans import archive, bronze
from tests.support import (
    at,
    collect_multiset,
    interrupted_at,
    write_file,
    collect_tuples,
    values,
)

RUN_TIME = at("2025-07-01T02:00")
CUTOFF = at("2025-06-24")


def current_archive_path(stem: str) -> str:
    return f"bronze/sales/2025/07/01/{stem}_20250701_020000.csv"


def previous_archive_path(stem: str) -> str:
    return f"bronze/sales/2025/06/20/{stem}_20250620_020000.csv"


def read_archived_files(bucket: Path) -> dict[str, bytes]:
    files = (file for file in (bucket / "bronze").rglob("*") if file.is_file())
    return {str(file.relative_to(bucket)): file.read_bytes() for file in files}


@pytest.fixture
def warehouse(spark, tmp_path, bucket):
    return Warehouse(spark, str(tmp_path / "warehouse"), archive_root=str(bucket))


def test_new_files_are_copied_byte_for_byte_and_logged(warehouse, bucket):
    write_file(bucket, "source/a/old.csv", b"old", modified="2025-06-23T23:59:59")
    write_file(
        bucket, "source/a/sub/at cut-off.v2.bin", b"\x00\xff\r\n", modified="2025-06-24"
    )
    write_file(bucket, "source/b/.empty", b"")

    run = archive.archive_new_files(warehouse, str(bucket), "source/", CUTOFF, RUN_TIME)

    run.raise_if_failed()
    expected_files = {
        current_archive_path("at cut-off.v2"): b"\x00\xff\r\n",
        current_archive_path(".empty"): b"",
    }
    assert read_archived_files(bucket) == expected_files
    assert collect_multiset(
        warehouse.file_log.read(), "bronze_path", "checksum_sha256", "ingested_at"
    ) == collect_multiset(
        (path, hashlib.sha256(content).hexdigest(), RUN_TIME)
        for path, content in expected_files.items()
    )
    assert collect_tuples(run.summary()) == [(2, 4, (), "success")]


def test_failed_files_are_reported_without_blocking_other_files(warehouse, bucket):
    for path in ["a/same.csv", "b/same.csv", "a/taken.csv", "a/blocked.csv"]:
        write_file(bucket, f"source/{path}", path.encode())
    write_file(bucket, current_archive_path("taken"), b"kept")
    (bucket / current_archive_path("blocked")).mkdir()

    run = archive.archive_new_files(warehouse, str(bucket), "source/", CUTOFF, RUN_TIME)

    assert read_archived_files(bucket) == {
        current_archive_path("same"): b"a/same.csv",
        current_archive_path("taken"): b"kept",
    }
    failed_paths = ("source/a/blocked.csv", "source/a/taken.csv", "source/b/same.csv")
    assert collect_tuples(run.summary()) == [(1, 10, failed_paths, "failed")]
    with pytest.raises(RunFailedError, match="3 files .*source/b/same.csv"):
        run.raise_if_failed()


def test_resume_copies_only_files_without_an_intact_copy(spark, warehouse, bucket):
    for stem in ["intact", "damaged", "half"]:
        write_file(bucket, f"source/a/{stem}.csv", b"whole", modified="2025-01-01")
    write_file(bucket, previous_archive_path("intact"), b"whole")
    write_file(bucket, previous_archive_path("damaged"), b"wh0le")
    write_file(bucket, "bronze/sales/2025/07/01/_left-by-a-stop.partial", b"wh")
    files_before = read_archived_files(bucket)

    actions_df, _ = archive.resume_archiving(
        warehouse, str(bucket), "source/", RUN_TIME
    )
    assert values(actions_df, "action") == ["copied", "copied", "skipped"]
    assert read_archived_files(bucket) == files_before | {
        current_archive_path("damaged"): b"whole",
        current_archive_path("half"): b"whole",
    }

    actions_df, _ = archive.resume_archiving(
        warehouse, str(bucket), "source/", RUN_TIME
    )
    assert values(actions_df, "action") == ["skipped"] * 3
    assert values(warehouse.file_log.read(), "bronze_path") == [
        current_archive_path("damaged"),
        current_archive_path("half"),
    ]
    verification_df = archive.verify_archive(spark, str(bucket), "source/", str(bucket))
    assert values(verification_df, "verdict") == ["match", "match", "match", "mismatch"]


def test_bronze_loads_each_file_once_and_reports_undecodable_files(warehouse, bucket):
    write_file(bucket, previous_archive_path("first"), ["a", "b"])
    # Deliberately not UTF-8.
    write_file(bucket, previous_archive_path("binary"), b"\xff")
    assert bronze.load_archive(warehouse) == 2
    write_file(bucket, current_archive_path("second"), ["c"])
    assert bronze.load_archive(warehouse) == 1
    assert bronze.load_archive(warehouse) == 0
    assert values(warehouse.bronze.read(), "raw_line") == ["a", "b", "c"]
    assert values(bronze.get_skipped_files(warehouse), "source_file") == [
        previous_archive_path("binary")
    ]


def test_interrupted_bronze_load_recovers_on_next_run(warehouse, bucket):
    write_file(bucket, previous_archive_path("first"), ["a"])
    with interrupted_at(warehouse.bronze):
        bronze.load_archive(warehouse)
    write_file(bucket, current_archive_path("second"), ["b"])
    bronze.load_archive(warehouse)
    assert values(warehouse.bronze.read(), "raw_line") == ["a", "b"]


def test_moved_archive_is_not_reloaded(spark, warehouse, bucket, tmp_path):
    write_file(bucket, previous_archive_path("first"), ["a"])
    bronze.load_archive(warehouse)
    new_archive_root = shutil.copytree(
        bucket, tmp_path / "moved", copy_function=shutil.copy
    )
    assert (
        bronze.load_archive(Warehouse(spark, warehouse.root, str(new_archive_root)))
        == 0
    )


def test_file_modified_during_load_is_skipped_until_next_run(
    warehouse, bucket, monkeypatch
):
    write_file(bucket, previous_archive_path("steady"), ["a"])
    write_file(bucket, previous_archive_path("restless"), ["b"])
    original_read_lines = bronze.read_lines

    def modify_then_read(*args, **kwargs):
        write_file(
            bucket, previous_archive_path("restless"), ["c"], modified="2025-06-26"
        )
        return original_read_lines(*args, **kwargs)

    monkeypatch.setattr(bronze, "read_lines", modify_then_read)
    assert bronze.load_archive(warehouse) == 1
    assert values(bronze.get_skipped_files(warehouse), "problem") == ["changed"]
    assert bronze.load_archive(warehouse) == 1
    assert values(warehouse.bronze.read(), "raw_line") == ["a", "c"]


def test_file_pairs_for_skewed_stem_are_distributed_across_partitions(
    spark, bucket, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for i in range(30):
        write_file(bucket, f"source/{i}/sales.csv", [str(i)])
        write_file(bucket, f"bronze/sales/sales_20250620_{i:06}.csv", [str(i + 1)])
    archive_args = spark, str(bucket), "source/", str(bucket)
    pairs_df = archive.verify_archive(*archive_args, files_per_block=4)
    actual = collect_tuples(
        pairs_df.select("source_path", "bronze_path", "verdict", F.spark_partition_id())
    )
    assert len({row[:2] for row in actual}) == 900
    assert collect_multiset(row[2] for row in actual) == {"match": 29, "mismatch": 871}
    assert max(collect_multiset(row[3] for row in actual).values()) < 300
    assert values(archive.find_unarchived_files(*archive_args), "path") == [
        "source/0/sales.csv"
    ]

"""Queries over the legacy extracts: one full export, and the same orders split into six regions."""

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.plans import extracts
from starmill.queries.dataset import read_table, create_temp_warehouse

FULL_EXPORT = ["all"]
REGIONS = ["r1", "r2", "r3", "r4", "r5", "r6"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_lines")


def legacy_file_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the full export's fields unchanged to a delimited output and return its rows."""
    warehouse = create_temp_warehouse(spark)
    lines = _lines(spark, data_dir)
    return extracts.copy_files(warehouse, lines, FULL_EXPORT, "full_copy").rows


def legacy_merge_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the first two regions into one delimited output, sorted by all fields as strings."""
    warehouse = create_temp_warehouse(spark)
    lines = _lines(spark, data_dir)
    return extracts.merge_sorted(warehouse, lines, ["r1", "r2"], "merged").rows


def legacy_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load regions 3 and 4 into a typed table with strict validation and return the table."""
    warehouse = create_temp_warehouse(spark)
    lines = _lines(spark, data_dir)
    return extracts.load_table(warehouse, lines, ["r3", "r4"], "regional").rows


def legacy_combine_files_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the files for regions 1 and 2 with the stored table for regions 3 and 4."""
    warehouse = create_temp_warehouse(spark)
    lines = _lines(spark, data_dir)
    regional_orders = extracts.load_table(
        warehouse, lines, ["r3", "r4"], "regional"
    ).rows
    return extracts.combine(
        warehouse, lines, ["r1", "r2"], [(regional_orders, {})], "combined"
    ).rows


def legacy_history_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the full export's orders to the current fact schema, mapping codes to keys."""
    warehouse = create_temp_warehouse(spark)
    lines = _lines(spark, data_dir)
    members = read_table(spark, data_dir, "master_members")
    return extracts.migrate_history(warehouse, lines, FULL_EXPORT, members).rows


def legacy_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract line that fails strict validation, with its first error."""
    return extracts.bad_lines(
        extracts.check_lines(_lines(spark, data_dir), [], schemas.EXTRACT)
    )


def legacy_extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines whose counts differ between the full export and the regional exports."""
    return extracts.reconcile(_lines(spark, data_dir), FULL_EXPORT, REGIONS)

"""The six manually maintained master lists used to build the dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schemas
from starmill.errors import MissingInputError, RunFailedError
from starmill.functions.convert import parse
from starmill.functions.keys import UNKNOWN_CODE, UNKNOWN_NAME
from starmill.operators.fields import union_all
from starmill.operators.keys import count_by, find_duplicate_keys
from starmill.operators.rules import first_violation
from starmill.plans.data_tests import DIMENSIONS_REQUIRING_NAME
from starmill.session import create_literal_df, run_concurrently
from starmill.sources.delimited import read_quoted_csv
from starmill.sources.tables import TableVersion, current, publish
from starmill.warehouse import Warehouse

# Expected CSV header for each list: (code column, name column).
HEADERS = {
    "branch": ("B_ID", "B_Name"),
    "category": ("C_ID", "C_Name"),
    "channel": ("S_ID", "S_Channel"),
    "country": ("C_ID", "Country"),
    "product": ("I_ID", "I_Type"),
    "region": ("R_ID", "Region"),
}


def get_list_path(folder: str, name: str) -> str:
    """Return the path of a list's CSV file in a master data folder."""
    return f"{folder}/{name}.csv"


def read_list(
    spark: SparkSession, folder: str, name: str, max_length: int | None = None
) -> DataFrame:
    """Read a list's typed records with their raw text and first error, as for extract lines.

    Setting ``max_length`` enables strict validation: longer names and missing codes are errors too.
    Line numbers are null because a quoted record may span multiple lines.
    """
    path = get_list_path(folder, name)
    records = read_quoted_csv(spark, path, HEADERS[name]).toDF(
        "code", "member_name", "malformed"
    )
    code = parse(F.trim("code"), schemas.INT)
    is_malformed = F.isnotnull("malformed")
    name_too_long = F.length("member_name") > max_length if max_length else F.lit(False)
    has_invalid_code = (
        code.isNull() if max_length else code.isNull() & F.isnotnull("code")
    )
    violations = {
        "layout": is_malformed,
        "truncation": name_too_long,
        "conversion": has_invalid_code,
    }
    raw_text = F.array_join(F.array("code", "member_name"), ",", "")
    return records.select(
        F.lit(path).alias("file_path"),
        F.lit(None).cast("bigint").alias("line_number"),
        first_violation(violations).alias("error_kind"),
        F.when(
            ~is_malformed, first_violation({2: name_too_long, 1: has_invalid_code})
        ).alias("field_number"),
        F.coalesce("malformed", raw_text).alias("raw_line"),
        code.alias("member_code"),
        "member_name",
    )


def load_master_lists(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the six master list tables with a folder's files, as is, and return their union.

    An unexpected header, a malformed record or an unparseable code in any file leaves all six
    tables unchanged.
    """

    def draft_list(name: str) -> TableVersion:
        records = read_list(warehouse.spark, folder, name)
        if bad_record := records.filter(F.isnotnull("error_kind")).first():
            raise RunFailedError(
                f"{bad_record.file_path} has a {bad_record.error_kind} error in: {bad_record.raw_line}"
            )
        return warehouse.master_lists[name].draft(
            records.select(*schemas.MASTER_LIST.names)
        )

    publish(
        *run_concurrently(
            warehouse.spark, *(partial(draft_list, name) for name in HEADERS)
        )
    )
    return read_members(warehouse)


def read_members(warehouse: Warehouse) -> DataFrame:
    """Return the union of the six master list tables, tagged with ``list_name``."""
    versions = dict(
        zip(warehouse.master_lists, current(*warehouse.master_lists.values()))
    )
    if missing := [name for name, version in versions.items() if not version.number]:
        raise MissingInputError(f"master lists were never loaded: {', '.join(missing)}")
    return union_all(
        version.rows.select(F.lit(name).alias("list_name"), "*")
        for name, version in versions.items()
    )


def apply_revisions(members: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the master lists, fully replacing each list that appears in ``revisions``."""
    revised_lists = revisions.select("list_name").distinct()
    return members.join(revised_lists, "list_name", "left_anti").unionByName(revisions)


def set_aside_nameless(warehouse: Warehouse, members: DataFrame) -> DataFrame:
    """Quarantine members missing a required name for the list maintainers, and return the rest.

    No order can match such a member, so excluding it does not change any key.
    """
    member_key = ["list_name", "member_code"]
    requires_name = F.col("list_name").isin(*DIMENSIONS_REQUIRING_NAME) & (
        F.col("member_code") != UNKNOWN_CODE
    )
    min_name = F.min("member_name").alias("member_name")
    names = members.filter(requires_name).groupBy(*member_key).agg(min_name)
    quarantined = warehouse.nameless_members.replace(
        names.filter(F.isnull("member_name"))
    )
    return members.join(quarantined, member_key, "left_anti")


def check_lists(members: DataFrame) -> DataFrame:
    """Report whether each list has an Unknown member and unique, non-null codes.

    A name shared by multiple codes is reported but does not fail the check.
    """
    is_unknown_name = F.col("member_name").eqNullSafe(UNKNOWN_NAME)
    list_stats = members.groupBy("list_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_unknown_name).alias("member_count"),
        F.bool_or(is_unknown_name | (F.col("member_code") == UNKNOWN_CODE)).alias(
            "has_unknown"
        ),
        F.count_if(F.isnull("member_code")).alias("null_codes"),
    )
    duplicate_codes = find_duplicate_keys(members, ["list_name", "member_code"])
    distinct_members = (
        members.withColumn("member_name", F.trim("member_name")).dropna().distinct()
    )
    duplicate_names = find_duplicate_keys(
        distinct_members, ["list_name", "member_name"]
    )
    expected_lists = create_literal_df(
        members.sparkSession, zip(HEADERS), schemas.columns(list_name=schemas.STRING)
    )
    passed = (
        F.col("has_unknown")
        & (F.col("null_codes") == 0)
        & (F.col("repeated_codes") == 0)
    )
    return (
        expected_lists.join(list_stats, "list_name", "left")
        .join(
            count_by(duplicate_codes, ["list_name"], "repeated_codes"),
            "list_name",
            "left",
        )
        .join(
            count_by(duplicate_names, ["list_name"], "repeated_names"),
            "list_name",
            "left",
        )
        .fillna(0)
        .fillna(False)
        .withColumn("passed", passed)
    )

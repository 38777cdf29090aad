"""Path conventions for delivered files and their archive copies."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions.times import to_utc

SOURCE_PREFIX = "source/"
ARCHIVE_PREFIX = "bronze/sales/"
FEED_SUFFIX = ".csv"
ARCHIVE_TIMESTAMP_PATTERN = r"_[0-9]{8}_[0-9]{6}\.csv\z"


def feed_name(path: Column | str) -> Column:
    """Extract the feed name, which is the first segment of the path."""
    return F.substring_index(path, "/", 1)


def strip_prefix_dirs(path_col: str, prefix: str) -> Column:
    """Strip the directory part of ``prefix`` from a path that starts with it."""
    return F.substr(F.col(path_col), F.lit(prefix.rfind("/") + 2))


def feed_name_after_prefix(path_col: str, prefix: str) -> Column:
    """Extract the feed name from a path, skipping the directory part of ``prefix`` if present."""
    prefix_dirs = prefix[: prefix.rfind("/") + 1]
    has_prefix = F.col(path_col).startswith(prefix_dirs)
    return feed_name(
        F.when(has_prefix, strip_prefix_dirs(path_col, prefix)).otherwise(
            F.col(path_col)
        )
    )


def stem(path_col: str) -> Column:
    """Return the file name without its extension. Leading dots do not start an extension."""
    return F.regexp_replace(
        F.substring_index(path_col, "/", -1), r"(?s)\A(\.*+.+)\.[^.]*\z", "$1"
    )


def is_archive_copy(path_col: str) -> Column:
    """Check whether a file name ends with the archive timestamp suffix."""
    return F.col(path_col).rlike(ARCHIVE_TIMESTAMP_PATTERN)


def archived_stem(path_col: str) -> Column:
    """Extract the original file's stem from the path of its archive copy."""
    return F.regexp_replace(
        F.substring_index(path_col, "/", -1), ARCHIVE_TIMESTAMP_PATTERN, ""
    )


def archive_folder(run_time: datetime) -> str:
    """Return the archive folder for the run's UTC date."""
    return f"{ARCHIVE_PREFIX}{to_utc(run_time):%Y/%m/%d}/"


def archive_path(file_stem: Column, run_time: datetime) -> Column:
    """Build an archive path from the run's date folder, the file stem and the run timestamp."""
    suffix = f"_{to_utc(run_time):%Y%m%d_%H%M%S}{FEED_SUFFIX}"
    return F.concat(F.lit(archive_folder(run_time)), file_stem, F.lit(suffix))

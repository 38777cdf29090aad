"""Support for CSV files with a header row, in unquoted and quoted dialects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.errors import UnexpectedHeaderError
from starmill.schemas import STRING, columns
from starmill.sources.tables import TablePart, Table, TableVersion

# Spark cannot disable quoting, escaping or comments. Setting all three to a carriage return,
# which cannot occur within a line, makes it treat every other character literally.
UNQUOTED_CSV_OPTIONS = {
    "header": True,
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

QUOTED_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class DelimitedTable(Table):
    """A table of string columns stored verbatim in unquoted CSV files, each with a header.

    If the input is sorted, reading the files in filename order preserves that order.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, header: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.header = header

    def scan(self, version: TableVersion) -> DataFrame:
        """Read a table version, returning empty fields as empty strings."""
        reader = self.spark.read.schema(version.schema).options(
            mode="FAILFAST", **UNQUOTED_CSV_OPTIONS
        )
        return (
            reader.csv(version.folders).fillna("")
            if version.parts
            else super().scan(version)
        )

    def save(self, df: DataFrame, name: str) -> list[TablePart]:
        """Write one CSV file per partition."""
        df.toDF(*self.header).write.options(**UNQUOTED_CSV_OPTIONS).csv(
            self.folder.resolve(name)
        )
        return [TablePart(name)]


def read_quoted_csv(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Read a quoted CSV file as string columns, raising an error if the header does not match.

    ``malformed`` holds the raw record if it has the wrong number of fields, and is null otherwise.
    """
    schema = columns(**dict.fromkeys(header, STRING), malformed=STRING)
    reader = spark.read.schema(schema).options(
        columnNameOfCorruptRecord="malformed", columnPruning=False, **QUOTED_CSV_OPTIONS
    )
    first_row = reader.csv(path, header=False).first()
    if first_row is None or tuple(first_row) != (*header, None):
        actual = first_row and (
            first_row.malformed or ",".join(field or "" for field in first_row[:-1])
        )
        raise UnexpectedHeaderError(
            f"{path} should start with {','.join(header)!r}, not {actual!r}"
        )
    return reader.csv(path, header=True, enforceSchema=False)

"""CSV export of tables for reporting tools."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.operators.layout import conform_to_schema
from aeromart.schemas import Table

# Multiline CSV files are not splittable on read, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, table: Table, folder: str) -> None:
    """Write a table to the new folder `<folder>/<table name>`, with headers and quotes escaped by doubling."""
    writer = conform_to_schema(df, table).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(f"{folder}/{table.name}")


def read_csv(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read an exported table, failing on a header mismatch or malformed row. Empty strings are read as null."""
    reader = spark.read.schema(table.ddl).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(f"{folder}/{table.name}")

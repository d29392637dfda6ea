"""CSV input and output: inferred scans, schema listings and single-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options under which CSV text keeps every value: quotes doubled, outer spaces and line breaks kept, times to the
# microsecond. NULL is written as nothing and the empty text as two quotes.
CSV_TEXT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Read with this as ``nullValue``, a text that no field holds, the two stay apart.
CSV_NO_VALUE = "\0(none)"

SCHEMA_LISTING = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
)


def read_csv_inferred(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read CSV text with a header and let Spark infer each column's type from the values.

    Inference scans the input once before the query runs; use ``read_declared`` when the types are
    known. A 20-digit integer column becomes ``decimal(20,0)``; wider integers become ``double``.
    """
    reader = spark.read.option("header", "true").option("inferSchema", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def schema_listing(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its name, 1-based position and Spark SQL type name.

    Only the schemas travel to the driver, never rows of the tables.
    """
    rows = [
        (table, field.name, position, field.dataType.simpleString())
        for table, df in tables.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_LISTING)


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None, single_file: bool = True) -> None:
    """Write a result as CSV with a header; the write fails when ``path`` already exists.

    With ``single_file`` (for reports of bounded size, such as one row per day) the rows are gathered
    into one partition and sorted inside it, so the one file keeps ``order_by`` order; sorting before
    the gather would not survive the shuffle. Without it, each partition writes its own file and the
    rows keep a global ``order_by`` order across the numbered files.
    """
    if single_file:
        # repartition, not coalesce: coalesce(1) would also run the upstream aggregation in one task.
        out = df.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    else:
        out = df.orderBy(*order_by) if order_by else df
    out.write.mode("errorifexists").option("header", "true").csv(path)


def write_single_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """One CSV file with a header, rows in ``order_by`` order; fails when ``path`` exists."""
    write_csv(df, path, order_by, single_file=True)


def read_single_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a report written by ``write_single_csv`` with its declared schema, in file order."""
    return spark.read.schema(schema).option("header", "true").csv(path)


"""Readers for the raw inputs, by table name, from a folder of files or an object store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cobalt.session import any_match
from cobalt.sources.schemas import SCHEMAS


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``base``: a file ``name.<fmt>`` or a folder of that name."""
    return os.path.join(base, f"{name}.{fmt}") if "://" not in base else f"{base.rstrip('/')}/{name}.{fmt}"


def read_declared(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read ``path`` (a file, a folder or a glob) with a declared schema.

    For Parquet the declared names select columns; for CSV the schema binds by position and the first
    line is a header. Nothing is inferred, so the read starts no job of its own.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def find_table(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    """Where table ``name`` lies under ``base``, and its format.

    The place is a path pattern: it matches one file or folder ``name.parquet``, or several such as
    ``name_2023-01.parquet``. CSV files or folders are taken where no Parquet ones match.
    """
    for fmt in ("parquet", "csv"):
        pattern = table_path(base, f"{name}*", fmt)
        if any_match(spark, pattern):
            return pattern, fmt
    return table_path(base, name), "parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the six raw inputs from ``base`` with its declared schema, from all files that hold it."""
    pattern, fmt = find_table(spark, base, name)
    return read_declared(spark, pattern, SCHEMAS[name], fmt)

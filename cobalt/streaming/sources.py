"""Unbounded sources of received log lines, each a streaming DataFrame ``(value, timestamp)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalt.sources.schemas import LOG_LINES


def file_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "log_lines*.parquet",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines from files arriving in ``folder`` whose names match ``pattern``, as a stream.

    Each new file is read once; the files already read are recorded in the query's checkpoint, so a
    restarted query continues where it stopped. ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(LOG_LINES).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket, stamped with their arrival time on the driver.

    The socket source keeps no replayable offsets, so it suits demonstrations and tests rather than
    production; the timestamp is cast to ``timestamp`` so watermarks accept it.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
    )
    return raw.select(F.col("value"), F.col("timestamp").cast("timestamp").alias("timestamp"))

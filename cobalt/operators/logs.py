"""Web-log operators. Each works on a batch DataFrame and on a streaming one alike.

A received line holds one or more records separated by a single space; a record is the seven
comma-separated fields ``idx, hostname, time, method, url, responsecode, bytes``. Lines carry their
arrival time in ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobalt.functions.numeric import digits_to_long, int32_lenient
from cobalt.functions.text import split_keep_empty
from cobalt.sources.schemas import LOG_FIELDS

# Sliding windows of arrival time: 60 seconds long, starting every 30 seconds from the epoch.
WINDOW = "60 seconds"
SLIDE = "30 seconds"

# Largest epoch second that still fits a microsecond timestamp.
MAX_EPOCH_SECOND = 9_223_372_036_854

# A well-formed record: idx digits, non-empty host, time digits, method letters, url from '/',
# three-digit status, bytes digits or '-'.
WELL_FORMED = r"^([0-9]+),([^,]+),([0-9]+),([A-Za-z]+),(/[^,]*),([0-9]{3}),([0-9]+|-)\z"


def records(lines: DataFrame, separator: str = " ") -> DataFrame:
    """One row per record: every piece of ``value`` split at ``separator``, empty pieces included.

    A line with k separators gives k + 1 records, each with the line's arrival ``timestamp``.
    """
    return lines.select(F.explode(split_keep_empty(F.col("value"), separator)).alias("log_entry"), "timestamp")


def parse_fields(recs: DataFrame, separator: str = ",") -> DataFrame:
    """Add the seven fields as text; missing fields are NULL and extra fields are ignored.

    The record is split once and the fields are taken by position with ``get``, which gives NULL
    past the end of the array.
    """
    parts = split_keep_empty(F.col("log_entry"), separator)
    with_parts = recs.withColumn("_parts", parts)
    fields = {name: F.get(F.col("_parts"), i) for i, name in enumerate(LOG_FIELDS)}
    return with_parts.withColumns(fields).drop("_parts")


def parsed_records(lines: DataFrame) -> DataFrame:
    """Records with their text fields: ``log_entry, timestamp, idx, hostname, ..., bytes``."""
    return parse_fields(records(lines))


def bytes_served(col: Column | None = None) -> Column:
    """The bytes field read leniently as a 32-bit integer (``'12.7'`` is 12; ``'-'`` is NULL)."""
    return int32_lenient(F.col("bytes") if col is None else col)


def contains_text(text: str, col: str = "log_entry") -> Column:
    """Case-sensitive substring match anywhere in the column."""
    return F.col(col).contains(text)


def is_success(method: str = "GET", status: str = "200") -> Column:
    """Method and response code equal the given text exactly."""
    return (F.col("method") == method) & (F.col("responsecode") == status)


def sliding(ts: str = "timestamp", size: str = WINDOW, slide: str = SLIDE) -> Column:
    """Epoch-aligned sliding window ``[start, end)``; each time falls into ``size / slide`` windows."""
    return F.window(F.col(ts), size, slide)


def window_bounds(df: DataFrame, col: str = "window") -> DataFrame:
    """Replace a window struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != col]
    return df.select(
        F.col(f"{col}.start").alias("window_start"), F.col(f"{col}.end").alias("window_end"), *rest
    )


def request_epoch(col: str = "time") -> Column:
    """The request's own time field as epoch seconds when it is only digits and fits a timestamp."""
    t = digits_to_long(F.col(col))
    return F.when(t <= MAX_EPOCH_SECOND, t)


def request_seconds(col: str = "time") -> Column:
    """The request's own time field as whole seconds when it is only digits, however many.

    Values beyond 30 digits count as 10^30: all of them lie far after any arrival.
    """
    digits = F.regexp_replace(F.col(col), "^0+(?=[0-9])", "")
    value = F.when(F.length(digits) <= 30, digits.try_cast("decimal(31,0)")).otherwise(F.lit(str(10**30)).cast("decimal(31,0)"))
    return F.when(F.col(col).rlike(r"^[0-9]+\z"), value)


def typed_records(recs: DataFrame) -> DataFrame:
    """Split records into well-formed typed rows and malformed ones, in a ``malformed`` flag.

    Typed columns: ``idx`` bigint, ``request_time`` timestamp, ``responsecode`` int, ``bytes`` bigint
    (NULL for '-'), and ``arrival``. A value too large for its type makes the record malformed.
    """
    entry = F.col("log_entry")
    shape_ok = entry.rlike(WELL_FORMED)
    # A well-formed record has exactly seven fields and no quoted commas, so one split finds them.
    parts = split_keep_empty(entry, ",")

    def field(i: int) -> Column:
        return F.get(parts, i)

    idx = field(0).try_cast("bigint")
    t = field(2).try_cast("bigint")
    raw_bytes = field(6)
    size = F.when(raw_bytes != "-", raw_bytes.try_cast("bigint"))
    fits = idx.isNotNull() & t.isNotNull() & (t <= MAX_EPOCH_SECOND) & ((raw_bytes == "-") | size.isNotNull())
    good = shape_ok & fits
    return recs.select(
        F.when(good, idx).alias("idx"),
        F.when(good, field(1)).alias("hostname"),
        F.when(good, F.timestamp_seconds(t)).alias("request_time"),
        F.when(good, field(3)).alias("method"),
        F.when(good, field(4)).alias("url"),
        F.when(good, field(5).try_cast("int")).alias("responsecode"),
        F.when(good, size).alias("bytes"),
        F.col("timestamp").alias("arrival"),
        entry.alias("log_entry"),
        (~good).alias("malformed"),
    )

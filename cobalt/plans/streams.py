"""Structured Streaming jobs over received web-log lines.

Every job reads the lines as an unbounded stream (files arriving in a folder, or a socket), runs an
incremental query, and writes to a durable sink with a checkpoint. The functions taking
``(spark, base)`` run the job over the ``log_lines`` files in ``base`` until the input is drained,
then return the sink's content as a DataFrame. The ``*_query`` functions build the streaming
DataFrames themselves, for callers that bring their own source, sink and trigger.

Windowed counts without a watermark keep every window's state for the life of the query, which the
exact results need when lines arrive out of order; the ``*_watermarked`` jobs bound that state and
drop what arrives too late.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobalt.operators.logs import (
    bytes_served,
    contains_text,
    is_success,
    parsed_records,
    records,
    request_epoch,
    request_seconds,
    sliding,
    typed_records,
    window_bounds,
)
from cobalt.operators.relational import top_k_per_group
from cobalt.session import is_dir, join_path, make_dirs, shared_dir, use_utc
from cobalt.streaming.runner import (
    AVAILABLE_NOW,
    StreamRun,
    append_split,
    append_to_files,
    complete_table,
    complete_to_table,
    latest_per_key,
    split_table,
    update_to_table,
)
from cobalt.sources.tables import table_path
from cobalt.streaming.sources import file_lines

# Watermark delay on arrival time.
WATERMARK_DELAY = "3 seconds"

# Records delayed by more than this many seconds count as late.
LATE_AFTER_SECONDS = 3

# Micro-batch interval of the running success counts.
SUCCESS_TRIGGER = {"processingTime": "10 seconds"}

# Request-count threshold of a host within one window.
RATE_LIMIT = 100

# Failed requests in a row that make the next success suspicious.
MIN_FAILURES = 3

# Minutes of a host's records that one task puts in order.
ORDERED_MINUTES = 10

# A page counts as leading to an error that comes within this many seconds.
ERROR_WITHIN_SECONDS = 60

# Paths through the site are reported from this many visits, and from this share of all visits.
MIN_PATH_VISITS, MIN_PATH_SHARE = 10, 0.001

# A host that is silent for this long has ended its visit.
SESSION_PAUSE = "30 minutes"

# Ranks kept per window in the per-window leaderboards.
TOP_PER_WINDOW = 3

# Relative standard deviation of the approximate distinct counts.
APPROX_RSD = 0.01

# Files read per micro-batch, so a backlog is worked off in bounded batches (each one a unit of
# recovery) rather than in one batch the size of the backlog.
MAX_FILES_PER_TRIGGER = 1000

RECORD_SCHEMA = T.StructType([T.StructField("log_entry", T.StringType()), T.StructField("timestamp", T.TimestampType())])

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("log_entry", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        *[T.StructField(n, T.StringType()) for n in ("idx", "hostname", "time", "method", "url", "responsecode", "bytes")],
    ]
)


def lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The ``log_lines`` files arriving in ``folder`` as a stream of ``(value, timestamp)``.

    The table is either files named ``log_lines*.parquet`` in ``folder`` or a folder
    ``log_lines.parquet`` of part files.
    """
    use_utc(spark)
    table_dir = table_path(folder, "log_lines")
    if is_dir(spark, table_dir):
        return file_lines(spark, table_dir, "*.parquet", max_files_per_trigger=max_files_per_trigger)
    return file_lines(spark, folder, "log_lines*.parquet", max_files_per_trigger=max_files_per_trigger)


def _read_appended(spark: SparkSession, run: StreamRun, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(run.out)


# ---------------------------------------------------------------------------------------------
# Record streams (append output)


def records_query(stream: DataFrame) -> DataFrame:
    """Each line split at single spaces into records that keep the line's arrival time."""
    return records(stream)


def watermarked_query(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Records with a watermark declared on arrival time; with no aggregate it drops nothing."""
    return records(stream).withWatermark("timestamp", delay)


def parsed_query(stream: DataFrame) -> DataFrame:
    """Records with their seven comma-separated fields as text."""
    return parsed_records(stream)


def stream_records(spark: SparkSession, base: str) -> DataFrame:
    """Records of every received line, appended to files and read back."""
    run = StreamRun.new(spark, "stream-records")
    append_to_files(records_query(lines(spark, base)), run)
    return _read_appended(spark, run, RECORD_SCHEMA)


def stream_watermarked(spark: SparkSession, base: str) -> DataFrame:
    """Records with a 3-second watermark on arrival time, appended to files and read back."""
    run = StreamRun.new(spark, "stream-watermarked")
    append_to_files(watermarked_query(lines(spark, base)), run)
    return _read_appended(spark, run, RECORD_SCHEMA)


def stream_parsed(spark: SparkSession, base: str) -> DataFrame:
    """Parsed records appended to files and read back."""
    run = StreamRun.new(spark, "stream-parsed")
    append_to_files(parsed_query(lines(spark, base)), run)
    return _read_appended(spark, run, PARSED_SCHEMA)


def archive_parsed(stream: DataFrame, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> None:
    """Append parsed records to the Parquet table at ``table``, progress kept in ``checkpoint``.

    Restarting with the same checkpoint resumes after the last committed micro-batch: the file
    sink's commit log makes each batch land exactly once, so no record is lost or written twice.
    """
    append_to_files(parsed_query(stream), StreamRun(table, checkpoint), trigger=trigger)


def stream_parsed_archive(spark: SparkSession, base: str) -> DataFrame:
    """Parsed records in a restartable archive table, read back after the input is drained."""
    run = StreamRun.new(spark, "stream-parsed-archive")
    archive_parsed(lines(spark, base), run.out, run.checkpoint)
    return _read_appended(spark, run, PARSED_SCHEMA)


def line_dedup_query(stream: DataFrame) -> DataFrame:
    """Lines with repeated deliveries (same text and same arrival time) removed.

    The state holds every distinct line seen; with a watermark on ``timestamp`` the caller can bound
    it (``dropDuplicatesWithinWatermark``) at the price of dropping late lines.
    """
    return stream.dropDuplicates(["value", "timestamp"])


def line_dedup_within_query(stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Repeated deliveries removed with bounded state: a line is remembered for ``delay`` past the
    watermark on its arrival time, so a repeat arriving later than that is no longer recognised."""
    return stream.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["value", "timestamp"])


def dedup_lines(stream: DataFrame, stage: StreamRun, final: StreamRun, trigger: dict = AVAILABLE_NOW) -> None:
    """Exact de-duplication of deliveries in two streaming steps.

    First each micro-batch is de-duplicated on its own, a hash aggregate that collapses copies
    map-side, so a line delivered extremely often never reaches one task whole; the survivors are
    appended under ``stage``. Then a stateful de-duplication across batches reads those files as a
    stream and appends each line once under ``final``; it sees at most one copy of a line per
    earlier micro-batch, and it also absorbs copies a replayed first step may write again.
    """
    spark = stream.sparkSession
    staged = join_path(stage.out, "lines")
    # The second step watches the first step's folder, which must exist before any batch lands.
    make_dirs(spark, staged)
    append_split(stream, stage, {"lines": lambda batch: batch.distinct()}, trigger=trigger)
    first_pass = spark.readStream.schema(stream.schema).parquet(staged)
    append_to_files(line_dedup_query(first_pass), final, trigger=trigger)


def stream_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct (line, arrival time) once, appended to files and read back."""
    run = StreamRun.new(spark, "stream-line-dedup")
    stage = StreamRun(join_path(run.out, "per-batch"), join_path(run.checkpoint, "per-batch"))
    final = StreamRun(join_path(run.out, "distinct"), join_path(run.checkpoint, "distinct"))
    dedup_lines(lines(spark, base), stage, final)
    return _read_appended(spark, final, T.StructType([T.StructField("value", T.StringType()), T.StructField("timestamp", T.TimestampType())]))


def regex_parse_query(stream: DataFrame) -> DataFrame:
    """Records checked against the well-formed pattern and typed, with a ``malformed`` flag."""
    return typed_records(records(stream))


TYPED_SCHEMA = T.StructType(
    [
        T.StructField("idx", T.LongType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("request_time", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("responsecode", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType([T.StructField("log_entry", T.StringType()), T.StructField("arrival", T.TimestampType())])


def stream_regex_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of well-formed records; malformed records go to a quarantine table.

    Both tables are written from the same micro-batch (``run.out/records`` and
    ``run.out/quarantine``); the typed table is returned.
    """
    run = StreamRun.new(spark, "stream-regex-parse")
    outputs = {
        "records": lambda b: b.where(~F.col("malformed")).select(*TYPED_SCHEMA.fieldNames()),
        "quarantine": lambda b: b.where(F.col("malformed")).select(*QUARANTINE_SCHEMA.fieldNames()),
    }
    append_split(regex_parse_query(lines(spark, base)), run, outputs)
    return split_table(spark, run, "records", TYPED_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Windowed and running aggregates


def match_counts_query(stream: DataFrame, text: str = "gif") -> DataFrame:
    """Records containing ``text`` per sliding 60-second window of arrival time."""
    matched = records(stream).where(contains_text(text))
    return window_bounds(matched.groupBy(sliding()).agg(F.count(F.lit(1)).alias("gif_count")))


def _updated(spark: SparkSession, name: str, aggregate: DataFrame, keys: list[str], trigger: dict = AVAILABLE_NOW) -> DataFrame:
    run = StreamRun.new(spark, name)
    update_to_table(aggregate, run, trigger=trigger)
    return latest_per_key(spark, run, keys, aggregate.schema)


def stream_match_counts(spark: SparkSession, base: str) -> DataFrame:
    """Final 'gif' count per sliding window, from an update-mode run (changed windows per batch)."""
    return _updated(spark, "stream-match-counts", match_counts_query(lines(spark, base)), ["window_start"])


def match_counts_watermarked_query(stream: DataFrame, text: str = "gif", delay: str = WATERMARK_DELAY) -> DataFrame:
    """'gif' counts per sliding window with a watermark: a window is emitted once it has closed."""
    matched = records(stream).withWatermark("timestamp", delay).where(contains_text(text))
    return window_bounds(matched.groupBy(sliding()).agg(F.count(F.lit(1)).alias("gif_count")))


def stream_match_counts_watermarked(spark: SparkSession, base: str) -> DataFrame:
    """Closed windows' 'gif' counts in append mode; windows still open when input ends are not emitted."""
    run = StreamRun.new(spark, "stream-match-counts-watermarked")
    query = match_counts_watermarked_query(lines(spark, base))
    append_to_files(query, run)
    return _read_appended(spark, run, query.schema)


def host_bytes_query(stream: DataFrame, sort: bool = True) -> DataFrame:
    """Bytes per host and sliding window; the NULL host is a group; largest totals first."""
    parsed = parsed_records(stream).withColumn("_bytes", bytes_served())
    totals = window_bounds(parsed.groupBy(sliding(), "hostname").agg(F.sum("_bytes").alias("total_bytes")))
    return totals.orderBy(F.col("total_bytes").desc_nulls_last()) if sort else totals


def stream_host_bytes(spark: SparkSession, base: str) -> DataFrame:
    """The sorted bytes-per-host leaderboard after the last batch of a complete-mode run."""
    run = StreamRun.new(spark, "stream-host-bytes")
    query = host_bytes_query(lines(spark, base))
    complete_to_table(query, run)
    return complete_table(spark, run, query.schema).orderBy(F.col("total_bytes").desc_nulls_last())


def host_bytes_watermarked_query(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Bytes per host and sliding window with a watermark, so closed windows leave the state."""
    parsed = parsed_records(stream).withWatermark("timestamp", delay).withColumn("_bytes", bytes_served())
    return window_bounds(parsed.groupBy(sliding(), "hostname").agg(F.sum("_bytes").alias("total_bytes")))


def stream_host_bytes_watermarked(spark: SparkSession, base: str) -> DataFrame:
    """Closed windows' bytes per host, appended once each window closes."""
    run = StreamRun.new(spark, "stream-host-bytes-watermarked")
    query = host_bytes_watermarked_query(lines(spark, base))
    append_to_files(query, run)
    return _read_appended(spark, run, query.schema)


def host_successes_query(stream: DataFrame, method: str = "GET", status: str = "200") -> DataFrame:
    """Running count of successful requests per host since the query began."""
    ok = parsed_records(stream).where(is_success(method, status))
    return ok.groupBy("hostname").agg(F.count(F.lit(1)).alias("correct_count"))


def stream_host_successes(spark: SparkSession, base: str, trigger: dict = SUCCESS_TRIGGER) -> DataFrame:
    """Successful GETs per host, complete output every 10-second micro-batch, read after the last."""
    run = StreamRun.new(spark, "stream-host-successes")
    query = host_successes_query(lines(spark, base))
    complete_to_table(query, run, trigger=trigger)
    return complete_table(spark, run, query.schema)


def requests_per_host_query(stream: DataFrame) -> DataFrame:
    """Records per host and sliding window; records without a host are left out."""
    parsed = parsed_records(stream).where(F.col("hostname").isNotNull())
    return window_bounds(parsed.groupBy(sliding(), "hostname").agg(F.count(F.lit(1)).alias("request_count")))


def stream_requests_per_host_window(spark: SparkSession, base: str) -> DataFrame:
    """Final request count per host and sliding window."""
    query = requests_per_host_query(lines(spark, base))
    return _updated(spark, "stream-requests-per-host", query, ["window_start", "hostname"])


def rate_anomalies_query(stream: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    """Host and window pairs whose count exceeds ``limit``, emitted as soon as they pass it."""
    return requests_per_host_query(stream).where(F.col("request_count") > limit)


def stream_rate_anomalies(spark: SparkSession, base: str, limit: int = RATE_LIMIT) -> DataFrame:
    """Host and window pairs over the request limit, with their final counts."""
    query = rate_anomalies_query(lines(spark, base), limit)
    return _updated(spark, "stream-rate-anomalies", query, ["window_start", "hostname"])


def host_sessions_query(stream: DataFrame, pause: str = SESSION_PAUSE) -> DataFrame:
    """Visits of each host: runs of records in which none comes ``pause`` or more after the one before."""
    parsed = parsed_records(stream).where(F.col("hostname").isNotNull())
    # Session windows that merely touch are merged, so they span a microsecond less than the pause.
    span = f"{pause} -1 microseconds"
    visits = parsed.groupBy("hostname", F.session_window("timestamp", span).alias("visit")).agg(
        F.count(F.lit(1)).alias("request_count"))
    # A session window ends one span after its last record.
    return visits.select("hostname", F.col("visit.start").alias("session_start"),
                         (F.col("visit.end") - F.expr(f"interval '{span}'")).alias("session_end"), "request_count")


def stream_host_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every host's visits after the last batch, open ones included.

    The whole result is kept up to date, since a line that comes late can join two visits into one.
    """
    run = StreamRun.new(spark, "stream-host-sessions")
    query = host_sessions_query(lines(spark, base))
    complete_to_table(query, run)
    return complete_table(spark, run, query.schema)


def status_counts_query(stream: DataFrame) -> DataFrame:
    """Records per response code and sliding window; records without a code are left out."""
    parsed = parsed_records(stream).where(F.col("responsecode").isNotNull())
    return window_bounds(parsed.groupBy(sliding(), "responsecode").agg(F.count(F.lit(1)).alias("request_count")))


def stream_status_code_top(spark: SparkSession, base: str, k: int = TOP_PER_WINDOW) -> DataFrame:
    """The ``k`` most frequent response codes of each sliding window, ranked.

    The stream maintains counts per window and code; the ranking runs on the final counts, where
    each window holds one row per distinct code.
    """
    counts = _updated(spark, "stream-status-codes", status_counts_query(lines(spark, base)), ["window_start", "responsecode"])
    order = [F.col("request_count").desc(), F.col("responsecode").asc()]
    ranked = top_k_per_group(counts, ["window_start"], order, k)
    return ranked.select("window_start", "window_end", "rank", "responsecode", "request_count")


def stream_window_top_hosts(spark: SparkSession, base: str, k: int = TOP_PER_WINDOW) -> DataFrame:
    """The ``k`` hosts serving the most bytes in each sliding window, ranked (NULL hosts and totals left out)."""
    totals = _updated(
        spark, "stream-window-top-hosts", host_bytes_query(lines(spark, base), sort=False), ["window_start", "hostname"]
    )
    kept = totals.where(F.col("hostname").isNotNull() & F.col("total_bytes").isNotNull())
    order = [F.col("total_bytes").desc(), F.col("hostname").asc()]
    ranked = top_k_per_group(kept, ["window_start"], order, k)
    return ranked.select("window_start", "window_end", "rank", "hostname", "total_bytes")


def stream_window_top_hosts_watermarked(
    spark: SparkSession, base: str, k: int = TOP_PER_WINDOW, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """The ``k`` hosts serving the most bytes in each sliding window, with bounded state.

    A watermark on arrival time lets each window's totals leave the state once the window closes;
    in append mode every closed window arrives whole in one micro-batch, so ranking inside that
    batch is final. Lines later than the watermark are dropped, and windows still open when the
    input ends are not reported.
    """
    run = StreamRun.new(spark, "stream-window-top-hosts-watermarked")
    totals = host_bytes_watermarked_query(lines(spark, base), delay)
    kept = totals.where(F.col("hostname").isNotNull() & F.col("total_bytes").isNotNull())
    order = [F.col("total_bytes").desc(), F.col("hostname").asc()]
    columns = ["window_start", "window_end", "rank", "hostname", "total_bytes"]
    append_split(kept, run, {"top": lambda batch: top_k_per_group(batch, ["window_start"], order, k).select(*columns)})
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField("hostname", T.StringType()),
            T.StructField("total_bytes", T.LongType()),
        ]
    )
    return split_table(spark, run, "top", schema)


def event_time_counts_query(stream: DataFrame) -> DataFrame:
    """Records per whole minute of the request's own time field (digits only)."""
    parsed = parsed_records(stream).withColumn("_t", request_epoch("time")).where(F.col("_t").isNotNull())
    minute = F.window(F.timestamp_seconds(F.col("_t")), "60 seconds")
    return window_bounds(parsed.groupBy(minute).agg(F.count(F.lit(1)).alias("request_count")))


def stream_event_time_counts(spark: SparkSession, base: str) -> DataFrame:
    """Final request count per minute of request time; late records still count."""
    return _updated(spark, "stream-event-time-counts", event_time_counts_query(lines(spark, base)), ["window_start"])


def late_records_query(stream: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival hour: records, records delayed beyond ``late_after`` seconds, and the largest delay.

    The delay is computed in exact microseconds (arrival minus request time) before it is compared. Every
    time made of digits counts, also one too far away for a timestamp.
    """
    parsed = parsed_records(stream).withColumn("_t", request_seconds("time")).where(F.col("_t").isNotNull())
    delay_us = F.unix_micros(F.col("timestamp")).cast("decimal(38,0)") - F.col("_t") * 1_000_000
    hourly = parsed.withColumn("_delay_us", delay_us).groupBy(F.date_trunc("hour", F.col("timestamp")).alias("arrival_hour"))
    return hourly.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("_delay_us") > late_after * 1_000_000).alias("late_count"),
        (F.max("_delay_us").cast("double") / 1_000_000).alias("max_delay_seconds"),
    )


def stream_late_records(spark: SparkSession, base: str) -> DataFrame:
    """Final per-hour counts of records arriving more than 3 seconds after their request time."""
    return _updated(spark, "stream-late-records", late_records_query(lines(spark, base)), ["arrival_hour"])


def distinct_hosts_query(stream: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per sliding window: exact record count and approximate distinct hosts (HyperLogLog++)."""
    parsed = parsed_records(stream).where(F.col("hostname").isNotNull())
    agg = parsed.groupBy(sliding()).agg(
        F.count(F.lit(1)).alias("request_count"), F.approx_count_distinct("hostname", rsd).alias("approx_hosts")
    )
    return window_bounds(agg)


def stream_distinct_hosts_approx(spark: SparkSession, base: str) -> DataFrame:
    """Final approximate distinct hosts per sliding window."""
    return _updated(spark, "stream-distinct-hosts", distinct_hosts_query(lines(spark, base)), ["window_start"])


def host_minute_counts_query(stream: DataFrame) -> DataFrame:
    """Records per host and whole minute of arrival time."""
    parsed = parsed_records(stream).where(F.col("hostname").isNotNull())
    agg = parsed.groupBy("hostname", F.window("timestamp", "60 seconds")).agg(F.count(F.lit(1)).alias("request_count"))
    return agg.select("hostname", F.col("window.start").alias("window_start"), "request_count")


def rate_baseline_anomalies(minute_counts: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Minutes in which a host's count exceeds its own mean plus ``sigmas`` population deviations.

    The per-host baseline is a grouped aggregate joined back to the minutes, so a busy host is
    summarised by partial aggregation rather than gathered into one task.
    """
    stats = minute_counts.groupBy("hostname").agg(
        F.avg("request_count").alias("mean_count"), F.stddev_pop("request_count").alias("std_count")
    )
    joined = minute_counts.join(stats, "hostname")
    flagged = joined.where(F.col("request_count") > F.col("mean_count") + sigmas * F.col("std_count"))
    return flagged.select("hostname", "window_start", "request_count", "mean_count", "std_count")


def stream_rate_baseline_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Host minutes far above the host's usual per-minute rate, from the stream's final minute counts."""
    counts = _updated(spark, "stream-host-minutes", host_minute_counts_query(lines(spark, base)), ["hostname", "window_start"])
    return rate_baseline_anomalies(counts)


# ---------------------------------------------------------------------------------------------
# Orders of requests. The stream lands typed records; what is asked about their order is answered from the landed
# table, so that lines that come late still count.

PATH_SCHEMA = "path string, page_count int, visit_count bigint"
# The search needs some bound; no visit is as long.
MAX_PATH_PAGES = 2**31 - 1
RECORD_FIELDS = ["idx", "hostname", "request_time", "method", "url", "responsecode", "bytes"]


def failure_bursts(typed: DataFrame, min_failures: int = MIN_FAILURES, pause_minutes: int = 30, minutes_together: int = ORDERED_MINUTES) -> DataFrame:
    """Successful requests right after ``min_failures`` or more failed ones of the same host.

    A success or a pause ends a run of failures. Each host's records are put in order within spans of a few minutes, so that a busy
    host is shared among tasks. Only the first and last run of a span can belong to a longer one; these few are then joined up
    over the spans.
    """
    pause = pause_minutes * 60
    distinct = typed.select(*RECORD_FIELDS).distinct()
    step = distinct.select("hostname", "idx", F.unix_seconds("request_time").alias("t"), (F.col("responsecode") < 400).alias("ok"))
    step = step.withColumn("span", F.floor(F.col("t") / (60 * minutes_together)))
    order = Window.partitionBy("hostname", "span").orderBy("t", "idx", "ok")
    begins = F.lag("ok").over(order) | (F.col("t") - F.lag("t").over(order) >= pause)
    step = step.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn("run", F.sum("begins").over(order))
    success = F.when(F.col("ok"), F.struct("t", "idx"))
    runs = step.groupBy("hostname", "span", "run").agg(
        F.count_if(~F.col("ok")).alias("failures"), F.min(F.when(~F.col("ok"), F.col("t"))).alias("first"), F.max(success).alias("success"),
        F.min("t").alias("start"), F.max("t").alias("end"))
    last_run = F.max("run").over(Window.partitionBy("hostname", "span"))
    runs = runs.withColumn("edge", (F.col("run") == 0) | (F.col("run") == last_run))
    edges = Window.partitionBy("hostname").orderBy("span", "run")
    apart = F.lag("success").over(edges).isNotNull() | (F.col("start") - F.lag("end").over(edges) >= pause) | (F.col("run") > 0)
    chained = runs.where("edge").withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("chain", F.sum("begins").over(edges))
    joined = chained.groupBy("hostname", "chain").agg(F.sum("failures").alias("failures"), F.min("first").alias("first"), F.max("success").alias("success"))
    columns = ["hostname", "failures", "first", "success"]
    found = joined.select(*columns).unionByName(runs.where("not edge").select(*columns)).where(F.col("success").isNotNull() & (F.col("failures") >= min_failures))
    return found.select("hostname", F.timestamp_seconds("first").alias("first_failure"), F.timestamp_seconds("success.t").alias("success_time"),
                        F.col("success.idx").alias("success_idx"), F.col("failures").alias("failure_count"))


def stream_failure_bursts(spark: SparkSession, base: str, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Hosts whose requests failed several times in a row and then succeeded, as when a password is guessed."""
    return failure_bursts(stream_regex_parse(spark, base), min_failures)


def pages_before_errors(typed: DataFrame, within: int = ERROR_WITHIN_SECONDS) -> DataFrame:
    """Per url, how many requests there were and how many of them the same host followed by an error within ``within`` seconds.

    The first and last error in each stretch of ``within`` seconds are enough to tell: a request is followed by the last error of
    its own stretch or by the first of the next. So no request is ever paired with single errors.
    """
    step = typed.select("hostname", "url", F.unix_seconds("request_time").alias("t"), (F.col("responsecode") >= 400).alias("failed"))
    step = step.withColumn("stretch", F.floor(F.col("t") / within))
    errors = step.where("failed").groupBy("hostname", "stretch").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    own = errors.select("hostname", "stretch", "last", F.lit(None).cast("bigint").alias("first"))
    following = errors.select("hostname", (F.col("stretch") - 1).alias("stretch"), F.lit(None).cast("bigint").alias("last"), "first")
    near = own.unionByName(following).groupBy("hostname", "stretch").agg(F.max("last").alias("last"), F.max("first").alias("next"))
    # Requests of one url and second count together, so a busy host is reduced before the join.
    requests = step.groupBy("hostname", "stretch", "url", "t").agg(F.count(F.lit(1)).alias("n"))
    followed = F.coalesce(F.col("last") > F.col("t"), F.lit(False)) | F.coalesce(F.col("next") - F.col("t") <= within, F.lit(False))
    per_url = requests.join(near, ["hostname", "stretch"], "left").groupBy("url").agg(
        F.sum("n").alias("request_count"), F.coalesce(F.sum(F.when(followed, F.col("n"))), F.lit(0)).alias("followed_count"))
    return per_url.withColumn("followed_share", F.col("followed_count") / F.col("request_count"))


def stream_pages_before_errors(spark: SparkSession, base: str) -> DataFrame:
    """Pages after which visitors soon run into an error, with how often that happens."""
    return pages_before_errors(stream_regex_parse(spark, base))


def page_visits(typed: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Pages that each visit viewed, in order: one row ``(pages)`` per visit, an array of urls.

    Visits hold successful requests for pages; a pause ends them. A visit is one row, so it has to fit a task.
    """
    page = (F.col("method") == "GET") & (F.col("responsecode") == 200) & (F.col("url").endswith(".html") | F.col("url").endswith("/"))
    views = typed.select(*RECORD_FIELDS).where(page).distinct().select("hostname", "idx", "url", F.unix_seconds("request_time").alias("t"))
    order = Window.partitionBy("hostname").orderBy("t", "idx", "url")
    begins = F.coalesce(F.col("t") - F.lag("t").over(order) >= 60 * pause_minutes, F.lit(True)).cast("int")
    visits = views.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(order))
    viewed = visits.groupBy("hostname", "visit").agg(F.sort_array(F.collect_list(F.struct("t", "idx", "url"))).alias("views"))
    return viewed.select(F.col("views.url").alias("pages"))


def shared_paths(visits: DataFrame, min_visits: int = MIN_PATH_VISITS, min_share: float = MIN_PATH_SHARE) -> DataFrame:
    """Sequences of two or more pages that enough visits contain, with or without others in between."""
    spark = visits.sparkSession
    n = visits.count()
    least = max(min_visits, math.ceil(round(min_share * n, 6)))
    if n < least:
        return spark.createDataFrame([], PATH_SCHEMA)
    # Half a visit less than the threshold, so that rounding can't raise it.
    search = PrefixSpan(minSupport=(least - 0.5) / n, maxPatternLength=MAX_PATH_PAGES, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(visits.select(F.transform("pages", lambda p: F.array(p)).alias("sequence")))
    pages = F.flatten("sequence")
    return found.where(F.size("sequence") > 1).select(F.array_join(pages, " ").alias("path"), F.size(pages).alias("page_count"), F.col("freq").alias("visit_count"))


def stream_shared_paths(spark: SparkSession, base: str) -> DataFrame:
    """The ways through the site that many visits share."""
    visits = page_visits(stream_regex_parse(spark, base))
    shared_dir(spark)
    return shared_paths(visits.checkpoint())

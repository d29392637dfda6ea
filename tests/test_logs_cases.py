"""Log parsing and streaming jobs on hand-built lines: splitting, lenient numbers, windows and output modes."""

from __future__ import annotations

import os
import subprocess
import sys
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cobalt.functions.numeric import int32_lenient
from cobalt.operators.logs import typed_records
from cobalt.plans import streams
from cobalt.streaming.runner import AVAILABLE_NOW, StreamRun, append_to_files, complete_table, complete_to_table, latest_per_key, update_to_table
from cobalt.streaming.sources import file_lines
from tables import write_log_file

# Log lines made up for the test; the last record is deliberately short.
LINES = [
    (10, "0,a,1,GET,/x.gif,200,100 1,b,2,GET,/gifts.html,200,50"),
    (40, "2,a,3,GET,/X.GIF,200,7"),
    (60, "3,b,4,POST,/y.gif,200,-"),
    (61, "4,c"),
]


def at(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc)


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("logs"))
    write_log_file(os.path.join(folder, "log_lines.parquet"), LINES)
    return folder


def window_map(df, value):
    return {int(r.window_start.timestamp()): r[value] for r in df.collect()}


def test_records_and_fields(spark, base):
    parsed = streams.stream_parsed(spark, base).collect()
    assert len(parsed) == 5
    short = [r for r in parsed if r.log_entry == "4,c"][0]
    assert (short.idx, short.hostname, short.time, short.bytes) == ("4", "c", None, None)


def test_successes_per_host(spark, base):
    got = {r.hostname: r.correct_count for r in streams.stream_host_successes(spark, base).collect()}
    assert got == {"a": 2, "b": 1}


def test_match_counts_per_sliding_window(spark, base):
    assert window_map(streams.stream_match_counts(spark, base), "gif_count") == {-30: 2, 0: 2, 30: 1, 60: 1}


def test_host_bytes_sorted_with_null_totals_last(spark, base):
    rows = streams.stream_host_bytes(spark, base).collect()
    got = {(int(r.window_start.timestamp()), r.hostname): r.total_bytes for r in rows}
    assert got == {
        (-30, "a"): 100, (-30, "b"): 50, (0, "a"): 107, (0, "b"): 50,
        (30, "a"): 7, (30, "b"): None, (30, "c"): None, (60, "b"): None, (60, "c"): None,
    }
    totals = [r.total_bytes for r in rows]
    known = [t for t in totals if t is not None]
    assert known == sorted(known, reverse=True) and totals[len(known):] == [None] * (len(totals) - len(known))


def test_lenient_32_bit_numbers(spark):
    texts = ["12.7", "-", "3000000000", "-3", "+5", "2147483647", "-2147483648", "", "1e3", "7.", "abc", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(int32_lenient(F.col("t")).alias("v")).collect()]
    assert got == [12, None, None, -3, 5, 2147483647, -2147483648, None, None, 7, None, None]


def test_typed_records_set_malformed_aside(spark):
    # Records made up for the test; all but the first two are deliberately malformed.
    entries = [
        "1,h,1719878101,GET,/a,200,10",
        "2,h,1719878101,get,/a,404,-",
        "3,,1719878101,GET,/a,200,10",
        "4,h,17x,GET,/a,200,10",
        "5,h,1719878101,GET,a,200,10",
        "99999999999999999999,h,1,GET,/a,200,1",
        "6,h,1,GET,/a,200,1,extra",
        "",
    ]
    df = spark.createDataFrame([(e, at(0)) for e in entries], "log_entry string, timestamp timestamp")
    rows = typed_records(df).collect()
    good = [(r.idx, r.method, r.bytes) for r in rows if not r.malformed]
    assert good == [(1, "GET", 10), (2, "get", None)]
    assert sum(r.malformed for r in rows) == 6


@pytest.fixture()
def late_folder(scratch):
    """Four files, one per micro-batch, the last one late: event times [10, 40], [1000], [1010], [15]."""
    folder = os.path.join(scratch, "late")
    os.makedirs(folder)
    batches = [[(10, "x"), (40, "x")], [(1000, "x")], [(1010, "x")], [(15, "x")]]
    now = time.time() - 100
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"log_lines_{i}.parquet")
        write_log_file(path, rows)
        os.utime(path, (now + i, now + i))
    return folder


def _one_file_per_batch(spark, folder):
    return file_lines(spark, folder, max_files_per_trigger=1)


def test_update_mode_without_watermark_counts_late_row(spark, late_folder):
    run = StreamRun.new(spark, "test-update")
    query = streams.match_counts_query(_one_file_per_batch(spark, late_folder), text="")
    update_to_table(query, run)
    got = window_map(latest_per_key(spark, run, ["window_start"], query.schema), "gif_count")
    assert got == {-30: 2, 0: 3, 30: 1, 960: 2, 990: 2}


def test_complete_mode_with_watermark_still_counts_late_row(spark, late_folder):
    run = StreamRun.new(spark, "test-complete")
    query = streams.match_counts_watermarked_query(_one_file_per_batch(spark, late_folder), text="")
    complete_to_table(query, run)
    assert window_map(complete_table(spark, run, query.schema), "gif_count") == {-30: 2, 0: 3, 30: 1, 960: 2, 990: 2}


def test_update_mode_with_watermark_drops_late_row(spark, late_folder):
    run = StreamRun.new(spark, "test-update-wm")
    query = streams.match_counts_watermarked_query(_one_file_per_batch(spark, late_folder), text="")
    update_to_table(query, run)
    got = window_map(latest_per_key(spark, run, ["window_start"], query.schema), "gif_count")
    assert got == {-30: 1, 0: 2, 30: 1, 960: 2, 990: 2}


def test_append_mode_with_watermark_emits_closed_windows_only(spark, late_folder):
    run = StreamRun.new(spark, "test-append-wm")
    query = streams.match_counts_watermarked_query(_one_file_per_batch(spark, late_folder), text="")
    append_to_files(query, run)
    assert window_map(spark.read.parquet(run.out), "gif_count") == {-30: 1, 0: 2, 30: 1}


def test_watermark_without_aggregate_drops_nothing(spark, late_folder):
    run = StreamRun.new(spark, "test-wm-records")
    append_to_files(streams.watermarked_query(_one_file_per_batch(spark, late_folder)), run)
    assert spark.read.parquet(run.out).count() == 5


def test_archive_resumes_without_loss_or_repeats(spark, scratch):
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    write_log_file(os.path.join(source, "log_lines_0.parquet"), [(1, "0,a,1,GET,/x,200,1 1,a,1,GET,/y,200,2")])
    table, checkpoint = os.path.join(scratch, "archive"), os.path.join(scratch, "archive-checkpoint")
    streams.archive_parsed(file_lines(spark, source), table, checkpoint, AVAILABLE_NOW)
    write_log_file(os.path.join(source, "log_lines_1.parquet"), [(2, "2,b,2,GET,/z,200,3")])
    streams.archive_parsed(file_lines(spark, source), table, checkpoint, AVAILABLE_NOW)
    streams.archive_parsed(file_lines(spark, source), table, checkpoint, AVAILABLE_NOW)
    got = sorted(r.idx for r in spark.read.parquet(table).collect())
    assert got == ["0", "1", "2"]


def test_stream_equals_batch_on_real_lines(spark, sf_small):
    """Drained to its end, the stream's windowed counts equal the same query run as a batch."""
    from cobalt.operators.logs import records, sliding, window_bounds
    from cobalt.sources.tables import read_table

    streamed = {(r.window_start, r.window_end): r.gif_count for r in streams.stream_match_counts(spark, sf_small).collect()}
    lines = read_table(spark, sf_small, "log_lines")
    batch = window_bounds(records(lines).where(F.col("log_entry").contains("gif")).groupBy(sliding()).count())
    assert streamed == {(r.window_start, r.window_end): r["count"] for r in batch.collect()}


CONSOLE_JOB = """
import sys
from pyspark.sql import SparkSession
from cobalt.plans import streams
from cobalt.streaming.runner import to_console

spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "1")
         .config("spark.sql.session.timeZone", "UTC").getOrCreate())
query = to_console(streams.records_query(streams.lines(spark, sys.argv[1])), num_rows=100, trigger={"availableNow": True})
query.awaitTermination(120)
"""


def test_console_sink_prints_long_records_whole(scratch):
    # More rows than Spark's usual twenty, and a record far longer than its usual column.
    long = "7,h,5,GET,/" + "x" * 500 + ",200,3"
    write_log_file(os.path.join(scratch, "log_lines.parquet"), [(k, f"{k},h,5,GET,/p{k},200,3") for k in range(40)] + [(60, long)])
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # A session of its own, as only a new process shows what the sink prints.
    ran = subprocess.run([sys.executable, "-c", CONSOLE_JOB, scratch], cwd=root, capture_output=True, text=True, timeout=300)
    assert long in ran.stdout and "39,h,5,GET,/p39,200,3" in ran.stdout and "1970-01-01 00:01:00" in ran.stdout, ran.stderr[-2000:]


def test_split_keeps_empty_records_and_breaks_urls_at_spaces(spark, scratch):
    write_log_file(os.path.join(scratch, "log_lines.parquet"), [(5, "1,a,5,GET,/my page.html,200,3  2,b,5,GET,/x,200,4 ")])
    got = [r.log_entry for r in streams.stream_records(spark, scratch).collect()]
    assert sorted(got) == sorted(["1,a,5,GET,/my", "page.html,200,3", "", "2,b,5,GET,/x,200,4", ""])


def test_each_record_lands_in_two_windows(spark, sf_small):
    from cobalt.operators.logs import parsed_records
    from cobalt.sources.tables import read_table

    windows = streams.stream_requests_per_host_window(spark, sf_small)
    total = windows.agg(F.sum("request_count")).first()[0]
    records = parsed_records(read_table(spark, sf_small, "log_lines")).where(F.col("hostname").isNotNull()).count()
    assert total == 2 * records


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_does_not_depend_on_ansi_mode(spark, base, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = streams.stream_host_bytes(spark, base).collect()
        assert {(int(r.window_start.timestamp()), r.hostname): r.total_bytes for r in rows}[(0, "a")] == 107
        texts = spark.createDataFrame([("12.7",), ("-",), ("3000000000",)], "t string")
        assert [r.v for r in texts.select(int32_lenient(F.col("t")).alias("v")).collect()] == [12, None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_trailing_newline_is_not_a_number(spark):
    texts = spark.createDataFrame([("12\n",), ("12",)], "t string")
    assert [r.v for r in texts.select(int32_lenient(F.col("t")).alias("v")).collect()] == [None, 12]
    rows = typed_records(spark.createDataFrame([("1,h,1,GET,/a,200,10\n", at(0))], "log_entry string, timestamp timestamp")).collect()
    assert rows[0].malformed


def test_live_trigger_runs_for_a_bounded_time(spark, base, scratch):
    from cobalt.streaming.runner import run_for

    query = (
        streams.records_query(streams.lines(spark, base)).writeStream.format("parquet")
        .option("path", os.path.join(scratch, "live")).option("checkpointLocation", os.path.join(scratch, "live-cp"))
        .trigger(processingTime="1 second").start()
    )
    deadline = time.time() + 120
    while sum(p["numInputRows"] for p in query.recentProgress) < 2 and time.time() < deadline:
        time.sleep(0.2)
    run_for(query, 1)
    assert not query.isActive
    assert spark.read.parquet(os.path.join(scratch, "live")).count() == 5


def test_bounded_state_dedup_drops_repeats(spark, scratch):
    folder = os.path.join(scratch, "dups")
    os.makedirs(folder)
    write_log_file(os.path.join(folder, "log_lines_0.parquet"), [(10, "a"), (10, "a"), (11, "a"), (12, "b")])
    run = StreamRun.new(spark, "test-dedup-within")
    append_to_files(streams.line_dedup_within_query(file_lines(spark, folder)), run)
    got = sorted((r.value, int(r.timestamp.timestamp())) for r in spark.read.parquet(run.out).collect())
    assert got == [("a", 10), ("a", 11), ("b", 12)]


def test_regex_parse_quarantines_malformed_records(spark, base):
    from cobalt.streaming.runner import split_table

    run = StreamRun.new(spark, "test-regex")
    from cobalt.streaming.runner import append_split

    outputs = {
        "records": lambda b: b.where(~F.col("malformed")).select(*streams.TYPED_SCHEMA.fieldNames()),
        "quarantine": lambda b: b.where(F.col("malformed")).select("log_entry", "arrival"),
    }
    append_split(streams.regex_parse_query(streams.lines(spark, base)), run, outputs)
    good = split_table(spark, run, "records", streams.TYPED_SCHEMA).collect()
    bad = split_table(spark, run, "quarantine", streams.QUARANTINE_SCHEMA).collect()
    assert sorted(r.idx for r in good) == [0, 1, 2, 3]
    assert [r.log_entry for r in bad] == ["4,c"]


def test_lines_from_a_folder_of_part_files(spark, base, scratch):
    from cobalt.sources.tables import read_table

    read_table(spark, base, "log_lines").repartition(3).write.parquet(os.path.join(scratch, "log_lines.parquet"))
    assert streams.stream_records(spark, scratch).count() == 5


def test_watermarked_leaderboard_ranks_closed_windows(spark, scratch):
    """With lines in arrival order, each closed window's ranking equals the exact one."""
    folder = os.path.join(scratch, "ordered")
    os.makedirs(folder)
    now = time.time() - 100
    batches = [
        [(10, "0,a,10,GET,/x,200,100 1,b,10,GET,/y,200,50"), (20, "2,c,20,GET,/x,200,70")],
        [(50, "3,a,50,GET,/x,200,5 4,d,50,GET,/x,200,500")],
        [(200, "5,a,200,GET,/x,200,1")],
    ]
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"log_lines_{i}.parquet")
        write_log_file(path, rows)
        os.utime(path, (now + i, now + i))
    got = {(int(r.window_start.timestamp()), r.rank): (r.hostname, r.total_bytes)
           for r in streams.stream_window_top_hosts_watermarked(spark, folder).collect()}
    exact = {(int(r.window_start.timestamp()), r.rank): (r.hostname, r.total_bytes)
             for r in streams.stream_window_top_hosts(spark, folder).collect()}
    closed = {key: value for key, value in exact.items() if key[0] + 60 <= 200 - 3}
    assert got == closed and {k[0] for k in got} == {-30, 0, 30}

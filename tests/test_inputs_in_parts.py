"""Tables that arrive as several files, and values at the edge of what the jobs accept."""

import os

import pytest

from cobalt.plans import graph, streams, trips
from cobalt.session import bounded_broadcast
from cobalt.streaming.runner import state_partitions
from tables import utc, write_log_file, write_table


def test_graph_reads_every_trip_file(spark, scratch):
    write_table(spark, scratch, "green_trips_2023-01", [{"PULocationID": 1, "DOLocationID": 2}], "green_trips")
    write_table(spark, scratch, "green_trips_2023-02", [{"PULocationID": 2, "DOLocationID": 3}], "green_trips")
    assert graph.edge_count(spark, scratch).first().edge_count == 2
    assert sorted(tuple(r) for r in graph.edges(spark, scratch).collect()) == [(1, 2), (2, 3)]


def test_running_count_covers_every_file_of_the_stream(spark, scratch):
    for i in range(3):
        write_log_file(os.path.join(scratch, f"log_lines_{i}.parquet"), [(100 + i, f"{i},h1,1,GET,/a,200,5")])
    found = streams.stream_host_successes(spark, scratch, trigger={"processingTime": "1 second"})
    assert [tuple(r) for r in found.collect()] == [("h1", 3)]


def test_late_records_count_times_of_any_length(spark, scratch):
    # Times made up for the test: 14 digits, 25 digits and one that isn't a number.
    times = ["10", "99999999999999", "9" * 25, "x1"]
    write_log_file(os.path.join(scratch, "log_lines.parquet"), [(100, f"{i},h,{t},GET,/,200,1") for i, t in enumerate(times)])
    row = streams.stream_late_records(spark, scratch).first()
    assert (row.record_count, row.late_count, row.max_delay_seconds) == (3, 1, 90.0)


def test_streams_start_with_the_sessions_partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        with state_partitions(spark) as n:
            assert n == 64 and spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_zone_pair_sums_keep_fractions_of_a_cent(spark, scratch):
    trip = {"PULocationID": 1, "DOLocationID": 2, "fare_amount": 0.125, "tip_amount": 0.0, "trip_distance": 1.0}
    write_table(spark, scratch, "yellow_trips", [trip, trip])
    assert trips.zone_pair_counts(spark, scratch).first().total_fare == 0.25


def test_clean_load_replaces_its_output_under_dynamic_overwrite(spark, scratch):
    def load(month):
        base = os.path.join(scratch, month)
        write_table(spark, base, "yellow_trips", [{
            "tpep_pickup_datetime": utc(f"{month}-03 10:00:00"), "tpep_dropoff_datetime": utc(f"{month}-03 10:10:00"),
            "PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.0, "fare_amount": 5.0, "total_amount": 5.0, "passenger_count": 1.0}])
        return trips.clean_load(spark, base, out=os.path.join(scratch, "out")).count()

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert (load("2023-01"), load("2023-02")) == (1, 1)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


@pytest.mark.parametrize("length, hinted", [(10, True), (2_000, False)])
def test_broadcast_bound_counts_real_text(spark, length, hinted):
    side = spark.createDataFrame([(i, "x" * length) for i in range(10)], "k int, t string")
    plan = bounded_broadcast(side, max_bytes=10_000)._jdf.queryExecution().logical().toString()
    assert ("broadcast" in plan.lower()) is hinted

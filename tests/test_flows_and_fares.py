"""Account flows, traced money, distance maps, host visits, fleets and fare estimates on small made-up tables."""

import os
import random
from datetime import timedelta
from decimal import Decimal

from cobalt.plans import graph, ledger, streams, trips
from tables import utc, write_log_file, write_table


def transfers(spark, folder, rows):
    """Made-up transactions (hash, block, index, sender, receiver, value), all but those of block 9 in exported blocks."""
    write_table(spark, folder, "eth_blocks", [{"hash": f"b{n}", "number": n} for n in range(9)])
    write_table(spark, folder, "eth_transactions", [
        {"hash": h, "block_hash": f"b{b}", "block_number": b, "transaction_index": i, "from_address": s, "to_address": r, "value": Decimal(v)}
        for h, b, i, s, r, v in rows])


def test_account_flows(spark, scratch):
    transfers(spark, scratch, [("t1", 1, 0, "0xA", "0xb", 5), ("t1", 1, 0, "0xA", "0xb", 5), ("t2", 1, 1, "0xa", "0xA", 2),
                               ("t3", 2, 0, "0xb", None, 10**27), ("t4", 9, 0, "0xa", "0xc", 7), ("t5", 2, 1, "0xb", "0xd", 0)])
    assert sorted(map(tuple, ledger.account_flows(spark, scratch).collect())) == [
        ("0xa", 7, 2, -5, 2, 1), ("0xb", 10**27, 5, 5 - 10**27, 2, 1), ("0xd", 0, 0, 0, 0, 1)]


def test_funds_trace_follows_time(spark, scratch):
    draw = random.Random(4)
    rows = [(f"t{k}", draw.randrange(9), draw.randrange(6), f"0x{draw.randrange(25)}", f"0x{draw.randrange(25)}", draw.randrange(3))
            for k in range(60)] + [("u1", 3, 1, "0xS", "0x1", 1), ("u2", 3, 1, "0x1", "0xlate", 1), ("u3", 9, 0, "0xS", "0xorphan", 1)]
    transfers(spark, scratch, rows)
    since = {}
    for at in sorted({r[1:3] for r in rows if r[1] < 9}):  # one position after the other
        paid = [r for r in rows if r[1:3] == at and r[5] > 0 and r[3] != r[4]]
        new = {r[4].lower() for r in paid if r[3] == "0xS" or since.get(r[3].lower(), at) < at}
        since.update({a: at for a in new if a not in since and a != "0xs"})
    got = {r.account: (r.block_number, r.transaction_index) for r in ledger.funds_trace(spark, scratch, "0xS").collect()}
    assert got == since and "0x1" in got and "0xlate" not in got and len(got) > 3


def test_funds_trace_starts_at_the_busiest_sender(spark, scratch):
    transfers(spark, scratch, [("t1", 1, 0, "0xB", "0xc", 1), ("t2", 1, 1, "0xa", "0xd", 1)])
    assert [tuple(r) for r in ledger.funds_trace(spark, scratch).collect()] == [("0xd", 1, 1)]


def test_distance_maps(spark, scratch):
    write_table(spark, scratch, "taxi_zones", [{"LocationID": k} for k in (1, 2, 3, 4, 4)])
    write_table(spark, scratch, "green_trips", [{"PULocationID": a, "DOLocationID": b} for a, b in [(1, 2), (1, 2), (2, 3), (3, 3), (3, 9), (9, 4)]])
    assert {r.id: r.distances for r in graph.distance_maps(spark, scratch).collect()} == {
        1: {1: 0, 2: 1, 3: 2}, 2: {2: 0, 3: 1}, 3: {3: 0}, 4: {4: 0}}


def test_late_line_joins_two_visits(spark, scratch):
    line = lambda host: f"0,{host},1,GET,/,200,1"
    for i, rows in enumerate([[(0, line("a")), (3000, line("a")), (0, line("b")), (1800, line("b"))], [(1500, line("a")), (5, "x")]]):
        write_log_file(os.path.join(scratch, f"log_lines_{i}.parquet"), rows)
    got = sorted((r.hostname, r.session_start.timestamp(), r.session_end.timestamp(), r.request_count)
                 for r in streams.stream_host_sessions(spark, scratch).collect())
    assert got == [("a", 0, 3000, 3), ("b", 0, 0, 1), ("b", 1800, 1800, 1)]


def test_fleets_side_by_side(spark, scratch):
    write_table(spark, scratch, "taxi_zones", [{"LocationID": 1, "Borough": b} for b in ("Y", "X", None)])
    write_table(spark, scratch, "yellow_trips", [{"tpep_pickup_datetime": utc("2023-01-31 23:59:59"), "PULocationID": z, "total_amount": a}
                                                 for z, a in [(1, 10.1), (1, -0.2), (7, 3.0)]])
    write_table(spark, scratch, "green_trips", [{"lpep_pickup_datetime": utc("2023-01-01 00:00:00"), "PULocationID": 1, "total_amount": 4.0}])
    assert sorted(map(tuple, trips.fleet_compare(spark, scratch).collect()), key=str) == [
        ("2023-01", "X", 2, 1, 9.9, 4.0, 1 / 3), ("2023-01", None, 1, 0, 3.0, 0.0, 0.0)]


def test_fares_follow_distance_and_duration_despite_faults(spark, scratch):
    draw = random.Random(2)

    def ride(month, k):
        miles, minutes = draw.uniform(0.5, 20), draw.uniform(3, 60)
        start = utc(f"2023-{month:02}-05 10:00:00") + timedelta(minutes=k)
        fare = 3 + 2.5 * miles + 0.5 * minutes if k % 10 else 70.0  # every tenth fare is flat
        return {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + timedelta(minutes=minutes), "trip_distance": miles, "fare_amount": fare}

    unusable = {**ride(12, 1), "trip_distance": 0.0}
    write_table(spark, scratch, "yellow_trips", [ride(1 + k % 11, k) for k in range(4000)] + [ride(12, k) for k in range(300)] + [unusable])
    rows = trips.fare_estimates(spark, scratch).collect()
    off = sorted(abs(r.expected_fare - r.fare_amount) for r in rows)
    assert len(rows) == 300 and off[150] < 4


def test_monthly_exports_keep_every_value(spark, scratch):
    from cobalt.sources.csv import CSV_TEXT

    flags = [None, "", " N ", 'say "hi", \\', "é\nß\r\nx\r", "\\\"", "NULL"]
    rows = [{"VendorID": k, "lpep_pickup_datetime": utc("2023-01-01 00:00:00.000001"), "store_and_fwd_flag": f,
             "trip_distance": 0.1 + 0.2, "tip_amount": -0.0} for k, f in enumerate(flags)]
    write_table(spark, scratch, "green_trips", rows)
    table = spark.read.parquet(os.path.join(scratch, "green_trips.parquet"))
    for month in ("a", "b"):
        table.write.options(**CSV_TEXT).csv(os.path.join(scratch, "exports", month))
    loaded = trips.load_monthly_exports(spark, os.path.join(scratch, "exports", "*", "*.csv"))
    assert sorted(map(str, loaded.collect())) == sorted(map(str, table.collect() * 2))

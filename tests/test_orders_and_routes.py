"""Analyses of order in time and of ways through graphs, against plain computations over the same tables."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from cobalt.plans import graph, ledger, streams, trips
from cobalt.sources.tables import read_table
from tables import utc, write_log_file, write_table


@pytest.fixture(params=["smallest", "odd"])
def folder(request, sf_small, odd_dir):
    return sf_small if request.param == "smallest" else odd_dir


def rows_of(spark, folder, name):
    return read_table(spark, folder, name).collect()


def distinct_payments(spark, folder):
    blocks = {b.hash for b in rows_of(spark, folder, "eth_blocks")}
    return {t.hash: t for t in rows_of(spark, folder, "eth_transactions")
            if t.block_hash in blocks and t.value > 0 and t.from_address and t.to_address}.values()


def test_peak_underway_equals_sweep(spark, folder):
    usable = defaultdict(list)
    for t in rows_of(spark, folder, "yellow_trips"):
        if timedelta(0) < t.tpep_dropoff_datetime - t.tpep_pickup_datetime <= timedelta(days=1):
            usable[t.PULocationID].append((t.tpep_pickup_datetime, t.tpep_dropoff_datetime))
    want = set()
    for zone, spans in usable.items():
        days = {s.date() for s, _ in spans} | {(e - timedelta(microseconds=1)).date() for _, e in spans}
        for day in days:
            midnight = datetime(day.year, day.month, day.day)
            instants = {midnight} | {s for s, _ in spans if s.date() == day}
            peak, start = max((sum(s <= i < e for s, e in spans), -(i - midnight)) for i in instants)
            want.add((zone, day, peak, midnight - start))
    assert set(map(tuple, trips.peak_underway(spark, folder).collect())) == want


def test_peak_counts_trips_over_midnight(spark, scratch):
    ride = lambda a, b: {"PULocationID": 7, "tpep_pickup_datetime": utc(a), "tpep_dropoff_datetime": utc(b)}
    write_table(spark, scratch, "yellow_trips", [
        ride("2023-03-01 23:50:00", "2023-03-02 00:10:00"), ride("2023-03-01 23:55:00", "2023-03-02 00:00:00"), ride("2023-03-02 00:10:00", "2023-03-02 00:20:00"),
        ride("2023-03-03 00:00:00", "2023-03-04 00:00:00"), ride("2023-03-05 00:00:00", "2023-03-06 00:00:01"), ride("2023-03-05 09:00:00", "2023-03-05 09:00:00")])
    got = {r.day.day: (r.peak_trips, r.peak_start) for r in trips.peak_underway(spark, scratch).collect()}
    at = lambda day, *time: datetime(2023, 3, day, *time)
    assert got == {1: (2, at(1, 23, 55)), 2: (1, at(2)), 3: (1, at(3))}


def test_forecast_learns_from_the_past_alone(spark, scratch, sf_mid):
    draw = random.Random(4)
    start = datetime(2023, 1, 1, tzinfo=timezone.utc)
    # Three zones with a daily pattern; one more appears in December only.
    rides = [{"PULocationID": 1 + k % 3, "tpep_pickup_datetime": start + timedelta(days=k % 365, hours=draw.choice([8, 8, 9, 18]), minutes=draw.randrange(60))}
             for k in range(20_000)]
    late = [{"PULocationID": 9, "tpep_pickup_datetime": utc("2023-12-24 10:00:00")}, {"PULocationID": 1, "tpep_pickup_datetime": utc("2024-01-01 00:00:00")}]
    write_table(spark, scratch, "yellow_trips", rides + late)
    rows = trips.demand_forecast(spark, scratch).collect()
    assert len(rows) == 3 * 31 * 24 and sum(r.actual_trips for r in rows) == sum(r["tpep_pickup_datetime"].month == 12 for r in rides)
    write_table(spark, scratch, "yellow_trips", [r for r in rides if r["tpep_pickup_datetime"].month < 12])
    assert {(r[0], r[1], r[2]) for r in trips.demand_forecast(spark, scratch).collect()} == {(r[0], r[1], r[2]) for r in rows}

    real = trips.demand_forecast(spark, sf_mid).toPandas()
    actual = real.set_index(["PULocationID", "pickup_hour"]).actual_trips
    week = real[real.pickup_hour >= "2023-12-08"]
    before = actual.reindex(list(zip(week.PULocationID, week.pickup_hour - timedelta(days=7)))).to_numpy()
    assert ((week.expected_trips - week.actual_trips) ** 2).sum() <= 0.6 * ((before - week.actual_trips) ** 2).sum()
    assert abs(real.expected_trips.sum() / real.actual_trips.sum() - 1) < 1 / 3 and real.expected_trips.min() >= 0


@pytest.mark.parametrize("blocks_together", [1_000, 1, 10**9])
def test_origins_equal_search(spark, folder, blocks_together):
    received = defaultdict(list)
    payments = distinct_payments(spark, folder)
    for t in payments:
        received[t.to_address.lower()].append(t)
    want = set()
    for t in payments:
        earlier = [p for p in received[t.from_address.lower()] if (p.block_number, p.transaction_index) < (t.block_number, t.transaction_index)]
        place = max(((p.block_number, p.transaction_index) for p in earlier), default=None)
        last = min((p for p in earlier if (p.block_number, p.transaction_index) == place), key=lambda p: p.hash, default=None)
        want.add((t.hash, t.from_address.lower(), t.value, last and last.hash, last and last.value, last and t.block_timestamp - last.block_timestamp))
    got = ledger.payment_origins(spark, folder, blocks_together).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_retention_within_stated_error(spark, folder):
    times = {b.hash: b.timestamp for b in rows_of(spark, folder, "eth_blocks")}
    months = defaultdict(set)
    for t in rows_of(spark, folder, "eth_transactions"):
        if t.block_hash in times and t.from_address:
            months[datetime.fromtimestamp(times[t.block_hash], timezone.utc).strftime("%Y-%m")].add(t.from_address.lower())
    got = {(r.month, r.later_month): r for r in ledger.sender_retention(spark, folder).collect()}
    assert set(got) == set(combinations(sorted(months), 2))
    for (a, b), r in got.items():
        assert abs(r.senders - len(months[a])) <= 0.05 * len(months[a])
        assert abs(r.returning_senders - len(months[a] & months[b])) <= 0.05 * len(months[a] | months[b])


def test_many_senders_return(spark, scratch):
    blocks = [{"hash": f"b{m}", "timestamp": int(utc(f"2015-{m:02}-05 00:00:00").timestamp())} for m in (8, 9)]
    write_table(spark, scratch, "eth_blocks", blocks)
    account = F.concat(F.lit("0xA"), F.col("id") % 300_000)
    tx = spark.range(600_000).where("id < 450000").select(account.alias("from_address"), F.when(F.col("id") < 300_000, "b8").otherwise("b9").alias("block_hash"))
    write_table(spark, scratch, "eth_transactions", [])
    empty = read_table(spark, scratch, "eth_transactions")
    empty.unionByName(tx, allowMissingColumns=True).write.parquet(f"{scratch}/eth_transactions-2.parquet")
    (r,) = ledger.sender_retention(spark, scratch).collect()
    assert abs(r.senders - 300_000) < 6_000 and abs(r.returning_senders - 150_000) < 6_000


def test_clustering_equals_search(spark, folder):
    partners = defaultdict(set)
    for t in distinct_payments(spark, folder):
        a, b = t.from_address.lower(), t.to_address.lower()
        if a != b:
            partners[a].add(b)
            partners[b].add(a)
    got = {r.account: r for r in ledger.account_clustering(spark, folder).collect()}
    assert set(got) == set(partners)
    for account, own in partners.items():
        found = sum(b in partners[a] for a, b in combinations(own, 2))
        pairs = len(own) * (len(own) - 1) // 2
        assert (got[account].partner_count, got[account].triangle_count) == (len(own), found)
        assert got[account].clustering == (pytest.approx(found / pairs) if pairs else None)


def test_quickest_routes_equal_dijkstra(spark, folder):
    zones = {z.LocationID for z in rows_of(spark, folder, "taxi_zones")}
    times = defaultdict(list)
    for t in rows_of(spark, folder, "green_trips"):
        seconds = (t.lpep_dropoff_datetime - t.lpep_pickup_datetime).total_seconds()
        if 0 < seconds <= 86_400 and {t.PULocationID, t.DOLocationID} <= zones:
            times[t.PULocationID, t.DOLocationID].append(seconds)
    links = defaultdict(dict)
    for (a, b), seconds in times.items():
        links[a][b] = median(seconds)
    want = {}
    for start in zones:
        todo = [(0.0, start)]
        while todo:
            length, at = heapq.heappop(todo)
            if (start, at) not in want:
                want[start, at] = length
                for end, more in links[at].items():
                    heapq.heappush(todo, (length + more, end))
        del want[start, start]
    rows = graph.quickest_routes(spark, folder).collect()
    assert {(r.src, r.dst): r.seconds for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert (r.path[0], r.path[-1]) == (r.src, r.dst) and sum(links[a][b] for a, b in zip(r.path, r.path[1:])) == r.seconds


def test_landmarks_are_looked_up_in_the_maps(spark, sf_small):
    rows = graph.landmark_distances(spark, sf_small, (1, 161)).collect()
    hops = {(r.id, r.landmark): r.distance for r in graph.hops_to_landmarks(spark, sf_small, (1, 161)).collect()}
    assert {(r.id, m): r[f"hops_to_{m}"] for r in rows for m in (1, 161) if r[f"hops_to_{m}"] is not None} == hops


# ---------------------------------------------------------------------------------------------
# Streams. Hosts, pages and requests are made up for the tests.


def requests(seed, n, hosts=4):
    draw = random.Random(seed)
    clock, lines = Counter(), []
    for k in range(n):
        host = f"h{draw.randrange(hosts)}"
        clock[host] += draw.choice([0, 1, 5, 20, 59, 60, 61, 400, 1799, 1800] if draw.random() < 0.5 else [1, 7])
        url = draw.choice(["/a.html", "/b.html", "/c/", "/d.gif", "/a.html?x=1"])
        lines.append(f"{k % 97},{host},{1_719_800_000 + clock[host]},{draw.choice(['GET', 'GET', 'POST'])},{url},{draw.choice([200, 200, 404, 500, 302])},{draw.choice(['-', 17])}")
    draw.shuffle(lines)
    return lines + lines[:n // 10]


def typed(lines):
    parts = [line.split(",") for line in lines]
    return [(int(i), h, int(t), m, u, int(c), b) for i, h, t, m, u, c, b in parts]


def by_host(records):
    found = defaultdict(list)
    for r in records:
        found[r[1]].append(r)
    return found


@pytest.fixture()
def received(spark, scratch):
    """Write lines in several files, as they would arrive over time, and return their typed records."""
    def write(lines):
        for part in range(3):
            write_log_file(f"{scratch}/log_lines-{part}.parquet", [(1_719_900_000 + k, line) for k, line in enumerate(lines[part::3])] + [(1, "not,a record")])
        return typed(lines)
    return write


@pytest.mark.parametrize("minutes_together", [10, 1, 10_000])
def test_failure_bursts_equal_plain_scan(spark, scratch, received, minutes_together):
    records = received(requests(1, 3_000))
    want = set()
    for host, own in by_host(set(records)).items():
        failures, last = [], None
        for idx, _, t, _, _, code, _ in sorted(own, key=lambda r: (r[2], r[0], r[5] < 400)):
            if last is not None and t - last >= 1800:
                failures = []
            last = t
            if code >= 400:
                failures.append(t)
                continue
            if len(failures) >= 3:
                want.add((host, failures[0], t, idx, len(failures)))
            failures = []
    landed = streams.stream_regex_parse(spark, scratch)
    got = streams.failure_bursts(landed, minutes_together=minutes_together).selectExpr(
        "hostname", "unix_seconds(first_failure)", "unix_seconds(success_time)", "success_idx", "failure_count").collect()
    assert len(want) > 20 and sorted(map(tuple, got)) == sorted(want)


def test_pages_before_errors_equal_plain_search(spark, scratch, received):
    records = received(requests(2, 2_000))
    errors = {host: {r[2] for r in own if r[5] >= 400} for host, own in by_host(records).items()}
    counts, followed = Counter(), Counter()
    for _, host, t, _, url, _, _ in records:
        counts[url] += 1
        followed[url] += any(t < e <= t + 60 for e in errors[host])
    got = streams.stream_pages_before_errors(spark, scratch).collect()
    assert {r.url: (r.request_count, r.followed_count, r.followed_share) for r in got} == {
        u: (n, followed[u], followed[u] / n) for u, n in counts.items()}


def test_shared_paths_equal_plain_search(spark, scratch, received):
    records = received(requests(3, 5_000, hosts=60))
    visits = []
    for own in by_host(set(records)).values():
        last = None
        for idx, _, t, method, url, code, _ in sorted(own, key=lambda r: (r[2], r[0], r[4])):
            if method == "GET" and code == 200 and url.endswith((".html", "/")):
                if last is None or t - last >= 1800:
                    visits.append([])
                visits[-1].append(url)
                last = t

    def contains(visit, path):
        rest = iter(visit)
        return all(page in rest for page in path)

    want, longer = {}, [()]
    while longer:
        grown = [(*path, page) for path in longer for page in ("/a.html", "/b.html", "/c/")]
        counts = {path: sum(contains(v, path) for v in visits) for path in grown}
        longer = [path for path, n in counts.items() if n >= max(10, len(visits) / 1000)]
        want |= {" ".join(path): (len(path), counts[path]) for path in longer if len(path) > 1}
    got = {r.path: (r.page_count, r.visit_count) for r in streams.stream_shared_paths(spark, scratch).collect()}
    assert got == want and max(n for n, _ in want.values()) > 2

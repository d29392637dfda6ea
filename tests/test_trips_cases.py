"""Trip analyses on a hand-built table: period bounds, route labels and the tip ratio's corner cases."""

from __future__ import annotations

import pytest

from cobalt.plans import trips
from tables import utc, write_table

ZONES = [
    {"LocationID": 1, "Borough": "North", "Zone": "A", "service_zone": "Core Zone"},
    {"LocationID": 2, "Borough": "North", "Zone": "B", "service_zone": "Core Zone"},
    {"LocationID": 3, "Borough": "South", "Zone": "C", "service_zone": "Outer Zone"},
    {"LocationID": 4, "Borough": "South", "Zone": "D", "service_zone": "Outer Zone"},
]

# Trips made up for the test.
# pickup, pickup zone, drop-off zone, fare, distance, passengers, tip
TRIPS = [
    ("2023-02-01 00:00:00", 1, 3, 60.0, 0.5, 2.0, 2.01),
    ("2023-02-03 09:00:00", 1, 2, 50.0, 0.5, 1.0, 0.0),
    ("2023-02-03 10:00:00", 3, 1, 60.0, 1.0, 3.0, 0.01),
    ("2023-02-07 00:00:00", 3, 4, 70.0, 0.2, 0.0, 4.0),
    ("2023-02-07 00:00:01", 99, 3, 70.0, 0.2, 1.0, 3.0),
    ("2022-02-10 12:00:00", 3, 99, 10.0, 2.0, None, 5.0),
    ("2023-03-01 08:00:00", 99, 99, 10.0, 2.0, 2.0, 1.0),
    (None, 1, 3, 80.0, 0.1, 1.0, 9.0),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("trips"))
    write_table(spark, folder, "taxi_zones", ZONES)
    rows = [
        {
            "VendorID": 1,
            "tpep_pickup_datetime": utc(ts),
            "tpep_dropoff_datetime": utc(ts),
            "PULocationID": pu,
            "DOLocationID": do,
            "fare_amount": fare,
            "trip_distance": dist,
            "passenger_count": pax,
            "tip_amount": tip,
        }
        for ts, pu, do, fare, dist, pax, tip in TRIPS
    ]
    write_table(spark, folder, "yellow_trips", rows)
    return folder


def test_costly_short_bound_is_midnight(spark, base):
    got = [tuple(r) for r in trips.costly_short_daily(spark, base).collect()]
    assert got == [("2023-02-01", 1), ("2023-02-07", 1)]


def test_costly_short_whole_last_day(spark, base):
    got = [tuple(r) for r in trips.costly_short_daily_full_days(spark, base).collect()]
    assert got == [("2023-02-01", 1), ("2023-02-07", 2)]


def test_route_tips_corner_cases(spark, base):
    got = {(r.Month, r.route): (r.total_tip_amount, r.total_passenger_count, r.average_tip_per_passenger)
           for r in trips.route_tips(spark, base).collect()}
    assert got == {
        (2, "North to South"): (2.01, 2.0, 1.01),  # a half step rounds up
        (2, "North to North"): (0.0, 1.0, 0.0),
        (2, "South to North"): (0.01, 3.0, 0.0),  # zero after rounding
        (2, "South to South"): (4.0, 0.0, None),  # division by zero
        (2, "South"): (8.0, 1.0, 8.0),  # one side unknown; years merge; NULL passengers still add tips
        (3, ""): (1.0, 2.0, 0.5),  # both sides unknown
    }


def test_zero_tip_routes_excludes_null_ratio(spark, base):
    got = sorted((r.Month, r.route) for r in trips.zero_tip_routes(spark, base).collect())
    assert got == [(2, "North to North"), (2, "South to North")]


def test_top_tip_routes_order_and_nulls_last(spark, base):
    got = [(r.Month, r.route) for r in trips.top_tip_routes(spark, base).collect()]
    assert got[0] == (2, "South") and got[-1] == (2, "South to South")
    assert got[1:5] == [(2, "North to South"), (3, ""), (2, "North to North"), (2, "South to North")]


def test_year_month_keeps_years_apart(spark, base):
    got = {(r.pickup_month, r.route) for r in trips.route_tips_year_month(spark, base).collect()}
    assert ("2022-02", "South") in got and ("2023-02", "South") in got


def test_with_zones_keeps_unmatched_trips(spark, base):
    rows = trips.with_zones(spark, base).collect()
    assert len(rows) == len(TRIPS)
    unknown = [r for r in rows if r.Pickup_Borough is None]
    assert len(unknown) == 2


def test_validation_report_counts_every_rule(spark, base):
    got = {r.rule: r.row_count for r in trips.validation_report(spark, base).collect()}
    assert got == {"fare_not_positive": 0, "distance_negative": 0, "pickup_outside_2023": 2, "valid": 6}


def test_clean_load_replaces_its_output(spark, base, scratch):
    first = trips.clean_load(spark, base, out=scratch).count()
    second = trips.clean_load(spark, base, out=scratch).count()
    assert first == second == 6
    quarantine = spark.read.parquet(scratch + "/load_status=quarantine")
    rules = sorted(tuple(r.failed_rules) for r in quarantine.collect())
    assert rules == [("pickup_outside_2023",), ("pickup_outside_2023",)]


def test_dedup_keeps_sign_of_zero(spark, scratch):
    import math

    rows = [
        {"VendorID": 1, "tpep_pickup_datetime": utc("2023-01-01 00:00:00"), "airport_fee": -0.0, "fare_amount": 1.0},
        {"VendorID": 1, "tpep_pickup_datetime": utc("2023-01-01 00:00:00"), "airport_fee": -0.0, "fare_amount": 1.0},
        {"VendorID": 1, "tpep_pickup_datetime": utc("2023-01-01 00:00:00"), "airport_fee": 0.0, "fare_amount": 1.0},
        {"VendorID": 2, "tpep_pickup_datetime": None, "airport_fee": None, "fare_amount": None},
        {"VendorID": 2, "tpep_pickup_datetime": None, "airport_fee": None, "fare_amount": None},
    ]
    write_table(spark, scratch, "yellow_trips", rows)
    got = sorted((r.VendorID, None if r.airport_fee is None else math.copysign(1, r.airport_fee)) for r in trips.dedup(spark, scratch).collect())
    assert got == [(1, -1.0), (1, 1.0), (2, None)]


def test_clean_load_refuses_foreign_folder(spark, base, scratch):
    import os

    with open(os.path.join(scratch, "notes.txt"), "w") as handle:
        handle.write("not written by the load\n")
    with pytest.raises(FileExistsError):
        trips.clean_load(spark, base, out=scratch)
    assert os.path.exists(os.path.join(scratch, "notes.txt"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_does_not_depend_on_ansi_mode(spark, base, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {(r.Month, r.route): r.average_tip_per_passenger for r in trips.route_tips(spark, base).collect()}
        assert got[(2, "South to South")] is None and got[(2, "North to South")] == 1.01
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_salted_top_k_per_group_matches_direct(spark):
    from pyspark.sql import functions as F

    from cobalt.operators.relational import top_k_per_group

    # One hot group holding most rows, plus small ones; ties broken by the second key.
    rows = [("hot", i % 50, i) for i in range(3000)] + [(f"g{j}", j, j) for j in range(20)]
    df = spark.createDataFrame(rows, "g string, score int, id int")
    order = [F.col("score").desc(), F.col("id").asc()]
    direct = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 5).collect())
    salted = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 5, salt_buckets=16).collect())
    assert direct == salted and len([r for r in direct if r[0] == "hot"]) == 5


def test_enrichment_multiplies_rows_for_repeated_lookup_keys(spark):
    from cobalt.operators.enrich import zone_roles

    zones = spark.createDataFrame(
        [(1, "North", "A", "S"), (1, "South", "A2", "S"), (2, "East", "B", "S")],
        "LocationID int, Borough string, Zone string, service_zone string",
    )
    trips_df = spark.createDataFrame([(1, 1), (1, 2), (2, 9)], "PULocationID int, DOLocationID int")
    rows = sorted((r.Pickup_Borough, r.Dropoff_Borough) for r in zone_roles(trips_df, zones).collect())
    assert rows == [
        ("East", None),
        ("North", "East"), ("North", "North"), ("North", "South"),
        ("South", "East"), ("South", "North"), ("South", "South"),
    ]

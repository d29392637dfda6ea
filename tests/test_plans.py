"""Physical plans: filters reach the scan, lookups are broadcast, no Python evaluation or Cartesian product."""

from __future__ import annotations

import pytest

from cobalt.operators import graph as operators
from cobalt.plans import graph, ledger, trips
from cobalt.streaming.runner import StreamRun, latest_per_key


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print scan metadata (pushed filters, read schema) untruncated."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, sf_small):
    text = plan_text(trips.costly_short_daily(spark, sf_small))
    assert "PushedFilters" in text
    assert "GreaterThan(fare_amount,50.0)" in text and "LessThan(trip_distance,1.0)" in text
    assert "tpep_pickup_datetime" in text.split("PushedFilters")[1].split("]")[0]


def test_ledger_period_reaches_block_scan(spark, sf_small):
    text = plan_text(ledger.daily_activity_frame(spark, sf_small))
    assert "GreaterThanOrEqual(timestamp," in text and "LessThan(timestamp," in text


def test_projection_is_pruned(spark, sf_small):
    text = plan_text(trips.routes(spark, sf_small))
    schema = [line for line in text.splitlines() if "ReadSchema" in line and "tpep_pickup_datetime" in line][0]
    assert "fare_amount" not in schema and "tip_amount" not in schema


def test_zone_lookup_is_broadcast(spark, sf_small):
    text = plan_text(trips.with_zones(spark, sf_small))
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text


@pytest.mark.parametrize(
    "query",
    [trips.route_tips, trips.top_tip_routes_by_month, trips.unknown_zones, ledger.monthly_compare, ledger.miner_fees,
     graph.triplets, graph.same_area_count, graph.dangling_edges, graph.top_degree_zones],
)
def test_no_python_or_cartesian_operators(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text


def test_join_count_shuffles_only_per_hash_counts(spark, sf_small):
    text = plan_text(ledger.join_count(spark, sf_small))
    # Both sides are aggregated per hash before they meet.
    assert text.count("HashAggregate") >= 4


@pytest.mark.parametrize(
    "query",
    [trips.dedup, trips.unknown_zones, trips.route_tips, ledger.top_senders, ledger.daily_activity_frame,
     ledger.monthly_compare, graph.weighted_edges, graph.degree_table],
)
def test_hot_keys_are_reduced_before_the_shuffle(spark, sf_small, query):
    """Every shuffle that feeds an aggregation carries partial aggregates, not raw rows."""
    lines = plan_text(query(spark, sf_small)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and i > 0 and "HashAggregate" in lines[i - 1]:
            below = next((x for x in lines[i + 1:] if "Aggregate" in x or "Scan" in x or "Join" in x), "")
            assert "Aggregate" in below, (line, below)


def test_pagerank_round_is_one_join_and_one_aggregate(spark):
    state = spark.createDataFrame([(1, 1.0, 0.2, 0.2), (2, 0.0, 0.2, 0.2)], "id int, out_w double, rank double, delta double")
    rows = spark.createDataFrame([(1, 2, 1.0), (1, 1, None), (2, 2, None)], "src int, dst int, w double")
    step = operators.pagerank_round(state, rows, 0.2, 0.01)
    plan = step._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("Aggregate ") == 1
    assert {r.id: round(r.rank, 9) for r in step.collect()} == {1: 0.2, 2: 0.36}


def test_latest_updates_are_hashed_not_sorted(spark, scratch):
    updates = spark.createDataFrame([("a", 1, 0), ("a", 3, 2), ("a", 2, 1)], "k string, n long, batch_id long")
    updates.write.partitionBy("batch_id").parquet(f"{scratch}/updates")
    latest = latest_per_key(spark, StreamRun(scratch, ""), ["k"], updates.drop("batch_id").schema)
    assert "SortAggregate" not in plan_text(latest) and [tuple(r) for r in latest.collect()] == [("a", 3)]

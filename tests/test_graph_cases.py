"""Graph algorithms on a six-vertex graph with known answers, plus properties on the real tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cobalt.operators import graph as G
from cobalt.plans import graph
from tables import write_table

EDGES = [(2, 1), (2, 1), (2, 3), (3, 2), (4, 3), (4, 4), (1, 5), (6, 5)]

# Hops to vertex 1 and PageRank (reset 0.17, tolerance 0.01) of the six vertices.
EXPECTED = {
    1: (0, 1.0758958562),
    2: (1, 1.2179481189),
    3: (2, 1.0156264670),
    4: (3, 0.6786608208),
    5: (None, 1.6099041733),
    6: (None, 0.4019645638),
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("graph"))
    zones = [{"LocationID": i, "Borough": "B", "Zone": f"Z{i}", "service_zone": "S"} for i in range(1, 7)]
    write_table(spark, folder, "taxi_zones", zones)
    trips = [{"VendorID": 1, "PULocationID": s, "DOLocationID": d, "fare_amount": 1.0} for s, d in EDGES]
    # Two trips touching an unknown zone and one with no drop-off zone: dropped by the algorithms.
    trips += [{"VendorID": 1, "PULocationID": 1, "DOLocationID": 77}, {"VendorID": 1, "PULocationID": 77, "DOLocationID": 2},
              {"VendorID": 1, "PULocationID": 3, "DOLocationID": None}]
    write_table(spark, folder, "green_trips", trips)
    return folder


def test_pagerank_matches_known_values(spark, base):
    got = {r.id: r.pagerank for r in graph.pagerank(spark, base).collect()}
    assert set(got) == set(EXPECTED)
    for vid, (_, rank) in EXPECTED.items():
        assert math.isclose(got[vid], rank, rel_tol=1e-9), (vid, got[vid], rank)
    assert math.isclose(sum(got.values()), 6.0, rel_tol=1e-12)


def test_shortest_paths_match_known_hops(spark, base):
    got = {r.id_to_1: r.shortest_distance for r in graph.shortest_paths(spark, base).collect()}
    assert got == {f"{vid}->1": hops for vid, (hops, _) in EXPECTED.items()}


def test_degrees_count_parallel_edges_and_loops(spark, base):
    got = {r.id: (r.in_degree, r.out_degree) for r in graph.degree_table(spark, base).collect()}
    assert got == {1: (2, 1), 2: (1, 3), 3: (2, 1), 4: (1, 2), 5: (2, 0), 6: (0, 1)}


def test_dangling_edges_report_unknown_ends(spark, base):
    got = {(r.src, r.dst): r.trip_count for r in graph.dangling_edges(spark, base).collect()}
    assert got == {(1, 77): 1, (3, None): 1, (77, 2): 1}


def test_hops_property_on_real_tables(spark, sf_small):
    """Along every edge, the source is at most one hop farther from a landmark than the target."""
    hops = graph.hops_to_landmarks(spark, sf_small)
    _, pairs = graph._clean_pairs(spark, sf_small)
    s = hops.select(F.col("id").alias("src"), "landmark", F.col("distance").alias("ds"))
    d = hops.select(F.col("id").alias("dst"), "landmark", F.col("distance").alias("dd"))
    joined = pairs.join(d, "dst").join(s, ["src", "landmark"], "left")
    bad = joined.where(F.col("ds").isNull() | (F.col("ds") > F.col("dd") + 1)).count()
    assert bad == 0


def test_pagerank_sums_to_vertex_count(spark, sf_small):
    ranks = graph.pagerank(spark, sf_small)
    row = ranks.agg(F.count("*").alias("n"), F.sum("pagerank").alias("s")).first()
    assert math.isclose(row.s, row.n, rel_tol=1e-9)


def test_round_limit_raises(spark, base):
    ids, pairs = graph._clean_pairs(spark, base)
    with pytest.raises(RuntimeError):
        G.pagerank(ids, pairs, max_rounds=2)


def test_distance_maps_and_lookup(spark, base):
    ids, pairs = graph._clean_pairs(spark, base)
    hops = G.hops_to_landmarks(ids, pairs, [1, 5])
    maps = G.distance_maps(ids, hops)
    got = {r.id: (dict(r.distances), r.to_1) for r in maps.select("id", "distances", G.distance_to(1).alias("to_1")).collect()}
    assert got[6] == ({5: 1}, None)
    assert got[4] == ({1: 3, 5: 4}, 3)
    assert got[5] == ({5: 0}, None)


def test_search_round_limit_raises(spark, base):
    ids, pairs = graph._clean_pairs(spark, base)
    with pytest.raises(RuntimeError):
        G.hops_to_landmarks(ids, pairs, [1], max_rounds=1)

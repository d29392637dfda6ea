"""The zone graph: taxi zones are vertices and every street-hail (green) trip is a directed edge.

Vertices come from the zone lookup (read by position as ``id, Borough, Zone, service_zone``); edges
run from pickup to drop-off zone. Parallel edges and self-loops are kept. Algorithms that need a
clean graph (degrees, hops, PageRank) keep only edges whose two ends are vertex ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalt.functions.text import join_present
from cobalt.operators import graph as G
from cobalt.operators.relational import top_k
from cobalt.session import bounded_broadcast, use_utc
from cobalt.sources.schemas import ZONE_VERTICES
from cobalt.sources.tables import find_table, read_declared, read_table

# PageRank reset probability and tolerance.
RESET_PROBABILITY = 0.17
TOLERANCE = 0.01

# Landmark zones for hop counts: the single landmark of the shortest-path report, and the set used
# by the multi-landmark report.
SHORTEST_PATH_LANDMARK = 1
LANDMARKS = (1, 82, 161)


def read_vertices(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The zone lookup as vertices, columns bound by position to ``id, Borough, Zone, service_zone``.

    Text input binds the declared schema by position directly; self-describing input is renamed by
    position and cast to the declared types.
    """
    if fmt == "csv":
        return read_declared(spark, path, ZONE_VERTICES, "csv")
    stored = spark.read.format(fmt).load(path)
    names = [f.name for f in ZONE_VERTICES.fields]
    renamed = stored.toDF(*names, *stored.columns[len(names):]).select(*names)
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_VERTICES.fields])


def vertices(spark: SparkSession, base: str) -> DataFrame:
    """The vertex table: one row per lookup row, the repeated id included."""
    use_utc(spark)
    return read_vertices(spark, *find_table(spark, base, "taxi_zones"))


def _trips(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "green_trips")


def edges(spark: SparkSession, base: str) -> DataFrame:
    """The edge table: one ``(src, dst)`` row per trip, from pickup to drop-off zone."""
    return G.edges_from(_trips(spark, base))


def edge_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of trips feeding the graph, from all files that hold trips."""
    return _trips(spark, base).agg(F.count(F.lit(1)).alias("edge_count"))


def _clean_pairs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Distinct vertex ids and the collapsed edges between them, ``(src, dst, trip_count)``."""
    ids = G.vertex_ids(vertices(spark, base))
    pairs = G.weighted(G.edges_between(edges(spark, base), ids))
    return ids, pairs


def triplets(spark: SparkSession, base: str) -> DataFrame:
    """Each edge with both end zones rendered as text (``id, Borough, Zone, service_zone``)."""
    t = G.triplets(vertices(spark, base), edges(spark, base))
    return t.select(
        join_present(", ", "src.id", "src.Borough", "src.Zone", "src.service_zone").alias("src"),
        join_present(", ", "edge.src", "edge.dst").alias("edge"),
        join_present(", ", "dst.id", "dst.Borough", "dst.Zone", "dst.service_zone").alias("dst"),
    )


def same_area_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every edge whose two end vertices share borough and service zone (NULL never matches).

    One row per edge and pair of matching vertex rows, self-loops included, as ``id(src)``,
    ``id(dst)``, ``Borough``, ``service_zone``.
    """
    t = G.triplets(vertices(spark, base), edges(spark, base))
    same = t.where((F.col("src.Borough") == F.col("dst.Borough")) & (F.col("src.service_zone") == F.col("dst.service_zone")))
    return same.select(
        F.col("src.id").alias("id(src)"),
        F.col("dst.id").alias("id(dst)"),
        F.col("src.Borough").alias("Borough"),
        F.col("src.service_zone").alias("service_zone"),
    )


def same_area_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of trip edges whose two ends share borough and service zone (NULL never matches).

    Edges are first collapsed per ordered pair, so the join with the vertex rows sees one row per
    pair; the count adds each pair's trips once per matching pair of vertex rows.
    """
    pairs = G.weighted(edges(spark, base))
    v = bounded_broadcast(vertices(spark, base).select("id", "Borough", "service_zone"))
    s = v.select(F.col("id").alias("src"), F.col("Borough").alias("sb"), F.col("service_zone").alias("ss"))
    d = v.select(F.col("id").alias("dst"), F.col("Borough").alias("db"), F.col("service_zone").alias("ds"))
    matched = pairs.join(s, "src").join(d, "dst").where((F.col("sb") == F.col("db")) & (F.col("ss") == F.col("ds")))
    return matched.agg(F.coalesce(F.sum("trip_count"), F.lit(0)).cast("bigint").alias("same_area_count"))


def shortest_paths(spark: SparkSession, base: str, landmark: int = SHORTEST_PATH_LANDMARK) -> DataFrame:
    """Hops from every vertex to the landmark, labelled like ``'7->1'``; NULL when unreachable."""
    ids, pairs = _clean_pairs(spark, base)
    hops = G.hops_to_landmarks(ids, pairs, [landmark]).select("id", "distance")
    joined = ids.join(hops, "id", "left")
    return joined.select(
        F.concat(F.col("id").cast("string"), F.lit(f"->{landmark}")).alias("id_to_1"),
        F.col("distance").cast("int").alias("shortest_distance"),
    )


def hops_to_landmarks(spark: SparkSession, base: str, landmarks: tuple[int, ...] = LANDMARKS) -> DataFrame:
    """Hops from every vertex to each landmark it can reach: ``(id, landmark, distance)``."""
    ids, pairs = _clean_pairs(spark, base)
    return G.hops_to_landmarks(ids, pairs, landmarks).select(
        "id", "landmark", F.col("distance").cast("int").alias("distance")
    )


def distance_maps(spark: SparkSession, base: str) -> DataFrame:
    """Hops from every vertex to every vertex it can reach, itself included: ``(id, distances)``.

    One search runs from all vertices at once, so the number of rounds is the longest of all shortest paths.
    """
    ids, pairs = _clean_pairs(spark, base)
    return G.distance_maps(ids, G.hops_to_landmarks(ids, pairs, ids.select(F.col("id").alias("landmark"))))


def landmark_distances(spark: SparkSession, base: str, landmarks: tuple[int, ...] = LANDMARKS) -> DataFrame:
    """One row per vertex with a column ``hops_to_<landmark>`` for each landmark, looked up in the distance maps; NULL if unreachable."""
    maps = distance_maps(spark, base)
    return maps.select("id", *[G.distance_to(m).alias(f"hops_to_{m}") for m in landmarks])


def quickest_routes(spark: SparkSession, base: str) -> DataFrame:
    """The quickest way between any two zones: src, dst, seconds and the zones on the way.

    A direct ride takes the median duration of the usable trips between two zones: those that end after they begin, within a day.
    """
    micros = F.unix_micros("lpep_dropoff_datetime") - F.unix_micros("lpep_pickup_datetime")
    ids = bounded_broadcast(G.vertex_ids(vertices(spark, base)))
    rides = _trips(spark, base).select(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"), micros.alias("micros"))
    usable = rides.where((F.col("micros") > 0) & (F.col("micros") <= 24 * 3600 * 1_000_000))
    for end in ("src", "dst"):
        usable = usable.join(ids.select(F.col("id").alias(end)), end, "left_semi")
    # Twice the median is a whole number, so lengths add up exactly.
    lengths = usable.where("src <> dst").groupBy("src", "dst").agg((F.median("micros") * 2).cast("bigint").alias("length"))
    return G.shortest_routes(lengths).select("src", "dst", (F.col("length") / 2_000_000).alias("seconds"), "path")


def pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of every vertex (reset 0.17, tolerance 0.01), scaled to sum to the vertex count."""
    ids, pairs = _clean_pairs(spark, base)
    return G.pagerank(ids, pairs, RESET_PROBABILITY, TOLERANCE)


def pagerank_top(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` vertices with the highest PageRank, ties by id."""
    return top_k(pagerank(spark, base), [F.col("pagerank").desc(), F.col("id").asc()], k)


def degree_table(spark: SparkSession, base: str) -> DataFrame:
    """In- and out-degree of every vertex, counting trips between vertices."""
    ids, pairs = _clean_pairs(spark, base)
    return G.degrees(ids, pairs)


def weighted_edges(spark: SparkSession, base: str) -> DataFrame:
    """One row per ordered vertex pair with at least one trip, with the trip count."""
    _, pairs = _clean_pairs(spark, base)
    return pairs


def dangling_edges(spark: SparkSession, base: str) -> DataFrame:
    """Trip counts per ``(src, dst)`` pair with at least one end that is not a vertex (NULL included).

    Trips are collapsed per pair before the membership checks, so the joins see one row per pair.
    """
    pairs = G.weighted(edges(spark, base))
    known = bounded_broadcast(G.vertex_ids(vertices(spark, base)).withColumn("_known", F.lit(True)))
    s = known.select(F.col("id").alias("src"), F.col("_known").alias("_src_known"))
    d = known.select(F.col("id").alias("dst"), F.col("_known").alias("_dst_known"))
    flagged = pairs.join(s, "src", "left").join(d, "dst", "left")
    return flagged.where(F.col("_src_known").isNull() | F.col("_dst_known").isNull()).select("src", "dst", "trip_count")


def top_degree_zones(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` vertices with the most incoming trips, with zone name and out-degree, ranked."""
    deg = degree_table(spark, base)
    names = vertices(spark, base).groupBy("id").agg(F.min("Zone").alias("Zone"))
    head = top_k(deg, [F.col("in_degree").desc(), F.col("id").asc()], k, rank_name="rank")
    ranked = head.join(names, "id", "left").select("rank", "id", "Zone", "in_degree", "out_degree")
    return ranked.orderBy("rank")

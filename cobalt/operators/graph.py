"""Graph operators on two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst)``.

Every trip is an edge, so the edge table is large and full of parallel edges. The algorithms below
first collapse it once into ``(src, dst, weight)`` (one row per ordered pair, bounded by the square
of the vertex count), then iterate on that small table. Iterations are driver loops of ordinary
joins and aggregations; lineage is cut with ``DataFrame.checkpoint`` in the shared work folder, so a
lost executor costs at most the rounds since the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobalt.session import bounded_broadcast, shared_dir


# Rounds between lineage cuts in the iterative algorithms.
CHECKPOINT_EVERY = 4


def edges_from(trips: DataFrame, src: str = "PULocationID", dst: str = "DOLocationID") -> DataFrame:
    """One directed edge per trip row, from pickup to drop-off zone."""
    return trips.select(F.col(src).alias("src"), F.col(dst).alias("dst"))


def vertex_ids(vertices: DataFrame) -> DataFrame:
    """The distinct non-NULL vertex ids."""
    return vertices.select("id").where(F.col("id").isNotNull()).distinct()


def edges_between(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Edges whose two ends are both vertex ids; others (unknown or NULL ends) are dropped."""
    known = bounded_broadcast(ids.select("id"))
    src_ok = edges.join(known.withColumnRenamed("id", "src"), "src", "left_semi")
    return src_ok.join(known.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst")


def weighted(edges: DataFrame, weight: str = "trip_count") -> DataFrame:
    """Parallel edges collapsed into one row per ordered pair with their count, self-loops kept."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias(weight))


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge with the full rows of both its end vertices, as structs ``src``, ``edge``, ``dst``.

    A vertex id listed twice doubles the rows of its edges; an edge with an end matching no vertex
    gives no row.
    """
    cols = vertices.columns
    side = bounded_broadcast(vertices)
    src_side = side.select(F.struct(*cols).alias("src_v"), F.col("id").alias("_src_id"))
    dst_side = side.select(F.struct(*cols).alias("dst_v"), F.col("id").alias("_dst_id"))
    joined = edges.join(src_side, edges["src"] == src_side["_src_id"]).join(
        dst_side, edges["dst"] == dst_side["_dst_id"]
    )
    return joined.select(
        F.col("src_v").alias("src"),
        F.struct("src", "dst").alias("edge"),
        F.col("dst_v").alias("dst"),
    )


def degrees(ids: DataFrame, pair_counts: DataFrame, weight: str = "trip_count") -> DataFrame:
    """In- and out-degree of every vertex from collapsed edges; vertices without edges get 0 and 0.

    Each pair contributes its weight to its source's out-degree and its target's in-degree in one
    pass over the pairs (one aggregation), so the edge input is read once.
    """
    ends = pair_counts.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).cast("bigint").alias("i"), F.col(weight).cast("bigint").alias("o")),
                F.struct(F.col("dst").alias("id"), F.col(weight).cast("bigint").alias("i"), F.lit(0).cast("bigint").alias("o")),
            )
        ).alias("e")
    )
    per_vertex = ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.i").alias("in_degree"), F.sum("e.o").alias("out_degree")
    )
    return ids.join(per_vertex, "id", "left").select(
        "id",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
    )


def hops_to_landmarks(
    ids: DataFrame,
    pairs: DataFrame,
    landmarks: Sequence[int] | DataFrame,
    max_rounds: int | None = None,
) -> DataFrame:
    """Fewest edges on a directed path from each vertex to each landmark: ``(id, landmark, distance)``.

    A breadth-first search backwards along edges, one frontier per landmark, all landmarks in the
    same loop. Round k gives distance k to every unvisited source of an edge into the frontier.
    Pairs without a path give no row; a landmark that is not a vertex gives no rows. ``landmarks`` are ids,
    or a DataFrame of distinct ids in a column ``landmark``.
    """
    spark = ids.sparkSession
    shared_dir(spark)
    marks = landmarks if isinstance(landmarks, DataFrame) else spark.createDataFrame(
        [(int(m),) for m in landmarks], "landmark int")
    start = ids.join(marks, ids["id"] == marks["landmark"]).select("id", "landmark", F.lit(0).alias("distance"))
    links = pairs.select("src", "dst").distinct().checkpoint()
    visited = start.checkpoint()
    frontier = visited
    for k in count(1):
        if max_rounds is not None and k > max_rounds:
            raise RuntimeError(f"search did not finish within {max_rounds} rounds")
        step = (
            frontier.join(links, frontier["id"] == links["dst"])
            .select(F.col("src").alias("id"), "landmark")
            .distinct()
            .join(visited, ["id", "landmark"], "left_anti")
            .select("id", "landmark", F.lit(k).alias("distance"))
            .checkpoint()
        )
        if step.isEmpty():
            return visited
        visited = visited.unionByName(step)
        if k % CHECKPOINT_EVERY == 0:
            visited = visited.checkpoint()
        frontier = step


def shortest_routes(links: DataFrame) -> DataFrame:
    """Shortest directed path between any two different vertices: ``(src, dst, length, path)``.

    ``links`` has one row ``(src, dst, length)`` per linked pair, with whole, non-negative lengths. Each round extends the routes
    that the round before found or shortened by one link, and ends when none gets shorter. Only the last stop before the end is
    compared; paths are put together once per improved route. The result has a row per pair, so it suits graphs
    whose vertices are few however many trips they have.
    """
    shared_dir(links.sparkSession)
    links = links.checkpoint()
    onward = bounded_broadcast(links.select(F.col("src").alias("stop"), F.col("dst").alias("end"), F.col("length").alias("more")))
    known = links.select("src", "dst", "length", F.array("src", "dst").alias("path")).checkpoint()
    changed = known
    while not changed.isEmpty():
        longer = changed.join(onward, F.col("dst") == F.col("stop")).where("src <> end")
        best = longer.groupBy("src", "end").agg(F.min(F.struct((F.col("length") + F.col("more")).alias("length"), "stop")).alias("best"))
        before = known.select("src", F.col("dst").alias("end"), F.col("length").alias("old"))
        better = best.join(before, ["src", "end"], "left").where(F.col("old").isNull() | (F.col("best.length") < F.col("old")))
        start = changed.select("src", F.col("dst").alias("stop"), "path")
        changed = better.select("src", "end", "best.length", "best.stop").join(start, ["src", "stop"]).select(
            "src", F.col("end").alias("dst"), "length", F.array_append("path", F.col("end")).alias("path")).checkpoint()
        known = known.join(changed.select("src", "dst"), ["src", "dst"], "left_anti").unionByName(changed).checkpoint()
    return known


def distance_maps(ids: DataFrame, hops: DataFrame) -> DataFrame:
    """Hop counts as one map per vertex, ``(id, distances)`` with ``{landmark: distance}``.

    A vertex that reaches no landmark gets an empty map. Each map holds at most one entry per
    landmark, so the per-vertex collection stays small however large the graph is.
    """
    entries = hops.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("landmark", "distance"))).alias("distances")
    )
    empty = F.create_map().cast("map<int,int>")
    return ids.join(entries, "id", "left").select("id", F.coalesce("distances", empty).alias("distances"))


def distance_to(landmark: int, distances: str = "distances") -> Column:
    """The hop count to ``landmark`` from a distance map; NULL when the landmark is unreachable."""
    return F.try_element_at(F.col(distances), F.lit(landmark))


def pagerank_round(state: DataFrame, rows: DataFrame, reset: float, tol: float) -> DataFrame:
    """One round of delta PageRank: ``state`` (id, out_w, rank, delta) after its messages have arrived.

    ``rows`` are the links (src, dst, w) and one row from each vertex to itself without a weight. That row
    carries the vertex's own state along with the messages, so a round is one join and one aggregation.
    """
    sends = (F.col("delta") > tol) & (F.col("out_w") > 0)
    own = F.col("w").isNull()
    arrived = state.join(rows, state["id"] == rows["src"]).groupBy("dst").agg(
        F.max(F.when(own, F.col("out_w"))).alias("out_w"),
        F.max(F.when(own, F.col("rank"))).alias("rank"),
        F.sum(F.when(sends, F.col("delta") / F.col("out_w") * F.col("w"))).alias("received"),
    )
    delta = F.coalesce((1.0 - reset) * F.col("received"), F.lit(0.0))
    return arrived.select(F.col("dst").alias("id"), "out_w", (F.col("rank") + delta).alias("rank"), delta.alias("delta"))


def pagerank(
    ids: DataFrame,
    pair_counts: DataFrame,
    reset: float = 0.17,
    tol: float = 0.01,
    weight: str = "trip_count",
    max_rounds: int | None = None,
) -> DataFrame:
    """Delta PageRank to a tolerance: ``(id, pagerank)``, ranks scaled to sum to the vertex count.

    Every vertex starts with ``rank = delta = reset``. In each round a vertex whose delta exceeds
    ``tol`` sends ``delta / out(u)`` along each of its edges (``out`` counts parallel edges and
    self-loops); a receiver sets ``delta = (1 - reset) * received`` and adds it to its rank, and
    every other delta becomes 0. Rounds repeat until nothing is sent. Messages along parallel edges
    are sent once per collapsed pair, multiplied by the pair's weight.
    """
    spark = ids.sparkSession
    shared_dir(spark)
    links = pair_counts.select("src", "dst", F.col(weight).cast("double").alias("w")).checkpoint()
    out_deg = links.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("out_w"))
    state = (
        ids.join(out_deg, "id", "left")
        .select(
            "id",
            F.coalesce("out_w", F.lit(0.0)).alias("out_w"),
            F.lit(reset).alias("rank"),
            F.lit(reset).alias("delta"),
        )
        .checkpoint()
    )

    rows = links.unionByName(ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(None).cast("double").alias("w"))).checkpoint()

    # Rounds run in blocks of CHECKPOINT_EVERY with one checkpoint and one "anything to send?"
    # check per block. A round after the last sending one changes no rank (nothing is received,
    # so every delta becomes 0 and every rank gains 0.0), so finishing a block past that point
    # leaves the result unchanged.
    rounds = 0
    while not state.where((F.col("delta") > tol) & (F.col("out_w") > 0)).isEmpty():
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
        for _ in range(CHECKPOINT_EVERY):
            state = pagerank_round(state, rows, reset, tol)
        state = state.checkpoint()
        rounds += CHECKPOINT_EVERY
    totals = state.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s")).first()
    scale = totals["n"] / totals["s"] if totals["s"] else 0.0
    return state.select("id", (F.col("rank") * F.lit(scale)).alias("pagerank"))

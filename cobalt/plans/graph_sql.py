"""Reference SQL (DuckDB dialect) for the zone-graph analyses, over tables registered under their names.

Breadth-first search and PageRank are recursive common table expressions over the collapsed edges.
"""

_IDS = "SELECT DISTINCT LocationID AS id FROM taxi_zones WHERE LocationID IS NOT NULL"

_CLEAN_PAIRS = f"""
SELECT PULocationID AS src, DOLocationID AS dst, CAST(count(*) AS BIGINT) AS trip_count FROM green_trips
WHERE PULocationID IN ({_IDS}) AND DOLocationID IN ({_IDS}) GROUP BY 1, 2
"""

EDGE_COUNT = "SELECT CAST(count(*) AS BIGINT) AS edge_count FROM green_trips"

VERTICES = "SELECT LocationID AS id, Borough, Zone, service_zone FROM taxi_zones"

EDGES = "SELECT PULocationID AS src, DOLocationID AS dst FROM green_trips"

TRIPLETS = """
SELECT concat_ws(', ', CAST(s.LocationID AS VARCHAR), s.Borough, s.Zone, s.service_zone) AS src,
       concat_ws(', ', CAST(t.PULocationID AS VARCHAR), CAST(t.DOLocationID AS VARCHAR)) AS edge,
       concat_ws(', ', CAST(d.LocationID AS VARCHAR), d.Borough, d.Zone, d.service_zone) AS dst
FROM green_trips t JOIN taxi_zones s ON t.PULocationID = s.LocationID JOIN taxi_zones d ON t.DOLocationID = d.LocationID
"""

SAME_AREA_EDGES = """
SELECT s.LocationID AS "id(src)", d.LocationID AS "id(dst)", s.Borough AS Borough, s.service_zone AS service_zone
FROM green_trips t JOIN taxi_zones s ON t.PULocationID = s.LocationID JOIN taxi_zones d ON t.DOLocationID = d.LocationID
WHERE s.Borough = d.Borough AND s.service_zone = d.service_zone
"""

SAME_AREA_COUNT = """
SELECT CAST(count(*) AS BIGINT) AS same_area_count
FROM green_trips t JOIN taxi_zones s ON t.PULocationID = s.LocationID JOIN taxi_zones d ON t.DOLocationID = d.LocationID
WHERE s.Borough = d.Borough AND s.service_zone = d.service_zone
"""

# Breadth-first search backwards from each landmark; {landmarks} is a comma-separated id list.
_HOPS = f"""
WITH RECURSIVE ids AS ({_IDS}),
e AS (SELECT DISTINCT src, dst FROM ({_CLEAN_PAIRS})),
bfs(id, landmark, d) AS (
  SELECT id, id, 0 FROM ids WHERE id IN ({{landmarks}})
  UNION
  SELECT e.src, bfs.landmark, bfs.d + 1 FROM bfs JOIN e ON e.dst = bfs.id
  WHERE bfs.d < (SELECT count(*) FROM ids)
),
hops AS (SELECT id, landmark, min(d) AS distance FROM bfs GROUP BY 1, 2)
"""

SHORTEST_PATHS = (
    _HOPS.format(landmarks="1")
    + """
SELECT CAST(ids.id AS VARCHAR) || '->1' AS id_to_1, CAST(hops.distance AS INTEGER) AS shortest_distance
FROM ids LEFT JOIN hops ON hops.id = ids.id
"""
)

HOPS_TO_LANDMARKS = (
    _HOPS.format(landmarks="1, 82, 161")
    + "SELECT id, landmark, CAST(distance AS INTEGER) AS distance FROM hops"
)

PAGERANK = f"""
WITH RECURSIVE ids AS ({_IDS}),
e AS (SELECT src, dst, CAST(trip_count AS DOUBLE) AS w FROM ({_CLEAN_PAIRS})),
o AS (SELECT src, sum(w) AS ow FROM e GROUP BY 1),
pr(r, id, rank, delta, live) AS (
  SELECT 0, id, 0.17::DOUBLE, 0.17::DOUBLE, true FROM ids
  UNION ALL
  SELECT r + 1, id, rank + nd, nd,
         max(CASE WHEN nd > 0.01 AND id IN (SELECT src FROM o) THEN 1 ELSE 0 END) OVER () = 1
  FROM (
    SELECT p.r, p.id, p.rank, coalesce(0.83 * m.recv, 0) AS nd FROM pr p
    LEFT JOIN (SELECT e.dst, sum(q.delta / o.ow * e.w) AS recv
               FROM pr q JOIN o ON o.src = q.id JOIN e ON e.src = q.id
               WHERE q.delta > 0.01 GROUP BY e.dst) m ON m.dst = p.id
    WHERE p.live
  )
),
last AS (SELECT id, rank FROM pr WHERE r = (SELECT max(r) FROM pr))
SELECT id, rank * (SELECT count(*) FROM last) / (SELECT sum(rank) FROM last) AS pagerank FROM last
"""

PAGERANK_TOP = f"SELECT * FROM ({PAGERANK}) ORDER BY pagerank DESC, id LIMIT 5"

DEGREES = f"""
WITH ids AS ({_IDS}), p AS ({_CLEAN_PAIRS}),
i AS (SELECT dst AS id, sum(trip_count) AS n FROM p GROUP BY 1),
o AS (SELECT src AS id, sum(trip_count) AS n FROM p GROUP BY 1)
SELECT ids.id, CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree
FROM ids LEFT JOIN i ON i.id = ids.id LEFT JOIN o ON o.id = ids.id
"""

WEIGHTED_EDGES = _CLEAN_PAIRS

DANGLING_EDGES = f"""
SELECT PULocationID AS src, DOLocationID AS dst, CAST(count(*) AS BIGINT) AS trip_count FROM green_trips
WHERE PULocationID IS NULL OR DOLocationID IS NULL
   OR PULocationID NOT IN ({_IDS}) OR DOLocationID NOT IN ({_IDS})
GROUP BY 1, 2
"""

TOP_DEGREE_ZONES = f"""
WITH d AS ({DEGREES}), n AS (SELECT LocationID AS id, min(Zone COLLATE "C") AS Zone FROM taxi_zones GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY d.in_degree DESC, d.id) AS INTEGER) AS rank, d.id, n.Zone,
       d.in_degree, d.out_degree
FROM d LEFT JOIN n ON n.id = d.id ORDER BY d.in_degree DESC, d.id LIMIT 10
"""

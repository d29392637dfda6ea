"""Reference SQL (DuckDB dialect) for the trip analyses, over tables registered under their own names.

Tests run these statements in DuckDB over the same Parquet files and compare the rows with the Spark
results. Timestamps are read in UTC (``AT TIME ZONE 'UTC'``). Money is summed as cents in decimals
and the tip ratio is rounded half away from zero with integer arithmetic, like the Spark code.
"""

TRIP_COUNT = "SELECT CAST(count(*) AS BIGINT) AS trip_count FROM yellow_trips"

_COSTLY_SHORT = """
SELECT strftime(tpep_pickup_datetime AT TIME ZONE 'UTC', '%Y-%m-%d') AS trip_date,
       CAST(count(*) AS BIGINT) AS trip_count
FROM yellow_trips
WHERE fare_amount > 50 AND trip_distance < 1
  AND tpep_pickup_datetime AT TIME ZONE 'UTC' >= TIMESTAMP '2023-02-01 00:00:00'
  AND tpep_pickup_datetime AT TIME ZONE 'UTC' {upper}
GROUP BY 1 ORDER BY 1
"""

COSTLY_SHORT_DAILY = _COSTLY_SHORT.format(upper="<= TIMESTAMP '2023-02-07 00:00:00'")

COSTLY_SHORT_DAILY_FULL_DAYS = _COSTLY_SHORT.format(upper="< TIMESTAMP '2023-02-08 00:00:00'")

DAILY_COUNTS = """
SELECT CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trip_count
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

WITH_ZONES = """
SELECT t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance,
       t.RatecodeID, t.store_and_fwd_flag, t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
       t.tolls_amount, t.improvement_surcharge, t.total_amount, t.congestion_surcharge, t.airport_fee,
       p.Borough AS Pickup_Borough, p.Zone AS Pickup_Zone, p.service_zone AS Pickup_service_zone,
       d.Borough AS Dropoff_Borough, d.Zone AS Dropoff_Zone, d.service_zone AS Dropoff_service_zone
FROM yellow_trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
"""

ROUTES = """
SELECT t.tpep_pickup_datetime, concat_ws(' to ', p.Borough, d.Borough) AS route,
       CAST(month(t.tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS Month,
       p.Borough AS Pickup_Borough, d.Borough AS Dropoff_Borough
FROM yellow_trips t
LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
"""

# Groups of route tips; {key} is the month expression and {key_name} its column name.
_ROUTE_TIP_GROUPS = """
WITH labelled AS (
  SELECT {key} AS {key_name}, concat_ws(' to ', p.Borough, d.Borough) AS route,
         CAST(t.tip_amount AS DECIMAL(18,2)) AS tip, CAST(t.passenger_count AS DECIMAL(18,2)) AS pax
  FROM yellow_trips t
  LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
  LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
), sums AS (
  SELECT {key_name}, route, sum(tip) AS tips, sum(pax) AS pax,
         CAST(sum(tip) * 100 AS BIGINT) AS tc, CAST(sum(pax) * 100 AS BIGINT) AS pc
  FROM labelled WHERE {key_name} IS NOT NULL GROUP BY 1, 2
)
SELECT {key_name}, route, CAST(tips AS DOUBLE) AS total_tip_amount, CAST(pax AS DOUBLE) AS total_passenger_count,
       CASE WHEN pc IS NULL OR pc = 0 THEN NULL
            ELSE CAST(CASE WHEN (tc < 0) <> (pc < 0) THEN -1 ELSE 1 END
                      * ((200 * abs(tc) + abs(pc)) // (2 * abs(pc))) AS DOUBLE) / 100 END
         AS average_tip_per_passenger
FROM sums
"""

ROUTE_TIPS = _ROUTE_TIP_GROUPS.format(
    key="CAST(month(t.tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER)", key_name="Month"
)

ROUTE_TIPS_YEAR_MONTH = _ROUTE_TIP_GROUPS.format(
    key="strftime(t.tpep_pickup_datetime AT TIME ZONE 'UTC', '%Y-%m')", key_name="pickup_month"
)

ZERO_TIP_ROUTES = f"SELECT * FROM ({ROUTE_TIPS}) WHERE average_tip_per_passenger = 0"

TOP_TIP_ROUTES = f"""
SELECT * FROM ({ROUTE_TIPS})
ORDER BY average_tip_per_passenger DESC NULLS LAST, Month ASC, route COLLATE "C" ASC
LIMIT 10
"""

TOP_TIP_ROUTES_BY_MONTH = f"""
SELECT Month, rank, route, average_tip_per_passenger FROM (
  SELECT Month, CAST(row_number() OVER (PARTITION BY Month
           ORDER BY average_tip_per_passenger DESC, route COLLATE "C" ASC) AS INTEGER) AS rank,
         route, average_tip_per_passenger
  FROM ({ROUTE_TIPS}) WHERE average_tip_per_passenger IS NOT NULL
) WHERE rank <= 10
"""

_VALID = """fare_amount > 0 AND trip_distance >= 0
  AND tpep_pickup_datetime AT TIME ZONE 'UTC' >= TIMESTAMP '2023-01-01 00:00:00'
  AND tpep_pickup_datetime AT TIME ZONE 'UTC' < TIMESTAMP '2024-01-01 00:00:00'"""

CLEAN_LOAD = f"SELECT * FROM yellow_trips WHERE {_VALID}"

VALIDATION_REPORT = f"""
SELECT 'fare_not_positive' AS rule, CAST(count(*) FILTER (WHERE fare_amount IS NULL OR fare_amount <= 0) AS BIGINT) AS row_count FROM yellow_trips
UNION ALL SELECT 'distance_negative', CAST(count(*) FILTER (WHERE trip_distance IS NULL OR trip_distance < 0) AS BIGINT) FROM yellow_trips
UNION ALL SELECT 'pickup_outside_2023', CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL
    OR tpep_pickup_datetime AT TIME ZONE 'UTC' < TIMESTAMP '2023-01-01 00:00:00'
    OR tpep_pickup_datetime AT TIME ZONE 'UTC' >= TIMESTAMP '2024-01-01 00:00:00') AS BIGINT) FROM yellow_trips
UNION ALL SELECT 'valid', CAST(count(*) FILTER (WHERE {_VALID}) AS BIGINT) FROM yellow_trips
"""

# GROUP BY ALL keeps -0.0 and 0.0 apart and returns each as stored.
DEDUP = "SELECT * FROM yellow_trips GROUP BY ALL"

UNKNOWN_ZONES = """
WITH sides AS (
  SELECT 'pickup' AS side, PULocationID AS location_id FROM yellow_trips
  UNION ALL SELECT 'dropoff', DOLocationID FROM yellow_trips
)
SELECT side, location_id, CAST(count(*) AS BIGINT) AS trip_count FROM sides
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2
"""

INVALID_DURATIONS = """
WITH d AS (
  SELECT strftime(tpep_pickup_datetime AT TIME ZONE 'UTC', '%Y-%m') AS pickup_month,
         epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us
  FROM yellow_trips
)
SELECT pickup_month, CASE WHEN us < 0 THEN 'negative' ELSE 'overlong' END AS kind, CAST(count(*) AS BIGINT) AS trip_count
FROM d WHERE us < 0 OR us > 86400000000 GROUP BY 1, 2
"""

TOP_PICKUP_ZONES = """
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, PULocationID) AS INTEGER) AS rank, PULocationID, trip_count,
       trip_count / (SELECT count(*) FROM yellow_trips) AS share
FROM (SELECT PULocationID, CAST(count(*) AS BIGINT) AS trip_count FROM yellow_trips
      WHERE PULocationID IS NOT NULL GROUP BY 1)
ORDER BY trip_count DESC, PULocationID LIMIT 10
"""

ZONE_PAIR_COUNTS = """
SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(CAST(fare_amount AS DECIMAL(28,10))) AS DOUBLE) AS total_fare,
       CAST(sum(CAST(tip_amount AS DECIMAL(28,10))) AS DOUBLE) AS total_tip,
       avg(trip_distance) AS avg_distance
FROM yellow_trips GROUP BY 1, 2
"""

FLEET_COMPARE = """
WITH z AS (SELECT LocationID, min(Borough) AS Borough FROM taxi_zones GROUP BY 1),
     t AS (SELECT tpep_pickup_datetime AS p, PULocationID AS z, total_amount AS a, 0 AS green FROM yellow_trips
           UNION ALL SELECT lpep_pickup_datetime, PULocationID, total_amount, 1 FROM green_trips)
SELECT strftime(p AT TIME ZONE 'UTC', '%Y-%m') AS pickup_month, Borough,
       CAST(count(*) FILTER (green = 0) AS BIGINT) AS yellow_count, CAST(count(*) FILTER (green = 1) AS BIGINT) AS green_count,
       CAST(coalesce(sum(CAST(a AS DECIMAL(18,2))) FILTER (green = 0), 0) AS DOUBLE) AS yellow_revenue,
       CAST(coalesce(sum(CAST(a AS DECIMAL(18,2))) FILTER (green = 1), 0) AS DOUBLE) AS green_revenue,
       count(*) FILTER (green = 1) / count(*) AS green_share
FROM t LEFT JOIN z ON t.z = z.LocationID GROUP BY 1, 2
"""

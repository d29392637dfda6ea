"""Declared schemas of the six raw inputs.

Declaring the schema skips the inference pass over the data, fixes the column types whatever the file
format, and binds columns by position for text formats (how the zone lookup becomes a vertex table).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Zone lookup: one row per taxi zone.
TAXI_ZONES = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# The zone lookup read as graph vertices: same file, columns bound by position.
ZONE_VERTICES = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Metered (yellow) trips, all nineteen columns in file order.
YELLOW_TRIPS = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

# Street-hail (green) trips; they feed the zone graph.
GREEN_TRIPS = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("lpep_pickup_datetime", T.TimestampType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.DoubleType()),
        T.StructField("trip_type", T.DoubleType()),
    ]
)

# Ledger blocks.
ETH_BLOCKS = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("hash", T.StringType()),
        T.StructField("miner", T.StringType()),
        T.StructField("difficulty", T.DecimalType(38, 0)),
        T.StructField("size", T.LongType()),
        T.StructField("gas_limit", T.LongType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
    ]
)

# Ledger transactions.
ETH_TRANSACTIONS = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("nonce", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("value", T.DecimalType(38, 0)),
        T.StructField("gas", T.LongType()),
        T.StructField("gas_price", T.LongType()),
        T.StructField("input", T.StringType()),
        T.StructField("block_timestamp", T.LongType()),
    ]
)

# Received web-log lines: raw text and arrival time.
LOG_LINES = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The seven comma-separated fields of one log record, in order.
LOG_FIELDS = ("idx", "hostname", "time", "method", "url", "responsecode", "bytes")

SCHEMAS = {
    "taxi_zones": TAXI_ZONES,
    "yellow_trips": YELLOW_TRIPS,
    "green_trips": GREEN_TRIPS,
    "eth_blocks": ETH_BLOCKS,
    "eth_transactions": ETH_TRANSACTIONS,
    "log_lines": LOG_LINES,
}

"""Readers and writers: inferred and declared CSV, positional binding, path patterns and schema listings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cobalt.functions.numeric import ratio_half_up, value_magnitude
from cobalt.plans import graph, ledger
from cobalt.sources.csv import read_csv_inferred, schema_listing
from cobalt.sources.object_store import bucket_path, s3a_options, session_settings
from cobalt.sources.schemas import TAXI_ZONES
from cobalt.sources.tables import read_declared


def test_inferred_csv_types(spark, scratch):
    path = os.path.join(scratch, "blocks.csv")
    with open(path, "w") as handle:
        handle.write("hash,size,big,huge\n0xab,12,12345678901234567890,1234567890123456789012345678901234567890\n")
    listing = {r.column_name: r.data_type for r in schema_listing(spark, {"t": read_csv_inferred(spark, path)}).collect()}
    assert listing == {"hash": "string", "size": "int", "big": "decimal(20,0)", "huge": "double"}


def test_vertices_bind_by_position_from_csv(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w") as handle:
        handle.write("LocationID,Borough,Zone,service_zone\n1,North,A,Core Zone\nx,South,B,\n")
    rows = graph.read_vertices(spark, path, fmt="csv").collect()
    assert [tuple(r) for r in rows] == [(1, "North", "A", "Core Zone"), (None, "South", "B", None)]


def test_declared_schema_reads_a_folder_and_a_pattern(spark, scratch):
    folder = os.path.join(scratch, "zones")
    for i in range(3):
        spark.createDataFrame([(i, "B", "Z", "S")], TAXI_ZONES).write.parquet(os.path.join(folder, f"part{i}.parquet"))
    assert read_declared(spark, folder + "/part*.parquet", TAXI_ZONES).count() == 3


def test_ledger_schema_lists_types(spark, sf_small):
    rows = ledger.schema(spark, sf_small).collect()
    assert len([r for r in rows if r.table_name == "eth_blocks"]) == 9
    assert len([r for r in rows if r.table_name == "eth_transactions"]) == 12
    assert {r.data_type for r in rows} == {"bigint", "string", "decimal(38,0)"}


def test_ratio_half_up_is_exact(spark):
    pairs = [("1.005", "1"), ("0.01", "3"), ("-1.005", "1"), ("4", "0"), ("2.01", "2"), ("0.0049", "1"), (None, "1"), ("1", None)]
    df = spark.createDataFrame(pairs, "n string, d string").select(
        F.col("n").cast("decimal(18,2)").alias("n"), F.col("d").cast("decimal(18,2)").alias("d")
    )
    got = [r.r for r in df.select(ratio_half_up(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [1.01, 0.0, -1.01, None, 1.01, 0.0, None, None]


def test_value_magnitude(spark):
    df = spark.createDataFrame([("0",), ("9",), ("10",), ("1000000000000000000000000",)], "v string")
    got = [r.m for r in df.select(value_magnitude(F.col("v").cast("decimal(38,0)")).alias("m")).collect()]
    assert got == [-1, 0, 1, 24]


def test_object_store_settings():
    # Endpoint and credentials are made up for the test.
    opts = s3a_options("http://store:9000", "key", "secret", tls=False)
    assert opts["fs.s3a.connection.ssl.enabled"] == "false" and opts["fs.s3a.path.style.access"] == "true"
    assert session_settings(opts)["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert bucket_path("data", "trips/", "2023") == "s3a://data/trips/2023"


def test_multi_file_csv_keeps_global_order(spark, scratch):
    from cobalt.sources.csv import write_csv

    df = spark.range(0, 1000, numPartitions=4).selectExpr("CAST(999 - id AS INT) AS n")
    write_csv(df, scratch + "/many", order_by=["n"], single_file=False)
    back = spark.read.schema("n int").option("header", "true").csv(scratch + "/many")
    assert back.count() == 1000
    files = sorted(f for f in os.listdir(scratch + "/many") if f.endswith(".csv"))
    values = []
    for name in files:
        with open(os.path.join(scratch, "many", name)) as handle:
            values += [int(line) for line in handle.read().splitlines()[1:]]
    assert values == sorted(values)


def test_ledger_schema_from_csv_text(spark, scratch, sf_small):
    """The ledger tables written as CSV text come back with inferred types."""
    from cobalt.sources.tables import read_table

    for name in ("eth_blocks", "eth_transactions"):
        out = os.path.join(scratch, f"{name}.csv")
        read_table(spark, sf_small, name).drop("difficulty", "value").write.option("header", "true").csv(out)
    rows = {(r.table_name, r.column_name): r.data_type for r in ledger.schema(spark, scratch).collect()}
    assert rows[("eth_blocks", "hash")] == "string" and rows[("eth_blocks", "timestamp")] in ("int", "bigint")
    assert rows[("eth_transactions", "gas_price")] in ("int", "bigint")


def test_object_store_settings_reach_the_session(spark):
    from cobalt.sources.object_store import apply_to_session

    # Endpoint is made up for the test; nothing connects to it.
    apply_to_session(spark, s3a_options("http://store.invalid:9000", tls=False))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert conf.get("fs.s3a.endpoint") == "http://store.invalid:9000"
    assert conf.get("fs.s3a.connection.ssl.enabled") == "false"

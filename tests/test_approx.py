"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cobalt.functions.time import epoch_day_text
from cobalt.plans import ledger, streams, trips
from cobalt.operators.logs import parsed_records, sliding, window_bounds
from cobalt.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_fare_quantiles_within_one_percent_of_rank(spark, tables):
    approx = {r.Month: r for r in trips.fare_quantiles_approx(spark, tables).collect()}
    fares = read_table(spark, tables, "yellow_trips").where(F.col("fare_amount").isNotNull())
    month = F.month("tpep_pickup_datetime")
    ranked = fares.select(month.alias("Month"), "fare_amount").withColumn(
        "pos", F.row_number().over(Window.partitionBy("Month").orderBy("fare_amount"))
    )
    counts = {r.Month: r["count"] for r in ranked.groupBy("Month").count().collect()}
    for m, row in approx.items():
        n = counts[m]
        assert row.trip_count == n
        for q, value in ((0.5, row.fare_p50), (0.9, row.fare_p90)):
            exact_pos = math.ceil(q * n)
            positions = [r.pos for r in ranked.where((F.col("Month") == m) & (F.col("fare_amount") == value)).collect()]
            assert positions, (m, q, value)
            assert min(abs(p - exact_pos) for p in positions) <= 0.01 * n


def test_daily_senders_within_five_percent(spark, tables):
    approx = {r.formatted_date: r for r in ledger.daily_senders_approx(spark, tables).collect()}
    tx = read_table(spark, tables, "eth_transactions")
    blocks = read_table(spark, tables, "eth_blocks")
    exact = (
        tx.join(blocks, tx.block_hash == blocks.hash)
        .groupBy(epoch_day_text(F.col("timestamp")).alias("d"))
        .agg(F.count("*").alias("n"), F.count_distinct("from_address").alias("s"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[r.d]
        assert got.transaction_count == r.n
        assert abs(got.approx_senders - r.s) <= 0.05 * r.s


def test_distinct_hosts_within_five_percent(spark, sf_small):
    approx = {r.window_start: r for r in streams.stream_distinct_hosts_approx(spark, sf_small).collect()}
    parsed = parsed_records(read_table(spark, sf_small, "log_lines")).where(F.col("hostname").isNotNull())
    exact = window_bounds(
        parsed.groupBy(sliding()).agg(F.count("*").alias("n"), F.count_distinct("hostname").alias("h"))
    ).collect()
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[r.window_start]
        assert got.request_count == r.n
        assert abs(got.approx_hosts - r.h) <= 0.05 * r.h

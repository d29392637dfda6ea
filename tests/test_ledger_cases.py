"""Ledger analyses on a hand-built export: joins that multiply, period days, fee overflow, CSV reports, merges."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from cobalt.plans import ledger
from tables import write_table

# Blocks and transactions made up for the test.
# hash, miner, size, epoch second (1443657600 is 2015-10-01 00:00:00 UTC)
BLOCKS = [("b1", "m1", 500, 1443657599), ("b2", "m2", 700, 1443657600), ("b3", "m1", 200, 1443657601), ("b4", "m3", 100, 1443657602)]

# block hash, sender, index, gas, gas price
TRANSACTIONS = [
    ("b1", "a", 0, 10, 1),
    ("b1", "a", 1, 10, 1),
    ("b1", None, 2, 10, 1),
    ("b2", "b", 0, 2_000_000, 10_000_000_000_000),
    ("b2", "c", 1, 10, 1),
    ("b3", "c", 0, -1, 1),
    ("b9", "d", 0, 10, 1),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ledger"))
    blocks = [
        {"number": i, "hash": h, "miner": m, "size": s, "timestamp": t, "transaction_count": 1}
        for i, (h, m, s, t) in enumerate(BLOCKS)
    ]
    write_table(spark, folder, "eth_blocks", blocks)
    txs = [
        {"hash": f"t{i}", "block_hash": b, "from_address": f, "transaction_index": idx, "gas": g, "gas_price": p,
         "block_number": 0, "block_timestamp": 0, "nonce": i, "input": "0x"}
        for i, (b, f, idx, g, p) in enumerate(TRANSACTIONS)
    ]
    write_table(spark, folder, "eth_transactions", txs)
    return folder


def test_join_count_drops_orphans(spark, base):
    assert ledger.join_count(spark, base).first().joined_count == 6


def test_top_miners_ties_by_name(spark, base):
    got = [tuple(r) for r in ledger.top_miners(spark, base).collect()]
    assert got == [("m1", 700), ("m2", 700), ("m3", 100)]


def test_september_activity_counts_transactions_and_senders(spark, base, scratch):
    got = [tuple(r) for r in ledger.daily_activity(spark, base, out=scratch + "/sep").collect()]
    assert got == [("2015-09-30", 3, 1)]


def test_october_fee_exceeds_64_bits(spark, base, scratch):
    got = [tuple(r) for r in ledger.daily_fees(spark, base, out=scratch + "/oct").collect()]
    assert got == [("2015-10-01", 2e19, 1)]


def test_report_refuses_to_overwrite(spark, base, scratch):
    ledger.daily_fees(spark, base, out=scratch + "/again")
    with pytest.raises(AnalysisException):
        ledger.daily_fees(spark, base, out=scratch + "/again")


def test_report_is_one_csv_file_in_date_order(spark, base, scratch, sf_mid):
    out = scratch + "/daily"
    ledger.daily_activity(spark, sf_mid, out=out)
    import os

    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as handle:
        lines = handle.read().splitlines()
    assert lines[0] == "formatted_date,block_count,unique_senders_count_number"
    days = [line.split(",")[0] for line in lines[1:]]
    assert days == sorted(days) and len(days) == len(set(days))


def test_daily_series_unpivots_both_months(spark, base):
    got = sorted(tuple(r) for r in ledger.daily_series(spark, base).collect())
    assert got == [
        ("2015-09-30", "block_count", 3.0),
        ("2015-09-30", "unique_senders_count_number", 1.0),
        ("2015-10-01", "total_transaction_fee", 2e19),
    ]


def test_orphans_and_count_check(spark, base):
    assert [r.hash for r in ledger.orphan_transactions(spark, base).collect()] == ["t6"]
    mismatched = {r.hash: (r.declared, r.found) for r in ledger.block_tx_count_check(spark, base).collect()}
    assert mismatched == {"b1": (1, 3), "b2": (1, 2), "b4": (1, 0)}


def test_merge_is_idempotent(spark, base, scratch):
    from cobalt.operators.merge import hash_bucket, keyed_rows, merge_into, range_bucket
    from cobalt.sources.schemas import ETH_BLOCKS
    from cobalt.sources.tables import read_table

    path = scratch + "/blocks"
    blocks = read_table(spark, base, "eth_blocks")
    merge_into(spark, blocks, path, "hash", hash_bucket("hash", 4))
    first = sorted(tuple(r) for r in keyed_rows(spark, path, ETH_BLOCKS).collect())
    merge_into(spark, blocks.unionByName(blocks), path, "hash", hash_bucket("hash", 4))
    merge_into(spark, blocks.where("hash = 'b2'"), path, "hash", hash_bucket("hash", 4))
    again = sorted(tuple(r) for r in keyed_rows(spark, path, ETH_BLOCKS).collect())
    assert first == again and len(first) == 4


def test_merge_replaces_known_keys(spark, base, scratch):
    from pyspark.sql import functions as F

    from cobalt.operators.merge import hash_bucket, keyed_rows, merge_into, range_bucket
    from cobalt.sources.schemas import ETH_BLOCKS
    from cobalt.sources.tables import read_table

    path = scratch + "/blocks2"
    blocks = read_table(spark, base, "eth_blocks")
    merge_into(spark, blocks, path, "hash", hash_bucket("hash", 4))
    changed = blocks.where("hash = 'b3'").withColumn("size", F.lit(999).cast("bigint"))
    merge_into(spark, changed, path, "hash", hash_bucket("hash", 4))
    sizes = sorted((r.hash, r.size) for r in keyed_rows(spark, path, ETH_BLOCKS).collect())
    assert sizes == [("b1", 500), ("b2", 700), ("b3", 999), ("b4", 100)]
    with pytest.raises(ValueError, match="another rule"):
        merge_into(spark, changed, path, "hash", range_bucket("number", 2))


def test_merge_moves_a_key_to_another_partition(spark, scratch):
    from cobalt.operators.merge import keyed_rows, merge_into, range_bucket

    path, rule = scratch + "/moved", range_bucket("number", 10_000)
    table = lambda *rows: spark.createDataFrame(list(rows), "hash string, number bigint")
    merge_into(spark, table(("t1", 9_999), ("t2", 30_000)), path, "hash", rule)
    merge_into(spark, table(("t1", 10_001)), path, "hash", rule)  # leaves its old partition empty
    merge_into(spark, table(("t3", 10_002), ("t2", 10_003)), path, "hash", rule)
    got = sorted(tuple(r) for r in keyed_rows(spark, path, table(("t", 1)).schema).collect())
    assert got == [("t1", 10_001), ("t2", 10_003), ("t3", 10_002)]


def test_range_partitioned_merge_rewrites_only_touched_ranges(spark, base, scratch):
    import os

    from cobalt.operators.merge import PARTITION_COLUMN, merge_into, range_bucket
    from cobalt.sources.tables import read_table

    path = scratch + "/ranged"
    blocks = read_table(spark, base, "eth_blocks")
    merge_into(spark, blocks, path, "hash", range_bucket("number", 2), rows_are_copies=True)
    first = os.path.join(path, f"{PARTITION_COLUMN}=0")
    before = {f: os.path.getmtime(os.path.join(first, f)) for f in os.listdir(first)}
    merge_into(spark, blocks.where("number >= 2"), path, "hash", range_bucket("number", 2), rows_are_copies=True)
    after = {f: os.path.getmtime(os.path.join(first, f)) for f in os.listdir(first)}
    assert before == after
    parts = sorted(n for n in os.listdir(path) if n.startswith(PARTITION_COLUMN))
    assert parts == [f"{PARTITION_COLUMN}=0", f"{PARTITION_COLUMN}=1"]


def test_days_are_utc_whatever_the_session_zone(spark, base, scratch):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in ledger.daily_fees(spark, base, out=scratch + "/tz").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    # Block b2 is at 2015-10-01 00:00:00 UTC, which is still 30 September in New York.
    assert got == [("2015-10-01", 2e19, 1)]


def test_fees_of_every_transaction(spark, base):
    got = [tuple(r) for r in ledger.daily_fees_frame(spark, base, first_only=False).collect()]
    assert got == [("2015-10-01", 2e19 + 10, 2)]

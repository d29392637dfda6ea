"""Reference SQL (DuckDB dialect) for the ledger analyses, over tables registered under their own names.

Fees are multiplied and summed as ``DECIMAL(38,0)``; days and months are UTC calendar fields of the
block's epoch second.
"""

_DAY = "strftime(to_timestamp(b.timestamp) AT TIME ZONE 'UTC', '%Y-%m-%d')"
_MONTH = "strftime(to_timestamp(b.timestamp) AT TIME ZONE 'UTC', '%Y-%m')"
_FEE = "CAST(t.gas AS DECIMAL(38,0)) * CAST(t.gas_price AS DECIMAL(38,0))"

SCHEMA = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE lower(data_type) WHEN 'varchar' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ('eth_blocks', 'eth_transactions')
"""

TOP_MINERS = """
SELECT miner, CAST(sum(size) AS BIGINT) AS total_size FROM eth_blocks
GROUP BY miner ORDER BY total_size DESC, miner COLLATE "C" ASC LIMIT 10
"""

BLOCK_DATES = f"SELECT timestamp, {_DAY} AS formatted_date FROM eth_blocks b"

JOIN_COUNT = """
SELECT CAST(count(*) AS BIGINT) AS joined_count FROM eth_transactions t JOIN eth_blocks b ON t.block_hash = b.hash
"""

DAILY_ACTIVITY = f"""
SELECT {_DAY} AS formatted_date, CAST(count(*) AS BIGINT) AS block_count,
       CAST(count(DISTINCT t.from_address) AS BIGINT) AS unique_senders_count_number
FROM eth_transactions t JOIN eth_blocks b ON t.block_hash = b.hash
WHERE {_DAY} BETWEEN '2015-09-01' AND '2015-09-30'
GROUP BY 1 ORDER BY 1
"""

DAILY_FEES = f"""
SELECT {_DAY} AS formatted_date, CAST(sum({_FEE}) AS DOUBLE) AS total_transaction_fee,
       CAST(count(*) AS BIGINT) AS block_count
FROM eth_transactions t JOIN eth_blocks b ON t.block_hash = b.hash
WHERE {_DAY} BETWEEN '2015-10-01' AND '2015-10-31'
  AND t.transaction_index = 0 AND t.gas >= 0 AND t.gas_price >= 0
GROUP BY 1 ORDER BY 1
"""

DAILY_SERIES = f"""
WITH a AS ({DAILY_ACTIVITY}), f AS ({DAILY_FEES})
SELECT formatted_date, 'block_count' AS measure, CAST(block_count AS DOUBLE) AS value FROM a
UNION ALL SELECT formatted_date, 'unique_senders_count_number', CAST(unique_senders_count_number AS DOUBLE) FROM a
UNION ALL SELECT formatted_date, 'total_transaction_fee', total_transaction_fee FROM f
"""

BLOCKS_UPSERT = "SELECT DISTINCT ON (hash) * FROM eth_blocks"

TRANSACTIONS_UPSERT = "SELECT DISTINCT ON (hash) * FROM eth_transactions"

ORPHAN_TRANSACTIONS = """
SELECT DISTINCT hash, block_hash, block_number, block_timestamp FROM eth_transactions
WHERE block_hash NOT IN (SELECT hash FROM eth_blocks)
"""

BLOCK_TX_COUNT_CHECK = """
WITH b AS (SELECT DISTINCT ON (hash) number, hash, transaction_count FROM eth_blocks),
     f AS (SELECT block_hash, count(DISTINCT hash) AS found FROM eth_transactions GROUP BY 1)
SELECT b.number, b.hash, b.transaction_count AS declared, CAST(coalesce(f.found, 0) AS BIGINT) AS found
FROM b LEFT JOIN f ON f.block_hash = b.hash
WHERE b.transaction_count <> coalesce(f.found, 0)
"""

VALUE_HISTOGRAM = """
SELECT CAST(CASE WHEN value = 0 THEN -1 ELSE length(CAST(abs(value) AS VARCHAR)) - 1 END AS INTEGER) AS magnitude,
       CAST(count(*) AS BIGINT) AS tx_count, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
FROM eth_transactions GROUP BY 1
"""

GAS_PRICE_HISTOGRAM = """
SELECT CAST((gas_price // 10000000000) * 10 AS BIGINT) AS band_gwei, CAST(count(*) AS BIGINT) AS tx_count
FROM eth_transactions WHERE gas_price >= 0 GROUP BY 1
"""

MONTHLY_COMPARE = f"""
WITH m AS (
  SELECT {_MONTH} AS month, CAST(count(*) AS BIGINT) AS transaction_count,
         CAST(count(DISTINCT t.from_address) AS BIGINT) AS unique_senders,
         CAST(sum(CASE WHEN t.gas >= 0 AND t.gas_price >= 0 THEN {_FEE} END) AS DOUBLE) AS total_fee
  FROM eth_transactions t JOIN eth_blocks b ON t.block_hash = b.hash GROUP BY 1
)
SELECT month, transaction_count, unique_senders, total_fee,
       transaction_count - lag(transaction_count) OVER (ORDER BY month) AS transaction_change
FROM m ORDER BY month
"""

TOP_SENDERS = """
SELECT CAST(row_number() OVER (ORDER BY tx_count DESC, from_address) AS INTEGER) AS rank, from_address, tx_count
FROM (SELECT lower(from_address) AS from_address, CAST(count(DISTINCT hash) AS BIGINT) AS tx_count
      FROM eth_transactions WHERE from_address IS NOT NULL GROUP BY 1)
ORDER BY tx_count DESC, from_address LIMIT 10
"""

MINER_FEES = f"""
WITH b AS (SELECT DISTINCT ON (hash) hash, miner FROM eth_blocks),
     t AS (SELECT DISTINCT ON (hash) hash, block_hash, gas, gas_price FROM eth_transactions),
     m AS (SELECT b.miner, sum({_FEE}) AS fee, CAST(count(*) AS BIGINT) AS tx_count
           FROM t JOIN b ON t.block_hash = b.hash WHERE t.gas >= 0 AND t.gas_price >= 0 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY fee DESC, miner) AS INTEGER) AS rank, miner,
       CAST(fee AS DOUBLE) AS total_fee, tx_count
FROM m ORDER BY fee DESC, miner LIMIT 10
"""

MINER_DAILY_SHARE = f"""
WITH b AS (SELECT DISTINCT ON (hash) hash, miner, timestamp FROM eth_blocks),
     d AS (SELECT {_DAY} AS formatted_date, miner, CAST(count(*) AS BIGINT) AS blocks FROM b GROUP BY 1, 2)
SELECT formatted_date, miner, blocks, blocks / sum(blocks) OVER (PARTITION BY formatted_date) AS share FROM d
"""

ACCOUNT_FLOWS = """
WITH t AS (SELECT DISTINCT ON (hash) lower(from_address) AS f, lower(to_address) AS r, value FROM eth_transactions
           WHERE block_hash IN (SELECT hash FROM eth_blocks)),
     s AS (SELECT f AS account, value AS sent, 0 AS received, 1 AS ns, 0 AS nr FROM t
           UNION ALL SELECT r, 0, value, 0, 1 FROM t)
SELECT account, CAST(sum(sent) AS DECIMAL(38,0)) AS sent_wei, CAST(sum(received) AS DECIMAL(38,0)) AS received_wei,
       CAST(sum(received) - sum(sent) AS DECIMAL(38,0)) AS net_wei, CAST(sum(ns) AS BIGINT) AS sent_count,
       CAST(sum(nr) AS BIGINT) AS received_count
FROM s WHERE account IS NOT NULL GROUP BY account
"""

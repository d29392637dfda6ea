"""Analyses of the blockchain ledger export: blocks and the transactions they contain.

Transactions meet blocks through ``block_hash = hash``. The block side, projected to the few columns a
job needs and filtered to its period, is broadcast once its size is checked; otherwise both sides are
shuffled on the hash. Fees (gas times gas price) are multiplied and summed as exact decimals, since
their totals exceed 64 bits, and reported as doubles at the end.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobalt.functions.numeric import value_magnitude
from cobalt.functions.time import epoch_day_text, epoch_month_text, epoch_range
from cobalt.operators.merge import keyed_rows, merge_into, range_bucket
from cobalt.operators.relational import count_by, top_k
from cobalt.session import bounded_broadcast, join_path, run_dir, shared_dir, use_utc
from cobalt.sources.csv import read_csv_inferred, read_single_csv, schema_listing, write_single_csv
from cobalt.sources.schemas import ETH_BLOCKS, ETH_TRANSACTIONS
from cobalt.sources.tables import find_table, read_table


# Reporting periods of the two daily reports (UTC days, both ends included).
ACTIVITY_PERIOD = ("2015-09-01", "2015-09-30")
FEE_PERIOD = ("2015-10-01", "2015-10-31")

# Keyed ledger tables are partitioned by ranges of this many block heights: a block's height never
# changes, and new exports land in the newest ranges, so a merge rewrites only those.
HEIGHT_RANGE = 10_000

# Blocks within which one task puts an account's payments in order.
ORIGIN_BLOCKS = 1_000

# Summaries of senders keep up to 2 to this power of them, for an error of about 0.4%.
SKETCH_SIZE = 16

# Gas-price bands are this many wei wide (10 gwei).
GAS_BAND_WEI = 10_000_000_000

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("formatted_date", T.StringType()),
        T.StructField("block_count", T.LongType()),
        T.StructField("unique_senders_count_number", T.LongType()),
    ]
)

FEES_SCHEMA = T.StructType(
    [
        T.StructField("formatted_date", T.StringType()),
        T.StructField("total_transaction_fee", T.DoubleType()),
        T.StructField("block_count", T.LongType()),
    ]
)


def _blocks(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "eth_blocks")


def _transactions(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "eth_transactions")


def fee(gas: str = "gas", gas_price: str = "gas_price") -> Column:
    """Exact fee of a transaction, ``gas * gas_price``, as ``decimal(38,0)``."""
    return F.col(gas).cast("decimal(20,0)") * F.col(gas_price).cast("decimal(20,0)")


def valid_gas() -> Column:
    """Gas and gas price both present and at least 0."""
    return (F.col("gas") >= 0) & (F.col("gas_price") >= 0)


def pair_with_blocks(transactions: DataFrame, blocks: DataFrame, block_columns: list[str]) -> DataFrame:
    """Inner join of transactions to blocks on ``block_hash = hash``, adding ``block_columns``.

    Orphan transactions and blocks without transactions drop out; repeated rows on either side
    multiply, as in any relational join. The block side is projected first and broadcast when its
    checked size allows, so the transaction side is joined where it is read.
    """
    side = blocks.select(F.col("hash").alias("_block_hash"), *block_columns)
    side = bounded_broadcast(side)
    return transactions.join(side, transactions["block_hash"] == side["_block_hash"], "inner").drop("_block_hash")


def _blocks_in(blocks: DataFrame, period: tuple[str, str]) -> DataFrame:
    lo, hi = epoch_range(*period)
    return blocks.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))


# ---------------------------------------------------------------------------------------------
# Schemas, blocks and simple reports


def schema(spark: SparkSession, base: str) -> DataFrame:
    """Column names, positions and types of the blocks and transactions tables as read.

    Self-describing files (Parquet) report their stored types; where the tables arrive as CSV text with a
    header, types are inferred.
    """
    use_utc(spark)
    names = ("eth_blocks", "eth_transactions")
    found = {name: find_table(spark, base, name) for name in names}
    return schema_listing(spark, {name: read_csv_inferred(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
                                  for name, (path, fmt) in found.items()})


def top_miners(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` miners with the largest total block size (every block row counts)."""
    totals = _blocks(spark, base).groupBy("miner").agg(F.sum("size").alias("total_size"))
    return top_k(totals, [F.col("total_size").desc(), F.col("miner").asc()], k)


def block_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each block row's epoch timestamp with its UTC date as ``yyyy-MM-dd``."""
    return _blocks(spark, base).select("timestamp", epoch_day_text(F.col("timestamp")).alias("formatted_date"))


def join_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of (transaction row, block row) pairs with ``block_hash = hash``.

    Both sides are first reduced to a row count per hash, so only one row per block crosses the
    shuffle; the pair count per hash is the product of the two counts.
    """
    tx = _transactions(spark, base).groupBy("block_hash").agg(F.count(F.lit(1)).alias("_tx"))
    blocks = _blocks(spark, base).groupBy(F.col("hash").alias("block_hash")).agg(F.count(F.lit(1)).alias("_b"))
    pairs = tx.join(blocks, "block_hash", "inner")
    return pairs.agg(F.coalesce(F.sum(F.col("_tx") * F.col("_b")), F.lit(0)).cast("bigint").alias("joined_count"))


# ---------------------------------------------------------------------------------------------
# Daily reports


def daily_activity_frame(spark: SparkSession, base: str, period: tuple[str, str] = ACTIVITY_PERIOD) -> DataFrame:
    """Per UTC day of the period: joined transactions and distinct exact-string senders."""
    blocks = _blocks_in(_blocks(spark, base), period)
    tx = _transactions(spark, base).select("block_hash", "from_address")
    pairs = pair_with_blocks(tx, blocks, ["timestamp"])
    return pairs.groupBy(epoch_day_text(F.col("timestamp")).alias("formatted_date")).agg(
        F.count(F.lit(1)).alias("block_count"),
        F.count_distinct("from_address").alias("unique_senders_count_number"),
    )


def daily_fees_frame(
    spark: SparkSession, base: str, period: tuple[str, str] = FEE_PERIOD, first_only: bool = True
) -> DataFrame:
    """Per UTC day of the period: exact fee total and count of the transactions it covers.

    By default only the first transaction of each block (index 0) counts; ``first_only=False``
    covers every transaction with valid gas figures.
    """
    blocks = _blocks_in(_blocks(spark, base), period)
    tx = _transactions(spark, base).where(valid_gas())
    if first_only:
        tx = tx.where(F.col("transaction_index") == 0)
    pairs = pair_with_blocks(tx.select("block_hash", "gas", "gas_price"), blocks, ["timestamp"])
    return pairs.groupBy(epoch_day_text(F.col("timestamp")).alias("formatted_date")).agg(
        F.sum(fee()).cast("double").alias("total_transaction_fee"),
        F.count(F.lit(1)).alias("block_count"),
    )


def _report(spark: SparkSession, frame: DataFrame, out: str, schema: T.StructType) -> DataFrame:
    write_single_csv(frame, out, order_by=["formatted_date"])
    return read_single_csv(spark, out, schema)


def daily_activity(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """September 2015 daily activity, saved as one CSV file in date order and read back.

    Writing fails when ``out`` exists; by default a new folder under the shared work folder is used.
    """
    target = out or join_path(run_dir(spark, "ledger-daily-activity"), "report")
    return _report(spark, daily_activity_frame(spark, base), target, ACTIVITY_SCHEMA)


def daily_fees(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """October 2015 daily fees of first-in-block transactions, saved as one CSV file and read back."""
    target = out or join_path(run_dir(spark, "ledger-daily-fees"), "report")
    return _report(spark, daily_fees_frame(spark, base), target, FEES_SCHEMA)


def daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Chart-ready long table: September activity (two measures) and October fees, per day.

    One scan of the transactions serves both months: blocks of either period are joined once and
    each measure aggregates only the rows of its own month and filter.
    """
    blocks = _blocks(spark, base)
    lo, _ = epoch_range(*ACTIVITY_PERIOD)
    _, hi = epoch_range(*FEE_PERIOD)
    sep_lo, sep_hi = epoch_range(*ACTIVITY_PERIOD)
    both = blocks.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    tx = _transactions(spark, base).select("block_hash", "from_address", "transaction_index", "gas", "gas_price")
    pairs = pair_with_blocks(tx, both, ["timestamp"]).withColumn(
        "_september", (F.col("timestamp") >= sep_lo) & (F.col("timestamp") < sep_hi)
    )
    is_fee_row = ~F.col("_september") & (F.col("transaction_index") == 0) & valid_gas()
    daily = pairs.groupBy(epoch_day_text(F.col("timestamp")).alias("formatted_date"), "_september").agg(
        F.count(F.lit(1)).cast("double").alias("block_count"),
        F.count_distinct("from_address").cast("double").alias("unique_senders_count_number"),
        F.sum(F.when(is_fee_row, fee())).cast("double").alias("total_transaction_fee"),
        F.count_if(is_fee_row).alias("_fee_rows"),
    )
    # One aggregate feeds every measure; keeping September's two measures and October's fee total
    # from a single unpivot keeps the plan one scan of each table.
    long = daily.unpivot(
        ["formatted_date", "_september", "_fee_rows"],
        ["block_count", "unique_senders_count_number", "total_transaction_fee"],
        "measure",
        "value",
    )
    is_fee = F.col("measure") == "total_transaction_fee"
    keep = F.when(F.col("_september"), ~is_fee).otherwise(is_fee & (F.col("_fee_rows") > 0))
    return long.where(keep).select("formatted_date", "measure", "value")


def daily_senders_approx(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day over the whole ledger: exact joined transactions and approximate distinct senders.

    Transactions are first reduced to one row per block hash: their count and a HyperLogLog sketch of
    their senders (merged map-side, so a busy block or sender costs no more). Only those rows meet
    the blocks, a join thirty to a hundred times smaller than one row per transaction; each day
    then sums the counts over its block rows (a repeated block row repeats its transactions, as in
    the pairing) and unions the sketches. ``lg_config_k`` = 14 gives a relative error near 0.8%.
    """
    per_block = (
        _transactions(spark, base)
        .groupBy("block_hash")
        .agg(F.count(F.lit(1)).alias("_tx"), F.hll_sketch_agg("from_address", lg_config_k).alias("_senders"))
    )
    pairs = pair_with_blocks(per_block, _blocks(spark, base), ["timestamp"])
    daily = pairs.groupBy(epoch_day_text(F.col("timestamp")).alias("formatted_date")).agg(
        F.sum("_tx").alias("transaction_count"),
        F.hll_union_agg("_senders").alias("_senders"),
    )
    return daily.select(
        "formatted_date", "transaction_count", F.hll_sketch_estimate("_senders").alias("approx_senders")
    )


def monthly_compare(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC month: joined transactions, distinct senders, exact fees and the change in transactions."""
    tx = _transactions(spark, base).select("block_hash", "from_address", "gas", "gas_price")
    pairs = pair_with_blocks(tx, _blocks(spark, base), ["timestamp"])
    monthly = pairs.groupBy(epoch_month_text(F.col("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("from_address").alias("unique_senders"),
        F.sum(F.when(valid_gas(), fee())).cast("double").alias("total_fee"),
    )
    # One row per month reaches this window, so its single partition stays small.
    previous = F.lag("transaction_count").over(Window.orderBy("month"))
    return monthly.withColumn("transaction_change", F.col("transaction_count") - previous).orderBy("month")


# ---------------------------------------------------------------------------------------------
# Consistency checks


def orphan_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct transactions whose block hash matches no exported block."""
    tx = _transactions(spark, base).select("hash", "block_hash", "block_number", "block_timestamp")
    known = _blocks(spark, base).select(F.col("hash").alias("block_hash"))
    orphans = tx.join(bounded_broadcast(known), "block_hash", "left_anti")
    # Rows sharing a transaction hash are copies, so a whole-row distinct keeps one per hash.
    return orphans.select("hash", "block_hash", "block_number", "block_timestamp").distinct()


def block_tx_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Blocks whose declared transaction count differs from the distinct transactions exported for them."""
    found = _transactions(spark, base).groupBy("block_hash").agg(F.count_distinct("hash").alias("found"))
    blocks = _blocks(spark, base).select("number", "hash", F.col("transaction_count").alias("declared")).distinct()
    checked = blocks.join(found, blocks["hash"] == found["block_hash"], "left").select(
        "number", "hash", "declared", F.coalesce(F.col("found"), F.lit(0)).cast("bigint").alias("found")
    )
    return checked.where(F.col("declared") != F.col("found"))


# ---------------------------------------------------------------------------------------------
# Distributions and rankings


def value_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Transactions and exact value totals per order of magnitude of the value (-1 for zero)."""
    tx = _transactions(spark, base).select("value")
    return tx.groupBy(value_magnitude(F.col("value")).alias("magnitude")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("value").cast("decimal(38,0)").alias("total_value"),
    )


def gas_price_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Transactions per gas-price band 10 gwei wide, labelled by the band's lower edge in gwei."""
    tx = _transactions(spark, base).where(F.col("gas_price") >= 0)
    band = (F.call_function("div", F.col("gas_price"), F.lit(GAS_BAND_WEI)) * 10).cast("bigint")
    return count_by(tx, [band.alias("band_gwei")], "tx_count")


def top_senders(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` senders with the most distinct transactions, addresses compared in lower case."""
    tx = _transactions(spark, base).where(F.col("from_address").isNotNull())
    per_sender = tx.groupBy(F.lower("from_address").alias("from_address")).agg(
        F.count_distinct("hash").alias("tx_count")
    )
    head = top_k(per_sender, [F.col("tx_count").desc(), F.col("from_address").asc()], k, rank_name="rank")
    return head.select("rank", "from_address", "tx_count")


def miner_fees(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` miners collecting the largest exact fees from distinct transactions in their blocks."""
    # Rows sharing a hash are copies, so whole-row distincts keep one block and one transaction per hash.
    blocks = _blocks(spark, base).select("hash", "miner").distinct()
    tx = (
        _transactions(spark, base)
        .where(valid_gas())
        .select("hash", "block_hash", "gas", "gas_price")
        .distinct()
        .drop("hash")
    )
    pairs = pair_with_blocks(tx, blocks, ["miner"])
    per_miner = pairs.groupBy("miner").agg(F.sum(fee()).alias("_fee"), F.count(F.lit(1)).alias("tx_count"))
    head = top_k(per_miner, [F.col("_fee").desc(), F.col("miner").asc()], k, rank_name="rank")
    return head.select("rank", "miner", F.col("_fee").cast("double").alias("total_fee"), "tx_count")


def miner_daily_share(spark: SparkSession, base: str) -> DataFrame:
    """Each miner's share of the distinct blocks of each UTC day."""
    blocks = _blocks(spark, base).select("hash", "miner", "timestamp").distinct()
    per_miner = count_by(blocks, [epoch_day_text(F.col("timestamp")).alias("formatted_date"), "miner"], "blocks")
    # The day window sees one row per miner of that day.
    day_total = F.sum("blocks").over(Window.partitionBy("formatted_date"))
    return per_miner.withColumn("share", F.col("blocks") / day_total)


# ---------------------------------------------------------------------------------------------
# Movements of value


def _transfers(spark: SparkSession, base: str, *more: str) -> DataFrame:
    """Distinct transactions in exported blocks, with sender and receiver in lower case and the columns ``more``."""
    tx = _transactions(spark, base).select(
        "hash", "block_hash", "block_number", "transaction_index", F.lower("from_address").alias("sender"),
        F.lower("to_address").alias("receiver"), "value", *more)
    known = bounded_broadcast(_blocks(spark, base).select(F.col("hash").alias("block_hash")))
    # Rows sharing a transaction hash are copies, so a whole-row distinct keeps one per hash.
    return tx.join(known, "block_hash", "left_semi").distinct()


def account_flows(spark: SparkSession, base: str) -> DataFrame:
    """Per account, what it sent and received in total, the difference and the number of transactions.

    Each transaction counts once for its sender and once for its receiver, in one aggregation.
    """
    side = lambda name, sent: F.struct(F.col(name).alias("account"), F.lit(sent).alias("sent"))
    sides = _transfers(spark, base).select("value", F.explode(F.array(side("sender", True), side("receiver", False))).alias("s"))
    wei = lambda sent: F.coalesce(F.sum(F.when(F.col("s.sent") == sent, F.col("value"))), F.lit(0)).cast("decimal(38,0)")
    totals = sides.where(F.col("s.account").isNotNull()).groupBy(F.col("s.account").alias("account")).agg(
        wei(True).alias("sent_wei"), wei(False).alias("received_wei"),
        F.count_if("s.sent").alias("sent_count"), F.count_if(~F.col("s.sent")).alias("received_count"))
    net = (F.col("received_wei") - F.col("sent_wei")).cast("decimal(38,0)")
    return totals.select("account", "sent_wei", "received_wei", net.alias("net_wei"), "sent_count", "received_count")


def funds_trace(spark: SparkSession, base: str, source: str | None = None) -> DataFrame:
    """Accounts that money of ``source`` can have reached, each with the first transaction that brought it.

    An account passes traced money on only in transactions after the one that brought it. Each round follows
    the transactions of the accounts that were reached, or reached earlier than known, in the round before.
    The default source is the account that sent most transactions of value, ties to the smallest address.
    """
    shared_dir(spark)
    moved = _transfers(spark, base).where((F.col("value") > 0) & F.col("sender").isNotNull() & F.col("receiver").isNotNull())
    moved = moved.select("sender", "receiver", F.struct("block_number", "transaction_index").alias("at")).checkpoint()
    if source is None:
        busiest = top_k(count_by(moved, ["sender"]), [F.col("count").desc(), F.col("sender").asc()], 1).first()
        source = busiest["sender"] if busiest else ""
    source = source.lower()
    onward = moved.where((F.col("sender") != source) & (F.col("receiver") != source))
    earliest = lambda df: df.groupBy(F.col("receiver").alias("account")).agg(F.min("at").alias("since"))
    reached = earliest(moved.where((F.col("sender") == source) & (F.col("receiver") != source))).checkpoint()
    changed = reached
    while not changed.isEmpty():
        brought = earliest(onward.join(changed, F.col("sender") == F.col("account")).where(F.col("at") > F.col("since")))
        known = reached.select("account", F.col("since").alias("before"))
        changed = brought.join(known, "account", "left").where(
            F.col("before").isNull() | (F.col("since") < F.col("before"))).select("account", "since").checkpoint()
        reached = reached.unionByName(changed).groupBy("account").agg(F.min("since").alias("since")).checkpoint()
    return reached.select("account", "since.block_number", "since.transaction_index")


def _payments(spark: SparkSession, base: str, *more: str) -> DataFrame:
    """Transfers of value between two known accounts."""
    return _transfers(spark, base, *more).where((F.col("value") > 0) & F.col("sender").isNotNull() & F.col("receiver").isNotNull())


def payment_origins(spark: SparkSession, base: str, blocks_together: int = ORIGIN_BLOCKS) -> DataFrame:
    """Beside each payment the latest one that its sender had received before, and the seconds between the two.

    Each payment is an event of its sender and one of its receiver. Putting an account's events in order shows what it received
    last. Accounts are split into ranges of ``blocks_together`` blocks, so that a busy exchange is shared among tasks; what
    was received last before a range enters it as its first event.
    """
    paid = _payments(spark, base, "block_timestamp")
    # Ascending order of these puts the latest payment first, and of several at one place the smallest hash.
    received = F.struct((-F.col("block_number")).alias("b"), (-F.col("transaction_index")).alias("i"), "hash", "value", "block_timestamp")
    event = lambda account, got: F.struct(F.col(account).alias("account"), F.when(F.lit(got), received).alias("got"))
    events = paid.select("hash", "value", "block_number", "transaction_index", "block_timestamp", F.explode(F.array(
        event("sender", False), event("receiver", True))).alias("e")).select("*", "e.account", "e.got").drop("e")
    events = events.withColumn("span", F.floor(F.col("block_number") / blocks_together)).withColumn("step", F.when(F.col("got").isNull(), 1).otherwise(2))
    spans = events.groupBy("account", "span").agg(F.min("got").alias("got"))
    before = F.last("got", ignorenulls=True).over(Window.partitionBy("account").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    opening = spans.select("account", "span", before.alias("got")).where("got is not null").withColumn("step", F.lit(0))
    # At one place payments are sent before others arrive, as those are no earlier.
    order = [F.col("step") > 0, "block_number", "transaction_index", "step", F.desc("hash")]
    last = F.last("got", ignorenulls=True).over(Window.partitionBy("account", "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    traced = events.unionByName(opening, allowMissingColumns=True).withColumn("previous", last).where("step = 1")
    return traced.select("hash", F.col("account").alias("sender"), "value", F.col("previous.hash").alias("previous_hash"),
                         F.col("previous.value").alias("previous_value"), (F.col("block_timestamp") - F.col("previous.block_timestamp")).alias("rest_seconds"))


def sender_summaries(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """One summary of the active senders per month, written to ``path`` and read back: month, senders (a theta sketch).

    Summaries can be merged and intersected, so later questions need no second look at the transactions. Without
    ``path`` they go to a new folder under the shared work folder.
    """
    path = path or join_path(run_dir(spark, "ledger-senders"), "months")
    active = pair_with_blocks(_transactions(spark, base).select("block_hash", "from_address"), _blocks(spark, base), ["timestamp"])
    active.where(F.col("from_address").isNotNull()).groupBy(epoch_month_text(F.col("timestamp")).alias("month")).agg(
        F.theta_sketch_agg(F.lower("from_address"), SKETCH_SIZE).alias("senders")).write.parquet(path)
    return spark.read.schema("month string, senders binary").parquet(path)


def sender_retention(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """For each pair of months, how many senders the earlier one had and how many of them were active in the later one.

    Estimates from monthly summaries, within about one percent. There are as many summaries as months.
    """
    months = sender_summaries(spark, base, path)
    later = bounded_broadcast(months.select(F.col("month").alias("later_month"), F.col("senders").alias("later")), max_rows=10_000)
    both = months.join(later, F.col("month") < F.col("later_month"))
    return both.select("month", "later_month", F.theta_sketch_estimate("senders").alias("senders"),
                       F.theta_sketch_estimate(F.theta_intersection("senders", "later")).alias("returning_senders"))


def account_clustering(spark: SparkSession, base: str) -> DataFrame:
    """Partners of each account, how many pairs of them are partners themselves, and that number's share of all pairs.

    Every link points from the end with fewer partners to the one with more. A triangle then has one corner with two links
    going out, and no account has many of those, not even an exchange that trades with everybody.
    """
    shared_dir(spark)
    pairs = _payments(spark, base).where("sender <> receiver").select(F.least("sender", "receiver").alias("a"), F.greatest("sender", "receiver").alias("b")).distinct().checkpoint()
    partners = pairs.select(F.explode(F.array("a", "b")).alias("account")).groupBy("account").agg(F.count(F.lit(1)).alias("partner_count")).checkpoint()
    rank = lambda end: partners.select(F.col("account").alias(end), F.struct("partner_count", "account").alias(f"{end}_rank"))
    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    links = ranked.select(F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high")).select(
        F.col("low.account").alias("low"), F.col("high.account").alias("high"), F.col("high.partner_count").alias("n")).checkpoint()
    other = links.select("low", F.col("high").alias("top"), F.col("n").alias("top_n"))
    corners = links.join(other, "low").where(F.struct("n", "high") < F.struct("top_n", "top")).select("low", F.col("high").alias("middle"), "top")
    closed = corners.join(links.select(F.col("low").alias("middle"), F.col("high").alias("top")), ["middle", "top"])
    triangles = closed.select(F.explode(F.array("low", "middle", "top")).alias("account")).groupBy("account").agg(F.count(F.lit(1)).alias("found"))
    n, found = F.col("partner_count"), F.coalesce("found", F.lit(0))
    return partners.join(triangles, "account", "left").select("account", n, found.cast("bigint").alias("triangle_count"),
                                                              F.when(n > 1, found / (n * (n - 1) / 2)).alias("clustering"))


# ---------------------------------------------------------------------------------------------
# Keyed loads


def blocks_upsert(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Merge the exported blocks into a blocks table keyed by hash and return the table's rows.

    The table is partitioned by block-height range, so merging a new export rewrites only the
    ranges it covers.
    """
    path = table or join_path(run_dir(spark, "ledger-blocks"), "blocks")
    merge_into(spark, _blocks(spark, base), path, "hash", range_bucket("number", HEIGHT_RANGE), rows_are_copies=True)
    return keyed_rows(spark, path, ETH_BLOCKS)


def transactions_upsert(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Merge the exported transactions into a table keyed by transaction hash and return its rows."""
    path = table or join_path(run_dir(spark, "ledger-transactions"), "transactions")
    merge_into(
        spark, _transactions(spark, base), path, "hash", range_bucket("block_number", HEIGHT_RANGE), rows_are_copies=True
    )
    return keyed_rows(spark, path, ETH_TRANSACTIONS)

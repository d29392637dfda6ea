"""Analyses of metered (yellow) taxi trips and the zone lookup.

Each public function takes a session and the folder holding the inputs and returns a lazy DataFrame,
except where a job must write files (``clean_load``), which it does before returning the written rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobalt.functions.numeric import sum_exact
from cobalt.functions.text import join_present
from cobalt.functions.time import ts_literal, utc_day_text, utc_month_text
from cobalt.operators.enrich import zone_roles
from cobalt.operators.relational import (
    between_times,
    count_by,
    distinct_rows,
    ratio_of_sums,
    top_k,
    top_k_per_group,
)
from cobalt.operators.validate import failed_rules, rule_report
from cobalt.session import bounded_broadcast, child_names, join_path, path_exists, run_dir, shared_dir, use_utc
from cobalt.sources.csv import CSV_NO_VALUE, CSV_TEXT
from cobalt.sources.schemas import GREEN_TRIPS, YELLOW_TRIPS
from cobalt.sources.tables import read_declared, read_table

TRIP_COLUMNS = [f.name for f in YELLOW_TRIPS.fields]
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Fare estimates: pickups from the first day on are learned from, those from the second on are estimated, up to the third.
FARE_PERIODS = ("2023-01-01", "2023-12-01", "2024-01-01")
# Cells of similar rides: this many per doubling of distance and of duration.
CELLS_PER_DOUBLING = 4
# Trips that a cell needs for an estimate of its own.
MIN_CELL_TRIPS = 5

# Demand forecast: pickups of the first period are learned from, hours from its end to the last day are forecast.
DEMAND_PERIODS = ("2023-01-01", "2023-12-01", "2024-01-01")

# Trips that last longer than this are meter faults and occupy no cab.
LONGEST_TRIP_SECONDS = 24 * 3600

# Costly short trips: fare strictly above this many dollars, distance strictly below this many miles.
COSTLY_FARE = 50.0
SHORT_DISTANCE = 1.0


def validation_rules() -> dict[str, Column]:
    """Rules of the clean load: rule name -> condition a valid row satisfies (NULL fails the rule)."""
    return {
        "fare_not_positive": F.col("fare_amount") > 0,
        "distance_negative": F.col("trip_distance") >= 0,
        "pickup_outside_2023": (F.col(PICKUP) >= ts_literal("2023-01-01")) & (F.col(PICKUP) < ts_literal("2024-01-01")),
    }


def _trips(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "yellow_trips")


def _zones(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_zones")


# ---------------------------------------------------------------------------------------------
# Counts and daily series


def trip_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of trip records as loaded: repeated, dirty and refund rows all count."""
    return _trips(spark, base).agg(F.count(F.lit(1)).alias("trip_count"))


def costly_short_daily(
    spark: SparkSession,
    base: str,
    first: str = "2023-02-01",
    last: str = "2023-02-07",
    include_last_day: bool = False,
) -> DataFrame:
    """Per UTC pickup day, trips with a fare above $50 and a distance under a mile, in a period.

    By default the period ends at midnight starting ``last`` (a pickup at 00:00:01 that day is out);
    ``include_last_day`` keeps the whole of ``last``. Days without such trips have no row.
    """
    trips = _trips(spark, base)
    if include_last_day:
        day_after = (date.fromisoformat(last[:10]) + timedelta(days=1)).isoformat()
        in_period = between_times(F.col(PICKUP), first, day_after, include_last=False)
    else:
        in_period = between_times(F.col(PICKUP), first, last, include_last=True)
    picked = trips.where(
        (F.col("fare_amount") > COSTLY_FARE) & (F.col("trip_distance") < SHORT_DISTANCE) & in_period
    )
    daily = count_by(picked, [utc_day_text(F.col(PICKUP)).alias("trip_date")], "trip_count")
    return daily.orderBy("trip_date")


def costly_short_daily_full_days(spark: SparkSession, base: str) -> DataFrame:
    """Costly short trips per day from 1 to 7 February 2023, the whole of the 7th included."""
    return costly_short_daily(spark, base, "2023-02-01", "2023-02-07", include_last_day=True)


def daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Trips per UTC pickup date over the whole table, dates in order; NULL pickups form no row."""
    trips = _trips(spark, base).where(F.col(PICKUP).isNotNull())
    return count_by(trips, [F.to_date(PICKUP).alias("trip_date")], "trip_count").orderBy("trip_date")


# ---------------------------------------------------------------------------------------------
# Zone enrichment and routes


def with_zones(spark: SparkSession, base: str) -> DataFrame:
    """Every trip with borough, zone and service zone of its pickup and drop-off zone.

    Two left joins to the broadcast lookup; the zone-id columns are dropped. A trip whose zone is
    unknown keeps NULL attributes; a zone id listed twice in the lookup doubles that side's rows.
    """
    return zone_roles(_trips(spark, base), _zones(spark, base))


def _routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips labelled with ``route`` ('<pickup borough> to <drop-off borough>') and pickup ``Month``."""
    enriched = zone_roles(trips, zones, attributes=("Borough",), drop_keys=False)
    return enriched.withColumns(
        {
            "route": join_present(" to ", "Pickup_Borough", "Dropoff_Borough"),
            "Month": F.month(PICKUP),
        }
    )


def routes(spark: SparkSession, base: str) -> DataFrame:
    """Each trip's pickup time, borough route, pickup month and both boroughs."""
    labelled = _routes(_trips(spark, base).select(PICKUP, "PULocationID", "DOLocationID"), _zones(spark, base))
    return labelled.select(PICKUP, "route", "Month", "Pickup_Borough", "Dropoff_Borough")


def _route_tip_groups(spark: SparkSession, base: str, grain: str = "month") -> DataFrame:
    trips = _trips(spark, base).select(PICKUP, "PULocationID", "DOLocationID", "tip_amount", "passenger_count")
    labelled = _routes(trips, _zones(spark, base))
    if grain == "year_month":
        labelled = labelled.withColumn("pickup_month", utc_month_text(F.col(PICKUP)))
        key = "pickup_month"
    else:
        key = "Month"
    # A trip without a pickup time has no month and joins no group.
    return ratio_of_sums(
        labelled.where(F.col(key).isNotNull()),
        [key, "route"],
        "tip_amount",
        "passenger_count",
        ("total_tip_amount", "total_passenger_count", "average_tip_per_passenger"),
    )


def route_tips(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup month (years merged) and route: total tips, total passengers, tip per passenger."""
    return _route_tip_groups(spark, base)


def route_tips_year_month(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar year-month (``yyyy-MM``) and route: tips, passengers and tip per passenger."""
    return _route_tip_groups(spark, base, grain="year_month")


def zero_tip_routes(spark: SparkSession, base: str) -> DataFrame:
    """Month and route groups whose tip per passenger rounds to 0 (a NULL ratio is not zero)."""
    return route_tips(spark, base).where(F.col("average_tip_per_passenger") == 0)


def top_tip_routes(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` month and route groups with the highest tip per passenger, NULL ratios last."""
    order = [F.col("average_tip_per_passenger").desc_nulls_last(), F.col("Month").asc(), F.col("route").asc()]
    return top_k(route_tips(spark, base), order, k)


def top_tip_routes_by_month(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For each pickup month, the ``k`` routes with the highest tip per passenger, ranked 1 to ``k``."""
    groups = route_tips(spark, base).where(F.col("average_tip_per_passenger").isNotNull())
    order = [F.col("average_tip_per_passenger").desc(), F.col("route").asc()]
    ranked = top_k_per_group(groups, ["Month"], order, k)
    return ranked.select("Month", "rank", "route", "average_tip_per_passenger")


# ---------------------------------------------------------------------------------------------
# Quality checks, validation and de-duplication


def validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows failing each validation rule, and valid rows; always four rows."""
    return rule_report(_trips(spark, base), validation_rules())


def clean_load_to(trips: DataFrame, out: str, rebalance: bool = True) -> str:
    """Validate trips and write them in one pass under ``out``, replacing an earlier run's output.

    ``out`` must be new or hold only an earlier output of this load; any other content makes the
    load fail rather than delete it.

    Valid rows go to ``out/load_status=valid``, partitioned by ``pickup_year`` and ``pickup_month``;
    rows breaking a rule go to ``out/load_status=quarantine`` with the rule names in ``failed_rules``.
    One scan of the input feeds both folders. Rows are shuffled by the partition columns first (AQE splits
    hot months), so few tasks write each month; without ``rebalance`` every task writes its own files.
    Returns the folder of valid rows.
    """
    checked = trips.withColumn("failed_rules", failed_rules(validation_rules())).withColumns(
        {
            "load_status": F.when(F.size("failed_rules") == 0, F.lit("valid")).otherwise(F.lit("quarantine")),
            "pickup_year": F.year(PICKUP),
            "pickup_month": F.month(PICKUP),
        }
    )
    if rebalance:
        checked = checked.hint("rebalance", "load_status", "pickup_year", "pickup_month")
    existing = child_names(trips.sparkSession, out)
    foreign = [n for n in existing if not (n.startswith("load_status=") or n.startswith("_") or n.startswith("."))]
    if foreign:
        raise FileExistsError(f"{out} holds files this load did not write ({foreign[:3]}); refusing to replace them")
    (
        checked.write.mode("overwrite")
        # All of an earlier output goes, whatever the session's overwrite mode.
        .option("partitionOverwriteMode", "static")
        .partitionBy("load_status", "pickup_year", "pickup_month")
        .parquet(out)
    )
    return join_path(out, "load_status=valid")


def clean_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load valid trips into a month-partitioned Parquet table and return its rows.

    ``out`` defaults to a new folder under the shared work folder (``spark.checkpoint.dir``).
    """
    trips = _trips(spark, base)
    target = out or run_dir(spark, "trips-clean-load")
    valid_dir = clean_load_to(trips, target)
    if not path_exists(spark, valid_dir):
        return spark.createDataFrame([], YELLOW_TRIPS)
    return spark.read.schema(YELLOW_TRIPS).parquet(valid_dir).select(*TRIP_COLUMNS)


def dedup(spark: SparkSession, base: str) -> DataFrame:
    """Trips with exact repeated records removed: one row per distinct combination of all columns."""
    return distinct_rows(_trips(spark, base))


def unknown_zones(spark: SparkSession, base: str) -> DataFrame:
    """Trip counts per side ('pickup'/'dropoff') and zone id that is missing from the lookup.

    Both sides are counted in one scan and pre-aggregated, so the anti-join against the lookup sees
    one row per side and id rather than one per trip. A NULL id matches nothing and is reported.
    """
    trips = _trips(spark, base)
    sides = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("side"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("side"), F.col("DOLocationID").alias("location_id")),
            )
        ).alias("s")
    ).select("s.side", "s.location_id")
    counts = count_by(sides, ["side", "location_id"], "trip_count")
    known = bounded_broadcast(_zones(spark, base).select(F.col("LocationID").alias("location_id")).distinct())
    return counts.join(known, "location_id", "left_anti").select("side", "location_id", "trip_count")


def invalid_durations(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup month (``yyyy-MM``), trips whose drop-off is before pickup or over 24 hours after it."""
    trips = _trips(spark, base).select(PICKUP, DROPOFF)
    micros = F.unix_micros(F.col(DROPOFF)) - F.unix_micros(F.col(PICKUP))
    kind = F.when(micros < 0, F.lit("negative")).when(micros > 24 * 3600 * 1_000_000, F.lit("overlong"))
    flagged = trips.select(utc_month_text(F.col(PICKUP)).alias("pickup_month"), kind.alias("kind"))
    return count_by(flagged.where(F.col("kind").isNotNull()), ["pickup_month", "kind"], "trip_count")


# ---------------------------------------------------------------------------------------------
# Zone statistics


def top_pickup_zones(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup zone ids with the most trips, ranked, with their share of all trips.

    The share's denominator is the table's row count, one number computed first (from Parquet
    metadata when the scan allows it); the ranking is a per-partition top-k merged once.
    """
    trips = _trips(spark, base)
    total = trips.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    per_id = count_by(trips.where(F.col("PULocationID").isNotNull()), ["PULocationID"], "trip_count")
    order = [F.col("trip_count").desc(), F.col("PULocationID").asc()]
    head = top_k(per_id, order, k, rank_name="rank")
    share = F.col("trip_count") / F.lit(total) if total else F.lit(None).cast("double")
    return head.select("rank", "PULocationID", "trip_count", share.alias("share"))


def fare_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup month (1 to 12, years merged).

    ``percentile_approx`` keeps a bounded sketch per group and partition, so hot months cost no more
    memory than quiet ones; its rank error is at most ``n / accuracy``.
    """
    trips = _trips(spark, base).where(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    grouped = trips.groupBy(F.month(PICKUP).alias("Month")).agg(
        q.alias("_q"), F.count("fare_amount").alias("trip_count")
    )
    return grouped.select(
        "Month", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"), "trip_count"
    )


def zone_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup and drop-off zone pair: trips, exact fare and tip totals, and mean distance."""
    trips = _trips(spark, base)
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        # Amounts are not rounded to the cent before they are added.
        F.sum(F.col("fare_amount").cast("decimal(28,10)")).cast("double").alias("total_fare"),
        F.sum(F.col("tip_amount").cast("decimal(28,10)")).cast("double").alias("total_tip"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def fleet_compare(spark: SparkSession, base: str) -> DataFrame:
    """Trips and revenue of the yellow and green fleets per pickup month and borough, and the green share.

    Both fleets are counted per month and zone first, so the zone lookup meets one row for each of those.
    A zone listed several times counts under its smallest borough.
    """
    fleet = lambda df, pickup, green: df.select(
        utc_month_text(F.col(pickup)).alias("pickup_month"), F.col("PULocationID").alias("zone"), F.lit(green).alias("green"), "total_amount")
    both = fleet(_trips(spark, base), PICKUP, False).unionByName(
        fleet(read_table(spark, base, "green_trips"), "lpep_pickup_datetime", True))
    per_zone = both.groupBy("pickup_month", "zone", "green").agg(F.count(F.lit(1)).alias("n"), sum_exact("total_amount").alias("revenue"))
    boroughs = _zones(spark, base).groupBy(F.col("LocationID").alias("zone")).agg(F.min("Borough").alias("Borough"))
    placed = per_zone.join(bounded_broadcast(boroughs), "zone", "left")
    of = lambda green, what: F.coalesce(F.sum(F.when(F.col("green") == green, F.col(what))), F.lit(0))
    return placed.groupBy("pickup_month", "Borough").agg(
        of(False, "n").cast("bigint").alias("yellow_count"), of(True, "n").cast("bigint").alias("green_count"),
        of(False, "revenue").cast("double").alias("yellow_revenue"), of(True, "revenue").cast("double").alias("green_revenue"),
        (of(True, "n") / F.sum("n")).alias("green_share"))


# ---------------------------------------------------------------------------------------------
# Fare estimates


def _ride_cells(trips: DataFrame) -> DataFrame:
    """Usable trips with the cells of their distance and duration."""
    micros = F.unix_micros(F.col(DROPOFF)) - F.unix_micros(F.col(PICKUP))
    usable = trips.where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0) & micros.between(1, 24 * 3600 * 1_000_000))
    cell = lambda x: F.round(F.log2(x) * CELLS_PER_DOUBLING).cast("int")
    return usable.withColumns({"_far": cell(F.col("trip_distance")), "_long": cell(micros / 60e6)})


def fare_estimates(spark: SparkSession, base: str, periods: tuple[str, str, str] = FARE_PERIODS) -> DataFrame:
    """Each ride of the last period beside what such rides usually cost in the period before.

    The estimate is the median fare of rides of similar distance and duration, which wrong meters and flat
    fares hardly move. Where too few such rides are known it is the median at that distance, then that of all
    rides; 0 when there is nothing to learn from.
    """
    shared_dir(spark)
    first, split, last = map(ts_literal, periods)
    trips = _trips(spark, base).select(PICKUP, DROPOFF, "trip_distance", "fare_amount")
    known = _ride_cells(trips.where((F.col(PICKUP) >= first) & (F.col(PICKUP) < split)))
    # One pass gives the medians of the cells, of each distance and of all rides.
    usual = known.rollup("_far", "_long").agg(
        F.percentile_approx("fare_amount", 0.5, 10_000).alias("fare"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("level"))
    usual = usual.where((F.col("n") >= MIN_CELL_TRIPS) | (F.col("level") == 3)).checkpoint()
    overall = usual.where("level = 3").first()
    alike = bounded_broadcast(usual.where("level = 0").select("_far", "_long", F.col("fare").alias("_alike")))
    as_far = bounded_broadcast(usual.where("level = 1").select("_far", F.col("fare").alias("_as_far")))
    new = _ride_cells(trips.where((F.col(PICKUP) >= split) & (F.col(PICKUP) < last)))
    estimate = F.coalesce("_alike", "_as_far", F.lit(float(overall["fare"] or 0) if overall else 0.0))
    return new.join(alike, ["_far", "_long"], "left").join(as_far, "_far", "left").select(
        PICKUP, DROPOFF, "trip_distance", "fare_amount", estimate.alias("expected_fare"))


# ---------------------------------------------------------------------------------------------
# Monthly exports


def load_monthly_exports(spark: SparkSession, pattern: str, out: str | None = None) -> DataFrame:
    """Load the green-trip exports matched by one path pattern, CSV text with a header, into a typed table.

    A value that doesn't fit its column makes the load fail rather than turn into NULL. Texts may hold line
    breaks, so a file is read by one task; the exports come as one or more files a month. Returns the rows of
    the Parquet table at ``out``, by default a new folder under the shared work folder.
    """
    use_utc(spark)
    target = out or join_path(run_dir(spark, "green-trips-load"), "trips")
    exports = read_declared(spark, pattern, GREEN_TRIPS, "csv", **CSV_TEXT, nullValue=CSV_NO_VALUE, multiLine="true", mode="FAILFAST")
    exports.write.parquet(target)
    return spark.read.schema(GREEN_TRIPS).parquet(target)


def peak_underway(spark: SparkSession, base: str) -> DataFrame:
    """The most trips under way at once per pickup zone and UTC day, and the first instant at which it is reached.

    A trip is cut at midnight into one part per day, so days are counted independently of each other and a busy zone is
    shared among tasks. Begins and ends at the same instant are netted before anything is put in order: the running count of a
    zone's day sees each instant once, however many trips there are.
    """
    trips = _trips(spark, base).select("PULocationID", F.unix_micros(PICKUP).alias("start"), F.unix_micros(DROPOFF).alias("end"))
    usable = trips.where((F.col("end") > F.col("start")) & (F.col("end") - F.col("start") <= LONGEST_TRIP_SECONDS * 1_000_000))
    micros = 86_400_000_000
    number = lambda instant: F.expr(f"({instant} - pmod({instant}, {micros})) div {micros}")
    days = usable.withColumn("last", F.col("end") - 1).select("*", F.explode(F.sequence(number("start"), number("last"))).alias("n"))
    midnight = F.col("n") * micros
    step = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    begins, ends = step(F.greatest("start", midnight), 1), step(F.least("end", midnight + micros), -1)
    steps = days.select("PULocationID", "n", F.explode(F.array(begins, ends)).alias("s")).groupBy("PULocationID", "n", "s.at").agg(F.sum("s.change").alias("change"))
    order = Window.partitionBy("PULocationID", "n").orderBy("at")
    running = steps.withColumn("underway", F.sum("change").over(order))
    peak = running.groupBy("PULocationID", "n").agg(F.max(F.struct("underway", (-F.col("at")).alias("before"))).alias("peak"))
    return peak.select("PULocationID", F.date_from_unix_date(F.col("n").cast("int")).alias("day"), F.col("peak.underway").alias("peak_trips"),
                       F.timestamp_micros(-F.col("peak.before")).alias("peak_start"))


def demand_forecast(spark: SparkSession, base: str, periods: tuple[str, str, str] = DEMAND_PERIODS) -> DataFrame:
    """Expected and actual pickups per zone and UTC hour of the forecast period.

    The expectation is the zone's usual number of pickups in that hour of the week: its trips of the learning period in such
    hours, divided by how many such hours there were. Zones without a trip in the learning period are left out.
    """
    first, split, end = (ts_literal(day) for day in periods)
    hour = F.date_trunc("hour", PICKUP)
    hourly = _trips(spark, base).where(F.col(PICKUP) >= first).where(F.col(PICKUP) < end).groupBy("PULocationID", hour.alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    # Both periods from one scan: counts per zone and hour are few, whatever the number of trips.
    hour_of_week = lambda at: F.pmod(F.floor(F.unix_seconds(at) / 3600), F.lit(168)).cast("int")
    hours = lambda a, b: F.sequence(a, b - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    calendar = spark.range(1).select(F.explode(hours(first, split)).alias("at")).groupBy(hour_of_week(F.col("at")).alias("week_hour")).agg(
        F.count(F.lit(1)).alias("hours"))
    learned = hourly.where(F.col("pickup_hour") < split)
    usual = learned.groupBy("PULocationID", hour_of_week(F.col("pickup_hour")).alias("week_hour")).agg(F.sum("trips").alias("usual"))
    wanted = learned.select("PULocationID").distinct().select("PULocationID", F.explode(hours(split, end)).alias("pickup_hour"))
    wanted = wanted.withColumn("week_hour", hour_of_week(F.col("pickup_hour"))).join(F.broadcast(calendar), "week_hour", "left")
    came = hourly.where(F.col("pickup_hour") >= split)
    joined = wanted.join(usual, ["PULocationID", "week_hour"], "left").join(came, ["PULocationID", "pickup_hour"], "left")
    expected = F.coalesce(F.col("usual") / F.col("hours"), F.lit(0.0))
    return joined.select("PULocationID", "pickup_hour", expected.alias("expected_trips"), F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual_trips"))

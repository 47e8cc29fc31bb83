"""Trip records: completeness, pickup-time features, quality checks and groupings.

All groupings here aggregate with Spark's partial (map-side) aggregation, so a
dominant pickup zone is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tickmeter.functions import day_night, hour_start, parse_money, parse_timestamp, wall_seconds, weekend_flag
from tickmeter.schemas import TRIP_COLUMNS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def complete_condition(df: DataFrame, columns=None) -> Column:
    """True when none of ``columns`` (default: all) is NULL and no double column is NaN."""
    cols = list(columns or df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    conds = [F.col(c).isNotNull() for c in cols]
    conds += [~F.isnan(F.col(c)) for c in cols if isinstance(types[c], (DoubleType, FloatType))]
    return reduce(lambda a, b: a & b, conds)


def complete_rows(df: DataFrame, columns=None) -> DataFrame:
    """Rows with no NULL or NaN in ``columns`` (default: every column); repeats stay."""
    return df.where(complete_condition(df, columns))


def with_pickup_parts(df: DataFrame, text_col: str = PICKUP) -> DataFrame:
    """Add pickup_time (zone-less), pickup_hour, pickup_month, day_of_week (1 = Sunday),
    daynight ('day' for hours 8-20) and weekpart (1 on weekends).  NULL time gives NULL
    parts, 'night' and 0."""
    t = parse_timestamp(F.col(text_col))
    out = df.withColumn("pickup_time", t)
    out = out.withColumns({"pickup_hour": F.hour("pickup_time"),
                           "pickup_month": F.month("pickup_time"),
                           "day_of_week": F.dayofweek("pickup_time")})
    return out.withColumns({"daynight": day_night(F.col("pickup_hour")),
                            "weekpart": weekend_flag(F.col("day_of_week"))})


def with_pickup_hour(df: DataFrame, text_col: str = PICKUP) -> DataFrame:
    """Add only pickup_hour (0-23; NULL when the text does not parse)."""
    return df.withColumn("pickup_hour", F.hour(parse_timestamp(F.col(text_col))))


def complete_timed_trips(trips: DataFrame) -> DataFrame:
    """Trips complete in all 18 columns whose pickup parses, with hour and month added.

    This is the row set of the clustering and rate-code models.
    """
    parsed = trips.where(complete_condition(trips, TRIP_COLUMNS))
    parsed = parsed.withColumn("pickup_time", parse_timestamp(F.col(PICKUP)))
    parsed = parsed.where(F.col("pickup_time").isNotNull())
    return parsed.withColumns({"pickup_hour": F.hour("pickup_time"),
                               "pickup_month": F.month("pickup_time")}).drop("pickup_time")


# ---------------------------------------------------------------------------
# Legacy layout

def clean_legacy(legacy: DataFrame) -> DataFrame:
    """Older layout cleaned: money text to double, pickup to time, hour/day-night/weekend bins."""
    money = {c: parse_money(F.col(c)) for c in ("fare_amount", "tip_amount", "total_amount")}
    out = legacy.withColumns(money)
    out = out.withColumn("pickup_time", parse_timestamp(F.col("pickup_datetime")))
    out = out.withColumns({"pickup_hour": F.hour("pickup_time"),
                           "day_of_week": F.dayofweek("pickup_time")})
    return out.withColumns({"daynight": day_night(F.col("pickup_hour")),
                            "weekpart": weekend_flag(F.col("day_of_week"))})


def fare_by_zone(cleaned_legacy: DataFrame, zone: str = "pu_loc_id") -> DataFrame:
    """Per pickup zone: rides, priced fares, mean fare, summed tips (0 when none), max total."""
    return cleaned_legacy.groupBy(zone).agg(
        F.count(F.lit(1)).alias("n_rides"), F.count("fare_amount").alias("n_fares"),
        F.avg("fare_amount").alias("mean_fare"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("sum_tip"),
        F.max("total_amount").alias("max_total"))


# ---------------------------------------------------------------------------
# Quality and groupings

QUALITY_CHECKS = ["pickup_unparseable", "pickup_outside_year", "dropoff_before_pickup",
                  "over_24_hours", "zero_distance", "negative_total", "rate_code_unknown",
                  "missing_codes", "repeated_rows"]


def quality_report(trips: DataFrame, year: int = 2019) -> DataFrame:
    """Rows failing each validity check, with their share of all rows.

    One shuffle: rows are first grouped by all columns (map-side combined, so a
    hot group of copies is merged early); each check is then a weighted count
    over those groups, and copies beyond the first give ``repeated_rows``.
    """
    grouped = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    grouped = grouped.withColumns({"_pickup": parse_timestamp(PICKUP), "_dropoff": parse_timestamp(DROPOFF)})
    pu, do = F.col("_pickup"), F.col("_dropoff")
    seconds = wall_seconds(do) - wall_seconds(pu)
    checks = {
        "pickup_unparseable": pu.isNull(),
        "pickup_outside_year": pu.isNotNull() & (F.year(pu) != year),
        "dropoff_before_pickup": pu.isNotNull() & do.isNotNull() & (do < pu),
        "over_24_hours": pu.isNotNull() & do.isNotNull() & (seconds > 86400),
        "zero_distance": F.col("trip_distance") == 0,
        "negative_total": F.col("total_amount") < 0,
        "rate_code_unknown": F.col("RateCodeID").isNotNull() & ~F.col("RateCodeID").between(1, 6),
        "missing_codes": (F.col("VendorID").isNull() | F.col("RateCodeID").isNull()
                          | F.col("payment_type").isNull()),
    }
    n = F.col("_copies")
    aggs = [F.sum(n).alias("_all")]
    aggs += [F.sum(F.when(cond, n).otherwise(0)).alias(name) for name, cond in checks.items()]
    aggs.append(F.sum(n - 1).alias("repeated_rows"))
    totals = grouped.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"),
                                        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n_rows"))
                               for c in QUALITY_CHECKS]))
    exploded = totals.select(F.col("_all"), rows.alias("r"))
    return exploded.select("r.check_name", "r.n_rows",
                           F.try_divide(F.col("r.n_rows").cast("double"), F.col("_all")).alias("share"))


def monthly_counts(trips: DataFrame) -> DataFrame:
    """Per pickup month (first day; NULL for unparseable pickups): rides, revenue,
    mean distance and rides missing a vendor, rate or payment code."""
    month = F.trunc(parse_timestamp(F.col(PICKUP)).cast("date"), "month")
    missing = (F.col("VendorID").isNull() | F.col("RateCodeID").isNull()
               | F.col("payment_type").isNull())
    return (trips.withColumn("month", month).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("total_amount_sum"),
        F.avg("trip_distance").alias("mean_distance"),
        F.count_if(missing).alias("n_missing_codes")))


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Per weekday (1 = Sunday) and pickup hour: rides, mean total, mean distance and bins."""
    parts = with_pickup_parts(trips).where(F.col("pickup_time").isNotNull())
    grouped = parts.groupBy("day_of_week", "pickup_hour").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("total_amount").alias("mean_total"),
        F.avg("trip_distance").alias("mean_distance"))
    return grouped.withColumns({"daynight": day_night(F.col("pickup_hour")),
                                "weekpart": weekend_flag(F.col("day_of_week"))})


def zone_hour_demand(trips: DataFrame, zone: str = "PULocationID") -> DataFrame:
    """Per pickup zone and clock hour: rides, revenue and passengers (0 when all NULL)."""
    timed = trips.withColumn("_pickup", parse_timestamp(PICKUP)).where(F.col("_pickup").isNotNull())
    return (timed.withColumn("hour_start", hour_start("_pickup"))
            .groupBy(zone, "hour_start").agg(
                F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"),
                F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers")))


def rate_code_mix(trips: DataFrame, zone: str = "PULocationID", code: str = "RateCodeID") -> DataFrame:
    """Per (zone, rate code): rides and their share of the zone's rides.

    The share's denominator is a window over the already-aggregated groups, so
    it touches at most a handful of rows per zone.
    """
    counts = trips.groupBy(zone, code).agg(F.count(F.lit(1)).alias("n_trips"))
    zone_total = F.sum("n_trips").over(Window.partitionBy(zone))
    return counts.withColumn("share", F.col("n_trips") / zone_total)


def earliest(trips: DataFrame, n: int = 10000, columns=None) -> DataFrame:
    """The first ``n`` trips by parsed pickup time (unparseable last), then every column.

    Rides are first counted per pickup hour, a table as long as the calendar.  Only rides up to
    the hour that completes the first ``n`` are sorted; ``rn`` numbers the kept rows from 1.
    """
    timed = trips.withColumn("_pickup", parse_timestamp(F.col(PICKUP)))
    hours = timed.groupBy(hour_start("_pickup").alias("hour")).agg(F.count(F.lit(1)).alias("rides"))
    upto = F.sum("rides").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0))
    last = (hours.where(F.col("hour").isNotNull()).withColumn("upto", upto)
            .where(F.col("upto") >= n).agg(F.min("hour").alias("hour")).first()["hour"])
    if last is not None:
        timed = timed.where(hour_start("_pickup") <= F.lit(last).cast("timestamp_ntz"))
    keys = [F.col(c).asc_nulls_last() for c in ["_pickup", *trips.columns]]
    top = timed.orderBy(*keys).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*keys)).alias("rn"), *(columns or trips.columns))


def zone_pair_flows(trips: DataFrame) -> DataFrame:
    """Per pickup zone, drop-off zone and pickup month: rides, revenue and mean minutes.

    Unparseable pickups form groups without a month.  The mean leaves out rides
    whose drop-off is missing or precedes the pickup.
    """
    trips = trips.withColumns({"_pickup": parse_timestamp(PICKUP), "_dropoff": parse_timestamp(DROPOFF)})
    pickup, dropoff = F.col("_pickup"), F.col("_dropoff")
    minutes = F.when(dropoff >= pickup, (wall_seconds(dropoff) - wall_seconds(pickup)) / 60)
    return (trips.groupBy("PULocationID", "DOLocationID", F.trunc(pickup.cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"),
                 F.avg(minutes).alias("mean_minutes")))


def trip_history(trips: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both file layouts as one table; every input row gives one row."""
    def shared(df, layout, pickup, dropoff, pickup_zone, dropoff_zone, money):
        return df.select(F.lit(layout).alias("layout"), parse_timestamp(F.col(pickup)).alias("pickup_time"),
                         parse_timestamp(F.col(dropoff)).alias("dropoff_time"),
                         F.col(pickup_zone).alias("pickup_zone"), F.col(dropoff_zone).alias("dropoff_zone"),
                         "passenger_count", "trip_distance",
                         *[money(F.col(c)).alias(c) for c in ("fare_amount", "tip_amount", "total_amount")])

    current = shared(trips, "current", PICKUP, DROPOFF, "PULocationID", "DOLocationID", lambda amount: amount)
    older = shared(legacy, "legacy", "pickup_datetime", "dropoff_datetime", "pu_loc_id", "do_loc_id", parse_money)
    return current.unionByName(older)

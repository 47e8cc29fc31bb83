"""Sunrise/sunset calendar, darkness inside the yearly ranges and twilight ride counts.

The calendar has one row per day, so it is a dimension bounded by the number
of days covered; the yearly bounds are a single row.  Both are broadcast,
while trips are reduced to one row per day before meeting the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmeter.functions import clock_seconds, parse_timestamp
from tickmeter.operators.bars import resolve_repeats

SUN_DATE_FORMAT = "MM/dd/yyyy"


def load_sun_days(sun: DataFrame) -> DataFrame:
    """One row per calendar date: date, sunrise_sec, sunset_sec.

    Rows whose date does not parse are left out; exact repeats count once and
    a date whose rows disagree is left out.
    """
    dated = sun.withColumn("date", F.try_to_date(F.col("Date"), SUN_DATE_FORMAT)).where(F.col("date").isNotNull())
    days = resolve_repeats(dated, keys=("date",), values=("Sunrise", "Sunset"))
    return days.select("date", clock_seconds(F.col("Sunrise")).alias("sunrise_sec"),
                       clock_seconds(F.col("Sunset")).alias("sunset_sec"))


def sun_bounds(days: DataFrame) -> DataFrame:
    """One row: earliest and latest sunrise and sunset, in seconds since midnight."""
    return days.agg(F.min("sunrise_sec").alias("earliest_sunrise"),
                    F.max("sunrise_sec").alias("latest_sunrise"),
                    F.min("sunset_sec").alias("earliest_sunset"),
                    F.max("sunset_sec").alias("latest_sunset"))


def light_and_dark(days: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per day: seconds of morning and evening darkness and light inside the yearly ranges.

    morning_dark + morning_light equals the sunrise range on every day with a
    sunrise, and likewise for the evening pair.
    """
    b = days.crossJoin(F.broadcast(bounds))
    return b.select(
        "date",
        (F.col("sunrise_sec") - F.col("earliest_sunrise")).cast("int").alias("morning_dark"),
        (F.col("latest_sunrise") - F.col("sunrise_sec")).cast("int").alias("morning_light"),
        (F.col("latest_sunset") - F.col("sunset_sec")).cast("int").alias("evening_dark"),
        (F.col("sunset_sec") - F.col("earliest_sunset")).cast("int").alias("evening_light"))


def _in_range(t: Column, lo: str, hi: str) -> Column:
    return t.between(F.col(lo), F.col(hi))


def twilight_rides(trips: DataFrame, bounds: DataFrame, pickup_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Per pickup date: all rides, rides starting in the sunrise range and in the sunset range.

    Ranges include their ends.  The one-row bounds are broadcast into the
    scan, so this is a single map-side-combined aggregation by date.
    """
    pickup = parse_timestamp(F.col(pickup_col))
    timed = (trips.select(pickup.alias("pickup")).where(F.col("pickup").isNotNull())
             .select(F.to_date("pickup").alias("date"),
                     (F.hour("pickup") * 3600 + F.minute("pickup") * 60 + F.second("pickup")).alias("t")))
    b = timed.crossJoin(F.broadcast(bounds))
    return b.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.count_if(_in_range(F.col("t"), "earliest_sunrise", "latest_sunrise")).alias("morning_rides"),
        F.count_if(_in_range(F.col("t"), "earliest_sunset", "latest_sunset")).alias("evening_rides"))


def rides_with_darkness(rides: DataFrame, light: DataFrame) -> DataFrame:
    """Days present in both the ride counts and the calendar, with that day's darkness."""
    joined = rides.join(F.broadcast(light), "date", "inner")
    return joined.select("date", "morning_rides", "evening_rides", "morning_dark", "evening_dark")


def _paired_corr(x: str, y: str) -> Column:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def darkness_correlation(lined_up: DataFrame) -> DataFrame:
    """One row: days, days used per side, and the morning and evening correlations."""
    return lined_up.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("morning_rides").isNotNull() & F.col("morning_dark").isNotNull()).alias("n_morning"),
        F.count_if(F.col("evening_rides").isNotNull() & F.col("evening_dark").isNotNull()).alias("n_evening"),
        _paired_corr("morning_rides", "morning_dark").alias("morning_corr"),
        _paired_corr("evening_rides", "evening_dark").alias("evening_corr"))


#: So many resamples put both limits within half a percentile of their true place, but for one run in billions.
RESAMPLES, BLOCK_DAYS = 40_000, 7


def correlation_interval(lined_up: DataFrame, part: str, block: int = BLOCK_DAYS, resamples: int = RESAMPLES) -> DataFrame:
    """Correlation of a part's rides with its darkness, and the 95% interval of a block bootstrap.

    Neighbouring days resemble each other, so a resample is made of blocks of consecutive days; the last day
    is followed by the first.  Blocks are drawn by hash, so reruns agree.  The sums of each possible block are
    worked out once: there is one for each day of the calendar, and a resample only adds some of them up.
    Resamples in which either side is constant are left out.  ``corr`` and the interval are NULL with
    fewer than two days or a constant side.
    """
    days = lined_up.where(F.col(f"{part}_dark").isNotNull()).select(
        "date", F.col(f"{part}_rides").cast("double").alias("x"), F.col(f"{part}_dark").cast("double").alias("y"))
    size = days.agg(F.count("*").alias("n_days"), F.round(F.avg("x")).alias("mid_x"), F.round(F.avg("y")).alias("mid_y"))
    n = F.col("n_days")
    # Whole numbers around 0, whose sums don't depend on the order of the rows.  One row per day of the calendar, in one task.
    placed = (days.withColumn("place", F.row_number().over(Window.orderBy("date")).cast("long") - 1).crossJoin(F.broadcast(size))
              .withColumns({"x": F.col("x") - F.col("mid_x"), "y": F.col("y") - F.col("mid_y")}))
    moments = {"sx": F.col("x"), "sy": F.col("y"), "xx": F.col("x") ** 2, "yy": F.col("y") ** 2, "xy": F.col("x") * F.col("y")}

    def added(rows: DataFrame, keys: list[str], values: dict[str, Column], low: str = "", high: str = "") -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(v).alias(name) for name, v in values.items()], *[
            f(side + c).alias(name + c) for c in "xy" for f, side, name in ((F.min, low, "low_"), (F.max, high, "high_"))])

    spread = F.sqrt((n * F.col("xx") - F.col("sx") ** 2) * (n * F.col("yy") - F.col("sy") ** 2))
    corr = F.when((F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y")), (n * F.col("xy") - F.col("sx") * F.col("sy")) / spread)
    whole = added(placed, ["n_days"], moments).select("n_days", corr.alias("corr"))

    number = F.ceil(n / block)
    ahead = F.explode(F.sequence(F.lit(0).cast("long"), F.least(n, F.lit(block).cast("long")) - 1))
    steps = placed.select("*", ahead.alias("ahead")).withColumn("start", F.pmod(F.col("place") - F.col("ahead"), n))
    blocks = (added(steps, ["start"], moments).withColumn("last", F.lit(False))
              .unionByName(added(steps.where(F.col("ahead") < n - block * (number - 1)), ["start"], moments).withColumn("last", F.lit(True))))
    draws = (lined_up.sparkSession.range(resamples).withColumnRenamed("id", "resample").crossJoin(F.broadcast(size.select("n_days").where("n_days > 1")))
             .select("resample", "n_days", F.explode(F.sequence(F.lit(1).cast("long"), number)).alias("i"))
             .select("resample", "n_days", F.pmod(F.xxhash64("resample", "i"), n).alias("start"), (F.col("i") == number).alias("last")))
    drawn = added(draws.join(F.broadcast(blocks), ["start", "last"]), ["resample", "n_days"], {m: F.col(m) for m in moments}, "low_", "high_")
    limits = drawn.agg(F.percentile(corr, F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
    known = F.col("corr").isNotNull()
    return size.select("n_days").join(whole, "n_days", "left").crossJoin(F.broadcast(limits)).select(
        F.lit(part).alias("part"), "n_days", "corr", F.when(known, F.col("limits")[0]).alias("low"), F.when(known, F.col("limits")[1]).alias("high"))

"""Driver shifts rebuilt from the older layout, where each ride names the drop-off before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmeter.functions import parse_timestamp, wall_seconds
from tickmeter.session import stored


def distinct_rides(legacy: DataFrame) -> DataFrame:
    """Rides with a parsed pickup and drop-off; equal times and zones count once."""
    return (legacy.select(parse_timestamp("pickup_datetime").alias("pickup"), F.col("pu_loc_id").alias("pickup_zone"),
                          parse_timestamp("dropoff_datetime").alias("end"), F.col("do_loc_id").alias("end_zone"),
                          parse_timestamp("last_dropoff_datetime").alias("last"),
                          F.col("last_do_loc_id").alias("last_zone"))
            .where(F.col("pickup").isNotNull() & F.col("end").isNotNull()).distinct())


def _links(rides: DataFrame) -> DataFrame:
    """The (time, zone) drop-offs at which exactly one ride ends and exactly one goes on.

    Whether a ride goes on from a drop-off depends on that drop-off alone, so counts per
    drop-off decide it and no pairs of rides are formed.
    """
    once = F.count(F.lit(1)) == 1
    ends = (rides.groupBy(F.col("end").alias("last"), F.col("end_zone").alias("last_zone"))
            .agg(once.alias("one")).where("one").drop("one"))
    goes_on = (F.col("pickup") >= F.col("last")) & (F.col("end") > F.col("last"))
    follows = rides.where(goes_on).groupBy("last", "last_zone").agg(once.alias("one")).where("one").drop("one")
    return ends.join(follows, ["last", "last_zone"]).withColumn("linked", F.lit(True))


def _first_drop_offs(steps: DataFrame) -> DataFrame:
    """Follow ``up`` from every ``node`` to the shift's first drop-off, doubling the stride each time."""
    while True:
        above = steps.select(F.col("node").alias("up"), F.col("up").alias("above"))
        steps = stored(steps.join(above, "up").select("node", F.col("above").alias("up"),
                                                      (F.col("above") != F.col("up")).alias("moved")), "shifts")
        if steps.where("moved").isEmpty():
            return steps.select("node", "up")


def shift_gaps(legacy: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per shift: its ends, rides, and the idle time and distance before its pickups.

    A shift is a longest chain of rides that start from the drop-off of the one before.  Where
    several rides end at or go on from one drop-off, the chain breaks.  Distances are straight
    lines between zone centres; gaps without a centre add no distance.
    """
    rides = distinct_rides(legacy)
    goes_on = (F.col("pickup") >= F.col("last")) & (F.col("end") > F.col("last"))
    rides = stored(rides.join(_links(rides), ["last", "last_zone"], "left")
                   .withColumns({"node": F.struct("end", "end_zone"),
                                 "up": F.when(F.col("linked") & goes_on,
                                              F.struct(F.col("last").alias("end"),
                                                       F.col("last_zone").alias("end_zone")))})
                   .drop("linked"), "rides")
    parents = rides.where("up IS NOT NULL").select(F.col("up").alias("node"))
    steps = rides.join(parents, "node", "left_semi").select("node", F.coalesce("up", "node").alias("up"))
    firsts = _first_drop_offs(steps)
    # A ride's shift is named by its first drop-off; a ride on its own is named by all its values.
    alone = F.struct("pickup", "pickup_zone", "last", "last_zone")
    named = (rides.join(firsts.select("node", F.col("up").alias("own")), "node", "left")
             .join(firsts.select(F.col("node").alias("up"), F.col("up").alias("before")), "up", "left")
             .withColumn("first", F.coalesce("own", "before", "node"))
             .withColumn("alone", F.when(F.col("own").isNull() & F.col("before").isNull(), alone)))
    centres = zones.where("x_miles IS NOT NULL AND y_miles IS NOT NULL")  # one row per zone code
    here = centres.select(F.col("zone_id").alias("pickup_zone"), F.col("x_miles").alias("x1"), F.col("y_miles").alias("y1"))
    there = centres.select(F.col("zone_id").alias("last_zone"), F.col("x_miles").alias("x0"), F.col("y_miles").alias("y0"))
    gap = F.col("last") <= F.col("pickup")
    measured = (named.join(F.broadcast(here), "pickup_zone", "left").join(F.broadcast(there), "last_zone", "left")
                .withColumns({"idle": F.when(gap, wall_seconds("pickup") - wall_seconds("last")),
                              "miles": F.when(gap, F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")))}))
    return (measured.groupBy("first", "alone")
            .agg(F.min_by(F.struct("pickup", "pickup_zone"), "end").alias("start"), F.max("node").alias("stop"),
                 F.count(F.lit(1)).alias("n_rides"), F.count("idle").alias("n_gaps"),
                 F.coalesce(F.sum("idle"), F.lit(0)).alias("idle_seconds"), F.sum("miles").alias("gap_miles"))
            .select(F.col("start.pickup").alias("start_time"), F.col("start.pickup_zone").alias("start_zone"),
                    F.col("stop.end").alias("end_time"), F.col("stop.end_zone").alias("end_zone"),
                    "n_rides", "n_gaps", "idle_seconds", "gap_miles"))

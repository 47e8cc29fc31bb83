"""Trip analyses: cleaning, time features, quality, groupings, correlation and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.operators import sampling, stats
from tickmeter.operators import trips as T
from tickmeter.operators.shifts import shift_gaps
from tickmeter.schemas import TRIP_COLUMNS, TRIP_NUMERIC_COLUMNS
from tickmeter.sources import load_table

CORRELATION_COLUMNS = ["trip_distance", "total_amount", "pickup_hour", "passenger_count", "tip_amount"]


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trips")


def _legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "legacy_trips")


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with no NULL in any of the 18 columns and no NaN in a double column."""
    trips = _trips(spark, data_dir)
    return T.complete_rows(trips, TRIP_COLUMNS).select(*TRIP_COLUMNS)


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip: pickup time, hour, month, weekday and the day-or-night and weekend bins."""
    parts = T.with_pickup_parts(_trips(spark, data_dir))
    return parts.select("tpep_pickup_datetime", "PULocationID", "pickup_time", "pickup_hour",
                        "pickup_month", "day_of_week", "daynight", "weekpart")


def legacy_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older layout cleaned: money as numbers, pickup as time, hour and bins."""
    cleaned = T.clean_legacy(_legacy(spark, data_dir))
    return cleaned.select("pickup_datetime", "pu_loc_id", "do_loc_id", "fare_amount", "tip_amount",
                          "total_amount", "pickup_time", "pickup_hour", "daynight", "day_of_week",
                          "weekpart")


def legacy_fare_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone of the older layout: rides and cleaned fare, tip and total statistics."""
    return T.fare_by_zone(T.clean_legacy(_legacy(spark, data_dir)))


def trip_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each validity check over a year of trips, with their share."""
    return T.quality_report(_trips(spark, data_dir), year=2019)


def trip_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: rides, revenue, mean distance and rides with missing codes."""
    return T.monthly_counts(_trips(spark, data_dir))


def trip_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday and pickup hour: rides, mean total, mean distance and bins."""
    return T.hourly_profile(_trips(spark, data_dir))


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and clock hour: rides, revenue and passengers."""
    return T.zone_hour_demand(_trips(spark, data_dir))


def rate_code_mix_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and rate code: rides and share of the zone's rides."""
    return T.rate_code_mix(_trips(spark, data_dir))


def trip_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and an exact summary of the pickup hour (count, mean, sd, min, quartiles, max)."""
    hours = T.with_pickup_hour(_trips(spark, data_dir))
    q25, q50, q75 = stats.exact_quartiles("pickup_hour")
    return hours.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("pickup_hour").alias("n_hours"),
        F.avg("pickup_hour").alias("mean"), F.stddev_samp("pickup_hour").alias("stddev"),
        F.min("pickup_hour").alias("min"), q25.cast("int").alias("p25"),
        q50.cast("int").alias("p50"), q75.cast("int").alias("p75"),
        F.max("pickup_hour").alias("max"))


def trip_column_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric trip column: exact n, mean, sd, min and max; approximate quartiles."""
    return stats.column_summary(_trips(spark, data_dir), TRIP_NUMERIC_COLUMNS)


EARLIEST_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                    "trip_distance", "RateCodeID", "PULocationID", "DOLocationID", "payment_type",
                    "total_amount"]


def earliest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 10,000 trips by pickup time, ties broken by every column."""
    return T.earliest(_trips(spark, data_dir), n=10000, columns=EARLIEST_COLUMNS)


def trip_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of total amount with passenger count over complete pairs."""
    return stats.pearson(_trips(spark, data_dir), "total_amount", "passenger_count")


def trip_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-pairs Pearson correlation of distance, total, hour, passengers and tip."""
    return stats.pearson_matrix(T.with_pickup_hour(_trips(spark, data_dir)), CORRELATION_COLUMNS)


def trip_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-pairs Spearman rank correlation of distance, total, hour, passengers and tip."""
    return stats.spearman_matrix(T.with_pickup_hour(_trips(spark, data_dir)), CORRELATION_COLUMNS)


def trip_zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, revenue and mean minutes per pickup zone, drop-off zone and month."""
    return T.zone_pair_flows(_trips(spark, data_dir))


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips of the older and the current layout in one table."""
    return T.trip_history(_trips(spark, data_dir), load_table(spark, data_dir, "legacy_trips"))


def legacy_shift_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver shift of the older layout, the idle time and distance between its rides."""
    return shift_gaps(load_table(spark, data_dir, "legacy_trips"), load_table(spark, data_dir, "zone_lookup"))


SAMPLE_COLUMNS = ["tpep_pickup_datetime", "trip_distance", "PULocationID", "DOLocationID",
                  "total_amount", "congestion_surcharge"]


def elbow_sample(trips: DataFrame) -> DataFrame:
    """Complete trips sampled at 1% (seed 1) and then 10% of that (seed 42)."""
    complete = T.complete_rows(trips, TRIP_COLUMNS)
    return sampling.sample_rows(sampling.sample_rows(complete, 0.01, seed=1), 0.1, seed=42)


def trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elbow sweep's nested Bernoulli sample of complete trips."""
    return elbow_sample(_trips(spark, data_dir)).select(*SAMPLE_COLUMNS)


def trip_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip labelled 'train' (90%) or 'test' (10%) with seed 12345."""
    labelled = sampling.split_label(_trips(spark, data_dir), (0.9, 0.1), seed=12345)
    return labelled.select("tpep_pickup_datetime", "trip_distance", "total_amount", "split")


# ---------------------------------------------------------------------------
# DuckDB statements over views named trips and legacy_trips.

_PU = "try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')"
_DO = "try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S')"

COMPLETE_TRIPS_SQL = """
SELECT * FROM trips
WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in TRIP_COLUMNS) + """
  AND NOT isnan(trip_distance) AND NOT isnan(fare_amount) AND NOT isnan(extra)
  AND NOT isnan(mta_tax) AND NOT isnan(tip_amount) AND NOT isnan(tolls_amount)
  AND NOT isnan(improvement_surcharge) AND NOT isnan(total_amount)
  AND NOT isnan(congestion_surcharge)
"""

TRIP_TIME_FEATURES_SQL = f"""
WITH t AS (SELECT tpep_pickup_datetime, PULocationID, {_PU} AS pickup_time FROM trips)
SELECT tpep_pickup_datetime, PULocationID, pickup_time,
       hour(pickup_time)::INTEGER AS pickup_hour, month(pickup_time)::INTEGER AS pickup_month,
       (dayofweek(pickup_time) + 1)::INTEGER AS day_of_week,
       CASE WHEN hour(pickup_time) BETWEEN 8 AND 20 THEN 'day' ELSE 'night' END AS daynight,
       CASE WHEN dayofweek(pickup_time) IN (0, 6) THEN 1 ELSE 0 END AS weekpart
FROM t
"""


def _money_sql(col: str) -> str:
    cleaned = f"trim(regexp_replace({col}, '[$,]', '', 'g'))"
    return (f"CASE WHEN regexp_matches({cleaned}, '^-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            f"THEN TRY_CAST({cleaned} AS DOUBLE) END")


LEGACY_TRIP_FEATURES_SQL = f"""
WITH t AS (
  SELECT pickup_datetime, pu_loc_id, do_loc_id,
         {_money_sql('fare_amount')} AS fare_amount, {_money_sql('tip_amount')} AS tip_amount,
         {_money_sql('total_amount')} AS total_amount,
         try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_time
  FROM legacy_trips
)
SELECT pickup_datetime, pu_loc_id, do_loc_id, fare_amount, tip_amount, total_amount, pickup_time,
       hour(pickup_time)::INTEGER AS pickup_hour,
       CASE WHEN hour(pickup_time) BETWEEN 8 AND 20 THEN 'day' ELSE 'night' END AS daynight,
       (dayofweek(pickup_time) + 1)::INTEGER AS day_of_week,
       CASE WHEN dayofweek(pickup_time) IN (0, 6) THEN 1 ELSE 0 END AS weekpart
FROM t
"""

LEGACY_FARE_BY_ZONE_SQL = f"""
WITH t AS (
  SELECT pu_loc_id, {_money_sql('fare_amount')} AS fare, {_money_sql('tip_amount')} AS tip,
         {_money_sql('total_amount')} AS total
  FROM legacy_trips
)
SELECT pu_loc_id, count(*)::BIGINT AS n_rides, count(fare)::BIGINT AS n_fares, avg(fare) AS mean_fare,
       coalesce(sum(tip), 0.0) AS sum_tip, max(total) AS max_total
FROM t GROUP BY pu_loc_id
"""

TRIP_DATA_QUALITY_SQL = f"""
WITH t AS (SELECT *, {_PU} AS pu, {_DO} AS dro FROM trips),
c AS (
  SELECT count(*) AS n_all,
    count(*) FILTER (WHERE pu IS NULL) AS pickup_unparseable,
    count(*) FILTER (WHERE pu IS NOT NULL AND year(pu) <> 2019) AS pickup_outside_year,
    count(*) FILTER (WHERE pu IS NOT NULL AND dro IS NOT NULL AND dro < pu) AS dropoff_before_pickup,
    count(*) FILTER (WHERE pu IS NOT NULL AND dro IS NOT NULL
                     AND epoch(dro) - epoch(pu) > 86400) AS over_24_hours,
    count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
    count(*) FILTER (WHERE total_amount < 0) AS negative_total,
    count(*) FILTER (WHERE RateCodeID IS NOT NULL AND RateCodeID NOT BETWEEN 1 AND 6) AS rate_code_unknown,
    count(*) FILTER (WHERE VendorID IS NULL OR RateCodeID IS NULL OR payment_type IS NULL) AS missing_codes,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)) AS repeated_rows
  FROM t
)
SELECT check_name, n_rows::BIGINT AS n_rows, n_rows::DOUBLE / n_all AS share
FROM c UNPIVOT (n_rows FOR check_name IN (pickup_unparseable, pickup_outside_year,
  dropoff_before_pickup, over_24_hours, zero_distance, negative_total, rate_code_unknown,
  missing_codes, repeated_rows))
"""

TRIP_MONTHLY_COUNTS_SQL = f"""
SELECT date_trunc('month', {_PU})::DATE AS month, count(*)::BIGINT AS n_trips,
       sum(total_amount) AS total_amount_sum, avg(trip_distance) AS mean_distance,
       count(*) FILTER (WHERE VendorID IS NULL OR RateCodeID IS NULL OR payment_type IS NULL)::BIGINT
         AS n_missing_codes
FROM trips GROUP BY 1
"""

TRIP_HOURLY_PROFILE_SQL = f"""
WITH t AS (SELECT {_PU} AS pt, total_amount, trip_distance FROM trips)
SELECT (dayofweek(pt) + 1)::INTEGER AS day_of_week, hour(pt)::INTEGER AS pickup_hour,
       count(*)::BIGINT AS n_trips, avg(total_amount) AS mean_total,
       avg(trip_distance) AS mean_distance,
       CASE WHEN hour(pt) BETWEEN 8 AND 20 THEN 'day' ELSE 'night' END AS daynight,
       CASE WHEN dayofweek(pt) IN (0, 6) THEN 1 ELSE 0 END AS weekpart
FROM t WHERE pt IS NOT NULL
GROUP BY 1, 2, 6, 7
"""

ZONE_HOURLY_DEMAND_SQL = f"""
SELECT PULocationID, date_trunc('hour', {_PU}) AS hour_start, count(*)::BIGINT AS n_trips,
       sum(total_amount) AS revenue, coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM trips WHERE {_PU} IS NOT NULL
GROUP BY 1, 2
"""

RATE_CODE_MIX_BY_ZONE_SQL = """
WITH g AS (SELECT PULocationID, RateCodeID, count(*)::BIGINT AS n_trips FROM trips GROUP BY 1, 2)
SELECT PULocationID, RateCodeID, n_trips,
       n_trips::DOUBLE / sum(n_trips) OVER (PARTITION BY PULocationID) AS share
FROM g
"""

TRIP_YEAR_SUMMARY_SQL = f"""
WITH h AS (SELECT hour({_PU})::INTEGER AS hr FROM trips)
SELECT count(*)::BIGINT AS n_rows, count(hr)::BIGINT AS n_hours, avg(hr) AS mean,
       stddev_samp(hr) AS stddev, min(hr) AS min,
       quantile_disc(hr, 0.25)::INTEGER AS p25, quantile_disc(hr, 0.5)::INTEGER AS p50,
       quantile_disc(hr, 0.75)::INTEGER AS p75, max(hr) AS max
FROM h
"""

EARLIEST_TRIPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_PU} ASC NULLS LAST, """ + ", ".join(
    f"{c} ASC NULLS LAST" for c in TRIP_COLUMNS) + """) AS INTEGER) AS rn, """ + ", ".join(
    EARLIEST_COLUMNS) + f"""
FROM trips
ORDER BY {_PU} ASC NULLS LAST, """ + ", ".join(f"{c} ASC NULLS LAST" for c in TRIP_COLUMNS) + """
LIMIT 10000
"""

TRIP_PAIR_CORRELATION_SQL = """
WITH p AS (
  SELECT total_amount AS x, passenger_count::DOUBLE AS y FROM trips
  WHERE total_amount IS NOT NULL AND NOT isnan(total_amount) AND passenger_count IS NOT NULL
)
SELECT 'total_amount' AS x, 'passenger_count' AS y, count(*)::BIGINT AS n_pairs,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS corr
FROM p
"""

_FIVE = f"""
kept AS (
  SELECT trip_distance AS c0, total_amount AS c1, hour({_PU})::DOUBLE AS c2,
         passenger_count::DOUBLE AS c3, tip_amount AS c4
  FROM trips
  WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND {_PU} IS NOT NULL AND passenger_count IS NOT NULL
    AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
)"""

_NAMES = "(VALUES (0, 'trip_distance'), (1, 'total_amount'), (2, 'pickup_hour'), " \
         "(3, 'passenger_count'), (4, 'tip_amount')) AS names(i, name)"


def _matrix_sql(source: str) -> str:
    pairs = []
    for i in range(5):
        for j in range(5):
            if i == j:
                expr = f"CASE WHEN stddev_samp(c{i}) > 0 THEN 1.0 END"
            else:
                expr = (f"CASE WHEN stddev_samp(c{i}) > 0 AND stddev_samp(c{j}) > 0 THEN "
                        f"covar_samp(c{i}, c{j}) / (stddev_samp(c{i}) * stddev_samp(c{j})) END")
            pairs.append(f"SELECT {i} AS i, {j} AS j, count(*)::BIGINT AS n, ({expr})::DOUBLE AS corr FROM {source}")
    return "\nUNION ALL\n".join(pairs)


TRIP_CORRELATION_MATRIX_SQL = "WITH " + _FIVE + f""",
cells AS (
{_matrix_sql('kept')}
)
SELECT a.name AS x, b.name AS y, n, corr
FROM cells JOIN {_NAMES.replace('names(i, name)', 'a(i, name)')} ON a.i = cells.i
           JOIN {_NAMES.replace('names(i, name)', 'b(i, name)')} ON b.i = cells.j
"""

TRIP_SPEARMAN_MATRIX_SQL = "WITH " + _FIVE + """,
ranked AS (
  SELECT """ + ", ".join(
    f"(rank() OVER (ORDER BY c{i}) + (count(*) OVER (PARTITION BY c{i}) - 1) / 2.0)::DOUBLE AS c{i}"
    for i in range(5)) + f"""
  FROM kept
),
cells AS (
{_matrix_sql('ranked')}
)
SELECT a.name AS x, b.name AS y, n, corr
FROM cells JOIN {_NAMES.replace('names(i, name)', 'a(i, name)')} ON a.i = cells.i
           JOIN {_NAMES.replace('names(i, name)', 'b(i, name)')} ON b.i = cells.j
"""

TRIP_ZONE_PAIR_FLOWS_SQL = f"""
WITH t AS (SELECT *, {_PU} AS pu, {_DO} AS dro FROM trips)
SELECT PULocationID, DOLocationID, date_trunc('month', pu)::DATE AS month, count(*)::BIGINT AS n_trips,
       sum(total_amount) AS revenue, avg(epoch(dro - pu) / 60) FILTER (WHERE dro >= pu) AS mean_minutes
FROM t GROUP BY ALL
"""

_MONEY = """CASE WHEN regexp_matches(trim(regexp_replace({0}, '[$,]', '', 'g')), '^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
       THEN TRY_CAST(trim(regexp_replace({0}, '[$,]', '', 'g')) AS DOUBLE) END AS {0}"""

TRIP_HISTORY_SQL = f"""
SELECT 'current' AS layout, {_PU} AS pickup_time, {_DO} AS dropoff_time, PULocationID AS pickup_zone,
       DOLocationID AS dropoff_zone, passenger_count, trip_distance, fare_amount, tip_amount, total_amount
FROM trips
UNION ALL
SELECT 'legacy', try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
       pu_loc_id, do_loc_id, passenger_count, trip_distance,
       {_MONEY.format("fare_amount")}, {_MONEY.format("tip_amount")}, {_MONEY.format("total_amount")}
FROM legacy_trips
"""

LEGACY_SHIFT_GAPS_SQL = """
WITH RECURSIVE r AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT DISTINCT try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pu, pu_loc_id AS pz,
           try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dro, do_loc_id AS dz,
           try_strptime(last_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS la, last_do_loc_id AS lz
    FROM legacy_trips) WHERE pu IS NOT NULL AND dro IS NOT NULL
),
pairs AS (
  SELECT a.id AS a, b.id AS b, count(*) OVER (PARTITION BY a.id) AS na, count(*) OVER (PARTITION BY b.id) AS nb
  FROM r a JOIN r b ON b.la = a.dro AND b.lz = a.dz AND b.pu >= a.dro AND b.dro > a.dro
),
links AS MATERIALIZED (SELECT a, b FROM pairs WHERE na = 1 AND nb = 1),
chain AS (
  SELECT id AS head, id FROM r WHERE id NOT IN (SELECT b FROM links)
  UNION ALL SELECT head, b FROM chain JOIN links ON links.a = chain.id
)
SELECT arg_min(pu, dro) AS start_time, arg_min(pz, dro) AS start_zone, max(dro) AS end_time, arg_max(dz, dro) AS end_zone,
       count(*)::BIGINT AS n_rides, count(*) FILTER (WHERE la <= pu)::BIGINT AS n_gaps,
       coalesce(sum(epoch(pu - la)) FILTER (WHERE la <= pu), 0)::BIGINT AS idle_seconds,
       sum(sqrt((p.x_miles - l.x_miles) ** 2 + (p.y_miles - l.y_miles) ** 2)) FILTER (WHERE la <= pu) AS gap_miles
FROM chain JOIN r USING (id) LEFT JOIN zone_lookup p ON p.zone_id = pz LEFT JOIN zone_lookup l ON l.zone_id = lz
GROUP BY head
"""

"""Does darkness around sunrise and sunset move taxi demand?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmeter.operators import daylight as D
from tickmeter.session import stored
from tickmeter.sources import load_table


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.load_sun_days(load_table(spark, data_dir, "sun_times"))


def sun_times_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar as one row per date with sunrise and sunset in seconds since midnight."""
    return _days(spark, data_dir)


def sun_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest sunrise and sunset over the calendar."""
    return D.sun_bounds(_days(spark, data_dir))


def daily_light_and_dark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: morning and evening darkness and light inside the yearly ranges."""
    days = _days(spark, data_dir)
    return D.light_and_dark(days, D.sun_bounds(days))


def twilight_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: rides, rides in the sunrise range and rides in the sunset range."""
    bounds = D.sun_bounds(_days(spark, data_dir))
    return D.twilight_rides(load_table(spark, data_dir, "trips"), bounds)


def rides_with_darkness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's twilight ride counts beside that day's darkness."""
    days = _days(spark, data_dir)
    bounds = D.sun_bounds(days)
    rides = D.twilight_rides(load_table(spark, data_dir, "trips"), bounds)
    return D.rides_with_darkness(rides, D.light_and_dark(days, bounds))


def darkness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of morning rides with morning darkness and evening rides with evening darkness."""
    return D.darkness_correlation(rides_with_darkness(spark, data_dir))


def darkness_correlation_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same correlations with 95% intervals that allow for the likeness of neighbouring days."""
    lined = stored(rides_with_darkness(spark, data_dir), "rides_with_darkness")
    return D.correlation_interval(lined, "morning").unionByName(D.correlation_interval(lined, "evening"))


# ---------------------------------------------------------------------------
# DuckDB statements over views named sun_times and trips.

SUN_DAYS_SQL = r"""
dated AS (
  SELECT CAST(try_strptime("Date", '%m/%d/%Y') AS DATE) AS date, Sunrise, Sunset FROM sun_times
  WHERE regexp_matches("Date", '^\d{2}/\d{2}/\d{4}$')
),
kept AS (
  SELECT date, any_value(Sunrise) AS Sunrise, any_value(Sunset) AS Sunset
  FROM (SELECT DISTINCT date, Sunrise, Sunset FROM dated WHERE date IS NOT NULL)
  GROUP BY date HAVING count(*) = 1
),
days AS (
  SELECT date,
    CASE WHEN regexp_matches(Sunrise, '^[0-9]+:[0-9]+:[0-9]+$')
          AND TRY_CAST(split_part(Sunrise, ':', 1) AS INTEGER) BETWEEN 0 AND 23
          AND TRY_CAST(split_part(Sunrise, ':', 2) AS INTEGER) BETWEEN 0 AND 59
          AND TRY_CAST(split_part(Sunrise, ':', 3) AS INTEGER) BETWEEN 0 AND 59
         THEN (3600 * TRY_CAST(split_part(Sunrise, ':', 1) AS INTEGER)
               + 60 * TRY_CAST(split_part(Sunrise, ':', 2) AS INTEGER)
               + TRY_CAST(split_part(Sunrise, ':', 3) AS INTEGER))::INTEGER END AS sunrise_sec,
    CASE WHEN regexp_matches(Sunset, '^[0-9]+:[0-9]+:[0-9]+$')
          AND TRY_CAST(split_part(Sunset, ':', 1) AS INTEGER) BETWEEN 0 AND 23
          AND TRY_CAST(split_part(Sunset, ':', 2) AS INTEGER) BETWEEN 0 AND 59
          AND TRY_CAST(split_part(Sunset, ':', 3) AS INTEGER) BETWEEN 0 AND 59
         THEN (3600 * TRY_CAST(split_part(Sunset, ':', 1) AS INTEGER)
               + 60 * TRY_CAST(split_part(Sunset, ':', 2) AS INTEGER)
               + TRY_CAST(split_part(Sunset, ':', 3) AS INTEGER))::INTEGER END AS sunset_sec
  FROM kept
),
bounds AS (
  SELECT min(sunrise_sec) AS earliest_sunrise, max(sunrise_sec) AS latest_sunrise,
         min(sunset_sec) AS earliest_sunset, max(sunset_sec) AS latest_sunset
  FROM days
),
light AS (
  SELECT date, (sunrise_sec - earliest_sunrise)::INTEGER AS morning_dark,
         (latest_sunrise - sunrise_sec)::INTEGER AS morning_light,
         (latest_sunset - sunset_sec)::INTEGER AS evening_dark,
         (sunset_sec - earliest_sunset)::INTEGER AS evening_light
  FROM days, bounds
)"""

_RIDES = r""",
pickups AS (
  SELECT try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS p FROM trips
),
rides AS (
  SELECT CAST(p AS DATE) AS date, count(*)::BIGINT AS n_rides,
         count(*) FILTER (WHERE (hour(p) * 3600 + minute(p) * 60 + second(p))
                          BETWEEN earliest_sunrise AND latest_sunrise)::BIGINT AS morning_rides,
         count(*) FILTER (WHERE (hour(p) * 3600 + minute(p) * 60 + second(p))
                          BETWEEN earliest_sunset AND latest_sunset)::BIGINT AS evening_rides
  FROM pickups, bounds WHERE p IS NOT NULL
  GROUP BY 1
),
lined AS (
  SELECT rides.date, morning_rides, evening_rides, morning_dark, evening_dark
  FROM rides JOIN light ON rides.date = light.date
)"""

SUN_TIMES_LOAD_SQL = "WITH " + SUN_DAYS_SQL + "\nSELECT date, sunrise_sec, sunset_sec FROM days\n"
SUN_BOUNDS_SQL = "WITH " + SUN_DAYS_SQL + "\nSELECT * FROM bounds\n"
DAILY_LIGHT_AND_DARK_SQL = "WITH " + SUN_DAYS_SQL + "\nSELECT * FROM light\n"
TWILIGHT_RIDE_COUNTS_SQL = "WITH " + SUN_DAYS_SQL + _RIDES + "\nSELECT * FROM rides\n"
RIDES_WITH_DARKNESS_SQL = "WITH " + SUN_DAYS_SQL + _RIDES + "\nSELECT * FROM lined\n"
DARKNESS_CORRELATION_SQL = "WITH " + SUN_DAYS_SQL + _RIDES + r"""
SELECT count(*)::BIGINT AS n_days,
  count(*) FILTER (WHERE morning_rides IS NOT NULL AND morning_dark IS NOT NULL)::BIGINT AS n_morning,
  count(*) FILTER (WHERE evening_rides IS NOT NULL AND evening_dark IS NOT NULL)::BIGINT AS n_evening,
  CASE WHEN stddev_samp(morning_rides) FILTER (WHERE morning_dark IS NOT NULL) > 0
        AND stddev_samp(morning_dark) FILTER (WHERE morning_rides IS NOT NULL) > 0
       THEN covar_samp(morning_rides, morning_dark)
            / (stddev_samp(morning_rides) FILTER (WHERE morning_dark IS NOT NULL)
               * stddev_samp(morning_dark) FILTER (WHERE morning_rides IS NOT NULL)) END AS morning_corr,
  CASE WHEN stddev_samp(evening_rides) FILTER (WHERE evening_dark IS NOT NULL) > 0
        AND stddev_samp(evening_dark) FILTER (WHERE evening_rides IS NOT NULL) > 0
       THEN covar_samp(evening_rides, evening_dark)
            / (stddev_samp(evening_rides) FILTER (WHERE evening_dark IS NOT NULL)
               * stddev_samp(evening_dark) FILTER (WHERE evening_rides IS NOT NULL)) END AS evening_corr
FROM lined
"""

"""Trip analyses against their DuckDB statements, plus properties of samples and splits."""

from __future__ import annotations

import datetime
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickmeter.plans import trips as P

CASES = [
    (P.complete_trips, P.COMPLETE_TRIPS_SQL),
    (P.trip_time_features, P.TRIP_TIME_FEATURES_SQL),
    (P.legacy_trip_features, P.LEGACY_TRIP_FEATURES_SQL),
    (P.legacy_fare_by_zone, P.LEGACY_FARE_BY_ZONE_SQL),
    (P.trip_data_quality, P.TRIP_DATA_QUALITY_SQL),
    (P.trip_monthly_counts, P.TRIP_MONTHLY_COUNTS_SQL),
    (P.trip_hourly_profile, P.TRIP_HOURLY_PROFILE_SQL),
    (P.zone_hourly_demand, P.ZONE_HOURLY_DEMAND_SQL),
    (P.rate_code_mix_by_zone, P.RATE_CODE_MIX_BY_ZONE_SQL),
    (P.trip_year_summary, P.TRIP_YEAR_SUMMARY_SQL),
    (P.earliest_trips, P.EARLIEST_TRIPS_SQL),
    (P.trip_pair_correlation, P.TRIP_PAIR_CORRELATION_SQL),
    (P.trip_correlation_matrix, P.TRIP_CORRELATION_MATRIX_SQL),
    (P.trip_spearman_matrix, P.TRIP_SPEARMAN_MATRIX_SQL),
    (P.trip_zone_pair_flows, P.TRIP_ZONE_PAIR_FLOWS_SQL),
    (P.trip_history, P.TRIP_HISTORY_SQL),
    (P.legacy_shift_gaps, P.LEGACY_SHIFT_GAPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


def test_sample_size_and_subset(spark, sf_dir):
    complete = P.complete_trips(spark, sf_dir)
    n = complete.count()
    sample = P.trip_sample(spark, sf_dir)
    k = sample.count()
    p = 0.001
    assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    assert sample.exceptAll(complete.select(*P.SAMPLE_COLUMNS)).count() == 0
    assert sorted(sample.collect()) == sorted(P.trip_sample(spark, sf_dir).collect())


def test_split_is_a_partition_of_the_input(spark, sf_dir):
    labelled = P.trip_train_test_split(spark, sf_dir)
    n = labelled.count()
    counts = {r.split: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == n
    assert abs(counts["test"] - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    trips = P._trips(spark, sf_dir).select("tpep_pickup_datetime", "trip_distance", "total_amount")
    assert labelled.drop("split").exceptAll(trips).count() == 0


def test_column_summary_quartiles_within_one_percent(spark, sf_dir):
    summary = {r.column_name: r for r in P.trip_column_summary_approx(spark, sf_dir).collect()}
    trips = P._trips(spark, sf_dir)
    for col in ("trip_distance", "total_amount", "PULocationID"):
        values = sorted(v[0] for v in trips.where(F.col(col).isNotNull()).select(col).collect())
        n = len(values)
        row = summary[col]
        assert row.n == n
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            exact_rank = math.ceil(q * n)
            lo = values[max(0, exact_rank - 1 - int(0.01 * n))]
            hi = values[min(n - 1, exact_rank - 1 + int(0.01 * n))]
            assert lo <= got <= hi


def test_money_text(spark):
    from tickmeter.functions import parse_money
    df = spark.createDataFrame([("$1,234.50",), ("-$5.50",), ("",), ("(5)",), (" $7.00 ",), ("n/a",), (None,)],
                               "m string")
    got = [r.v for r in df.select(parse_money("m").alias("v")).collect()]
    assert got == [1234.5, -5.5, None, None, 7.0, None, None]


def test_day_night_and_weekend_bins(spark):
    from tickmeter.functions import day_night, weekend_flag
    df = spark.createDataFrame([(7,), (8,), (20,), (21,), (None,)], "h int")
    assert [r.v for r in df.select(day_night("h").alias("v")).collect()] == ["night", "day", "day", "night", "night"]
    days = spark.createDataFrame([(6,), (7,), (1,), (2,), (None,)], "d int")
    assert [r.v for r in days.select(weekend_flag("d").alias("v")).collect()] == [0, 1, 1, 0, 0]


def test_pearson_null_handling(spark):
    from tickmeter.operators.stats import pearson
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, None)], "a double, b double")
    assert pearson(df, "a", "b").first().corr == pytest.approx(1.0)
    assert pearson(df, "a", "b", nulls="zero").first().corr == pytest.approx(-0.2)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "a double, b double")
    assert pearson(const, "a", "b").first().corr is None


def test_spearman_with_ties_and_a_constant(spark):
    from tickmeter.operators.stats import spearman_matrix
    a, b = [5.0, 1.0, 1.0, 2.0, 9.0, 2.0, 2.0, -3.0], [1.0, 1.0, 4.0, 4.0, 8.0, 0.5, 7.0, 2.0]
    df = spark.createDataFrame([(x, y, 1.0) for x, y in zip(a, b)] + [(None, 1.0, 1.0)], "a double, b double, c double")
    ranks = pd.DataFrame({"a": a, "b": b}).rank().corr()
    for buckets in (2, 3, 100):
        got = {(r.x, r.y): r.corr for r in spearman_matrix(df, ["a", "b", "c"], buckets).collect()}
        assert got["a", "b"] == pytest.approx(ranks.loc["a", "b"])
        assert got["a", "a"] == 1.0 and got["c", "c"] is None and got["a", "c"] is None


def test_times_do_not_depend_on_the_session_zone(spark):
    from tickmeter.operators import trips as T
    # made-up rides around the hour that New York skips
    rides = [("2019-03-10 01:50:00", "2019-03-10 03:10:00"), ("2019-03-10 02:30:00", "2019-03-10 02:45:00"),
             ("2019-02-30 02:30:00", "2019-03-10 02:45:00"), ("2019-3-1 2:30:00", None)]
    df = spark.createDataFrame([(1, 2, 3.0, 1, *r) for r in rides], "PULocationID int, DOLocationID int, total_amount double, "
                               f"passenger_count int, {T.PICKUP} string, {T.DROPOFF} string")

    def results():
        return [sorted(map(str, t.collect())) for t in (T.with_pickup_parts(df), T.zone_hour_demand(df), T.zone_pair_flows(df))]

    zone = spark.conf.get("spark.sql.session.timeZone")
    plain = results()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert results() == plain
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    flows = {r.month: r.mean_minutes for r in T.zone_pair_flows(df).collect()}
    assert flows == {None: None, datetime.date(2019, 3, 1): 47.5}


def test_earliest_sorts_only_the_hours_it_needs(spark, sf_dir):
    from tickmeter.operators import trips as T
    trips = P._trips(spark, sf_dir)
    whole = [r.rn for r in T.earliest(trips.limit(50), n=100).collect()]
    assert sorted(whole) == list(range(1, 51))

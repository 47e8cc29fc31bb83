"""Column profiles, tests against chance, bootstrap intervals and the number of clusters."""

from __future__ import annotations

import datetime
from fractions import Fraction
from math import comb, nan

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tickmeter.ml import clustering as K
from tickmeter.operators.daylight import correlation_interval
from tickmeter.operators.growth_rates import binomial_tail, growth_rate_outliers
from tickmeter.operators.profile import column_profile
from tickmeter.plans import daylight, models, prices, profiles


@pytest.mark.parametrize("query, sql", [(profiles.column_profile, profiles.COLUMN_PROFILE_SQL),
                                        (prices.growth_rate_outliers, prices.GROWTH_RATE_OUTLIERS_SQL)])
def test_matches_sql(spark, sf_dir, duck, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


def test_profile_of_odd_columns(spark):
    rows = [(nan, 2 ** 60 + i % 3, None, "é" if i else "", None) for i in range(7)] + [(1.5, None, None, None, None)]
    frame = spark.createDataFrame(rows, "`a b` double, whole long, void int, text string, none string")
    got = {r.column_name: r for r in column_profile(frame).collect()}
    assert got["a b"][1:10] == (1, 7, 1, 1.5, None, 1.5, 1.5, 1.5, 1.5)
    assert got["whole"].n_distinct == 3 and got["void"][1:] == got["none"][1:] == (0, 8, 0, *[None] * 9)
    assert (got["text"].min_text, got["text"].max_text, got["text"].n_distinct) == ("", "é", 2)
    assert {r.n_missing for r in column_profile(frame.limit(0)).collect()} == {0}


def test_quartiles_are_exact_for_many_values(spark):
    values = np.random.default_rng(2).permutation(200_000) * 0.5
    frame = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    row = column_profile(frame).first()
    assert (row.p25, row.p50, row.p75) == (24_999.5, 49_999.5, 74_999.5)


def test_chance_of_rises_is_exact():
    for n, least, rate in [(30, 20, 0.5), (30, 2, 0.5), (5000, 2700, 0.49), (5000, 5000, 0.49), (7, 0, 0.3)]:
        p = Fraction(rate)
        want = sum(comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(least, n + 1)) if n < 100 or least == n else None
        got = binomial_tail(n, least, rate)
        assert want is None or got == pytest.approx(float(want), rel=1e-9)
        assert 0 <= got <= 1
    assert binomial_tail(5, 1, 0.0) == 0 and binomial_tail(5, 5, 1.0) == 1


def test_long_histories_are_not_favoured(spark):
    """Made-up counts: many tickers rise half of the time, whatever their history; one short one nearly always does."""
    rows = [(f"T{i}", 100 * (1 + i % 50), 50 * (1 + i % 50)) for i in range(200)] + [("UP", 60, 55)]
    got = growth_rate_outliers(spark.createDataFrame(rows, "ticker string, n_days long, rises long")).collect()
    assert [r.ticker for r in got if r.is_outlier] == ["UP"] and all(r.q_value >= r.p_value for r in got)


def _lined_up(spark, n, seed=3):
    rng = np.random.default_rng(seed)
    dark = (1000 + 900 * np.sin(np.arange(n) / 20)).astype(int)
    rides = (dark / 10 + np.convolve(rng.normal(size=n + 6), np.ones(7), "valid") * 30).astype(int) + 500
    start = datetime.date(2019, 1, 1)
    rows = [(start + datetime.timedelta(int(i)), int(rides[i]), int(dark[i])) for i in rng.permutation(n)]
    return spark.createDataFrame(rows, "date date, morning_rides long, morning_dark int"), rides, dark


@pytest.mark.parametrize("n", [200, 203, 5])
def test_interval_matches_resampling(spark, n):
    frame, rides, dark = _lined_up(spark, n)
    row = correlation_interval(frame, "morning").first()
    assert row == correlation_interval(frame.orderBy("date"), "morning").first()
    assert row.n_days == n and row.corr == pytest.approx(np.corrcoef(rides, dark)[0, 1])
    rng = np.random.default_rng(9)
    days = [((rng.integers(n, size=-(-n // 7))[:, None] + np.arange(7)) % n).ravel()[:n] for _ in range(20_000)]
    seen = np.array([np.corrcoef(rides[d], dark[d])[0, 1] for d in days])
    if n > 7:
        assert 0.02 < (seen < row.low).mean() < 0.03 and 0.97 < (seen < row.high).mean() < 0.98
    else:
        assert row.low == pytest.approx(row.corr) == row.high


def test_interval_needs_two_different_days(spark, sf_dir):
    frame, _, _ = _lined_up(spark, 20)
    same = frame.selectExpr("date", "7L AS morning_rides", "morning_dark")
    for df, n in ((same, 20), (frame.limit(1), 1), (frame.limit(0), 0)):
        assert tuple(correlation_interval(df, "morning").first()) == ("morning", n, None, None, None)
    whole = daylight.darkness_correlation(spark, sf_dir).first()
    got = {r.part: r for r in daylight.darkness_correlation_interval(spark, sf_dir).collect()}
    assert got["morning"].corr == pytest.approx(whole.morning_corr) and got["evening"].n_days == whole.n_evening
    assert all(r.low < r.corr < r.high for r in got.values())


def test_separated_blobs_give_their_number(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0], [40, 0], [0, 40], [40, 40]])
    points = np.round(centres[rng.integers(4, size=800)] + rng.normal(size=(800, 2)), 1)
    frame = spark.createDataFrame([tuple(map(float, p)) for p in points], "x double, y double")
    got = K.choose_clusters(spark, frame, range(1, 8), sets=4, size=1_000, features=["x", "y"]).collect()
    assert [r.k for r in got if r.chosen] == [4] and len(got) == 7
    assert got[0].log_cost == pytest.approx(np.log(((points - points.mean(axis=0)) ** 2).sum() / 800))
    assert all(a.log_cost >= b.log_cost for a, b in zip(got, got[1:]))
    few = spark.createDataFrame([(1.0, 2.0)] * 5 + [(3.0, 2.0)] * 5, "x double, y double")
    assert [(r.k, r.chosen) for r in K.choose_clusters(spark, few, range(1, 5), sets=2, size=100, features=["x", "y"]).collect()] == [(1, True)]
    assert K.choose_clusters(spark, few.limit(0), range(1, 5), features=["x", "y"]).isEmpty()


def test_cluster_choice_of_trips(spark, small_dir):
    got = models.trip_cluster_choice(spark, small_dir).collect()
    assert [r.k for r in got] == list(range(1, 20)) and sum(r.chosen for r in got) == 1
    assert all(a.log_cost >= b.log_cost for a, b in zip(got, got[1:]))

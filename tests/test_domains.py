"""Daylight, listing and fundamentals analyses against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tickmeter.plans import daylight as DL
from tickmeter.plans import fundamentals as FU
from tickmeter.plans import listing as LI
from tickmeter.plans import prices as PR

CASES = [
    (DL.sun_times_load, DL.SUN_TIMES_LOAD_SQL),
    (DL.sun_bounds, DL.SUN_BOUNDS_SQL),
    (DL.daily_light_and_dark, DL.DAILY_LIGHT_AND_DARK_SQL),
    (DL.twilight_ride_counts, DL.TWILIGHT_RIDE_COUNTS_SQL),
    (DL.rides_with_darkness, DL.RIDES_WITH_DARKNESS_SQL),
    (DL.darkness_correlation, DL.DARKNESS_CORRELATION_SQL),
    (LI.listing_symbols, LI.LISTING_SYMBOLS_SQL),
    (LI.delisted_as_of, LI.DELISTED_AS_OF_SQL),
    (LI.delisted_symbols, LI.DELISTED_SYMBOLS_SQL),
    (FU.financials_latest, FU.FINANCIALS_LATEST_SQL),
    (FU.earnings_latest, FU.EARNINGS_LATEST_SQL),
    (FU.average_growth, FU.AVERAGE_GROWTH_SQL),
    (FU.fundamentals_features, FU.FUNDAMENTALS_FEATURES_SQL),
    (FU.financial_restatements, FU.FINANCIAL_RESTATEMENTS_SQL),
    (FU.earnings_price_reaction, FU.EARNINGS_PRICE_REACTION_SQL),
    (FU.issuer_price_growth, FU.ISSUER_PRICE_GROWTH_SQL),
    (FU.price_peers, FU.PRICE_PEERS_SQL),
    (FU.fundamentals_panel, FU.FUNDAMENTALS_PANEL_SQL),
    (PR.price_gap_days, PR.PRICE_GAP_DAYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


def test_light_plus_dark_is_constant(spark, sf_dir):
    rows = DL.daily_light_and_dark(spark, sf_dir).collect()
    b = DL.sun_bounds(spark, sf_dir).first()
    for r in rows:
        if r.morning_dark is not None:
            assert r.morning_dark + r.morning_light == b.latest_sunrise - b.earliest_sunrise
            assert r.morning_dark >= 0 and r.morning_light >= 0
        if r.evening_dark is not None:
            assert r.evening_dark + r.evening_light == b.latest_sunset - b.earliest_sunset


def test_statement_merge_is_idempotent_and_later_wins(spark, small_dir, scratch):
    import datetime
    from pyspark.sql import functions as F
    from tickmeter.plans import jobs
    from tickmeter.sources import load_table
    fin = load_table(spark, small_dir, "financials")
    fin.write.parquet(f"{scratch}/d1")
    jobs.merge_statements(spark, f"{scratch}/d1", f"{scratch}/hist", f"{scratch}/cur1")
    jobs.merge_statements(spark, f"{scratch}/d1", f"{scratch}/hist", f"{scratch}/cur2")
    first = spark.read.parquet(f"{scratch}/cur1")
    second = spark.read.parquet(f"{scratch}/cur2")
    assert first.count() == second.count() and first.exceptAll(second).count() == 0
    assert spark.read.parquet(f"{scratch}/hist").count() == fin.distinct().count()
    # a made-up later download restating one value
    row = fin.where(F.col("value") != "None").orderBy("symbol", "item", "fiscalDateEnding").limit(1)
    later = row.withColumns({"value": F.lit("12345"),
                             "retrieved_at": F.lit(datetime.datetime(2030, 1, 1)).cast("timestamp")})
    later.write.parquet(f"{scratch}/d2")
    jobs.merge_statements(spark, f"{scratch}/d2", f"{scratch}/hist", f"{scratch}/cur3")
    key = row.first()
    got = (spark.read.parquet(f"{scratch}/cur3")
           .where((F.col("symbol") == key.symbol) & (F.col("item") == key.item)
                  & (F.col("statement") == key.statement) & (F.col("period") == key.period)
                  & (F.col("fiscal_date") == F.to_date(F.lit(key.fiscalDateEnding)))).first())
    assert got.value == 12345.0


def test_price_drivers_match_least_squares(spark):
    """Made-up features: coefficients by NumPy; too few rows or collinear features give nothing."""
    import numpy as np
    from tickmeter.operators.fundamentals import price_drivers
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 3)) * [1.0, 20.0, 0.1]
    y = x @ [3.0, -0.5, 7.0] + 2 + rng.normal(size=40)
    rows = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)] + [(None, 1.0, 1.0, 1.0)],
                                 "a double, b double, c double, last_close double")
    want = np.linalg.lstsq(np.c_[x, np.ones(40)], y, rcond=None)[0]
    got = {r.feature: r for r in price_drivers(spark, rows, feature_cols=["a", "b", "c"]).collect()}
    impact = {f: want[i] * x[:, i].std() / y.std() for i, f in enumerate("abc")}
    for i, f in enumerate("abc"):
        assert got[f].coefficient == pytest.approx(want[i]) and got[f].std_coefficient == pytest.approx(impact[f])
        assert got[f].n_rows == 40
    assert sorted(got, key=lambda f: got[f]["rank"]) == sorted(impact, key=lambda f: -abs(impact[f]))
    assert price_drivers(spark, rows.limit(11), feature_cols=["a", "b", "c"]).count() == 0
    twin = rows.withColumn("c", rows.a * 2)
    assert price_drivers(spark, twin, feature_cols=["a", "b", "c"]).count() == 0


def test_one_feature_row_per_symbol(spark):
    """Made-up files ABC and ABC.csv are one security; a value in two statements counts."""
    import datetime
    from tickmeter.operators.fundamentals import fundamentals_features
    bars = spark.createDataFrame([(f"file:/d/{name}", f"2021-01-0{day}", 1.0, 1.0, 1.0, close, 5)
                                  for name, day, close in (("ABC", 4, 2.0), ("ABC.csv", 4, 2.0), ("ABC.csv", 5, 3.0))],
                                 "source_file string, timestamp string, open double, high double, low double, "
                                 "close double, volume bigint")
    at = datetime.datetime(2021, 1, 1)
    money = spark.createDataFrame([("ABC", s, "quarterly", "2020-12-31", "USD", "netIncome", "70", at)
                                   for s in ("income_statement", "cash_flow")],
                                  "symbol string, statement string, period string, fiscalDateEnding string, "
                                  "reportedCurrency string, item string, value string, retrieved_at timestamp")
    earnings = spark.createDataFrame([], "symbol string, period string, fiscalDateEnding string, reportedEPS double, "
                                         "retrieved_at timestamp")
    row, = fundamentals_features(bars, money, earnings, "2021-03-05").collect()
    assert (row.symbol, row.last_close, row.net_income, row.growth_daily) == ("ABC", 3.0, 70.0, 0.5)


def test_a_later_issuer_of_a_symbol_can_be_delisted(spark):
    """Made-up bars: the price jumps as the second issuer of a symbol leaves the exchange."""
    import datetime
    from tickmeter.operators.review import outlier_context
    start = datetime.date(2020, 1, 1)
    bars = spark.createDataFrame([("Q", start + datetime.timedelta(i), 100.0 if i == 30 else 1.0 + i % 2 / 10)
                                  for i in range(31)], "ticker string, date date, open double")
    gone = spark.createDataFrame([("Q", "Delisted", "2005-01-01"), ("Q", "Delisted", "2020-01-30")],
                                 "symbol string, status string, delistingDate string")
    reports = spark.createDataFrame([], "symbol string, reportedDate string")
    found = outlier_context(bars, reports, gone, rows=1).collect()
    assert [(r.context, r.delisting_date) for r in found] == [("event", datetime.date(2020, 1, 30))]


def test_earnings_merge_is_idempotent(spark, small_dir, scratch):
    from tickmeter.plans import jobs
    for run in ("one", "two"):
        jobs.merge_earnings(spark, f"{small_dir}/earnings.parquet", f"{scratch}/history", f"{scratch}/{run}")
        got, want = spark.read.parquet(f"{scratch}/{run}"), FU.earnings_latest(spark, small_dir)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0

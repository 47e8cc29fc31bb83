"""Price-series analyses against their DuckDB statements, plus hand-built edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickmeter.operators import bars as B
from tickmeter.plans import prices as P

CASES = [
    (P.price_change_outliers, P.PRICE_CHANGE_OUTLIERS_SQL),
    (P.price_change_outliers_backward, P.PRICE_CHANGE_OUTLIERS_BACKWARD_SQL),
    (P.ticker_change_stats, P.TICKER_CHANGE_STATS_SQL),
    (P.price_two_week_change, P.PRICE_TWO_WEEK_CHANGE_SQL),
    (P.ticker_growth_days, P.TICKER_GROWTH_DAYS_SQL),
    (P.growth_day_outliers, P.GROWTH_DAY_OUTLIERS_SQL),
    (P.growth_day_outliers_backward, P.GROWTH_DAY_OUTLIERS_BACKWARD_SQL),
    (P.top_growth_tickers, P.TOP_GROWTH_TICKERS_SQL),
    (P.price_ticker_summary, P.PRICE_TICKER_SUMMARY_SQL),
    (P.ticker_from_path_report, P.TICKER_FROM_PATH_SQL),
    (P.price_date_parts, P.PRICE_DATE_PARTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


def test_flagship_row_count_is_stable(spark, sf_dir):
    assert P.price_change_outliers(spark, sf_dir).count() > 0


def _series(spark, opens, name="file:///d/S"):
    rows = [(name, (datetime.date(2020, 1, 1) + datetime.timedelta(days=i)).isoformat(),
             float(o), 1.0, 1.0, 1.0, 10) for i, o in enumerate(opens)]
    return spark.createDataFrame(rows, "source_file string, timestamp string, open double, "
                                       "high double, low double, close double, volume bigint")


def test_fourteen_row_change_directions(spark):
    bars = B.clean_bars(_series(spark, range(1, 17)))
    fwd = [r.change for r in B.price_change(bars, rows=14).orderBy("date").collect()]
    bwd = [r.change for r in B.price_change(bars, rows=14, direction="backward").orderBy("date").collect()]
    assert fwd == [14.0, 14.0] + [None] * 14
    assert bwd == [None] * 14 + [14.0, 14.0]


def test_growth_flag_directions(spark):
    bars = B.clean_bars(_series(spark, [1, 2, 3]))
    assert B.growth_days(bars, direction="forward").first().growth_days == 0
    assert B.growth_days(bars, direction="backward").first().growth_days == 2


def test_increase_flag_edge_values(spark):
    from tickmeter.functions import increase_flag
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (0.0, 5.0), (None, 5.0), (1.0, float("nan"))],
                               "o double, c double")
    assert [r.f for r in df.select(increase_flag("o", "c").alias("f")).collect()] == [1, 0, 0, 0, 0]


def test_short_and_constant_series_give_no_outliers(spark):
    assert B.change_outliers(B.clean_bars(_series(spark, range(15)))).count() == 0
    assert B.change_outliers(B.clean_bars(_series(spark, [5.0] * 40))).count() == 0


def test_conflicting_days_dropped_and_repeats_merged(spark):
    df = _series(spark, [1, 2, 3])
    dup = df.limit(1)
    clash = df.limit(1).withColumn("open", F.lit(99.0))
    bars = B.clean_bars(df.unionByName(dup).unionByName(clash))
    assert sorted(r.open for r in bars.collect()) == [2.0, 3.0]


def test_ticker_names_from_file_names(spark):
    from tickmeter.functions import ticker_from_path
    paths = ["file:///d/F", "file:///d/ABC.csv", "file:///d/A%20B", "file:///d/A+B"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r.t for r in df.select(ticker_from_path("p").alias("t")).collect()] == ["F", "ABC.csv", "A B", "A+B"]


def test_outlier_review_covers_every_outlier(spark, sf_dir):
    review = P.outlier_context_review(spark, sf_dir)
    flagged = P.price_change_outliers(spark, sf_dir)
    assert review.count() == flagged.count()
    assert review.select("ticker", "date").exceptAll(flagged.select("ticker", "date")).count() == 0
    labels = {r.context for r in review.select("context").distinct().collect()}
    assert labels <= {"event", "correction", "sudden_growth", "sudden_drop"}


def test_outlier_review_labels(spark):
    from tickmeter.operators.review import outlier_context
    # made-up series: flat, one jump up after a fall, and an earnings report inside one window
    opens = [10.0] * 30 + [5.0] * 14 + [40.0] * 30
    bars = B.clean_bars(_series(spark, opens))
    earnings = spark.createDataFrame([], "symbol string, reportedDate string")
    listing = spark.createDataFrame([], "symbol string, status string, delistingDate string")
    rows = outlier_context(bars, earnings, listing, k=1.0).collect()
    assert rows and all(r.context in ("correction", "sudden_growth", "sudden_drop") for r in rows)
    first = min(rows, key=lambda r: r.date)
    report = spark.createDataFrame([("S", first.date.isoformat())], "symbol string, reportedDate string")
    again = {r.date: r for r in outlier_context(bars, report, listing, k=1.0).collect()}
    assert again[first.date].context == "event"


def test_growth_days_below_a_cap(spark):
    """The cap is strict, and tickers at or above it leave the statistics as well."""
    rows = [(t, f"2021-01-{d + 1:02d}", float(n - d if d < n else 1)) for t, n in (("A", 3), ("B", 4), ("C", 9)) for d in range(10)]
    bars = spark.createDataFrame(rows, "ticker string, date string, open double")
    totals = {r.ticker: r.growth_days for r in B.growth_days(bars).collect()}
    assert totals == {"A": 2, "B": 3, "C": 8}
    kept = B.growth_days(bars, max_total=8)
    assert {r.ticker for r in kept.collect()} == {"A", "B"}
    assert B.upper_outliers(kept, k=0.5).first().mean == 2.5

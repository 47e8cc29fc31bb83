"""Daily price analyses: outliers of the fourteen-row change, growth days, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.functions import days_ago, symbol_from_ticker, ticker_from_path
from tickmeter.operators.bars import (change_outliers, change_stats, clean_bars, growth_days,
                                      price_change, tag_bars, top_by, upper_outliers)
from tickmeter.operators.growth_rates import growth_rate_outliers as rate_outliers
from tickmeter.operators.growth_rates import rise_counts
from tickmeter.operators.trading_days import price_gap_days as gap_days
from tickmeter.operators.trading_days import symbol_bars
from tickmeter.sources import load_table

AS_OF = "2021-03-05"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "price_bars")


def price_change_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose fourteen-row forward open change is outside their ticker's mean ± 3 sample sd."""
    return change_outliers(clean_bars(_raw(spark, data_dir)), rows=14, k=3.0, direction="forward")


def price_change_outliers_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`price_change_outliers`, with the change from the open fourteen rows earlier."""
    return change_outliers(clean_bars(_raw(spark, data_dir)), rows=14, k=3.0, direction="backward")


def ticker_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: count, mean and sample sd of the forward fourteen-row change, 3-sigma limits."""
    return change_stats(clean_bars(_raw(spark, data_dir)), rows=14, k=3.0)


def price_two_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned bar: the open fourteen rows later and the change to it."""
    changed = price_change(clean_bars(_raw(spark, data_dir)), rows=14, direction="forward",
                           other_out="open_later")
    return changed.select("ticker", "date", "open", "open_later", "change")


def ticker_growth_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: days whose open is above the next newer row's open, and its row count."""
    return growth_days(clean_bars(_raw(spark, data_dir)), direction="forward")


def growth_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose forward growth-day count exceeds the cross-ticker mean + 3 sample sd."""
    totals = growth_days(clean_bars(_raw(spark, data_dir)), direction="forward")
    return upper_outliers(totals, k=3.0).select("ticker", "growth_days", "mean", "stddev", "upper")


def growth_day_outliers_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose count of real day-over-day open rises exceeds the mean + 3 sample sd."""
    totals = growth_days(clean_bars(_raw(spark, data_dir)), direction="backward")
    return upper_outliers(totals, k=3.0).select("ticker", "growth_days", "mean", "stddev", "upper")


def growth_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, whether its open rises more often than chance allows at the rate of all tickers."""
    return rate_outliers(rise_counts(clean_bars(_raw(spark, data_dir))))


def top_growth_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty tickers with the most forward growth days, ranked from 1."""
    totals = growth_days(clean_bars(_raw(spark, data_dir)), direction="forward")
    return top_by(totals, "growth_days", "ticker", n=20)


def ticker_summary(raw: DataFrame) -> DataFrame:
    """Per ticker over all raw rows: row count, min/mean/max open (finite values) and max close."""
    tagged = raw.withColumn("ticker", ticker_from_path(F.col("source_file")))
    fin_open = F.when(~F.isnan("open"), F.col("open"))
    fin_close = F.when(~F.isnan("close"), F.col("close"))
    return tagged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(fin_open).alias("min_open"),
        F.avg(fin_open).alias("mean_open"), F.max(fin_open).alias("max_open"),
        F.max(fin_close).alias("max_close"))


def price_ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: rows, lowest/mean/highest open and highest close."""
    return ticker_summary(_raw(spark, data_dir))


def file_symbols(raw: DataFrame) -> DataFrame:
    """Per distinct source file: its ticker, the symbol without '.csv', and its row count.

    Rows are counted per file first, so the text work runs once per file.
    """
    per_file = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    ticker = ticker_from_path(F.col("source_file"))
    return per_file.select("source_file", ticker.alias("ticker"),
                           symbol_from_ticker(ticker).alias("symbol"), "n_rows")


def ticker_from_path_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price file: ticker and symbol from its name, and its row count."""
    return file_symbols(_raw(spark, data_dir))


def date_parts(raw: DataFrame, as_of: str | None = AS_OF) -> DataFrame:
    """Per raw bar: ticker, date, open, close, calendar parts and age in days at ``as_of``."""
    tagged = tag_bars(raw)
    d = F.col("date")
    return tagged.select("ticker", "date", "open", "close",
                         F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
                         F.year(d).alias("year"), F.dayofyear(d).alias("day_of_year"),
                         days_ago(d, as_of).alias("days_ago"))


def price_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and age at 2021-03-05 of every daily bar."""
    return date_parts(_raw(spark, data_dir), AS_OF)


def price_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security, trading days without a usable bar, apart from the days after its delisting."""
    return gap_days(symbol_bars(_raw(spark, data_dir)), load_table(spark, data_dir, "listing"),
                    load_table(spark, data_dir, "exchange_calendar"), AS_OF)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over a view named price_bars.

CLEAN_BARS_SQL = r"""
tagged AS (
  SELECT url_decode(regexp_extract(source_file, '[^/]*$')) AS ticker,
         CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}$')
              THEN try_strptime(timestamp, '%Y-%m-%d')::DATE END AS date,
         source_file, timestamp, open, high, low, close, volume
  FROM price_bars
),
usable AS (
  SELECT * FROM tagged
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND source_file IS NOT NULL
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
),
bars AS (
  SELECT ticker, date, any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
         any_value(close) AS close, any_value(volume) AS volume
  FROM (SELECT DISTINCT ticker, date, open, high, low, close, volume FROM usable)
  GROUP BY ticker, date
  HAVING count(*) = 1
)"""

_OUTLIERS_TAIL = r"""
limits AS (
  SELECT *, avg(change) OVER (PARTITION BY ticker) AS mean,
         stddev_samp(change) OVER (PARTITION BY ticker) AS stddev
  FROM changed
)
SELECT ticker, date, open, change, mean, stddev,
       mean + 3 * stddev AS upper, mean - 3 * stddev AS lower
FROM limits
WHERE stddev IS NOT NULL AND (change > mean + 3 * stddev OR change < mean - 3 * stddev)
"""

PRICE_CHANGE_OUTLIERS_SQL = "WITH " + CLEAN_BARS_SQL + r""",
changed AS (
  SELECT ticker, date, open, lead(open, 14) OVER (PARTITION BY ticker ORDER BY date) - open AS change
  FROM bars
),""" + _OUTLIERS_TAIL

PRICE_CHANGE_OUTLIERS_BACKWARD_SQL = "WITH " + CLEAN_BARS_SQL + r""",
changed AS (
  SELECT ticker, date, open, open - lag(open, 14) OVER (PARTITION BY ticker ORDER BY date) AS change
  FROM bars
),""" + _OUTLIERS_TAIL

TICKER_CHANGE_STATS_SQL = "WITH " + CLEAN_BARS_SQL + r""",
changed AS (
  SELECT ticker, lead(open, 14) OVER (PARTITION BY ticker ORDER BY date) - open AS change FROM bars
),
stats AS (
  SELECT ticker, count(change) AS n_changes, avg(change) AS mean, stddev_samp(change) AS stddev
  FROM changed GROUP BY ticker HAVING count(change) >= 2
)
SELECT ticker, n_changes, mean, stddev, mean + 3 * stddev AS upper, mean - 3 * stddev AS lower
FROM stats
"""

PRICE_TWO_WEEK_CHANGE_SQL = "WITH " + CLEAN_BARS_SQL + r""",
later AS (
  SELECT ticker, date, open, lead(open, 14) OVER (PARTITION BY ticker ORDER BY date) AS open_later
  FROM bars
)
SELECT ticker, date, open, open_later, open_later - open AS change FROM later
"""

_GROWTH_FORWARD = "WITH " + CLEAN_BARS_SQL + r""",
neighbour AS (
  SELECT ticker, open, lead(open) OVER (PARTITION BY ticker ORDER BY date) AS other FROM bars
),
totals AS (
  SELECT ticker,
         sum(CASE WHEN other IS NOT NULL AND other <> 0 AND open <> 0 AND open > other
                  THEN 1 ELSE 0 END)::BIGINT AS growth_days,
         count(*)::BIGINT AS n_rows
  FROM neighbour GROUP BY ticker
)"""

_GROWTH_BACKWARD = _GROWTH_FORWARD.replace("lead(open)", "lag(open)")

TICKER_GROWTH_DAYS_SQL = _GROWTH_FORWARD + "\nSELECT ticker, growth_days, n_rows FROM totals\n"

_UPPER_TAIL = r""",
stats AS (SELECT avg(growth_days) AS mean, stddev_samp(growth_days) AS stddev FROM totals)
SELECT ticker, growth_days, mean, stddev, mean + 3 * stddev AS upper
FROM totals, stats
WHERE growth_days > mean + 3 * stddev
"""

GROWTH_DAY_OUTLIERS_SQL = _GROWTH_FORWARD + _UPPER_TAIL
GROWTH_DAY_OUTLIERS_BACKWARD_SQL = _GROWTH_BACKWARD + _UPPER_TAIL

TOP_GROWTH_TICKERS_SQL = _GROWTH_FORWARD + r"""
SELECT CAST(row_number() OVER (ORDER BY growth_days DESC, ticker ASC) AS INTEGER) AS rank,
       ticker, growth_days
FROM totals
ORDER BY growth_days DESC, ticker ASC
LIMIT 20
"""

PRICE_TICKER_SUMMARY_SQL = r"""
SELECT url_decode(regexp_extract(source_file, '[^/]*$')) AS ticker,
       count(*)::BIGINT AS n_rows,
       min(CASE WHEN NOT isnan(open) THEN open END) AS min_open,
       avg(CASE WHEN NOT isnan(open) THEN open END) AS mean_open,
       max(CASE WHEN NOT isnan(open) THEN open END) AS max_open,
       max(CASE WHEN NOT isnan(close) THEN close END) AS max_close
FROM price_bars
GROUP BY 1
"""

TICKER_FROM_PATH_SQL = r"""
SELECT source_file, url_decode(regexp_extract(source_file, '[^/]*$')) AS ticker,
       regexp_replace(url_decode(regexp_extract(source_file, '[^/]*$')), '\.[cC][sS][vV]$', '') AS symbol,
       count(*)::BIGINT AS n_rows
FROM price_bars
GROUP BY source_file
"""

PRICE_DATE_PARTS_SQL = r"""
WITH t AS (
  SELECT url_decode(regexp_extract(source_file, '[^/]*$')) AS ticker,
         CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}$')
              THEN try_strptime(timestamp, '%Y-%m-%d')::DATE END AS date,
         open, close
  FROM price_bars
)
SELECT ticker, date, open, close,
       day(date)::INTEGER AS day, month(date)::INTEGER AS month, year(date)::INTEGER AS year,
       dayofyear(date)::INTEGER AS day_of_year,
       (DATE '2021-03-05' - date)::INTEGER AS days_ago
FROM t
"""


def outlier_context_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagged fourteen-row change with its prior move, nearby earnings and delisting, and a label."""
    from tickmeter.operators.review import outlier_context
    return outlier_context(clean_bars(_raw(spark, data_dir)), load_table(spark, data_dir, "earnings"),
                           load_table(spark, data_dir, "listing"))

PRICE_GAP_DAYS_SQL = "WITH " + CLEAN_BARS_SQL.replace(
    "url_decode(regexp_extract(source_file, '[^/]*$')) AS ticker",
    "regexp_replace(url_decode(regexp_extract(source_file, '[^/]*$')), '\\.csv$', '', 'i') AS ticker") + r""",
d AS (SELECT ticker AS symbol, date FROM bars WHERE date <= DATE '2021-03-05'),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM d GROUP BY symbol),
gone AS (
  SELECT symbol, CASE WHEN regexp_matches(delistingDate, '^\d{4}-\d{2}-\d{2}$')
                      THEN CAST(try_strptime(delistingDate, '%Y-%m-%d') AS DATE) END AS day
  FROM listing WHERE lower(trim(status)) = 'delisted'
),
s AS (
  SELECT spans.*, (SELECT min(day) FROM gone WHERE gone.symbol = spans.symbol AND day >= last_date
                   AND day <= DATE '2021-03-05') AS delisted_on
  FROM spans
),
c AS (SELECT calendar_date::DATE AS day FROM exchange_calendar
      WHERE session IN ('full', 'half') AND calendar_date <= '2021-03-05')
SELECT s.symbol, first_date, last_date, delisted_on,
       count(c.day) FILTER (WHERE c.day <= coalesce(delisted_on, DATE '2021-03-05') AND d.date IS NULL)::BIGINT AS missing_days,
       count(c.day) FILTER (WHERE c.day > delisted_on)::BIGINT AS delisted_days
FROM s LEFT JOIN c ON c.day > first_date LEFT JOIN d ON d.symbol = s.symbol AND d.date = c.day
GROUP BY ALL
"""

GROWTH_RATE_OUTLIERS_SQL = "WITH " + CLEAN_BARS_SQL + r""",
steps AS (SELECT ticker, open, lag(open) OVER (PARTITION BY ticker ORDER BY date) AS before FROM bars),
counts AS (
  SELECT ticker, count(*) AS n_days, count(*) FILTER (WHERE open > before) AS rises
  FROM steps WHERE open <> 0 AND before <> 0 GROUP BY ticker
),
rated AS (SELECT *, (SELECT sum(rises) / sum(n_days) FROM counts) AS base_rate FROM counts),
terms AS (SELECT *, unnest(range(rises, n_days + 1)) AS k FROM rated),
tested AS (
  SELECT ticker, n_days, rises, base_rate, least(1.0, sum(exp(
           lgamma(n_days + 1) - lgamma(k + 1) - lgamma(n_days - k + 1) + k * ln(base_rate) + (n_days - k) * ln(1 - base_rate)))) AS p_value
  FROM terms GROUP BY ALL
),
ranked AS (SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS f FROM tested)
SELECT ticker, n_days, rises, base_rate, p_value, min(f) OVER (ORDER BY p_value DESC) AS q_value,
       min(f) OVER (ORDER BY p_value DESC) <= 0.05 AS is_outlier
FROM ranked
"""

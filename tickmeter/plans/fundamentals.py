"""Fundamentals: merged statements and earnings, price growth, feature rows and price drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmeter.operators import fundamentals as FU
from tickmeter.operators.listing import issuer_growth
from tickmeter.operators.panel import fundamentals_panel as panel
from tickmeter.operators.peers import price_peers as peers
from tickmeter.operators.trading_days import earnings_reactions
from tickmeter.operators.versions import restatements
from tickmeter.sources import load_table

AS_OF = "2021-03-05"


def financials_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current value per security, statement, period, fiscal date and line item."""
    return FU.latest_statements(load_table(spark, data_dir, "financials"))


def earnings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current earnings row per security, period and fiscal date."""
    return FU.latest_earnings(load_table(spark, data_dir, "earnings"))


def average_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security and horizon: mean growth of the closing price up to 2021-03-05."""
    return FU.average_growth(FU.closing_bars(load_table(spark, data_dir, "price_bars"), AS_OF))


def fundamentals_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per security: last close, statement items, EPS and growth."""
    return FU.fundamentals_features(load_table(spark, data_dir, "price_bars"),
                                    load_table(spark, data_dir, "financials"),
                                    load_table(spark, data_dir, "earnings"), AS_OF)


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by standardised impact in a regression of last close on them."""
    return FU.price_drivers(spark, fundamentals_features(spark, data_dir))


def financial_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security and line item, how often and by how much later downloads changed a value."""
    return restatements(load_table(spark, data_dir, "financials"))


def earnings_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarterly earnings report, the growth of the close from before to after it."""
    reports = earnings_latest(spark, data_dir).where("period = 'quarterly' AND reported_date IS NOT NULL")
    closes = FU.closing_bars(load_table(spark, data_dir, "price_bars"), AS_OF, by_symbol=True)
    return earnings_reactions(reports, closes.withColumnRenamed("ticker", "symbol"))


def fundamentals_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security and quarter: price, growth and latest company report as known at that time."""
    closes = FU.closing_bars(load_table(spark, data_dir, "price_bars"), AS_OF, by_symbol=True)
    return panel(closes, load_table(spark, data_dir, "financials"), load_table(spark, data_dir, "earnings"))


def issuer_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing row, how the price grew while that issuer was listed."""
    closes = FU.closing_bars(load_table(spark, data_dir, "price_bars"), AS_OF, by_symbol=True)
    return issuer_growth(load_table(spark, data_dir, "listing"), closes)


def price_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security, the five others whose daily growth correlates most with its own."""
    bars = load_table(spark, data_dir, "price_bars")
    return peers(FU.closing_bars(bars, AS_OF, by_symbol=True), bars.select("source_file").distinct().count())


def price_driver_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the price differences each feature explains, shared fairly between related ones."""
    return FU.price_driver_shares(spark, fundamentals_panel(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements.

FINANCIALS_LATEST_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM financials),
v AS (
  SELECT symbol, statement, period, fiscalDateEnding, item, retrieved_at,
         count(*) AS n_rows, any_value(reportedCurrency) AS currency, any_value(value) AS value
  FROM d GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, statement, period, fiscalDateEnding, item
                               ORDER BY retrieved_at DESC) AS rn,
         count(*) OVER (PARTITION BY symbol, statement, period, fiscalDateEnding, item) AS n_versions
  FROM v
)
SELECT symbol, statement, period,
       CASE WHEN regexp_matches(fiscalDateEnding, '^\d{4}-\d{2}-\d{2}$')
            THEN CAST(try_strptime(fiscalDateEnding, '%Y-%m-%d') AS DATE) END AS fiscal_date,
       item, currency,
       CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+(\.[0-9]*)?$')
            THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
       retrieved_at, n_versions::INTEGER AS n_versions
FROM r WHERE rn = 1 AND n_rows = 1
"""

EARNINGS_LATEST_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM earnings),
v AS (
  SELECT symbol, period, fiscalDateEnding, retrieved_at, count(*) AS n_rows,
         any_value(reportedDate) AS reportedDate, any_value(reportedEPS) AS reportedEPS,
         any_value(estimatedEPS) AS estimatedEPS, any_value(surprise) AS surprise,
         any_value(surprisePercentage) AS surprisePercentage
  FROM d GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, period, fiscalDateEnding
                               ORDER BY retrieved_at DESC) AS rn
  FROM v
)
SELECT symbol, period,
       CASE WHEN regexp_matches(fiscalDateEnding, '^\d{4}-\d{2}-\d{2}$')
            THEN CAST(try_strptime(fiscalDateEnding, '%Y-%m-%d') AS DATE) END AS fiscal_date,
       CASE WHEN regexp_matches(reportedDate, '^\d{4}-\d{2}-\d{2}$')
            THEN CAST(try_strptime(reportedDate, '%Y-%m-%d') AS DATE) END AS reported_date,
       reportedEPS AS reported_eps, estimatedEPS AS estimated_eps, surprise,
       surprisePercentage AS surprise_pct, retrieved_at
FROM r WHERE rn = 1 AND n_rows = 1
"""

_CLOSES = r"""
t AS (
  SELECT url_decode(regexp_extract(source_file, '[^/]*$')) AS ticker,
         CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}$')
              THEN CAST(try_strptime(timestamp, '%Y-%m-%d') AS DATE) END AS date,
         open, high, low, close, volume
  FROM price_bars
),
u AS (
  SELECT DISTINCT ticker, date, open, high, low, close, volume FROM t
  WHERE date IS NOT NULL AND date <= DATE '2021-03-05' AND close IS NOT NULL AND NOT isnan(close)
),
closes AS (
  SELECT ticker, date, any_value(close) AS close FROM u GROUP BY ticker, date HAVING count(*) = 1
),
periods AS (
  SELECT ticker, date, close, 'daily' AS horizon, date AS period FROM closes
  UNION ALL SELECT ticker, date, close, 'weekly', CAST(date_trunc('week', date) AS DATE) FROM closes
  UNION ALL SELECT ticker, date, close, 'monthly', CAST(date_trunc('month', date) AS DATE) FROM closes
  UNION ALL SELECT ticker, date, close, '3_month', CAST(date_trunc('quarter', date) AS DATE) FROM closes
  UNION ALL SELECT ticker, date, close, '6_month',
         make_date(year(date), CASE WHEN month(date) <= 6 THEN 1 ELSE 7 END, 1) FROM closes
),
pc AS (SELECT ticker, horizon, period, arg_max(close, date) AS close FROM periods GROUP BY ALL),
g AS (
  SELECT ticker, horizon,
         CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS growth
  FROM pc WINDOW w AS (PARTITION BY ticker, horizon ORDER BY period)
),
growth AS (
  SELECT ticker, horizon, count(growth)::BIGINT AS n_periods, avg(growth) AS avg_growth
  FROM g GROUP BY ALL HAVING count(growth) >= 1
)"""

AVERAGE_GROWTH_SQL = "WITH " + _CLOSES + "\nSELECT * FROM growth\n"

# The same histories with the files of one symbol taken together.
_SYMBOL_CLOSES = _CLOSES.replace(
    "url_decode(regexp_extract(source_file, '[^/]*$')) AS ticker",
    "regexp_replace(url_decode(regexp_extract(source_file, '[^/]*$')), '\\.csv$', '', 'i') AS ticker")

FUNDAMENTALS_FEATURES_SQL = "WITH " + _SYMBOL_CLOSES + r""",
last AS (SELECT ticker, arg_max(close, date) AS last_close FROM closes GROUP BY ticker),
fin AS (
  SELECT DISTINCT symbol, item, value, retrieved_at,
         CAST(try_strptime(fiscalDateEnding, '%Y-%m-%d') AS DATE) AS fd
  FROM financials
  WHERE period = 'quarterly' AND item IN ('totalRevenue', 'netIncome', 'totalAssets', 'operatingCashflow')
    AND regexp_matches(fiscalDateEnding, '^\d{4}-\d{2}-\d{2}$')
    AND CAST(try_strptime(fiscalDateEnding, '%Y-%m-%d') AS DATE) <= DATE '2021-03-05'
),
fin_v AS (
  SELECT symbol, item, fd, retrieved_at, count(*) AS n, any_value(value) AS value FROM fin GROUP BY ALL
),
fin_top AS (
  SELECT symbol, item,
         CASE WHEN arg_max(n, (fd, retrieved_at)) = 1 THEN arg_max(value, (fd, retrieved_at)) END AS value
  FROM fin_v GROUP BY ALL
),
fin_num AS (
  SELECT symbol, item, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+(\.[0-9]*)?$')
                            THEN TRY_CAST(trim(value) AS DOUBLE) END AS num
  FROM fin_top
),
fin_wide AS (
  SELECT symbol,
         max(num) FILTER (WHERE item = 'totalRevenue') AS total_revenue,
         max(num) FILTER (WHERE item = 'netIncome') AS net_income,
         max(num) FILTER (WHERE item = 'totalAssets') AS total_assets,
         max(num) FILTER (WHERE item = 'operatingCashflow') AS operating_cashflow
  FROM fin_num GROUP BY symbol
),
ern AS (
  SELECT DISTINCT symbol, reportedEPS, retrieved_at,
         CAST(try_strptime(fiscalDateEnding, '%Y-%m-%d') AS DATE) AS fd
  FROM earnings
  WHERE period = 'quarterly' AND reportedEPS IS NOT NULL
    AND regexp_matches(fiscalDateEnding, '^\d{4}-\d{2}-\d{2}$')
    AND CAST(try_strptime(fiscalDateEnding, '%Y-%m-%d') AS DATE) <= DATE '2021-03-05'
),
ern_v AS (SELECT symbol, fd, retrieved_at, count(*) AS n, any_value(reportedEPS) AS eps FROM ern GROUP BY ALL),
eps AS (
  SELECT symbol, CASE WHEN arg_max(n, (fd, retrieved_at)) = 1 THEN arg_max(eps, (fd, retrieved_at)) END AS eps
  FROM ern_v GROUP BY symbol
),
gw AS (
  SELECT ticker,
         max(avg_growth) FILTER (WHERE horizon = 'daily') AS growth_daily,
         max(avg_growth) FILTER (WHERE horizon = 'weekly') AS growth_weekly,
         max(avg_growth) FILTER (WHERE horizon = 'monthly') AS growth_monthly,
         max(avg_growth) FILTER (WHERE horizon = '3_month') AS growth_3_month,
         max(avg_growth) FILTER (WHERE horizon = '6_month') AS growth_6_month
  FROM growth GROUP BY ticker
),
base AS (
  SELECT last.ticker AS symbol, last_close,
         growth_daily, growth_weekly, growth_monthly, growth_3_month, growth_6_month
  FROM last LEFT JOIN gw ON last.ticker = gw.ticker
)
SELECT base.symbol, last_close, total_revenue, net_income, total_assets, operating_cashflow, eps,
       growth_daily, growth_weekly, growth_monthly, growth_3_month, growth_6_month
FROM base LEFT JOIN fin_wide ON base.symbol = fin_wide.symbol LEFT JOIN eps ON base.symbol = eps.symbol
"""

FINANCIAL_RESTATEMENTS_SQL = r"""
WITH n AS (
  SELECT *, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(trim(value) AS DOUBLE) END AS num
  FROM financials
),
v AS (
  SELECT symbol, statement, period, fiscalDateEnding, reportedCurrency, item, retrieved_at, any_value(num) AS num
  FROM n WHERE num IS NOT NULL GROUP BY ALL HAVING count(DISTINCT num) = 1
),
s AS (
  SELECT *, lag(num) OVER (PARTITION BY symbol, statement, period, fiscalDateEnding, reportedCurrency, item
                           ORDER BY retrieved_at) AS old FROM v
),
f AS (
  SELECT symbol, statement, item, period, fiscalDateEnding, reportedCurrency,
         count(*) FILTER (WHERE num <> old) AS changes
  FROM s GROUP BY ALL
),
per_fact AS (
  SELECT symbol, statement, item, count(*) AS n_facts, count(*) FILTER (WHERE changes > 0) AS n_restated
  FROM f GROUP BY ALL
),
per_change AS (
  SELECT symbol, statement, item, count(*) AS n_changes, avg(abs(num - old)) AS mean_abs_change,
         max(abs(num - old)) AS max_abs_change,
         avg(abs(num - old) / abs(old)) FILTER (WHERE old <> 0) AS mean_rel_change
  FROM s WHERE num <> old GROUP BY ALL
),
keys AS (SELECT DISTINCT symbol, statement, item FROM financials)
SELECT symbol, statement, item, coalesce(n_facts, 0)::BIGINT AS n_facts, coalesce(n_restated, 0)::BIGINT AS n_restated,
       coalesce(n_changes, 0)::BIGINT AS n_changes, mean_abs_change, max_abs_change, mean_rel_change
FROM keys LEFT JOIN per_fact USING (symbol, statement, item) LEFT JOIN per_change USING (symbol, statement, item)
"""

EARNINGS_PRICE_REACTION_SQL = "WITH " + _SYMBOL_CLOSES + ",\nreports AS (" + EARNINGS_LATEST_SQL + r"""),
r AS (SELECT * FROM reports WHERE period = 'quarterly' AND reported_date IS NOT NULL),
b AS (
  SELECT r.symbol, fiscal_date, max(date) AS date_before, arg_max(close, date) AS close_before
  FROM r JOIN closes ON ticker = r.symbol AND date < reported_date GROUP BY ALL
),
a AS (
  SELECT r.symbol, fiscal_date, min(date) AS date_after, arg_min(close, date) AS close_after
  FROM r JOIN closes ON ticker = r.symbol AND date > reported_date GROUP BY ALL
)
SELECT r.symbol, r.fiscal_date, reported_date, surprise_pct, date_before, close_before, date_after, close_after,
       CASE WHEN close_before <> 0 THEN close_after / close_before - 1 END AS reaction
FROM r LEFT JOIN b ON b.symbol = r.symbol AND b.fiscal_date IS NOT DISTINCT FROM r.fiscal_date
       LEFT JOIN a ON a.symbol = r.symbol AND a.fiscal_date IS NOT DISTINCT FROM r.fiscal_date
"""

# Works out every quarter's growth anew from all closes up to its date.
FUNDAMENTALS_PANEL_SQL = "WITH " + _SYMBOL_CLOSES + r""",
q AS (
  SELECT ticker, CAST(date_trunc('quarter', date) AS DATE) AS quarter, max(date) AS date, arg_max(close, date) AS last_close
  FROM closes GROUP BY 1, 2
),
known AS (
  SELECT q.ticker, q.quarter, horizon, period, arg_max(p.close, p.date) AS close
  FROM q JOIN periods p ON p.ticker = q.ticker AND p.date <= q.date GROUP BY ALL
),
rates AS (
  SELECT ticker, quarter, horizon, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS rate
  FROM known WINDOW w AS (PARTITION BY ticker, quarter, horizon ORDER BY period)
),
wide AS (
  SELECT ticker, quarter, avg(rate) FILTER (WHERE horizon = 'daily') AS growth_daily,
         avg(rate) FILTER (WHERE horizon = 'weekly') AS growth_weekly, avg(rate) FILTER (WHERE horizon = 'monthly') AS growth_monthly,
         avg(rate) FILTER (WHERE horizon = '3_month') AS growth_3_month, avg(rate) FILTER (WHERE horizon = '6_month') AS growth_6_month
  FROM rates GROUP BY ALL
),
e AS (
  SELECT symbol, CAST(try_strptime(fiscalDateEnding, '%Y-%m-%d') AS DATE) AS fiscal_date, retrieved_at,
         CASE WHEN count(DISTINCT reportedEPS) = 1 AND count(reportedEPS) = count(*) THEN max(reportedEPS) END AS eps,
         CASE WHEN count(DISTINCT reportedDate) = 1 AND count(reportedDate) = count(*)
              THEN CAST(try_strptime(max(reportedDate), '%Y-%m-%d') AS DATE) END AS reported_date
  FROM earnings WHERE period = 'quarterly' GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY symbol, fiscal_date ORDER BY retrieved_at) = 1
),
f AS (
  SELECT symbol, item, CAST(try_strptime(fiscalDateEnding, '%Y-%m-%d') AS DATE) AS fiscal_date, retrieved_at,
         CASE WHEN count(DISTINCT value) = 1 AND count(value) = count(*) THEN max(value) END AS value
  FROM financials WHERE period = 'quarterly' GROUP BY 1, 2, 3, 4
  QUALIFY row_number() OVER (PARTITION BY symbol, item, fiscal_date ORDER BY retrieved_at) = 1
),
n AS (
  SELECT *, CASE WHEN regexp_matches(trim(value), '^[+-]?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(trim(value) AS DOUBLE) END AS num FROM f
),
items AS (
  SELECT symbol, fiscal_date, max(num) FILTER (WHERE item = 'totalRevenue') AS total_revenue,
         max(num) FILTER (WHERE item = 'netIncome') AS net_income, max(num) FILTER (WHERE item = 'totalAssets') AS total_assets,
         max(num) FILTER (WHERE item = 'operatingCashflow') AS operating_cashflow
  FROM n GROUP BY ALL
),
r AS (
  SELECT q.ticker, q.quarter, e.fiscal_date, reported_date, eps FROM q JOIN e ON e.symbol = q.ticker AND e.reported_date < q.date
  QUALIFY row_number() OVER (PARTITION BY q.ticker, q.quarter ORDER BY e.fiscal_date DESC) = 1
)
SELECT q.ticker AS symbol, q.quarter, q.date, last_close, r.fiscal_date, reported_date, total_revenue, net_income, total_assets,
       operating_cashflow, eps, growth_daily, growth_weekly, growth_monthly, growth_3_month, growth_6_month
FROM q JOIN wide ON wide.ticker = q.ticker AND wide.quarter = q.quarter
LEFT JOIN r ON r.ticker = q.ticker AND r.quarter = q.quarter
LEFT JOIN items ON items.symbol = q.ticker AND items.fiscal_date = r.fiscal_date
"""

ISSUER_PRICE_GROWTH_SQL = "WITH " + _SYMBOL_CLOSES + r""",
l AS (
  SELECT row_number() OVER () AS row, symbol, name, status,
         CASE WHEN regexp_matches(ipoDate, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(ipoDate, '%Y-%m-%d') AS DATE) END AS ipo_date,
         CASE WHEN regexp_matches(delistingDate, '^\d{4}-\d{2}-\d{2}$')
              THEN CAST(try_strptime(delistingDate, '%Y-%m-%d') AS DATE) END AS delisting_date
  FROM listing
)
SELECT symbol, name, status, ipo_date, delisting_date, count(ticker) AS n_days, min(date) AS first_date, arg_min(close, date) AS first_close,
       max(date) AS last_date, arg_max(close, date) AS last_close,
       CASE WHEN arg_min(close, date) <> 0 THEN arg_max(close, date) / arg_min(close, date) - 1 END AS growth
FROM l LEFT JOIN closes ON ticker = symbol AND (ipo_date IS NULL OR date >= ipo_date) AND (delisting_date IS NULL OR date <= delisting_date)
GROUP BY row, symbol, name, status, ipo_date, delisting_date
"""

# Joins every two securities on the days they share.
PRICE_PEERS_SQL = "WITH " + _SYMBOL_CLOSES + r""",
steps AS (
  SELECT ticker, date, lag(date) OVER w AS day_before, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS growth
  FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
pairs AS (
  SELECT a.ticker AS symbol, b.ticker AS peer, count(*) AS n_days, round(corr(a.growth, b.growth), 9) AS correlation
  FROM steps a JOIN steps b ON a.date = b.date AND a.day_before = b.day_before AND a.ticker <> b.ticker
  WHERE a.growth IS NOT NULL AND b.growth IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 60 AND min(a.growth) < max(a.growth) AND min(b.growth) < max(b.growth)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS rank, peer, correlation, n_days
FROM pairs QUALIFY rank <= 5
"""

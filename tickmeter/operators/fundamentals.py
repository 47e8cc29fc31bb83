"""Company fundamentals: statement and earnings merges, price growth, feature rows, drivers."""

from __future__ import annotations

from math import factorial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmeter.functions import finite, parse_decimal_text, parse_date, symbol_from_ticker
from tickmeter.operators.bars import resolve_repeats, tag_bars
from tickmeter.operators.versions import latest_versions

STATEMENT_KEYS = ["symbol", "statement", "period", "fiscalDateEnding", "item"]
EARNINGS_KEYS = ["symbol", "period", "fiscalDateEnding"]
EARNINGS_VALUES = ["reportedDate", "reportedEPS", "estimatedEPS", "surprise", "surprisePercentage"]


def latest_statements(financials: DataFrame) -> DataFrame:
    """Current value per (symbol, statement, period, fiscal date, item); later downloads win."""
    merged = latest_versions(financials, STATEMENT_KEYS, "retrieved_at", ["reportedCurrency", "value"])
    return merged.select("symbol", "statement", "period",
                         parse_date(F.col("fiscalDateEnding")).alias("fiscal_date"), "item",
                         F.col("reportedCurrency").alias("currency"),
                         parse_decimal_text(F.col("value")).alias("value"),
                         "retrieved_at", "n_versions")


def latest_earnings(earnings: DataFrame) -> DataFrame:
    """Current row per (symbol, period, fiscal date); later downloads win."""
    merged = latest_versions(earnings, EARNINGS_KEYS, "retrieved_at", EARNINGS_VALUES,
                             count_versions=None)
    return merged.select("symbol", "period", parse_date(F.col("fiscalDateEnding")).alias("fiscal_date"),
                         parse_date(F.col("reportedDate")).alias("reported_date"),
                         F.col("reportedEPS").alias("reported_eps"),
                         F.col("estimatedEPS").alias("estimated_eps"), "surprise",
                         F.col("surprisePercentage").alias("surprise_pct"), "retrieved_at")


# ---------------------------------------------------------------------------
# Price growth

HORIZONS = ["daily", "weekly", "monthly", "3_month", "6_month"]


def closing_bars(raw: DataFrame, as_of: str, by_symbol: bool = False) -> DataFrame:
    """(ticker, date, close) for days up to ``as_of`` with a finite close.

    Exact repeats count once; a day whose rows differ in any value is dropped.
    With ``by_symbol``, ``ABC`` and ``ABC.csv`` form one history, named ``ABC``.
    """
    tagged = tag_bars(raw).where(F.col("date").isNotNull()
                                 & (F.col("date") <= F.lit(as_of).cast("date"))
                                 & finite("close"))
    if by_symbol:
        tagged = tagged.withColumn("ticker", symbol_from_ticker("ticker"))
    kept = resolve_repeats(tagged, values=("open", "high", "low", "close", "volume"))
    return kept.where(F.col("ticker").isNotNull()).select("ticker", "date", "close")


def _period(horizon: str):
    d = F.col("date")
    return {
        "daily": d,
        "weekly": F.date_trunc("week", d).cast("date"),
        "monthly": F.trunc(d, "month"),
        "3_month": F.trunc(d, "quarter"),
        "6_month": F.make_date(F.year(d), F.when(F.month(d) <= 6, 1).otherwise(7), F.lit(1)),
    }[horizon]


def horizon_periods() -> Column:
    """Each horizon with the first day of the period that ``date`` falls in, as an array."""
    return F.array(*[F.struct(F.lit(h).alias("horizon"), _period(h).alias("period")) for h in HORIZONS])


def average_growth(closes: DataFrame) -> DataFrame:
    """Per ticker and horizon: mean simple growth between consecutive observed periods.

    A period's close is the close on its latest date; growth is
    close / previous close - 1, undefined after a zero close.  Rows are
    hash-partitioned by ticker once; the per-period aggregate, the lag window
    and the final mean then all reuse that partitioning.
    """
    by_ticker = closes.repartition("ticker")
    exploded = by_ticker.select("ticker", "date", "close", F.explode(horizon_periods()).alias("p")).select(
        "ticker", "date", "close", "p.horizon", "p.period")
    period_close = exploded.groupBy("ticker", "horizon", "period").agg(
        F.max_by("close", "date").alias("close"))
    prev = F.lag("close").over(Window.partitionBy("ticker", "horizon").orderBy("period"))
    growth = period_close.withColumn("growth", F.try_divide(F.col("close"), prev) - 1)
    growth = growth.withColumn("growth", F.when(prev != 0, F.col("growth")))
    return (growth.groupBy("ticker", "horizon")
            .agg(F.count("growth").alias("n_periods"), F.avg("growth").alias("avg_growth"))
            .where(F.col("n_periods") >= 1))


# ---------------------------------------------------------------------------
# Feature rows

STATEMENT_ITEMS = {"totalRevenue": "total_revenue", "netIncome": "net_income",
                   "totalAssets": "total_assets", "operatingCashflow": "operating_cashflow"}
FEATURES = ["total_revenue", "net_income", "total_assets", "operating_cashflow", "eps",
            "growth_daily", "growth_weekly", "growth_monthly", "growth_3_month", "growth_6_month"]


def _latest_by(df: DataFrame, keys: list[str], order: list[str], value: str,
               values_for_equality: list[str]) -> DataFrame:
    """Per key, ``value`` of the row greatest in ``order``; NULL when that position holds differing rows."""
    resolved = resolve_repeats(df, keys=tuple(keys) + tuple(order), values=tuple(values_for_equality))
    resolved = resolved.withColumn("_ok", F.lit(True))
    clashes = resolve_repeats(df, keys=tuple(keys) + tuple(order), values=tuple(values_for_equality),
                              conflicts=True).withColumn("_ok", F.lit(False))
    for v in values_for_equality:
        clashes = clashes.withColumn(v, F.lit(None).cast(df.schema[v].dataType))
    both = resolved.unionByName(clashes, allowMissingColumns=True)
    top = F.max_by(F.struct("_ok", value), F.struct(*order))
    return both.groupBy(*keys).agg(top.alias("_t")).select(
        *keys, F.when(F.col("_t._ok"), F.col(f"_t.{value}")).alias(value))


def statement_features(financials: DataFrame, as_of: str) -> DataFrame:
    """Per symbol: the quarterly values of the four statement items at their latest
    fiscal date on or before ``as_of`` (latest download within that date)."""
    rows = financials.where((F.col("period") == "quarterly")
                            & F.col("item").isin(*STATEMENT_ITEMS))
    rows = rows.withColumn("fiscal_date", parse_date(F.col("fiscalDateEnding")))
    rows = rows.where(F.col("fiscal_date") <= F.lit(as_of).cast("date"))
    latest = _latest_by(rows, ["symbol", "item"], ["fiscal_date", "retrieved_at"], "value",
                        ["value"])
    latest = latest.withColumn("num", parse_decimal_text(F.col("value")))
    return (latest.groupBy("symbol").pivot("item", list(STATEMENT_ITEMS)).agg(F.first("num"))
            .withColumnsRenamed(STATEMENT_ITEMS))


def eps_feature(earnings: DataFrame, as_of: str) -> DataFrame:
    """Per symbol: reported EPS of the latest quarterly row on or before ``as_of`` that has one."""
    rows = earnings.where((F.col("period") == "quarterly") & F.col("reportedEPS").isNotNull())
    rows = rows.withColumn("fiscal_date", parse_date(F.col("fiscalDateEnding")))
    rows = rows.where(F.col("fiscal_date") <= F.lit(as_of).cast("date"))
    latest = _latest_by(rows, ["symbol"], ["fiscal_date", "retrieved_at"], "reportedEPS",
                        ["reportedEPS"])
    return latest.withColumnRenamed("reportedEPS", "eps")


def fundamentals_features(raw_bars: DataFrame, financials: DataFrame, earnings: DataFrame,
                          as_of: str) -> DataFrame:
    """One row per security with a usable close: last close, statement items, EPS and growth.

    All inputs are first reduced to one row per security (or per security and
    horizon), so the joins are between tables that grow with the number of
    securities, not with rows.
    """
    closes = closing_bars(raw_bars, as_of, by_symbol=True)
    last = closes.groupBy("ticker").agg(F.max_by("close", "date").alias("last_close"))
    growth = (average_growth(closes).groupBy("ticker").pivot("horizon", HORIZONS)
              .agg(F.first("avg_growth"))
              .withColumnsRenamed({h: f"growth_{h}" for h in HORIZONS}))
    base = last.join(growth, "ticker", "left").withColumnRenamed("ticker", "symbol")
    out = (base.join(statement_features(financials, as_of), "symbol", "left")
           .join(eps_feature(earnings, as_of), "symbol", "left"))
    return out.select("symbol", "last_close", *FEATURES)


# ---------------------------------------------------------------------------
# Drivers of price

def covariances(rows: DataFrame, cols: list[str]) -> tuple[int, np.ndarray]:
    """Number of rows finite in all ``cols``, and their sample covariance matrix, from one aggregation."""
    complete = rows.where(_and([finite(c) for c in cols]))
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = complete.agg(F.count("*").alias("n"), *[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return row["n"], cov


def price_drivers(spark: SparkSession, features: DataFrame, label: str = "last_close",
                  feature_cols: list[str] = FEATURES, min_rows: int = 12) -> DataFrame:
    """Ordinary least squares of ``label`` on the features, ranked by standardised impact.

    Only the small covariance matrix is solved on the driver.
    std_coefficient = coefficient * sd(x) / sd(y).
    Fewer than ``min_rows`` complete rows, or exactly collinear features, give no rows.
    """
    schema = "feature string, coefficient double, std_coefficient double, rank int, n_rows bigint"
    p = len(feature_cols)
    n, cov = covariances(features, [*feature_cols, label])
    sd = np.sqrt(np.diag(cov))
    if n < min_rows or np.any(sd == 0):
        return spark.createDataFrame([], schema)
    corr = cov / np.outer(sd, sd)
    rxx = corr[:p, :p]
    if np.linalg.matrix_rank(rxx, tol=1e-10) < p:
        return spark.createDataFrame([], schema)
    std_coef = np.linalg.solve(rxx, corr[:p, p])
    coef = std_coef * sd[p] / sd[:p]
    order = sorted(range(p), key=lambda i: (-abs(std_coef[i]), feature_cols[i]))
    ranks = {i: r + 1 for r, i in enumerate(order)}
    rows = [(feature_cols[i], float(coef[i]), float(std_coef[i]), ranks[i], int(n)) for i in range(p)]
    return spark.createDataFrame(rows, schema)


def explained_shares(corr: np.ndarray) -> tuple[np.ndarray, float]:
    """Each feature's share of the explained variance of the last column, and their sum.

    ``corr`` is a correlation matrix.  A feature's share is what it adds to the explained variance when
    it joins those before it, averaged over all orders, so related features share what they explain
    together.  What all subsets explain follows from the matrix alone.
    """
    p = len(corr) - 1
    explained = np.zeros(1 << p)
    for subset in range(1, 1 << p):
        own = [i for i in range(p) if subset >> i & 1]
        known = corr[own, p]
        explained[subset] = known @ np.linalg.pinv(corr[np.ix_(own, own)], rcond=1e-10, hermitian=True) @ known
    subsets = np.arange(1 << p)
    sizes = np.array([int(s).bit_count() for s in subsets])
    weight = np.array([factorial(k) * factorial(p - k - 1) / factorial(p) for k in range(p)] + [0.0])[sizes]
    shares = np.array([(weight * (explained[subsets | 1 << i] - explained))[subsets >> i & 1 == 0].sum() for i in range(p)])
    return shares.clip(0), float(explained[-1])


def price_driver_shares(spark: SparkSession, panel: DataFrame, label: str = "last_close",
                        feature_cols: list[str] = FEATURES, min_rows: int = 12) -> DataFrame:
    """How much of the variance of ``label`` each feature explains; see :func:`explained_shares`.

    Work on the driver doubles with each feature and doesn't depend on the number of rows.  A constant
    feature has a share of 0.  Fewer than ``min_rows`` complete rows or a constant label give no rows.
    """
    n, cov = covariances(panel, [*feature_cols, label])
    sd = np.sqrt(np.diag(cov))
    schema = "feature string, share double, r_squared double, n_rows bigint"
    if n < min_rows or sd[-1] == 0:
        return spark.createDataFrame([], schema)
    scale = np.where(sd > 0, sd, 1.0)
    shares, total = explained_shares(cov / np.outer(scale, scale))
    shares = np.where(sd[:-1] > 0, shares, 0.0)
    return spark.createDataFrame([(f, float(s), total, n) for f, s in zip(feature_cols, shares, strict=True)], schema)


def _and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out

"""Securities that rise more often than chance allows, whatever the length of their history."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rise_counts(bars: DataFrame, col: str = "open") -> DataFrame:
    """Per ticker: ``n_days`` whose value and previous bar's value are both non-zero, and ``rises`` among them."""
    before = F.lag(col).over(Window.partitionBy("ticker").orderBy("date"))
    days = bars.withColumn("before", before).where((F.col("before") != 0) & (F.col(col) != 0))
    return days.groupBy("ticker").agg(F.count("*").alias("n_days"), F.count_if(F.col(col) > F.col("before")).alias("rises"))


def binomial_tail(n: int, least: int, rate: float) -> float:
    """Chance of at least ``least`` successes in ``n`` independent trials that succeed at ``rate`` each."""
    if least <= 0:
        return 1.0
    if rate <= 0 or rate >= 1:
        return float(rate >= 1)
    first = math.lgamma(n + 1) - math.lgamma(least + 1) - math.lgamma(n - least + 1) + least * math.log(rate) + (n - least) * math.log1p(-rate)
    k = np.arange(least, n)
    ratios = np.log((n - k) / (k + 1)) + math.log(rate) - math.log1p(-rate)
    return min(1.0, float(np.exp(first + np.concatenate([[0.0], np.cumsum(ratios)])).sum()))


def growth_rate_outliers(counts: DataFrame, level: float = 0.05) -> DataFrame:
    """Test each ticker's rises against the rate of all tickers, with the share of false finds held at ``level``.

    ``p_value`` is the binomial chance of so many rises.  ``q_value`` corrects it for testing every ticker
    (Benjamini and Hochberg's step-up rule).  Both depend on ``n_days`` and ``rises`` alone, so they are worked
    out once per such pair; the trading calendar bounds the number of pairs, however many tickers there are.
    """
    rate = counts.agg((F.sum("rises") / F.sum("n_days")).alias("base_rate"))
    pairs = counts.groupBy("n_days", "rises").agg(F.count("*").alias("tickers")).crossJoin(F.broadcast(rate))

    @F.pandas_udf("double")
    def chance(n_days: pd.Series, rises: pd.Series, base_rate: pd.Series) -> pd.Series:
        return pd.Series([binomial_tail(int(n), int(r), p) for n, r, p in zip(n_days, rises, base_rate, strict=True)], dtype="float64")

    tested = pairs.withColumn("p_value", chance("n_days", "rises", "base_rate"))
    below = Window.orderBy("p_value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    above = Window.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.partitionBy(F.lit(1))
    tested = tested.withColumn("own", F.col("p_value") * F.sum("tickers").over(everyone) / F.sum("tickers").over(below))
    tested = tested.withColumn("q_value", F.min("own").over(above)).drop("own", "tickers")
    return (counts.join(tested, ["n_days", "rises"])
            .select("ticker", "n_days", "rises", "base_rate", "p_value", "q_value", (F.col("q_value") <= level).alias("is_outlier")))

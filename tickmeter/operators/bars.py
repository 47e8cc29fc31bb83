"""Daily price bars: cleaning, row offsets, growth flags and outlier detection.

Bars arrive as rows of (source_file, timestamp, open, high, low, close, volume);
the security is the file name.  Every series operator numbers a ticker's rows
by date, oldest first, and offsets are in rows, not days.

Scale: the per-ticker window holds one security's cleaned history, which the
trading calendar bounds (about 260 rows a year), whatever the table size.
Repeated bars are collapsed by an aggregation with map-side combining before
any per-ticker shuffle, so a hot group of copies never reaches one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmeter.functions import increase_flag, outside_limits, parse_date, ticker_from_path

BAR_VALUES = ("open", "high", "low", "close", "volume")
RAW_BAR_COLUMNS = ("source_file", "timestamp") + BAR_VALUES
_DOUBLE_VALUES = ("open", "high", "low", "close")


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def tag_bars(raw: DataFrame, path_col: str = "source_file", time_col: str = "timestamp") -> DataFrame:
    """Add ``ticker`` (decoded last path segment) and ``date`` (yyyy-MM-dd, NULL if unparseable)."""
    return raw.withColumns({"ticker": ticker_from_path(F.col(path_col)),
                            "date": parse_date(F.col(time_col))})


def usable_bar(values=BAR_VALUES, raw_columns=RAW_BAR_COLUMNS) -> Column:
    """Predicate: a parsed date and no NULL (or NaN) in any raw column.

    A ticker that fails to decode is dropped after the dedupe aggregation, so the
    decoding runs once per row.
    """
    conds = [F.col("date").isNotNull()]
    conds += [F.col(c).isNotNull() for c in raw_columns]
    conds += [~F.isnan(F.col(c)) for c in values if c in _DOUBLE_VALUES]
    return _all(conds)


def resolve_repeats(rows: DataFrame, keys=("ticker", "date"), values=BAR_VALUES,
                    conflicts: bool = False) -> DataFrame:
    """Collapse exact repeats and drop keys whose rows disagree.

    One aggregation keyed by ``keys``: a key survives when every value column
    has a single distinct value (NULL counting as a value of its own).  With
    ``conflicts=True`` the disagreeing keys are returned instead, with their
    row counts.  Partial aggregation runs before the shuffle, so copies are
    merged map-side.
    """
    aggs = []
    for c in values:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    grouped = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *aggs)
    agree = _all([(F.col(f"_n_{c}") == 0)
                  | ((F.col(f"_n_{c}") == F.col("_n")) & (F.col(f"_min_{c}") == F.col(f"_max_{c}")))
                  for c in values])
    if conflicts:
        return grouped.where(~agree).select(*keys, F.col("_n").alias("n_rows"))
    return grouped.where(agree).select(*keys, *[F.col(f"_max_{c}").alias(c) for c in values])


def clean_bars(raw: DataFrame) -> DataFrame:
    """Bars keyed by (ticker, date): usable rows only, exact repeats once, disagreeing days dropped."""
    return resolve_repeats(tag_bars(raw).where(usable_bar())).where(F.col("ticker").isNotNull())


def by_ticker(bars: DataFrame) -> DataFrame:
    """Hash-partition by ticker once, so later windows and aggregates on ticker reuse it."""
    return bars.repartition("ticker")


def _series_window(key: str = "ticker", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def offset_value(bars: DataFrame, col: str = "open", rows: int = 14, direction: str = "forward",
                 out: str | None = None) -> DataFrame:
    """The value ``rows`` rows later (``forward``) or earlier (``backward``) in the same ticker."""
    _check_direction(direction)
    w = _series_window()
    other = F.lead(col, rows).over(w) if direction == "forward" else F.lag(col, rows).over(w)
    return bars.withColumn(out or f"{col}_{direction}_{rows}", other)


def _check_direction(direction: str) -> None:
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")


def price_change(bars: DataFrame, col: str = "open", rows: int = 14, direction: str = "forward",
                 out: str = "change", other_out: str | None = None) -> DataFrame:
    """Change over ``rows`` rows in price units.

    forward:  value[t + rows] - value[t]  (NULL for the newest ``rows`` rows)
    backward: value[t] - value[t - rows]  (NULL for the oldest ``rows`` rows)
    ``other_out`` also keeps the neighbour value under that name.
    """
    tmp = other_out or "_other"
    df = offset_value(bars, col, rows, direction, tmp)
    change = (F.col(tmp) - F.col(col)) if direction == "forward" else (F.col(col) - F.col(tmp))
    df = df.withColumn(out, change)
    return df if other_out else df.drop(tmp)


def with_group_limits(df: DataFrame, value: str = "change", key: str = "ticker", k: float = 3.0,
                      count_out: str | None = None) -> DataFrame:
    """Per-group mean and sample deviation of ``value`` with limits mean ± k·stddev.

    Computed as a window over the group, so it shares the series window's
    partitioning instead of an aggregate plus a join back.
    """
    w = Window.partitionBy(key)
    out = df.withColumns({"mean": F.avg(value).over(w), "stddev": F.stddev_samp(value).over(w)})
    if count_out:
        out = out.withColumn(count_out, F.count(value).over(w))
    return out.withColumns({"upper": F.col("mean") + F.lit(k) * F.col("stddev"),
                            "lower": F.col("mean") - F.lit(k) * F.col("stddev")})


def change_outliers(bars: DataFrame, col: str = "open", rows: int = 14, k: float = 3.0,
                    direction: str = "forward") -> DataFrame:
    """Bars whose ``rows``-row change lies strictly outside their ticker's mean ± k·stddev.

    Statistics cover the ticker's whole history, outliers included; tickers
    with fewer than two changes (NULL deviation) give no rows, and a value
    equal to a limit is not an outlier.
    """
    changed = price_change(bars, col=col, rows=rows, direction=direction)
    limited = with_group_limits(changed, "change", k=k)
    return (limited.where(F.col("stddev").isNotNull() & outside_limits("change", "lower", "upper"))
            .select("ticker", "date", col, "change", "mean", "stddev", "upper", "lower"))


def change_stats(bars: DataFrame, col: str = "open", rows: int = 14, k: float = 3.0,
                 direction: str = "forward") -> DataFrame:
    """Per ticker with at least two changes: n_changes, mean, sample stddev and the k-sigma limits."""
    changed = price_change(bars, col=col, rows=rows, direction=direction)
    stats = (changed.groupBy("ticker")
             .agg(F.count("change").alias("n_changes"), F.avg("change").alias("mean"),
                  F.stddev_samp("change").alias("stddev"))
             .where(F.col("n_changes") >= 2))
    return stats.withColumns({"upper": F.col("mean") + F.lit(k) * F.col("stddev"),
                              "lower": F.col("mean") - F.lit(k) * F.col("stddev")})


def growth_flags(bars: DataFrame, col: str = "open", direction: str = "forward",
                 out: str = "flag") -> DataFrame:
    """Day flag comparing each value with its neighbour row.

    forward:  1 when value[t] > value[t+1] — the next newer row is lower, so
              the flagged day is followed by a fall.  This is the established
              definition of a "growth day" in these analyses and is kept as is.
    backward: 1 when value[t] > value[t-1], a real day-over-day rise.
    Both neighbours must exist and be non-zero; otherwise 0.
    """
    beside = offset_value(bars, col, 1, direction, "_other")
    return beside.withColumn(out, increase_flag("_other", col)).drop("_other")


def growth_days(bars: DataFrame, col: str = "open", direction: str = "forward", max_total: int | None = None) -> DataFrame:
    """Per ticker: growth_days = sum of the day flag, n_rows = its bars.

    ``max_total`` keeps only tickers with strictly fewer growth days.
    """
    flagged = growth_flags(bars, col=col, direction=direction)
    totals = flagged.groupBy("ticker").agg(F.sum("flag").cast("bigint").alias("growth_days"),
                                           F.count(F.lit(1)).alias("n_rows"))
    return totals if max_total is None else totals.where(F.col("growth_days") < max_total)


def upper_outliers(totals: DataFrame, value: str = "growth_days", k: float = 3.0) -> DataFrame:
    """Rows whose ``value`` is strictly above the cross-row mean + k·(sample stddev).

    The one-row statistics are attached with a broadcast cross join, keeping
    the comparison lazy and distributed; fewer than two rows give no output.
    """
    stats = (totals.agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev"))
             .withColumn("upper", F.col("mean") + F.lit(k) * F.col("stddev")))
    return (totals.crossJoin(F.broadcast(stats))
            .where(F.col(value) > F.col("upper")))


def top_by(totals: DataFrame, value: str = "growth_days", key: str = "ticker", n: int = 20) -> DataFrame:
    """The ``n`` rows with the largest ``value`` (ties by ``key`` ascending), ranked from 1."""
    top = totals.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc()))
    return top.select(rank.alias("rank"), key, value)

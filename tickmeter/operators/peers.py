"""Securities whose daily price growth moves together, found by products of matrix blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Securities a block, and days held in memory as one dense strip.
BLOCK_SYMBOLS, STRIP_DAYS = 256, 4_096
PEERS, LEAST_DAYS = 5, 60


def growth_series(closes: DataFrame) -> DataFrame:
    """One row per ticker: its growth values, and for each a number for the pair of its day and the day before."""
    w = Window.partitionBy("ticker").orderBy("date")
    before, day = F.lag("close").over(w), F.lag("date").over(w)
    key = F.unix_date("date").cast("long") * (1 << 32) + F.unix_date(day)
    steps = closes.select("ticker", key.alias("day"), F.when(before != 0, F.col("close") / before - 1).alias("growth"))
    return (steps.where("growth is not null AND day is not null")
            .groupBy("ticker").agg(F.collect_list(F.struct("day", "growth")).alias("steps"))
            .where(F.size("steps") >= LEAST_DAYS)
            .select("ticker", F.col("steps.day").alias("days"), F.col("steps.growth").alias("growths")))


class _Block:
    """Series of one block in order of ticker, with their steps in order of day."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("ticker").combine_chunks()
        self.tickers = table.column("ticker").to_pylist()
        sizes = table.column("days").combine_chunks().value_lengths().to_numpy()
        days = table.column("days").combine_chunks().flatten().to_numpy()
        order = np.argsort(days, kind="stable")
        self.days = days[order]
        self.owners = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.growths = table.column("growths").combine_chunks().flatten().to_numpy()[order]

    def strip(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which series have a growth on each of the sorted ``days``, and the growth, 0 where there is none."""
        own = slice(np.searchsorted(self.days, days[0]), np.searchsorted(self.days, days[-1], side="right"))
        at = np.minimum(np.searchsorted(days, self.days[own]), len(days) - 1)
        same = days[at] == self.days[own]
        place = at[same], self.owners[own][same]
        there, growth = np.zeros((2, len(days), len(self.tickers)))
        there[place], growth[place] = 1, self.growths[own][same]
        return there, growth

    def series(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        own = self.owners == k
        return self.days[own], self.growths[own]


def correlate(a: _Block, b: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of shared days of every series of ``a`` with every one of ``b``.

    NaN where they share too few days or one of them is constant over these.
    """
    n, sum_a, sum_b, square_a, square_b, product = np.zeros((6, len(a.tickers), len(b.tickers)))
    shared = np.intersect1d(a.days, b.days)
    for start in range(0, len(shared), STRIP_DAYS):
        days = shared[start:start + STRIP_DAYS]
        (in_a, x), (in_b, y) = a.strip(days), b.strip(days)
        n += in_a.T @ in_b
        sum_a += x.T @ in_b
        sum_b += in_a.T @ y
        square_a += (x * x).T @ in_b
        square_b += in_a.T @ (y * y)
        product += x.T @ y
    spread_a, spread_b = n * square_a - sum_a**2, n * square_b - sum_b**2
    enough = (n >= LEAST_DAYS) & (square_a > 0) & (square_b > 0)
    with np.errstate(all="ignore"):
        r = np.where(enough, (n * product - sum_a * sum_b) / np.sqrt(spread_a * spread_b), np.nan)
    # Sums can't tell a constant from a tiny spread, so such pairs are worked out from their values.
    for i, j in np.argwhere(enough & ((spread_a <= 1e-7 * n * square_a) | (spread_b <= 1e-7 * n * square_b))):
        (days_a, x), (days_b, y) = a.series(i), b.series(j)
        _, at_a, at_b = np.intersect1d(days_a, days_b, return_indices=True)
        x, y = x[at_a], y[at_b]
        r[i, j] = np.nan
        if np.ptp(x) > 0 and np.ptp(y) > 0:
            x, y = x - x.mean(), y - y.mean()
            r[i, j] = x @ y / np.sqrt((x @ x) * (y @ y))
    return np.round(np.clip(r, -1, 1), 9), n.astype(np.int64)


def _best(own: list[str], others: list[str], r: np.ndarray, n: np.ndarray) -> pa.Table:
    """The best peers of each series among ``others``, which are sorted, so that ties go to the first."""
    order = np.argsort(-r, axis=1, kind="stable")[:, :PEERS]
    rows = np.repeat(np.arange(len(own)), order.shape[1])
    columns = order.ravel()
    found = ~np.isnan(r[rows, columns])
    rows, columns = rows[found], columns[found]
    return pa.table({"symbol": pa.array([own[k] for k in rows], pa.string()), "peer": pa.array([others[k] for k in columns], pa.string()),
                     "correlation": pa.array(r[rows, columns], pa.float64()), "n_days": pa.array(n[rows, columns], pa.int64())})


def _compare(table: pa.Table) -> pa.Table:
    blocks = np.unique(table.column("block").to_numpy())
    first = _Block(table.filter(pc.equal(table.column("block"), blocks[0])))
    if table.column("low")[0] == table.column("high")[0]:
        r, n = correlate(first, first)
        np.fill_diagonal(r, np.nan)
        return _best(first.tickers, first.tickers, r, n)
    if len(blocks) == 1:
        return _best([], [], np.zeros((0, 0)), np.zeros((0, 0), dtype=np.int64))
    second = _Block(table.filter(pc.equal(table.column("block"), blocks[1])))
    r, n = correlate(first, second)
    return pa.concat_tables([_best(first.tickers, second.tickers, r, n), _best(second.tickers, first.tickers, r.T, n.T)])


def price_peers(closes: DataFrame, securities: int) -> DataFrame:
    """Per ticker, the others whose growth correlates most with its own over the days they share.

    ``closes`` has one row per ``ticker`` and ``date``.  Tickers are dealt into
    blocks and every two blocks meet in one task, so each pair is compared once
    and a task's memory doesn't depend on how many tickers there are.
    ``securities``, about how many there are, sets the number of blocks.
    """
    blocks = max(1, -(-securities // BLOCK_SYMBOLS))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (growth_series(closes).withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
             .select("*", other.alias("other"))
             .select("ticker", "days", "growths", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    best = dealt.groupBy("low", "high").applyInArrow(_compare, "symbol string, peer string, correlation double, n_days long")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("rank", rank).where(F.col("rank") <= PEERS).select("symbol", "rank", "peer", "correlation", "n_days")

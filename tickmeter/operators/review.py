"""Context of flagged price changes: was it a correction, sudden growth or drop, or an event?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmeter.functions import parse_date, symbol_from_ticker
from tickmeter.operators.bars import with_group_limits


def outlier_context(bars: DataFrame, earnings: DataFrame, listing: DataFrame, rows: int = 14,
                    k: float = 3.0, lead_days: int = 7) -> DataFrame:
    """Each forward-change outlier with what surrounded it.

    For the flagged bar at t the change runs from t to t + ``rows``.  Context:

    * ``prior_change`` – open[t] − open[t − rows], the move that came before;
    * ``earnings_date`` – the first earnings report dated from ``lead_days``
      before t up to the end of the change window (``n_reports`` counts them);
    * ``delisting_date`` – the first delisting of the symbol inside that window; a symbol can
      have several, as issuers reuse symbols.

    ``context`` is 'event' when a report or delisting falls in the window,
    'correction' when the change reverses a prior move at least half its size,
    otherwise 'sudden_growth' or 'sudden_drop'.  The per-ticker window is the
    same one that finds the outliers; reports and listings join on the symbol.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    moved = bars.withColumns({"change": F.lead("open", rows).over(w) - F.col("open"),
                              "prior_change": F.col("open") - F.lag("open", rows).over(w),
                              "window_end": F.lead("date", rows).over(w)})
    flagged = (with_group_limits(moved, "change", k=k)
               .where(F.col("stddev").isNotNull()
                      & ((F.col("change") > F.col("upper")) | (F.col("change") < F.col("lower"))))
               .withColumn("symbol", symbol_from_ticker(F.col("ticker"))))
    reports = (earnings.select("symbol", parse_date(F.col("reportedDate")).alias("report_date"))
               .where(F.col("report_date").isNotNull()).distinct())
    starts = F.date_sub(F.col("date"), lead_days)
    with_reports = (flagged.join(reports, "symbol", "left")
                    .withColumn("report_date", F.when(F.col("report_date").between(starts, F.col("window_end")),
                                                      F.col("report_date"))))
    keys = ["ticker", "date"]
    agg = with_reports.groupBy(*keys).agg(
        F.first("symbol").alias("symbol"), F.first("open").alias("open"), F.first("change").alias("change"),
        F.first("prior_change").alias("prior_change"), F.first("window_end").alias("window_end"),
        F.first("mean").alias("mean"), F.first("stddev").alias("stddev"),
        F.min("report_date").alias("earnings_date"), F.count("report_date").alias("n_reports"))
    delistings = (listing.where(F.lower(F.trim(F.col("status"))) == "delisted")
                  .select("symbol", parse_date(F.col("delistingDate")).alias("delisting_date"))
                  .where(F.col("delisting_date").isNotNull())
                  .groupBy("symbol").agg(F.collect_set("delisting_date").alias("delistings")))
    inside = F.filter("delistings", lambda day: day.between(starts, F.coalesce(F.col("window_end"), day)))
    out = agg.join(delistings, "symbol", "left").withColumn("delisting_date", F.array_min(inside))
    reverses = (F.col("prior_change").isNotNull() & (F.signum("prior_change") == -F.signum("change"))
                & (F.abs("prior_change") >= F.abs("change") / 2))
    context = (F.when(F.col("earnings_date").isNotNull() | F.col("delisting_date").isNotNull(), F.lit("event"))
               .when(reverses, F.lit("correction"))
               .when(F.col("change") > 0, F.lit("sudden_growth"))
               .otherwise(F.lit("sudden_drop")))
    return out.select("ticker", "date", "open", "change", "prior_change", "window_end", "mean", "stddev",
                      "earnings_date", "n_reports", "delisting_date", context.alias("context"))

"""Prices against other calendars: missing trading days and moves around earnings reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmeter.functions import parse_date, symbol_from_ticker
from tickmeter.operators.bars import resolve_repeats, tag_bars, usable_bar


def symbol_bars(raw: DataFrame) -> DataFrame:
    """Clean bars per symbol and date; all files of one symbol form one history."""
    tagged = tag_bars(raw).where(usable_bar()).withColumn("symbol", symbol_from_ticker("ticker"))
    return resolve_repeats(tagged, keys=("symbol", "date")).where(F.col("symbol").isNotNull())


def price_gap_days(bars: DataFrame, listing: DataFrame, calendar: DataFrame, as_of: str) -> DataFrame:
    """Per symbol, the trading days without a bar, apart from the days after its delisting.

    Trading days are numbered once, so each count is a difference of two numbers.  A delisting
    before the last bar belongs to an earlier issuer of the symbol and doesn't count.
    """
    end = F.lit(as_of).cast("date")
    trading = calendar.select(parse_date("calendar_date").alias("date"), F.col("session").isin("full", "half").alias("open"))
    trading = trading.where((F.col("date") <= end) & F.col("open")).select("date", F.lit(1).alias("trading"))
    spans = (bars.where(F.col("date") <= end).join(trading, "date", "left").groupBy("symbol")
             .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("trading").alias("seen"),
                  F.min_by("trading", "date").alias("first_trading")))
    delistings = (listing.where(F.lower(F.trim("status")) == "delisted")
                  .select("symbol", parse_date("delistingDate").alias("day")).where(F.col("day") <= end)
                  .groupBy("symbol").agg(F.collect_set("day").alias("days")))
    spans = (spans.join(delistings, "symbol", "left")
             .withColumn("delisted_on", F.array_min(F.filter("days", lambda day: day >= F.col("last_date"))))
             .withColumn("until", F.coalesce("delisted_on", end)))
    wanted = (spans.select(F.explode(F.array("first_date", "until", end)).alias("date")).distinct()
              .withColumn("trading", F.lit(0)))
    # One row per day of the calendar, however many symbols there are.
    numbers = (trading.unionByName(wanted).groupBy("date").agg(F.max("trading").alias("trading"))
               .select("date", F.sum("trading").over(Window.orderBy("date")).alias("number")))
    for name, day in (("n_first", F.col("first_date")), ("n_until", F.col("until")), ("n_end", end)):
        spans = (spans.withColumn("_day", day)
                 .join(numbers.select(F.col("date").alias("_day"), F.col("number").alias(name)), "_day").drop("_day"))
    later = F.col("seen") - F.coalesce("first_trading", F.lit(0))
    return spans.select("symbol", "first_date", "last_date", "delisted_on",
                        (F.col("n_until") - F.col("n_first") - later).alias("missing_days"),
                        (F.col("n_end") - F.col("n_until")).alias("delisted_days"))


def earnings_reactions(reports: DataFrame, closes: DataFrame) -> DataFrame:
    """Per report, the last close before its day, the first close after it, and the growth between them.

    Reports (symbol, fiscal_date, reported_date, surprise_pct) and closes (symbol, date, close) are
    sorted together per symbol, so each close is read once however many reports there are.
    """
    price = F.struct("date", "close")
    both = (closes.select("symbol", F.unix_date("date").alias("day"), price.alias("price"))
            .unionByName(reports.select("symbol", F.unix_date("reported_date").alias("day"),
                                        F.struct("fiscal_date", "reported_date", "surprise_pct").alias("report")),
                         allowMissingColumns=True))
    per_symbol = Window.partitionBy("symbol")
    before = per_symbol.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    after = per_symbol.orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumns({"before": F.last("price", ignorenulls=True).over(before),
                              "after": F.last("price", ignorenulls=True).over(after)})
    growth = F.when(F.col("before.close") != 0, F.col("after.close") / F.col("before.close") - 1)
    return found.where("report IS NOT NULL").select(
        "symbol", "report.fiscal_date", "report.reported_date", "report.surprise_pct",
        F.col("before.date").alias("date_before"), F.col("before.close").alias("close_before"),
        F.col("after.date").alias("date_after"), F.col("after.close").alias("close_after"), growth.alias("reaction"))

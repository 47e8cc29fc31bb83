"""Securities over time: each quarter's price, growth and company report as they were known then.

A row only uses bars up to its own date and reports that came out before it, so
later bars, late reports and restatements never change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmeter.functions import parse_date, parse_decimal_text
from tickmeter.operators.fundamentals import FEATURES, HORIZONS, STATEMENT_ITEMS, horizon_periods

PANEL_COLUMNS = ["symbol", "quarter", "date", "last_close", "fiscal_date", "reported_date", *FEATURES]


def quarterly_prices(closes: DataFrame) -> DataFrame:
    """Per ticker and quarter with a close: its latest date, the close then, and the average growths up to then.

    A horizon's periods are first cut at the ends of quarters.  Going through the pieces in order, growth to
    an unfinished period counts for its own quarter only; a later piece of the same period replaces it.
    """
    quarter = F.trunc("date", "quarter").alias("quarter")
    pieces = (closes.select("ticker", "date", "close", quarter, F.explode(horizon_periods()).alias("p"))
              .groupBy("ticker", "p.horizon", "p.period", "quarter")
              .agg(F.max("date").alias("date"), F.max_by("close", "date").alias("close")))
    order = Window.partitionBy("ticker", "horizon").orderBy("period", "quarter")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumns({"finished": ~F.lead("period").over(order).eqNullSafe(F.col("period")),
                                 "newest": ~F.lead("quarter").over(order).eqNullSafe(F.col("quarter"))})
    before = F.last(F.when(F.col("finished"), F.col("close")), ignorenulls=True).over(earlier)
    pieces = pieces.withColumn("before", before).withColumn(
        "growth", F.when(F.col("before") != 0, F.col("close") / F.col("before") - 1))
    done = F.when(F.col("finished"), F.col("growth"))
    total = F.coalesce(F.sum(done).over(earlier), F.lit(0.0)) + F.coalesce("growth", F.lit(0.0))
    number = F.count(done).over(earlier) + F.col("growth").isNotNull().cast("int")
    average = pieces.withColumn("average", F.try_divide(total, number)).where("newest")
    of = lambda horizon, value: F.max(F.when(F.col("horizon") == horizon, F.col(value)))
    return average.groupBy("ticker", "quarter").agg(
        of("daily", "date").alias("date"), of("daily", "close").alias("last_close"),
        *[of(h, "average").alias(f"growth_{h}") for h in HORIZONS])


def _only_value(column: str) -> Column:
    """A group's value if all its rows agree, NULL counting as a value, else NULL."""
    agree = (F.count(column) == F.count("*")) & (F.min(column) == F.max(column))
    return F.when(agree, F.max(column))


def first_reports(financials: DataFrame, earnings: DataFrame) -> DataFrame:
    """Quarterly reports as first downloaded: fiscal and report date, earnings per share and four statement items."""
    def first(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
        rows = rows.where("period = 'quarterly'").withColumn("fiscal_date", parse_date("fiscalDateEnding")).where("fiscal_date IS NOT NULL")
        per_download = rows.groupBy(*keys, "retrieved_at").agg(*[_only_value(v).alias(v) for v in values])
        return per_download.groupBy(*keys).agg(F.min_by(F.struct(*values), "retrieved_at").alias("v")).select(*keys, "v.*")

    reports = first(earnings, ["symbol", "fiscal_date"], ["reportedDate", "reportedEPS"])
    items = first(financials.where(F.col("item").isin(*STATEMENT_ITEMS)), ["symbol", "fiscal_date", "item"], ["value"])
    wide = items.groupBy("symbol", "fiscal_date").agg(
        *[F.max(F.when(F.col("item") == item, parse_decimal_text("value"))).alias(name) for item, name in STATEMENT_ITEMS.items()])
    return (reports.select("symbol", "fiscal_date", parse_date("reportedDate").alias("reported_date"), F.col("reportedEPS").alias("eps"))
            .where("reported_date IS NOT NULL").join(wide, ["symbol", "fiscal_date"], "left"))


def fundamentals_panel(closes: DataFrame, financials: DataFrame, earnings: DataFrame) -> DataFrame:
    """One row per symbol and quarter with a close; see :func:`quarterly_prices` and :func:`first_reports`.

    A row shows the report of the latest fiscal date among those that came out before the row's date.
    Values that this report lacks are NULL.  Prices and reports are sorted together per symbol,
    so the as-of match needs no join of all reports with all quarters.
    """
    prices = quarterly_prices(closes).withColumnRenamed("ticker", "symbol")
    report = ["fiscal_date", "reported_date", "eps", *STATEMENT_ITEMS.values()]
    both = (prices.select("symbol", F.unix_date("date").alias("day"), F.struct(*[c for c in prices.columns if c != "symbol"]).alias("price"))
            .unionByName(first_reports(financials, earnings).select(
                "symbol", F.unix_date("reported_date").alias("day"), F.struct(*report).alias("report")), allowMissingColumns=True))
    known = Window.partitionBy("symbol").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    return (both.withColumn("report", F.max_by("report", "report.fiscal_date").over(known)).where("price IS NOT NULL")
            .select("symbol", "price.*", "report.*").select(*PANEL_COLUMNS))

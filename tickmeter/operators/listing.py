"""Listing snapshot: symbols and delisted securities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmeter.functions import parse_date


def first_field(listing: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """The symbol of every listing row, exactly as given; repeated symbols stay repeated."""
    return listing.select(F.col(symbol_col).alias("symbol"))


def delisted_as_of(listing: DataFrame, as_of: str) -> DataFrame:
    """Listing rows delisted on or before ``as_of``, with both dates parsed.

    Status is compared trimmed and case-insensitively; a delisting date that
    does not parse (including the text 'null') never qualifies.
    """
    delisting = parse_date(F.col("delistingDate"))
    kept = listing.where((F.lower(F.trim(F.col("status"))) == "delisted")
                         & (delisting <= F.lit(as_of).cast("date")))
    return kept.select("symbol", "name", "exchange", "assetType",
                       parse_date(F.col("ipoDate")).alias("ipoDate"),
                       parse_date(F.col("delistingDate")).alias("delistingDate"))


def issuer_growth(listing: DataFrame, closes: DataFrame) -> DataFrame:
    """Each listing row with the growth of its symbol's closes between its own listing and delisting.

    A missing date leaves its side open.  Securities that used the same symbol at
    other times don't count.  Rows without closes stay, with 0 days.
    """
    period = ["symbol", "ipo_date", "delisting_date"]
    issuers = listing.select("symbol", "name", "status", parse_date(F.col("ipoDate")).alias("ipo_date"),
                             parse_date(F.col("delistingDate")).alias("delisting_date"))
    within = ((F.col("ticker") == F.col("symbol")) & (F.coalesce(F.col("date") >= F.col("ipo_date"), F.lit(True)))
              & (F.coalesce(F.col("date") <= F.col("delisting_date"), F.lit(True))))
    found = (closes.join(issuers.select(period).distinct(), within).groupBy(period)
             .agg(F.count("*").alias("n_days"), F.min("date").alias("first_date"), F.min_by("close", "date").alias("first_close"),
                  F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close")).alias("f"))
    same = [F.col(f"i.{c}").eqNullSafe(F.col(f"f.{c}")) for c in period]
    growth = F.when(F.col("first_close") != 0, F.col("last_close") / F.col("first_close") - 1)
    return issuers.alias("i").join(found, same, "left").select(
        "i.*", F.coalesce("n_days", F.lit(0)).alias("n_days"), "first_date", "first_close", "last_date", "last_close", growth.alias("growth"))

"""Listing analyses: symbols, delisted securities and the delisted-symbol export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmeter.operators import listing as L
from tickmeter.sources import load_table

AS_OF = "2021-03-05"


def listing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first field of every listing row."""
    return L.first_field(load_table(spark, data_dir, "listing"))


def delisted_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Securities delisted on or before 2021-03-05."""
    return L.delisted_as_of(load_table(spark, data_dir, "listing"), AS_OF)


def delisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols of the securities delisted on or before 2021-03-05."""
    return delisted_as_of(spark, data_dir).select("symbol")


LISTING_SYMBOLS_SQL = "SELECT symbol FROM listing"

DELISTED_AS_OF_SQL = r"""
SELECT symbol, name, exchange, assetType,
       CASE WHEN regexp_matches(ipoDate, '^\d{4}-\d{2}-\d{2}$')
            THEN CAST(try_strptime(ipoDate, '%Y-%m-%d') AS DATE) END AS ipoDate,
       CASE WHEN regexp_matches(delistingDate, '^\d{4}-\d{2}-\d{2}$')
            THEN CAST(try_strptime(delistingDate, '%Y-%m-%d') AS DATE) END AS delistingDate
FROM listing
WHERE lower(trim(status)) = 'delisted'
  AND regexp_matches(delistingDate, '^\d{4}-\d{2}-\d{2}$')
  AND CAST(try_strptime(delistingDate, '%Y-%m-%d') AS DATE) <= DATE '2021-03-05'
"""

DELISTED_SYMBOLS_SQL = "SELECT symbol FROM (" + DELISTED_AS_OF_SQL + ")"

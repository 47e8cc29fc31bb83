"""Profiles of the raw tables, made before any of them is used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tickmeter.operators.profile import column_profile as profile
from tickmeter.schemas import LEGACY_TRIP_SCHEMA, LISTING_SCHEMA, PRICE_FILE_SCHEMA, TRIP_SCHEMA
from tickmeter.sources import load_table

RAW_TABLES = {
    "trips": TRIP_SCHEMA.fields,
    "legacy_trips": LEGACY_TRIP_SCHEMA.fields,
    "price_bars": [StructField("source_file", StringType()), *PRICE_FILE_SCHEMA.fields],
    "listing": LISTING_SCHEMA.fields,
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, moments, exact quartiles and text extremes of every column of the trip, price and listing tables."""
    tables = [profile(load_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in RAW_TABLES]
    return reduce(DataFrame.unionAll, tables)


def _column_sql(table: str, column: StructField) -> str:
    """The profile of one column as a DuckDB statement."""
    head = f"SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(v) AS n_values, count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct"
    if isinstance(column.dataType, StringType):
        nothing = ", ".join(f"NULL::DOUBLE AS {c}" for c in ("mean", "stddev", "min", "p25", "p50", "p75", "max"))
        return f"{head}, {nothing}, min(v) AS min_text, max(v) AS max_text FROM (SELECT {column.name} AS v FROM {table})"
    quartiles = ", ".join(f"quantile_disc(v, {p / 100}) AS p{p}" for p in (25, 50, 75))
    return (f"{head}, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, {quartiles}, max(v) AS max, NULL::VARCHAR AS min_text, "
            f"NULL::VARCHAR AS max_text FROM (SELECT CASE WHEN NOT isnan({column.name}::DOUBLE) THEN {column.name}::DOUBLE END AS v FROM {table})")


COLUMN_PROFILE_SQL = "\nUNION ALL ".join(_column_sql(table, column) for table, columns in RAW_TABLES.items() for column in columns)

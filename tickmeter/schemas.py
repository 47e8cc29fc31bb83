"""Declared schemas of the input layouts.

CSV schemas bind by position: Spark ignores header names when a schema is
given, so column order here is the order of fields in the files.
"""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# Yellow-cab trip files: 18 columns, pickup and drop-off as text.
TRIP_SCHEMA = _fields([
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", StringType()),
    ("tpep_dropoff_datetime", StringType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("RateCodeID", IntegerType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
])

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

TRIP_MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                      "improvement_surcharge", "total_amount", "congestion_surcharge"]

TRIP_NUMERIC_COLUMNS = ["VendorID", "passenger_count", "trip_distance", "RateCodeID",
                        "PULocationID", "DOLocationID", "payment_type"] + TRIP_MONEY_COLUMNS

# Older trip layout: money kept as text ("$1,234.50"), previous drop-off of the shift.
LEGACY_TRIP_SCHEMA = _fields([
    ("pickup_datetime", StringType()),
    ("dropoff_datetime", StringType()),
    ("pu_loc_id", IntegerType()),
    ("do_loc_id", IntegerType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", StringType()),
    ("tip_amount", StringType()),
    ("total_amount", StringType()),
    ("last_dropoff_datetime", StringType()),
    ("last_do_loc_id", IntegerType()),
])

# One daily-bar file per security; the symbol is only in the file name.
PRICE_FILE_SCHEMA = _fields([
    ("timestamp", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
])

# Sunrise/sunset calendar: date as MM/dd/yyyy, clock times as H:MM:SS text.
SUN_SCHEMA = _fields([
    ("Date", StringType()),
    ("Sunrise", StringType()),
    ("Sunset", StringType()),
])

LISTING_SCHEMA = _fields([
    ("symbol", StringType()),
    ("name", StringType()),
    ("exchange", StringType()),
    ("assetType", StringType()),
    ("ipoDate", StringType()),
    ("delistingDate", StringType()),
    ("status", StringType()),
])

"""Readers and writers: CSV layouts, file names as symbols, exports and batch jobs over files."""

from __future__ import annotations

import gzip
import os

import pytest

from tests.compare import assert_same_rows
from tickmeter.functions import clock_seconds
from tickmeter.sources import (list_files, read_legacy_trips, read_listing, read_price_files, read_raw_csv,
                               read_sun_times, read_trips, read_trips_by_header, write_headerless_csv)

TRIP_HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RateCodeID,"
               "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
               "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_trip_schema_binds_by_position(spark, scratch):
    # made-up rows: a full row, a short row, a long row, and text in an integer field
    full = "1,2019-01-01 00:10:00,2019-01-01 00:20:00,1,1.5,1,N,10,20,1,7.0,0.5,0.5,1.0,0.0,0.3,9.3,2.5"
    rows = [full, "2,2019-01-02 08:00:00,2019-01-02 08:05:00,2", full + ",extra,fields", full.replace("1,2019", "x,2019", 1)]
    _write(f"{scratch}/trips/jan.csv", TRIP_HEADER + "\n" + "\n".join(rows) + "\n")
    got = read_trips(spark, f"{scratch}/trips").collect()
    assert len(got) == 4
    short = [r for r in got if r.VendorID == 2][0]
    assert short.passenger_count == 2 and short.trip_distance is None and short.congestion_surcharge is None
    assert sum(1 for r in got if r.VendorID is None) == 1
    assert sum(1 for r in got if r.congestion_surcharge == 2.5) == 3


def test_trip_columns_are_matched_by_header(spark, scratch):
    """Made-up files: other order, other names, a missing and an unknown column, compressed, empty, odd file names."""
    full = "1,2019-01-01 00:10:00,2019-01-01 00:20:00,1,1.5,1,N,10,20,1,7.0,0.5,0.5,1.0,0.0,0.3,9.3,2.5"
    fields, names = full.split(","), TRIP_HEADER.split(",")
    back = [n.upper() for n in reversed(names[:-1])]
    back[back.index("PULOCATIONID")] = ' "Pickup Zone "'
    _write(f"{scratch}/trips/a.csv", f"{TRIP_HEADER}\n{full}\n{full}\n")
    _write(f"{scratch}/trips/b [1] x.csv", "\ufeff" + ",".join(["note", *back]) + "\n" + ",".join(['"a, ""b"" c"', *reversed(fields[:-1])]) + "\n")
    _write(f"{scratch}/trips/empty.csv", "")
    with gzip.open(f"{scratch}/trips/c.csv.gz", "wt") as out:
        out.write("total_amount,Total_Amount\n4.5,9\n")
    got = read_trips_by_header(spark, f"{scratch}/trips", {"pickup zone": "PULocationID"})
    assert got.columns == names
    rows = sorted(got.collect(), key=lambda r: (r.total_amount, r.congestion_surcharge is None))
    assert [r.total_amount for r in rows] == [4.5, 9.3, 9.3, 9.3] and rows[0].VendorID is None
    assert rows[1] == rows[2] and rows[1].PULocationID == 10
    assert rows[3][:-1] == rows[1][:-1] and rows[3].congestion_surcharge is None
    _write(f"{scratch}/none/empty.csv", "")
    assert read_trips_by_header(spark, f"{scratch}/none").isEmpty()


def test_older_trips_and_raw_columns(spark, scratch):
    _write(f"{scratch}/old.csv", "pickup_datetime,dropoff_datetime,pu,do,n,miles,fare,tip,total,last,last_do\n"
                                 '2019-01-01 00:10:00,2019-01-01 00:20:00,1,2,,1.5,"$1,234.50",n/a,$7.00,,\n')
    row = read_legacy_trips(spark, f"{scratch}/old.csv").first()
    assert (row.pu_loc_id, row.passenger_count, row.trip_distance, row.fare_amount, row.last_do_loc_id) == (1, None, 1.5, "$1,234.50", None)
    assert set(dict(read_raw_csv(spark, f"{scratch}/old.csv").dtypes).values()) == {"string"}
    assert dict(read_raw_csv(spark, f"{scratch}/old.csv", infer_schema=True).dtypes)["miles"] == "double"


def test_price_file_names_become_tickers(spark, scratch):
    names = ["F", "ABC.csv", "A B", "A+B", "BRK-W"]
    for n in names:
        _write(f"{scratch}/daily/{n}", "timestamp,open,high,low,close,volume\n2021-03-04,1.0,2.0,0.5,1.5,100\n")
    from pyspark.sql import functions as F
    from tickmeter.functions import ticker_from_path
    for infer in (False, True):
        df = read_price_files(spark, f"{scratch}/daily", infer_schema=infer)
        tickers = sorted(r.t for r in df.select(ticker_from_path("source_file").alias("t")).collect())
        assert tickers == sorted(names)
        assert dict(df.dtypes)["volume"] == "bigint" and dict(df.dtypes)["timestamp"] == "string"
        assert {r.timestamp for r in df.collect()} == {"2021-03-04"}


def test_listing_quoting_survives(spark, scratch):
    # made-up listing rows with a comma and a quote inside fields, and a repeated symbol
    text = ('symbol,name,exchange,assetType,ipoDate,delistingDate,status\n'
            '"AB,C","Acme, Inc.",NYSE,Stock,2010-01-01,2019-05-01,Delisted\n'
            'Q,"The ""Q"" Fund",NYSE,ETF,2011-01-01,null,Active\n'
            'Q,Old Q,NYSE,Stock,2001-01-01,2005-01-01,Delisted\n')
    _write(f"{scratch}/listing/listing.csv", text)
    df = read_listing(spark, f"{scratch}/listing")
    assert sorted(r.symbol for r in df.collect()) == ["AB,C", "Q", "Q"]
    from tickmeter.operators.listing import delisted_as_of
    out = f"{scratch}/export"
    write_headerless_csv(delisted_as_of(df, "2021-03-05").select("symbol"), out)
    write_headerless_csv(delisted_as_of(df, "2021-03-05").select("symbol"), out)
    back = spark.read.schema("symbol string").option("header", "false").csv(out)
    assert sorted(r.symbol for r in back.collect()) == ["AB,C", "Q"]


def test_sun_calendar_with_and_without_header(spark, scratch):
    body = "01/01/2019,07:20:00,16:40:00\n01/02/2019,6:56:38,16:41:00\n"
    _write(f"{scratch}/plain/sun.csv", body)
    _write(f"{scratch}/headed/sun.csv", "Date,Sunrise,Sunset\n" + body)
    from tickmeter.operators.daylight import load_sun_days
    plain = load_sun_days(read_sun_times(spark, f"{scratch}/plain")).orderBy("date").collect()
    headed = load_sun_days(read_sun_times(spark, f"{scratch}/headed", header=True)).orderBy("date").collect()
    assert plain == headed
    assert [r.sunrise_sec for r in plain] == [26400, 6 * 3600 + 56 * 60 + 38]


def test_clock_text_rules(spark):
    df = spark.createDataFrame([("07:05:09",), ("6:56:38",), ("24:00:00",), ("07:60:00",), ("7:5",), (None,)], "t string")
    got = [r.s for r in df.select(clock_seconds("t").alias("s")).collect()]
    assert got == [7 * 3600 + 5 * 60 + 9, 6 * 3600 + 56 * 60 + 38, None, None, None, None]


def test_file_listing(spark, scratch):
    _write(f"{scratch}/root/a/x.csv", "1")
    _write(f"{scratch}/root/b/c/y.csv", "22")
    _write(f"{scratch}/root/z.txt", "333")
    rows = {r.name: r.size for r in list_files(spark, f"{scratch}/root", glob="*.csv").collect()}
    assert rows == {"x.csv": 1, "y.csv": 2}
    for odd in ("50%", "C%20D", "a+b c"):
        _write(f"{scratch}/odd/{odd}", "1")
    assert {r.name for r in list_files(spark, f"{scratch}/odd").collect()} == {"50%", "C%20D", "a+b c"}
    for hidden in (".draft.csv", "_marker"):
        _write(f"{scratch}/root/a/{hidden}", "4444")
    assert {r.name for r in list_files(spark, f"{scratch}/root", glob="[!._]*", batch=2).collect()} == {"x.csv", "y.csv", "z.txt"}
    everything = list_files(spark, f"{scratch}/root").collect()
    assert {".draft.csv", "_marker"} < {r.name for r in everything}
    assert len(everything) == 5 and all(r.modified is not None for r in everything)


def test_darkness_job_over_files_matches_tables(spark, scratch, small_dir):
    from tickmeter.plans import daylight, jobs
    from tickmeter.sources import load_table
    trips = load_table(spark, small_dir, "trips")
    trips.write.option("header", "true").csv(f"{scratch}/trips")
    sun = load_table(spark, small_dir, "sun_times")
    sun.write.option("header", "false").csv(f"{scratch}/sun")
    jobs.darkness_correlation(spark, trips=f"{scratch}/trips", sun=f"{scratch}/sun", output=f"{scratch}/out")
    got = spark.read.parquet(f"{scratch}/out").first()
    want = daylight.darkness_correlation(spark, small_dir).first()
    assert got.n_days == want.n_days
    assert got.morning_corr == pytest.approx(want.morning_corr)
    assert got.evening_corr == pytest.approx(want.evening_corr)


def test_outlier_job_over_price_files_matches_tables(spark, scratch, small_dir, duck):
    import duckdb
    import pandas as pd
    from urllib.parse import unquote
    from tickmeter.plans import jobs, prices
    from tickmeter.sources import load_table
    bars = load_table(spark, small_dir, "price_bars").toPandas()
    for src, part in bars.groupby("source_file"):
        path = f"{scratch}/daily/{unquote(src.rsplit('/', 1)[-1])}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        part = part.copy()
        part["volume"] = part["volume"].astype("Int64")
        part[["timestamp", "open", "high", "low", "close", "volume"]].to_csv(path, index=False)
    jobs.price_change_outliers(spark, prices=f"{scratch}/daily", output=f"{scratch}/out")
    got = spark.read.parquet(f"{scratch}/out")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW price_bars AS SELECT * FROM read_parquet('{small_dir}/price_bars.parquet')")
    assert_same_rows(got, con, prices.PRICE_CHANGE_OUTLIERS_SQL)

"""Batch jobs over raw files: each takes input paths, parameters and an output location.

Run one from the command line::

    spark-submit -m tickmeter.plans.jobs price_change_outliers \\
        --input prices='s3://bucket/daily/*' --output s3://bucket/results/outliers

Inputs are named ``name=path`` (a path may be a glob); ``--param key=value``
sets parameters.  Results are written as Parquet tables (the symbol export as
headerless CSV).
"""

from __future__ import annotations

import argparse
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.ml import classification as C
from tickmeter.ml import clustering as K
from tickmeter.ml import regression as R
from tickmeter.ml import scoring as S
from tickmeter.operators import bars as B
from tickmeter.operators import daylight as D
from tickmeter.operators import fundamentals as FU
from tickmeter.operators import listing as L
from tickmeter.operators import stats
from tickmeter.operators import trips as T
from tickmeter.operators.growth_rates import growth_rate_outliers as rate_outliers
from tickmeter.operators.growth_rates import rise_counts
from tickmeter.operators.panel import fundamentals_panel as panel
from tickmeter.operators.profile import column_profile as profile
from tickmeter.operators.rows import with_content_key
from tickmeter.operators.versions import new_rows
from tickmeter.plans.trips import CORRELATION_COLUMNS
from tickmeter.sources import (read_if_any, read_legacy_trips, read_listing, read_price_files, read_raw_csv, read_sun_times,
                               read_trips, read_trips_by_header, write_headerless_csv, write_table)


def price_change_outliers(spark: SparkSession, prices: str, output: str, rows: int = 14, k: float = 3.0,
                          direction: str = "forward", infer_schema: bool = True) -> None:
    """Daily-bar files (one per security) -> outlier rows of the ``rows``-row change."""
    raw = read_price_files(spark, prices, infer_schema=_bool(infer_schema))
    write_table(B.change_outliers(B.clean_bars(raw), rows=int(rows), k=float(k), direction=direction), output)


def growth_day_outliers(spark: SparkSession, prices: str, output: str, k: float = 3.0,
                        direction: str = "forward", infer_schema: bool = True, max_total: int | None = None) -> None:
    """Daily-bar files -> securities with unusually many growth days, of those with fewer than ``max_total``."""
    raw = read_price_files(spark, prices, infer_schema=_bool(infer_schema))
    totals = B.growth_days(B.clean_bars(raw), direction=direction, max_total=None if max_total is None else int(max_total))
    write_table(B.upper_outliers(totals, k=float(k)).select("ticker", "growth_days", "mean", "stddev", "upper"),
                output)


def growth_rate_outliers(spark: SparkSession, prices: str, output: str, level: float = 0.05) -> None:
    """Daily-bar files -> securities that rise more often than chance allows."""
    write_table(rate_outliers(rise_counts(B.clean_bars(read_price_files(spark, prices))), level=float(level)), output)


def column_profile(spark: SparkSession, files: str, output: str, infer_schema: bool = False) -> None:
    """Headed CSV files of any layout -> a profile of every column, as text or with inferred types."""
    write_table(profile(read_raw_csv(spark, files, infer_schema=_bool(infer_schema))), output)


def price_ticker_summary(spark: SparkSession, prices: str, output: str, infer_schema: bool = True) -> None:
    """Daily-bar files -> per-security row count and open/close extremes."""
    from tickmeter.plans.prices import ticker_summary
    write_table(ticker_summary(read_price_files(spark, prices, infer_schema=_bool(infer_schema))), output)


def darkness_correlation(spark: SparkSession, trips: str, sun: str, output: str,
                         sun_header: bool = False) -> None:
    """Trip files and the sun calendar -> correlation of twilight rides with darkness."""
    days = D.load_sun_days(read_sun_times(spark, sun, header=_bool(sun_header)))
    bounds = D.sun_bounds(days)
    rides = D.twilight_rides(read_trips(spark, trips), bounds)
    lined = D.rides_with_darkness(rides, D.light_and_dark(days, bounds))
    write_table(D.darkness_correlation(lined), output)


def legacy_trip_features(spark: SparkSession, legacy: str, output: str) -> None:
    """Older-layout trip files -> cleaned rows with time bins."""
    cleaned = T.clean_legacy(read_legacy_trips(spark, legacy))
    write_table(cleaned.select("pickup_datetime", "pu_loc_id", "do_loc_id", "fare_amount", "tip_amount",
                               "total_amount", "pickup_time", "pickup_hour", "daynight", "day_of_week",
                               "weekpart"), output)


def trip_year_summary(spark: SparkSession, trips: str, output: str) -> None:
    """A year of trip files -> row count and exact pickup-hour summary."""
    hours = T.with_pickup_hour(read_trips(spark, trips))
    q25, q50, q75 = stats.exact_quartiles("pickup_hour")
    summary = hours.agg(F.count(F.lit(1)).alias("n_rows"), F.count("pickup_hour").alias("n_hours"),
                        F.avg("pickup_hour").alias("mean"), F.stddev_samp("pickup_hour").alias("stddev"),
                        F.min("pickup_hour").alias("min"), q25.cast("int").alias("p25"),
                        q50.cast("int").alias("p50"), q75.cast("int").alias("p75"),
                        F.max("pickup_hour").alias("max"))
    write_table(summary, output)


def trip_correlation_matrix(spark: SparkSession, trips: str, output: str) -> None:
    """Trip files -> all-pairs Pearson correlation of the five profile columns."""
    write_table(stats.pearson_matrix(T.with_pickup_hour(read_trips(spark, trips)), CORRELATION_COLUMNS), output)


def fare_regression(spark: SparkSession, trips: str, output: str, reg: float = 0.3,
                    intercept: bool = True) -> None:
    """Trip files -> coefficients of the penalised fare regression (model saved beside them)."""
    rows = R.regression_rows(T.with_pickup_hour(read_trips(spark, trips)))
    model = R.fit_regression(rows, reg=float(reg), intercept=_bool(intercept))
    model.write().overwrite().save(f"{output}/model")
    write_table(R.coefficients(spark, model), f"{output}/coefficients")


def fare_holdout_predictions(spark: SparkSession, trips: str, output: str) -> None:
    """Trip files -> the tuned fare regression (saved) and its predictions for held-out trips."""
    R.save_holdout_predictions(R.regression_rows(T.with_pickup_hour(read_trips(spark, trips))), output)


def save_trip_models(spark: SparkSession, trips: str, output: str) -> None:
    """Trip files -> fare regression and rate-code tree, saved for ``score_trips``."""
    S.save_trip_models(read_trips(spark, trips), output)


def score_trips(spark: SparkSession, trips: str, models: str, output: str) -> None:
    """New trip files and the models of ``save_trip_models`` -> trips with predicted total and rate code."""
    write_table(S.score_trips(read_trips(spark, trips), models), output)


def rate_code_classifier(spark: SparkSession, trips: str, output: str, seed: int = 1) -> None:
    """Trip files -> rate-code tree (saved) and its hold-out report."""
    rows = C.tree_rows(T.complete_timed_trips(read_trips(spark, trips))).persist()
    try:
        model, train, test = C.fit_tree(rows, seed=int(seed))
        model.write().overwrite().save(f"{output}/model")
        write_table(C.classifier_report(spark, model, train, test), f"{output}/report")
    finally:
        rows.unpersist()


def trip_kmeans(spark: SparkSession, trips: str, output: str, ks: str = "2,10", seed: int = 1) -> None:
    """Trip files -> k-means centres and sizes for each k, and the rows labelled by the last k.

    Each labelled row carries a ``row_id`` that further reads of the same files give again.
    """
    complete = T.complete_timed_trips(read_trips(spark, trips))
    rows = K.feature_rows(complete).persist()
    try:
        tables = []
        for k in [int(x) for x in str(ks).split(",")]:
            centers = K.centers_of(K.fit_kmeans(rows, k, seed=int(seed)))
            tables.append(K.centre_table(spark, k, centers, K.cluster_sizes(K.assign(rows, centers, distance=None))))
        write_table(reduce(DataFrame.unionByName, tables), f"{output}/centres")
        write_table(K.assign(with_content_key(complete), centers, distance=None), f"{output}/assignments")
    finally:
        rows.unpersist()


def trips_by_header(spark: SparkSession, trips: str, output: str, renamed: str = "") -> None:
    """Trip files whose columns changed order or name -> one trip table.

    ``renamed`` lists other headers as ``header:declared_name``, separated by commas.
    """
    names = dict(pair.split(":") for pair in renamed.split(",") if pair)
    write_table(read_trips_by_header(spark, trips, names), output)


def trip_history(spark: SparkSession, trips: str, legacy: str, output: str) -> None:
    """Trip files of both layouts -> one trip table."""
    write_table(T.trip_history(read_trips(spark, trips), read_legacy_trips(spark, legacy)), output)


def fundamentals_features(spark: SparkSession, prices: str, financials: str, earnings: str, output: str,
                          as_of: str = "2021-03-05") -> None:
    """Price files and statement/earnings tables (Parquet) -> one feature row per security."""
    raw = read_price_files(spark, prices)
    feats = FU.fundamentals_features(raw, spark.read.parquet(financials), spark.read.parquet(earnings), as_of)
    write_table(feats, output)


def price_drivers(spark: SparkSession, prices: str, financials: str, earnings: str, output: str,
                  as_of: str = "2021-03-05") -> None:
    """Price files and statement/earnings tables -> features ranked by standardised impact."""
    raw = read_price_files(spark, prices)
    feats = FU.fundamentals_features(raw, spark.read.parquet(financials), spark.read.parquet(earnings), as_of)
    write_table(FU.price_drivers(spark, feats), output)


def fundamentals_panel(spark: SparkSession, prices: str, financials: str, earnings: str, output: str,
                       as_of: str = "2021-03-05") -> None:
    """Price files and statement/earnings tables -> one row per security and quarter, and what drives its price."""
    closes = FU.closing_bars(read_price_files(spark, prices), as_of, by_symbol=True)
    write_table(panel(closes, spark.read.parquet(financials), spark.read.parquet(earnings)), f"{output}/panel")
    write_table(FU.price_driver_shares(spark, spark.read.parquet(f"{output}/panel")), f"{output}/driver_shares")


def export_delisted_symbols(spark: SparkSession, listing: str, output: str, as_of: str = "2021-03-05") -> None:
    """Listing CSV -> headerless one-column CSV of symbols delisted by ``as_of`` (replaces earlier output)."""
    symbols = L.delisted_as_of(read_listing(spark, listing), as_of).select("symbol")
    write_headerless_csv(symbols, output)


def trips_ingest(spark: SparkSession, trips: str, output: str, checkpoint: str, year: int = 2019) -> None:
    """Trip files -> validated month-partitioned table and quarantine, exactly once per file."""
    from tickmeter.streaming.trips import ingest_trips
    ingest_trips(spark, trips, output, checkpoint, year=int(year))


JOBS = {f.__name__: f for f in [
    price_change_outliers, growth_day_outliers, price_ticker_summary, darkness_correlation,
    legacy_trip_features, trip_year_summary, trip_correlation_matrix, fare_regression,
    rate_code_classifier, trip_kmeans, fundamentals_features, price_drivers, export_delisted_symbols,
    trips_ingest, fare_holdout_predictions, save_trip_models, score_trips, trip_history,
    trips_by_header, fundamentals_panel, growth_rate_outliers, column_profile,
]}


def _bool(v) -> bool:
    return v if isinstance(v, bool) else str(v).lower() in ("1", "true", "yes", "on")


def _pairs(items):
    out = {}
    for item in items or []:
        key, _, value = item.partition("=")
        out[key] = value
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run a tickmeter batch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", action="append", help="name=path (repeatable)")
    parser.add_argument("--output", required=True)
    parser.add_argument("--param", action="append", help="key=value (repeatable)")
    args = parser.parse_args(argv)
    from tickmeter.session import build_session
    spark = build_session(app_name=f"tickmeter-{args.job}")
    JOBS[args.job](spark, output=args.output, **_pairs(args.input), **_pairs(args.param))



def _merge_downloads(spark: SparkSession, download: DataFrame, history: str) -> DataFrame:
    """Append the unseen rows of a download to the history table at ``history``; return the history."""
    fresh = new_rows(read_if_any(spark, history, download.schema), download).withColumn("_load", F.current_timestamp().cast("string"))
    fresh.write.mode("append").partitionBy("_load").parquet(history)
    return spark.read.parquet(history).drop("_load")


def merge_statements(spark: SparkSession, download: str, history: str, output: str) -> None:
    """Merge a statements download (Parquet) into the history and rewrite the current-value table."""
    merged = _merge_downloads(spark, spark.read.parquet(download), history)
    write_table(FU.latest_statements(merged), output)


def merge_earnings(spark: SparkSession, download: str, history: str, output: str) -> None:
    """Merge an earnings download (Parquet) into the history and rewrite the current-row table."""
    merged = _merge_downloads(spark, spark.read.parquet(download), history)
    write_table(FU.latest_earnings(merged), output)


JOBS.update({f.__name__: f for f in [merge_statements, merge_earnings]})


if __name__ == "__main__":
    main(sys.argv[1:])

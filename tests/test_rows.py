"""Row identity, keyed attachment and the exact summary."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickmeter.operators import rows as RW
from tickmeter.operators.stats import column_summary


def test_stable_key_survives_rereading_and_repartitioning(spark, small_dir):
    path = os.path.join(small_dir, "trips.parquet")
    a = RW.with_stable_key(spark.read.parquet(path)).select("row_key", "tpep_pickup_datetime", "total_amount")
    b = RW.with_stable_key(spark.read.parquet(path)).repartition(7).select("row_key", "tpep_pickup_datetime",
                                                                           "total_amount")
    assert a.select("row_key").distinct().count() == a.count()
    joined = a.join(b.withColumnsRenamed({"tpep_pickup_datetime": "p2", "total_amount": "t2"}), "row_key")
    assert joined.count() == a.count()
    assert joined.where((F.col("tpep_pickup_datetime") != F.col("p2"))
                        | ~F.col("total_amount").eqNullSafe(F.col("t2"))).count() == 0


def test_labels_attach_without_loss_or_duplication(spark, small_dir):
    from tickmeter.ml import clustering as K
    from tickmeter.operators import trips as T
    from tickmeter.sources import load_table
    path = os.path.join(small_dir, "trips.parquet")
    rows = T.complete_timed_trips(RW.with_stable_key(spark.read.parquet(path)))
    centers = [[7.0, 3.0, 1.2, 2.5], [18.0, 9.0, 2.5, 2.5]]
    labels = K.assign(rows.select("row_key", *K.KMEANS_FEATURES), centers, distance=None).select("row_key", "cluster")
    attached = RW.attach_by_key(rows.repartition(5), labels, "row_key")
    direct = K.assign(rows, centers, distance=None)
    assert attached.count() == rows.count()
    assert attached.select("row_key", "cluster").exceptAll(direct.select("row_key", "cluster")).count() == 0


def test_row_ids_are_unique(spark, small_dir):
    df = RW.with_row_id(spark.read.parquet(os.path.join(small_dir, "trips.parquet")))
    assert df.select("id").distinct().count() == df.count()


def test_source_path_tags_rows(spark, small_dir):
    df = RW.with_source_path(spark.read.parquet(os.path.join(small_dir, "trips.parquet")))
    paths = [r.path for r in df.select("path").distinct().collect()]
    assert paths and all("trips.parquet" in p and p.startswith("file:") for p in paths)
    assert df.where(F.col("path").isNull()).count() == 0


def test_exact_summary_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8]], "v double")
    r = column_summary(df, ["v"], exact=True).first()
    assert (r.p25, r.p50, r.p75) == (2.0, 4.0, 6.0)
    assert r.n == 8 and r.min == 1.0 and r.max == 8.0


def test_content_keys_follow_the_values_alone(spark):
    """Made-up rows with many equal ones: each row gets its own key, whatever the partitions."""
    from tickmeter.operators.rows import with_content_key
    rows = [(1, "a", None)] * 25 + [(i, "b", float(i)) for i in range(40)] + [(None, None, None)] * 2
    df = spark.createDataFrame(rows, "n int, t string, x double")
    first = {r.row_id: r[1:] for r in with_content_key(df.repartition(5), chunk=4).collect()}
    again = {r.row_id: r[1:] for r in with_content_key(df.orderBy("x").coalesce(1), chunk=10).collect()}
    assert first == again and len(first) == len(rows)
    assert sorted(map(str, first.values())) == sorted(map(str, rows))

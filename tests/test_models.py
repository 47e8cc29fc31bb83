"""Model analyses: closed-form and brute-force checks, and the invariants of fitted models."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickmeter.ml import clustering as K
from tickmeter.plans import models as M
from tickmeter.plans import trips as TP


def _fare_matrix(spark, sf_dir):
    rows = M._fare_rows(spark, sf_dir).select("trip_distance", "pickup_hour", "passenger_count",
                                               "tip_amount", "label").toPandas()
    x = rows[["trip_distance", "pickup_hour", "passenger_count", "tip_amount"]].to_numpy(float)
    y = rows["label"].to_numpy(float)
    return x, y


def _closed_form(x, y, reg):
    n = len(y)
    z = np.hstack([x, np.ones((n, 1))])
    pen = np.diag(np.append(x.var(axis=0) * reg / y.std(), 0.0))
    a = z.T @ z / n + pen
    beta = np.linalg.solve(a, z.T @ y / n)
    return beta, a, z


def test_fare_regression_matches_closed_form(spark, sf_dir):
    x, y = _fare_matrix(spark, sf_dir)
    beta, _, _ = _closed_form(x, y, 0.3)
    got = {r.term: r.coefficient for r in M.fare_regression(spark, sf_dir).collect()}
    expected = dict(zip(["trip_distance", "pickup_hour", "passenger_count", "tip_amount", "intercept"], beta))
    for term, value in expected.items():
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-8)


def test_fare_inference_matches_closed_form(spark, sf_dir):
    x, y = _fare_matrix(spark, sf_dir)
    beta, a, z = _closed_form(x, y, 0.3)
    n, r = z.shape
    rss = float(((y - z @ beta) ** 2).sum())
    disp = rss / (n - r)
    se = np.sqrt(disp * np.diag(np.linalg.inv(a)) / n)
    rows = {row.term: row for row in M.fare_regression_inference(spark, sf_dir).collect()}
    for i, term in enumerate(["trip_distance", "pickup_hour", "passenger_count", "tip_amount", "intercept"]):
        assert rows[term].std_error == pytest.approx(se[i], rel=1e-5)
        assert rows[term].t_value == pytest.approx(beta[i] / se[i], rel=1e-5)
        assert 0.0 <= rows[term].p_value <= 1.0
    first = rows["intercept"]
    assert first.deviance == pytest.approx(rss, rel=1e-6)
    assert first.null_deviance == pytest.approx(float(((y - y.mean()) ** 2).sum()), rel=1e-6)
    assert first.df_residual == n - r and first.df_null == n - 1
    assert first.aic == pytest.approx(n * (math.log(2 * math.pi * rss / n) + 1) + 2 + 2 * r, rel=1e-6)


def test_residuals_are_label_minus_prediction(spark, sf_dir):
    res = M.fare_regression_residuals(spark, sf_dir)
    bad = res.where(F.abs(F.col("label") - F.col("prediction") - F.col("residual")) > 1e-9).count()
    assert bad == 0
    assert res.count() == M._fare_rows(spark, sf_dir).count()


def test_tuning_picks_lowest_validation_rmse(spark, sf_dir):
    rows = M.fare_regression_tuning(spark, sf_dir).collect()
    assert len(rows) == 4
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    assert chosen[0].validation_rmse == min(r.validation_rmse for r in rows)
    assert chosen[0].test_rmse is not None and chosen[0].test_rmse > 0
    assert all(r.test_rmse is None for r in rows if not r.chosen)


def test_label_index_orders_ties_as_text(spark):
    from tickmeter.ml.classification import label_index
    df = spark.createDataFrame([(2,), (10,), (7,), (7,)], "RateCodeID int")
    got = {r.label: r["index"] for r in label_index(df).collect()}
    assert got == {"7": 0, "10": 1, "2": 2}


def test_feature_categories_put_zero_first(spark):
    from tickmeter.ml.classification import feature_categories
    df = spark.createDataFrame([(-1.0, 1.0), (0.0, 2.0), (2.0, 3.0), (2.0, 4.0), (0.0, 5.0)], "a double, b double")
    got = {(r.feature, r.value): r.category for r in feature_categories(df, ["a", "b"], 4).collect()}
    assert got == {("a", 0.0): 0, ("a", -1.0): 1, ("a", 2.0): 2}


def test_label_index_matches_string_indexer(spark, sf_dir):
    model, _, _ = M._fitted_tree(spark, sf_dir)
    labels = model.stages[0].labelsArray[0]
    ours = {r["index"]: r.label for r in M.label_index(spark, sf_dir).collect()}
    assert [ours[i] for i in range(len(labels))] == list(labels)


def test_classifier_beats_majority_and_is_repeatable(spark, sf_dir):
    report = M.rate_code_classifier(spark, sf_dir).first()
    assert report.n_train + report.n_test == report.n_rows
    _, _, test = M._fitted_tree(spark, sf_dir)
    idx = M.label_index(spark, sf_dir).where("index = 0").first().label
    share0 = test.where(F.col("RateCodeID").cast("string") == idx).count() / test.count()
    assert report.accuracy >= share0 - 0.005
    assert report.test_error == pytest.approx(1 - report.accuracy)
    again = M.rate_code_classifier(spark, sf_dir).first()
    assert again.accuracy == report.accuracy


def test_tree_shape_bounds(spark, sf_dir):
    s = M.rate_code_tree_shape(spark, sf_dir).first()
    assert 0 <= s.depth <= 5 and 1 <= s.num_nodes <= 63 and s.num_nodes % 2 == 1
    assert s.num_features == 3
    assert s.num_classes == M.label_index(spark, sf_dir).count()


def test_minority_predictions_map_back(spark, sf_dir):
    mapping = {int(r.label): r["index"] for r in M.label_index(spark, sf_dir).collect()}
    for r in M.rate_code_minority_predictions(spark, sf_dir).collect():
        assert r.predicted_index >= 1
        assert mapping[r.predicted_rate_code] == r.predicted_index


@pytest.mark.parametrize("query,sql", [(M.assign_to_centres, M.ASSIGN_TO_CENTRES_SQL),
                                       (M.cost_at_centres, M.COST_AT_CENTRES_SQL)],
                         ids=["assign_to_centres", "cost_at_centres"])
def test_fixed_centres_match_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


def _brute_silhouette(points, labels):
    points = np.asarray(points, float)
    labels = np.asarray(labels)
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(-1)
    out = []
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(0, 1, (30, 4)), rng.normal(6, 1, (25, 4)), [[20, 20, 20, 20]]])
    rows = [tuple(float(v) for v in p) for p in pts]
    df = spark.createDataFrame(rows, "pickup_hour double, pickup_month double, trip_distance double, "
                                     "congestion_surcharge double")
    centers = [[0, 0, 0, 0], [6, 6, 6, 6], [20, 20, 20, 20]]
    assigned = K.assign(df, centers)
    labels = [r.cluster for r in assigned.collect()]
    assert K.silhouette(assigned) == pytest.approx(_brute_silhouette(pts, labels), rel=1e-9)


def test_fixed_centre_silhouette_on_sample_matches_brute_force(spark, small_dir):
    assigned = K.assign(M._cluster_rows(spark, small_dir), M.FIXED_CENTERS)
    data = assigned.select(*K.KMEANS_FEATURES, "cluster").collect()
    pts = [[float(r[f]) for f in K.KMEANS_FEATURES] for r in data]
    expected = _brute_silhouette(pts, [r.cluster for r in data])
    got = M.silhouette_of_assignment(spark, small_dir).first()
    assert got.n == len(data)
    assert got.silhouette == pytest.approx(expected, rel=1e-6)


def test_kmeans_recovers_separated_blobs(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(0, 0.1, (40, 4)), rng.normal(10, 0.1, (40, 4))])
    df = spark.createDataFrame([tuple(float(v) for v in p) for p in pts],
                               "pickup_hour double, pickup_month double, trip_distance double, "
                               "congestion_surcharge double")
    centers = sorted(K.centers_of(K.fit_kmeans(df, 2)))
    assert centers[0] == pytest.approx([0, 0, 0, 0], abs=0.2)
    assert centers[1] == pytest.approx([10, 10, 10, 10], abs=0.2)


def test_kmeans_sizes_and_quality(spark, sf_dir):
    centres = M.trip_kmeans(spark, sf_dir).collect()
    n = M._cluster_rows(spark, sf_dir).count()
    for k in (2, 10):
        sizes = [r.size for r in centres if r.k == k]
        assert sum(sizes) == n and len(sizes) <= k
    quality = {r.k: r for r in M.trip_cluster_quality(spark, sf_dir).collect()}
    for k in (2, 10):
        assert quality[k].n == n and quality[k].cost >= 0
        assert -1.0 <= quality[k].silhouette <= 1.0
        pts = [[r.pickup_hour, r.pickup_month, r.trip_distance, r.congestion_surcharge]
               for r in centres if r.k == k]
        cost = K.cost(M._cluster_rows(spark, sf_dir), pts).first().cost
        assert cost == pytest.approx(quality[k].cost, rel=1e-6)


def test_assignments_keep_every_row(spark, sf_dir):
    labelled = M.trip_cluster_assignments(spark, sf_dir)
    assert labelled.count() == M._cluster_rows(spark, sf_dir).count()
    assert labelled.where(F.col("cluster").isNull()).count() == 0


def test_profile_laws(spark, sf_dir):
    prof = M.trip_cluster_profile(spark, sf_dir).collect()
    n = M._cluster_rows(spark, sf_dir).count()
    for f in K.KMEANS_FEATURES:
        rows = [r for r in prof if r.feature == f]
        assert sum(r.size for r in rows) == n
        assert sum(r.size * r.gap for r in rows) == pytest.approx(0.0, abs=1e-6 * n)


def test_elbow_sample_size(spark, sf_dir):
    rows = M.kmeans_elbow(spark, sf_dir).collect()
    assert [r.k for r in rows] == list(range(2, 20))
    n = M._cluster_rows(spark, sf_dir).count()
    ns = {r.n_sample for r in rows}
    assert len(ns) == 1
    m = ns.pop()
    assert abs(m - n * 0.001) <= 4 * math.sqrt(n * 0.001) + 1
    assert all(r.cost >= 0 for r in rows)


def test_new_trips_are_scored_by_saved_models(spark, sf_dir):
    from tickmeter.functions import parse_timestamp
    trips = M._trips(spark, sf_dir).withColumn("month", F.date_format(parse_timestamp("tpep_pickup_datetime"), "yyyy-MM"))
    scored = M.new_trip_scores(spark, sf_dir).toPandas()
    january = trips.where("month = '2019-01'")
    assert len(scored) == trips.count() - january.count()
    x, y = (january.transform(M.T.with_pickup_hour).transform(M.R.regression_rows)
            .select("trip_distance", "pickup_hour", "passenger_count", "tip_amount", "label").toPandas().to_numpy(float)[:, c]
            for c in (slice(0, 4), 4))
    beta = _closed_form(x, y, 0.3)[0]
    hour = scored.tpep_pickup_datetime.str[11:13].astype(float)
    want = (scored.trip_distance * beta[0] + hour * beta[1] + scored.passenger_count * beta[2]
            + scored.tip_amount * beta[3] + beta[4])
    assert (scored.predicted_total.isna() == want.isna()).all()
    assert np.allclose(scored.predicted_total.dropna(), want.dropna())
    assert (scored.predicted_rate_code.isna() == scored.passenger_count.isna()).all()
    codes = [r[0] for r in january.groupBy("RateCodeID").count().orderBy(F.desc("count")).collect()]
    assert set(scored.predicted_rate_code.dropna()) <= set(codes)
    known = scored.dropna(subset=["RateCodeID", "predicted_rate_code"])
    right = (known.RateCodeID == known.predicted_rate_code).mean()
    assert right >= (known.RateCodeID == codes[0]).mean() - 0.05


def test_holdout_predictions_come_from_the_training_rows(spark, sf_dir):
    held = M.fare_holdout_predictions(spark, sf_dir).toPandas()
    columns = ["trip_distance", "pickup_hour", "passenger_count", "tip_amount", "label"]
    x, y = _fare_matrix(spark, sf_dir)
    assert abs(len(held) - 0.1 * len(y)) <= 4 * math.sqrt(0.09 * len(y))
    left = Counter(map(tuple, np.c_[x, y])) - Counter(map(tuple, held[columns].to_numpy(float)))
    assert left.total() == len(y) - len(held)
    train = np.array(list(left.elements()))
    reg, intercept = held.reg_param.iloc[0], held.fit_intercept.iloc[0]
    assert reg in (0.1, 0.01) and held.reg_param.nunique() == held.fit_intercept.nunique() == 1
    if intercept:
        beta = _closed_form(train[:, :4], train[:, 4], reg)[0]
        want = held[columns[:4]].to_numpy(float) @ beta[:4] + beta[4]
        assert np.allclose(held.prediction, want, rtol=1e-6)


def test_security_clusters_use_the_nearest_centre(spark, sf_dir):
    from tickmeter.plans import prices
    rows = M.security_clusters(spark, sf_dir).toPandas()
    assert len(rows) == rows.ticker.nunique() == prices.ticker_change_stats(spark, sf_dir).count()
    centres = rows[["cluster", "centre_mean", "centre_stddev"]].drop_duplicates()
    assert centres.cluster.is_unique
    points, middle = rows[["mean", "stddev"]].to_numpy(), centres[["centre_mean", "centre_stddev"]].to_numpy()
    nearest = ((points[:, None] - middle[None]) ** 2).sum(-1).min(1)
    assert np.allclose(rows.sq_distance, nearest)


def test_features_of_a_large_partition_are_dealt_out(spark):
    """No task of a fit reads more rows than asked for, and none is lost; small partitions stay as they are."""
    rows = spark.range(0, 1000, 1, 1).select((F.col("id") % 24).alias("pickup_hour"), F.lit(1).alias("pickup_month"),
                                             (F.col("id") / 7).alias("trip_distance"), F.lit(2.5).alias("congestion_surcharge"))
    sizes = [r["count"] for r in K.feature_rows(rows, rows_per_task=100).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 110
    assert K.feature_rows(rows).rdd.getNumPartitions() == 1


def test_a_task_of_a_fit_gets_a_quarter_of_a_million_rows(spark):
    rows = spark.range(0, 600_000, 1, 1).select(F.col("id").alias("x"))
    sizes = [r["count"] for r in K.feature_rows(rows, ["x"]).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 600_000 and max(sizes) <= 250_000


def test_quality_is_that_of_all_rows_when_dealt_out(spark):
    rows = spark.range(0, 1000, 1, 1).select((F.col("id") % 24).alias("pickup_hour"), F.lit(1).alias("pickup_month"),
                                             (F.col("id") % 7).alias("trip_distance"), F.lit(2.5).alias("congestion_surcharge"))
    centers = [[3.0, 1.0, 2.0, 2.5], [18.0, 1.0, 4.0, 2.5]]
    dealt = K.feature_rows(rows, rows_per_task=100)
    assert dealt.rdd.getNumPartitions() >= 10
    assert K.quality(K.assign(dealt, centers)) == pytest.approx(K.quality(K.assign(K.feature_rows(rows), centers)))

"""Model analyses on trips: fare regression, rate-code tree and trip clustering."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.functions import parse_timestamp
from tickmeter.ml import classification as C
from tickmeter.ml import clustering as K
from tickmeter.ml import regression as R
from tickmeter.ml import scoring as S
from tickmeter.operators import trips as T
from tickmeter.operators.bars import change_stats, clean_bars
from tickmeter.operators.sampling import sample_rows
from tickmeter.session import run_folder, stored
from tickmeter.sources import load_table, write_table

FIXED_CENTERS = [[7.0, 3.0, 1.2, 2.5], [18.0, 9.0, 2.5, 2.5], [13.0, 6.0, 12.0, 0.0]]
KMEANS_KS = (2, 10)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trips")


# ---------------------------------------------------------------------------
# Fare regression

def _fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.regression_rows(T.with_pickup_hour(_trips(spark, data_dir)))


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and intercept of the ridge-penalised Gaussian fare regression (reg 0.3)."""
    return R.coefficients(spark, R.fit_regression(_fare_rows(spark, data_dir), reg=0.3, intercept=True))


def fare_regression_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors, t and p values per term, and the fit statistics."""
    return R.inference(spark, R.fit_regression(_fare_rows(spark, data_dir), reg=0.3, intercept=True))


def fare_regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fitted trip: prediction and residual of the fare regression."""
    rows = _fare_rows(spark, data_dir)
    model = R.fit_regression(rows, reg=0.3, intercept=True)
    return R.residuals(model, rows)


def fare_regression_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty and intercept tuned on a seeded split, best refitted and scored on a 10% hold-out."""
    return R.tune(spark, _fare_rows(spark, data_dir))


def fare_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out trips with the tuned regression's prediction beside the true total."""
    output = run_folder(spark, "fare_holdout")
    R.save_holdout_predictions(_fare_rows(spark, data_dir), output)
    return spark.read.parquet(f"{output}/predictions")


def new_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips outside January 2019 scored by models that were fitted on that month and saved."""
    trips = _trips(spark, data_dir)
    month = F.coalesce(F.date_format(parse_timestamp(T.PICKUP), "yyyy-MM"), F.lit(""))
    output = run_folder(spark, "new_trip_scores")
    S.save_trip_models(trips.where(month == "2019-01"), f"{output}/models")
    scored = S.score_trips(trips.where(month != "2019-01"), f"{output}/models")
    write_table(scored.select("tpep_pickup_datetime", "trip_distance", "passenger_count", "tip_amount", "total_amount",
                              "RateCodeID", "predicted_total", "predicted_rate_code"), f"{output}/scores")
    return spark.read.parquet(f"{output}/scores")


# ---------------------------------------------------------------------------
# Rate-code tree

TREE_SEED = 1


def _tree_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.complete_timed_trips(_trips(spark, data_dir))


@contextmanager
def _cached(rows: DataFrame):
    """Keep rows in memory while models are fitted."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate codes with their class index, most frequent first."""
    rows = T.complete_rows(_trips(spark, data_dir))
    return C.label_index(rows)


def feature_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indices of the tree features with at most four distinct values."""
    rows = _tree_rows(spark, data_dir)
    return C.feature_categories(rows, ["trip_distance", "pickup_hour", "passenger_count", "payment_type"], 4)


def _fitted_tree(spark: SparkSession, data_dir: str):
    with _cached(C.tree_rows(_tree_rows(spark, data_dir))) as rows:
        return C.fit_tree(rows, seed=TREE_SEED)


def rate_code_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-five tree on 70% of complete trips; hold-out accuracy, error and correlation."""
    with _cached(C.tree_rows(_tree_rows(spark, data_dir))) as rows:
        return C.classifier_report(spark, *C.fit_tree(rows, seed=TREE_SEED))


def rate_code_tree_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, node count, class count and feature count of the rate-code tree."""
    model, _, _ = _fitted_tree(spark, data_dir)
    return C.tree_shape(spark, model)


def rate_code_minority_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out trips predicted as any rate code other than the commonest."""
    model, _, test = _fitted_tree(spark, data_dir)
    return C.minority_predictions(model, test)


# ---------------------------------------------------------------------------
# Clustering

def _cluster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.complete_timed_trips(_trips(spark, data_dir))


def _fits(rows: DataFrame, ks=KMEANS_KS):
    """Centres of one k-means fit per k; the independent fits run as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(ks)) as pool:
        centers = list(pool.map(lambda k: K.centers_of(K.fit_kmeans(rows, k, seed=1, max_iter=20)), ks))
    return dict(zip(ks, centers))


def trip_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres and sizes of k-means with k = 2 and k = 10 on complete trips."""
    with _cached(K.feature_rows(_cluster_rows(spark, data_dir))) as rows:
        return reduce(DataFrame.unionByName, [
            K.centre_table(spark, k, centers, K.cluster_sizes(K.assign(rows, centers, distance=None)))
            for k, centers in _fits(rows).items()])


def trip_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete trip with its k = 10 cluster label, original columns unchanged."""
    rows = _cluster_rows(spark, data_dir)
    centers = _fits(rows, ks=(10,))[10]
    labelled = K.assign(rows, centers, distance=None)
    return labelled.select("tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance",
                           "congestion_surcharge", "total_amount", "cluster")


def trip_cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette and cost of the k = 2 and k = 10 clusterings."""
    with _cached(K.feature_rows(_cluster_rows(spark, data_dir))) as rows:
        quality = [(k, *K.quality(K.assign(rows, centers))) for k, centers in _fits(rows).items()]
    return spark.createDataFrame(quality, "k int, n bigint, cost double, silhouette double")


def trip_cluster_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of trip clusters by the gap statistic, for k = 1 to 19."""
    return K.choose_clusters(spark, T.complete_timed_trips(_trips(spark, data_dir)))


def trip_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per k = 10 cluster and feature: size, mean, sd and gap from the overall mean."""
    rows = _cluster_rows(spark, data_dir)
    centers = _fits(rows, ks=(10,))[10]
    return K.profile(K.assign(rows, centers, distance=None))


def security_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Securities in ten groups by the mean and deviation of their fourteen-row price change."""
    stats = stored(change_stats(clean_bars(load_table(spark, data_dir, "price_bars"))), "change_stats")
    return stored(K.cluster_securities(stats), "security_clusters")


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means cost for k = 2..19 on the nested Bernoulli sample of complete trips."""
    rows = _cluster_rows(spark, data_dir)
    sample = sample_rows(sample_rows(rows, 0.01, seed=1), 0.1, seed=42)
    return K.elbow(spark, sample, ks=range(2, 20), seed=1, max_iter=20)


def assign_to_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete trip assigned to the nearest of three fixed centres."""
    assigned = K.assign(_cluster_rows(spark, data_dir), FIXED_CENTERS)
    return assigned.select("tpep_pickup_datetime", "pickup_hour", "pickup_month", "trip_distance",
                           "congestion_surcharge", "cluster", "sq_distance")


def cost_at_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, cost and per-centre sizes for the three fixed centres."""
    return K.cost(_cluster_rows(spark, data_dir), FIXED_CENTERS)


def silhouette_of_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the fixed-centre assignment."""
    assigned = K.assign(_cluster_rows(spark, data_dir), FIXED_CENTERS)
    n, _, silhouette = K.quality(assigned)
    return spark.createDataFrame([(n, silhouette)], "n bigint, silhouette double")


# ---------------------------------------------------------------------------
# DuckDB statements for the fixed-centre scoring, over a view named trips.

_CLUSTER_ROWS = r"""
c AS (
  SELECT *, try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pt FROM trips
  WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND RateCodeID IS NOT NULL AND store_and_fwd_flag IS NOT NULL AND PULocationID IS NOT NULL
    AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND extra IS NOT NULL AND NOT isnan(extra)
    AND mta_tax IS NOT NULL AND NOT isnan(mta_tax) AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
    AND tolls_amount IS NOT NULL AND NOT isnan(tolls_amount)
    AND improvement_surcharge IS NOT NULL AND NOT isnan(improvement_surcharge)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
    AND congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)
),
f AS (
  SELECT tpep_pickup_datetime, hour(pt)::INTEGER AS pickup_hour, month(pt)::INTEGER AS pickup_month,
         trip_distance, congestion_surcharge
  FROM c WHERE pt IS NOT NULL
),
d AS (
  SELECT *,
    (pickup_hour - 7.0)^2 + (pickup_month - 3.0)^2 + (trip_distance - 1.2)^2 + (congestion_surcharge - 2.5)^2 AS d0,
    (pickup_hour - 18.0)^2 + (pickup_month - 9.0)^2 + (trip_distance - 2.5)^2 + (congestion_surcharge - 2.5)^2 AS d1,
    (pickup_hour - 13.0)^2 + (pickup_month - 6.0)^2 + (trip_distance - 12.0)^2 + (congestion_surcharge - 0.0)^2 AS d2
  FROM f
),
a AS (
  SELECT tpep_pickup_datetime, pickup_hour, pickup_month, trip_distance, congestion_surcharge,
         CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster,
         least(d0, d1, d2) AS sq_distance
  FROM d
)"""

ASSIGN_TO_CENTRES_SQL = "WITH " + _CLUSTER_ROWS + "\nSELECT * FROM a\n"

COST_AT_CENTRES_SQL = "WITH " + _CLUSTER_ROWS + r"""
SELECT count(*)::BIGINT AS n, sum(sq_distance) AS cost,
       count(*) FILTER (WHERE cluster = 0)::BIGINT AS n0,
       count(*) FILTER (WHERE cluster = 1)::BIGINT AS n1,
       count(*) FILTER (WHERE cluster = 2)::BIGINT AS n2
FROM a
"""

"""K-means on trips: fits, assignment to centres, cost, silhouette, profiles and the elbow sweep.

Scoring against a set of centres is plain column arithmetic: the centres
(k rows, bounded by the parameter k) become literals in the expression, so
assignment, cost and silhouette stay inside whole-stage code generation and
need no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmeter.ml.features import assemble

KMEANS_FEATURES = ["pickup_hour", "pickup_month", "trip_distance", "congestion_surcharge"]


def feature_rows(rows: DataFrame, features=KMEANS_FEATURES, rows_per_task: int = 250_000) -> DataFrame:
    """The features alone, as columns and packed as the vector ``features``.

    Packed rows take many times the space of the columns they were read from, about 260 bytes each in the largest pass
    of a fit, and every pass reads them.
    So where a partition has more than ``rows_per_task`` rows, all are dealt out evenly.
    """
    plain = rows.select(*features)
    held = plain.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("most"), F.sum("count").alias("n")).first()
    if (held["most"] or 0) > rows_per_task:
        plain = plain.repartition(max(math.ceil(held["n"] / rows_per_task), rows.sparkSession.sparkContext.defaultParallelism))
    return assemble(plain, list(features))


def fit_kmeans(rows: DataFrame, k: int, seed: int = 1, max_iter: int = 20,
               features=KMEANS_FEATURES):
    """Euclidean k-means (k-means|| initialisation) on the unscaled features.

    Rows from :func:`feature_rows` are taken as they are, so one cached table serves several fits.
    """
    vec = rows if "features" in rows.columns else feature_rows(rows, features)
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                  distanceMeasure="euclidean").fit(vec)


def centers_of(model) -> list[list[float]]:
    return [[float(x) for x in c] for c in model.clusterCenters()]


def _sq_dist(features: list[str], centre: list[float]) -> Column:
    terms = [(F.col(f).cast("double") - F.lit(float(c))) ** 2 for f, c in zip(features, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def assign(rows: DataFrame, centers: list[list[float]], features=KMEANS_FEATURES,
           cluster: str = "cluster", distance: str | None = "sq_distance") -> DataFrame:
    """Nearest centre (ties to the lowest index) and the squared distance to it, per row.

    ``least`` over (distance, index) pairs picks the minimum lexicographically.
    """
    pairs = [F.struct(_sq_dist(list(features), c).alias("d"), F.lit(i).alias("i"))
             for i, c in enumerate(centers)]
    best = F.least(*pairs) if len(pairs) > 1 else pairs[0]
    out = rows.withColumn("_best", best).withColumn(cluster, F.col("_best.i").cast("int"))
    if distance:
        out = out.withColumn(distance, F.col("_best.d"))
    return out.drop("_best")


def cost(rows: DataFrame, centers: list[list[float]], features=KMEANS_FEATURES) -> DataFrame:
    """One row: n, cost = sum of squared distances to the nearest centre, and one size per centre."""
    assigned = assign(rows, centers, features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("sq_distance").alias("cost")]
    aggs += [F.count_if(F.col("cluster") == i).alias(f"n{i}") for i in range(len(centers))]
    return assigned.agg(*aggs)


def silhouette(assigned: DataFrame, features=KMEANS_FEATURES, cluster: str = "cluster") -> float | None:
    """Mean silhouette with squared Euclidean distance; see :func:`quality`."""
    return quality(assigned, features, cluster)[2]


def quality(assigned: DataFrame, features=KMEANS_FEATURES,
            cluster: str = "cluster") -> tuple[int, float, float | None]:
    """Rows, cost and mean silhouette with squared Euclidean distance, in two passes over the rows.

    The mean squared distance from x to the rows of cluster C is
    ‖x‖² + mean_C‖y‖² − 2·x·mean_C(y), so one aggregation per cluster (size,
    mean vector, mean squared norm) is enough; a second pass scores each row.
    a = that for its own cluster scaled by n_C / (n_C − 1), b = the smallest
    for another non-empty cluster; a row alone in its cluster scores 0.
    """
    feats = list(features)
    norm = None
    for f in feats:
        term = F.col(f).cast("double") ** 2
        norm = term if norm is None else norm + term
    stats = (assigned.groupBy(cluster)
             .agg(F.count(F.lit(1)).alias("n"), F.avg(norm).alias("msq"), F.sum("sq_distance").alias("cost"),
                  *[F.avg(F.col(f).cast("double")).alias(f"m_{j}") for j, f in enumerate(feats)])
             .collect())
    rows, cost_sum = sum(r["n"] for r in stats), float(sum(r["cost"] for r in stats))
    if len(stats) < 2:
        return rows, cost_sum, None
    x_norm = norm
    dists = {}
    for r in stats:
        dot = None
        for j, f in enumerate(feats):
            term = F.col(f).cast("double") * F.lit(float(r[f"m_{j}"]))
            dot = term if dot is None else dot + term
        dists[r[cluster]] = (x_norm + F.lit(float(r["msq"])) - 2 * dot, int(r["n"]))
    own_mean = None
    own_n = None
    for c, (d, n) in dists.items():
        own_mean = F.when(F.col(cluster) == c, d) if own_mean is None else own_mean.when(F.col(cluster) == c, d)
        own_n = F.when(F.col(cluster) == c, F.lit(n)) if own_n is None else own_n.when(F.col(cluster) == c, F.lit(n))
    a = own_mean * own_n / (own_n - 1)
    others = [F.when(F.col(cluster) != c, d) for c, (d, n) in dists.items()]
    b = F.least(*others)
    s = F.when(own_n <= 1, F.lit(0.0)).when((a == 0) & (b == 0), F.lit(0.0)).otherwise(
        (b - a) / F.greatest(a, b))
    value = assigned.select(F.avg(s).alias("s")).first()["s"]
    return rows, cost_sum, None if value is None else float(value)


def centre_table(spark: SparkSession, k: int, centers: list[list[float]], sizes: dict[int, int],
                 features=KMEANS_FEATURES) -> DataFrame:
    """One row per cluster that has rows: k, cluster, the centre's coordinates and its size."""
    rows = [(k, i, *c, sizes[i]) for i, c in enumerate(centers) if sizes.get(i, 0) > 0]
    schema = "k int, cluster int, " + ", ".join(f"{f} double" for f in features) + ", size bigint"
    return spark.createDataFrame(rows, schema)


def cluster_sizes(assigned: DataFrame, cluster: str = "cluster") -> dict[int, int]:
    return {r[cluster]: r["count"] for r in assigned.groupBy(cluster).count().collect()}


def profile(assigned: DataFrame, features=KMEANS_FEATURES, cluster: str = "cluster") -> DataFrame:
    """Per cluster and feature: size, mean, sample sd and gap from the feature's overall mean.

    One aggregation gives a row per cluster; the overall means follow from sizes and means.
    """
    value = {f: F.col(f).cast("double") for f in features}
    per = assigned.groupBy(cluster).agg(F.count(F.lit(1)).alias("size"), *[
        F.struct(F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev")).alias(f"_{f}") for f, v in value.items()])
    long = per.select(cluster, "size", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"_{f}.mean"), F.col(f"_{f}.stddev")) for f in features])).alias("f"))
    every = Window.partitionBy("f.feature")  # one row per cluster
    overall = F.sum(F.col("f.mean") * F.col("size")).over(every) / F.sum("size").over(every)
    return long.select(cluster, "f.feature", "size", "f.mean", "f.stddev", (F.col("f.mean") - overall).alias("gap"))


def cluster_securities(stats: DataFrame, k: int = 10, seed: int = 1, max_iter: int = 20) -> DataFrame:
    """Securities grouped by the mean and deviation of their price change, with the group's centre."""
    features = ["mean", "stddev"]
    if stats.isEmpty():
        centers = [[0.0, 0.0]]
    else:
        centers = centers_of(fit_kmeans(stats, k, seed=seed, max_iter=max_iter, features=features))
    chosen = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centers])[F.col("cluster")]
    return assign(stats, centers, features).select(
        "ticker", *features, "cluster", chosen[0].alias("centre_mean"), chosen[1].alias("centre_stddev"), "sq_distance")


def elbow(spark: SparkSession, sample: DataFrame, ks=range(2, 20), seed: int = 1, max_iter: int = 20,
          features=KMEANS_FEATURES, parallelism: int = 6, rows_per_partition: int = 1_000_000) -> DataFrame:
    """Cost of k-means for each k on one cached sample, which both fits and scores.

    The sample is counted once, re-partitioned to about ``rows_per_partition``
    rows per partition and cached; the independent fits are then submitted
    concurrently (Spark schedules jobs from several threads side by side).
    """
    n = sample.count()
    # A shuffle, unlike coalesce, leaves the scan below the sample parallel.
    cached = sample.repartition(max(1, math.ceil(n / rows_per_partition))).persist()
    try:
        cached.count()

        def one(k: int):
            if n == 0:
                return (int(k), 0, 0.0)
            model = fit_kmeans(cached, int(k), seed=seed, max_iter=max_iter, features=features)
            c = cost(cached, centers_of(model), features).first()["cost"]
            return (int(k), int(n), float(c or 0.0))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(one, list(ks)))
        return spark.createDataFrame(rows, "k int, n_sample bigint, cost double")
    finally:
        cached.unpersist()


# ---------------------------------------------------------------------------
# Number of clusters

def weighted_points(rows: DataFrame, features=KMEANS_FEATURES) -> DataFrame:
    """Each distinct feature row once, with its ``weight``; hours, months and distances repeat a lot."""
    return assemble(rows.groupBy(*features).agg(F.count("*").cast("double").alias("weight")), list(features))


def nested_clusterings(points: DataFrame, ks: Sequence[int], seed: int = 1, max_iter: int = 20, features=KMEANS_FEATURES,
                       parallelism: int = 6) -> dict[int, float]:
    """Cost of k-means for each k of weighted ``points``; it never rises with k.

    The fits run side by side.  Where one found a worse optimum than a smaller k did, the centres of
    the smaller k and the point farthest from them take its place.
    """
    def scored(centers: list[list[float]]) -> tuple[float, list[list[float]], list[float]]:
        assigned = assign(points, centers, features)
        row = assigned.agg(F.sum(F.col("sq_distance") * F.col("weight")).alias("cost"),
                           F.max_by(F.array(*[F.col(f).cast("double") for f in features]), "sq_distance").alias("far")).first()
        return row["cost"], centers, row["far"]

    def one(k: int) -> tuple[float, list[list[float]], list[float]]:
        if k == 1:
            mean = points.agg(*[F.sum(F.col(f) * F.col("weight")) / F.sum("weight") for f in features]).first()
            return scored([list(mean)])
        return scored(centers_of(KMeans(k=k, seed=seed, maxIter=max_iter, weightCol="weight").fit(points)))

    with ThreadPoolExecutor(parallelism) as pool:
        found = dict(zip(ks, pool.map(one, ks), strict=True))
    for before, k in zip(ks, ks[1:]):
        if found[k][0] > found[before][0]:
            found[k] = min(scored([*found[before][1], found[before][2]]), found[before], key=lambda f: f[0])
    return {k: f[0] for k, f in found.items()}


def cluster_array(points: np.ndarray, k: int, rng: np.random.Generator, max_iter: int = 20) -> float:
    """Cost of k-means on an array that fits one task; first centres are drawn by squared distance."""
    centers = points[rng.integers(len(points))][None]
    distance = ((points - centers[0]) ** 2).sum(axis=1)
    while len(centers) < k and distance.sum() > 0:
        centers = np.vstack([centers, points[rng.choice(len(points), p=distance / distance.sum())]])
        distance = np.minimum(distance, ((points - centers[-1]) ** 2).sum(axis=1))
    for _ in range(max_iter):
        own = ((centers ** 2).sum(axis=1) - 2 * points @ centers.T).argmin(axis=1)
        size = np.bincount(own, minlength=len(centers))
        moved = np.stack([np.bincount(own, points[:, j], len(centers)) for j in range(points.shape[1])], axis=1) / np.maximum(size, 1)[:, None]
        moved = np.where(size[:, None] > 0, moved, centers)
        if np.array_equal(moved, centers):
            break
        centers = moved
    return float(((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1).sum())


def reference_costs(spark: SparkSession, low: Sequence[float], high: Sequence[float], ks: Sequence[int], sets: int, size: int,
                    seed: int = 1) -> dict[int, list[float]]:
    """Per k, the costs of ``sets`` sets of ``size`` points drawn evenly from the box between ``low`` and ``high``.

    Each set is drawn and clustered in a task of its own.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"]:
                rng = np.random.default_rng([seed, number])
                points = rng.uniform(low, high, (size, len(low)))
                yield pd.DataFrame({"number": number, "k": ks, "cost": [cluster_array(points, k, rng) for k in ks]})

    rows = spark.range(0, sets, 1, sets).mapInPandas(run, "number long, k int, cost double").orderBy("number").collect()
    return {k: [r["cost"] for r in rows if r["k"] == k] for k in ks}


def choose_clusters(spark: SparkSession, rows: DataFrame, ks: Sequence[int] = range(1, 20), sets: int = 10, size: int = 10_000,
                    seed: int = 1, features=KMEANS_FEATURES, points_per_task: int = 500_000) -> DataFrame:
    """The gap statistic: per k, how much lower the cost is than that of evenly spread points, and the chosen k.

    Costs are compared as ln(cost / rows).  ``error`` is the deviation over the reference sets, widened for their
    number.  Chosen is the smallest k whose gap is within one error of the next k's, else the largest.
    A k with a cost of 0, and any larger one, gets no row.
    """
    points = weighted_points(rows, features).persist()
    try:
        box = points.agg(F.sum("weight").alias("n"), F.count("*").alias("points"), *[F.min(f).cast("double") for f in features], *[F.max(f).cast("double") for f in features]).first()
        # The fits are many short jobs, which take longer the more tasks they have.
        together = points.coalesce(math.ceil(box["points"] / points_per_task) or 1)
        costs = nested_clusterings(together, list(ks), seed, features=features) if box["n"] else {}
    finally:
        points.unpersist()
    first = max(costs.values(), default=0.0)
    left = [k for k in ks if costs.get(k, 0.0) > 1e-12 * first]
    found = []
    if left:
        spread = reference_costs(spark, box[2:2 + len(features)], box[2 + len(features):], left, sets, size, seed)
        for k in left:
            logs = np.log(np.array(spread[k]) / size)
            own = math.log(costs[k] / box["n"])
            found.append([k, own, float(logs.mean()), float(logs.std() * math.sqrt(1 + 1 / sets)), float(logs.mean()) - own])
    chosen = next((a[0] for a, b in zip(found, found[1:]) if a[4] >= b[4] - b[3]), left[-1] if left else None)
    return spark.createDataFrame([(*f, f[0] == chosen) for f in found],
                                 "k int, log_cost double, reference_log_cost double, error double, gap double, chosen boolean")

"""Decision tree predicting the rate code, with its label and feature indexers."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmeter.operators.sampling import split_label

TREE_FEATURES = ["trip_distance", "pickup_hour", "passenger_count"]
TREE_LABEL = "RateCodeID"


def label_index(rows: DataFrame, label: str = TREE_LABEL) -> DataFrame:
    """Each label (as decimal text) with its row count and index, most frequent first.

    Equal counts are ordered by the label text, so '10' precedes '2'.  The
    window runs over the distinct labels only (one row per class).
    """
    counts = rows.groupBy(F.col(label).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    idx = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("label").asc())) - 1
    return counts.select("label", "n", idx.cast("int").alias("index"))


def feature_categories(rows: DataFrame, features: list[str], max_categories: int = 4) -> DataFrame:
    """Values of each feature with at most ``max_categories`` distinct values, with their category index.

    0.0 takes index 0 when present; the other values follow in ascending
    order.  Distinct values are found and counted by pre-aggregated groupings; only
    features that qualify reach the per-feature window (at most
    ``max_categories`` rows each).
    """
    long = rows.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                    F.col(f).cast("double").alias("value"))
                                           for f in features])).alias("fv")).select("fv.*")
    distinct = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    few = distinct.groupBy("feature").count().where(F.col("count") <= max_categories).select("feature")
    sized = distinct.join(F.broadcast(few), "feature")  # at most one row per feature
    order = Window.partitionBy("feature").orderBy((F.col("value") != 0.0).asc(), F.col("value").asc())
    return sized.select("feature", "value", (F.row_number().over(order) - 1).cast("int").alias("category"))


def fit_indexers(rows: DataFrame, features=TREE_FEATURES, label=TREE_LABEL,
                 max_categories: int = 4, unseen: str = "error") -> PipelineModel:
    """Label indexer, feature assembler and feature indexer fitted on all rows (before any split).

    ``unseen='keep'`` gives feature values that only later rows hold a category of their own.
    """
    stages = [StringIndexer(inputCol=label, outputCol="indexedLabel", stringOrderType="frequencyDesc"),
              VectorAssembler(inputCols=list(features), outputCol="features"),
              VectorIndexer(inputCol="features", outputCol="indexedFeatures", maxCategories=max_categories,
                            handleInvalid=unseen)]
    cast = rows.withColumns({f: F.col(f).cast("double") for f in features})
    return Pipeline(stages=stages).fit(cast)


def tree_rows(rows: DataFrame, features=TREE_FEATURES, label=TREE_LABEL) -> DataFrame:
    """Only the columns that the tree reads, so that they are cheap to cache."""
    return rows.select(label, *features)


def _tree(seed: int, max_depth: int = 5, max_bins: int = 32) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol="indexedLabel", featuresCol="indexedFeatures", impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)


def fit_whole(rows: DataFrame, seed: int = 1) -> PipelineModel:
    """Indexers and tree fitted on all rows, for scoring rows that come later."""
    indexers = fit_indexers(rows, unseen="keep")
    cast = rows.withColumns({f: F.col(f).cast("double") for f in TREE_FEATURES})
    return PipelineModel(stages=[*indexers.stages, _tree(seed).fit(indexers.transform(cast))])


def fit_tree(rows: DataFrame, seed: int = 1, features=TREE_FEATURES, label=TREE_LABEL,
             train_share: float = 0.7):
    """Fit indexers on all rows, split with ``seed``, and train a Gini tree on the training part.

    Returns (model, train, test), where the model is a PipelineModel of the
    fitted indexers followed by the tree.
    """
    indexers = fit_indexers(rows, features, label)
    cast = rows.withColumns({f: F.col(f).cast("double") for f in features})
    labelled = split_label(cast, (train_share, 1 - train_share), seed=seed)
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    fitted_tree = _tree(seed).fit(indexers.transform(train))
    model = PipelineModel(stages=list(indexers.stages) + [fitted_tree])
    return model, train, test


def classifier_report(spark: SparkSession, model, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: complete rows, train and test sizes, hold-out accuracy, error and correlation."""
    scored = model.transform(test)
    hit = (F.col("prediction") == F.col("indexedLabel")).cast("double")
    m = scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(hit).alias("accuracy"),
                   F.try_divide(F.covar_samp("prediction", "indexedLabel"),
                                F.stddev_samp("prediction") * F.stddev_samp("indexedLabel")).alias("corr")).first()
    n_train = train.count()
    acc = m["accuracy"]
    return spark.createDataFrame(
        [(n_train + m["n_test"], n_train, m["n_test"], acc, None if acc is None else 1.0 - acc, m["corr"])],
        "n_rows bigint, n_train bigint, n_test bigint, accuracy double, test_error double, corr double")


def tree_shape(spark: SparkSession, model) -> DataFrame:
    """One row: depth, node count, class count and feature count of the fitted tree."""
    tree = model.stages[-1]
    return spark.createDataFrame([(tree.depth, tree.numNodes, tree.numClasses, tree.numFeatures)],
                                 "depth int, num_nodes int, num_classes int, num_features int")


def predicted_label(model: PipelineModel):
    """The label text of the column ``prediction``; the model has one label per class."""
    labels = model.stages[0].labelsArray[0]
    return F.array(*[F.lit(label) for label in labels])[F.col("prediction").cast("int")]


def minority_predictions(model, test: DataFrame, features=TREE_FEATURES, label=TREE_LABEL) -> DataFrame:
    """Held-out rows predicted as any class other than index 0, with the predicted rate code."""
    scored = model.transform(test).where(F.col("prediction") != 0.0)
    return scored.select(F.col("trip_distance").cast("double").alias("trip_distance"),
                         F.col("pickup_hour").cast("int").alias("pickup_hour"),
                         F.col("passenger_count").cast("int").alias("passenger_count"),
                         F.col(label).cast("int").alias("true_rate_code"),
                         predicted_label(model).cast("int").alias("predicted_rate_code"),
                         F.col("prediction").cast("int").alias("predicted_index"))

"""Score new trips with a saved fare regression and a saved rate-code tree."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmeter.functions import finite
from tickmeter.ml.classification import TREE_FEATURES, fit_whole, predicted_label, tree_rows
from tickmeter.ml.features import assemble
from tickmeter.ml.regression import FARE_FEATURES, fit_regression, regression_rows
from tickmeter.operators.trips import complete_timed_trips, with_pickup_hour


def save_trip_models(trips: DataFrame, folder: str) -> None:
    """Fit both models on ``trips`` and save them as ``<folder>/fare`` and ``<folder>/rate_code``."""
    fit_regression(regression_rows(with_pickup_hour(trips))).write().overwrite().save(f"{folder}/fare")
    rows = tree_rows(complete_timed_trips(trips)).persist()
    try:
        fit_whole(rows).write().overwrite().save(f"{folder}/rate_code")
    finally:
        rows.unpersist()


def score_trips(trips: DataFrame, folder: str) -> DataFrame:
    """Every trip with ``predicted_total`` and ``predicted_rate_code`` by the models saved in ``folder``.

    A prediction is NULL where a feature of its model is missing.
    """
    fare = GeneralizedLinearRegressionModel.load(f"{folder}/fare")
    tree = PipelineModel.load(f"{folder}/rate_code")

    def scored(rows, features, model, name, prediction):
        known = reduce(lambda a, b: a & b, [finite(F.col(f"_trip.{f}")) for f in features])
        filled = rows.withColumns({f: F.when(finite(F.col(f"_trip.{f}")), F.col(f"_trip.{f}")).otherwise(0)
                                  .cast("double") for f in features})
        return (model(filled).withColumn(name, F.when(known, prediction))
                .select("_trip", *[c for c in ("predicted_total", name) if c == name or c in rows.columns]))

    timed = with_pickup_hour(trips)
    rows = timed.select(F.struct(*timed.columns).alias("_trip"))
    rows = scored(rows, FARE_FEATURES, lambda df: fare.transform(assemble(df, FARE_FEATURES)),
                  "predicted_total", F.col("prediction"))
    # The first stage only indexes known labels; new trips need none.
    rows = scored(rows, TREE_FEATURES, PipelineModel(stages=tree.stages[1:]).transform,
                  "predicted_rate_code", predicted_label(tree).cast("int"))
    return rows.select(*[F.col(f"_trip.{c}") for c in trips.columns], "predicted_total", "predicted_rate_code")

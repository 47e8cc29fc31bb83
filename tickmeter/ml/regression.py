"""Ridge-penalised Gaussian regression of the trip total, with inference and tuning."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmeter.ml.features import assemble, finite_rows
from tickmeter.operators.sampling import split_label
from tickmeter.sources.tables import write_table

FARE_FEATURES = ["trip_distance", "pickup_hour", "passenger_count", "tip_amount"]
FARE_LABEL = "total_amount"


def regression_rows(df: DataFrame, features=FARE_FEATURES, label=FARE_LABEL) -> DataFrame:
    """Rows with every feature and the label finite, packed as (features, label)."""
    rows = finite_rows(df, list(features) + [label]).select(*features, F.col(label).cast("double").alias("label"))
    return assemble(rows, list(features))


def _glr(reg: float, intercept: bool) -> GeneralizedLinearRegression:
    return GeneralizedLinearRegression(family="gaussian", link="identity", maxIter=100,
                                       regParam=reg, fitIntercept=intercept,
                                       featuresCol="features", labelCol="label")


def fit_regression(rows: DataFrame, reg: float = 0.3, intercept: bool = True) -> GeneralizedLinearRegressionModel:
    """Fit the Gaussian identity-link GLM.

    Minimises (1/2n)·Σ(y − b0 − x·b)² + (reg / (2·sd(y)))·Σ var(x_j)·b_j²
    (population statistics, intercept unpenalised): one pass builds the
    normal equations on the executors and the driver solves a small system.
    """
    return _glr(reg, intercept).fit(rows)


def coefficients(spark: SparkSession, model, features=FARE_FEATURES) -> DataFrame:
    """One row per term: the features in order, then 'intercept'."""
    rows = [(f, float(c)) for f, c in zip(features, model.coefficients)]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def inference(spark: SparkSession, model, features=FARE_FEATURES) -> DataFrame:
    """Per term: coefficient, standard error, t and p value, with the fit statistics repeated."""
    s = model.summary
    terms = list(features) + (["intercept"] if model.getFitIntercept() else [])
    coefs = [float(c) for c in model.coefficients] + ([float(model.intercept)] if model.getFitIntercept() else [])
    se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    stats = (float(s.dispersion), float(s.nullDeviance), float(s.deviance),
             int(s.residualDegreeOfFreedomNull), int(s.residualDegreeOfFreedom), float(s.aic))
    rows = [(t, c, float(e), float(tt), float(p)) + stats
            for t, c, e, tt, p in zip(terms, coefs, se, tv, pv)]
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, t_value double, "
                                       "p_value double, dispersion double, null_deviance double, "
                                       "deviance double, df_null bigint, df_residual bigint, aic double")


def residuals(model, rows: DataFrame, features=FARE_FEATURES) -> DataFrame:
    """Per fitted row: the features, label, prediction and residual = label − prediction."""
    scored = model.transform(rows)
    return scored.select(*features, "label", "prediction",
                         (F.col("label") - F.col("prediction")).alias("residual"))


def fit_tuned(labelled: DataFrame, regs=(0.1, 0.01), intercepts=(False, True), seed: int = 12345,
              train_ratio: float = 0.8):
    """Grid search on the rows whose ``split`` is 'train'; the winner is refitted on all of them.

    Returns the fitted validation model and the grid as (penalty, intercept) pairs.
    """
    glr = _glr(0.0, True)
    grid = (ParamGridBuilder().addGrid(glr.regParam, list(regs))
            .addGrid(glr.fitIntercept, list(intercepts)).build())
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="label", predictionCol="prediction")
    tvs = TrainValidationSplit(estimator=glr, estimatorParamMaps=grid, evaluator=evaluator,
                               trainRatio=train_ratio, seed=seed)
    fitted = tvs.fit(labelled.where(F.col("split") == "train"))
    return fitted, [(float(point[glr.regParam]), bool(point[glr.fitIntercept])) for point in grid]


def tune(spark: SparkSession, rows: DataFrame, split_seed: int = 12345) -> DataFrame:
    """Grid search on a seeded 90/10 split, refit of the winner on all training rows, hold-out score.

    One row per grid point: validation RMSE, whether it was chosen, and on
    the chosen row the hold-out RMSE and correlation of label and prediction.
    """
    labelled = split_label(rows, (0.9, 0.1), seed=split_seed).persist()
    try:
        fitted, grid = fit_tuned(labelled)
        metrics = [float(m) for m in fitted.validationMetrics]
        best = metrics.index(min(metrics))
        err = F.col("label") - F.col("prediction")
        corr = F.try_divide(F.covar_samp("label", "prediction"), F.stddev_samp("label") * F.stddev_samp("prediction"))
        score = (fitted.bestModel.transform(labelled.where(F.col("split") == "test"))
                 .agg(F.sqrt(F.avg(err * err)).alias("rmse"), corr.alias("corr"), F.count(F.lit(1)).alias("n")).first())
        report = [(reg, intercept, metrics[i], i == best, score["rmse"] if i == best else None,
                   score["corr"] if i == best else None, score["n"]) for i, (reg, intercept) in enumerate(grid)]
        return spark.createDataFrame(report, "reg_param double, fit_intercept boolean, validation_rmse double, "
                                             "chosen boolean, test_rmse double, test_corr double, n_test bigint")
    finally:
        labelled.unpersist()


def save_holdout_predictions(rows: DataFrame, output: str, split_seed: int = 12345) -> None:
    """Tune as :func:`tune` does; save the winner to ``<output>/model`` and score the held-out rows.

    ``<output>/predictions`` holds each held-out row's features, label and prediction, and the
    winner's penalty and intercept setting.
    """
    labelled = split_label(rows, (0.9, 0.1), seed=split_seed).persist()
    try:
        model = fit_tuned(labelled)[0].bestModel
        model.write().overwrite().save(f"{output}/model")
        scored = model.transform(labelled.where(F.col("split") == "test"))
        write_table(scored.select("trip_distance", F.col("pickup_hour").cast("int"), F.col("passenger_count").cast("int"),
                                  "tip_amount", "label", "prediction", F.lit(model.getRegParam()).alias("reg_param"),
                                  F.lit(model.getFitIntercept()).alias("fit_intercept")), f"{output}/predictions")
    finally:
        labelled.unpersist()

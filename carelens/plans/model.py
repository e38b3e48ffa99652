"""Follow-up completion model: design matrix, split, scaling, logistic regression, scoring.

Training runs on MLlib (gradients are aggregated across executors); only model parameters,
scaling statistics and class counts reach the driver. Scoring applies the fitted weights as a
column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import risk_category
from carelens.operators.split import stratified_split
from carelens.sources.tables import stash

# Predictors in design-matrix order. Baselines without a column: Under 40, male, Mammogram,
# Monday.
PREDICTORS = (
    "age_40_49", "age_50_64", "age_65_plus", "gender_female", "gender_other",
    "screening_colonoscopy", "screening_prostate", "screening_cervical", "screening_other",
    "days_to_result", "day_tuesday", "day_wednesday", "day_thursday", "day_friday",
    "day_saturday", "day_sunday",
)
SCALED = "days_to_result"


def feature_matrix(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """screening_id, label and the 16 predictors as an array of doubles; NULL becomes 0.
    ``keep`` adds columns after them."""
    return features.select(
        "screening_id",
        F.col("outcome_binary").cast("bigint").alias("label"),
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in PREDICTORS]).alias(
            "features"),
        *keep,
    )


def split_rows(matrix: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Feature matrix rows with their stratified ``split``."""
    return stratified_split(matrix, "screening_id", "label", test_fraction, seed)


@dataclass(frozen=True)
class Scaling:
    """Training mean and population deviation of the scaled predictor (deviation 0 -> 1)."""

    mean: float
    std: float


def scaling_stats(split: DataFrame) -> Scaling:
    idx = PREDICTORS.index(SCALED)
    row = split.where(F.col("split") == "train").agg(
        F.avg(F.col("features")[idx]).alias("m"),
        F.stddev_pop(F.col("features")[idx]).alias("s"),
    ).first()
    mean = float(row["m"]) if row["m"] is not None else 0.0
    std = float(row["s"]) if row["s"] is not None else 0.0
    return Scaling(mean, std if std > 0 else 1.0)


def standardize(split: DataFrame, scaling: Scaling) -> DataFrame:
    """Replace the scaled predictor inside ``features`` by its z-score."""
    idx = PREDICTORS.index(SCALED)
    z = (F.col("features")[idx] - F.lit(scaling.mean)) / F.lit(scaling.std)
    parts = [z if i == idx else F.col("features")[i] for i in range(len(PREDICTORS))]
    return split.withColumn("features", F.array(*parts))


def standardized_days(split: DataFrame, scaling: Scaling) -> DataFrame:
    idx = PREDICTORS.index(SCALED)
    days = F.col("features")[idx]
    return split.select(
        "screening_id", "split", days.alias("days_to_result"),
        ((days - F.lit(scaling.mean)) / F.lit(scaling.std)).alias("days_to_result_z"))


@dataclass(frozen=True)
class FollowupModel:
    """Fitted weights (in predictor order), intercept and the scaling used in training."""

    coefficients: tuple[float, ...]
    intercept: float
    scaling: Scaling
    train_rows: int

    def logit(self, features: Column) -> Column:
        """Linear predictor over an array column of standardized features."""
        expr = F.lit(self.intercept)
        for i, w in enumerate(self.coefficients):
            expr = expr + features[i] * F.lit(w)
        return expr

    def raw_weights(self) -> tuple[list[float], float]:
        """Weights and intercept for features that are not standardized."""
        at, weights = PREDICTORS.index(SCALED), list(self.coefficients)
        weights[at] /= self.scaling.std
        return weights, self.intercept - weights[at] * self.scaling.mean

    def probability(self, features: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit(features)))


def fit_followup_model(standardized: DataFrame, scaling: Scaling,
                       max_iter: int = 1000, tol: float = 1e-9) -> FollowupModel:
    """Logistic regression minimising summed log-loss + 1/2 ||w||^2 (intercept free).

    MLlib minimises mean log-loss + regParam/2 ||w||^2, so regParam = 1 / n_train gives the
    same optimum; standardization is off so the penalty applies to the weights as fitted.
    """
    train = standardized.where(F.col("split") == "train").select(
        F.col("label").cast("double").alias("label"),
        array_to_vector("features").alias("features"))
    n = train.count()
    if n == 0:
        return FollowupModel(tuple(0.0 for _ in PREDICTORS), 0.0, scaling, 0)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / n, elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
        family="binomial")
    fitted = lr.fit(train)
    return FollowupModel(tuple(float(w) for w in fitted.coefficients.toArray()),
                         float(fitted.intercept), scaling, n)


def coefficient_table(spark: SparkSession, model: FollowupModel) -> DataFrame:
    """feature, coefficient, odds_ratio, abs_coefficient for the 16 predictors."""
    rows = [(f, w) for f, w in zip(PREDICTORS, model.coefficients)]
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    return df.select("feature", "coefficient", F.exp("coefficient").alias("odds_ratio"),
                     F.abs("coefficient").alias("abs_coefficient"))


def odds_ratio_intervals(matrix: DataFrame) -> DataFrame:
    """Each predictor's odds ratio with its standard error and 95 % interval, fitted to all rows.

    Errors come from the inverse of the penalised log-loss's second derivative at the optimum. Rows
    with equal predictors are counted first; what then reaches the driver is one number per pair of
    predictors. Labels of a single class give no rows.
    """
    spark = matrix.sparkSession
    rows = stash(spark, matrix.select("features", "label", F.lit("train").alias("split")), "matrix")
    found = []
    if rows.select("label").distinct().count() == 2:
        scaling = scaling_stats(rows)
        scaled = standardize(rows, scaling)
        model = fit_followup_model(scaled, scaling)
        p = model.probability(F.col("features"))
        alike = scaled.groupBy("features").agg(F.count(F.lit(1)).alias("n")).select(
            F.concat("features", F.array(F.lit(1.0))).alias("x"), (F.col("n") * p * (1 - p)).alias("w"))
        size = len(PREDICTORS) + 1
        pairs = [(i, j) for i in range(size) for j in range(i, size)]
        sums = alike.agg(*[F.sum(F.col("w") * F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).first()
        curvature = np.diag([1.0] * len(PREDICTORS) + [0.0])
        for (i, j), value in zip(pairs, sums):
            curvature[i, j] += value
            curvature[j, i] = curvature[i, j]
        errors = np.sqrt(np.diag(np.linalg.inv(curvature)))
        found = [(name, weight, float(error))
                 for name, weight, error in zip(PREDICTORS, model.coefficients, errors)]
    table = spark.createDataFrame(found, "feature string, coefficient double, std_error double")
    margin = 1.96 * F.col("std_error")
    return table.select("feature", "coefficient", F.exp("coefficient").alias("odds_ratio"), "std_error",
                        F.exp(F.col("coefficient") - margin).alias("odds_ratio_low"),
                        F.exp(F.col("coefficient") + margin).alias("odds_ratio_high"))


def top_features(coefs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` predictors with the largest |coefficient|, ranked; ties by feature name."""
    from pyspark.sql import Window

    # The coefficient table has one row per predictor (16), so one ordered window is small.
    w = Window.orderBy(F.col("abs_coefficient").desc(), F.col("feature").asc())
    return coefs.select(F.row_number().over(w).cast("bigint").alias("rank"), "*").where(
        F.col("rank") <= k)


def score(standardized: DataFrame, model: FollowupModel) -> DataFrame:
    """Adds ``probability`` and ``prediction`` (1 when probability > 0.5)."""
    p = model.probability(F.col("features"))
    return standardized.withColumn("probability", p).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("bigint"))


def predictions_table(scored: DataFrame) -> DataFrame:
    """Scores in the supplied-scores layout."""
    return scored.select(
        "screening_id", F.col("label").alias("outcome_binary"),
        F.col("probability").alias("predicted_completion_probability"),
        F.col("prediction").alias("predicted_outcome"),
        risk_category("probability").alias("risk_category"),
    )


def test_rows(n: int, test_fraction: float = 0.25) -> int:
    return math.ceil(test_fraction * n - 1e-12)

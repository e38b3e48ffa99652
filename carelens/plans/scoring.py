"""A stored follow-up model: fitted once, loaded by every later scoring run; and its backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import outreach_priority, pct, timestamp_literal
from carelens.operators.ranking import roc_auc
from carelens.plans import model as followup_model
from carelens.plans.model import FollowupModel, Scaling
from carelens.sources.tables import VersionedTable, stash

MODEL_SCHEMA = ("coefficients array<double>, intercept double, mean double, std double, "
                "train_rows bigint, fitted_until_micros bigint")


class StoredScores:
    """A follow-up model and the predictions it made, kept as tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.models = VersionedTable(spark, f"{root}/model")
        self.predictions = VersionedTable(spark, f"{root}/predictions")

    def fit(self, features: DataFrame, until: dt.datetime) -> FollowupModel:
        """Fit the model to all rows of ``features``, which hold what was delivered ``until`` then;
        store weights and scaling, and the fitted rows' own predictions."""
        rows = stash(self.spark, followup_model.feature_matrix(features), "fitted_rows").withColumn(
            "split", F.lit("train"))
        scaling = followup_model.scaling_stats(rows)
        standardized = followup_model.standardize(rows, scaling)
        fitted = followup_model.fit_followup_model(standardized, scaling)
        until_micros = self.spark.range(1).select(
            F.unix_micros(timestamp_literal(until))).first()[0]
        self.models.write(self.spark.createDataFrame(
            [(list(fitted.coefficients), fitted.intercept, scaling.mean, scaling.std,
              fitted.train_rows, until_micros)], MODEL_SCHEMA).coalesce(1))
        self.predictions.write(followup_model.score(standardized, fitted).select(
            "screening_id", F.col("probability").alias("predicted_completion_probability"),
            F.lit(True).alias("was_fitted")))
        return fitted

    def load(self) -> tuple[FollowupModel, int]:
        """The newest stored model, and the time in microseconds up to which it knew deliveries."""
        row = self.models.read().first()
        return FollowupModel(tuple(row["coefficients"]), row["intercept"],
                             Scaling(row["mean"], row["std"]), row["train_rows"]), \
            row["fitted_until_micros"]

    def score_new(self, features: DataFrame) -> DataFrame:
        """Score the rows of ``features`` whose ``loaded_at`` is later than what the stored model
        knew, and merge the scores into the stored predictions, one row per screening.

        Returns the scored rows with their outreach tier; ``previously_known`` marks screenings that
        the model was fitted to.
        """
        fitted, until = self.load()
        new = features.where(F.col("loaded_at") > F.timestamp_micros(F.lit(until)))
        rows = followup_model.standardize(followup_model.feature_matrix(new), fitted.scaling)
        stored = self.predictions.read()
        known = stored.select("screening_id", "was_fitted")
        scored = stash(self.spark, followup_model.score(rows, fitted).join(
            known, "screening_id", "left").select(
            "screening_id", F.col("probability").alias("predicted_completion_probability"),
            F.coalesce("was_fitted", F.lit(False)).alias("was_fitted")), "new_scores")
        kept = stored.join(scored.select("screening_id"), "screening_id", "left_anti")
        self.predictions.write(kept.unionByName(scored))
        return scored.select(
            "screening_id", "predicted_completion_probability",
            outreach_priority("predicted_completion_probability").alias("outreach_priority"),
            F.col("was_fitted").alias("previously_known"))


def followup_model_backtest(features: DataFrame) -> DataFrame:
    """Test the model on every quarter of ``result_date`` but the first, fitted to all earlier ones.

    One row per tested quarter. Only the fits run one after another (one per calendar quarter); all
    quarters are scored and measured together. Where the earlier rows hold one class only, there is
    no model and its figures are NULL.
    """
    spark = features.sparkSession
    dated = features.where(F.col("result_date").isNotNull())
    rows = stash(spark, followup_model.feature_matrix(dated, keep=("result_date",)).withColumn(
        "quarter_start", F.trunc("result_date", "quarter")), "backtest_rows")
    sizes = sorted(tuple(r) for r in rows.groupBy("quarter_start").agg(
        F.count(F.lit(1)), F.sum("label")).collect())
    fits, seen, completed = [], 0, 0
    for start, size, positives in sizes:
        if seen:
            weights = (None, None)
            if 0 < completed < seen:
                train = rows.where(F.col("quarter_start") < F.lit(start)).withColumn(
                    "split", F.lit("train"))
                scaling = followup_model.scaling_stats(train)
                fitted = followup_model.fit_followup_model(
                    followup_model.standardize(train, scaling), scaling)
                weights = fitted.raw_weights()
            fits.append((start, seen, *weights))
        seen, completed = seen + size, completed + positives
    models = spark.createDataFrame(
        fits, "quarter_start date, train_rows bigint, weights array<double>, intercept double")
    logit = F.col("intercept") + F.aggregate(
        F.zip_with("features", "weights", lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    # one row per quarter: bounded by the calendar
    scored = rows.join(F.broadcast(models), "quarter_start").withColumn("logit", logit).withColumn(
        "probability", 1 / (1 + F.exp(-F.col("logit"))))
    surprise = F.when(F.col("label") == 1, -F.col("logit")).otherwise(F.col("logit"))
    measured = scored.groupBy("quarter_start", "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("completion_rate"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.log1p(F.exp(surprise))).alias("log_loss"))
    areas = roc_auc(scored, "probability", "label", by=["quarter_start"]).select(
        "quarter_start", "roc_auc")
    return measured.join(areas, "quarter_start", "left")


def tier_agreement(supplied: DataFrame, modelled: DataFrame, tiers: tuple[str, ...]) -> DataFrame:
    """Per outreach tier, how many screenings the supplied and the model's scores put there, and how
    many both did. Each table has one ``outreach_priority`` per ``screening_id``."""
    both = supplied.select("screening_id", F.col("outreach_priority").alias("supplied")).join(
        modelled.select("screening_id", F.col("outreach_priority").alias("modelled")), "screening_id")
    cells = both.groupBy("supplied", "modelled").agg(F.count(F.lit(1)).alias("n"))
    tier = F.explode(F.array(*[F.lit(t) for t in tiers])).alias("outreach_priority")
    of = [F.col("supplied") == F.col("outreach_priority"),
          F.col("modelled") == F.col("outreach_priority")]
    # Every tier has a row even without screenings.
    every = cells.sparkSession.range(1).select(
        tier, F.lit(None).cast("string").alias("supplied"),
        F.lit(None).cast("string").alias("modelled"), F.lit(0).cast("bigint").alias("n"))
    counted = cells.select(tier, "supplied", "modelled", "n").unionByName(every).groupBy(
        "outreach_priority").agg(*[
            F.sum(F.when(when, F.col("n")).otherwise(0)).cast("bigint").alias(name)
            for name, when in (("supplied_screenings", of[0]), ("model_screenings", of[1]),
                               ("agreeing", of[0] & of[1]))])
    return counted.withColumn("agreement_pct", pct("agreeing", "supplied_screenings"))

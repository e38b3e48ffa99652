"""Named queries: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` holds the six raw program tables as Parquet (``raw_employers.parquet`` and so on).
Queries whose job is to store a table write it as the newest version of that table in the
session's shared work area and return it as read back; the rest return the lazy result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from carelens import params
from carelens.operators import classification
from carelens.operators.quality import run_checks
from carelens.operators.ranking import roc_auc
from carelens.plans import (claims, core, corrections, followed_in_time, followup, incremental, marts,
                            model, profiling, rules, scoring, statement, trend)
from carelens.plans import quality_suites as qs
from carelens.plans.build import Build
from carelens.sources.tables import (VersionedTable, new_run_dir, publish_table, replace_table, stash,
                                     table_root)


def _side_by_side(one_row: DataFrame, other_row: DataFrame) -> DataFrame:
    """Columns of two one-row results in one row; each holds a handful of metrics."""
    from pyspark.sql import types as T
    a, b = one_row.first(), other_row.first()
    schema = T.StructType(one_row.schema.fields + other_row.schema.fields)
    return one_row.sparkSession.createDataFrame([tuple(a) + tuple(b)], schema)


# staging
def stage_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers unchanged plus ``loaded_at``."""
    return Build(spark, data_dir).stg_employers


def stage_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members unchanged plus calendar ``age`` and ``loaded_at``."""
    return Build(spark, data_dir).stg_members


def stage_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments unchanged plus ``loaded_at``; no consent filter."""
    return Build(spark, data_dir).stg_enrollments


def stage_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers unchanged plus ``loaded_at``."""
    return Build(spark, data_dir).stg_providers


def stage_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening deliveries with ``days_to_result``; ``loaded_at`` is the ingestion time."""
    return Build(spark, data_dir).stg_screenings


# dimensions and fact
def dim_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer dimension, written as a table and read back."""
    return replace_table(spark, data_dir, Build(spark, data_dir).dim_employer, "dim_employer")


def dim_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member dimension (one row per member), written as a table and read back."""
    return replace_table(spark, data_dir, Build(spark, data_dir).dim_member, "dim_member")


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider dimension, written as a table and read back."""
    return replace_table(spark, data_dir, Build(spark, data_dir).dim_provider, "dim_provider")


def fct_screenings_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening fact rebuilt from all deliveries, written as a table and read back."""
    return replace_table(spark, data_dir, Build(spark, data_dir).fct, "fct_screenings")


def member_enrollment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening history per enrollment, written as a table and read back."""
    return replace_table(spark, data_dir, Build(spark, data_dir).summary, "member_enrollment_summary")


# client marts
def mart_program_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program health per employer with its 0-100 score."""
    return replace_table(spark, data_dir, Build(spark, data_dir).mart_program_health(), "mart_program_health")


def mart_program_health_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program health per employer with the documented speed-points rule."""
    return replace_table(spark, data_dir, Build(spark, data_dir).mart_program_health(corrected=True),
                   "mart_program_health_corrected")


def mart_population_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening rate, engagement segment and care gap per employer and demographic cell."""
    return replace_table(spark, data_dir, Build(spark, data_dir).mart_population_insights(),
                   "mart_population_insights")


def mart_outcomes_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per employer, rolled up through (type, result) groups."""
    return replace_table(spark, data_dir, Build(spark, data_dir).mart_outcomes_summary(),
                   "mart_outcomes_summary")


def mart_outcomes_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per employer with members counted and averages taken over screenings."""
    return replace_table(spark, data_dir, Build(spark, data_dir).mart_outcomes_summary(corrected=True),
                   "mart_outcomes_summary_corrected")


def employer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employer with program health and outcomes scores side by side."""
    b = Build(spark, data_dir)
    return marts.employer_scorecard(b.mart_program_health(), b.mart_outcomes_summary())


# follow-up analysis
def prep_followup_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and indicators for every screening needing follow-up, written and read back."""
    return replace_table(spark, data_dir, Build(spark, data_dir).followup_features, "prep_followup_analysis")


def analysis_followup_descriptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rate overall and by five dimensions."""
    b = Build(spark, data_dir)
    return followup.analysis_followup_descriptive(b.followup_features, b.run_ts)


def mart_followup_risk_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk category, score and outreach tier from the supplied scores, written and read back."""
    return replace_table(spark, data_dir, Build(spark, data_dir).risk_prediction(),
                   "mart_followup_risk_prediction")


def analysis_followup_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text monitoring report of the supplied scores."""
    b = Build(spark, data_dir)
    return followup.analysis_followup_risk_summary(b.risk_prediction(), b.run_ts)


def outreach_tiers_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outreach workload per screening employer and tier."""
    b = Build(spark, data_dir)
    return followup.outreach_tiers_by_employer(b.risk_prediction(keep=("employer_id",)))


def care_gap_outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open follow-ups with contact details and outreach tier."""
    b = Build(spark, data_dir)
    return followup.care_gap_outreach_list(b.fct, b.dim_member, b.supplied_predictions, b.as_of)


# supplied score evaluation
def _scored_supplied(spark: SparkSession, data_dir: str) -> DataFrame:
    return Build(spark, data_dir).risk_prediction().where(
        F.col("predicted_completion_probability").isNotNull())


def _supplied_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.confusion_counts(
        _scored_supplied(spark, data_dir), "actual_completed_binary", "predicted_completed")


def supplied_score_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the supplied scores."""
    return classification.binary_metrics(_supplied_counts(spark, data_dir))


def supplied_score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four confusion cells of the supplied scores."""
    return classification.confusion_matrix(_supplied_counts(spark, data_dir))


def supplied_score_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support of the supplied scores."""
    return classification.classification_report(_supplied_counts(spark, data_dir))


def supplied_score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the supplied probabilities."""
    return roc_auc(_scored_supplied(spark, data_dir), "predicted_completion_probability",
                   "actual_completed_binary")


def supplied_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean probability and actual completion per risk category of supplied scores."""
    return _scored_supplied(spark, data_dir).groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("predicted_completion_probability").alias("mean_probability"),
        F.avg("actual_completed_binary").alias("actual_completion_rate"),
    )


# profiling of the follow-up table
def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per outcome value of the follow-up table."""
    return profiling.outcome_distribution(Build(spark, data_dir).followup_features,
                                          "outcome_binary")


def followup_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column of the follow-up table, for columns that have any."""
    return profiling.null_profile(Build(spark, data_dir).followup_features)


def days_to_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, min and max turnaround among follow-up screenings."""
    return profiling.numeric_summary(Build(spark, data_dir).followup_features, "days_to_result")


# follow-up model
def followup_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16-predictor design matrix and label."""
    return model.feature_matrix(Build(spark, data_dir).followup_features)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    # the matrix is stored once: the split reads it twice (class counts, then ranks)
    matrix = stash(spark, model.feature_matrix(Build(spark, data_dir).followup_features),
                   "followup_matrix")
    return stash(spark, model.split_rows(matrix), "followup_split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 75/25 split of the follow-up rows keeping class shares."""
    return _split(spark, data_dir).select("screening_id", "split")


def standardize_days_to_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnaround z-scores with training mean and population deviation."""
    split = _split(spark, data_dir)
    return model.standardized_days(split, model.scaling_stats(split))


class _Fitted:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.split = _split(spark, data_dir)
        self.scaling = model.scaling_stats(self.split)
        self.standardized = model.standardize(self.split, self.scaling)
        self.model = model.fit_followup_model(self.standardized, self.scaling)
        self.spark = spark

    def coefficients(self) -> DataFrame:
        return model.coefficient_table(self.spark, self.model)

    def scored(self) -> DataFrame:
        return model.score(self.standardized, self.model)

    def test_scored(self) -> DataFrame:
        return self.scored().where(F.col("split") == "test")

    def evaluation(self) -> DataFrame:
        test = self.test_scored()
        metrics = classification.binary_metrics(
            classification.confusion_counts(test, "label", "prediction"))
        auc = roc_auc(test, "probability", "label").select("roc_auc")
        return _side_by_side(metrics, auc).select(
            F.col("rows").cast("bigint").alias("test_rows"), "accuracy", "precision", "recall",
            "f1", "roc_auc")


def fit_followup_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient and odds ratio per predictor of the fitted follow-up model."""
    return _Fitted(spark, data_dir).coefficients()


def evaluate_followup_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set accuracy, precision, recall, F1 and ROC-AUC of the fitted model."""
    return _Fitted(spark, data_dir).evaluation()


def score_all_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores for every follow-up screening, in the supplied-scores layout."""
    return replace_table(spark, data_dir, model.predictions_table(_Fitted(spark, data_dir).scored()),
                   "followup_predictions")


def top_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten strongest predictors of the fitted model."""
    return model.top_features(_Fitted(spark, data_dir).coefficients(), 10)


def followup_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data size, predictor count, test metrics and five strongest predictors."""
    fitted = _Fitted(spark, data_dir)
    sizes = fitted.split.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    ev = fitted.evaluation()
    facts = _side_by_side(sizes, ev.drop("test_rows")).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"),
                 F.lit(None).cast("string").alias("detail"))
        for name, col in (("total_records", "total_records"), ("train_rows", "train_rows"),
                          ("test_rows", "test_rows"), ("accuracy", "accuracy"),
                          ("precision", "precision"), ("recall", "recall"), ("f1", "f1"),
                          ("roc_auc", "roc_auc"))
    ])))
    count = spark.range(1).select(F.lit("features").alias("metric"),
                                  F.lit(float(len(model.PREDICTORS))).alias("value"),
                                  F.lit(None).cast("string").alias("detail"))
    top = model.top_features(fitted.coefficients(), 5).select(
        F.concat(F.lit("top_feature_"), F.col("rank").cast("string")).alias("metric"),
        F.col("coefficient").alias("value"), F.col("feature").alias("detail"))
    return facts.unionByName(count).unionByName(top)


def outreach_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, split, scaling, fit, scoring, then the outreach table from the model's scores."""
    b = Build(spark, data_dir)
    fitted = _Fitted(spark, data_dir)
    preds = stash(spark, model.predictions_table(fitted.scored()), "followup_predictions")
    return replace_table(spark, data_dir, b.risk_prediction(predictions=preds), "mart_followup_risk_prediction")


def rule_based_completion_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive scorecard estimate of completion per follow-up screening."""
    return rules.rule_based_completion_score(Build(spark, data_dir).followup_features)


def rule_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard versus actual completion per risk category."""
    return rules.rule_score_calibration(
        rules.rule_based_completion_score(Build(spark, data_dir).followup_features))


def model_vs_rule_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of the fitted model and of the rule scorecard on the same test rows."""
    b = Build(spark, data_dir)
    fitted = _Fitted(spark, data_dir)
    test = fitted.test_scored().select("screening_id", "label", "probability")
    rule = rules.rule_based_completion_score(b.followup_features).select("screening_id", "score")
    both = test.join(rule, "screening_id", "left")
    n = F.col("positives") + F.col("negatives")
    m = roc_auc(both, "probability", "label").select(
        F.lit("model").alias("scorer"), n.alias("test_rows"), "roc_auc")
    r = roc_auc(both, "score", "label").select(
        F.lit("rule").alias("scorer"), n.alias("test_rows"), "roc_auc")
    return m.unionByName(r)


# eligibility
def screening_eligibility_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible screening types per member under the base rules."""
    return rules.screening_eligibility(Build(spark, data_dir).dim_member,
                                       rules.BASE_ELIGIBILITY)


def screening_eligibility_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible screening types per member under the expanded rules."""
    return rules.screening_eligibility(Build(spark, data_dir).dim_member,
                                       rules.EXPANDED_ELIGIBILITY)


def eligible_unscreened_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible screening types each member has never had (an anti join against the fact)."""
    b = Build(spark, data_dir)
    eligible = rules.screening_eligibility(b.dim_member, rules.EXPANDED_ELIGIBILITY,
                                           keep=("employer_id",))
    # distinct (member, type) pairs: a member with very many screenings collapses map-side
    had = b.fact("member_id", "screening_type").where(
        F.col("screening_type").isNotNull()).distinct()
    return eligible.join(had, ["member_id", "screening_type"], "left_anti").select(
        "member_id", "employer_id", "screening_type", "expected_share")


# data quality
def _model_tables(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> dict:
    """Build and store the named models (and what they need), keyed by table name."""
    from carelens.plans.refresh import Refresh
    job = Refresh(spark, data_dir, new_run_dir(spark, "models"))
    wanted = set(names)
    deps = {name: d for name, d, _ in job.steps()}
    stack = list(names)
    while stack:
        for d in deps.get(stack.pop(), ()):
            if d not in wanted:
                wanted.add(d)
                stack.append(d)
    for name, d, step in job.steps():
        if name in wanted:
            step()
    raw = {n: job.build.raw.get(n) for n in ("raw_employers", "raw_members", "raw_enrollments",
                                             "raw_providers", "raw_screenings",
                                             "raw_followup_predictions")}
    return {**raw, **job.tables}


def _suite(spark: SparkSession, data_dir: str, checks, models: tuple[str, ...]) -> DataFrame:
    tables = _model_tables(spark, data_dir, models)
    return run_checks(tables, checks)


def quality_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the raw source tables."""
    return _suite(spark, data_dir, qs.raw_source_checks(), ())


def quality_core_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on dimensions, fact and enrollment summary."""
    return _suite(spark, data_dir, qs.core_model_checks(),
                  ("dim_employer", "dim_member", "dim_provider", "fct_screenings",
                   "member_enrollment_summary"))


def quality_client_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the three client marts."""
    return _suite(spark, data_dir, qs.client_mart_checks(),
                  ("mart_program_health", "mart_population_insights", "mart_outcomes_summary"))


def quality_internal_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the follow-up features, descriptive report and outreach table."""
    return _suite(spark, data_dir, qs.internal_ops_checks(),
                  ("prep_followup_analysis", "analysis_followup_descriptive",
                   "mart_followup_risk_prediction"))


def quality_screening_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared checks on the screening fact, including cost and date order."""
    tables = _model_tables(spark, data_dir,
                           ("dim_employer", "dim_member", "dim_provider", "fct_screenings"))
    return qs.screening_fact_report(tables)


def quality_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check on raw tables, core models and marts, with pass/warn/error."""
    from carelens.plans.refresh import MODEL_TABLES
    return _suite(spark, data_dir, qs.all_checks(), MODEL_TABLES)


def check_members_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member records missing employer or birth date."""
    return qs.members_missing_required(Build(spark, data_dir).raw.raw_members)


def check_duplicate_screening_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening ids delivered more than once, with their distinct versions."""
    return profiling.duplicate_deliveries(Build(spark, data_dir).raw.raw_screenings)


def _raw_tables(spark: SparkSession, data_dir: str) -> dict:
    b = Build(spark, data_dir)
    return {n: b.raw.get(n) for n in ("raw_employers", "raw_members", "raw_enrollments",
                                      "raw_providers", "raw_screenings",
                                      "raw_followup_predictions")}


def check_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored category values outside their documented lists."""
    return qs.unknown_categories(_raw_tables(spark, data_dir))


def check_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to members, employers, providers or screenings that do not exist."""
    return qs.orphan_references(_raw_tables(spark, data_dir))


def check_screening_cost_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact screenings with a negative cost."""
    return Build(spark, data_dir).fact("screening_id", "employer_id", "cost").where(
        F.col("cost") < 0)


def check_screening_date_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact screenings whose result predates the screening."""
    return Build(spark, data_dir).fact(
        "screening_id", "screening_date", "result_date", "days_to_result").where(
        F.col("result_date") < F.col("screening_date"))


def check_program_health_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers whose program health rates or score fall outside their ranges."""
    return qs.program_health_range_failures(Build(spark, data_dir).mart_program_health())


# profiling of deliveries and the fact
def screening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result, type and follow-up mix for recent arrivals and for all screenings."""
    b = Build(spark, data_dir)
    first = b.raw.raw_screenings.groupBy("screening_id").agg(
        F.min("ingested_at").alias("first_ingested_at"))
    return profiling.screening_profile(b.fct, first, params.CUTOFF)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and how often deliveries arrive, per month of arrival."""
    return profiling.late_arrival_profile(Build(spark, data_dir).raw.raw_screenings)


# quantiles and sketches
def _exact_quantiles(df: DataFrame, group: str, col: str) -> DataFrame:
    values = df.where(F.col(col).isNotNull())
    return values.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})").cast("bigint").alias(
            "median_days"),
        F.expr(f"percentile_disc(0.9) WITHIN GROUP (ORDER BY {col})").cast("bigint").alias(
            "p90_days"),
    )


def _approx_quantiles(df: DataFrame, group: str, col: str, accuracy: int = 10_000) -> DataFrame:
    """Quantile sketch per group: rank error at most n / accuracy (0.01% of n here)."""
    values = df.where(F.col(col).isNotNull())
    q = F.percentile_approx(col, [0.5, 0.9], accuracy)
    return values.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        group, "rows", F.col("_q")[0].cast("bigint").alias("median_days"),
        F.col("_q")[1].cast("bigint").alias("p90_days"))


def days_to_first_screening_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and p90 of days to first screening per employer."""
    return _exact_quantiles(Build(spark, data_dir).summary, "employer_id",
                            "days_to_first_screening")


def approx_days_to_first_screening_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and p90 of days to first screening per employer."""
    return _approx_quantiles(Build(spark, data_dir).summary, "employer_id",
                             "days_to_first_screening")


def approx_days_to_result_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and p90 turnaround per screening type."""
    return _approx_quantiles(Build(spark, data_dir).fact("screening_type", "days_to_result"),
                             "screening_type", "days_to_result")


def approx_members_screened_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact screenings and HyperLogLog++ distinct members per employer (1% relative error)."""
    return Build(spark, data_dir).fact("employer_id", "member_id").groupBy("employer_id").agg(
        F.count(F.lit(1)).alias("screenings"),
        F.approx_count_distinct("member_id", 0.01).cast("bigint").alias("approx_members"))


# incremental loads and point-in-time views
def fct_screenings_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact built from deliveries before the cutoff, then brought up to date incrementally."""
    from carelens.plans.incremental import (deliveries_until, fact_table,
                                            load_fact_incremental, merge_into_fact, read_fact)
    b = Build(spark, data_dir)
    root = f"{new_run_dir(spark, 'fct_incremental')}/fct_screenings"
    table = fact_table(spark, root)
    merge_into_fact(table, core.fct_screenings(deliveries_until(
        b.stg_screenings, params.CUTOFF, inclusive=False)), table.next_version(),
        one_per_key=True)
    load_fact_incremental(spark, b.stg_screenings, root)
    return read_fact(table)


def fact_as_of_ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as it stood at the cutoff time, from deliveries visible then."""
    from carelens.plans.incremental import fact_as_of
    return fact_as_of(Build(spark, data_dir).stg_screenings, params.CUTOFF)


def append_screenings_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New screenings numbered after the highest existing id and appended."""
    from carelens.plans.incremental import append_with_ids
    return append_with_ids(Build(spark, data_dir).stg_screenings, params.CUTOFF)


def publish_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact written partitioned by screening month; one report row per partition."""
    path = table_root(spark, data_dir, "fact_by_month")
    published = incremental.read_fact(incremental.fact_table(spark, path))
    return incremental.publish_fact_by_month(spark, Build(spark, data_dir).fct, path, published)


def member_enrollment_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary at the cutoff refreshed for members touched by later deliveries only."""
    from carelens.sources.tables import VersionedTable
    b = Build(spark, data_dir)
    run = new_run_dir(spark, "summary_incremental")
    facts = incremental.fact_table(spark, f"{run}/fct_screenings")
    first = incremental.merge_into_fact(
        facts, incremental.fact_as_of(b.stg_screenings, params.CUTOFF), facts.next_version(),
        one_per_key=True)
    old_fact = incremental.read_fact(facts, first)
    summaries = VersionedTable(spark, f"{run}/member_enrollment_summary")
    summaries.write(core.member_enrollment_summary(b.stg_enrollments, old_fact))
    incremental.load_fact_incremental(spark, b.stg_screenings, f"{run}/fct_screenings")
    refreshed = incremental.refresh_summary(spark, summaries.read(), b.stg_enrollments,
                                            incremental.read_fact(facts), old_fact,
                                            params.CUTOFF)
    summaries.write(refreshed)
    return summaries.read()


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily build of every model plus the quality suite; rows written per table.

    It starts from the tables that the last run over the same data folder left."""
    from carelens.plans.refresh import nightly_refresh as run
    return run(spark, data_dir, table_root(spark, data_dir, "nightly"))


def nightly_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the second of two nights changed in each table; the first one knew only the deliveries
    before the cutoff."""
    from carelens.plans import refresh
    from carelens.sources.raw import RawTables
    out = new_run_dir(spark, "nights")
    refresh.nightly_refresh(spark, data_dir, out,
                            raw=RawTables(spark, data_dir, delivered_before=params.CUTOFF))
    before = refresh.stored_versions(spark, out)
    refresh.nightly_refresh(spark, data_dir, out)
    return refresh.changes_since(spark, out, before)


def erase_withdrawn_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every stored table before and after members without consent were removed."""
    from carelens.plans.erasure import erase_withdrawn
    return erase_withdrawn(spark, data_dir)[1]


# streaming
def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    from carelens.streaming.screenings import read_feed
    return read_feed(spark, f"{data_dir.rstrip('/')}/raw_screenings*.parquet",
                     base_path=data_dir)


def fct_screenings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact kept current from the delivery feed read as a stream."""
    from carelens.streaming.screenings import stream_fact
    run = new_run_dir(spark, "fact_stream")
    return stream_fact(spark, _feed(spark, data_dir), f"{run}/fct_screenings",
                       f"{run}/_checkpoint")


def stream_screening_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that fail validation as they stream in, with the first failing reason."""
    from carelens.streaming.screenings import stream_with_quarantine
    run = new_run_dir(spark, "quarantine_stream")
    return stream_with_quarantine(spark, _feed(spark, data_dir),
                                  Build(spark, data_dir).raw.raw_members,
                                  f"{run}/fct_screenings", f"{run}/quarantine",
                                  f"{run}/_checkpoint")


def stream_followup_completion_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up need, completion and open gaps per employer, maintained from the stream."""
    from carelens.streaming.screenings import stream_completion_by_employer
    run = new_run_dir(spark, "completion_stream")
    return stream_completion_by_employer(spark, _feed(spark, data_dir), f"{run}/state",
                                         f"{run}/_checkpoint")


# files
def ingest_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed copies of the six raw feeds, with read and rejected record counts."""
    from functools import reduce

    from carelens.sources.files import ingest_table
    from carelens.sources.raw import table_path
    from carelens.sources.schemas import RAW_TABLES
    run = table_root(spark, data_dir, "ingested")
    parts = [ingest_table(spark, table_path(data_dir, t), t, f"{run}/{t}",
                          f"{run}/_rejected/{t}") for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def export_outreach_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outreach table exported as a CSV folder and read back with its schema."""
    from carelens.sources.files import export_csv, read_csv_export
    mart = Build(spark, data_dir).risk_prediction()
    path = export_csv(mart, f"{new_run_dir(spark, 'outreach_csv')}/outreach")
    return read_csv_export(spark, path, mart.schema)


def replay_fact_by_ingestion_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact built from the deliveries in the order of their days, with each day's load figures. A run
    goes on where the last one over the same folder ended or stopped."""
    from carelens.plans.replay import replay_by_ingestion_day
    return replay_by_ingestion_day(spark, Build(spark, data_dir).stg_screenings,
                                   table_root(spark, data_dir, "replay"))


# fitted-model evaluation tables
def _model_test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.confusion_counts(_Fitted(spark, data_dir).test_scored(), "label",
                                           "prediction")


def followup_model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four confusion cells of the fitted model on the held-out test rows."""
    return classification.confusion_matrix(_model_test_counts(spark, data_dir))


def followup_model_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support of the fitted model (test rows)."""
    return classification.classification_report(_model_test_counts(spark, data_dir))


def followup_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean model probability and actual completion per risk category, test rows."""
    from carelens.functions import risk_category
    test = _Fitted(spark, data_dir).test_scored()
    return test.groupBy(risk_category("probability").alias("risk_category")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("actual_completion_rate"),
    )


# delivery history, trends and the stored model
def screening_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a later delivery of a screening changed."""
    return corrections.screening_correction_log(Build(spark, data_dir).raw.raw_screenings)


def followup_outcome_within_60_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every needed follow-up 60 days after its result, or that the window is open."""
    b = Build(spark, data_dir)
    return corrections.followup_outcome_within_window(b.stg_screenings, b.as_of)


def provider_turnaround_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean turnaround per provider next to the one expected from its kinds of screening."""
    b = Build(spark, data_dir)
    return corrections.provider_turnaround_review(
        b.raw.raw_providers, b.fact("provider_id", "screening_type", "days_to_result"))


def employer_trend_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program health as at each quarter's end and outcomes of the quarter, per employer."""
    b = Build(spark, data_dir)
    # the fact is read by several aggregates
    fact = stash(spark, b.fact(*trend.FACT_COLUMNS), "trend_fact")
    return trend.employer_trend_by_quarter(b.raw.raw_employers, b.raw.raw_enrollments, fact)


def score_new_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores, by a model fitted at the cutoff, of follow-ups that arrived or changed since."""
    b = Build(spark, data_dir)
    scores = scoring.StoredScores(spark, new_run_dir(spark, "stored_scores"))
    then = incremental.fact_as_of(b.stg_screenings, params.CUTOFF)
    scores.fit(followup.followup_features(then, b.dim_member, b.run_ts), params.CUTOFF)
    return scores.score_new(followup.followup_features(b.fct, b.dim_member, b.run_ts,
                                                       keep=("loaded_at",)))


def followup_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the follow-up model does on each quarter when fitted to all earlier ones."""
    return scoring.followup_model_backtest(Build(spark, data_dir).followup_features)


def model_vs_supplied_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outreach tier, how often the model's tier agrees with the supplied score's."""
    from carelens.functions.bands import OUTREACH_TIERS
    return scoring.tier_agreement(Build(spark, data_dir).risk_prediction(),
                                  outreach_scoring_job(spark, data_dir), OUTREACH_TIERS)


# care after a result, statements and releases
def followup_claims_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Needed follow-ups dated by medical claims; claims of no follow-up go to a table of their own."""
    b = Build(spark, data_dir)
    fct = b.fact("screening_id", "member_id", "result_date", "follow_up_needed", "follow_up_completed_flag")
    matched = stash(spark, claims.claims_with_followup(b.raw.get("raw_claims"), fct), "matched_claims")
    replace_table(spark, data_dir, matched.where("screening_id is null").drop("screening_id"),
                  "claims_without_followup")
    return claims.followup_claims_reconciliation(fct, matched)


def open_window_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose 60-day follow-up window is open, with the probability of care in time."""
    return claims.open_window_outreach(Build(spark, data_dir).followup_features,
                                       followup_claims_reconciliation(spark, data_dir))


def cancers_after_normal_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a cancer followed a normal result within a year; those results are listed in the
    table ``screenings_to_reread``."""
    fct = Build(spark, data_dir).fact("screening_id", "member_id", "provider_id", "screening_type",
                                      "screening_date", "normal_flag", "cancer_detected_flag")
    followed = stash(spark, followed_in_time.cancers_after_normal(fct), "normal_results")
    replace_table(spark, data_dir, followed.where("cancer_date is not null"), "screenings_to_reread")
    return followed_in_time.cancers_after_normal_result(followed)


def time_to_first_screening_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of enrollments screened by each day after enrolling, per enrollment channel."""
    b = Build(spark, data_dir)
    return followed_in_time.time_to_first_screening_by_channel(
        b.raw.raw_enrollments, b.fact("member_id", "screening_date"))


def followup_odds_ratio_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors and 95 % intervals of the odds ratios of follow-up completion."""
    return model.odds_ratio_intervals(model.feature_matrix(Build(spark, data_dir).followup_features))


def employer_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost per employer with adjustments for late corrections; closed months stay as issued."""
    return statement.issue_statements(
        VersionedTable(spark, table_root(spark, data_dir, "employer_statements")),
        statement.employer_monthly_statement(Build(spark, data_dir).stg_screenings))

"""Queries that train and apply models on the landed exports."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.learned_extract import run_learned_extract, train_churn_model
from holdfast.models import charges, churn, forecast, hazard, rule_weights
from holdfast.models.clusters import CLUSTER_FEATURES, Clustering
from holdfast.models.explanations import explain
from holdfast.models.tree_segments import tree_segments
from holdfast.models.tuning import tune_churn_model
from holdfast.plans.inputs import (
    build_cleaning,
    resolve_output_path,
    load_scored_customers,
)
from holdfast.sources.tables import subscriber_records

_SCORE_AND_OUTCOME = ("churn_risk_score", "churn_flag")


def churn_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold churn probability for each customer."""
    return churn.out_of_fold_probabilities(load_scored_customers(spark, data_dir))


def churn_model_tuning(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rank churn model types and hyperparameters by cross-validation, and save the best model."""
    return tune_churn_model(
        load_scored_customers(spark, data_dir),
        resolve_output_path(spark, output_dir, "model"),
    )


def churn_model_explanations(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each feature's contribution to each customer's predicted churn score.

    ``model_path`` points to a saved model, such as the best model from tuning. If omitted, the
    default model is trained.
    """
    customers = load_scored_customers(spark, data_dir)
    if model_path:
        return explain(churn.ChurnModel.load(spark, model_path), customers)
    return explain(
        churn.ChurnModel.train(customers, churn.fit_predictor_encoding(customers)),
        customers,
    )


def learned_high_risk_detail(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, publish extracts with its scores, and return the detail extract."""
    customers = load_scored_customers(spark, data_dir)
    model_path = resolve_output_path(spark, output_dir, "model")
    train_churn_model(customers, model_path)
    extracts_path = resolve_output_path(spark, output_dir, "extracts")
    return run_learned_extract(customers, model_path, extracts_path).read("detail")


def next_batch_churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest export's churn from earlier exports and compare it with actuals."""
    return forecast.forecast_latest_export(subscriber_records(spark, data_dir))


def refit_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of the six risk rules to observed churn."""
    return rule_weights.refit_rule_weights(
        load_scored_customers(spark, data_dir, _SCORE_AND_OUTCOME)
    )


def calibrate_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate risk scores to non-decreasing churn probabilities with isotonic regression."""
    return rule_weights.calibrate_score(
        load_scored_customers(spark, data_dir, _SCORE_AND_OUTCOME)
    )


def churn_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn hazard ratio of each risk factor."""
    factors = hazard.hazard_factors()
    columns = ("tenure_months", "churn_flag", *(factor.field for factor in factors))
    return hazard.fit_hazard_ratios(
        load_scored_customers(spark, data_dir, columns), factors
    )


def churn_tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to 16 interpretable tree segments that separate churn better than the risk score."""
    return tree_segments(load_scored_customers(spark, data_dir))


def customer_clusters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign customers to eight clusters, and save the centroids and scaling parameters."""
    customers = load_scored_customers(spark, data_dir, CLUSTER_FEATURES)
    clustering = Clustering.fit(customers)
    clustering.save(spark, resolve_output_path(spark, output_dir, "clustering"))
    return clustering.assign(customers)


def learned_charge_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monthly charges from each customer's subscribed services."""
    columns = (*charges.CHARGE_PREDICTORS, "monthly_charges")
    return charges.impute_charges(build_cleaning(spark, data_dir, columns))

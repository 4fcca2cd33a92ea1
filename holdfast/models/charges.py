"""Impute missing monthly charges from each customer's subscribed services."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from holdfast.actions import cached
from holdfast.functions.sql import with_sql
from holdfast.models.encoding import Encoding
from holdfast.models.folds import (
    fit_without_each_fold,
    predict_out_of_fold,
    assign_folds,
)
from holdfast.operators.cleaning import Cleaning
from holdfast.operators.repairs import impute_and_winsorize
from holdfast.schema import CATEGORICAL_FIELDS

CHARGE_PREDICTORS = (*CATEGORICAL_FIELDS, "num_products")

# Minimal L2 regularization to keep the system solvable when one-hot features are collinear.
RIDGE_PENALTY = 1e-3


def impute_charges(cleaning: Cleaning) -> DataFrame:
    """Return each customer's observed charges, out-of-fold prediction, and the two coalesced."""
    flagged_df = with_sql(cleaning.unfilled, is_observed="monthly_charges IS NOT NULL")
    customers = impute_and_winsorize(flagged_df, cleaning.statistics).selectExpr(
        "customer_id",
        *CHARGE_PREDICTORS,
        "IF(is_observed, monthly_charges, NULL) AS observed_charges",
    )
    return _with_predictions(assign_folds(customers)).selectExpr(
        "customer_id",
        "observed_charges",
        "predicted_charges",
        "coalesce(observed_charges, predicted_charges) AS filled_charges",
    )


def _with_predictions(customers: DataFrame) -> DataFrame:
    """Add ``predicted_charges`` by linear regression; null if fewer than two folds have labels."""
    observed_df = customers.filter("observed_charges IS NOT NULL")
    if observed_df.select("fold").distinct().count() < 2:
        return with_sql(customers, predicted_charges="DOUBLE(NULL)")
    encoding = Encoding.fit(customers, CATEGORICAL_FIELDS, ["num_products"])
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=RIDGE_PENALTY)
    with cached(
        encoding.examples(observed_df, "observed_charges", keep=["fold"])
    ) as examples:
        models = fit_without_each_fold(examples, estimator.fit)
    return predict_out_of_fold(encoding.apply(customers), models, "predicted_charges")

"""Train, persist and score churn probability models.

Every model is a Spark ML regressor on the 0/1 outcome, so its prediction is a probability.
"""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.actions import cached
from holdfast.functions.sql import literal, aliased_columns, with_sql
from holdfast.models.encoding import VECTOR, Encoding
from holdfast.models.folds import (
    fit_without_each_fold,
    predict_out_of_fold,
    assign_folds,
)
from holdfast.schema import CATEGORICAL_FIELDS
from holdfast.storage.commits import CommitLog

# Excludes the customer id, and lost revenue because it would leak the target.
CATEGORICAL_PREDICTORS = (*CATEGORICAL_FIELDS, "senior_citizen")
NUMERIC_PREDICTORS = (
    "tenure_months",
    "monthly_charges",
    "num_products",
    "last_activity_days",
)
PREDICTORS = (*CATEGORICAL_PREDICTORS, *NUMERIC_PREDICTORS)

PRIOR_WEIGHT = 0.01


def logistic_regression(reg_param: float = 0.002) -> GeneralizedLinearRegression:
    """Create the default estimator, which is additive in the attributes and easy to explain.

    It is fitted with Newton's method (IRLS), which takes about 6 passes over the training data
    compared with about 60 for a gradient-based solver.
    """
    return GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, tol=1e-3, weightCol="weight"
    )


def fit_predictor_encoding(features: DataFrame) -> Encoding:
    """Fit the feature encoding for the standard predictors."""
    return Encoding.fit(features, CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS)


def fit_with_prior(
    estimator: Estimator, encoding: Encoding, examples: DataFrame
) -> Model:
    """Fit the estimator on the examples plus four low-weight pseudo-observations as a weak prior.

    The prior pairs both labels with the all-zeros and all-ones vectors. This keeps the fit
    well-defined when no customer churned, a feature is constant, or the input is empty.
    """
    prior_df = examples.sparkSession.range(4, numPartitions=1).select(
        array_to_vector(
            F.expr(f"array_repeat(DOUBLE(id < 2), {encoding.width})")
        ).alias(VECTOR),
        *aliased_columns(label="DOUBLE(id % 2)", weight=literal(PRIOR_WEIGHT)),
    )
    return estimator.fit(examples.select(*prior_df.columns).union(prior_df))


@dataclass(frozen=True)
class ChurnModel:
    """A feature encoding and the Spark ML model trained on it."""

    encoding: Encoding
    model: Model

    @classmethod
    def train(
        cls,
        customers: DataFrame,
        encoding: Encoding,
        outcome: str = "churn_flag",
        weight: str = "1",
    ) -> "ChurnModel":
        """Fit the default model to a 0/1 ``outcome``."""
        with cached(encoding.examples(customers, outcome, weight)) as examples:
            return cls(
                encoding, fit_with_prior(logistic_regression(), encoding, examples)
            )

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add ``churn_probability``, which is non-null for any predictor values."""
        predictions = self.model.transform(self.encoding.apply(customers))
        return predictions.drop(VECTOR).withColumnRenamed(
            "prediction", "churn_probability"
        )

    def rescore(self, features: DataFrame) -> DataFrame:
        """Replace ``churn_risk_score`` with the predicted probability as an integer percentage."""
        percent_expr = "INT(rint(100 * churn_probability))"
        return with_sql(self.predict(features), churn_risk_score=percent_expr).drop(
            "churn_probability"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Commit the model and its encoding together, superseding any version at ``path``."""
        commit_log = CommitLog(spark, path)
        version_dir = commit_log.new_folder()
        PipelineModel([self.model]).save(commit_log.path(version_dir))
        commit_log.commit({"folder": version_dir, "encoding": asdict(self.encoding)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load the latest model written by :meth:`save`, regardless of model type."""
        commit_log = CommitLog(spark, path)
        latest_commit = commit_log.require_latest()
        (model,) = PipelineModel.load(commit_log.path(latest_commit["folder"])).stages
        return cls(Encoding(**latest_commit["encoding"]), model)


def out_of_fold_probabilities(features: DataFrame) -> DataFrame:
    """Predict each customer's churn probability with a model trained on the other folds."""
    customers = assign_folds(features)
    encoding = fit_predictor_encoding(features)
    fit_model = partial(fit_with_prior, logistic_regression(), encoding)
    with cached(encoding.examples(customers, "churn_flag", keep=["fold"])) as examples:
        models = fit_without_each_fold(examples, fit_model)
    return predict_out_of_fold(
        encoding.apply(customers), models, "churn_probability"
    ).select(
        "customer_id", "churn_flag", "churn_risk_score", "fold", "churn_probability"
    )

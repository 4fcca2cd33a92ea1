"""Cross-fitting: out-of-fold predictions, each from a model trained on the other folds."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import Model
from pyspark.sql import DataFrame

from holdfast.actions import run_concurrently
from holdfast.functions.sql import case_when, aliased_columns, with_sql

NUM_FOLDS = 5


def assign_folds(customers_df: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Add a ``fold`` column from a hash of the customer id, so it is stable across runs."""
    return with_sql(customers_df, fold=f"INT(pmod(xxhash64(customer_id), {folds}))")


def get_training_splits(examples: DataFrame, folds: int = NUM_FOLDS) -> list[DataFrame]:
    """Return one training split per fold, each excluding that fold's examples."""
    return [examples.filter(f"fold != {fold}") for fold in range(folds)]


def fit_without_each_fold(
    examples: DataFrame, fit: Callable[[DataFrame], Model], folds: int = NUM_FOLDS
) -> list[Model]:
    """Fit one model per fold concurrently, each with that fold held out."""
    fit_tasks = (
        partial(fit, train_df) for train_df in get_training_splits(examples, folds)
    )
    return run_concurrently(examples.sparkSession, *fit_tasks)


def predict_out_of_fold(
    encoded_df: DataFrame, models: Sequence[Model], output_col: str
) -> DataFrame:
    """Add each row's out-of-fold prediction as ``output_col``, in a single pass."""
    predictions_df = encoded_df
    for fold, model in enumerate(models):
        predictions_df = model.transform(predictions_df).withColumnRenamed(
            "prediction", f"_without_{fold}"
        )
    prediction_expr = case_when(
        (f"fold = {fold}", f"_without_{fold}") for fold in range(len(models))
    )
    return predictions_df.select(
        *encoded_df.columns, *aliased_columns(**{output_col: prediction_expr})
    )

"""Churn model selection and hyperparameter tuning by cross-validation."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Row

from holdfast.actions import cached, run_concurrently
from holdfast.config import MAX_SCORE
from holdfast.functions.sql import (
    create_constant_df,
    literal,
    aliased_columns,
    inline_rows,
    with_sql,
)
from holdfast.models.churn import (
    ChurnModel,
    fit_predictor_encoding,
    fit_with_prior,
    logistic_regression,
)
from holdfast.models.folds import (
    fit_without_each_fold,
    predict_out_of_fold,
    assign_folds,
    get_training_splits,
)
from holdfast.operators.ordering import PartitionedOrdering, running_sum
from holdfast.storage.scratch import materialize

TUNING_FOLDS = 3

# Each tree fit caches its own copy of the examples, so above this row count fits run sequentially.
SIDE_BY_SIDE_EXAMPLES = 1_000_000

_LEADERBOARD = (
    "model_kind STRING, settings STRING, mean_auc DOUBLE, auc_spread DOUBLE, "
    "gain_over_rules DOUBLE, model_rank INT, is_kept BOOLEAN"
)


class ModelCandidate(NamedTuple):
    """A candidate regressor for the binary outcome, with its leaderboard description."""

    kind: str
    settings: str
    estimator: Estimator


def default_candidates() -> list[ModelCandidate]:
    """Return a small hyperparameter grid over three model types."""
    tree_params = {"minInstancesPerNode": 20, "seed": 0, "weightCol": "weight"}
    logistic_candidates = [
        ModelCandidate(
            "logistic_regression", f"penalty={penalty}", logistic_regression(penalty)
        )
        for penalty in (0.002, 0.05)
    ]
    tree_candidates = [
        ModelCandidate(
            "decision_tree",
            f"depth={depth}",
            DecisionTreeRegressor(maxDepth=depth, **tree_params),
        )
        for depth in (5, 8)
    ]
    forest = RandomForestRegressor(
        numTrees=20, maxDepth=7, featureSubsetStrategy="sqrt", **tree_params
    )
    return [
        *logistic_candidates,
        *tree_candidates,
        ModelCandidate("random_forest", "trees=20, depth=7", forest),
    ]


def tune_churn_model(
    features_df: DataFrame,
    model_path: str,
    candidates: Sequence[ModelCandidate] | None = None,
) -> DataFrame:
    """Rank the candidates by held-out AUC, then retrain the best on all customers and save it.

    ``gain_over_rules`` is the AUC improvement over the rule-based score on the same folds. Load
    the saved model for scoring with ``ChurnModel.load(spark, model_path)``.
    """
    spark = features_df.sparkSession
    candidates_by_name = {
        f"model_{i}": c for i, c in enumerate(candidates or default_candidates())
    }
    encoding = fit_predictor_encoding(features_df)
    fit_fns = {
        name: partial(fit_with_prior, c.estimator, encoding)
        for name, c in candidates_by_name.items()
    }
    customers_df = with_sql(features_df, rules=f"churn_risk_score / {MAX_SCORE}")
    customers_df = assign_folds(customers_df, TUNING_FOLDS)

    with cached(
        encoding.examples(customers_df, "churn_flag", keep=["fold", "rules"])
    ) as examples_df:
        predictions_df = examples_df
        for name, models in zip(
            fit_fns, _fit_candidates(examples_df, fit_fns.values())
        ):
            predictions_df = predict_out_of_fold(predictions_df, models, name)
        aucs = cross_validated_auc(predictions_df, ["rules", *candidates_by_name])
        ranked_names = sorted(candidates_by_name, key=lambda name: -aucs[name].mean)
        ChurnModel(encoding, fit_fns[ranked_names[0]](examples_df)).save(
            spark, model_path
        )

    rows = []
    for rank, name in enumerate(ranked_names, start=1):
        candidate = candidates_by_name[name]
        auc = aucs[name]
        auc_gain = auc.mean - aucs["rules"].mean
        description = (candidate.kind, candidate.settings)
        rows.append((*description, auc.mean, auc.spread, auc_gain, rank, rank == 1))
    return create_constant_df(spark, rows, _LEADERBOARD)


def _fit_candidates(
    examples_df: DataFrame, fit_fns: Iterable[Callable[[DataFrame], Model]]
) -> list[list[Model]]:
    """Fit one model per held-out fold for each candidate."""
    if examples_df.count() > SIDE_BY_SIDE_EXAMPLES:
        return [
            list(map(fit, get_training_splits(examples_df, TUNING_FOLDS)))
            for fit in fit_fns
        ]
    fit_tasks = (
        partial(fit_without_each_fold, examples_df, fit, TUNING_FOLDS)
        for fit in fit_fns
    )
    return run_concurrently(examples_df.sparkSession, *fit_tasks)


def cross_validated_auc(
    predictions_df: DataFrame, scores: Sequence[str]
) -> dict[str, Row]:
    """Return the mean and stddev of each score column's AUC. Single-class folds count as 0.5."""
    unpivot_expr = inline_rows(
        {"score": literal(score), "value": score} for score in scores
    )
    counts_df = (
        predictions_df.selectExpr("fold", "label", unpivot_expr)
        .groupBy("score", "fold", "value")
        .agg(*aliased_columns(churned="sum(label)", remaining="sum(1 - label)"))
    )
    counts_df = materialize(counts_df, "predictions")
    cumulative_df = PartitionedOrdering(counts_df, ["score", "fold"], ["value"]).scan(
        counts_df, through=running_sum("remaining")
    )
    u_statistic_expr = "sum(churned * (through - remaining / 2))"
    auc_expr = (
        f"coalesce(try_divide({u_statistic_expr}, sum(churned) * sum(remaining)), 0.5D)"
    )
    fold_auc_df = cumulative_df.groupBy("score", "fold").agg(
        *aliased_columns(auc=auc_expr)
    )
    auc_rows = (
        fold_auc_df.groupBy("score")
        .agg(*aliased_columns(mean="avg(auc)", spread="stddev_pop(auc)"))
        .collect()
    )
    return dict.fromkeys(scores, Row(mean=0.5, spread=0.0)) | {
        row.score: row for row in auc_rows
    }

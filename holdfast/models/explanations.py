"""Per-customer feature attributions for churn model predictions."""

from itertools import islice

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import (
    array_literal,
    literal,
    map_lookup,
    aliased_columns,
    with_sql,
)
from holdfast.models.churn import ChurnModel
from holdfast.models.encoding import VECTOR
from holdfast.storage.scratch import materialize

# Tree models can predict exactly 0 or 1, so clip probabilities to keep the log-odds finite.
_MIN_PROBABILITY = 1e-6


def explain(churn_model: ChurnModel, customers: DataFrame) -> DataFrame:
    """Return the log-odds contribution per customer and attribute, relative to the mean customer.

    For any model type, the contributions plus ``baseline_log_odds`` sum to the customer's log-odds.
    For logistic regression they are exact Shapley values. ``influence_rank`` 1 is the attribute
    with the largest absolute contribution.
    """
    attribute_names = [attribute.field for attribute in churn_model.encoding.attributes]
    value_exprs = ", ".join(f"STRING({name})" for name in attribute_names)
    is_additive = isinstance(churn_model.model, GeneralizedLinearRegressionModel)
    attribution_fn = _attribute_by_coefficients if is_additive else _attribute_by_paths
    attributions = attribution_fn(
        churn_model, with_sql(customers, texts=f"array({value_exprs})")
    )

    # Sort only the contribution magnitudes and indices, then look up the other values by index.
    indices = range(len(attribute_names))
    sort_keys = ", ".join(
        f"struct(-abs(shifts[{i}]) AS weakness, {i} AS place)" for i in indices
    )
    ranked_df = attributions.selectExpr(
        "*", f"posexplode(sort_array(array({sort_keys})).place) AS (stronger, place)"
    )
    direction = map_lookup(
        "sign(shifts[place])", {1: "raises", -1: "lowers", 0: "none"}
    )
    return ranked_df.selectExpr(
        "customer_id",
        f"{array_literal(attribute_names, 'STRING')}[place] AS attribute",
        "texts[place] AS attribute_value",
        "shifts[place] AS contribution",
        f"{direction} AS direction",
        "stronger + 1 AS influence_rank",
        "baseline_log_odds",
        "1 / (1 + exp(-log_odds)) AS churn_probability",
    )


def _attribute_by_coefficients(
    churn_model: ChurnModel, customers: DataFrame
) -> DataFrame:
    """Compute each contribution as the attribute's log-odds effect minus its mean effect."""
    regression = churn_model.model
    coefficients = iter(regression.coefficients.toArray().tolist())
    effects = {
        f"{attribute.field}_effect": attribute.effect(
            list(islice(coefficients, attribute.width))
        )
        for attribute in churn_model.encoding.attributes
    }
    effects_df = materialize(
        customers.select("customer_id", "texts", *aliased_columns(**effects)), "effects"
    )
    means = effects_df.agg(
        *aliased_columns(**{name: f"coalesce(avg({name}), 0D)" for name in effects})
    ).first()
    contributions = ", ".join(f"{name} - {literal(means[name])}" for name in effects)
    return effects_df.selectExpr(
        "customer_id",
        "texts",
        f"array({contributions}) AS shifts",
        f"{literal(regression.intercept + sum(means))} AS baseline_log_odds",
        f"{' + '.join([literal(regression.intercept), *effects])} AS log_odds",
    )


def _attribute_by_paths(churn_model: ChurnModel, customers: DataFrame) -> DataFrame:
    """Compute contributions by substituting attributes into the mean vector one at a time.

    Each contribution is the change in log-odds, averaged over the forward and reverse attribute
    orders. This equals the Shapley value when interactions are at most pairwise.
    """
    attributes = churn_model.encoding.attributes
    num_attributes = len(churn_model.encoding.attributes)
    encoded_df = churn_model.encoding.apply(customers)
    encoded_df = encoded_df.select(
        "customer_id", "texts", vector_to_array(VECTOR).alias("own")
    )
    encoded_df = materialize(encoded_df, "encoded")
    means = encoded_df.select(F.posexplode("own")).groupBy("pos").avg("col").collect()
    baseline = array_literal((mean for _, mean in sorted(means)), "DOUBLE")
    attribute_indices = array_literal(
        (i for i, attribute in enumerate(attributes) for _ in range(attribute.width)),
        "INT",
    )

    # Steps up to ``num_attributes`` substitute the customer's values in order; later steps revert
    # them to the baseline in the same order.
    use_customer_value = (
        f"{attribute_indices}[i] BETWEEN step - {num_attributes} AND step - 1"
    )
    perturbed_features = F.expr(
        f"transform(own, (term, i) -> IF({use_customer_value}, term, {baseline}[i]))"
    )
    steps = encoded_df.selectExpr(
        "*", f"explode(sequence(0, {2 * num_attributes})) AS step"
    )
    predictions = churn_model.model.transform(
        steps.withColumn(VECTOR, array_to_vector(perturbed_features))
    )
    odds = "greatest(prediction, {0}) / greatest(1 - prediction, {0})".format(
        _MIN_PROBABILITY
    )
    paths = predictions.groupBy("customer_id", "texts").agg(
        *aliased_columns(
            path=f"sort_array(collect_list(struct(step, ln({odds}) AS log_odds))).log_odds"
        )
    )
    contributions = ", ".join(
        f"(path[{i + 1}] - path[{i}] + (path[{num_attributes + i}] - path[{num_attributes + i + 1}])) / 2"
        for i in range(num_attributes)
    )
    return paths.selectExpr(
        "customer_id",
        "texts",
        f"array({contributions}) AS shifts",
        "path[0] AS baseline_log_odds",
        f"path[{num_attributes}] AS log_odds",
    )

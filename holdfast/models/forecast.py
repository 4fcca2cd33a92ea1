"""Forecast which customers will be reported as churned in the next export."""

from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.sql import create_constant_df, inline_rows, with_sql
from holdfast.history.spells import CUSTOMER_SPELL_WINDOW, History
from holdfast.models.churn import (
    CATEGORICAL_PREDICTORS,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    ChurnModel,
)
from holdfast.models.encoding import Encoding
from holdfast.operators.cleaning import last_records
from holdfast.operators.coercion import normalize_flag
from holdfast.schema import EXPORT_ORDER
from holdfast.sources.tables import list_batch_ids
from holdfast.storage.scratch import materialize


def forecast_churn(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each active customer's probability of being churned in the next export.

    The model is trained on every transition between consecutive exports. A spell that lasted n
    exports is n transitions with the same predictors, so they are collapsed into weighted examples.
    """
    history = History.of(records, ("churn_flag", *PREDICTORS), settings)
    spells_df = with_sql(
        history.spells.select(
            "customer_id", "first_step", "last_step", "churn_flag", *PREDICTORS
        ),
        has_returned=f"max(churn_flag) OVER ({CUSTOMER_SPELL_WINDOW})",
        ends_in_churn=f"lead(churn_flag, 1, 0Y) OVER ({CUSTOMER_SPELL_WINDOW})",
    )
    active_spells_df = materialize(spells_df.filter("churn_flag = 0"), "active-spells")

    observed_steps_expr = f"least(last_step + 1, {history.final_step}) - first_step"
    outcomes_expr = inline_rows(
        [
            {"outcome": "1", "steps": "INT(ends_in_churn)"},
            {"outcome": "0", "steps": f"{observed_steps_expr} - ends_in_churn"},
        ]
    )
    train_df = active_spells_df.selectExpr("*", outcomes_expr).filter("steps > 0")
    encoding = Encoding.fit(
        active_spells_df, (*CATEGORICAL_PREDICTORS, "has_returned"), NUMERIC_PREDICTORS
    )
    model = ChurnModel.train(train_df, encoding, outcome="outcome", weight="steps")
    active_customers_df = active_spells_df.filter(f"last_step = {history.final_step}")
    return model.predict(active_customers_df).select("customer_id", "churn_probability")


def forecast_latest_export(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest: forecast the latest export from earlier ones only, and join the actual outcomes."""
    batch_ids = list_batch_ids(records)
    if len(batch_ids) < 2:
        schema = "customer_id STRING, churn_probability DOUBLE, churned_next TINYINT"
        return create_constant_df(records.sparkSession, [], schema)
    forecast_df = forecast_churn(
        records.filter(f"batch_id < {batch_ids[-1]}"), settings
    )
    latest_batch_df = records.filter(f"batch_id = {batch_ids[-1]}")
    flags_df = latest_batch_df.select(*EXPORT_ORDER, "customer_id", "churn_flag")
    actuals_df = normalize_flag(last_records(flags_df))
    return forecast_df.join(actuals_df, "customer_id", "left").selectExpr(
        "customer_id", "churn_probability", "coalesce(churn_flag, 0Y) AS churned_next"
    )

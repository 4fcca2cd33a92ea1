"""Extract job that scores customers with a trained model instead of manually chosen weights."""

from pyspark.sql import DataFrame

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.models.churn import ChurnModel, fit_predictor_encoding
from holdfast.operators.extracts import select_detail_columns
from holdfast.sinks.extracts import ExtractFolder
from holdfast.storage.scratch import materialize, scratch_scope


def train_churn_model(features_df: DataFrame, model_path: str) -> None:
    """Train the default model on all customers and save it."""
    with scratch_scope(features_df.sparkSession):
        model = ChurnModel.train(features_df, fit_predictor_encoding(features_df))
        model.save(features_df.sparkSession, model_path)


def run_learned_extract(
    features_df: DataFrame,
    model_path: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> ExtractFolder:
    """Score the customers once with a saved model and publish both extracts from the result."""
    folder = ExtractFolder(features_df.sparkSession, output_dir)
    with scratch_scope(folder.spark):
        rescored_df = ChurnModel.load(folder.spark, model_path).rescore(features_df)
        folder.write(
            materialize(select_detail_columns(rescored_df), "rescored"), settings
        )
    return folder

"""Test that training tasks stay within the feature vector size limit. All data is synthetic."""

import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from holdfast.models import encoding
from holdfast.plans import models
from tests.builders import record, make_records_df

TASK_BYTES = 8_000


class FitIntercepted(Exception):
    """Raised by the patched ``fit`` with the largest partition's feature vector size in bytes."""


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("training")
    rows = [
        record(
            f"C{n}",
            batch_id,
            churn_flag=int(n % 9 < batch_id),
            monthly_charges=20 + n % 70,
        )
        for batch_id in (1, 2, 3)
        for n in range(400)
    ]
    make_records_df(spark, rows).coalesce(1).write.parquet(
        f"{directory}/subscriber_records.parquet"
    )
    return str(directory)


@pytest.mark.parametrize(
    "query",
    [
        models.next_batch_churn_forecast,
        models.churn_model_scores,
        models.churn_model_explanations,
        models.learned_high_risk_detail,
        models.learned_charge_imputation,
    ],
)
def test_training_data_is_partitioned_by_feature_vector_size(
    spark, tables, monkeypatch, query
):
    def intercept_fit(estimator, training_df):
        vectors_pdf = training_df.select(
            encoding.VECTOR, F.spark_partition_id().alias("task")
        ).toPandas()
        raise FitIntercepted(
            8
            * vectors_pdf[encoding.VECTOR]
            .map(len)
            .groupby(vectors_pdf.task)
            .sum()
            .max()
        )

    monkeypatch.setattr(encoding, "TASK_VECTOR_BYTES", TASK_BYTES)
    monkeypatch.setattr(GeneralizedLinearRegression, "fit", intercept_fit)
    with pytest.raises(FitIntercepted) as exc_info:
        query(spark, tables)
    assert 0 < exc_info.value.args[0] <= 1.1 * TASK_BYTES

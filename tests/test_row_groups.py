"""Test that large Parquet row groups do not increase per-task sort size. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from holdfast.operators import cleaning, dedup
from holdfast.plans import customers, reports
from holdfast.sources import tables
from tests.builders import record, make_records_df
from tests.compare import assert_same_rows
from tests.test_input_splits import restartable_extract

TASK_ROWS = 50
SPLIT_BYTES = 4_000


def write_exports(spark, directory, num_records, files=1):
    """Write single-row-group files in which a third of the records have a hot or null customer ID."""
    customer_ids = [
        f"C{n // 2}" if n % 3 else ["SHARED", None][n % 2] for n in range(num_records)
    ]
    df = make_records_df(
        spark,
        [
            record(customer_id, tenure_months=n)
            for n, customer_id in enumerate(customer_ids)
        ],
    )
    df.repartition(files).write.parquet(
        f"{directory}/subscriber_records.parquet", mode="append"
    )
    return str(directory)


@pytest.fixture(scope="module", params=[200, 1_000], ids="{} records".format)
def exports(spark, tmp_path_factory, request):
    return write_exports(spark, tmp_path_factory.mktemp("row-groups"), request.param)


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(dedup, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(dedup, "SPLIT_BYTES", SPLIT_BYTES)
    monkeypatch.setattr(tables, "SPLIT_BYTES", SPLIT_BYTES)
    return spark.newSession()


@pytest.fixture
def most_sorted(session, monkeypatch):
    """Provide a function that runs a query up to deduplication and returns the max rows sorted per task."""
    dataframe_cls = type(session.range(0))

    def intercept_group_by(df, *keys, original_group_by=dataframe_cls.groupBy):
        if "customer_id" not in df.columns:
            return original_group_by(df, *keys)
        partition_ids = df.select(F.spark_partition_id().alias("task")).toPandas().task
        raise InterruptedError(partition_ids.value_counts().max())

    def get_max_task_rows(query, directory):
        with pytest.raises(InterruptedError) as exc_info:
            query(session, directory)
        return exc_info.value.args[0]

    monkeypatch.setattr(dataframe_cls, "groupBy", intercept_group_by)
    return get_max_task_rows


@pytest.mark.parametrize(
    "query",
    [
        reports.rescore_with_rules,
        customers.customer_features,
        customers.dedup_keep_last,
        restartable_extract,
        reports.churn_by_attribute,
    ],
)
def test_large_row_group_is_split_across_sort_tasks(exports, most_sorted, query):
    assert most_sorted(query, exports) <= 2 * TASK_ROWS


def test_detects_large_row_group_among_small_ones(session, tmp_path, most_sorted):
    write_exports(session, tmp_path, 100, files=10)
    directory = write_exports(session, tmp_path, 300)
    assert most_sorted(reports.rescore_with_rules, directory) <= 2 * TASK_ROWS


def test_repartitioning_row_group_preserves_results(session, exports):
    records_df = tables.subscriber_records(session, exports)
    ranked_df = records_df.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY customer_id)",
        "rank() OVER (PARTITION BY customer_id ORDER BY batch_id DESC, record_id DESC) AS place",
    )
    expected = ranked_df.where("place = 1").drop("place").collect()
    assert_same_rows(
        cleaning.get_latest_records_with_count(records_df).collect(), expected
    )


@pytest.mark.parametrize(
    ("files", "chosen", "shuffles"),
    [(1, "true", 2), (8, "true", 1), (1, "customer_id = 'SHARED'", 1)],
)
def test_repartitions_only_when_reading_many_rows_from_large_row_groups(
    session, tmp_path, capsys, files, chosen, shuffles
):
    records_df = tables.subscriber_records(
        session, write_exports(session, tmp_path, 400, files)
    )
    cleaning.last_records(records_df.where(chosen)).explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles

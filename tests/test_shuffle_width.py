"""Test that shuffle partitions grow in number, not size, as input grows. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from holdfast.operators import cleaning, dedup
from holdfast.plans import customers, quality, reports
from holdfast.session import PARTITIONS_SETTING
from holdfast.sources import tables
from tests.builders import record, make_records_df
from tests.compare import assert_same_rows
from tests.test_input_splits import restartable_extract

ROWS_PER_FILE = 100


@pytest.fixture(scope="module", params=[4, 12], ids="{} files".format)
def exports(spark, tmp_path_factory, request):
    """Write equal-length files in which a third of the records have a hot or null customer ID."""
    directory = tmp_path_factory.mktemp("shuffle-width")
    customer_ids = [
        f"C{n}" if n % 3 else ["SHARED", None][n % 2]
        for n in range(request.param * ROWS_PER_FILE)
    ]
    df = make_records_df(
        spark,
        [
            record(customer_id, tenure_months=n)
            for n, customer_id in enumerate(customer_ids)
        ],
    )
    df.repartition(request.param).write.parquet(
        f"{directory}/subscriber_records.parquet"
    )
    return directory


@pytest.fixture
def session(spark):
    """Create a session with one shuffle partition and AQE thresholds too low to coalesce even a few rows."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", 1)
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    return new_session


@pytest.fixture
def file_sized_splits(exports, monkeypatch):
    min_file_bytes = min(
        file.stat().st_size for file in exports.glob("*.parquet/*.parquet")
    )
    monkeypatch.setattr(tables, "SPLIT_BYTES", min_file_bytes)
    monkeypatch.setattr(dedup, "SPLIT_BYTES", min_file_bytes)


@pytest.mark.usefixtures("file_sized_splits")
@pytest.mark.parametrize(
    "query",
    [
        quality.repair_log,
        reports.rescore_with_rules,
        customers.customer_features,
        customers.dedup_keep_last,
        restartable_extract,
        reports.churn_by_attribute,
    ],
)
def test_shuffle_partitions_do_not_exceed_input_split_size(
    session, exports, monkeypatch, query
):
    def intercept_keep_last(*args, **kwargs):
        deduped_df = dedup.keep_last(*args, **kwargs)
        partition_ids = (
            deduped_df.select("*", F.spark_partition_id().alias("task")).toPandas().task
        )
        raise InterruptedError(partition_ids.value_counts().max())

    monkeypatch.setattr(cleaning, "keep_last", intercept_keep_last)
    with pytest.raises(InterruptedError) as exc_info:
        query(session, str(exports))
    assert exc_info.value.args[0] <= ROWS_PER_FILE


@pytest.mark.usefixtures("file_sized_splits")
def test_increasing_shuffle_partitions_preserves_results(session, exports):
    records_df = tables.subscriber_records(session, str(exports))
    ranked_df = records_df.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY customer_id)",
        "rank() OVER (PARTITION BY customer_id ORDER BY batch_id DESC, record_id DESC) AS place",
    )
    expected = ranked_df.where("place = 1").drop("place").collect()
    assert_same_rows(
        cleaning.get_latest_records_with_count(records_df).collect(), expected
    )


@pytest.mark.usefixtures("file_sized_splits")
@pytest.mark.parametrize(
    "setting", ["spark.sql.shuffle.partitions", PARTITIONS_SETTING]
)
def test_keeps_configured_partition_count_when_sufficient(
    session, exports, capsys, setting
):
    session.conf.set(setting, 77)
    customers.dedup_keep_last(session, str(exports)).explain()
    assert ", 77), ENSURE_REQUIREMENTS" in capsys.readouterr().out


def test_small_files_and_inputs_of_unknown_size_leave_session_config_unchanged(
    session, exports
):
    stored_df = tables.subscriber_records(session, str(exports))
    cleaning.last_records(
        stored_df.unionByName(make_records_df(session, [record("C1")]))
    )
    assert session.conf.get(PARTITIONS_SETTING, None) is None

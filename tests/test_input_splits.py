"""Tests that input splits are small enough for a task to sort in memory. All data is synthetic."""

import pytest

from holdfast.jobs.restartable import RestartableExtract
from holdfast.operators import cleaning
from holdfast.plans import customers, deliveries, quality, reports
from holdfast.sources import tables
from tests.builders import record, make_records_df

SPLIT_BYTES = 2_000


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("splits")
    records_df = make_records_df(spark, [record(f"C{n}") for n in range(500)])
    records_df.coalesce(1).write.parquet(f"{folder}/subscriber_records.parquet")
    return folder


def test_export_split_size_is_bounded(spark, exports, monkeypatch):
    monkeypatch.setattr(tables, "SPLIT_BYTES", SPLIT_BYTES)
    records_df = tables.subscriber_records(spark.newSession(), str(exports))
    (parquet_file,) = exports.glob("*/*.parquet")
    assert (
        records_df.rdd.getNumPartitions()
        >= parquet_file.stat().st_size / SPLIT_BYTES
        > 1
    )
    assert records_df.count() == 500


def restartable_extract(spark, folder):
    RestartableExtract(spark, f"{folder}/runs", "one").run(
        tables.subscriber_records(spark, folder)
    )


@pytest.mark.parametrize(
    "query",
    [
        customers.clean_customers,
        deliveries.merge_delivered_files,
        quality.repair_log,
        reports.rescore_with_rules,
        customers.customer_features,
        customers.dedup_keep_last,
        restartable_extract,
        reports.churn_by_attribute,
    ],
)
def test_deduplication_receives_bounded_splits(spark, exports, monkeypatch, query):
    def raise_with_partition_count(df, *args, **kwargs):
        raise InterruptedError(df.rdd.getNumPartitions())

    monkeypatch.setattr(tables, "SPLIT_BYTES", SPLIT_BYTES)
    monkeypatch.setattr(cleaning, "keep_last", raise_with_partition_count)
    with pytest.raises(InterruptedError) as exc_info:
        query(spark.newSession(), str(exports))
    (parquet_file,) = exports.glob("subscriber_records.parquet/*.parquet")
    assert exc_info.value.args[0] >= parquet_file.stat().st_size / SPLIT_BYTES > 1


def test_explicit_session_split_size_is_not_overridden(spark, exports):
    session = spark.newSession()
    session.conf.set(tables.SPLIT_SETTING, "1g")
    tables.subscriber_records(session, str(exports))
    assert session.conf.get(tables.SPLIT_SETTING) == "1g"

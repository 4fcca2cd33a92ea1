"""Tests that a large session split size does not increase per-task sort size. Data is synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from holdfast.jobs.restartable import RestartableExtract
from holdfast.operators import dedup
from holdfast.plans import customers, deliveries, quality, reports
from holdfast.schema import EXPORT_ORDER
from holdfast.session import get_conf_bytes
from holdfast.sources import tables
from tests.builders import record, make_records_df
from tests.compare import assert_same_rows

TASK_ROWS = 50


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """Write one file with 2 * TASK_ROWS records per core, a third of them on one skewed key."""
    folder = tmp_path_factory.mktemp("large-splits")
    num_records = 2 * TASK_ROWS * spark.sparkContext.defaultParallelism
    ids = [
        None,
        None,
        *(f"C{n // 2}" if n % 3 else "SHARED" for n in range(num_records)),
    ]
    records_df = make_records_df(
        spark, [record(key, tenure_months=n) for n, key in enumerate(ids)]
    )
    records_df.coalesce(1).write.parquet(f"{folder}/subscriber_records.parquet")
    return str(folder)


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(dedup, "TASK_ROWS", TASK_ROWS)
    return spark.newSession()


def restartable_extract(spark, folder):
    RestartableExtract(spark, f"{folder}/runs", "one").run(
        tables.subscriber_records(spark, folder)
    )


@pytest.mark.parametrize(
    "query",
    [
        deliveries.merge_delivered_files,
        quality.repair_log,
        reports.rescore_with_rules,
        customers.customer_features,
        customers.dedup_keep_last,
        restartable_extract,
        reports.churn_by_attribute,
    ],
)
def test_partition_size_is_bounded_with_large_splits(
    session, exports, monkeypatch, query
):
    def raise_with_max_partition_rows(df, *keys):
        partition_ids = df.select(F.spark_partition_id().alias("task")).toPandas().task
        raise InterruptedError(keys, partition_ids.value_counts().max())

    session.conf.set(tables.SPLIT_SETTING, "128m")
    monkeypatch.setattr(
        type(session.range(0)), "groupBy", raise_with_max_partition_rows
    )
    with pytest.raises(InterruptedError) as exc_info:
        query(session, exports)
    keys, max_partition_rows = exc_info.value.args
    assert "customer_id" in keys and max_partition_rows <= 2 * TASK_ROWS


def test_repartitioning_does_not_change_dedup_result(session, exports):
    records_df = tables.subscriber_records(session, exports).selectExpr(
        "*", "1L AS copies"
    )
    deduplicate = partial(
        dedup.keep_last, records_df.union(records_df), ["customer_id"], EXPORT_ORDER
    )
    expected = deduplicate(summed=["copies"]).collect()
    session.conf.set(tables.SPLIT_SETTING, "128m")
    assert_same_rows(deduplicate(summed=["copies"]).collect(), expected)


@pytest.mark.parametrize(
    ("split", "chosen", "shuffles"),
    [("128m", "true", 2), ("16m", "true", 1), ("128m", "customer_id = 'SHARED'", 1)],
)
def test_repartitions_only_large_tables_with_large_splits(
    session, exports, capsys, split, chosen, shuffles
):
    session.conf.set(tables.SPLIT_SETTING, split)
    records_df = tables.subscriber_records(session, exports).where(chosen)
    dedup.keep_last(records_df, ["customer_id"], EXPORT_ORDER).explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles


@pytest.mark.parametrize(
    "size", ["1073741824", "1073741824b", "1048576k", "1024MB", "1g"]
)
def test_get_conf_bytes_parses_size_units(session, size):
    assert get_conf_bytes(session, tables.SPLIT_SETTING) == 0
    session.conf.set(tables.SPLIT_SETTING, size)
    assert get_conf_bytes(session, tables.SPLIT_SETTING) == 2**30

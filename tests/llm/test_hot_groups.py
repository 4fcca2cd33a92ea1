"""Tests that large synthetic duplicate groups trigger skew joins when broadcast is disabled."""

import random
from collections import defaultdict

import pytest

from holdfast.llm import repeats, simhash
from holdfast.storage.scratch import materialize
from tests.builders import make_df
from tests.llm.corpus import documents, generate_prose

# Lower the AQE thresholds so that a few hundred rows count as a skewed partition.
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 200,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 200,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 200,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
}


@pytest.fixture
def executed_plans(spark, monkeypatch, capsys):
    """Capture the final physical plan of each intermediate table, keyed by table name."""

    def materialize_spy(df, name):
        df.collect()
        df.explain()
        plans[name] += capsys.readouterr().out
        return materialize(df, name)

    plans = defaultdict(str)
    original_conf = {name: spark.conf.get(name) for name in SMALL_PARTITIONS_CONF}
    for module in (repeats, simhash):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    for name, value in SMALL_PARTITIONS_CONF.items():
        spark.conf.set(name, str(value))
    yield plans
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_substring_dedup_uses_skew_join_for_hot_anchor(spark, executed_plans):
    docs = documents(spark, [generate_prose("hot")[:100]] * 2_000).repartition(8)
    assert (
        repeats.remove_duplicate_substrings(docs).filter("length(kept) > 0").count()
        == 1
    )
    assert "skew=true" in executed_plans["shared-runs"]


def test_large_near_duplicate_group_is_sliced_and_labeled_with_skew_joins(
    spark, executed_plans, monkeypatch
):
    rng = random.Random(0)
    rows = [
        (n, n, sum(1 << bit for bit in rng.sample(range(63), 2))) for n in range(1_500)
    ]
    fingerprints_df = make_df(
        spark, rows, "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT"
    )
    monkeypatch.setattr(simhash, "simhash_fingerprints", lambda docs, _: docs)
    monkeypatch.setattr(simhash, "SLICE_FINGERPRINTS", len(rows))
    groups_df = simhash.find_near_duplicate_groups(fingerprints_df)
    assert groups_df.groupBy("component_id").count().collect() == [(0, len(rows))]
    assert [
        name for name in ("slices", "firsts") if "skew=true" not in executed_plans[name]
    ] == []

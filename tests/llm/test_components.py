"""Tests for connected components and their iteration counts on synthetic graphs."""

import pytest

from holdfast.llm import components
from holdfast.storage.scratch import materialize


@pytest.fixture
def written_tables(monkeypatch):
    """Record the names of materialized intermediate tables in write order."""

    def materialize_spy(df, name):
        names.append(name)
        return materialize(df, name)

    names = []
    monkeypatch.setattr(components, "materialize", materialize_spy)
    return names


def component_sizes(edges):
    sizes_df = components.connected_components(edges).groupBy("component").count()
    return sorted(size for _, size in sizes_df.collect())


def test_star_graphs_centered_on_min_node_converge_in_one_iteration(
    spark, written_tables
):
    star_edges = spark.range(2, 10_000).selectExpr("id % 2 AS a", "id AS b")
    assert component_sizes(star_edges) == [5_000, 5_000]
    assert written_tables.count("contraction") == 1


def test_sorted_chain_converges_in_far_fewer_iterations_than_edges(
    spark, written_tables
):
    assert component_sizes(spark.range(99).selectExpr("id AS a", "id + 1 AS b")) == [
        100
    ]
    assert written_tables.count("contraction") <= 16

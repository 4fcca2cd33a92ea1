"""Connected components by randomised contraction (Bögeholz et al. 2020)."""

from pyspark.sql import DataFrame

from holdfast.functions.sql import aliased_columns
from holdfast.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the non-null edges ``(a, b)``.

    Each component is labelled with one of its node ids. In each iteration, every node is mapped to
    the minimum of itself and its neighbours, ordering alternately by value and by a reseeded hash.
    Ordering by value collapses a star centred on its smallest node in one iteration, whereas a hash
    would only halve it. Ordering by hash shrinks any graph, including sorted chains, by a constant
    factor on average, so there are logarithmically many iterations, each on a smaller graph.
    High-degree nodes only go through partial aggregates and plain joins, which Spark splits when
    skewed.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"), "edges")
    while not mappings or not edges.isEmpty():
        neighbours_df = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        sort_key = f"xxhash64({len(mappings)}, other)" if len(mappings) % 2 else "other"
        mapping_df = neighbours_df.groupBy("node").agg(
            *aliased_columns(component=f"min_by(other, {sort_key})")
        )
        mappings.append(materialize(mapping_df, "contraction"))
        contracted_df = (
            edges.join(mappings[-1].toDF("a", "x"), "a")
            .join(mappings[-1].toDF("b", "y"), "b")
            .filter("x != y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        )
        edges = materialize(contracted_df.distinct(), "edges")

    components_df = mappings.pop()
    for mapping in reversed(mappings):
        components_df = mapping.join(
            components_df.toDF("component", "merged"), "component", "left"
        )
        components_df = components_df.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components_df

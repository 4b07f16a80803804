"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.session import cached, materialize

_STATS_REFRESH_INTERVAL = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one `(node, component)` row per node of the undirected edges `(a, b)`, ignoring self-loops.

    `component` is an arbitrary node of the component. Each iteration merges every node into the
    lowest-hashing node among itself and its neighbours. The graph shrinks by a constant factor each
    time, so even a long chain takes O(log n) iterations. High-degree nodes only go through partial
    aggregations and joins whose skewed partitions adaptive query execution (AQE) can split.
    """
    edges = materialize(_deduplicate_links(edges))
    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        edges = materialize(
            _deduplicate_links(
                _relabel_endpoint(_relabel_endpoint(edges, "a", leaders), "b", leaders)
            )
        )
        leader_mappings.append(leaders)
        if len(leader_mappings) % _STATS_REFRESH_INTERVAL == 0:
            edges = _refresh_size_stats(edges)

    labels = edges.selectExpr("a AS node", "b AS component")
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = leaders.join(leader_labels, "leader", "left").selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def _refresh_size_stats(edges: DataFrame) -> DataFrame:
    """Reset Spark's size estimate for `edges` to the actual size.

    Each iteration cubes the estimate, which eventually grows large enough to stall query planning.
    """
    with cached(edges):
        edges.count()
        return materialize(edges)


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("holder")
        )

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min(hash_priority("other")).alias("lowest")
    )
    return min_neighbours.select(
        "node", F.least("lowest", hash_priority("node"))["holder"].alias("leader")
    )


def _relabel_endpoint(edges: DataFrame, endpoint: str, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        .drop(endpoint)
        .withColumnRenamed("leader", endpoint)
    )

"""Group city name aliases that providers resolve to the same location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import documents as doc
from skytally.operators.components import connected_components
from skytally.plans.ingestion.normalize import parse_successful_polls
from skytally.session import materialize


def group_aliases(polls: DataFrame) -> DataFrame:
    """Return each city name with the lexicographically smallest name and the size of its alias group.

    Groups are connected components, where each response is an edge between the requested and returned names.
    """
    name_pairs = parse_successful_polls(polls, {"city": doc.TEXT}).selectExpr(
        "city AS a", "record.city AS b"
    )
    edges = materialize(name_pairs.dropna().distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members = materialize(
        nodes.join(connected_components(edges), "node", "left").selectExpr(
            "node AS city", "coalesce(component, node) AS component"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("city").alias("group_name"), F.count("*").alias("group_size")
    )
    return members.join(groups, "component").drop("component")

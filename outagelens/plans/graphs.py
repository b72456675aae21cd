"""Connected components and root finding in a logarithmic number of iterations.

Each iteration uses aggregations and equi-joins against one row per node, so high-degree nodes are
reduced map-side or split by adaptive query execution. Adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from outagelens.plans.joins import join_aggregates
from outagelens.plans.reuse import materialize, materialize_iteration


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes``: the minimum node in each node's connected component.

    ``nodes`` has a ``node`` column of any sortable type, and ``input_edges`` has columns ``a`` and
    ``b`` of that type. Implements the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which rewires the edges until each
    component is a star centred on its minimum node.
    """
    edges = materialize(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        edges = materialize_iteration(edges, _small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            break
    component_labels = edges.selectExpr("high AS node", "low AS component")
    return nodes.join(component_labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return join_aggregates(
        edges, _find_min_neighbours(edges, "low"), ["low"], "left"
    ).selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    return (
        join_aggregates(edges, _find_min_neighbours(edges, "high"), ["high"])
        .selectExpr(
            "if(low = smallest, high, low) AS high",
            "smallest AS low",
            "moved OR low != smallest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by pointer jumping along ``parent``.

    ``parents`` has one row per node with a parent; a root has no row. Returns ``node``, ``root``
    and ``depth``, the last two null for nodes on or leading into a cycle. Each iteration doubles
    the pointer distance. An acyclic chain has a node at every depth, so once an iteration resolves
    no new nodes, all remaining nodes are on or lead into a cycle.
    """
    pointers = materialize(
        parents.selectExpr("node", "parent AS ahead", "1L AS depth", "false AS arrived")
    )
    while True:
        next_pointers = pointers.selectExpr(
            "node AS ahead",
            "ahead AS next",
            "depth AS further",
            "arrived AS next_is_root",
        )
        advanced = (
            pointers.filter("NOT arrived")
            .join(next_pointers, "ahead", "left")
            .selectExpr(
                "node",
                "coalesce(next, ahead) AS ahead",
                "depth + coalesce(further, 0) AS depth",
                "coalesce(next_is_root, true) AS arrived",
                "true AS advanced",
            )
        )
        resolved = pointers.filter("arrived").withColumn("advanced", lit(False))
        pointers = materialize_iteration(pointers, advanced.unionByName(resolved))
        progress = (
            pointers.filter("advanced").agg(F.max("arrived"), F.min("arrived")).first()
        )
        any_resolved, all_resolved = progress
        if all_resolved or not any_resolved:
            break
    return pointers.selectExpr(
        "node", "if(arrived, ahead, NULL) AS root", "if(arrived, depth, NULL) AS depth"
    )

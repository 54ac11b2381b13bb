"""Compute connected components in a number of passes logarithmic in the component size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from faretrail.operators.slicing import with_group_aggregates
from faretrail.runtime import WorkArea

JUMPS_PER_PASS = 3


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots themselves have no row.

    ``edges`` has the columns ``node`` and ``neighbour``. Direction, self-loops, duplicates and nulls are ignored.
    Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increases the number of edges.
    """
    spark = edges.sparkSession
    work_area = WorkArea(spark)
    edges = work_area.materialize(
        edges.filter("node != neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS high", "least(node, neighbour) AS low"
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        previous_area = work_area
        work_area = WorkArea(spark)
        edges = work_area.materialize(_small_star(_large_star(edges)))
        previous_area.close()
    return edges.selectExpr("high AS node", "low AS root")


def tree_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` reached by following ``parent`` links. Roots themselves have no row.

    For acyclic graphs with one parent per node, this is cheaper than :func:`component_roots`: each pass does
    a few pointer jumps, multiplying the distance that each pointer spans. A pointer is marked as resolved
    as soon as it reaches a root, which avoids a skewed join on the root of a large tree.
    """
    spark = links.sparkSession
    work_area = WorkArea(spark)
    links = work_area.materialize(
        links.filter("parent IS NOT NULL").selectExpr("node", "parent AS root")
    )
    non_roots = links.selectExpr("node AS root", "true AS open")
    pointers = work_area.materialize(
        links.join(non_roots, "root", "left").selectExpr(
            "node", "root", "open <=> true AS open"
        )
    )
    while not pointers.filter("open").isEmpty():
        next_hops = pointers.selectExpr(
            "node AS via", "root AS farther", "open AS still_open"
        )
        active_pointers = pointers.filter("open")
        for _ in range(JUMPS_PER_PASS):
            active_pointers = (
                active_pointers.withColumn("via", expr("IF(open, root, node)"))
                .join(next_hops, "via")
                .selectExpr(
                    "node",
                    "IF(open, farther, root) AS root",
                    "open AND still_open AS open",
                )
            )
        previous_area = work_area
        work_area = WorkArea(spark)
        pointers = work_area.materialize(
            pointers.filter("NOT open").union(active_pointers)
        )
        previous_area.close()
    return pointers.drop("open")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND bool_or(neighbour < node) AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return (
        with_group_aggregates(
            _symmetrize_edges(edges), ["node"], "neighbour", lowest=(F.min, "neighbour")
        )
        .filter("neighbour > node")
        .selectExpr("neighbour AS high", "least(node, lowest) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        with_group_aggregates(edges, ["high"], "low", lowest=(F.min, "low"))
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )

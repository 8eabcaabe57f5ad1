"""Graph closure in a logarithmic number of joins, for chains of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gaugeline.operators.skew import aggregate_for_skew_join
from gaugeline.session import materialize


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr("stack(2, node, 1, lower, 0) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(expr("count(*) > 1 AND max(is_leaf) = 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with the smallest node in its component.

    The smallest node itself is omitted from the result. The algorithm alternates the large-star and
    small-star steps of Kiveris et al. (2014).
    """
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )
    links = materialize(oriented_edges.distinct(), "links")
    while not _is_star_forest(links):
        min_neighbours = aggregate_for_skew_join(links, "node", F.min("lower")).toDF(
            "lower", "lowest"
        )
        large_star = links.join(min_neighbours, "lower", "left").selectExpr(
            "node", "coalesce(lowest, lower) AS lower"
        )
        centres = aggregate_for_skew_join(
            large_star, "node", F.min("lower").alias("centre")
        )
        small_star = large_star.join(centres, "node").selectExpr(
            "if(lower = centre, node, lower) AS node", "centre AS lower"
        )
        links = materialize(small_star.distinct(), "links")
    return links.withColumnRenamed("lower", "component")


def _double_pointers(walks: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Run one pointer-doubling step, extending each walk with the walk that starts at its ``target``."""
    next_walks = walks.selectExpr(
        *group_keys,
        "node AS target",
        *(f"{name} AS onward_{name}" for name in ("target", "last", "steps", "least")),
    )
    incoming_visits = walks.groupBy(*group_keys, col("target").alias("node")).agg(
        F.sum("visits").alias("arrivals")
    )
    return (
        walks.join(next_walks, [*group_keys, "target"], "left")
        .join(incoming_visits, [*group_keys, "node"], "left")
        .selectExpr(
            *group_keys,
            "node",
            "parent",
            "onward_target AS target",
            "coalesce(onward_last, last) AS last",
            "steps + coalesce(onward_steps + 1, 0) AS steps",
            "least(least, onward_least) AS least",
            "visits + coalesce(arrivals, 0) AS visits",
        )
    )


def resolve_chain_roots(nodes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Resolve the root of each ``node`` by following its ``parent`` links with pointer doubling.

    Adds the chain's ``root`` and the ``depth`` to it, both null if the chain runs into a cycle, and
    ``descendants``, the number of other nodes whose chain passes through the node.
    """
    # After k iterations a walk covers its node and the next 2^k - 1: ``last`` and ``least`` are the final and
    # smallest of these, ``target`` is the next node, and ``visits`` counts the walks that cover the node.
    walks = nodes.selectExpr(
        *group_keys,
        "node",
        "parent",
        "parent AS target",
        "node AS last",
        "0L AS steps",
        "node AS least",
        "1L AS visits",
    )
    prev_target_count = None
    while True:
        walks = materialize(walks, "walks")
        targets = (
            walks.filter("target IS NOT NULL")
            .selectExpr(*group_keys, "target AS node")
            .distinct()
        )
        target_count = targets.count()
        # The count stops decreasing once all remaining targets lie on cycles.
        if target_count in (0, prev_target_count):
            break
        walks = _double_pointers(walks, group_keys)
        prev_target_count = target_count
    cycle_nodes = walks.join(targets, [*group_keys, "node"], "left_semi").selectExpr(
        *group_keys, "node", "least AS cycle"
    )
    component_sizes = (
        walks.selectExpr(*group_keys, "target AS node")
        .join(cycle_nodes, [*group_keys, "node"])
        .groupBy(*group_keys, "cycle")
        .count()
    )
    return walks.join(
        cycle_nodes.join(component_sizes, [*group_keys, "cycle"]),
        [*group_keys, "node"],
        "left",
    ).selectExpr(
        *group_keys,
        "node",
        "parent",
        "if(target IS NULL, last, NULL) AS root",
        "if(target IS NULL, steps, NULL) AS depth",
        "coalesce(count, visits) - 1 AS descendants",
    )

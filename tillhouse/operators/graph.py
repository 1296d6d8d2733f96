"""Chain resolution and connected components, in a number of iterations logarithmic in the path length.

Each iteration is staged to truncate lineage, so an executor loss recomputes at most part of one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tillhouse.operators.joins import Lookup, lookup, join_lookups
from tillhouse.storage.staging import stage


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the final ``target`` of its chain and the number of ``hops`` to reach it.

    ``edges_df`` must have one ``target`` per ``node``. Both results are null for a node that is on a
    cycle or leads into one. Uses pointer jumping: each iteration doubles the distance covered by the
    unresolved nodes. Once an iteration resolves none, all remaining nodes are on or lead into a cycle.
    """
    non_terminal_df = edges_df.select(
        col("node").alias("target"), lit(True).alias("goes_on")
    )
    paths_df = stage(
        lookup(edges_df, non_terminal_df, ["target"]).select(
            "node",
            "target",
            lit(1).cast("bigint").alias("hops"),
            isnull("goes_on").alias("ended"),
        )
    )
    resolved_dfs = [paths_df.filter("ended")]
    while not resolved_dfs[-1].isEmpty():
        unresolved_df = paths_df.filter("NOT ended")
        successors_df = reduce(DataFrame.unionByName, resolved_dfs, unresolved_df).toDF(
            "target", "beyond", "more_hops", "ended"
        )
        paths_df = stage(
            lookup(
                unresolved_df.drop("ended"), successors_df, ["target"], "inner"
            ).select(
                "node",
                col("beyond").alias("target"),
                (col("hops") + col("more_hops")).alias("hops"),
                "ended",
            )
        )
        resolved_dfs.append(paths_df.filter("ended"))
    cyclic_df = paths_df.filter("NOT ended").select("node")
    return (
        reduce(DataFrame.unionByName, resolved_dfs)
        .drop("ended")
        .unionByName(cyclic_df, allowMissingColumns=True)
    )


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component as ``root``. Roots themselves are omitted.

    ``pairs_df`` is a two-column edge list. Each node takes its smallest neighbour as parent. An iteration
    redirects the parent edge to the grandparent, and every other edge to the parents of its endpoints. This
    preserves connectivity without adding edges, and converges when each component is a star around its smallest
    node (based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).
    """
    node = col("node")
    root = col("root")
    parent = col("parent")
    edges_df = _orient_edges(
        pairs_df.toDF("one", "other").withColumn("moved", lit(True))
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        joined_df = join_lookups(
            edges_df,
            [
                Lookup(parents_df, ["node"]),
                Lookup(parents_df.toDF("root", "root_parent"), ["root"]),
            ],
        )
        edges_df = _orient_edges(
            joined_df.select(
                when(root == parent, node).otherwise(parent).alias("one"),
                coalesce("root_parent", root).alias("other"),
                ((root != parent) | isnotnull("root_parent")).alias("moved"),
            )
        )
    return edges_df.drop("moved")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from the larger ``node`` to the smaller ``root``, deduplicate and stage."""
    return stage(
        edges_df.filter(col("one") != col("other"))
        .groupBy(
            greatest("one", "other").alias("node"), least("one", "other").alias("root")
        )
        .agg(bool_or("moved").alias("moved"))
    )

"""Traversal of parent-child hierarchies of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.scratch import materialize


def find_ancestors(
    nodes: DataFrame, key: str, parent_key: str, ancestor_col: str
) -> DataFrame:
    """Pair each node with itself and each of its ancestors, returned in ``ancestor_col``.

    A null or unmatched parent ends a path, and a cycle is traversed once. Uses pointer jumping:
    each iteration extends a node's path with the path of its next unvisited ancestor, so a depth
    of n takes about log2(n) iterations.
    """
    paths = nodes.select(
        key, F.array(key).alias("_path"), F.col(parent_key).alias("_next")
    )
    while True:
        ancestor_paths = paths.toDF("_next", "_onward_path", "_onward_next")
        extended = F.coalesce(F.array_union("_path", "_onward_path"), "_path")
        has_grown = F.size(extended) > F.size("_path")
        paths = materialize(
            paths.join(ancestor_paths, "_next", "left").select(
                key,
                extended.alias("_path"),
                F.when(has_grown, F.col("_onward_next")).alias("_next"),
            )
        )
        if paths.filter(F.col("_next").isNotNull()).isEmpty():
            return paths.select(key, F.explode("_path").alias(ancestor_col))

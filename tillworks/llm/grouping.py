"""Row keys, and aggregations and joins that tolerate heavily skewed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import salted_join
from tillworks.scratch import SaveFn

BROADCAST_BYTES = 16 << 20
ROW_KEY = ["row_id", "row_hash"]
_NARROW_ROW_BYTES = 64
_MAX_ID = 2**63 - 1


def row_key(id_column: str = "doc_id", *content_columns: str) -> list[Column]:
    """Return the ``ROW_KEY`` columns, used to join results back to their source rows.

    The key is never null and distinguishes rows with the same id but different
    ``content_columns`` (``text`` by default). Rows with a null id sort last.
    """
    row_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID))
    return [
        row_id.alias("row_id"),
        F.hash(*(content_columns or ["text"])).alias("row_hash"),
    ]


def broadcast_if_small(
    materialized_df: DataFrame, row_bytes: Column | int
) -> DataFrame:
    """Add a broadcast hint if the measured size allows it. Larger tables use a shuffle join."""
    total_bytes = materialized_df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if total_bytes <= BROADCAST_BYTES
        else materialized_df
    )


def skew_safe_left_join(
    df: DataFrame, materialized_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join to a narrow table, broadcasting it if small and salting hot keys otherwise."""
    if materialized_df.count() * _NARROW_ROW_BYTES <= BROADCAST_BYTES:
        return df.join(F.broadcast(materialized_df), key, "left")
    return salted_join(df, materialized_df, key, salt_by)


def with_group_min(
    df: DataFrame, key: str, value: Column, salt_by: str, save: SaveFn
) -> DataFrame:
    """Add the per-key minimum as ``least``, without shuffling all rows of a hot key to one task."""
    return skew_safe_left_join(
        df, save(df.groupBy(key).agg(F.min(value).alias("least"))), key, salt_by
    )


def connected_components(edges: DataFrame, save: SaveFn) -> DataFrame:
    """Return ``node`` and ``root`` (the minimum node in its component) for each non-root node.

    ``edges`` has two node columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a forest of stars, which takes a logarithmic number of iterations.
    """
    src, dst = edges.columns
    graph = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        graph = save(graph.filter("node != root").distinct())
        symmetric_edges = graph.union(graph.select("root", "node"))
        neighbour_stats = save(
            symmetric_edges.groupBy("node").agg(
                F.count("*").alias("n"), F.min("root").alias("least")
            )
        )
        if neighbour_stats.filter("least < node AND n > 1").isEmpty():
            return graph
        # Large star: link each node's larger neighbours to the minimum of its neighbourhood.
        larger_neighbours = skew_safe_left_join(
            symmetric_edges.filter("root > node"), neighbour_stats, "node", "root"
        )
        large_star_edges = save(
            larger_neighbours.selectExpr("root AS node", "least(node, least) AS root")
        )
        # Small star: link each node and its smaller neighbours to the minimum among them.
        smaller_neighbours = with_group_min(
            large_star_edges, "node", F.col("root"), "root", save
        )
        graph = smaller_neighbours.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )

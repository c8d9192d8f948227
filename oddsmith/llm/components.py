"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from oddsmith.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has two columns of node IDs. Each iteration points every node to its smallest neighbour's smallest
    neighbour and reassigns its other edges to its smallest neighbour, so long chains halve until only stars remain
    (based on Kiveris et al. 2014). High-degree nodes are only aggregated or joined on; their edges are never
    collected in a single task.
    """
    src, dst = map(col, edges_df.columns)
    edges = edges_df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.distinct())
    while True:
        min_neighbours = materialize(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        joined = edges.join(min_neighbours, "node").join(
            min_neighbours.toDF("root", "beyond"), "root", "left"
        )
        is_reassigned = col("root") != col("lowest")
        updated_edges = joined.select(
            when(is_reassigned, col("root")).otherwise(col("node")).alias("node"),
            when(is_reassigned, col("lowest"))
            .otherwise(coalesce("beyond", "root"))
            .alias("root"),
            (is_reassigned | col("beyond").isNotNull()).alias("changed"),
        )
        edges = materialize(
            updated_edges.groupBy("node", "root").agg(F.max("changed").alias("changed"))
        )
        if not edges.agg(F.max("changed")).first()[0]:
            return edges.drop("changed")

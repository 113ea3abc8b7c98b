"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each node's minimum neighbour is aggregated and joined back, so the edges of a high-degree node are
never collected into one list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanhouse.llm.frames import stage
from gleanhouse.operators.joins import skew_safe_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each ``node`` with its component's minimum node as ``root``.

    Root nodes have no row of their own. A path of n nodes converges in about log n iterations.
    """
    edges_df = pairs_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges_df = stage(edges_df.where(F.col("node") > F.col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(_large_star(edges_df)))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    neighbours = edges_df.union(edges_df.select("root", "node")).groupBy("node")
    nodes_df = neighbours.agg(F.min("root").alias("low"), F.count("*").alias("degree"))
    return nodes_df.where("low < node AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "low")
    return skew_safe_join(edges_df, min_neighbour_df, ["root"]).select(
        "node", F.least("root", "low").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("low"))
    source = F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        skew_safe_join(edges_df, min_neighbour_df, ["node"])
        .select(source, "low")
        .toDF("node", "root")
        .distinct()
    )

"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from riskframe.llm.staging import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable via the undirected edges (``a``, ``b``).

    The smallest node of each component is omitted from the result.

    In each iteration, a node takes its smallest neighbour as its parent and links to its grandparent, while its other
    edges move to the parents of their endpoints (based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components", 2019). Path lengths halve and the edge count never grows. No adjacency lists are collected:
    parents are computed with partial aggregation, and joins run on materialized tables, so Spark can split skewed keys.
    """
    staged_edges_df = _stage_edges(edges_df, col("a"), col("b"), lit(True))
    while not staged_edges_df.filter("moved").isEmpty():
        parents_df = stage(
            staged_edges_df.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        joined_df = staged_edges_df.join(parents_df, "high").join(
            parents_df.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        staged_edges_df = _stage_edges(
            joined_df,
            when(is_parent_edge, col("high")).otherwise(col("parent")),
            coalesce("low_parent", "low"),
            ~is_parent_edge | col("low_parent").isNotNull(),
        )
    return staged_edges_df.select(
        col("high").alias("node"), col("low").alias("component")
    )


def relabel(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Replace each node in the ``component`` column with its component label, leaving unmatched nodes unchanged."""
    joined_df = df.join(components_df.toDF("component", "merged"), "component", "left")
    return joined_df.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _stage_edges(
    edges_df: DataFrame, src: Column, dst: Column, has_moved: Column
) -> DataFrame:
    grouped = edges_df.filter(src != dst).groupBy(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return stage(grouped.agg(F.max(has_moved).alias("moved")), "links")

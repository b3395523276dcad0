"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps is
logarithmic in the length of the longest path, and no step increases the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import IterationCheckpointer


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots have no row of their own."""
    checkpointer = IterationCheckpointer(input_edges.sparkSession)
    edges = input_edges.select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = checkpointer.stage(
        edges.filter(col("child") != col("parent")).distinct(), "edges"
    )
    while not _is_forest_of_stars(edges):
        edges = checkpointer.stage(_large_star(edges), "edges")
        edges = checkpointer.stage(_small_star(edges), "edges")
    return edges.select(col("child").alias("node"), col("parent").alias("root"))


def _min_parent_per_child(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents = _min_parent_per_child(edges).withColumnRenamed("child", "parent")
    with_grandparent = lookup_join(edges, min_parents, "parent", "left")
    return with_grandparent.select(
        "child", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    child = when(col("parent") == col("lowest"), col("child")).otherwise(col("parent"))
    with_min_parent = lookup_join(edges, _min_parent_per_child(edges), "child")
    return with_min_parent.select(
        child.alias("child"), col("lowest").alias("parent")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(posexplode(array("child", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("end") == 0).alias("is_child")
    )
    return degrees.filter(col("is_child") & (col("edges") > 1)).isEmpty()

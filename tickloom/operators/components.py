"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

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

from tickloom.operators.rows import lookup_join
from tickloom.sources.scratch import IterationCheckpointer


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"]).select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return lookup_join(edges, _min_parents(edges), ["node"]).select(
        node.alias("node"), col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("end") == 0).alias("has_parent")
    )
    return degrees.filter(col("has_parent") & (col("edges") > 1)).isEmpty()


def component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum node of its component.

    Roots themselves get no row. The iteration count grows with the logarithm of the longest path.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    )
    edges = edges.filter(col("node") != col("parent"))
    checkpointer = IterationCheckpointer()
    while not _is_star_forest(edges):
        edges = checkpointer.advance(
            _small_star(_large_star(edges).distinct()).distinct, "component-edges"
        )
    return edges.withColumnRenamed("parent", "root")

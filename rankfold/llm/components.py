"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.storage import materialize

# Salt each node's neighbours into this many buckets so that a high-degree node does not become a hot key.
_NUM_SALTS = 1024


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``input_edges`` has two id columns, in either order. Nulls, self-loops and duplicates are ignored. The number
    of iterations is logarithmic in the component size, and each is materialized to shared storage.
    """
    valid_edges = input_edges.toDF("a", "b").filter("a <> b")
    edges = materialize(
        valid_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS other"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("degree"))
    )
    return nodes.filter("lowest < node AND degree > 1").count() == 0


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a ``lowest`` column with the minimum id among each node and its neighbours in ``edges``."""
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(_NUM_SALTS)))
    partial_mins = salted.groupBy("node", "salt").agg(F.min("other").alias("lowest"))
    min_neighbour = F.least("node", F.min("lowest").over(Window.partitionBy("node")))
    return salted.join(
        partial_mins.withColumn("lowest", min_neighbour), ["node", "salt"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("other > node")
        .selectExpr("other AS node", "lowest AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    star_edges = _with_min_neighbour(edges).selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )
    return star_edges.distinct()

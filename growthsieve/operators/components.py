"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from growthsieve.execution import materialize_as_parquet
from growthsieve.operators.skew import salted_lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. Nodes with only self-loops are omitted.

    ``edges`` must have two columns of the same orderable type; edge direction and duplicates are ignored.
    """
    endpoint_columns = edges.columns
    parent_edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("parent"),
    )
    parent_edges = parent_edges.filter(col("node") != col("parent"))
    while True:
        parent_edges = materialize_as_parquet(_large_star(parent_edges))
        if _is_star_forest(parent_edges):
            roots = parent_edges.selectExpr("parent AS node", "parent").distinct()
            return parent_edges.union(roots).withColumnRenamed("parent", "component")
        parent_edges = materialize_as_parquet(_small_star(parent_edges))


def _min_parent_per_node(parent_edges: DataFrame) -> DataFrame:
    return parent_edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(parent_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _min_parent_per_node(parent_edges).withColumnRenamed(
        "node", "parent"
    )
    joined = salted_lookup_join(
        parent_edges, grandparents, ["parent"], salt_by="node", how="left"
    )
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(parent_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    joined = salted_lookup_join(
        parent_edges, _min_parent_per_node(parent_edges), ["node"], salt_by="parent"
    )
    return joined.select(
        child_node.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(parent_edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one parent."""
    node_roles = parent_edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, has_children)"
    )
    role_counts = node_roles.groupBy("node").agg(
        (F.sum("parents") + F.max("has_children")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).isEmpty()

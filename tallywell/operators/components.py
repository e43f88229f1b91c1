"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.operators.joins import salted_join
from tallywell.operators.reshape import explode_structs, make_struct
from tallywell.workspace import materialize, collect_single_row


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = salted_join(edges, grandparents, ["parent"], "left")
    return joined_df.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    joined_df = salted_join(edges, _min_parents(edges), ["node"])
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _find_star_violations(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether any parent has its own parent, and whether any node has multiple parents."""
    endpoints = explode_structs(
        [
            make_struct(id=F.col("node"), parents=1),
            make_struct(id=F.col("parent"), parents=0),
        ]
    )
    nodes = (
        edges.select(endpoints)
        .groupBy("id")
        .agg(F.sum("parents").alias("parents"), F.count("*").alias("degree"))
    )
    is_internal = (F.col("parents") > 0) & (F.col("degree") > F.col("parents"))
    num_internal, num_multi_parent = collect_single_row(
        nodes.agg(F.count_if(is_internal), F.count_if(F.col("parents") > 1))
    )
    return num_internal > 0, num_multi_parent > 0


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` of an undirected edge list to ``root``, the minimum id in its component.

    Root nodes have no output row of their own.
    """
    edges = materialize(
        edges_df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("parent"),
        )
        .distinct()
    )
    while True:
        has_chains, has_multiple_parents = _find_star_violations(edges)
        if not (has_chains or has_multiple_parents):
            return edges.withColumnRenamed("parent", "root")
        if has_chains:
            edges = materialize(_large_star(edges))
        if has_multiple_parents:
            edges = materialize(_small_star(edges))

"""Connected components of a graph of any size, using iterative joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import skew_safe_join
from tallymart.sources.scratch import discard, stage


def _ordered_endpoints(src: Column | str, dst: Column | str) -> list[Column]:
    return [F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")]


def _join_parents(
    edges: DataFrame, parents: DataFrame, endpoint: str, skew_reference: DataFrame
) -> DataFrame:
    return skew_safe_join(
        edges,
        parents.toDF(endpoint, f"{endpoint}_parent"),
        [endpoint],
        "left",
        skew_reference,
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest node, given edges as two integer columns.

    That `root` has no row of its own. A node's parent is its smallest neighbour with a lower id.
    Each iteration repoints nodes to their grandparents and moves all other edges to their
    endpoints' parents. Paths halve and the edge count never grows, until only star graphs remain.
    """
    current_edges = stage(
        edges.select(*_ordered_endpoints(*edges.columns))
        .filter("high != low")
        .distinct()
    )
    while True:
        parents = stage(current_edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = _join_parents(
            _join_parents(current_edges, parents, "high", current_edges),
            parents,
            "low",
            current_edges,
        )
        new_src = F.when(F.col("low") == F.col("high_parent"), F.col("high"))
        new_src = new_src.otherwise(F.col("high_parent"))
        new_dst = F.coalesce("low_parent", "low")
        next_edges = stage(
            joined.groupBy(*_ordered_endpoints(new_src, new_dst))
            .agg(
                F.bool_or((new_src != F.col("high")) | (new_dst != F.col("low"))).alias(
                    "moved"
                )
            )
            .filter("high != low")
        )
        discard(current_edges, parents)
        if next_edges.filter("moved").isEmpty():
            return next_edges.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )
        current_edges = next_edges

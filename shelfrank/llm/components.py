"""Compute connected components without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from shelfrank.execution import materialize, materialize_with_metric
from shelfrank.operators.joins import Lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``input_edges`` (node, other).

    The ``root`` is the smallest node in its component. Each iteration makes a node's smallest neighbor its parent,
    shortens the parent pointers by pointer jumping, and reconnects every other edge to the parents of its endpoints.
    Path lengths halve until only star graphs remain. The minimum is aggregated map-side and the lookups salt hot
    keys, so a star of any size stays distributed across the cluster.
    """
    edges = materialize(
        input_edges.select(*_orient_edge(col("node"), col("other"))).filter(
            "node != root"
        )
    )
    while True:
        parents = Lookup(
            edges.groupBy(col("node").alias("end")).agg(F.min("root").alias("hook"))
        )
        with_parents = edges
        for endpoint in ("node", "root"):
            joined = parents.joined_to(
                with_parents.withColumn("end", col(endpoint)), "end", "left"
            )
            with_parents = joined.withColumn(
                f"{endpoint}_hook", coalesce("hook", endpoint)
            ).drop("end", "hook")
        is_parent_edge = col("root") == col("node_hook")
        updated_edges = with_parents.select(
            *_orient_edge(
                when(is_parent_edge, col("node")).otherwise(col("node_hook")),
                col("root_hook"),
            ),
            (~is_parent_edge | (col("root") != col("root_hook"))).alias("moved"),
        )
        distinct_edges = updated_edges.groupBy("node", "root").agg(
            bool_or("moved").alias("moved")
        )
        materialized, any_changed = materialize_with_metric(
            distinct_edges, bool_or("moved")
        )
        edges = materialized.filter("node != root").drop("moved")
        if not any_changed:
            return edges


def _orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return greatest(src, dst).alias("node"), least(src, dst).alias("root")

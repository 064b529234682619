"""Connected components of a graph of any size and diameter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from lakewright.operators.skew import salted_join
from lakewright.runtime.sizes import rows_per_task
from lakewright.runtime.workspace import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given integer edges (``source``, ``target``).

    A component is identified by one of its nodes. Self-loops are ignored, so nodes with no other edges are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into the
    neighbour with the lowest random priority. The graph shrinks by a constant fraction each time, so even long
    chains need few iterations. Once a row count shows that the remaining edges fit in one task, it finishes there.
    """
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    symmetric_edges = array(struct("source", "target"), reversed_edge)
    remaining = materialize(
        edges.where(col("source") != col("target")).select(inline(symmetric_edges)),
        "edges",
    )
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or remaining.count() > rows_per_task(edges.sparkSession):
        leader_mappings.append(
            materialize(_choose_leaders(remaining, len(leader_mappings)), "leaders")
        )
        previous = remaining
        remaining = materialize(_contract(remaining, leader_mappings[-1]), "edges")
        release(previous)

    labels = _label_in_one_task(remaining)
    for leaders in reversed(leader_mappings):
        labels = salted_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = labels.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(node_column: str) -> Column:
        # The first iteration orders by node id, which collapses a star centred on its smallest node in one step.
        priority = xxhash64(node_column, lit(iteration)) if iteration else lit(0)
        return struct(priority.alias("draw"), col(node_column).alias("node"))

    leader = F.min(least(build_sort_key("source"), build_sort_key("target")))["node"]
    return edges.groupBy(col("source").alias("node")).agg(leader.alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint in ("source", "target"):
        contracted = salted_join(
            contracted, leaders.toDF(endpoint, "leader"), [endpoint], sized_by=edges
        )
        contracted = contracted.withColumn(endpoint, col("leader")).drop("leader")
    return contracted.where(col("source") != col("target")).distinct()


def _label_in_one_task(edges: DataFrame) -> DataFrame:
    def label_components(batches):
        edge_arrays = [np.column_stack(batch.columns) for batch in batches] or [
            np.empty((0, 2), np.int64)
        ]
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        left, right = node_indices.reshape(-1, 2).T
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(root, root[left], root[right])
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes[root]})

    endpoints = edges.select(
        *[col(endpoint).cast("bigint") for endpoint in ("source", "target")]
    )
    return endpoints.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )

"""All-pairs shortest paths in a directed graph, using breadth-first search (BFS)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    count,
    count_distinct,
    explode,
    expr,
    getbit,
    lit,
    sequence,
)

from lakewright.functions.numbers import zero_if_null
from lakewright.operators.columns import union_all
from lakewright.operators.sequences import with_global_index
from lakewright.runtime.sizes import rows_per_task
from lakewright.runtime.workspace import materialize

_WORD_BITS = 64
# Minimum number of source nodes that justifies replicating the edges to another task.
_SOURCES_PER_TASK = 64


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the fewest ``hops`` and smallest ``first_hop`` from each ``source`` to every other reachable ``target``.

    Node IDs are strings. If the edge count fits in one task, the edges are replicated to a few tasks,
    each handling a shard of the sources. Larger graphs are searched with one join per hop.
    """
    spark = edges.sparkSession
    edges = materialize(edges.select("source", "target").distinct(), "edges")
    num_edges, num_sources = edges.agg(count("*"), count_distinct("source")).first()
    if num_edges > rows_per_task(spark):
        return _search_by_joins(edges)
    return _search_in_tasks(
        edges,
        shards=min(
            spark.sparkContext.defaultParallelism, 1 + num_sources // _SOURCES_PER_TASK
        ),
    )


def _search_in_tasks(edges: DataFrame, shards: int) -> DataFrame:
    def run_bfs(batches):
        if not (batches := list(batches)):
            return
        graph = pa.Table.from_batches(batches)
        endpoints = pa.chunked_array([*graph["source"].chunks, *graph["target"].chunks])
        nodes = endpoints.unique().sort()
        src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        for source in range(graph["shard"][0].as_py(), len(nodes), shards):
            hops = np.full(len(nodes), -1, np.int32)
            first_hop = np.full(len(nodes), len(nodes))
            level = 0
            hops[source] = 0
            while (edge_mask := (hops[src] == level) & (hops[dst] < 0)).any():
                np.minimum.at(
                    first_hop,
                    dst[edge_mask],
                    first_hop[src[edge_mask]] if level else dst[edge_mask],
                )
                level += 1
                hops[dst[edge_mask]] = level
            reachable = np.flatnonzero(hops > 0)
            yield pa.record_batch(
                {
                    "source": pa.repeat(nodes[source], len(reachable)),
                    "target": nodes.take(reachable),
                    "hops": hops[reachable],
                    "first_hop": nodes.take(first_hop[reachable]),
                }
            )

    replicated_edges = edges.withColumn(
        "shard", explode(sequence(lit(0), lit(shards - 1)))
    )
    replicated_edges = replicated_edges.repartitionById(shards, "shard")
    return replicated_edges.mapInArrow(
        run_bfs, "source string, target string, hops int, first_hop string"
    )


def _search_by_joins(edges: DataFrame) -> DataFrame:
    """Run multi-source BFS (Then et al., 2014). Targets are encoded as bitsets, one 64-bit word per row."""
    nodes = edges.select(explode(array("source", "target")).alias("name")).distinct()
    indexed_nodes = materialize(with_global_index(nodes, "number"), "nodes")
    null_hop = lit(None).cast("string").alias("first_hop")
    discovered = indexed_nodes.select(
        col("name").alias("source"),
        expr(f"number div {_WORD_BITS}").alias("word"),
        expr(f"shiftleft(1L, int(number & {_WORD_BITS - 1}))").alias("bits"),
        null_hop,
    )
    levels = []
    while not levels or not discovered.isEmpty():
        levels.append(discovered.withColumn("hops", lit(len(levels))))
        frontier = discovered.groupBy(col("source").alias("first_hop"), "word").agg(
            bit_or("bits").alias("bits")
        )
        candidates = edges.toDF("source", "first_hop").join(frontier, "first_hop")
        visited = (
            union_all(levels)
            .groupBy("source", "word")
            .agg(bit_or("bits").alias("bits"))
            .select("*", null_hop)
        )
        discovered = materialize(
            _keep_min_first_hop(candidates.unionByName(visited)), "level"
        )

    set_bits = F.filter(
        sequence(lit(0), lit(_WORD_BITS - 1)), lambda bit: getbit("bits", bit) == 1
    )
    return (
        union_all(levels)
        .where(col("hops") > 0)
        .withColumn("bit", explode(set_bits))
        .join(indexed_nodes, col("word") * _WORD_BITS + col("bit") == col("number"))
        .select("source", col("name").alias("target"), "hops", "first_hop")
    )


def _keep_min_first_hop(candidates: DataFrame) -> DataFrame:
    """Keep the smallest first hop for each unvisited target. Visited targets have a null hop, so they sort first."""
    preceding = (
        Window.partitionBy("source", "word")
        .orderBy("first_hop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_bits = col("bits").bitwiseAND(
        bitwise_not(zero_if_null(bit_or("bits").over(preceding)))
    )
    return candidates.withColumn("bits", new_bits).where(
        col("first_hop").isNotNull() & (col("bits") != 0)
    )

"""Weighted PageRank by block iteration.

Scores are proportional to the solution of ``x = 1 + damping * (contributions of x along incoming edges)``;
redistributing the score of dangling nodes uniformly only changes the scale factor. Nodes are hash-partitioned
into enough blocks for each to fit in one task. In each pass, Spark sums the cross-block contributions and each
task iterates its own block to convergence. This needs no more passes than plain power iteration needs
iterations, and far fewer when there are few blocks.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lakewright.functions.numbers import zero_if_null
from lakewright.operators.skew import salted_join
from lakewright.runtime.sizes import rows_per_task
from lakewright.runtime.workspace import materialize, release

# Iterations within a block are cheap, so blocks are solved to the limit of double precision.
_BLOCK_PRECISION = 1e-13


class NotConvergedError(RuntimeError):
    """Raised when the scores do not converge within the maximum number of passes."""


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_passes: int = 150,
) -> DataFrame:
    """Compute PageRank and return the columns ``node`` and ``score``.

    ``nodes`` must be distinct, and ``edges`` (``source``, ``target``, ``weight``) must only connect those nodes.
    A node without outgoing edges distributes its score across all nodes. The scores sum to 1,
    and their total (L1) error is within about ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    share = (damping * col("weight") / col("out_weight")).alias("share")
    links = materialize(
        salted_join(edges, out_weights, ["source"]).select("source", "target", share),
        "links",
    )
    scores = nodes.toDF("node").withColumn("score", lit(1.0))
    num_blocks = max(
        ceil((links.count() + scores.count()) / rows_per_task(nodes.sparkSession)), 1
    )

    def block_id(node_col: str) -> Column:
        return pmod(xxhash64(node_col), lit(num_blocks)) if num_blocks > 1 else lit(0)

    intra_block_links = links.where(
        block_id("source") == block_id("target")
    ).withColumn("block", block_id("target"))
    cross_block_links = links.where(block_id("source") != block_id("target"))
    for _ in range(max_passes):
        contributions = salted_join(
            cross_block_links, scores.withColumnRenamed("node", "source"), ["source"]
        )
        inflow = (
            contributions.groupBy("target")
            .agg(F.sum(col("share") * col("score")))
            .toDF("node", "inflow")
        )
        block_nodes = scores.join(inflow, "node", "left").select(
            "node",
            "score",
            (1 + zero_if_null("inflow")).alias("base"),
            block_id("node").alias("block"),
        )
        previous = scores
        scores = materialize(
            _solve_blocks(block_nodes, intra_block_links, _BLOCK_PRECISION), "scores"
        )
        release(previous)
        total, change = scores.agg(
            zero_if_null(F.sum("score")), zero_if_null(F.sum("change"))
        ).first()
        if num_blocks == 1 or change <= total * tolerance * (1 - damping):
            return scores.select("node", (col("score") / total).alias("score"))
    raise NotConvergedError(
        f"PageRank is not within {tolerance} after {max_passes} passes"
    )


def _solve_blocks(
    block_nodes: DataFrame, links: DataFrame, tolerance: float
) -> DataFrame:
    def solve_block(nodes: pa.Table, edges: pa.Table) -> pa.Table:
        sources, targets = (
            pc.index_in(edges[column], nodes["node"]).to_numpy()
            for column in ("source", "target")
        )
        base = nodes["base"].to_numpy()
        initial = nodes["score"].to_numpy()
        shares = edges["share"].to_numpy()
        scores, delta = initial, np.inf
        while delta > scores.sum() * tolerance:
            next_scores = base + np.bincount(
                targets, shares * scores[sources], len(nodes)
            )
            scores, delta = next_scores, np.abs(next_scores - scores).sum()
        return pa.table(
            {"node": nodes["node"], "score": scores, "change": np.abs(scores - initial)}
        )

    schema = f"node {block_nodes.schema['node'].dataType.simpleString()}, score double, change double"
    return (
        block_nodes.groupBy("block")
        .cogroup(links.groupBy("block"))
        .applyInArrow(solve_block, schema)
    )

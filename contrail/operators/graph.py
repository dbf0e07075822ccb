"""Graph algorithms over edge tables, as iterated DataFrame joins.

Edges are aggregated once (map-side partial aggregation collapses repeated
edges before any shuffle); each step is then a join of the edge table with the
current node values and a grouped aggregate. Lineage is cut with a reliable
checkpoint, so long runs neither grow the plan nor depend on recomputing
earlier steps after an executor loss. Only one number per check reaches the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import materialize

LINKS_PER_FILE = 50_000


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): the smallest node id reachable from each node, edges undirected.

    Every node's label names another node of its component. Each round looks at
    the labels that a node's neighbours' labels have, takes the smallest, and also
    gives it to the node that the own label names. Whole groups merge that way,
    so that even a long chain in random order settles in few rounds (16,000
    nodes take about a dozen). The run ends when a round changes no label.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    links = materialize(
        pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .unionByName(pairs.select("a", F.col("a").alias("b")))
        .unionByName(pairs.select(F.col("b").alias("a"), "b"))
        .distinct())
    # Every round stores its labels; those of a small graph fit few files.
    files = links.count() // LINKS_PER_FILE + 1
    labels = materialize(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("label")).coalesce(files))
    while True:
        known = labels.join(labels.select(F.col("node").alias("label"), F.col("label").alias("far")), "label")
        near = links.join(known.select(F.col("node").alias("a"), "far"), "a").groupBy("b").agg(F.min("far").alias("near"))
        # Each node's neighbours include itself, so that ``near`` is never above ``far``.
        best = known.join(near, F.col("node") == F.col("b")).select("node", "near", "label")
        moves = best.unionByName(best.select(F.col("label").alias("node"), "near"), allowMissingColumns=True)
        moved = materialize(moves.groupBy("node").agg(F.min("near").alias("new"), F.min("label").alias("label")).coalesce(files))
        labels = moved.select("node", F.col("new").alias("label"))
        if moved.where("new <> label").isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def weighted_pagerank(edges: DataFrame, src: str = "src", dst: str = "dst",
                      weight: str = "weight", damping: float = 0.85,
                      tolerance: float = 1e-11, block: int = 10) -> DataFrame:
    """(node, score): PageRank with edge weights; dangling mass spread evenly; scores sum to 1.

    score(b) = (1 - d)/N + d * (sum_a score(a) * w(a, b) / W(a) + S/N), with
    W(a) the out-weight of a and S the total score of nodes without out-edges.
    S only scales every node's constant term alike, so the same scores come
    from x(b) = 1 + d * sum_a x(a) * w(a, b) / W(a), divided by their sum once
    at the end: a step is one join and one grouped sum, with no total over all
    nodes. The distance to the fixed point shrinks by ``damping`` per step,
    which gives the number of steps for ``tolerance``. Lineage is cut every
    ``block`` steps.
    """
    w = edges.groupBy(F.col(src).alias("a"), F.col(dst).alias("b")).agg(
        F.sum(weight).cast("double").alias("w"))
    out = w.groupBy("a").agg(F.sum("w").alias("out_w"))
    flows = w.join(out, "a").select("a", "b", (damping * F.col("w") / F.col("out_w")).alias("p"))
    nodes = w.select(F.col("a").alias("node")).unionByName(
        w.select(F.col("b").alias("node"))).distinct()
    # A zero-weight self-link gives every node a row in each step.
    links = materialize(flows.unionByName(
        nodes.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0.0).alias("p"))))
    scores = nodes.select("node", F.lit(1.0).alias("x"))
    steps = max(1, math.ceil(math.log(tolerance * (1 - damping) / 2) / math.log(damping)))
    for step in range(1, steps + 1):
        scores = links.join(scores, F.col("a") == F.col("node")).groupBy(
            F.col("b").alias("node")).agg((1 + F.sum(F.col("x") * F.col("p"))).alias("x"))
        if step % block == 0 or step == steps:
            scores = materialize(scores)
    total = scores.agg(F.sum("x").alias("total"))
    return scores.crossJoin(F.broadcast(total)).select("node", (F.col("x") / F.col("total")).alias("score"))

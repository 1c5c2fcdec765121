"""Iterative graph algorithms as DataFrame loops.

Each iteration is a join plus an aggregation; lineage is cut with reliable
checkpoints (in the session's checkpoint folder) so long loops neither grow
their plans nor replay from the start after an executor loss. Only scalars
(a convergence measure, a dangling mass) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestar.session import checkpoint_root


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_iter: int = 200, check_every: int = 10) -> DataFrame:
    """PageRank over weighted edges ``(src, dst, w)``; returns ``(node, rank)``.

    A node without out-weight spreads its rank evenly over all nodes. Ranks
    sum to 1. Iterates until the L1 change over ``check_every`` steps falls
    under ``tol``; raises if ``max_iter`` steps don't get there.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    w = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    nodes = w.select(F.col("src").alias("node")).union(w.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    out_w = w.groupBy("src").agg(F.sum("w").alias("_out"))
    trans = w.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")).checkpoint(eager=True)
    dangling = nodes.join(out_w.select(F.col("src").alias("node")), "node", "left_anti").checkpoint(eager=True)
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    prev = ranks
    for i in range(1, max_iter + 1):
        contrib = trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("c"))
        # Rank held by dangling nodes, as a one-row table joined on a constant key.
        spill = ranks.join(dangling, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_dm")).withColumn(
            "_one", F.lit(1))
        ranks = (
            nodes.join(contrib.select(F.col("dst").alias("node"), "c"), "node", "left")
            .withColumn("_one", F.lit(1))
            .join(F.broadcast(spill), "_one")
            .select("node", (F.lit((1 - damping) / n)
                             + damping * (F.coalesce("c", F.lit(0.0)) + F.col("_dm") / n)).alias("rank"))
            .checkpoint(eager=True)
        )
        if i % check_every == 0 or i == max_iter:
            delta = ranks.join(prev.withColumnRenamed("rank", "_old"), "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            prev = ranks
            if delta is not None and delta < tol:
                return ranks
    raise RuntimeError(f"ranks still change by {delta} after {max_iter} steps")


def connected_groups(links: DataFrame) -> DataFrame:
    """Groups of linked nodes: ``(a, b)`` in, ``(node, head)`` out.

    ``head`` is one node of the group, the same for all its members; nodes
    without a link to another node are not returned. Every round each node
    follows the neighbour with the smallest hash (or stays, if its own is
    smaller) and the links are rewritten to the nodes followed. Hashes change
    with the round, so even a long chain shrinks by a constant share per round
    and the loop ends when no link is left; there is no limit on rounds. Each
    round saves its two small tables, and no node or link reaches the driver.
    """
    links = _saved(_distinct(links.select("a", "b")))
    rounds = []
    while not links.isEmpty():
        rank = F.xxhash64(F.col("b"), F.lit(len(rounds)))
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        own = links.select(F.explode(F.array("a", "b")).alias("a")).withColumn("b", F.col("a"))
        follow = _saved(both.union(own).groupBy(F.col("a").alias("node"))
                       .agg(F.min(F.struct(rank.alias("rank"), "b"))["b"].alias("head")))
        rounds.append(follow)
        to_a, to_b = (follow.select(F.col("node").alias(c), F.col("head").alias(f"{c}_head")) for c in "ab")
        links = _saved(_distinct(links.join(to_a, "a").join(to_b, "b")
                                .select(F.col("a_head").alias("a"), F.col("b_head").alias("b"))))
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("head"))
    heads = rounds.pop()
    while rounds:
        last = heads.select(F.col("node").alias("head"), F.col("head").alias("last"))
        heads = rounds.pop().join(last, "head", "left").select("node", F.coalesce("last", "head").alias("head"))
        heads = _saved(heads) if rounds else heads
    return heads


def _distinct(links: DataFrame) -> DataFrame:
    return (links.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _saved(rows: DataFrame) -> DataFrame:
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)

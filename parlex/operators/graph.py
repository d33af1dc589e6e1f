"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Each iteration is a join and an aggregate; the state is checkpointed to the
shared folder every round, so lineage stays short and a lost executor only
costs the current round. Only scalars (the convergence measure, dangling
mass) reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parlex.session import FixedPlans, checkpoint_root, materialize

log = logging.getLogger(__name__)


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
    piece_size: int = 1_000_000,
) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``edges``: ``src, dst, weight``; ``nodes``: ``node`` (every node, including
    those without edges). A node's outgoing probability is proportional to
    edge weights; the mass of nodes without outgoing edges spreads uniformly;
    teleport is uniform. Iterates until the L1 change falls below ``tol``.
    Returns ``node, score``.

    The transition table is partitioned once, so a round's join needs no new
    shuffle of the edges. The edges of a node with more than ``piece_size`` of
    them are split into pieces, each of which gets the node's rank. Each round's
    ranks are checkpointed to the shared folder, which keeps every round's
    plan the same size.
    """
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score")).limit(0)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = F.ceil(F.count(F.lit(1)) / piece_size).cast("int")
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_w"), pieces.alias("pieces"))
    trans = materialize(
        edges.join(out, "src")
        .select("src", F.pmod(F.xxhash64("dst"), "pieces").cast("int").alias("piece"), "dst", (F.col("weight") / F.col("out_w")).alias("p"))
        .repartition(parts, "src", "piece")
    )
    ranks = materialize(
        nodes.join(out.select(F.col("src").alias("node"), "pieces"), "node", "left")
        .select("node", F.coalesce("pieces", F.lit(0)).alias("pieces"), F.lit(1.0 / n).alias("r"))
        .repartition(parts, "node")
    )
    dangling_mass = ranks.filter("pieces = 0").agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
    with FixedPlans(spark):
        ranks = _pagerank_rounds(trans, ranks, n, dangling_mass, damping, tol, max_iter)
    return ranks.select("node", F.col("r").alias("score"))


def _pagerank_rounds(trans, ranks, n, dangling_mass, damping, tol, max_iter):
    for round_no in range(1, max_iter + 1):
        piece = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")
        sent = ranks.filter("pieces > 0").select(F.col("node").alias("src"), "r", piece)
        contrib = (
            trans.join(sent, ["src", "piece"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.join(contrib, "node", "left").select(
            "node",
            "pieces",
            (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("r"),
            F.col("r").alias("old"),
        )
        # The round's L1 change and dangling mass are observed while the
        # checkpoint is written, so a round costs one job.
        obs = Observation(f"pagerank-{round_no}")
        new = materialize(
            new.observe(
                obs,
                F.sum(F.abs(F.col("r") - F.col("old"))).alias("delta"),
                F.coalesce(F.sum(F.when(F.col("pieces") == 0, F.col("r"))), F.lit(0.0)).alias("dmass"),
            )
        )
        stats = obs.get
        ranks = new.select("node", "pieces", "r")
        dangling_mass = stats["dmass"]
        log.debug("pagerank round %d: L1 change %.3g", round_no, stats["delta"])
        if stats["delta"] < tol:
            return ranks
    raise RuntimeError(f"ranks still change after {max_iter} rounds; allow more rounds or a larger tolerance")


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges``: ``a, b`` (vertices that can be ordered). Returns ``node, component`` where the
    component is the smallest vertex of its component. Every round ties each
    vertex to the smallest one it knows of, first over its larger neighbours and then over
    its smaller ones, until only stars are left. The number of rounds grows with the
    logarithm of the longest path, and the number of links never grows.
    """
    checkpoint_root(spark)
    edges = materialize(edges.select("a", "b"))
    start = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    with FixedPlans(spark):
        stars = _tied_links(start)
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    found = nodes.join(stars, F.col("node") == F.col("a"), "left")
    return found.select("node", F.coalesce("b", "node").alias("component"))


def _tied_links(links: DataFrame) -> DataFrame:
    """Links ``a > b`` replaced by stars: each vertex ``a`` has one link, to the smallest vertex of its component."""
    links, state = _settled(links)
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
        larger = materialize(larger.distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links, after = _settled(smaller.union(lowest))
        if after == state:
            return links
        state = after


def _settled(links: DataFrame) -> tuple[DataFrame, dict]:
    """The distinct links, written once, and a fingerprint of them that is observed meanwhile."""
    seen = Observation()
    sums = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"), F.bit_xor(F.xxhash64("b", "a")).alias("y")]
    return materialize(links.distinct().observe(seen, *sums)), seen.get

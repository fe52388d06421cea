"""Iterative graph algorithms on edge DataFrames.

Both algorithms keep one row per node and one per edge, do a bounded number
of joins and aggregates per round, and write each round to the session's
``spark.checkpoint.dir`` so a lost executor recomputes at most one round.  Only a single number per round
(the convergence test) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstat.session import discard, ensure_checkpoint_dir, store


def _smallest_lower(edges: DataFrame) -> DataFrame:
    """Per node its smallest lower neighbour: hub, low."""
    return edges.groupBy(F.col("hi").alias("hub")).agg(F.min("lo").alias("low"))


def _hang_higher(edges: DataFrame) -> DataFrame:
    """Tie every node's higher neighbours to the smallest node it knows."""
    lows = _smallest_lower(edges)
    return (edges.join(lows, F.col("lo") == F.col("hub"), "left")
            .select("hi", F.coalesce("low", "lo").alias("lo")).distinct())


def _hang_lower(edges: DataFrame) -> DataFrame:
    """Tie every node and its lower neighbours to the smallest of them."""
    pairs = edges.join(_smallest_lower(edges), F.col("hi") == F.col("hub")).select(
        F.explode(F.array(F.struct("hi", F.col("low").alias("lo")),
                          F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo")))).alias("e"))
    return pairs.select("e.*").where(F.col("hi") != F.col("lo")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph of ``edges`` (src, dst).

    Returns (node, component) for every node that has an edge to another one;
    the component is its smallest node.  Each round rehangs the edges around
    ever smaller nodes until every component is a star around its smallest
    one.  The number of rounds grows with the logarithm of the longest chain,
    edges never become more, and each round is written to the shared
    checkpoint folder and read back, so a lost executor costs one round.
    Edges with a null end are ignored.
    """
    spark = edges.sparkSession
    current, path = store(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct(), "edges")
    seen = None
    while True:
        mark = current.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen, old = mark, path
        current, path = store(_hang_lower(_hang_higher(current)), "edges")
        discard(spark, old)
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Neighbours and triangles of every node of the undirected graph of ``edges`` (src, dst).

    Edges point to the end with more neighbours.  Then no node has more edges of
    its own than the square root of twice their number, however many neighbours
    it has, and only pairs of its own edges are tested for the third.
    Repeated edges and edges from a node to itself don't count.  Returns node, degree, triangles.
    """
    pairs, _ = store(edges.where(F.col("src") != F.col("dst"))
                     .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "pairs")
    degrees = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    ends = pairs
    for end in "ab":
        ends = ends.join(degrees.select(F.col("node").alias(end), F.struct("degree", "node").alias(f"end_{end}")), end)
    own, _ = store(ends.select(F.least("end_a", "end_b").alias("low"), F.greatest("end_a", "end_b").alias("high")), "own-edges")
    corners = own.select("low", F.col("high").alias("mid")).join(own, "low").where(F.col("mid") < F.col("high"))
    third = own.select(F.col("low").alias("mid"), "high")
    triangles = corners.join(third, ["mid", "high"]).select(F.explode(F.array("low.node", "mid.node", "high.node")).alias("node"))
    counts = triangles.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return degrees.join(counts, "node", "left").select("node", "degree", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 500) -> DataFrame:
    """PageRank of the directed graph of ``edges`` (src, dst), distinct edges.

    Every node has teleport ``(1 - damping) / N``; a node spreads its rank
    equally over its out-edges, and the rank of nodes without out-edges is
    spread evenly over all nodes.  Power iteration until the L1 change is
    below ``tol``; an error if that takes more than ``max_rounds``.  Every round reads the previous ranks twice (to spread
    them and to compare with them), so each round is checkpointed: without
    it the plan would double in size per round.  Returns (node, rank); the
    ranks sum to 1.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst").distinct()
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = (edges.join(outdeg, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).checkpoint())
    base = (nodes.join(outdeg.withColumnRenamed("src", "node"), "node", "left")
            .select("node", F.col("deg").isNull().alias("dangling")).checkpoint())
    n = base.count()
    if n == 0:
        return base.select("node", F.lit(0.0).alias("rank"))
    ranks = base.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = (weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        teleport = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "dangling",
                       (F.lit(teleport) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("_old")))
        new = new.checkpoint()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0))
                        .alias("dm")).first()
        ranks = new.select("node", "dangling", "rank")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks have not settled after {max_rounds} rounds")

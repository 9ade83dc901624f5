"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): every round is a per-node minimum
(an aggregate) and a join back to the edges, and the graph contracts into stars
around each component's smallest node in O(log^2 n) rounds. Each round's edges are
checkpointed to the shared checkpoint folder to cut the lineage, and rounds stop
when an edge set repeats. No node's neighbours are ever collected into one row, and
the joins add a hash of the node to their keys: Spark then shuffles both sides anew
and splits the partition of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstay.sources.scratch import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _normalised(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _with_minimum(adj: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node's smallest neighbour or itself (m), and the neighbour pairs with it."""
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    key = F.xxhash64("u").alias("key")
    return m, adj.select("*", key).join(m.select("*", key), ["u", "key"]).drop("key")


def _large_star(edges: DataFrame) -> DataFrame:
    _, with_m = _with_minimum(_both_ways(edges))
    return _normalised(with_m.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    m, with_m = _with_minimum(_both_ways(edges).where(F.col("v") <= F.col("u")))
    spokes = with_m.select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalised(spokes.unionByName(centre))


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its component: columns (``node``, group_id).

    ``edges`` has columns a and b (node ids); ``nodes`` holds every node, linked or not.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = _normalised(edges).checkpoint()
    before = _fingerprint(current)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    labels = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("group_id"))
    return (
        nodes.select(F.col(node))
        .distinct()
        .join(labels, F.col(node) == F.col("u"), "left")
        .select(node, F.coalesce("group_id", F.col(node)).alias("group_id"))
    )

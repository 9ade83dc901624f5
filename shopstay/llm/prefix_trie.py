"""The trie of conversation beginnings: who shares them, and what storing them once would save.

A node is a distinct sequence of first turns. It is known by a 128-bit hash of these turns
and their places, so that texts are hashed where they lie and never shuffled.

Totals over subtrees are rolled up in bands of depth. Within a band, a path holds at most
``height`` steps, and each node adds its values to its ancestors on it. The nodes at the
heads of the bands form a trie of their own that is ``height`` times less deep; its totals are
rolled up in the same way and then added to the nodes of the band above. A trie of depth
d thus takes log(d) rounds, and no node is copied to more than ``height`` ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstay.sources.scratch import fresh_folder, stored

#: Turns of one conversation that are numbered in one task.
_SEGMENT = 1024
_STEPS = 8
_NODE = "struct<x:long,y:long>"


def _numbered(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), two hashes that depend on it, and n_bytes of every turn, in the order of ``turn``."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.expr(f"coalesce(turn div {_SEGMENT}, -9223372036854775808)").alias("segment"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "segment").count().select("conv_id", "segment", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "segment").orderBy("turn", "a", "b"))
    numbered = rows.join(before, ["conv_id", "segment"]).withColumn("depth", F.col("before") + place)
    return numbered.select("conv_id", "depth", F.xxhash64("a", "depth").alias("x"), F.xxhash64("b", "depth").alias("y"), "n_bytes")


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, depth, node, parent, n_bytes and ends (no turn follows) of every step of every conversation, from the root on."""
    runs = _numbered(turns).groupBy("conv_id", F.expr(f"(depth - 1) div {_STEPS}").alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "x", "y", "n_bytes"))).alias("steps"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")
    )
    along = Window.partitionBy("conv_id").orderBy("run")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    start = F.struct(*[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in "xy"])
    runs = runs.select("conv_id", "steps", start.alias("start"), F.lead("run").over(along).isNull().alias("final"))
    # a node's hash joins those of all turns up to it; without the last one it is its parent's
    node = F.expr(f"""transform(steps, (s, i) -> struct(s.depth, aggregate(slice(steps, 1, i + 1), start, (n, t) -> cast(struct(n.x ^ t.x, n.y ^ t.y) AS {_NODE})) AS node,
                      s.x, s.y, s.n_bytes, final AND i + 1 = size(steps) AS ends))""")
    below = runs.select("conv_id", F.inline(node)).select(
        "conv_id", "depth", "node", F.expr(f"cast(struct(node.x ^ x, node.y ^ y) AS {_NODE})").alias("parent"), "n_bytes", "ends"
    )
    begun = runs.where("steps[0].depth = 1").select("conv_id", F.lit(False).alias("ends"))
    roots = conversations.join(begun, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.expr(f"cast(struct(0, 0) AS {_NODE})").alias("node"),
        F.expr(f"cast(NULL AS {_NODE})").alias("parent"), F.lit(0).cast("long").alias("n_bytes"), F.col("ends").isNull().alias("ends"),
    )
    return below.unionByName(roots)


def _end_digests(ends: DataFrame) -> DataFrame:
    """node and the SHA-256 of its conv_ids, ascending, joined by commas.

    Ids stream through the digest in sorted order, so a node where very many
    conversations end needs time but no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            ids = batch.column("conv_id").to_pylist()
            nodes = list(zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()))
            cuts = [k for k in range(1, len(nodes)) if nodes[k] != nodes[k - 1]]
            for a, b in zip([0, *cuts], [*cuts, len(nodes)]):
                listed = ",".join(map(str, ids[a:b])).encode()
                if nodes[a] == node:
                    state.update(b"," + listed)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = nodes[a], hashlib.sha256(listed)
            yield rows(done)
        yield rows([(*node, state.hexdigest())] if node else [])

    def rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["x", "y", "ends_sha256"])

    ordered = ends.select("node.x", "node.y", "conv_id").repartition("x", "y").sortWithinPartitions("x", "y", "conv_id")
    return ordered.mapInArrow(digest, "x long, y long, ends_sha256 string").select(F.struct("x", "y").alias("node"), "ends_sha256")


def _sums_below(steps: DataFrame, values: list[str], height: int, folder: str) -> DataFrame:
    """node and the sums of ``values`` over all nodes below it; nodes with nothing below may be missing.

    ``steps`` has conv_id, depth (from 0, without gaps), node, own and the values. Each node
    has one row marked ``own``, the only one where its values count.
    """
    deepest = steps.agg(F.max("depth")).first()[0] or 0
    # the head of a band also ends the band above
    band = F.expr(f"CASE WHEN depth > 0 AND depth % {height} = 0 THEN array(depth div {height} - 1, depth div {height}) ELSE array(depth div {height}) END")
    path = F.array_sort(F.collect_list(F.struct("depth", "node", "own", *values))).alias("path")
    bands = steps.select("*", F.explode(band).alias("band")).groupBy("conv_id", "band").agg(path).where("exists(path, p -> p.own)")
    bands = stored(bands.select("path"), f"{folder}/bands-{deepest}")

    sums = [F.sum(v).alias(v) for v in values]
    within = ", ".join(f"aggregate(slice(path, i + 2, {height}), 0L, (s, q) -> s + IF(q.depth % {height} = 0, 0L, q.{v})) AS {v}" for v in values)
    in_band = bands.select(F.expr(f"inline(transform(path, (p, i) -> struct(p.node, {within})))")).where(" OR ".join(f"{v} <> 0" for v in values)).groupBy("node").agg(*sums)
    if deepest < height:
        return in_band
    in_band = stored(in_band, f"{folder}/in-band-{deepest}")

    heads = steps.where(F.col("depth") % height == 0).withColumn("depth", F.expr(f"depth div {height}"))
    completed = heads.where("own").alias("h").join(in_band.alias("b"), "node", "left")
    completed = completed.select("conv_id", "depth", "node", "own", *[(F.col(f"h.{v}") + F.coalesce(f"b.{v}", F.lit(0))).alias(v) for v in values])
    heads = stored(completed.unionByName(heads.where("NOT own").select(completed.columns)), f"{folder}/heads-{deepest}")
    of_heads = stored(_sums_below(heads, values, height, folder), f"{folder}/of-heads-{deepest}")

    totals = heads.where("own").select("node", *values).unionByName(of_heads).groupBy("node").agg(*sums)
    feet = bands.where(f"size(path) = {height + 1} AND path[{height}].own")
    links = feet.select(F.expr(f"path[{height}].node").alias("foot"), F.explode(F.expr(f"slice(path, 2, {height - 1}).node")).alias("node"))
    passed_up = links.join(totals.withColumnRenamed("node", "foot"), "foot").select("node", *values)
    return in_band.unionByName(of_heads).unionByName(passed_up).groupBy("node").agg(*sums)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, height: int = 8) -> DataFrame:
    """Every distinct beginning of the conversations, from the root, which all share, down to whole ones.

    ``turns`` has conv_id, turn, role and text. ``conversations`` (conv_id) also lists
    conversations without turns, which belong to the root; by default there are none.
    A node is named by its depth and conv_id, the smallest conversation that starts with it.
    Returned with it are parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (nodes without children in its subtree, itself included), saved_tokens (bytes saved in
    its subtree by storing each node's last text once) and ends_sha256, the SHA-256 of the
    conversations that end with it, ascending and joined by commas.

    Turns follow each other by ``turn``, null first; equal ones in an order of their
    content that is always the same. A null role or text counts as empty, repeated rows as
    turns of their own. Rows without conv_id and other columns are ignored; an empty table
    gives an empty result.
    """
    folder = fresh_folder(turns.sparkSession, "prefix-trie")
    ids = (turns if conversations is None else conversations).where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    steps = stored(_steps(turns, ids), f"{folder}/steps")
    found = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"),
        F.max("parent.x").alias("px"), F.max("parent.y").alias("py"), F.max("n_bytes").alias("n_bytes"),
    )
    found = found.select("*", F.expr(f"CASE WHEN depth > 0 THEN cast(struct(px, py) AS {_NODE}) END").alias("parent")).drop("px", "py")
    found = stored(found, f"{folder}/found")
    children = found.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = found.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stored(nodes.withColumns({"n_leaves": F.expr("IF(n_children = 0, 1L, 0L)"), "saved_tokens": F.expr("(n_convs - 1) * n_bytes")}), f"{folder}/nodes")

    values = ["n_leaves", "saved_tokens"]
    marked = steps.select("conv_id", "depth", "node").join(nodes.select("conv_id", "depth", *values), ["conv_id", "depth"], "left")
    marked = marked.select("conv_id", "depth", "node", F.col("n_leaves").isNotNull().alias("own"), *[F.coalesce(v, F.lit(0)).alias(v) for v in values])
    below = _sums_below(stored(marked, f"{folder}/marked"), values, height, folder)

    parents = found.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    total = [(F.col(f"n.{v}") + F.coalesce(f"b.{v}", F.lit(0))).alias(v) for v in values]
    joined = nodes.alias("n").join(below.alias("b"), "node", "left").join(_end_digests(steps.where("ends")), "node", "left").join(parents, "parent", "left")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return joined.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *total, ends)

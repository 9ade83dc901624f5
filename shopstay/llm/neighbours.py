"""Approximate nearest neighbours by inner product with forests of hash prefixes.

Each tree hashes a vector to a long string of bits, the sides of random planes on which
it lies, and is nothing but the sorted array of these strings. A search descends every
tree to the vectors that share the longest prefix with the query and then ascends all
trees together, one bit at a time, until the prefixes cover enough candidates besides the
query itself. These are ranked by their exact inner products.

Vectors are dealt to shards of bounded size, queries to blocks, and every block meets
every shard in a task of its own. The candidates per shard are a fixed share of it, so
recall does not fall as the table grows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITS = 64
#: Different candidates compared at least, for each neighbour asked for; a smaller shard is compared whole.
_LEAST = 10


def hash_planes(dimensions: int, trees: int, seed: int = 11) -> np.ndarray:
    """Normals of the planes of all trees, one column per bit."""
    return np.random.default_rng(seed).normal(size=(dimensions, trees * _BITS)).astype(np.float32)


def hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One 64-bit string per tree (row) and vector (column)."""
    trees = planes.shape[1] // _BITS
    sides = np.packbits(vectors.astype(np.float32) @ planes > 0, axis=1)
    return sides.reshape(len(vectors), trees, 8).view(">u8").reshape(len(vectors), trees).T.astype(np.uint64)


class PrefixForest:
    """Sorted hash strings of a shard's vectors."""

    def __init__(self, vectors: np.ndarray, planes: np.ndarray):
        strings = hash_strings(vectors, planes)
        self.planes = planes
        self.order = np.argsort(strings, axis=1)
        self.strings = np.take_along_axis(strings, self.order, axis=1)
        self.place = np.argsort(self.order, axis=1)

    def _ranges(self, strings: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each tree holds the strings that share the first ``length`` bits with each query."""
        free = np.where(length >= _BITS, np.uint64(0), np.uint64(0xFFFFFFFFFFFFFFFF) >> np.minimum(length, _BITS - 1).astype(np.uint64))
        low = np.stack([np.searchsorted(tree, own & ~free, side="left") for tree, own in zip(self.strings, strings)])
        high = np.stack([np.searchsorted(tree, own | free, side="right") for tree, own in zip(self.strings, strings)])
        return low, high

    def candidates(self, queries: np.ndarray, own: np.ndarray, wanted: int, least: int) -> list[np.ndarray]:
        """For each query the vectors under the longest prefix length at which all trees together hold enough.

        Enough are ``wanted``, counted once per tree, and ``least`` different ones, or all
        there are. The vector at the query's own position (-1 for none) is left out.
        """
        strings = hash_strings(queries, self.planes)

        def ranges(rows: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            low, high = self._ranges(strings[:, rows], length)
            place = self.place[:, own[rows]]
            return low, high, (high - low - ((own[rows] >= 0) & (low <= place) & (place < high))).sum(axis=0)

        rows, length = np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64)
        for step in (32, 16, 8, 4, 2, 1, 1):
            longer = np.minimum(length + step, _BITS)
            length = np.where(ranges(rows, longer)[2] >= wanted, longer, length)
        found = np.zeros(self.strings.shape[1], dtype=bool)
        lists: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(queries)
        while len(rows):
            low, high, _ = ranges(rows, length[rows])
            for k, row in enumerate(rows):
                for tree in range(len(self.order)):
                    found[self.order[tree, low[tree, k] : high[tree, k]]] = True
                held = np.flatnonzero(found)
                found[held] = False
                lists[row] = held[held != own[row]]
            rows = np.array([row for row in rows if length[row] and len(lists[row]) < least], dtype=np.int64)
            length[rows] -= 1
        return lists

    def nearest(self, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector and inner product of each query's ``k`` best candidates and all that tie with the last.

        The forest's own vectors have one component more than ``vectors`` and ``queries``.

        ``own`` holds each query's own position among the vectors, or -1.
        """
        short = vectors.astype(np.float32)
        found = []
        for row, (query, candidates) in enumerate(zip(queries, self.candidates(np.column_stack((queries, np.zeros(len(queries)))), own, wanted, _LEAST * k))):
            rough = short[candidates] @ query.astype(np.float32)
            if len(candidates) > k:
                # rounding to single precision must not decide who is among the best
                margin = 1e-5 * np.abs(query).sum() * max(np.abs(rough).max(), 1)
                candidates = candidates[rough >= np.partition(rough, -k)[-k] - margin]
            exact = (vectors[candidates] * query).sum(axis=1)
            best = candidates[exact >= np.partition(exact, -k)[-k]] if len(candidates) > k else candidates
            found.append((np.full(len(best), row), best, (vectors[best] * query).sum(axis=1)))
        return tuple(np.concatenate(column) for column in zip(*found))


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers, not all 0, with its length and norm."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id IS NOT NULL").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return rows.where(finite).select("*", F.size("vector").alias("size"), norm.alias("norm")).where("norm > 0")


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20, trees: int = 32, share: float = 1.3, shard_rows: int = 16_384, block_rows: int = 1_024) -> DataFrame:
    """The ``k`` nearest vectors found for every query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; rows delivered again count once. Queries are the rows whose vec_id is
    divisible by ``every``; candidates are all rows but the query's own. Prefixes grow
    shorter until the trees together hold ``share`` times the shard's vectors, counted
    once per tree, and ten different ones for each neighbour asked for, or all. Ties go to the smaller vec_id. Vectors that are null, zero or hold
    null or non-finite components take no part, nor do those of another length than
    most. Other columns are ignored; an empty table gives an empty result.
    """
    usable = _usable(vectors)
    sizes = usable.groupBy("size").agg(F.count("*").alias("n"), F.max("norm").alias("longest"), F.count_if(F.col("vec_id") % every == 0).alias("queries"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    dimensions, n, longest, n_queries = most or (1, 0, 1.0, 0)
    usable = usable.where(F.col("size") == dimensions).select("vec_id", "vector")
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-n_queries // block_rows))
    planes = hash_planes(dimensions + 1, trees)

    # of equal vectors only the first k + 1 ids can be among the k nearest of any query
    order = Window.partitionBy("vector").orderBy("vec_id")
    candidates = usable.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= k + 1).drop("place")
    candidates = candidates.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = usable.where(F.col("vec_id") % every == 0)
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        if not held.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, first = np.unique(held.column("vec_id").to_numpy(), return_index=True)  # repeated rows count once
        rows, wanted, asked_ids = _matrix(held)[first], _matrix(asked), asked.column("vec_id").to_numpy()
        # one more component makes all vectors equally long, so that angles rank like inner products
        rest = np.sqrt(np.maximum(1 - (rows**2).sum(axis=1) / longest**2, 0))
        forest = PrefixForest(np.column_stack((rows / longest, rest)), planes)
        at = np.minimum(np.searchsorted(ids, asked_ids), len(ids) - 1)
        query, found, score = forest.nearest(rows, wanted, np.where(ids[at] == asked_ids, at, -1), k, int(share * len(rows)))
        return pa.table({"query_id": asked_ids[query], "vec_id": ids[found], "score": score})

    pairs = candidates.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

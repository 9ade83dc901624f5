"""Exact top-k search by inner product of whole-number weights, after MaxScore.

A vector is a document whose terms are its dimensions. Each shard of vectors keeps one
posting list per dimension and the least and greatest weight in it, which bound what the
dimension can add to a query's score. For each query the dimensions are split: the
non-essential ones cannot together lift a vector to the score that the query's k-th best has
already. Only the lists of the essential ones are traversed; the others are probed, in
order of their bounds, for vectors that can still compete. The best of each shard are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PROBED = 8
#: Whole numbers up to this are exact as doubles.
_EXACT = 2**53


class Postings:
    """The posting lists of a shard: weights by dimension (row) and vector (column), in order of the vectors' ids."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.lists = ids, np.ascontiguousarray(weights.T)
        self.least, self.most = self.lists.min(axis=1, initial=0), self.lists.max(axis=1, initial=0)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best vectors but ``own``, a place or -1; ties go to the first."""
        terms = np.flatnonzero(query)
        bounds = np.maximum(query[terms] * self.least[terms], query[terms] * self.most[terms])
        order = np.argsort(-bounds, kind="stable")
        terms, bounds = terms[order], bounds[order]
        # what the terms from each place on can add at most
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)

        # a first threshold from some of the vectors, scored in full
        known = np.arange(min(16 * k, len(self.ids)))
        threshold = self._kth(self._scores(query, terms, known), known, own, k)
        essential = int(np.argmax(rest < threshold)) if rest[-1] < threshold else len(terms)
        scores = np.zeros(len(self.ids), dtype=self.lists.dtype)
        for term in terms[:essential]:
            scores += query[term] * self.lists[term]

        # those leading now raise the threshold before the others are probed
        if essential < len(terms) and len(self.ids) > 2 * k:
            known = np.argpartition(scores, -2 * k)[-2 * k :]
            threshold = max(threshold, self._kth(scores[known] + self._scores(query, terms[essential:], known), known, own, k))
        places = np.flatnonzero(scores + rest[essential] >= threshold)
        places = places[places != own]
        scores = scores[places]
        for at in range(essential, len(terms), _PROBED):
            scores = scores + self._scores(query, terms[at : at + _PROBED], places)
            compete = scores + rest[min(at + _PROBED, len(terms))] >= threshold
            places, scores = places[compete], scores[compete]
        first = np.lexsort((places, -scores))[:k]
        return places[first], scores[first]

    def _scores(self, query: np.ndarray, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        return query[terms] @ self.lists[np.ix_(terms, places)]

    def _kth(self, scores: np.ndarray, places: np.ndarray, own: int, k: int) -> float:
        """The k-th best of these scores, which the k-th best of all cannot be below; none if there are fewer."""
        scores = scores[places != own]
        return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def _weights(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and weights of the vectors that take part, one row per vec_id."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(finite).select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("weights"))
    return rows.groupBy("vec_id").agg(F.max("weights").alias("weights"))


def _matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    column = table.column("weights").combine_chunks()
    lengths = column.value_lengths().to_numpy()
    held = np.zeros((len(lengths), dimensions), dtype=np.int64)
    held[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy()
    return held


def top_scores(vectors: DataFrame, every: int = 20, k: int = 20, scale: int = 64, shard_rows: int = 8_192, block_rows: int = 8_192) -> DataFrame:
    """The ``k`` highest scores of every query: query_id, rank, vec_id, score, exactly.

    ``vectors`` has vec_id and embedding. Weights are the components times ``scale``, rounded
    down; a score is the inner product of two vectors' weights, which must fit in 64 bits.
    Queries are the rows whose vec_id is divisible by ``every``, candidates all other rows.
    Ties go to the smaller vec_id. Vectors that are null or hold null or non-finite
    components take no part; a shorter vector counts as ending in zeros. Rows that share a
    vec_id count as one, that with the greatest weights. Rows without vec_id and other columns
    are ignored; an empty table gives an empty result.

    Vectors are dealt to shards and queries to blocks, and every block meets every shard in
    a task of its own: larger blocks copy the vectors less often, but take more memory.
    """
    usable = _weights(vectors, scale)
    asks = F.col("vec_id") % every == 0
    n, n_queries = usable.agg(F.count("*"), F.count_if(asks)).first()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-n_queries // block_rows))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    held = usable.withColumn("shard", shard).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    asked = usable.where(asks).withColumn("block", block).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, dtype=np.int64),) * 3]
        if held.num_rows and asked.num_rows:
            held = held.sort_by("vec_id")
            ids, queries = held.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
            dimensions = max(max(t.column("weights").combine_chunks().value_lengths().to_numpy()) for t in (held, asked))
            weights, wanted = _matrix(held, dimensions), _matrix(asked, dimensions)
            if float(np.abs(weights).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * max(dimensions, 1) < _EXACT:
                weights, wanted = weights.astype(np.float64), wanted.astype(np.float64)
            postings = Postings(ids, weights)
            at = np.minimum(np.searchsorted(ids, queries), len(ids) - 1)
            own = np.where(ids[at] == queries, at, -1)
            for query, place, row in zip(queries, own, wanted):
                places, scores = postings.best(row, place, k)
                found.append((np.full(len(places), query), ids[places], scores.astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(column) for column in zip(*found)))))

    pairs = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

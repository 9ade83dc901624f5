"""Exact top-k search against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shopstay.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<double>"


def _best(rows, k, every=20):
    usable = {key: [math.floor(64 * x) for x in v] for key, v in rows if key is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for query in (key for key in usable if key % every == 0):
        scores = sorted((-sum(x * y for x, y in zip(usable[query], v)), key) for key, v in usable.items() if key != query)
        out |= {(query, rank, key, -score) for rank, (score, key) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("n", [1, 2, 15, 900])
def test_top_scores_equal_brute_force(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 12)) / 3
    vectors[n // 3 : n // 2] = vectors[0]
    vectors[n // 2 : n // 2 + n // 10] = -np.abs(vectors[n // 2 : n // 2 + n // 10])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(10_000, None), (10_020, [None] * 12), (10_040, [math.nan] * 12), (10_060, [math.inf] * 12), (10_080, [0.0] * 12), (10_100, []), (10_120, [0.5, 2.0]), (None, [1.0] * 12)]
    table = spark.createDataFrame([*rows, rows[0], rows[-2]], SCHEMA).selectExpr("*", "1 AS shard", "2 AS block", "3 AS rank")
    for sizes in ({}, {"shard_rows": 200, "block_rows": 20}):
        assert sorted(tuple(r) for r in top_scores(table, k=6, **sizes).collect()) == sorted(_best(rows, 6))


def test_large_weights_stay_exact(spark):
    rows = [(k, [float(2**24 + k), float(2**23 - k)]) for k in range(40)]
    assert {tuple(r) for r in top_scores(spark.createDataFrame(rows, SCHEMA), k=5).collect()} == _best(rows, 5)


def test_top_scores_of_an_empty_table(spark):
    assert top_scores(spark.createDataFrame([], SCHEMA)).count() == 0

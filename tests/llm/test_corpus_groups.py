"""Near-duplicate groups and nearest neighbours against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstay.llm import near_duplicates, neighbours


def _groups(rows):
    """Set size and smallest linked id of each document, by comparing all pairs."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {key: key for key in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {key: (len(sets[key]), root[key]) for key in sets}


@pytest.mark.parametrize("tile", [5_000, 4])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "_TILE", tile)
    random.seed(5)
    words = [f"w{k}" for k in range(3000)]
    passage, rows = random.choices(words, k=60), []
    for group in range(40):
        base = random.choices(words, k=int(10 ** random.uniform(0.5, 2.7))) + passage * (group % 3 == 0)
        for _ in range(random.choice([1, 2, 3, 10])):
            copy = [random.choice(words) if random.random() < 0.02 else word for word in base]
            rows.append((len(rows) + 1, " ".join(copy[: int(len(copy) * random.uniform(0.75, 1))])))
    rows += [(9001, None), (9002, ""), (9003, "A b"), (9004, "a  B"), (9005, " \n"), (9006, rows[5][1].upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS number", "3 AS task")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == _groups(rows)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("name", ["content", "holder", "document", "_content", "first"])
def test_any_column_name_may_come_with_the_documents(spark, name):
    rows = [(1, "one two three four five six", "a"), (2, "One two three four five six", "b"), (3, None, "c")]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, `{name}` string")
    assert sorted(map(tuple, near_duplicates.keep_one_of_each(docs).collect())) == [rows[0], rows[2]]


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    long = " ".join(f"w{k}" for k in range(100))
    near = long + " end"
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "another text"), (2, "A b c d e f"), (2, "a unique text"), (None, "no id here"), (None, "no id here"), (None, long), (None, near), (3, None), (3, None), (4, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS content")
    kept = [(r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(docs).collect()]
    assert len([text for _, text in kept if text in (long, near)]) == 1
    assert sorted((k for k in kept if k[1] not in (long, near)), key=str) == sorted([(1, "a b c d e f"), (1, "another text"), (2, "a unique text"), (None, "no id here"), (3, None), (3, None), (4, "alone")], key=str)


def test_neighbours_find_nine_tenths_and_rank_exactly(spark):
    random_state = np.random.default_rng(3)
    values = random_state.normal(size=(1500, 16)) * random_state.uniform(0.5, 2, size=(1500, 1))
    values[100:400] = values[0]  # a vector that many rows share
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "0 AS score", "1 AS shard")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(vectors, shard_rows=600).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, listed in found.items():
        scores = values @ values[query]
        scores[query] = -np.inf
        exact = np.lexsort((np.arange(1500), -scores.round(9)))[:20]
        hits += len({k for k, _ in listed} & set(exact.tolist()))
        assert len(listed) == 20 and np.allclose([s for _, s in listed], scores[[k for k, _ in listed]])
        assert listed == sorted(listed, key=lambda one: (-one[1], one[0]))
    assert hits >= 0.9 * 20 * len(found)
    assert neighbours.nearest_neighbours(vectors.where("vec_id < 0")).count() == 0


@pytest.mark.parametrize("n", [2, 10, 25, 50])
def test_neighbours_on_small_tables_are_all_found(spark, n):
    values = np.random.default_rng(n).normal(size=(n, 16))
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(values)], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(vectors, every=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores = values @ values.T
    assert found == {q: [k for k in np.argsort(-scores[q]).tolist() if k != q][:20] for q in range(0, n, 5)}


def test_a_row_delivered_again_is_not_its_own_neighbour(spark):
    values = np.random.default_rng(2).normal(size=(60, 8))
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(values)], "vec_id long, embedding array<double>")
    once = neighbours.nearest_neighbours(vectors, every=5, k=7)
    again = neighbours.nearest_neighbours(vectors.union(vectors).union(vectors.where("vec_id < 9")), every=5, k=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))
    assert again.where("query_id = vec_id").count() == 0


def test_texts_that_only_share_passages_are_not_compared(spark):
    # each made-up text has one passage in common with the one before and another with the one after
    passages = [" ".join(f"p{i}x{k}" for k in range(10)) for i in range(301)]
    rows = [(i, f"{passages[i]} " + " ".join(f"own{i}x{k}" for k in range(20)) + f" {passages[i + 1]}") for i in range(300)]
    rows += [(1000, rows[7][1] + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = near_duplicates._texts(docs)
    documents = near_duplicates._describe(texts)
    shared = near_duplicates._shared_signatures(texts, 10_000, 0.8)
    assert near_duplicates._candidates(shared, documents, 0.8).count() == 1
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {i: i for i in range(300)} | {1000: 7}


def test_texts_are_compared_without_being_shuffled(spark):
    rows = [(k, " ".join(f"own{k // 2}x{i}" for i in range(30))) for k in range(40)]
    texts = near_duplicates._texts(spark.createDataFrame(rows, "doc_id long, text string"))
    documents = near_duplicates._describe(texts)
    blocks = documents.select("number", F.lit(1).cast("long").alias("group_id")).distinct()

    def shuffled(node):
        below = [node.children().apply(k) for k in range(node.children().size())]
        return ([node.output().mkString(" ")] if "Exchange" in node.nodeName() else []) + [x for child in below for x in shuffled(child)]

    before = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        # large tables are not broadcast
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        columns = shuffled(near_duplicates._links(texts, documents, blocks, 0.8)._jdf.queryExecution().executedPlan())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert columns and not [names for names in columns if "text#" in names]

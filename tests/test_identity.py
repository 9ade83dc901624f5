"""Identity groups equal a plain union-find over the same links, and obey their laws."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shopstay import jobs
from shopstay.operators.graph import connected_components
from shopstay.plans.identity import shopper_identity_groups


def union_find_groups(rows):
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(x, y):
        rx, ry = find(x), find(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)

    seen = {}
    for r in rows:
        keys = []
        if r["first_name"] is not None and r["last_name"] is not None and r["dob"] is not None:
            keys.append(("p", r["first_name"].strip(" ").lower(), r["last_name"].strip(" ").lower(), r["dob"]))
        if r["address"] is not None and r["postcode"] is not None:
            keys.append(("h", r["address"].strip(" ").lower(), r["postcode"]))
        for k in keys:
            if k in seen:
                union(seen[k], r["customer_id"])
            else:
                seen[k] = r["customer_id"]
    return {c: find(c) for c in parent}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_groups_match_union_find(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    rows = pq.read_table(os.path.join(folder, "shoppers.parquet")).to_pylist()
    expected = union_find_groups(rows)
    got = {r.customer_id: r.group_id for r in jobs.shopper_identity_groups(spark, folder).collect()}
    assert got == expected
    assert all(g <= c for c, g in got.items())


def test_long_chain_and_renumbering(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)], "a long, b long")
    nodes = spark.range(1, n + 5).withColumnRenamed("id", "id")
    got = {r.id: r.group_id for r in connected_components(nodes, edges).collect()}
    assert all(got[i] == 1 for i in range(1, n + 1))
    assert all(got[i] == i for i in range(n + 1, n + 5))
    # renumber the nodes in reverse: components are the same sets
    flipped = spark.createDataFrame([(1000 - i, 1000 - i - 1) for i in range(1, n)], "a long, b long")
    nodes2 = spark.createDataFrame([(1000 - i,) for i in range(1, n + 5)], "id long")
    got2 = {r.id: r.group_id for r in connected_components(nodes2, flipped).collect()}
    assert len({got2[1000 - i] for i in range(1, n + 1)}) == 1


def test_shared_address_made_up_rows(spark):
    # Made-up shoppers for the test: 2 and 3 share an address (case and blanks differ),
    # 3 and 4 share name and birth date, 5 shares nothing, 6 has a null postcode.
    rows = [
        (2, "Ann", "Lee", None, "1 Pine Rd", "2000"),
        (3, "Bo", "Kim", "1980-01-01", " 1 PINE rd ", "2000"),
        (4, "bo ", "KIM", "1980-01-01", "9 Oak St", "2001"),
        (5, "Cy", "Ng", "1981-01-01", "1 Pine Rd", "2002"),
        (6, "Di", "Oh", None, "1 Pine Rd", None),
    ]
    df = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, dob string, address string, postcode string")
    df = df.withColumn("dob", df.dob.cast("date"))
    got = {r.customer_id: r.group_id for r in shopper_identity_groups(df).collect()}
    assert got == {2: 2, 3: 2, 4: 2, 5: 5, 6: 6}

"""Grouping customer records that probably describe the same person or household.

Two shoppers are linked when they share (first name, last name, birth date), or
(address, postcode); names and addresses compare trimmed and case-insensitively,
postcodes exactly. Groups are the connected components of these links. Each shared
key links its members to the key's smallest customer_id (a star), so a key shared
by a third of all shoppers adds one edge per shopper, never all pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstay.operators.graph import connected_components


def _norm(c: str):
    return F.lower(F.trim(F.col(c)))


def link_edges(shoppers: DataFrame) -> DataFrame:
    """Edges (a, b) from each shopper to the smallest customer_id sharing one of its keys."""
    keys = {
        "person": (["first_name", "last_name", "dob"], [_norm("first_name"), _norm("last_name"), F.col("dob")]),
        "home": (["address", "postcode"], [_norm("address"), F.col("postcode")]),
    }
    parts = []
    for needed, key_cols in keys.values():
        present = shoppers.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in needed]))
        keyed = present.select("customer_id", F.struct(*key_cols).alias("k"))
        centre = keyed.groupBy("k").agg(F.min("customer_id").alias("centre"))
        # with a hash beside the key both sides are shuffled anew, and Spark splits the partition of a common address
        digest = F.xxhash64("k").alias("digest")
        linked = keyed.select("*", digest).join(centre.select("*", digest), ["k", "digest"])
        parts.append(linked.select(F.col("customer_id").alias("a"), F.col("centre").alias("b")))
    return parts[0].unionByName(parts[1])


def shopper_identity_groups(shoppers: DataFrame) -> DataFrame:
    """One row per shopper: customer_id and group_id, the smallest customer_id of its group."""
    return connected_components(shoppers.select("customer_id"), link_edges(shoppers), node="customer_id")

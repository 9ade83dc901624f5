"""What is bought together, what to offer next, and how much of it to stock."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstay.operators.ranking import top_k_per_group
from shopstay.operators.shares import with_total
from shopstay.plans.retail_base import approved, distinct_lines
from shopstay.sources.scratch import fresh_folder, stored

#: Members of a group that one row pairs with the rest; larger groups are dealt out in such parts.
PART = 64
#: Similar products that one task holds, with their figures; those of a larger catalogue are dealt to several tasks.
LISTED = 5_000_000
#: Purchases of the shoppers that one task serves: at least and at most.
SERVED = (200_000, 10_000_000)
#: Purchases that are scored in one step.
STEP = 20_000


def pair_counts(members: DataFrame, group: str, item: str) -> DataFrame:
    """How many groups hold both of two items: a, b (the greater) and together, for every pair that occurs.

    ``members`` has one row per group and item. A group's items meet in one row, of at most
    as many entries as there are different items. Those of a large group are paired part by
    part in several tasks.
    """
    held = members.groupBy(group).agg(F.array_sort(F.collect_list(item)).alias("items")).where(F.size("items") > 1)
    parts = held.select("items", F.explode(F.sequence(F.lit(1), F.size("items") - 1, F.lit(PART))).alias("start"))
    large = F.size("items") > PART
    parts = parts.where(~large).unionByName(parts.where(large).repartition("start", "items"))
    first = parts.select("items", "start", F.posexplode(F.slice("items", F.col("start"), F.lit(PART))).alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("items", F.col("start") + F.col("at") + 1, F.size("items"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))


def products_bought_together(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every pair of products that an approved order holds, with how often and how far beyond chance (lift)."""
    wanted = orders.where(approved()).select("order_id").distinct()
    held = lines.select("order_id", "product_id").distinct().join(wanted, "order_id", "left_semi").where("product_id IS NOT NULL")
    per_product = held.groupBy("product_id").agg(F.count("*").alias("n"))
    total = held.agg(F.count_distinct("order_id").alias("total"))
    pairs = pair_counts(held, "order_id", "product_id")
    pairs = pairs.join(per_product.select(F.col("product_id").alias("a"), F.col("n").alias("orders_a")), "a")
    pairs = with_total(pairs.join(per_product.select(F.col("product_id").alias("b"), F.col("n").alias("orders_b")), "b"), total)
    lift = F.col("together").cast("double") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("together").alias("orders_together"), "orders_a", "orders_b", lift.alias("lift"))


def purchases(shoppers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame, before: dt.date) -> DataFrame:
    """Distinct (customer_id, product_id) of known shoppers and products in approved orders dated earlier than ``before``."""
    dated = orders.where(approved() & (F.col("order_date") < F.lit(before))).select("order_id", "customer_id").distinct()
    bought = lines.select("order_id", "product_id").distinct().join(dated, "order_id").select("customer_id", "product_id").distinct()
    return bought.join(shoppers.select("customer_id"), "customer_id", "left_semi").join(products.select("product_id"), "product_id", "left_semi")


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def _places(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each beginning on, as many as its size says, joined."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def deal(column: str, parts: int) -> Column:
    """The number of the part, of so many, to which a value belongs."""
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("long")


def each(parts: int) -> Column:
    """A row for each of so many parts."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))


def best_offers(baskets: DataFrame, lists: DataFrame, k: int, prior: int) -> DataFrame:
    """customer_id, product_id and score of the ``k`` best offers in each task that serves a shopper.

    ``baskets`` has a shopper's items, their weight and the number of all shoppers; ``lists`` the
    offers similar to a product, with how many bought both (together) and how many the offer (fans).
    A list without product_id holds best sellers, with their places instead of together. Lists go
    once to each task, not to each purchase.
    """

    def best(shoppers: pa.Table, similar: pa.Table) -> pa.Table:
        customers, weights, total = (shoppers.column(name).to_numpy() for name in ("customer_id", "weight", "shoppers"))
        items, held = _flat(shoppers.column("items")), pc.list_value_length(shoppers.column("items")).to_numpy().astype(np.int64)
        offers, offer = np.unique(_flat(similar.column("offers")), return_inverse=True)
        together, sizes = _flat(similar.column("together")), pc.list_value_length(similar.column("together")).to_numpy().astype(np.int64)
        fans = np.zeros(len(offers), dtype=np.int64)
        fans[offer] = _flat(similar.column("fans"))
        begins, buyers = np.cumsum(sizes) - sizes, similar.column("buyers").to_numpy()
        products, popular = similar.column("product_id").fill_null(0).to_numpy(), similar.column("product_id").is_null().to_numpy()
        rows = np.flatnonzero(~popular)
        rows = rows[np.argsort(products[rows])]
        sellers = _places(begins[popular], sizes[popular])
        sellers = sellers[np.argsort(together[sellers])]

        found = [(customers[:0], offers[:0], weights[:0])]
        ends = np.cumsum(held)
        first = 0
        while first < len(held) and len(offers):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - held[first] + STEP, side="right")))
            own, bought = np.repeat(np.arange(first, last), held[first:last]), items[ends[first] - held[first] : ends[last - 1]]
            left, right = (np.searchsorted(products[rows], bought, side=side) for side in ("left", "right"))
            known = right > left
            row = rows[left[known]]
            entry = _places(begins[row], sizes[row])
            # enough best sellers for everyone to find k that they have not bought
            enough = np.searchsorted(together[sellers], held[first:last] + k, side="right")
            more = sellers[_places(np.zeros_like(enough), enough)]
            key = np.concatenate((np.repeat(own[known], sizes[row]), np.repeat(np.arange(first, last), enough))) * len(offers) + offer[np.concatenate((entry, more))]
            similarity = np.concatenate((together[entry] / (np.repeat(buyers[row], sizes[row]) + prior), np.zeros(len(more))))
            key, at = np.unique(key, return_inverse=True)
            similarity = np.bincount(at, similarity, len(key))
            place = np.minimum(np.searchsorted(offers, bought), len(offers) - 1)
            new = ~np.isin(key, (own * len(offers) + place)[offers[place] == bought])
            shopper, chosen = np.divmod(key[new], len(offers))
            score = fans[chosen] / total[shopper] * weights[shopper] + similarity[new]
            order = np.lexsort((chosen, -score, shopper))
            rank = np.arange(len(order)) - np.searchsorted(shopper, shopper)
            order = order[rank < k]
            found.append((customers[shopper[order]], offers[chosen[order]], score[order]))
            first = last
        return pa.table(dict(zip(("customer_id", "product_id", "score"), map(np.concatenate, zip(*found)))))

    keys = ["block", "part"]
    return baskets.groupBy(*keys).cogroup(lists.groupBy(*keys)).applyInArrow(best, "customer_id long, product_id long, score double")


def product_recommendations(shoppers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame,
                            cutoff: dt.date = dt.date(2018, 12, 1), k: int = 5, neighbours: int = 50, prior: int = 200) -> DataFrame:
    """The ``k`` products that each earlier buyer is most likely to buy next, of those not bought before ``cutoff``.

    The score adds up, over the products that a shopper bought, how many of the buyers of each also
    bought the product on offer. ``prior`` buyers who bought like everyone are added to each
    product's own, so products with few buyers say little and popular ones lead where
    nothing else is known. Each product passes on its ``neighbours`` most similar ones.
    A shopper who has bought nearly everything gets what is left.
    """
    folder = fresh_folder(shoppers.sparkSession, "recommendations")
    bought = stored(purchases(shoppers, products, orders, lines, cutoff), f"{folder}/bought")
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    popular = products.select("product_id").join(buyers, "product_id", "left").select(F.col("product_id").alias("offer"), F.coalesce("buyers", F.lit(0)).alias("fans"))

    pairs = pair_counts(bought, "customer_id", "product_id")
    ways = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("offer"), "together").unionByName(pairs.select(F.col("b").alias("product_id"), F.col("a").alias("offer"), "together"))
    # beyond what the product's popularity explains
    similar = top_k_per_group(ways, ["product_id"], [F.desc("together"), F.col("offer")], neighbours).drop("rank")
    similar = similar.join(buyers, "product_id").join(popular, "offer")

    baskets = bought.join(buyers, "product_id").groupBy("customer_id").agg(F.collect_list("product_id").alias("items"), F.sum(prior / (F.col("buyers") + prior)).alias("weight"))
    baskets = stored(with_total(baskets, bought.agg(F.count_distinct("customer_id").alias("shoppers"))), f"{folder}/baskets")
    count, longest = baskets.agg(F.sum(F.size("items")), F.max(F.size("items"))).first()
    listed = buyers.count() * neighbours
    parts, blocks = 1 + listed // LISTED, 1 + (count or 0) // min(max(listed, SERVED[0]), SERVED[1])

    place = F.row_number().over(Window.orderBy(F.desc("fans"), "offer"))
    sellers = popular.orderBy(F.desc("fans"), "offer").limit((longest or 0) + k).select(F.lit(None).cast("long").alias("product_id"), "offer", place.cast("long").alias("together"), F.lit(0).cast("long").alias("buyers"), "fans")
    lists = similar.unionByName(sellers).groupBy("product_id", "buyers", deal("offer", parts).alias("part"))
    lists = lists.agg(F.collect_list("offer").alias("offers"), F.collect_list("together").alias("together"), F.collect_list("fans").alias("fans"))
    lists = lists.withColumn("block", each(blocks))
    baskets = baskets.withColumn("block", deal("customer_id", blocks)).withColumn("part", each(parts))

    offers = best_offers(baskets, lists, k, prior)
    return top_k_per_group(offers, ["customer_id"], [F.desc("score"), F.col("product_id")], k).select("customer_id", "rank", "product_id", "score")


def product_demand_forecast(products: DataFrame, orders: DataFrame, lines: DataFrame,
                            cutoff: dt.date = dt.date(2018, 12, 3), weeks: int = 4, recent: int = 8, long_run: int = 52) -> DataFrame:
    """Units of every product expected in each of the ``weeks`` weeks from ``cutoff``, a Monday.

    The forecast is the mean of a product's weekly units over the ``recent`` weeks before and over
    the ``long_run`` ones (or since the first order, if that is later), weeks without sales
    included. The long run steadies products that sell little, the recent weeks follow
    the trend. Later orders play no part.
    """
    week = F.trunc("order_date", "week").alias("week")
    dated = orders.where(approved() & (F.col("order_date") < F.lit(cutoff))).select("order_id", week).distinct()
    sold = distinct_lines(lines).groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"))
    ago = F.datediff(F.lit(cutoff), "week") / 7
    sold = sold.join(dated.select("order_id", ago.cast("int").alias("ago")).where(F.col("ago") <= long_run), "order_id")
    sums = sold.groupBy("product_id").agg(F.sum("units").alias("all"), F.sum(F.when(F.col("ago") <= recent, F.col("units"))).alias("late"))
    span = dated.agg(F.least(F.greatest(F.max(ago), F.lit(1)), F.lit(long_run)).alias("span"))
    rows = with_total(products.select("product_id").join(sums, "product_id", "left"), span)
    zero = F.lit(0)
    mean = (F.coalesce("all", zero) / F.coalesce("span", F.lit(1)) + F.coalesce("late", zero) / F.least(F.coalesce("span", F.lit(1)), F.lit(recent))) / 2
    starts = F.explode(F.array(*[F.lit(cutoff + dt.timedelta(weeks=k)) for k in range(weeks)]))
    return rows.select("product_id", starts.alias("week_start"), F.greatest(mean.cast("double"), F.lit(0.0)).alias("forecast_units"))

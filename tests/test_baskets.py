"""Baskets against brute force, recommendations and forecasts against simple rules, constraints on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from shopstay import jobs
from shopstay.plans import baskets, normalize
from shopstay.sources.tables import Tables, table_path


def test_pairs_equal_brute_force_with_one_very_large_group(spark):
    groups = {0: list(range(200))} | {g: [g % 7, g % 11 + 7, g % 13 + 18] for g in range(1, 140)}
    rows = [(g, item) for g, items in groups.items() for item in items]
    expected = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    got = baskets.pair_counts(spark.createDataFrame(rows, "g int, item int"), "g", "item").collect()
    assert {(r.a, r.b): r.together for r in got} == expected and len(got) == len(expected)


def _bought(folder, cutoff, later=False):
    return duckdb.sql(f"""
        SELECT DISTINCT o.customer_id, l.product_id FROM '{table_path(folder, "shop_orders")}' o JOIN '{table_path(folder, "order_lines")}' l USING (order_id)
        WHERE order_status = 'Approved' AND order_date {">=" if later else "<"} DATE '{cutoff}'
          AND customer_id IN (SELECT customer_id FROM '{table_path(folder, "shoppers")}') AND product_id IN (SELECT product_id FROM '{table_path(folder, "products")}')
    """).fetchall()


@pytest.mark.parametrize("folder", ["mid_dir", "large_dir"])
def test_recommendations_find_as_many_purchases_as_the_best_sellers(spark, request, folder):
    folder = request.getfixturevalue(folder)
    before, later = _bought(folder, "2018-12-01"), set(_bought(folder, "2018-12-01", later=True))
    held, buyers = {}, Counter(product for _, product in before)
    for customer, product in before:
        held.setdefault(customer, set()).add(product)
    products = [r[0] for r in duckdb.sql(f"SELECT product_id FROM '{table_path(folder, 'products')}'").fetchall()]
    ranked = sorted(products, key=lambda p: (-buyers[p], p))
    simple = 0
    for customer, own in held.items():
        simple += sum((customer, p) in later for p in [p for p in ranked if p not in own][:5])

    offered = {}
    for r in jobs.product_recommendations(spark, folder).orderBy("customer_id", "rank").collect():
        offered.setdefault(r.customer_id, []).append((r.rank, r.product_id, r.score))
    # who has bought everything gets no offer
    assert offered.keys() == {customer for customer, own in held.items() if len(own) < len(products)}
    for customer, rows in offered.items():
        ranks, chosen, scores = zip(*rows)
        assert list(ranks) == list(range(1, min(5, len(products) - len(held[customer])) + 1))
        assert len(set(chosen)) == len(chosen) and not held[customer] & set(chosen) and list(scores) == sorted(scores, reverse=True)
    assert sum((customer, p) in later for customer, rows in offered.items() for _, p, _ in rows) >= 0.8 * simple, simple


def test_offers_equal_brute_force_when_dealt_to_many_tasks(spark, monkeypatch):
    for name, value in {"LISTED": 40, "SERVED": (20, 50), "STEP": 7}.items():
        monkeypatch.setattr(baskets, name, value, raising=False)
    random.seed(3)
    products, k, neighbours, prior = range(101, 131), 3, 4, 20
    held = {c: set(random.sample(products[:28], random.randint(1, 9))) for c in range(60)} | {60: set(products), 61: set(products) - {130}}
    orders = spark.createDataFrame([(c, c, dt.date(2018, 1, 1), "Approved") for c in held], "order_id long, customer_id long, order_date date, order_status string")
    lines = spark.createDataFrame([(c, p) for c, own in held.items() for p in own], "order_id long, product_id long")
    got = baskets.product_recommendations(orders.select("customer_id"), spark.createDataFrame([(p,) for p in products], "product_id long"), orders, lines, k=k, neighbours=neighbours, prior=prior)
    # rows of a purchase and each similar product would be shuffled by shopper and offer
    assert not re.search(r"hashpartitioning\(customer_id#\d+L?, (offer|product_id)#", got._jdf.queryExecution().executedPlan().toString())

    buyers = Counter(p for own in held.values() for p in own)
    together = {p: Counter(q for own in held.values() if p in own for q in own - {p}) for p in products}
    similar = {p: dict(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:neighbours]) for p, found in together.items()}

    def score(customer, offer):
        weight = sum(prior / (buyers[p] + prior) for p in held[customer])
        return buyers[offer] / len(held) * weight + sum(similar[p].get(offer, 0) / (buyers[p] + prior) for p in held[customer])

    found = {(r.customer_id, r["rank"]): (r.product_id, r.score) for r in got.collect()}
    best = {(c, i): s for c, own in held.items() for i, s in enumerate(sorted((score(c, p) for p in products if p not in own), reverse=True)[:k], 1)}
    assert {key: s for key, (_, s) in found.items()} == pytest.approx(best)
    assert all(p not in held[c] and s == pytest.approx(score(c, p)) for (c, _), (p, s) in found.items())
    assert len({(c, p) for (c, _), (p, _) in found.items()}) == len(found)


@pytest.mark.parametrize("cutoff", [dt.date(2018, 12, 3), dt.date(2018, 10, 1)])
def test_forecast_is_no_worse_than_the_recent_mean(spark, large_dir, cutoff):
    t = Tables(spark, large_dir)
    rows = {(r.product_id, r.week_start): r.forecast_units for r in baskets.product_demand_forecast(t.products, t.shop_orders, t.order_lines, cutoff).collect()}
    assert len(rows) == 4 * t.products.count() and min(rows.values()) >= 0
    sold = {(p, w): float(u) for p, w, u in duckdb.sql(f"""
        SELECT product_id, week, sum(quantity) FROM (SELECT DISTINCT * FROM '{table_path(large_dir, "order_lines")}')
        JOIN (SELECT DISTINCT order_id, CAST(date_trunc('week', order_date) AS DATE) AS week FROM '{table_path(large_dir, "shop_orders")}' WHERE order_status = 'Approved') USING (order_id)
        GROUP BY ALL HAVING sum(quantity) IS NOT NULL AND week IS NOT NULL
    """).fetchall()}

    def error(forecast):
        return sum(abs(forecast(p, w) - sold.get((p, w), 0)) for p, w in rows)

    recent = {p: sum(sold.get((p, cutoff - dt.timedelta(weeks=k)), 0) for k in range(1, 9)) / 8 for p, _ in rows}
    assert error(lambda p, w: rows[p, w]) <= error(lambda p, w: recent[p])
    earlier = baskets.product_demand_forecast(t.products, t.shop_orders.where(F.col("order_date") < F.lit(cutoff)), t.order_lines, cutoff)
    assert {(r.product_id, r.week_start): r.forecast_units for r in earlier.collect()} == pytest.approx(rows)


def test_constraints_on_made_up_rows(spark):
    tables = {
        "place": spark.createDataFrame([(1,), (2,), (2,), (None,)], "postcode int"),
        "customer": spark.createDataFrame([(1, 1, "F ", "x" * 50, "x" * 51), (2, 9, "FF", None, ""), (3, None, None, "a", "b")], "customer_id long, postcode int, gender string, first_name string, last_name string"),
        "product": spark.createDataFrame([], "product_id long"),
        "transaction": spark.createDataFrame([(1, 1, 5), (2, 7, 5), (3, 7, None)], "transaction_id long, customer_id long, product_id long"),
    }
    got = [tuple(r) for r in normalize.check_constraints(tables).collect()]
    assert [r[3:] for r in got] == [(4, 3), (3, 0), (0, 0), (3, 0), (3, 1), (3, 2), (3, 2), (3, 1), (3, 0), (3, 1)]


def test_checks_of_the_stored_schema_stay_the_same_after_a_rerun(spark, small_dir, tmp_path):
    first, again = (normalize.load_and_check(spark, small_dir, str(tmp_path), prefix="c_").collect() for _ in range(2))
    assert first == again and len(first) == 10

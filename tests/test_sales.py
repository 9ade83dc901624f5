"""The sales table: each sale keeps its customer as they were on the order date."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

from shopstay import jobs
from shopstay.plans import loading, sales
from shopstay.sources.tables import Tables

VERSIONS = "customer_id long, job_industry_category string, wealth_segment string, state string, version int, valid_from date, valid_to date"
ORDERS = "order_id long, customer_id long, order_date date, order_status string, loaded_at int"
LINES = "order_item_id long, order_id long, product_id long, quantity int, item_list_price_at_sale decimal(18,3)"


def _day(n):
    return dt.date(2019, 1, n)


def test_sales_take_the_version_of_their_day(spark):
    # made up: customer 1 moves on the 5th and the 9th, customer 2 is first recorded on the 7th
    versions = [(1, "IT", "Mass", "NSW", 1, None, _day(5)), (1, "IT", "Mass", "VIC", 2, _day(5), _day(9)), (1, None, "Mass", "QLD", 3, _day(9), None), (2, "Health", None, "NSW", 1, _day(7), _day(8)), (2, "Health", None, "VIC", 2, _day(8), None)]
    expected = {  # order: customer, day, version, state
        1: (1, _day(4), 1, "NSW"), 2: (1, _day(5), 2, "VIC"), 3: (1, _day(8), 2, "VIC"), 4: (1, _day(9), 3, "QLD"),
        5: (2, _day(1), 1, "NSW"), 6: (2, _day(30), 2, "VIC"), 7: (3, _day(1), None, None), 8: (1, None, None, None), 9: (None, _day(1), None, None),
    }
    orders = [(key, customer, day, "Approved", times) for key, (customer, day, _, _) in expected.items() for times in range(2)]
    lines = [(10 * key, key, 7, 2, Decimal("1.500")) for key in expected] * 2 + [(500, 50, 7, 1, Decimal(1)), (510, None, 7, 1, Decimal(1)), (11, 1, 7, None, Decimal(1))]
    rows = sales.sales_facts(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES), spark.createDataFrame(versions, VERSIONS)).collect()
    assert sorted(r.order_item_id for r in rows) == sorted([11, *(10 * key for key in expected)])
    for r in rows:
        assert (r.customer_id, r.order_date, r.customer_version, r.state) == expected[r.order_id]
        assert r.line_revenue == (None if r.order_item_id == 11 else 3)


def _merged(table, changes, key):
    """Rows of a table after the latest change of each key has replaced all rows of that key."""
    latest = {}
    for r in sorted(changes.collect(), key=lambda r: (r.run_date, r.received_at, r.line_no)):
        latest[r[key]] = r
    return [r for r in table.collect() if r[key] not in latest] + list(latest.values())


def test_sales_equal_a_plain_join_of_the_merged_tables(spark, small_dir, tmp_path):
    t, dest = Tables(spark, small_dir), str(tmp_path)
    got = [tuple(r) for r in sales.sales_fact_table(spark, t.shoppers, t.shop_orders, t.order_lines, t.feed_lines, dest).collect()]
    versions = collections.defaultdict(list)
    for r in jobs.shopper_history(spark, small_dir).collect():
        versions[r.customer_id].append(r)
    orders = collections.defaultdict(set)
    for r in _merged(t.shop_orders, loading.read_snapshot(spark, f"{dest}/loads", "orders"), "order_id"):
        listed = sorted(versions[r.customer_id], key=lambda v: v.version) if r.order_date else []
        valid = [v for v in listed if (v.valid_from is None or v.valid_from <= r.order_date) and (v.valid_to is None or v.valid_to > r.order_date)]
        traits = [(v.version, v.job_industry_category, v.wealth_segment, v.state) for v in valid or listed[:1]] or [(None,) * 4]
        orders[r.order_id].add((r.customer_id, r.order_date, r.order_status, traits[0]))
    expected = set()
    for r in _merged(t.order_lines, loading.read_snapshot(spark, f"{dest}/loads", "order_items"), "order_item_id"):
        value = None if None in (r.quantity, r.item_list_price_at_sale) else r.quantity * r.item_list_price_at_sale
        expected |= {(r.order_item_id, r.order_id, r.product_id, customer, day, status, r.quantity, value, *traits) for customer, day, status, traits in orders.get(r.order_id, ())}
    assert len(got) == len(set(got)) and set(got) == expected and len(got) > 1000

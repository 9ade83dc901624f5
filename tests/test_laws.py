"""Laws the reports obey, checked on the mid-size tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopstay import jobs
from shopstay.plans import hotel, retail
from shopstay.sources.tables import Tables

from helpers import duck_rows


def test_monthly_revenue_adds_up_to_all_approved_revenue(spark, mid_dir):
    total = jobs.monthly_revenue_by_industry(spark, mid_dir).agg(F.sum("total_revenue")).first()[0]
    _, rows = duck_rows(mid_dir, """
        WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
        SELECT SUM(CAST(l.quantity * l.item_list_price_at_sale AS DECIMAL(38,3)))
        FROM l JOIN o ON l.order_id = o.order_id JOIN shoppers s ON o.customer_id = s.customer_id
        WHERE o.order_status = 'Approved'""")
    assert total == rows[0][0]


def test_occupancy_adds_up_to_guest_nights_in_range(spark, mid_dir):
    start, end = dt.date(2017, 1, 1), dt.date(2018, 12, 31)
    occupancy = jobs.daily_occupancy(spark, mid_dir)
    assert occupancy.count() == 730
    total = occupancy.agg(F.sum("total_guests")).first()[0]
    stays = (
        hotel.distinct_bookings(Tables(spark, mid_dir).bookings)
        .where(F.col("status") == "Not_Canceled")
        .select(hotel.arrival_date().alias("a"), hotel.nights().alias("n"), hotel.guests().alias("g"))
        .where(F.col("a").isNotNull() & (F.col("n") > 0))
        .collect()
    )
    expected = 0
    for a, n, g in stays:
        first, last = max(a, start), min(a + dt.timedelta(days=n - 1), end)
        if first <= last:
            expected += g * ((last - first).days + 1)
    assert total == expected


def test_gaps_count_consecutive_pairs(spark, mid_dir):
    gaps = jobs.repeat_purchase_intervals(spark, mid_dir).agg(F.sum("gaps")).first()[0]
    _, rows = duck_rows(mid_dir, """
        WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'Approved'
                   AND customer_id IS NOT NULL AND order_date IS NOT NULL)
        SELECT COUNT(*) - COUNT(DISTINCT customer_id) FROM o""")
    assert gaps == rows[0][0]


def test_repartitioned_input_changes_nothing(spark, mid_dir):
    t = Tables(spark, mid_dir)
    shuffled = {
        "shoppers": t.shoppers.repartition(7),
        "orders": t.shop_orders.repartition(5, "customer_id"),
        "lines": t.order_lines.repartition(3),
    }
    for report in (retail.monthly_revenue_by_industry, retail.customer_order_stats, retail.max_order_gap):
        if report is retail.max_order_gap:
            a = report(t.shoppers, t.shop_orders)
            b = report(shuffled["shoppers"], shuffled["orders"])
        else:
            a = report(t.shoppers, t.shop_orders, t.order_lines)
            b = report(shuffled["shoppers"], shuffled["orders"], shuffled["lines"])
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)

"""Hand-made cases with known answers: boundaries, ties, nulls, empty groups, zero totals.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from shopstay.plans import hotel, integrity, retail
from shopstay.sources.csv_files import schema_of

D = dt.date


def frame(spark, table, rows):
    schema = schema_of(table)
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def shopper(cid, **kw):
    base = dict(customer_id=cid, first_name=f"F{cid}", last_name=f"L{cid}", deceased_indicator="N",
                job_industry_category="IT", wealth_segment="Affluent Customer", owns_car=True, state="NR",
                property_valuation=Decimal("5"), dob=D(1980, 1, 1), job_title="Senior Analyst")
    base.update(kw)
    return base


def order(oid, cid, day, status="Approved", online=True):
    return dict(order_id=oid, customer_id=cid, order_date=day, online_order=online, order_status=status,
                loaded_at=dt.datetime(2020, 1, 1))


def line(iid, oid, pid, qty, price):
    return dict(order_item_id=iid, order_id=oid, product_id=pid, quantity=qty,
                item_list_price_at_sale=Decimal(price), item_standard_cost_at_sale=Decimal("1"))


def product(pid, brand, cost="100", line_="Road", price="500"):
    return dict(product_id=pid, brand=brand, product_line=line_, product_class="low", product_size="small",
                list_price=None if price is None else Decimal(price), standard_cost=Decimal(cost))


def test_premium_brands_units_readings(spark):
    products = frame(spark, "products", [product(1, "A", cost="2000"), product(2, "A", cost="10")])
    lines = frame(spark, "order_lines", [line(1, 1, 1, 999, "1"), line(2, 2, 2, 500, "1")])
    assert retail.premium_brands(products, lines).count() == 0
    assert [r.brand for r in retail.premium_brands(products, lines, units="brand").collect()] == ["A"]


def test_daily_online_orders_range_ends_are_included(spark):
    orders = frame(spark, "shop_orders", [
        order(1, 1, D(2017, 4, 1)), order(2, 2, D(2017, 4, 9)), order(3, 3, D(2017, 4, 10)),
        order(4, 4, D(2017, 4, 5), online=None), order(5, 5, D(2017, 4, 5), status="approved"),
    ])
    got = {r.order_date: r.order_count for r in retail.daily_online_orders(orders).collect()}
    assert got == {D(2017, 4, 1): 1, D(2017, 4, 9): 1}
    filled = retail.daily_online_orders(orders, fill=True).collect()
    assert len(filled) == 9 and sum(r.order_count for r in filled) == 2


def test_job_cohorts_age_boundary_and_prefix_case(spark):
    shoppers = frame(spark, "shoppers", [
        shopper(1, dob=D(1985, 6, 15)), shopper(2, dob=D(1985, 6, 16)), shopper(3, job_title="senior Analyst"),
        shopper(4, job_title=" Senior Analyst"), shopper(5, dob=None),
    ])
    got = {r.customer_id for r in retail.job_cohorts(shoppers, as_of="2021-06-15").collect()}
    assert got == {1}


def test_top_online_buyers_needs_strictly_above_state_mean(spark):
    shoppers = frame(spark, "shoppers", [
        shopper(1, property_valuation=Decimal("10")), shopper(2, property_valuation=Decimal("5")),
        shopper(3, property_valuation=Decimal("15"), deceased_indicator="Y"),
        shopper(4, property_valuation=Decimal("99"), state=None),
    ])
    # the NR mean is 10 (deceased included), so only a valuation above 10 by a living shopper qualifies
    orders = frame(spark, "shop_orders", [order(i, i, D(2018, 1, 1)) for i in (1, 2, 3, 4)])
    lines = frame(spark, "order_lines", [line(i, i, 1, 1, "1") for i in (1, 2, 3, 4)])
    products = frame(spark, "products", [product(1, "Alder Cycles")])
    assert retail.top_online_buyers(shoppers, orders, lines, products).count() == 0


def test_top_online_buyers_rank_differently_by_lines_orders_and_units(spark):
    shoppers = frame(spark, "shoppers", [shopper(i, property_valuation=Decimal("10")) for i in (1, 2, 3)] + [shopper(4, property_valuation=Decimal("1"))])
    orders = frame(spark, "shop_orders", [order(1, 1, D(2018, 1, 1)), order(2, 2, D(2018, 1, 1)), order(3, 2, D(2018, 1, 2)), order(4, 3, D(2018, 1, 1))])
    lines = frame(spark, "order_lines", [
        line(1, 1, 1, 1, "1"), line(2, 1, 1, 1, "1"), line(3, 1, 1, None, "1"),  # most lines
        line(4, 2, 1, 1, "1"), line(5, 3, 1, 1, "1"),  # most orders
        line(6, 4, 1, 9, "1"), line(7, 4, 1, -1, "1"),  # most units, one of them returned
    ])
    products = frame(spark, "products", [product(1, "Alder Cycles")])
    first = {m: retail.top_online_buyers(shoppers, orders, lines, products, k=1, measure=m).first() for m in ("lines", "orders", "units")}
    assert {m: (r.customer_id, r[-1]) for m, r in first.items()} == {"lines": (1, 3), "orders": (2, 2), "units": (3, 8)}


def test_lapsed_customer_window_starts_exactly_a_year_back(spark):
    shoppers = frame(spark, "shoppers", [shopper(1), shopper(2), shopper(3, wealth_segment="Mass Customer")])
    orders = frame(spark, "shop_orders", [order(1, 1, D(2018, 1, 1)), order(2, 2, D(2017, 12, 31))])
    got = {r.customer_id for r in retail.lapsed_customers(shoppers, orders, as_of="2019-01-01").collect()}
    assert got == {2}


def test_top_product_buyers_null_price_takes_a_slot_and_ties_go_to_smaller_id(spark):
    products = frame(spark, "products", [
        product(1, "A", price=None), product(2, "A", price="900"), product(3, "A", price="900"),
        product(4, "A", price="100", line_="Touring"),
    ])
    shoppers = frame(spark, "shoppers", [shopper(1), shopper(2)])
    orders = frame(spark, "shop_orders", [order(1, 1, D(2018, 1, 1)), order(2, 2, D(2018, 1, 1))])
    lines = frame(spark, "order_lines", [
        line(1, 1, 1, 1, "1"), line(2, 1, 2, 1, "1"), line(3, 2, 2, 1, "1"), line(4, 2, 3, 1, "1"),
    ])
    got = {r.customer_id for r in retail.top_product_buyers(shoppers, orders, lines, products, top_n=2).collect()}
    assert got == {1}


def test_high_value_revenue_of_exactly_the_threshold_fails(spark):
    shoppers = frame(spark, "shoppers", [shopper(1), shopper(2)])
    orders = frame(spark, "shop_orders", [order(i, 1 + i // 10, D(2017, 1, 1) + dt.timedelta(days=i % 3))
                                          for i in (0, 1, 2, 10, 11, 12)])
    lines = frame(spark, "order_lines", [
        line(1, 0, 1, 1, "4000"), line(2, 1, 1, 1, "4000"), line(3, 2, 1, 1, "2000"),
        line(4, 10, 1, 1, "4000"), line(5, 11, 1, 1, "4000"), line(6, 12, 1, 1, "2000.001"),
    ])
    got = {r.customer_id for r in retail.high_value_customers(shoppers, orders, lines, end="2017-01-03").collect()}
    assert got == {2}


def test_customer_stats_zero_rows_and_grains(spark):
    shoppers = frame(spark, "shoppers", [shopper(1), shopper(2), shopper(3)])
    orders = frame(spark, "shop_orders", [order(1, 1, D(2018, 1, 1)), order(2, 2, D(2018, 1, 2))])
    lines = frame(spark, "order_lines", [line(1, 1, 1, 1, "10"), line(2, 1, 1, 1, "30")])
    by_line = {r.customer_id: r for r in retail.customer_order_stats(shoppers, orders, lines).collect()}
    by_order = {r.customer_id: r for r in retail.customer_order_stats(shoppers, orders, lines, grain="order").collect()}
    window = {r.customer_id: r for r in retail.customer_order_stats_window(shoppers, orders, lines).collect()}
    assert by_line[1].avg_order == 20.0 and by_order[1].avg_order == 40.0
    assert by_line[2].order_count == 1 and by_line[2].total_revenue == 0
    assert by_line[3].order_count == 0 and by_line[3].max_order == 0
    assert window == by_line
    assert retail.customer_stats_crosscheck(shoppers, orders, lines).count() == 0


def test_revenue_extremes_keeps_equal_names(spark):
    shoppers = frame(spark, "shoppers", [shopper(i, first_name="Ann", last_name="Lee") for i in (1, 2, 3, 4)])
    orders = frame(spark, "shop_orders", [order(1, 1, D(2018, 1, 1))])
    lines = frame(spark, "order_lines", [line(1, 1, 1, 1, "5")])
    assert retail.revenue_extremes(shoppers, orders, lines).count() == 4


def test_second_purchase_by_line_and_by_order(spark):
    shoppers = frame(spark, "shoppers", [shopper(1)])
    orders = frame(spark, "shop_orders", [order(1, 1, D(2018, 1, 1))])
    lines = frame(spark, "order_lines", [line(1, 1, 1, 1, "5"), line(2, 1, 1, 1, "7")])
    assert [r.order_amount for r in retail.second_purchase_line(shoppers, orders, lines).collect()] == [Decimal("7.000")]
    assert retail.second_purchase_order(shoppers, orders, lines).count() == 0


def test_max_order_gap_same_day_and_single_order(spark):
    shoppers = frame(spark, "shoppers", [shopper(1), shopper(2), shopper(3)])
    orders = frame(spark, "shop_orders", [
        order(1, 1, D(2018, 1, 1)), order(2, 1, D(2018, 1, 1)), order(3, 2, D(2018, 1, 1)),
        order(4, 3, D(2018, 1, 1)), order(5, 3, D(2018, 1, 11)), order(6, 3, D(2018, 1, 14)),
    ])
    got = {r.customer_id: r.max_interval_days for r in retail.max_order_gap(shoppers, orders).collect()}
    assert got == {1: 0, 3: 10}
    gaps = {r.gap_days: r.gaps for r in retail.repeat_purchase_intervals(orders).collect()}
    assert gaps == {0: 1, 10: 1, 3: 1}


def booking(bid, y, m, d, status="Not_Canceled", nights=(1, 1), price=100.0, seg="Online", adults=2, **kw):
    base = dict(id=bid, n_adults=adults, n_children=0, weekend_nights=nights[0], week_nights=nights[1],
                meal_plan="Breakfast", car_parking_space=0, room_type="Studio", lead_time=10, year=y, month=m,
                day=d, market_segment=seg, repeated_guest=0, previous_cancellations=0,
                previous_bookings_not_canceled=0, avg_room_price=price, special_requests=0, status=status)
    base.update(kw)
    return base


def test_cancellation_share_ranks_by_unrounded_rate(spark):
    rows = [booking("a", 2018, 1, 1, status="Canceled"), booking("b", 2018, 1, 2)]
    rows += [booking(f"c{i}", 2018, 2, 1, status="Canceled" if i < 3 else "Not_Canceled") for i in range(30)]
    got = [(r.month, r.share_pct) for r in hotel.top_months_by_share(frame(spark, "bookings", rows), k=2).collect()]
    assert got == [(1, 50.0), (2, 10.0)]


def test_pivot_leaves_empty_segments_null(spark):
    rows = [booking("a", 2018, 1, 1, seg="Online", price=10.005, nights=(0, 1)),
            booking("b", 2018, 1, 2, seg="Online", price=10.0, nights=(0, 1))]
    out = hotel.segment_revenue(frame(spark, "bookings", rows)).collect()
    assert len(out) == 1 and out[0].Online == 10.0 and out[0].Corporate is None
    # mean of 10.005 and 10.000 is 10.0025, which rounds half up to 10.00
    rows.append(booking("c", 2018, 1, 3, seg="Direct", price=1.005, nights=(0, 1)))
    out = hotel.segment_revenue(frame(spark, "bookings", rows)).collect()
    assert out[0].Direct == 1.01


def test_top_guests_share_is_null_when_total_is_zero(spark):
    rows = [booking("a", 2018, 1, 1, price=0.0, repeated_guest=1), booking("b", 2018, 1, 1, price=None, repeated_guest=1)]
    out = hotel.top_guests(frame(spark, "bookings", rows)).collect()
    assert [(r.id, r.revenue, r.share_pct) for r in out] == [("a", 0.0, None)]


def test_occupancy_ignores_zero_nights_clips_to_start_and_skips_impossible_dates(spark):
    rows = [
        booking("zero", 2018, 1, 5, nights=(0, 0)),
        booking("early", 2017, 12, 30, nights=(1, 2), adults=3),
        booking("bad", 2018, 2, 29, nights=(1, 1)),
        booking("gone", 2018, 1, 1, nights=(1, 1), status="Canceled"),
    ]
    b = frame(spark, "bookings", rows)
    got = {r.calendar_dt: r.total_guests for r in hotel.daily_occupancy(b, start="2018-01-01", end="2018-01-03").collect()}
    assert got == {D(2018, 1, 1): 3, D(2018, 1, 2): 0, D(2018, 1, 3): 0}
    assert [r.id for r in hotel.impossible_arrival_dates(b).collect()] == ["bad"]


def test_key_checks_report_null_and_repeated_keys_but_not_null_references(spark):
    shoppers = frame(spark, "shoppers", [shopper(1), shopper(1), shopper(None)])
    orders = frame(spark, "shop_orders", [order(1, 1, D(2018, 1, 1)), order(2, None, D(2018, 1, 1)),
                                          order(3, 9, D(2018, 1, 1))])
    lines = frame(spark, "order_lines", [line(1, 1, 1, 1, "1")])
    products = frame(spark, "products", [product(1, "A")])
    bookings = frame(spark, "bookings", [booking("a", 2018, 1, 1)])
    tables = {"shoppers": shoppers, "products": products, "shop_orders": orders, "order_lines": lines,
              "bookings": bookings}
    keys = {(r.table_name, r.key_value, r.rows) for r in integrity.key_violations_report(tables).collect()}
    assert keys == {("shoppers", "1", 2), ("shoppers", None, 1)}
    refs = {(r.relation, r.fk_value, r.rows) for r in integrity.foreign_key_orphans(tables).collect()}
    assert refs == {("shop_orders.customer_id", 9, 1)}


def test_normalized_schema_keys_hold(spark, small_dir):
    from shopstay.plans.normalize import normalize
    from shopstay.sources.tables import Tables

    t = Tables(spark, small_dir)
    out = normalize(t.shoppers, t.products, t.shop_orders, t.order_lines)
    tables = {"place": ("postcode",), "customer": ("customer_id",), "product": ("product_id",)}
    for name, key in tables.items():
        df = out[name]
        assert df.count() == df.select(*key).distinct().count(), name
    # every customer's integer postcode has a place
    places = out["place"].select("postcode")
    customers = out["customer"].where("postcode IS NOT NULL").select("postcode")
    assert customers.join(places, "postcode", "left_anti").count() == 0


def test_ratio_keys_order_near_equal_shares_exactly(spark):
    from pyspark.sql import functions as F

    from shopstay.functions.numbers import ratio_sort_keys

    # 333333333333333334/1e18 and 1/3 agree to 17 digits; doubles cannot tell them apart
    rows = [(1, 1, 3), (2, 333333333333333334, 10**18), (3, 333333333333333333, 10**18)]
    df = spark.createDataFrame(rows, "id int, a long, b long")
    ordered = [r.id for r in df.orderBy(*[k.desc() for k in ratio_sort_keys("a", "b")]).collect()]
    assert ordered == [2, 1, 3]


def test_rooms_on_the_books_match_brute_force(spark, small_dir):
    from shopstay.sources.tables import Tables

    start, end = D(2017, 1, 1), D(2018, 12, 31)
    b = Tables(spark, small_dir).bookings
    got = {(r.calendar_dt, r.days_before): (r.rooms, r.guests) for r in hotel.rooms_on_the_books(b).collect()}
    assert len(got) == 730 * len(hotel.DAYS_BEFORE)
    stays = (
        hotel.distinct_bookings(b).where("status = 'Not_Canceled' AND lead_time IS NOT NULL")
        .select(hotel.arrival_date().alias("a"), hotel.nights().alias("n"), hotel.guests().alias("g"), "lead_time")
        .where("a IS NOT NULL AND n > 0").collect()
    )
    expected = {}
    for a, n, g, lead in stays:
        booked = a - dt.timedelta(days=lead)
        for k in range(n):
            day = a + dt.timedelta(days=k)
            if start <= day <= end:
                for t in hotel.DAYS_BEFORE:
                    if booked <= day - dt.timedelta(days=t):
                        rooms, guests = expected.get((day, t), (0, 0))
                        expected[(day, t)] = (rooms + 1, guests + g)
    for key, value in got.items():
        assert value == expected.get(key, (0, 0)), key
    # lead 0 is everything on the books by the night itself: the plain occupancy count
    assert sum(v[0] for k, v in got.items() if k[1] == 0) >= sum(v[0] for k, v in got.items() if k[1] == 90)


def test_an_order_under_two_dates_is_not_its_own_successor(spark):
    shoppers = frame(spark, "shoppers", [shopper(1)])
    orders = frame(spark, "shop_orders", [order(1, 1, D(2018, 1, 1)), order(1, 1, D(2018, 1, 2)), order(2, 1, D(2018, 1, 3))])
    lines = frame(spark, "order_lines", [line(1, 1, 1, 1, 2), line(2, 2, 1, 3, 2)])
    got = retail.second_purchase_order(shoppers, orders, lines).collect()
    assert [(r.order_id, r.order_date) for r in got] == [(2, D(2018, 1, 3))]

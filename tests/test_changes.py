"""Histories, refreshed tables and restated reports: date by date equals all at once, and totals add up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstay import jobs
from shopstay.plans import changes, daily, history, loading, retail
from shopstay.sources.tables import Tables
from shopstay.streaming import jobs as streams

DAYS = [dt.date(2019, 1, d) for d in range(1, 7)]


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_an_order_delivered_twice_counts_once(spark, tmp_path):
    # made up: order 1 comes twice for shopper 1 and once for shopper 2, always on the same day
    at = [dt.datetime(2018, 1, 2, h) for h in range(4)]
    orders = spark.createDataFrame(
        [(1, 1, dt.date(2018, 1, 1), True, "Approved", at[0]), (1, 1, dt.date(2018, 1, 1), False, "Approved", at[1]),
         (1, 2, dt.date(2018, 1, 1), True, "Approved", at[2]), (2, 1, dt.date(2018, 1, 1), True, "Approved", at[3])],
        "order_id long, customer_id long, order_date date, online_order boolean, order_status string, loaded_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(1, 1, 5, 2, Decimal(3), Decimal(1)), (2, 2, 5, 1, Decimal(4), Decimal(1))],
        "order_item_id long, order_id long, product_id long, quantity int, item_list_price_at_sale decimal(18,3), item_standard_cost_at_sale decimal(18,3)",
    )
    shoppers = spark.createDataFrame([(1, "A", "B"), (2, "C", "D")], "customer_id long, first_name string, last_name string")
    stats = {r.customer_id: (r.total_revenue, r.order_count, r.avg_order) for r in retail.customer_order_stats(shoppers, orders, lines, grain="order").collect()}
    assert stats == {1: (10, 2, 5.0), 2: (6, 1, 6.0)}

    landing, dest = str(tmp_path / "landing"), str(tmp_path / "out")
    for k in range(2):  # the second delivery lands in a later batch
        orders.where(F.col("loaded_at").isin(at[2 * k : 2 * k + 2])).coalesce(1).write.mode("append").parquet(landing)
        streams.daily_revenue(streams.landing_stream(spark, landing, orders.schema), lines, dest, f"{dest}/_checkpoint")
    assert _rows(streams.read_daily_revenue(spark, dest)) == [(dt.date(2018, 1, 1), 2, Decimal("10.000"))]


@pytest.fixture(scope="module")
def change_log(spark):
    random.seed(9)
    rows = [(day, dt.datetime(2019, 2, 1), n, random.randrange(12), random.choice([None, "x", "y"]), Decimal(random.randrange(2))) for day in DAYS for n in range(8)]
    schema = "run_date date, received_at timestamp_ntz, line_no int, id int, name string, value decimal(18,3)"
    return rows, spark.createDataFrame(rows, schema).coalesce(1)


def test_history_equals_a_plain_replay(spark, tmp_path, change_log):
    rows, log = change_log
    base = [(k, "x", Decimal(1)) for k in range(6)]
    table = spark.createDataFrame(base, "id int, name string, value decimal(18,3)").coalesce(1)
    versions = {k: [(None, (name, value))] for k, name, value in base}
    for day in DAYS:
        for key, new in {r[3]: r[4:] for r in rows if r[0] == day}.items():
            if not versions.get(key) or versions[key][-1][1] != new:
                versions.setdefault(key, []).append((day, new))
    expected = sorted(((key, *row, n + 1, start, listed[n + 1][0] if n + 1 < len(listed) else None) for key, listed in versions.items() for n, (start, row) in enumerate(listed)), key=repr)

    for name, calls in {"once": [DAYS], "late": [[DAYS[0]], DAYS[3:5], [DAYS[1], DAYS[2]], [DAYS[5]], [DAYS[4]]]}.items():
        dest, loaded = str(tmp_path / name), []
        for call in calls:
            loaded += call
            history.extend_history(table, log.where(F.col("run_date").isin(loaded)), "id", dest, call)
        assert _rows(history.read_history(spark, dest, table.schema, "id")) == expected, name


def test_customers_valid_on_a_date_are_its_snapshot(spark, small_dir):
    day = dt.date(2019, 1, 7)
    valid = history.valid_on(jobs.shopper_history(spark, small_dir), day).drop("version", "valid_from", "valid_to")
    assert _rows(valid) == _rows(jobs.shopper_state_as_of(spark, small_dir, as_of=day).drop("as_of"))


def test_refreshing_date_by_date_equals_all_at_once(spark, small_dir, tmp_path):
    results = []
    for name, calls in {"once": [DAYS[:3]], "late": [[DAYS[0]], [DAYS[2]], [DAYS[1]]]}.items():
        for call in calls:
            log = daily.refresh_tables(spark, small_dir, str(tmp_path / name), call)
        tables = [_rows(loading.read_as_of(spark, f"{tmp_path}/{name}/{table}", DAYS[2])) for table in ("shoppers", "products", "shop_orders", "order_lines")]
        results.append((_rows(log), tables))
    assert results[0] == results[1]
    log, tables = results[0]
    for source, keys in (("customer", {r[0] for r in tables[0]}), ("orders", {r[0] for r in tables[2]})):
        own = [r for r in log if r[1] == source]
        assert all(b[5] == a[5] + b[3] for a, b in zip(own, own[1:])) and own[-1][5] == len(keys)
        assert all(r[3] + r[4] <= r[2] for r in own)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_restated_revenue_is_the_difference_of_two_reports(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    t = Tables(spark, folder)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.revenue_restatement(spark, folder).collect()}
    dest = str(tmp_path / "loads")
    loading.load_feed(t.feed_lines, dest)
    merged = []
    for source, table, key in (("customer", t.shoppers, "customer_id"), ("orders", t.shop_orders, "order_id"), ("order_items", t.order_lines, "order_item_id")):
        log = loading.read_snapshot(spark, dest, source)
        merged.append(loading.merged_table(table, log.withColumn("loaded_at", F.col("received_at")) if source == "orders" else log, key))
    before, after = ({tuple(r)[:3]: r.total_revenue for r in retail.monthly_revenue_by_industry(*tables).collect()} for tables in ((t.shoppers, t.shop_orders, t.order_lines), merged))
    expected = {g: (before.get(g), after.get(g), (after.get(g) or 0) - (before.get(g) or 0)) for g in before.keys() | after.keys() if before.get(g) != after.get(g)}
    assert got == expected and got


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_booking_changes_add_up(spark, request, folder):
    folder = request.getfixturevalue(folder)

    def totals(table):
        stay = F.coalesce(F.col("avg_room_price") * (F.col("weekend_nights") + F.col("week_nights")), F.lit(0.0))
        return table.agg(F.count_distinct("id"), F.coalesce(F.sum(F.when(F.col("status") == "Not_Canceled", stay)), F.lit(0.0))).first()

    before, after = totals(Tables(spark, folder).bookings.distinct()), totals(jobs.booking_upsert(spark, folder))
    rows = jobs.daily_booking_changes(spark, folder).collect()
    assert sum(r.new_bookings for r in rows) == after[0] - before[0]
    assert sum(r.revenue_added - r.revenue_removed for r in rows) == pytest.approx(after[1] - before[1])


def test_cancellations_compare_with_the_day_before(spark):
    # made-up bookings and files: A is canceled on the second day, B is new and canceled at once
    columns = "id,n_adults,n_children,weekend_nights,week_nights,meal_plan,car_parking_space,room_type,lead_time,year,month,date,market_segment,repeated_guest,previous_cancellations,previous_bookings_not_canceled,avg_room_price,special_requests,status"
    stay = "{},2,0,1,2,Meal,0,Room,5,2018,3,4,Online,0,0,0,100.0,0,{}"
    files = {1: [("A", "Not_Canceled")], 2: [("A", "Canceled"), ("B", "Canceled")], 3: []}
    feed = [(f"hotels/2019010{day}/h.csv", n, DAYS[day - 1], dt.datetime(2019, 1, day), line) for day, rows in files.items() for n, line in enumerate([columns, *(stay.format(*r) for r in rows)], 1)]
    feed = spark.createDataFrame(feed, "file_name string, line_no int, run_date date, received_at timestamp_ntz, line string")
    schema = ", ".join(f"{c} {'string' if c in ('id', 'status') else 'double' if c == 'avg_room_price' else 'int'}" for c in ("id", "weekend_nights", "week_nights", "avg_room_price", "status"))
    bookings = spark.createDataFrame([("A", 1, 1, 100.0, "Not_Canceled")], schema)
    assert _rows(changes.daily_booking_changes(bookings, feed)) == [(DAYS[0], 0, 0, 300.0, 200.0), (DAYS[1], 1, 1, 0.0, 300.0), (DAYS[2], 0, 0, 0.0, 0.0)]

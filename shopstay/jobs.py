"""Entry points: one ``job(spark, folder)`` per report, reading the tables under ``folder``.

Each job reads ``<folder>/<table>.parquet``, applies the analysis with its
standard parameters and returns the lazy result; the caller decides whether to
collect, count or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstay.plans import approx, baskets, changes, daily, feed_jobs, history, hotel, identity, integrity, loading, models, normalize, retail, sales
from shopstay.sources import feed
from shopstay.sources.scratch import fresh_folder
from shopstay.streaming import jobs as streams
from shopstay.sources.tables import Tables


# --- retail -------------------------------------------------------------------

def monthly_revenue_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.monthly_revenue_by_industry(t.shoppers, t.shop_orders, t.order_lines)


def premium_brands(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.premium_brands(t.products, t.order_lines)


def premium_brands_all_units(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.premium_brands(t.products, t.order_lines, units="brand")


def daily_online_orders(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_online_orders(Tables(spark, folder).shop_orders)


def daily_online_orders_filled(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_online_orders(Tables(spark, folder).shop_orders, fill=True)


def job_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return retail.job_cohorts(Tables(spark, folder).shoppers)


def exclusive_brands(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.exclusive_brands(t.products, t.order_lines, t.shop_orders, t.shoppers)


def top_online_buyers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.top_online_buyers(t.shoppers, t.shop_orders, t.order_lines, t.products)


def top_online_buyers_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.top_online_buyers(t.shoppers, t.shop_orders, t.order_lines, t.products, measure="orders")


def top_online_buyers_by_units(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.top_online_buyers(t.shoppers, t.shop_orders, t.order_lines, t.products, measure="units")


def lapsed_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.lapsed_customers(t.shoppers, t.shop_orders)


def top_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.top_product_buyers(t.shoppers, t.shop_orders, t.order_lines, t.products)


def high_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.high_value_customers(t.shoppers, t.shop_orders, t.order_lines)


def customers_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customers_by_industry(Tables(spark, folder).shoppers)


def brand_online_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.brand_online_orders(t.products, t.order_lines, t.shop_orders, t.shoppers)


def customer_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.customer_order_stats(t.shoppers, t.shop_orders, t.order_lines)


def customer_order_stats_window(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.customer_order_stats_window(t.shoppers, t.shop_orders, t.order_lines)


def customer_order_stats_by_order(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.customer_order_stats(t.shoppers, t.shop_orders, t.order_lines, grain="order")


def customer_stats_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.customer_stats_crosscheck(t.shoppers, t.shop_orders, t.order_lines)


def revenue_extremes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.revenue_extremes(t.shoppers, t.shop_orders, t.order_lines)


def second_purchase_line(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.second_purchase_line(t.shoppers, t.shop_orders, t.order_lines)


def second_purchase_order(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.second_purchase_order(t.shoppers, t.shop_orders, t.order_lines)


def max_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.max_order_gap(t.shoppers, t.shop_orders)


def top_customers_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.top_customers_by_segment(t.shoppers, t.shop_orders, t.order_lines)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.order_totals(t.shop_orders, t.order_lines)


def customer_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.customer_revenue_summary(t.shoppers, t.shop_orders, t.order_lines)


def monthly_brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.monthly_brand_revenue(t.products, t.shop_orders, t.order_lines)


def product_margin_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.product_margin_report(t.products, t.shop_orders, t.order_lines)


def first_purchase_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retail.first_purchase_cohort_retention(Tables(spark, folder).shop_orders)


def state_wealth_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.state_wealth_revenue(t.shoppers, t.shop_orders, t.order_lines)


def online_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return retail.online_share_by_month(Tables(spark, folder).shop_orders)


def retail_daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return retail.retail_daily_status_counts(Tables(spark, folder).shop_orders)


def repeat_purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return retail.repeat_purchase_intervals(Tables(spark, folder).shop_orders)


def age_band_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.age_band_revenue(t.shoppers, t.shop_orders, t.order_lines)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retail.rfm_scores(t.shoppers, t.shop_orders, t.order_lines)


# --- hotel --------------------------------------------------------------------

def _bookings(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).bookings


def monthly_mean_nights(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.monthly_mean_nights(_bookings(spark, folder))


def monthly_mean_nights_all(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.monthly_mean_nights(_bookings(spark, folder), status=None)


def top_cancellation_months(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.top_months_by_share(_bookings(spark, folder))


def top_months_not_canceled_share(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.top_months_by_share(_bookings(spark, folder), status=hotel.CONFIRMED, base="all")


def monthly_mean_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.monthly_mean_lead_time(_bookings(spark, folder))


def monthly_mean_lead_time_canceled(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.monthly_mean_lead_time(_bookings(spark, folder), status=hotel.CANCELED)


def segment_revenue_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.segment_revenue(_bookings(spark, folder))


def segment_rate_sum_canceled(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.segment_revenue(
        _bookings(spark, folder), status=hotel.CANCELED, revenue="rate", agg="sum", wide=False
    )


def top_repeat_guests(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.top_guests(_bookings(spark, folder))


def top_bookings_by_rate_share(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.top_guests(_bookings(spark, folder), repeat_only=False, revenue="rate")


def daily_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.daily_occupancy(_bookings(spark, folder))


def rooms_on_the_books(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.rooms_on_the_books(_bookings(spark, folder))


def daily_arrival_load(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.daily_arrival_load(_bookings(spark, folder))


def monthly_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.monthly_cancellation_rate(_bookings(spark, folder))


def cancellation_by_lead_band(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.cancellation_by_lead_band(_bookings(spark, folder))


def room_type_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.room_type_occupancy(_bookings(spark, folder))


def monthly_room_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.monthly_room_revenue(_bookings(spark, folder))


def impossible_arrival_dates(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.impossible_arrival_dates(_bookings(spark, folder))


def booking_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.booking_duplicates(_bookings(spark, folder))


def approx_median_lead_time_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return hotel.approx_median_lead_time_by_segment(_bookings(spark, folder))


# --- integrity and normalised schema ------------------------------------------------

def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    names = ("shoppers", "products", "shop_orders", "order_lines", "bookings")
    return integrity.key_violations_report({n: getattr(t, n) for n in names})


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    names = ("shoppers", "products", "shop_orders", "order_lines")
    return integrity.foreign_key_orphans({n: getattr(t, n) for n in names})


def normalized_places(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalized_places(Tables(spark, folder).shoppers)


def postcode_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.postcode_conflicts(Tables(spark, folder).shoppers)


def normalized_customers(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalized_customers(Tables(spark, folder).shoppers)


def normalized_products(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalized_products(Tables(spark, folder).products)


def normalized_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return normalize.normalized_transactions(t.shop_orders, t.order_lines)


def normalized_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    location = fresh_folder(spark, "normalized-schema")
    return normalize.load_and_check(spark, folder, location, prefix=f"n{location.rsplit('-', 1)[-1]}_")


# --- feed files, daily load and merges ------------------------------------------------

def booking_file_read(spark: SparkSession, folder: str) -> DataFrame:
    return feed_jobs.booking_file_read(Tables(spark, folder).feed_lines)


def booking_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feed.booking_file_rejects(Tables(spark, folder).feed_lines)


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feed.rejects(Tables(spark, folder).feed_lines)


def daily_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    return feed_jobs.daily_feed_load(spark, Tables(spark, folder).feed_lines, fresh_folder(spark, "daily-load"))


def daily_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    dest = fresh_folder(spark, "daily-load-audit")
    loading.load_feed(Tables(spark, folder).feed_lines, dest)
    return loading.read_audit(spark, dest)


def shopper_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feed_jobs.shopper_upsert(spark, t.shoppers, t.feed_lines, fresh_folder(spark, "shopper-upsert"))


def shopper_state_as_of(spark: SparkSession, folder: str, as_of="2019-01-07") -> DataFrame:
    t = Tables(spark, folder)
    return feed_jobs.shopper_upsert(spark, t.shoppers, t.feed_lines, fresh_folder(spark, "shopper-state"), as_of=as_of)


def product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feed_jobs.product_upsert(spark, t.products, t.feed_lines, fresh_folder(spark, "product-upsert"))


def order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feed_jobs.order_upsert(spark, t.shop_orders, t.feed_lines, fresh_folder(spark, "order-upsert"))


def order_line_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feed_jobs.order_line_upsert(spark, t.order_lines, t.feed_lines, fresh_folder(spark, "order-line-upsert"))


def booking_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feed_jobs.booking_upsert(spark, t.bookings, t.feed_lines, fresh_folder(spark, "booking-upsert"))


def shopper_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history.shopper_history(spark, t.shoppers, t.feed_lines, fresh_folder(spark, "shopper-history"))


def daily_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return daily.refresh_tables(spark, folder, fresh_folder(spark, "table-refresh"))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return changes.revenue_restatement(spark, t.shoppers, t.shop_orders, t.order_lines, t.feed_lines, fresh_folder(spark, "restatement"))


def sales_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales.sales_fact_table(spark, t.shoppers, t.shop_orders, t.order_lines, t.feed_lines, fresh_folder(spark, "sales"))


def daily_booking_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return changes.daily_booking_changes(t.bookings, t.feed_lines)


# --- streaming -----------------------------------------------------------------------

def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    dest = fresh_folder(spark, "streaming-daily-revenue")
    orders = streams.table_stream(spark, folder, "shop_orders")
    streams.daily_revenue(orders, Tables(spark, folder).order_lines, dest, f"{dest}/_checkpoint")
    return streams.read_daily_revenue(spark, dest)


def streaming_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    dest = fresh_folder(spark, "streaming-late-orders")
    streams.late_orders(streams.table_stream(spark, folder, "shop_orders"), f"{dest}/days", f"{dest}/_checkpoint")
    return streams.read_late_orders(spark, f"{dest}/days")


def streaming_arrivals_per_day(spark: SparkSession, folder: str) -> DataFrame:
    dest = fresh_folder(spark, "streaming-arrivals")
    streams.arrivals_per_day(streams.table_stream(spark, folder, "bookings"), f"{dest}/days", f"{dest}/_checkpoint")
    return streams.read_arrivals(spark, f"{dest}/days")


def feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    dest = fresh_folder(spark, "feed-stream")
    streams.feed_ingest(streams.table_stream(spark, folder, "feed_lines"), dest, f"{dest}/_checkpoint")
    return streams.read_feed_ingest(spark, dest)


# --- approximate reports -----------------------------------------------------------

def approx_monthly_unique_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monthly_unique_buyers(Tables(spark, folder).shop_orders)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx.approx_order_value_quantiles(t.shop_orders, t.order_lines)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(Tables(spark, folder).order_lines)


def shopper_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return identity.shopper_identity_groups(Tables(spark, folder).shoppers)


# --- baskets and demand ----------------------------------------------------------------

def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return baskets.products_bought_together(t.shop_orders, t.order_lines)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return baskets.product_recommendations(t.shoppers, t.products, t.shop_orders, t.order_lines)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return baskets.product_demand_forecast(t.products, t.shop_orders, t.order_lines)


# --- models -------------------------------------------------------------------------

def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.cancellation_risk_model(Tables(spark, folder).bookings)


def lapse_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return models.lapse_risk_model(t.shoppers, t.shop_orders, t.order_lines)

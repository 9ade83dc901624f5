"""Plan shapes that matter at scale, read from the optimised physical plans.

No job evaluates Python per row or builds a cartesian product; per-group rankings
cut each group to k rows before their shuffle; filters reach the Parquet scan; the
flagship folds order lines per order before shuffling them on order_id.
"""

from __future__ import annotations

import re

import pytest

from shopstay import jobs

BATCH_JOBS = [
    "monthly_revenue_by_industry", "premium_brands", "premium_brands_all_units", "daily_online_orders",
    "daily_online_orders_filled", "job_cohorts", "exclusive_brands", "top_online_buyers",
    "top_online_buyers_by_orders", "lapsed_customers", "top_product_buyers", "high_value_customers",
    "customers_by_industry", "brand_online_orders", "customer_order_stats", "customer_order_stats_window",
    "customer_order_stats_by_order", "customer_stats_crosscheck", "revenue_extremes", "second_purchase_line",
    "second_purchase_order", "max_order_gap", "top_customers_by_segment", "order_totals",
    "customer_revenue_summary", "monthly_brand_revenue", "product_margin_report",
    "first_purchase_cohort_retention", "state_wealth_revenue", "online_share_by_month",
    "retail_daily_status_counts", "repeat_purchase_intervals", "age_band_revenue", "rfm_scores", "monthly_mean_nights",
    "monthly_mean_nights_all", "top_cancellation_months", "top_months_not_canceled_share",
    "monthly_mean_lead_time", "monthly_mean_lead_time_canceled", "segment_revenue_pivot",
    "segment_rate_sum_canceled", "top_repeat_guests", "top_bookings_by_rate_share", "daily_occupancy",
    "daily_arrival_load", "rooms_on_the_books", "monthly_cancellation_rate", "cancellation_by_lead_band", "room_type_occupancy",
    "monthly_room_revenue", "impossible_arrival_dates", "booking_duplicates",
    "approx_median_lead_time_by_segment", "key_violations", "foreign_key_orphans", "normalized_places",
    "postcode_conflicts", "normalized_customers", "normalized_products", "normalized_transactions",
    "booking_file_read", "booking_file_rejects", "feed_rejects", "daily_load_audit", "approx_monthly_unique_buyers",
    "approx_order_value_quantiles", "approx_top_products",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_rows_or_cartesian_products(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


@pytest.mark.parametrize("name", ["second_purchase_line", "second_purchase_order", "top_customers_by_segment"])
def test_group_rankings_are_limited_before_the_shuffle(spark, small_dir, name):
    assert "WindowGroupLimit" in plan_text(getattr(jobs, name)(spark, small_dir))


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(jobs.daily_online_orders(spark, small_dir))
        assert "EqualTo(order_status,Approved)" in text and "EqualTo(online_order,true)" in text
        assert "GreaterThanOrEqual(order_date,2017-04-01)" in text
        text = plan_text(jobs.customers_by_industry(spark, small_dir))
        assert "ReadSchema: struct<job_industry_category:string>" in text
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_lines_are_folded_before_the_order_shuffle(spark, small_dir):
    """Every shuffle on order_id of the flagship moves partial per-order rows, never raw lines."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.monthly_revenue_by_industry(spark, small_dir)
        lines = df._jdf.queryExecution().executedPlan().treeString().split("\n")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    only_order_id = re.compile(r"Exchange hashpartitioning\(order_id#\d+L?, \d+\)")
    by_order = [i for i, line in enumerate(lines) if only_order_id.search(line)]
    assert by_order
    for i in by_order:
        child = lines[i + 1]
        assert "HashAggregate" in child or "Filter" in child or "Project" in child, child
    line_shuffles = [i for i in by_order if "partial_sum" in lines[i + 1]]
    assert line_shuffles, "lines reach the order_id shuffle only after a partial aggregate"

"""The sales table for reporting: every order line with its customer as they were on the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstay.plans import history, loading
from shopstay.plans.retail_base import MONEY
from shopstay.sources.scratch import stored

#: What a sale keeps of its customer.
TRAITS = ["job_industry_category", "wealth_segment", "state"]


def sales_facts(orders: DataFrame, lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Join order lines, orders and the customers' versions (as ``history.read_history`` gives them).

    A sale takes the version that held on its order date, or the first one if the customer
    was recorded later. Without an order date or a known customer it stays, with nulls for
    the customer's traits. Lines without an order drop out; repeated rows count once.
    """
    sold = orders.select("order_id", "customer_id", "order_date", "order_status").distinct()
    revenue = (F.col("quantity") * F.col("item_list_price_at_sale")).cast(MONEY).alias("line_revenue")
    items = lines.select("order_item_id", "order_id", "product_id", "quantity", revenue).distinct()
    held = versions.select(F.col("customer_id").alias("holder"), F.col("version").alias("customer_version"), *TRAITS, "valid_from", "valid_to")
    # versions follow each other without gaps, so with the first one open at its start exactly one matches
    begun = (F.col("customer_version") == 1) | F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("order_date"))
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("order_date"))
    known = sold.join(held, (F.col("customer_id") == F.col("holder")) & F.col("order_date").isNotNull() & begun & lasting, "left")
    columns = ["order_item_id", "order_id", "product_id", "customer_id", "order_date", "order_status", "quantity", "line_revenue", "customer_version", *TRAITS]
    return items.join(known, "order_id").select(*columns)


def sales_fact_table(spark: SparkSession, shoppers: DataFrame, orders: DataFrame, lines: DataFrame, feed: DataFrame, dest: str) -> DataFrame:
    """Merge all daily files, store the sales table under ``dest`` and return it.

    Revenue already reported stays with the industry, segment and state that the customer
    had then, whatever later files change about them.
    """
    versions = history.shopper_history(spark, shoppers, feed, f"{dest}/customers")
    loading.load_feed(feed, f"{dest}/loads", sources=["orders", "order_items"])
    changes = loading.read_snapshot(spark, f"{dest}/loads", "orders").withColumn("loaded_at", F.col("received_at"))
    merged_orders = loading.merged_table(orders, changes, "order_id")
    merged_lines = loading.merged_table(lines, loading.read_snapshot(spark, f"{dest}/loads", "order_items"), "order_item_id")
    return stored(sales_facts(merged_orders, merged_lines, versions), f"{dest}/sales")

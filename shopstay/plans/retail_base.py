"""Shared views of the retail tables.

Order rows and order lines arrive with exact repeats, so every report starts from
their distinct rows. De-duplication hashes whole rows, which spreads any hot
order or customer evenly, and map-side partial aggregation collapses repeated
rows before they move. Lines are then folded to one row per order with a partial
aggregate *before* the shuffle on ``order_id``, so even an order holding a third
of all lines sends one row per map task. Reports join at order grain afterwards,
and join to shoppers and products only after folding to customer or product
grain. A customer with very many orders still meets joins with one row per order;
Spark splits such partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APPROVED = "Approved"
MONEY = "decimal(38,3)"


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Distinct rows of the orders table."""
    return orders.dropDuplicates()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct rows of the order-lines table."""
    return lines.dropDuplicates()


def line_revenue() -> Column:
    """quantity x price at sale; null when either is null."""
    return (F.col("quantity") * F.col("item_list_price_at_sale")).cast(MONEY)


def approved(col: str = "order_status") -> Column:
    return F.col(col) == F.lit(APPROVED)


def order_line_totals(lines: DataFrame) -> DataFrame:
    """One row per order_id present in the distinct lines.

    revenue is the sum of line revenue (null when every line revenue is null),
    n_rev the number of non-null line revenues, max_line/min_line their extremes.
    """
    rev = line_revenue()
    return distinct_lines(lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum(rev).cast(MONEY).alias("revenue"),
        F.count(rev).alias("n_rev"),
        F.max(rev).alias("max_line"),
        F.min(rev).alias("min_line"),
    )


def approved_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Approved orders that have lines, with their line totals (order grain)."""
    return (
        distinct_orders(orders)
        .where(approved())
        .join(order_line_totals(lines), "order_id")
    )


def customer_revenue(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every shopper with the revenue of all their orders, any status; 0 when none."""
    per_customer = (
        distinct_orders(orders)
        .join(order_line_totals(lines), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return shoppers.join(per_customer, "customer_id", "left").withColumn(
        "total_revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY)
    ).drop("revenue")

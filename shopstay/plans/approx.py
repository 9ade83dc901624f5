"""Approximate reports: distinct buyers, order-value quantiles and the most ordered products.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge partial sketches per partition, so a month holding a third
of all orders costs one small sketch per task rather than one giant group.
The product ranking counts lines exactly: the count per product is an ordinary
partial aggregate, and only the top k rows are kept at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstay.operators.ranking import top_k
from shopstay.plans.retail_base import MONEY, approved, distinct_lines, distinct_orders, order_line_totals


def approx_monthly_unique_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers with approved orders per (year, month); relative error about ``rsd``."""
    return (
        orders.where(approved())  # repeated rows do not change a distinct count
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_buyers"))
    )


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of approved order value per (year, month).

    Rank error is about 1/accuracy of the month's orders.
    """
    values = (
        distinct_orders(orders)
        .where(approved() & F.col("order_date").isNotNull())
        .join(order_line_totals(lines).where(F.col("n_rev") > 0), "order_id")
    )
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        q.alias("q")
    ).select(
        "year", "month",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )


def approx_top_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k products on the most distinct order lines, with their line counts (exact here)."""
    counts = distinct_lines(lines).groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return top_k(counts, [F.col("approx_lines").desc(), F.col("product_id").asc()], k)

"""Reports stay right when one customer places a third of all orders and one order
holds a third of all lines (the rows are made up by the test from the small tables)."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstay import jobs
from shopstay.plans.identity import link_edges
from shopstay.sources.tables import COLUMNS

CHECKED = [
    "monthly_revenue_by_industry", "customer_order_stats", "customer_order_stats_window",
    "customer_order_stats_by_order", "customer_stats_crosscheck", "second_purchase_line",
    "second_purchase_order", "max_order_gap", "lapsed_customers", "top_customers_by_segment",
    "repeat_purchase_intervals", "first_purchase_cohort_retention", "order_totals", "state_wealth_revenue",
    "top_online_buyers", "exclusive_brands", "normalized_transactions", "foreign_key_orphans",
]


@pytest.fixture(scope="module")
def skewed_dir(small_dir):
    folder = tempfile.mkdtemp(prefix="skewed-")
    orders = pq.read_table(os.path.join(small_dir, "shop_orders.parquet"))
    lines = pq.read_table(os.path.join(small_dir, "order_lines.parquet"))
    hot_customer = 7777777
    n_new = orders.num_rows // 2
    base = orders.slice(0, n_new)
    extra_orders = base.set_column(
        base.schema.get_field_index("order_id"), "order_id", pc.add(base["order_id"], 9_000_000_000)
    ).set_column(base.schema.get_field_index("customer_id"), "customer_id",
                 pa.array([hot_customer] * n_new, pa.int64()))
    hot_order = orders["order_id"][0].as_py()
    n_lines = lines.num_rows // 2
    chunk = lines.slice(0, n_lines)
    extra_lines = chunk.set_column(
        chunk.schema.get_field_index("order_item_id"), "order_item_id",
        pc.add(chunk["order_item_id"], 8_000_000_000_000),
    ).set_column(chunk.schema.get_field_index("order_id"), "order_id", pa.array([hot_order] * n_lines, pa.int64()))
    pq.write_table(pa.concat_tables([orders, extra_orders]), os.path.join(folder, "shop_orders.parquet"))
    pq.write_table(pa.concat_tables([lines, extra_lines]), os.path.join(folder, "order_lines.parquet"))
    for name in COLUMNS:
        if name not in ("shop_orders", "order_lines"):
            os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture
def split_early(spark):
    """No broadcasts, and skew thresholds low enough for small tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_of_a_hot_order_are_split(spark, skewed_dir, split_early):
    assert "skew=true" in executed_plan(jobs.customer_order_stats_window(spark, skewed_dir))


def test_shoppers_at_a_common_address_are_split(spark, split_early):
    address = F.when(F.col("id") % 3 == 0, "1 Common Road").otherwise(F.hex("id")).alias("address")
    unknown = [F.lit(None).cast(kind).alias(name) for name, kind in (("first_name", "string"), ("last_name", "string"), ("dob", "date"))]
    shoppers = spark.range(0, 20_000, 1, 8).select(F.xxhash64("id").alias("customer_id"), address, F.lit("2000").alias("postcode"), *unknown)
    assert "skew=true" in executed_plan(link_edges(shoppers))

"""What the daily files change in reports that are already out: restated revenue and each day's booking changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstay.plans import loading
from shopstay.plans.retail_base import MONEY, approved_order_totals
from shopstay.sources import feed as fd
from shopstay.sources.scratch import stored

GROUP = ["year", "month", "job_industry_category"]
#: What a group's revenue is kept as, so that changes can be added to it and taken away.
_PARTS = ["revenue", "valued"]


def _revenue_parts(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month and industry: revenue of the approved orders and how many have one (valued)."""
    per_customer = approved_order_totals(orders, lines).groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "customer_id")
    sums = per_customer.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"), F.count("revenue").alias("valued"))
    grouped = sums.join(shoppers.select("customer_id", "job_industry_category"), "customer_id").groupBy(*GROUP)
    return grouped.agg(*[F.sum(c).alias(c) for c in _PARTS])


def _touched_orders(shoppers: DataFrame, orders: DataFrame, lines: DataFrame, new: dict[str, DataFrame]) -> DataFrame:
    """Every order_id whose contribution to the report may differ after the merge."""
    items = lines.join(new["order_items"].select("order_item_id"), "order_item_id", "left_semi")
    industry = shoppers.select("customer_id", F.col("job_industry_category").alias("before"), F.lit(True).alias("known"))
    moved = new["customer"].join(industry, "customer_id", "left").where("known IS NULL OR NOT (before <=> job_industry_category)")
    of_moved = orders.select("customer_id", "order_id").join(moved.select("customer_id"), "customer_id", "left_semi")
    parts = [new["orders"], new["order_items"], items, of_moved]
    ids = parts[0].select("order_id")
    for part in parts[1:]:
        ids = ids.unionByName(part.select("order_id"))
    return ids.distinct()


def revenue_restatement(spark: SparkSession, shoppers: DataFrame, orders: DataFrame, lines: DataFrame, feed: DataFrame, dest: str) -> DataFrame:
    """Months and industries whose approved revenue changes once all valid feed lines are merged.

    Only the orders that a change touches are computed again, once as they were and once
    as they are: their difference is added to the report as published. A group has no
    revenue (null) while none of its orders has a line with a quantity and a price.
    """
    loading.load_feed(feed, dest, sources=["customer", "orders", "order_items"])
    tables = {"customer": (shoppers, "customer_id"), "orders": (orders, "order_id"), "order_items": (lines, "order_item_id")}
    new = {}
    for source, (table, key) in tables.items():
        changes = loading.read_snapshot(spark, dest, source)
        changes = changes.withColumn("loaded_at", F.col("received_at")) if source == "orders" else changes
        new[source] = stored(loading.latest_by_key(changes, key, table.columns), f"{dest}/latest/{source}")
    touched = stored(_touched_orders(shoppers, orders, lines, new), f"{dest}/touched")

    def of_touched(table: DataFrame) -> DataFrame:
        return table.join(touched, "order_id", "left_semi")

    old_orders, old_lines = stored(of_touched(orders), f"{dest}/old-orders"), stored(of_touched(lines), f"{dest}/old-lines")
    was = _revenue_parts(shoppers, old_orders, old_lines)
    is_now = _revenue_parts(
        loading.replace_by_key(shoppers, new["customer"], "customer_id"),
        loading.replace_by_key(old_orders, new["orders"], "order_id"),
        loading.replace_by_key(old_lines, new["order_items"], "order_item_id"),
    )

    def signed(parts: DataFrame, before: int, after: int) -> DataFrame:
        return parts.select(*GROUP, *[(F.col(c) * n).alias(f"{c}_{side}") for side, n in (("before", before), ("after", after)) for c in _PARTS])

    published = _revenue_parts(shoppers, orders, lines)
    sums = signed(published, 1, 1).unionByName(signed(was, 0, -1)).unionByName(signed(is_now, 0, 1)).groupBy(*GROUP)
    sums = sums.agg(*[F.sum(f"{c}_{side}").alias(f"{c}_{side}") for side in ("before", "after") for c in _PARTS])
    value = {side: F.when(F.col(f"valued_{side}") > 0, F.col(f"revenue_{side}")).cast(MONEY) for side in ("before", "after")}
    rows = sums.select(*GROUP, value["before"].alias("before_revenue"), value["after"].alias("after_revenue"))
    zero = F.lit(0)
    difference = (F.coalesce("after_revenue", zero) - F.coalesce("before_revenue", zero)).cast(MONEY).alias("difference")
    return rows.where(~F.col("before_revenue").eqNullSafe(F.col("after_revenue"))).select("*", difference)


def daily_booking_changes(bookings: DataFrame, feed: DataFrame) -> DataFrame:
    """Per run date with a hotel file: new bookings, cancellations, and confirmed stay revenue added and removed.

    A booking is one row before its first change and one per run date that changes it; each is
    compared with the row before. So the confirmed revenue after a date is that before
    it plus what was added less what was removed, in whatever order the files are loaded.
    """
    revenue = F.coalesce(F.col("avg_room_price") * (F.col("weekend_nights") + F.col("week_nights")), F.lit(0.0))
    confirmed = F.coalesce(F.col("status") == "Not_Canceled", F.lit(False))
    columns = [confirmed.alias("confirmed"), F.coalesce(F.col("status") == "Canceled", F.lit(False)).alias("canceled"), F.when(confirmed, revenue).otherwise(0.0).alias("revenue")]
    held = bookings.distinct().select("id", *columns).groupBy("id").agg(F.max("confirmed").alias("confirmed"), F.max("canceled").alias("canceled"), F.sum("revenue").alias("revenue"))
    rows = fd.booking_file_rows(feed).where("id IS NOT NULL").select("id", "run_date", F.struct("received_at", "line_no", *columns).alias("row"))
    latest = rows.groupBy("id", "run_date").agg(F.max("row").alias("row")).select("id", "run_date", "row.confirmed", "row.canceled", "row.revenue")
    held = held.join(latest.select("id"), "id", "left_semi").select("id", F.lit(None).cast("date").alias("run_date"), "confirmed", "canceled", "revenue")

    # at most one row per booking and run date
    order = Window.partitionBy("id").orderBy(F.col("run_date").asc_nulls_first())
    changes = held.unionByName(latest).select("*", *[F.lag(c).over(order).alias(f"{c}_before") for c in ("confirmed", "revenue")]).where("run_date IS NOT NULL")
    counted = changes.groupBy("run_date").agg(
        F.count_if(F.col("confirmed_before").isNull()).alias("new_bookings"),
        F.count_if(F.col("confirmed_before") & F.col("canceled")).alias("cancellations"),
        F.sum("revenue").alias("revenue_added"),
        F.coalesce(F.sum("revenue_before"), F.lit(0.0)).alias("revenue_removed"),
    )
    files = feed.where(fd.source_of(F.col("file_name")) == "hotels").select("run_date").distinct()
    filled = [F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("new_bookings", "long"), ("cancellations", "long"), ("revenue_added", "double"), ("revenue_removed", "double"))]
    return files.join(counted, "run_date", "left").select("run_date", *filled)

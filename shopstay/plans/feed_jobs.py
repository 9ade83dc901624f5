"""Feed-driven jobs: read the hotel files, check and load the retail files, merge into tables.

Each function takes the raw ``feed_lines`` (plus the stored table it merges into)
and a destination folder for what it writes. Merges read the dated change
partitions written by the daily load, so they work at table grain in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstay.plans import loading
from shopstay.sources import feed as fd

BOOKING_COLUMNS = [name for name, _kind in fd.HOTEL_COLUMNS]


def booking_file_read(feed: DataFrame) -> DataFrame:
    return fd.booking_file_rows(feed).select("file_name", "line_no", *BOOKING_COLUMNS)


def daily_feed_load(spark: SparkSession, feed: DataFrame, dest: str) -> DataFrame:
    loading.load_feed(feed, dest)
    return loading.loaded_lines(spark, dest)


def latest_order_rows(orders: DataFrame) -> DataFrame:
    """One row per order_id: the latest loaded (ties by values, non-null first)."""
    cols = [c for c in orders.columns if c not in ("order_id", "loaded_at")]
    best = orders.groupBy("order_id").agg(F.max(F.struct("loaded_at", *cols)).alias("r"))
    return best.select(
        "order_id", *[F.col(f"r.{c}").alias(c) for c in cols], F.col("r.loaded_at").alias("loaded_at")
    ).select(*orders.columns)


def stored_merge(spark: SparkSession, base: DataFrame, changes: DataFrame, key: str, dest: str,
                 as_of=None, keep_as_of: bool = False) -> DataFrame:
    """Merge ``changes`` into ``base`` by ``key`` up to ``as_of`` (default: the newest run date),
    store the result as that date's snapshot under ``dest`` and read it back.

    Storing a date again replaces only that date, so a rerun changes nothing.
    """
    day = as_of if as_of is not None else loading.latest_run_date(changes)
    state = loading.state_as_of(base, changes, key, day)
    if day is None:
        return state.withColumn("as_of", F.lit(None).cast("date")) if keep_as_of else state
    stored = loading.store_state(spark, state, dest, day)
    return stored if keep_as_of else stored.drop("as_of")


def shopper_upsert(spark: SparkSession, shoppers: DataFrame, feed: DataFrame, dest: str, as_of=None) -> DataFrame:
    """Customers after merging the valid customer lines up to ``as_of`` (all when None), stored as
    that run date's snapshot of the customer table; with ``as_of`` the rows carry it."""
    if as_of is not None:
        feed = feed.where(F.col("run_date") <= F.lit(as_of).cast("date"))
    loading.load_feed(feed, f"{dest}/load", sources=["customer"])
    changes = loading.read_snapshot(spark, f"{dest}/load", "customer")
    return stored_merge(spark, shoppers, changes, "customer_id", f"{dest}/customer_state", as_of,
                        keep_as_of=as_of is not None)


def product_upsert(spark: SparkSession, products: DataFrame, feed: DataFrame, dest: str) -> DataFrame:
    """The catalogue after merging every valid product line by product_id (latest delivery wins)."""
    loading.load_feed(feed, f"{dest}/load", sources=["product"])
    changes = loading.read_snapshot(spark, f"{dest}/load", "product")
    return stored_merge(spark, products, changes, "product_id", f"{dest}/product_state")


def order_upsert(spark: SparkSession, orders: DataFrame, feed: DataFrame, dest: str) -> DataFrame:
    """Orders after merging the valid order lines; a feed line's loaded_at is its copy's arrival."""
    loading.load_feed(feed, f"{dest}/load", sources=["orders"])
    changes = loading.read_snapshot(spark, f"{dest}/load", "orders").withColumn("loaded_at", F.col("received_at"))
    return stored_merge(spark, latest_order_rows(orders.dropDuplicates()), changes, "order_id", f"{dest}/orders_state")


def order_line_upsert(spark: SparkSession, lines: DataFrame, feed: DataFrame, dest: str) -> DataFrame:
    """Order lines after the valid order_items lines replace every row of their order_item_id."""
    loading.load_feed(feed, f"{dest}/load", sources=["order_items"])
    changes = loading.read_snapshot(spark, f"{dest}/load", "order_items")
    return stored_merge(spark, lines.dropDuplicates(), changes, "order_item_id", f"{dest}/lines_state").distinct()


def booking_upsert(spark: SparkSession, bookings: DataFrame, feed: DataFrame, dest: str) -> DataFrame:
    """Bookings after the hotel files' rows replace every row of their id (later cancellations win)."""
    loading.load_hotel_feed(feed, f"{dest}/load")
    changes = loading.read_hotel_snapshot(feed, f"{dest}/load").where(F.col("id").isNotNull())
    return stored_merge(spark, bookings.dropDuplicates(), changes, "id", f"{dest}/bookings_state").distinct()

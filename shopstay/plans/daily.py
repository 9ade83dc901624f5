"""The daily job: load one run date's files and bring every stored table up to that date.

A table's state after a run date starts from its latest stored state before that date
and merges only the changes since. When a date arrives late or is loaded again, the
states already stored for later dates are made anew from it, in order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstay.operators.shares import with_total
from shopstay.plans import loading
from shopstay.plans.feed_jobs import latest_order_rows
from shopstay.sources.tables import Tables

#: The table and key that each feed source changes.
MERGED = {
    "customer": ("shoppers", "customer_id"),
    "product": ("products", "product_id"),
    "orders": ("shop_orders", "order_id"),
    "order_items": ("order_lines", "order_item_id"),
    "hotels": ("bookings", "id"),
}


def _changes(feed: DataFrame, loads: str, source: str) -> DataFrame:
    if source == "hotels":
        return loading.read_hotel_snapshot(feed, loads).where(F.col("id").isNotNull())
    changes = loading.read_snapshot(feed.sparkSession, loads, source)
    return changes.withColumn("loaded_at", F.col("received_at")) if source == "orders" else changes


def _first_state(rows: DataFrame, source: str) -> DataFrame:
    """A table before any feed: repeated deliveries removed, and of each order the latest row."""
    if source in ("customer", "product"):
        return rows
    return latest_order_rows(rows) if source == "orders" else rows.dropDuplicates()


def merge_date(spark: SparkSession, base: DataFrame, changes: DataFrame, key: str, dest: str, run_date: dt.date) -> DataFrame:
    """Store the table as of ``run_date`` under ``dest``, renew its later snapshots and return that of ``run_date``.

    ``base`` is the table before any change; it is read only where no earlier snapshot is stored.
    """
    stored = sorted(loading.stored_dates(spark, dest))
    earlier = [d for d in stored if d < run_date]
    state = loading.read_as_of(spark, dest, earlier[-1], base.schema).drop("as_of") if earlier else base
    for day in [run_date, *(d for d in stored if d > run_date)]:
        new = changes.where(F.col("run_date") > F.lit(earlier[-1])) if earlier else changes
        state = loading.store_state(spark, loading.state_as_of(state, new, key, day), dest, day).drop("as_of")
        earlier.append(day)
    return loading.read_as_of(spark, dest, run_date, base.schema)


def load_and_merge(spark: SparkSession, folder: str, dest: str, run_date: dt.date) -> dict[str, DataFrame]:
    """Load the feed files of ``run_date`` and return every table as of that date, by name.

    ``folder`` holds the tables and ``feed_lines``; loads and snapshots are kept under
    ``dest``. Running a date again gives the same states.
    """
    tables, loads = Tables(spark, folder), f"{dest}/loads"
    loading.load_feed(tables.feed_lines, loads, [run_date])
    loading.load_hotel_feed(tables.feed_lines, loads, [run_date])
    return {
        table: merge_date(spark, _first_state(getattr(tables, table), source), _changes(tables.feed_lines, loads, source), key, f"{dest}/{table}", run_date)
        for source, (table, key) in MERGED.items()
    }


REFRESH_LOG = "run_date date, source string, valid_lines bigint, inserted_keys bigint, replaced_keys bigint, keys_after bigint"
REFRESHED = ("customer", "product", "orders", "order_items")


def _count_changes(before: DataFrame, changes: DataFrame, files: DataFrame, key: str, source: str) -> DataFrame:
    """The refresh log of ``source`` for the run dates in ``files``, from the table before the first of them.

    A key is new on the first date that changes it, unless the table held it before.
    """
    held = before.select(key).distinct()
    daily = changes.groupBy(key, "run_date").agg(F.count("*").alias("lines"))
    first = F.row_number().over(Window.partitionBy(key).orderBy("run_date")) == 1
    known = daily.withColumn("first", first).join(held.withColumn("held", F.lit(True)), key, "left")
    counted = known.groupBy("run_date").agg(
        F.sum("lines").alias("valid_lines"),
        F.count_if(F.col("first") & F.col("held").isNull()).alias("inserted_keys"),
        F.count_if(~F.col("first") | F.col("held").isNotNull()).alias("replaced_keys"),
    )
    # one row per run date
    so_far = F.sum(F.coalesce("inserted_keys", F.lit(0))).over(Window.orderBy("run_date"))
    rows = with_total(files.join(counted, "run_date", "left"), held.agg(F.count(key).alias("keys_before")))
    zero = F.lit(0)
    return rows.select(
        "run_date", F.lit(source).alias("source"),
        *[F.coalesce(c, zero).cast("long").alias(c) for c in ("valid_lines", "inserted_keys", "replaced_keys")],
        (F.col("keys_before") + so_far).cast("long").alias("keys_after"),
    )


def refresh_tables(spark: SparkSession, folder: str, dest: str, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Load the retail files of ``run_dates`` (all when None), bring the four stored tables up to date and log what changed.

    Under ``dest`` lie the loads with their rejected lines, a snapshot of every table as of
    the newest date of each call, from which the next call starts, and the log, which is returned: per run date and source
    with a file the valid lines, the keys they added and replaced, and the table's keys
    afterwards. Loading dates one by one, at once or again leaves the same tables and log;
    a date that arrives late also renews the log and snapshots of later ones.
    """
    tables, loads, logs = Tables(spark, folder), f"{dest}/loads", f"{dest}/log"
    if run_dates is None:
        run_dates = [r[0] for r in tables.feed_lines.select("run_date").distinct().collect()]
    schema = T.StructType.fromDDL(REFRESH_LOG)
    if run_dates:
        loading.load_feed(tables.feed_lines, loads, run_dates)
        first, last = min(run_dates), max(run_dates)
        files = loading.read_audit(spark, loads).select("source", "run_date").distinct()
        for source in REFRESHED:
            table, key = MERGED[source]
            base, stored = _first_state(getattr(tables, table), source), f"{dest}/{table}"
            snapshots = loading.stored_dates(spark, stored)
            earlier = max((d for d in snapshots if d < first), default=loading.BEFORE_ALL)
            before = loading.read_as_of(spark, stored, earlier, base.schema) if earlier in snapshots else base
            changes, since = _changes(tables.feed_lines, loads, source), F.col("run_date") > F.lit(earlier)
            log = _count_changes(before, changes.where(since), files.where(since & (F.col("source") == source)).select("run_date"), key, source)
            dates = sorted({*run_dates, *(d for d in loading.logged_dates(spark, logs, source) if d > earlier)})
            loading.append_to_log(log, logs, source, dates, "source")
            # a late date first renews the snapshots of later ones
            for day in sorted({first, last} if any(d >= first for d in snapshots) else {last}):
                merge_date(spark, base, changes, key, stored, day)
    parts = [loading.read_log(spark, logs, source, schema) for source in REFRESHED]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])

"""Tables with their full history: every version of a row and the run dates between which it held.

What is stored is a log: for each run date the versions that it opened. A version
ends where the next one of its key begins, so no stored row is ever changed, and
loading a date again replaces only what that date and later ones had opened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstay.plans import loading

def _log_schema(table: T.StructType) -> T.StructType:
    return T.StructType([*table.fields]).add("run_date", "date")


def extend_history(base: DataFrame, changes: DataFrame, key: str, dest: str, run_dates: Sequence[dt.date]) -> None:
    """Add the versions that ``changes`` opens on ``run_dates`` to the history stored under ``dest``.

    ``base`` is the table before any change, stored as the first versions if ``dest`` is new.
    ``changes`` holds the change rows of these dates and of all later dates stored already
    (as the daily load keeps them): versions of later dates are opened anew, since a late
    date may alter what they changed. On each date the latest row of a key counts; it opens a version if
    any column differs from the version before, null being equal to null.
    """
    spark, columns = base.sparkSession, base.columns
    stored = loading.logged_dates(spark, dest, "versions")
    if not stored:
        loading.append_to_log(base.withColumn("run_date", F.lit(loading.BEFORE_ALL)), dest, "versions", [loading.BEFORE_ALL], key)
    if not run_dates:
        return
    first = min(run_dates)
    row = F.struct(*columns).alias("row")
    latest = changes.where(F.col("run_date") >= F.lit(first)).groupBy(key, "run_date").agg(F.max(F.struct("received_at", "line_no", row)).alias("u"))
    earlier = loading.read_log(spark, dest, "versions", _log_schema(base.schema)).where(F.col("run_date") < F.lit(first)).join(latest.select(key), key, "left_semi")
    before = earlier.groupBy(key).agg(F.max(F.struct("run_date", row)).alias("u")).select(key, F.lit(loading.BEFORE_ALL).alias("run_date"), "u.row")
    states = before.unionByName(latest.select(key, "run_date", "u.row"))
    # a key has at most one row per run date here, so no window partition is large
    previous = F.lag("row").over(Window.partitionBy(key).orderBy("run_date"))
    opened = states.withColumn("changed", ~F.col("row").eqNullSafe(previous)).where(F.col("changed") & (F.col("run_date") > F.lit(loading.BEFORE_ALL)))
    dates = sorted({*run_dates, *(d for d in stored if d > first)})
    loading.append_to_log(opened.select("row.*", "run_date"), dest, "versions", dates, key)


def read_history(spark: SparkSession, dest: str, schema: T.StructType, key: str) -> DataFrame:
    """All versions stored under ``dest``: the table's columns, version (from 1), valid_from and valid_to.

    valid_from is null for rows older than the first run date, valid_to for current ones.
    """
    log = loading.read_log(spark, dest, "versions", _log_schema(schema))
    order = Window.partitionBy(key).orderBy("run_date")
    return log.select(
        *schema.names,
        F.row_number().over(order).alias("version"),
        F.when(F.col("run_date") > F.lit(loading.BEFORE_ALL), F.col("run_date")).alias("valid_from"),
        F.lead("run_date").over(order).alias("valid_to"),
    )


def valid_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The versions that held after the load of run date ``day``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day))
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))


def shopper_history(spark: SparkSession, shoppers: DataFrame, feed: DataFrame, dest: str, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Load the customer files of ``run_dates`` (all when None), extend the customers' history and return it."""
    if run_dates is None:
        run_dates = [r[0] for r in feed.select("run_date").distinct().collect()]
    loading.load_feed(feed, f"{dest}/loads", run_dates, sources=["customer"])
    changes = loading.read_snapshot(spark, f"{dest}/loads", "customer")
    extend_history(shoppers, changes, "customer_id", dest, run_dates)
    return read_history(spark, dest, shoppers.schema, "customer_id")
